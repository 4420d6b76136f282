"""Jobs that lay out, train, tune and evaluate the demand regressor."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopwise.operators import model as M
from loopwise.operators import training as TR
from loopwise.operators import tuning as TU
from loopwise.plans.model_jobs import CATEGORICAL, NUMERIC
from loopwise.plans.common import prepared_demand
from loopwise.operators.features import FittedTransform
from loopwise.operators.prepare import cut_keys
from loopwise.session import new_work_folder, written

DEFAULT_TRAINING = TR.TrainConfig(hidden=(16, 16, 16), batch_size=16, epochs=10, learning_rate=0.001,
                                  optimizer="adam", seed=1)


def training_inputs(spark: SparkSession, data_dir: str):
    """Prepared splits, the transform fitted on train, and the assembled training rows."""
    prepared = written(prepared_demand(spark, data_dir), "prepared-rows")
    train = prepared.where(F.col("split") == "train")
    fitted = FittedTransform.fit(train, NUMERIC, CATEGORICAL)
    rows = fitted.encoded(train, ["row_id", F.col("count").alias("label")])
    return prepared, fitted, rows


def _measured(df: DataFrame, fitted: FittedTransform) -> DataFrame:
    """Rows in which a missing measurement counts as its training mean."""
    return df.withColumns({f: F.coalesce(F.nanvl(F.col(f).cast("double"), F.lit(None)), F.lit(float(mean or 0))) for f, mean, _ in fitted.numeric})


def training_batches(spark: SparkSession, data_dir: str, batch_size: int = 16, epochs: int = 10, seed: int = 1) -> DataFrame:
    """Every epoch's shuffled mini-batches of the training rows, repeatable from the seed."""
    train = prepared_demand(spark, data_dir).where(F.col("split") == "train")
    return TR.training_batches(train, "row_id", batch_size, epochs, seed)


def train_demand_regressor(spark: SparkSession, data_dir: str, cfg: TR.TrainConfig = DEFAULT_TRAINING) -> DataFrame:
    """Train the regressor on the transformed training split and predict every labelled test row.

    A missing measurement counts as its training mean.  The network is saved
    together with its transform.
    """
    prepared, fitted, rows = training_inputs(spark, data_dir)
    val = written(prepared.where(F.col("split") == "val"), "validation-rows")
    folder = new_work_folder(spark, "train")
    trained = TR.Trainer(cfg, folder).fit(rows, fitted, validation=val, model_version="trained")
    TR.MLPRegressionModel(trained.network).save(f"{folder}/model")
    test = _measured(prepared.where((F.col("split") == "test") & F.col("count").isNotNull()), fitted)
    return M.score(test, {"trained": trained.network}, ["row_id"]).select("row_id", "prediction")


def compare_training_windows(spark: SparkSession, data_dir: str, shares: Sequence[float] = (0.125, 0.25, 0.5, 1.0),
                             cfg: TR.TrainConfig = DEFAULT_TRAINING, parallel: int = 2) -> DataFrame:
    """Test error of regressors trained on the latest ``shares`` of the training rows, to decide how much history retraining needs.

    Each window has its own scaling moments, vocabularies and network; all are
    tested on the same labelled test rows.  ``parallel`` windows train at once.
    """
    prepared = written(prepared_demand(spark, data_dir), "prepared-rows")
    train = written(prepared.where(F.col("split") == "train"), "window-rows")
    test = written(prepared.where((F.col("split") == "test") & F.col("count").isNotNull()), "test-rows")
    order = ["datetime", "row_id"]
    starts = cut_keys(train, order, [1 - share for share in shares])

    def run(share: float, start: list[str] | None) -> tuple:
        if start is None:
            raise ValueError("no training rows")
        window = train.where(F.struct(*order) >= F.struct(F.lit(start[0]).alias("datetime"), F.lit(int(start[1])).alias("row_id")))
        size = window.agg(F.count(F.lit(1)), F.min("datetime")).first()
        fitted = FittedTransform.fit(window, NUMERIC, CATEGORICAL)
        rows = fitted.encoded(window, ["row_id", F.col("count").alias("label")])
        network = TR.Trainer(cfg, new_work_folder(spark, "window")).fit(rows, fitted).network
        miss = F.col("prediction") - F.col("count")
        tested = M.score(_measured(test, fitted), {network.model_version: network}, ["count"])
        return (share, *size, *tested.agg(F.count(F.lit(1)), F.sqrt(F.avg(miss * miss))).first())

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        results = list(pool.map(run, shares, starts))
    return spark.createDataFrame(results, "share double, n_window long, first_datetime string, n_test long, rmse double")


def training_history(spark: SparkSession, data_dir: str, cfg: TR.TrainConfig = DEFAULT_TRAINING,
                     stop_after: int = 2) -> DataFrame:
    """Validation RMSE after every round; the run stops after ``stop_after`` rounds and resumes."""
    prepared, fitted, rows = training_inputs(spark, data_dir)
    val = written(prepared.where(F.col("split") == "val"), "validation-rows")
    trainer = TR.Trainer(cfg, new_work_folder(spark, "history"))
    shards = TR.shard_rows(rows, cfg=cfg)
    trainer.fit(shards, fitted, validation=val, max_rounds=stop_after)
    done = trainer.fit(shards, fitted, validation=val)
    return spark.createDataFrame([(h["round"], h["n_rows"], h["train_loss"], h["val_rmse"]) for h in done.history],
                                 "round int, n_rows long, train_loss double, val_rmse double")


def tune_demand_regressor(spark: SparkSession, data_dir: str, max_trials: int = 4, parallel: int = 2,
                          epochs: int = 3) -> DataFrame:
    """Search layer widths and batch size over parallel trials with median early stopping."""
    prepared, fitted, rows = training_inputs(spark, data_dir)
    val = written(prepared.where(F.col("split") == "val"), "validation-rows")
    base = TR.TrainConfig(epochs=epochs, learning_rate=DEFAULT_TRAINING.learning_rate, seed=1)
    table, _ = TU.tune(rows, fitted, val, base, new_work_folder(spark, "tune"), max_trials=max_trials,
                       parallel=parallel)
    return table
