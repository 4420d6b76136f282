"""One retraining cycle as a single Spark application, restartable by stage.

Stages: validate, transform, train (tune and keep the best trial), analyse
(score today's test rows and gate the candidate) and promote.  Each stage
writes its outputs under ``<root>/runs/<pipeline>/<data_version>/`` and then
appends a row to the ``stages`` table; that row is the commit.  A cycle
started at a later stage, or resumed after a stop, reads the outputs of the
stages already committed instead of recomputing them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loopwise.operators import evaluate as E
from loopwise.operators import model as M
from loopwise.operators import profile as PR
from loopwise.operators import registry as R
from loopwise.operators import training as TR
from loopwise.operators import tuning as TU
from loopwise.operators import validate as V
from loopwise.operators.baselines import FrozenBaselines
from loopwise.operators.features import FittedTransform
from loopwise.plans.common import amended_contract, frozen_baseline, prepared_demand
from loopwise.roles import DEMAND_ROLES, RAW_NUMERIC, RAW_RANGES
from loopwise.session import small_table, written
from loopwise.sources.run_tables import RunTables
from loopwise.sources.splits import read_examples, read_transform, write_examples
from loopwise.sources.tables import read_table, read_written

STAGES = ("validate", "transform", "train", "analyse", "promote")
STAGES_SCHEMA = ("pipeline_version string, data_version string, model_version string, step int, stage string, "
                 "status string, detail string, value double, finished_at timestamp_ntz")
SLICES = ("season", "weather", "daytype")
ANOMALY_COLUMNS = ("feature string, kind string, short_description string, description string, "
                   "observed double, threshold double")
NUMERIC = list(DEMAND_ROLES.numeric)
CATEGORICAL = list(DEMAND_ROLES.categorical)


@dataclass
class CycleConfig:
    max_trials: int = 4
    parallel: int = 2
    fail_on_anomaly: bool = False  # report by default; stop the cycle at validation when set
    epochs: int = 2
    learning_rate: float = 0.003
    seed: int = 1


def validate_against(train: DataFrame, contract: DataFrame, shares: DataFrame, serving: DataFrame | None = None) -> DataFrame:
    """Every anomaly of training rows against a frozen contract and its category shares, and of serving data if given.

    ``serving`` is checked for columns that must not exist there and for shares that differ from training.
    """
    checked = train.drop("split", "row_id")
    thresholds = {r["feature"]: r["drift_threshold"] for r in
                  contract.where("drift_threshold IS NOT NULL").select("feature", "drift_threshold").collect()}
    found = V.category_shares(train, list(thresholds))
    lists = {f.name: (1, 1) for f in checked.schema.fields if isinstance(f.dataType, T.ArrayType)}
    numbers = {f.name: RAW_RANGES[f.name] for f in checked.schema.fields
               if f.name in RAW_RANGES and isinstance(f.dataType, T.NumericType)}
    environment = skew = None
    if serving is not None:
        environment = V.check_environment(contract, {"serving data": serving.columns}, "SERVING")
        skew = V.shares_distance(found, V.category_shares(serving, list(thresholds)), thresholds)
    return V.anomalies(
        train.sparkSession,
        columns=V.check_columns(contract, checked.columns, env="TRAINING"),
        types=V.check_types(contract, checked),
        presence=V.check_presence(contract, checked),
        valency=V.check_list_lengths(checked, lists) if lists else None,
        domain=V.check_string_domain(contract, checked),
        ranges=V.check_numeric_range(checked, numbers) if numbers else None,
        environment=environment,
        drift=V.shares_distance(shares, found, thresholds),
        skew=skew)


@dataclass
class TrainingCycle:
    """A cycle over the demand tables of ``data_dir``, storing its outputs under ``root``."""

    spark: SparkSession
    data_dir: str
    root: str
    config: CycleConfig = field(default_factory=CycleConfig)
    pipeline_version: str | None = None
    data_version: str | None = None

    def __post_init__(self):
        self.root = self.root.rstrip("/")
        demand = read_table(self.spark, self.data_dir, "demand_hourly")
        trials = read_table(self.spark, self.data_dir, "tuning_trials")
        if self.data_version is None:
            self.data_version = E.latest_value(demand, "data_version")
        if self.pipeline_version is None:
            self.pipeline_version = E.latest_value(trials, "pipeline_version")
        self.registry = R.Registry(self.spark, f"{self.root}/registry")
        self.baselines = FrozenBaselines(self.spark, f"{self.root}/baselines")
        self.run_tables = RunTables(self.spark, f"{self.root}/tables")

    # ---- bookkeeping -------------------------------------------------------------------
    @property
    def run_dir(self) -> str:
        return f"{self.root}/runs/{self.pipeline_version}/{self.data_version}"

    def stages(self) -> DataFrame:
        return read_written(self.spark, f"{self.root}/stages", STAGES_SCHEMA)

    def _mine(self) -> DataFrame:
        return self.stages().where((F.col("pipeline_version") == self.pipeline_version)
                                   & (F.col("data_version") == self.data_version))

    def committed(self) -> dict[str, dict]:
        return {r["stage"]: r.asDict() for r in self._mine().collect()}

    def _commit(self, step: int, stage: str, model_version: str | None, detail: str, value: float | None):
        self.spark.createDataFrame(
            [(self.pipeline_version, self.data_version, model_version, step, stage, "done", detail,
              None if value is None else float(value), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
            STAGES_SCHEMA).write.mode("append").parquet(f"{self.root}/stages")

    def _model_version(self) -> str | None:
        row = self.committed().get("train")
        return row["model_version"] if row else None

    # ---- the registry starts from the decisions already made -------------------------
    def _versions(self) -> dict[str, str]:
        return {"pipeline_version": self.pipeline_version, "data_version": self.data_version}

    def _seed_registry(self):
        if self.registry.promotions().take(1):
            return
        self.registry.promote(read_table(self.spark, self.data_dir, "gate_decisions"))

    # ---- stages -----------------------------------------------------------------------
    def validate(self) -> tuple[str, float]:
        """Prepare the data as of this version, profile and check it against the frozen baseline."""
        spark = self.spark
        prepared = prepared_demand(spark, self.data_dir, self.data_version)
        prepared.write.mode("overwrite").parquet(f"{self.run_dir}/prepared")
        prepared = spark.read.parquet(f"{self.run_dir}/prepared")
        train = prepared.where(F.col("split") == "train")
        measures = [c for c in RAW_NUMERIC if c in train.columns and train.schema[c].dataType.typeName() != "string"]
        PR.profile_numeric(train, measures, exact=False) \
            .write.mode("overwrite").parquet(f"{self.run_dir}/statistics")
        amended_contract(train).write.mode("overwrite").parquet(f"{self.run_dir}/contract")
        self._seed_registry()
        trials = read_table(spark, self.data_dir, "tuning_trials")
        base = (R.resolve_baseline(trials, self.registry.promotions())
                .where(F.col("pipeline_version") == self.pipeline_version).first())
        baseline_version = base["baseline_data_version"] if base else self.data_version
        contract, shares = frozen_baseline(self.baselines, self.pipeline_version, baseline_version, self.data_dir)
        report = validate_against(train, contract, shares)
        self.run_tables.write(report, "anomalies", self._versions())
        self.run_tables.write(spark.read.parquet(f"{self.run_dir}/statistics"), "statistics", self._versions())
        self.run_tables.write(spark.read.parquet(f"{self.run_dir}/contract"), "contracts", self._versions())
        n = self.run_tables.read("anomalies", ANOMALY_COLUMNS, self._versions()).count()
        if n and self.config.fail_on_anomaly:
            raise RuntimeError(f"{n} anomalies in data version {self.data_version}; see the anomalies run table")
        return f"baseline {baseline_version}; {n} anomalies", float(n)

    def transform(self) -> tuple[str, float]:
        """Fit scaling and vocabularies on train only; write transformed examples of every split."""
        prepared = self.spark.read.parquet(f"{self.run_dir}/prepared")
        fitted = FittedTransform.fit(prepared.where(F.col("split") == "train"), NUMERIC, CATEGORICAL)
        examples = fitted.encoded(prepared, ["row_id", "split", F.col("count").alias("label")])
        write_examples(examples, f"{self.run_dir}/transformed", fitted.to_frame(self.spark, "pending"))
        return f"feature width {fitted.width}", float(fitted.width)

    def train(self) -> tuple[str, float, str]:
        """Tune over parallel trials, keep the best trial's network as the new model."""
        spark = self.spark
        cfg = self.config
        fitted = FittedTransform.load(read_transform(spark, f"{self.run_dir}/transformed"), "pending")
        rows = read_examples(spark, f"{self.run_dir}/transformed", TR.EXAMPLES, "train")
        prepared = spark.read.parquet(f"{self.run_dir}/prepared")
        val = written(prepared.where(F.col("split") == "val"), "validation-rows")
        base = TR.TrainConfig(epochs=cfg.epochs, learning_rate=cfg.learning_rate, seed=cfg.seed)
        table, results = TU.tune(rows, fitted, val, base, f"{self.run_dir}/tuning", max_trials=cfg.max_trials,
                                 parallel=cfg.parallel, seed=cfg.seed)
        model_version = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).strftime("%y%m%d_%H%M%S")
        table = table.select(F.lit(self.pipeline_version).alias("pipeline_version"),
                             F.lit(self.data_version).alias("data_version"),
                             F.lit(model_version).alias("model_version"), "*")
        table.write.mode("overwrite").parquet(f"{self.run_dir}/trials")
        best = R.best_trial(spark.read.parquet(f"{self.run_dir}/trials")).first()
        trial_id = best["trial_id"] if best else 1
        net = results[trial_id].network
        net.model_version = model_version
        weights, transform = TR.network_frames(spark, net, trial_id)
        weights.write.mode("overwrite").parquet(f"{self.run_dir}/model/weights")
        transform.write.mode("overwrite").parquet(f"{self.run_dir}/model/transform")
        return f"trial {trial_id} of {cfg.max_trials}", float(best["rmse"]) if best else None, model_version

    def analyse(self, model_version: str) -> tuple[str, float]:
        """Score today's test rows with the candidate, rank it among its pipeline's models, decide."""
        spark = self.spark
        stored = read_table(spark, self.data_dir, "test_predictions")
        prepared = spark.read.parquet(f"{self.run_dir}/prepared")
        # The candidate and its competitors are compared on the same rows: those that the store has scores for.
        if stored.take(1):
            rows = prepared.join(stored.select("row_id").distinct(), "row_id", "left_semi")
            stored = stored.join(prepared.select("row_id"), "row_id", "left_semi")
        else:
            rows = prepared.where(F.col("split") == "test")
        nets = M.load_networks(spark.read.parquet(f"{self.run_dir}/model/weights"),
                               spark.read.parquet(f"{self.run_dir}/model/transform"))
        scored = M.score(rows, nets, ["row_id", *SLICES, "count"]).where(F.col("count").isNotNull())
        E.sliced_metrics(scored, SLICES).write.mode("overwrite").parquet(f"{self.run_dir}/metrics")
        self.run_tables.write(spark.read.parquet(f"{self.run_dir}/metrics"), "metrics",
                              {**self._versions(), "model_version": model_version})
        cand = scored.agg(E.metric_rmse().alias("rmse")).first()["rmse"]
        # Competitors: stored models whose runs the store lists as complete exports.
        listed = R.list_models(read_table(spark, self.data_dir, "model_runs")).select("model_version").distinct()
        board = E.leaderboard(stored, read_table(spark, self.data_dir, "tuning_trials")) \
            .join(listed, "model_version", "left_semi")
        mine = spark.createDataFrame([(self.pipeline_version, self.data_version, model_version, cand,
                                       self.data_version)],
                                     "pipeline_version string, data_version string, model_version string, "
                                     "rmse double, eval_data_version string")
        board.unionByName(mine).write.mode("overwrite").parquet(f"{self.run_dir}/leaderboard")
        scores = spark.read.parquet(f"{self.run_dir}/leaderboard").select(
            "pipeline_version", "data_version", "model_version", "rmse")
        decision = E.gate_candidate(scores, model_version).withColumn("decided_at", F.current_timestamp()
                                                                      .cast("timestamp_ntz"))
        decision.write.mode("overwrite").parquet(f"{self.run_dir}/decision")
        d = spark.read.parquet(f"{self.run_dir}/decision").first()
        rmse, best = ("none" if d[c] is None else f"{d[c]:.4f}" for c in ("rmse", "best_rmse"))
        return f"{d['decision']}: rmse {rmse}, best {best}", d["rmse"]

    def promote(self) -> tuple[str, float]:
        decision = self.spark.read.parquet(f"{self.run_dir}/decision")
        self._seed_registry()
        before = self.registry.promotions().count()
        if decision.where("decision = 'OK'").take(1) and not self.baselines.is_frozen(self.pipeline_version, self.data_version):
            # The new baseline is complete before the registration that makes it the current one.
            train = self.spark.read.parquet(f"{self.run_dir}/prepared").where(F.col("split") == "train")
            self.baselines.freeze(self.pipeline_version, self.data_version, train,
                                  self.spark.read.parquet(f"{self.run_dir}/contract"))
        after = self.registry.promote(decision.select("decided_at", "pipeline_version", "data_version",
                                                      "model_version", "decision", "rmse")).count()
        return ("promoted" if after > before else "not promoted"), float(after - before)

    # ---- driver -------------------------------------------------------------------------
    def run(self, start_step: int = 1, stop_after: int | None = None) -> DataFrame:
        """Run stages from ``start_step`` (1-based); stages before it must be committed already."""
        done = self.committed()
        for step, stage in enumerate(STAGES, start=1):
            if step < start_step:
                if stage not in done:
                    raise RuntimeError(f"cannot start at step {start_step}: stage {stage} was never committed")
                continue
            if stage in done:
                continue
            if stop_after is not None and step > stop_after:
                break
            model_version = self._model_version()
            if stage == "train":
                detail, value, model_version = self.train()
            elif stage == "analyse":
                detail, value = self.analyse(model_version)
            else:
                detail, value = getattr(self, stage)()
            self._commit(step, stage, model_version, detail, value)
        return self._mine().orderBy("step")

    def resume(self) -> DataFrame:
        """Continue at the first stage not committed yet."""
        done = self.committed()
        first = next((i for i, s in enumerate(STAGES, start=1) if s not in done), len(STAGES) + 1)
        return self.run(start_step=first)
