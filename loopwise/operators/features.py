"""Feature transforms fitted on training rows and replayed on any other rows.

Fitting reduces the training split to bounded summaries (moments and
vocabularies).  Applying them is a pure projection: the summaries become
literals that Catalyst folds into the generated code, so scoring
validation, test or serving rows needs no join and no shuffle.  A
vocabulary larger than ``MAX_LITERAL_VOCABULARY`` is looked up with a join
instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loopwise.functions.columns import valid_double
from loopwise.session import written

MAX_LITERAL_VOCABULARY = 10_000

TRANSFORM_SCHEMA = ("model_version string, feature string, kind string, position int, mean double, "
                    "std double, vocabulary array<string>")


def fit_moments(train: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """``feature, n, mean, std`` (population) over values neither NULL nor NaN, in one scan."""
    aggs = []
    for c in numeric:
        v = valid_double(c)
        aggs += [F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"), F.stddev_pop(v).alias(f"{c}__std")]
    wide = train.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"{c}__n").cast("long").alias("n"),
                 F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__std").alias("std")) for c in numeric])))


def fit_vocabulary(train: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """``feature, value, count, index``: values by count descending, then value descending.

    NULL and empty strings are left out; values are compared exactly.
    """
    long = train.select(*[F.col(c).cast("string").alias(c) for c in categorical]) \
        .unpivot([], list(categorical), "feature", "value")
    vc = (long.where(F.col("value").isNotNull() & (F.col("value") != ""))
          .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("count")))
    w = Window.partitionBy("feature").orderBy(F.col("count").desc(), F.col("value").desc())
    return vc.withColumn("index", (F.row_number().over(w) - 1).cast("int"))


@dataclass
class FittedTransform:
    """Moments of the numeric features and vocabularies of the categorical ones, in vector order."""

    numeric: list[tuple[str, float | None, float | None]] = field(default_factory=list)
    vocabularies: list[tuple[str, list[str]]] = field(default_factory=list)
    layout: list[str] | None = None  # feature names in vector order when not numerics first
    large: dict[str, DataFrame] = field(default_factory=dict)  # vocabularies that are joined, not inlined
    sizes: dict[str, int] = field(default_factory=dict)  # entries of those

    # ---- fitting and persistence -------------------------------------------------
    @classmethod
    def fit(cls, train: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
            max_vocabulary: int = MAX_LITERAL_VOCABULARY) -> "FittedTransform":
        moments = {r["feature"]: (r["mean"], r["std"]) for r in fit_moments(train, numeric).collect()} \
            if numeric else {}
        if not categorical:
            return cls(numeric=[(c, *moments[c]) for c in numeric], vocabularies=[])
        vocab = written(fit_vocabulary(train, categorical), "vocabulary")
        sizes = {r["feature"]: r["n"] for r in vocab.groupBy("feature").agg(F.count(F.lit(1)).alias("n")).collect()}
        large = {f: vocab for f, n in sizes.items() if n > max_vocabulary}
        lists = {r["feature"]: r["values"] for r in vocab.where(~F.col("feature").isin(list(large))).groupBy("feature").agg(
            F.sort_array(F.collect_list(F.struct("index", "value"))).alias("pairs"))
            .select("feature", F.col("pairs.value").alias("values")).collect()}
        return cls(numeric=[(c, *moments[c]) for c in numeric],
                   vocabularies=[(c, list(lists.get(c, []))) for c in categorical if c not in large],
                   layout=[*numeric, *categorical], large=large, sizes={f: sizes[f] for f in large})

    def gathered(self) -> "FittedTransform":
        """The transform with every vocabulary as a list.

        A network has a row of weights for each entry, so its vocabularies fit
        wherever the network does.
        """
        lists = dict(self.vocabularies)
        for f, table in self.large.items():
            if f not in lists:
                lists[f] = table.where(F.col("feature") == f).orderBy("index").select("value").toArrow()["value"].to_pylist()
        return replace(self, vocabularies=[(f, lists[f]) for f in self._names() if f in lists])

    def to_frame(self, spark: SparkSession, model_version: str) -> DataFrame:
        """Rows in the model store's transform layout (one per feature, ``position`` = vector order)."""
        rows = [(model_version, f, kind, i, *(spec if kind == "zscore" else (None, None)), None if kind == "zscore" else spec)
                for i, (kind, f, spec) in enumerate(self.gathered().ordered())]
        return spark.createDataFrame(rows, TRANSFORM_SCHEMA)

    @classmethod
    def from_rows(cls, rows) -> "FittedTransform":
        """Rebuild from stored transform rows of one model (any order; ``position`` decides)."""
        ordered = sorted(rows, key=lambda r: r["position"])
        return cls(numeric=[(r["feature"], r["mean"], r["std"]) for r in ordered if r["kind"] == "zscore"],
                   vocabularies=[(r["feature"], list(r["vocabulary"] or [])) for r in ordered
                                 if r["kind"] == "vocabulary"],
                   layout=[r["feature"] for r in ordered])

    def _names(self) -> list[str]:
        return self.layout or [f for f, _, _ in self.numeric] + [f for f, _ in self.vocabularies]

    def ordered(self) -> list[tuple[str, str, object]]:
        """``(kind, feature, spec)`` in vector order; spec is (mean, std) or the vocabulary list."""
        by_name = {f: ("zscore", f, (m, s)) for f, m, s in self.numeric}
        by_name.update({f: ("vocabulary", f, v) for f, v in self.vocabularies})
        return [by_name[n] for n in self._names()]

    @classmethod
    def load(cls, transforms: DataFrame, model_version: str) -> "FittedTransform":
        return cls.from_rows(transforms.where(F.col("model_version") == model_version).collect())

    def categorical(self) -> list[tuple[str, int]]:
        """Each categorical feature and its number of entries, in vector order."""
        sizes = {**self.sizes, **{f: len(v) for f, v in self.vocabularies}}
        return [(f, sizes[f]) for f in self._names() if f in sizes]

    @property
    def width(self) -> int:
        return len(self.numeric) + sum(n for _, n in self.categorical())

    # ---- application ---------------------------------------------------------------
    def zscore(self, feature: str) -> Column:
        """(x - mean) / std, or x - mean when std is 0; NULL and NaN give NULL."""
        for f, mean, std in self.numeric:
            if f == feature:
                x = valid_double(f)
                if mean is None:
                    return F.lit(None).cast("double")
                centred = x - F.lit(float(mean))
                return centred if not std else centred / F.lit(float(std))
        raise KeyError(feature)

    def index(self, feature: str) -> Column:
        """0-based position in the vocabulary (exact comparison); -1 for unknown or NULL."""
        for f, vocab in self.vocabularies:
            if f == feature:
                if not vocab:
                    return F.lit(-1)
                first = {}
                for i, v in enumerate(vocab):
                    first.setdefault(v, i)
                pairs = []
                for v, i in first.items():
                    pairs += [F.lit(v), F.lit(i)]
                return F.coalesce(F.try_element_at(F.create_map(*pairs), F.col(f).cast("string")), F.lit(-1))
        raise KeyError(feature)

    def one_hot(self, feature: str) -> Column:
        """One indicator per vocabulary entry, 1.0 where the value equals the entry exactly."""
        for f, vocab in self.vocabularies:
            if f == feature:
                if not vocab:
                    return F.array().cast("array<double>")
                value = F.col(f).cast("string")
                return F.array(*[F.when(value == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)) for v in vocab])
        raise KeyError(feature)

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Replace numeric features by z-scores (named ``<feature><suffix>``); categories stay strings."""
        return df.withColumns({f"{f}{suffix}": self.zscore(f) for f, _, _ in self.numeric})

    def indices(self, df: DataFrame, suffix: str = "_index") -> DataFrame:
        """Add each category's vocabulary index; large vocabularies are joined."""
        lists = dict(self.vocabularies)
        inlined = [f for f, v in lists.items() if f not in self.large and len(v) <= MAX_LITERAL_VOCABULARY]
        out = df.withColumns({f"{f}{suffix}": self.index(f).cast("int") for f in inlined})
        for f, _ in self.categorical():
            if f not in inlined:
                table = self.large.get(f)
                if table is None:
                    table = df.sparkSession.createDataFrame([(f, v, i) for i, v in enumerate(lists[f])], "feature string, value string, index int")
                out = vocabulary_index_join(out, table, f, f"{f}{suffix}")
        return out

    def encoded(self, df: DataFrame, keep: Sequence[str | Column]) -> DataFrame:
        """``*keep, numbers, categories``: the feature vector without its zeros.

        ``numbers`` are the z-scores.  ``categories`` has, for each categorical
        feature, the place of its value among the entries of all vocabularies
        in vector order, -1 for an unknown value.
        """
        places, first = [], 0
        for f, n in self.categorical():
            places.append(F.when(F.col(f"{f}__at") >= 0, F.col(f"{f}__at") + first).otherwise(-1))
            first += n
        numbers = [self.zscore(f) for f in self._names() if f in {name for name, _, _ in self.numeric}]
        return self.indices(df, "__at").select(*keep, F.array(*numbers).cast("array<double>").alias("numbers"),
                                               F.array(*places).cast("array<int>").alias("categories"))

    def feature_vector(self) -> Column:
        """Scaled numerics, then one-hot indicators, in vector order (NULL z-scores kept as NULL elements).

        For vocabularies that are inlined; :meth:`with_vector` takes any.
        """
        parts = [F.array(self.zscore(f)) if kind == "zscore" else self.one_hot(f)
                 for kind, f, _ in self.ordered()]
        return F.concat(*parts) if parts else F.array().cast("array<double>")

    def with_vector(self, df: DataFrame, name: str = "features") -> DataFrame:
        """Add the dense feature vector."""
        if all(n <= MAX_LITERAL_VOCABULARY and f not in self.large for f, n in self.categorical()):
            return df.withColumn(name, self.feature_vector())
        numeric, sizes = {f for f, _, _ in self.numeric}, dict(self.categorical())
        parts = [F.array(self.zscore(f)) if f in numeric else _indicators(F.col(f"{f}__at"), sizes[f]) for f in self._names()]
        return self.indices(df, "__at").withColumn(name, F.concat(*parts)).drop(*[f"{f}__at" for f in sizes])


def _indicators(index: Column, n: int) -> Column:
    """``n`` zeros with a one at ``index``, if that is among them."""
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: (i == index).cast("double")) if n else F.array().cast("array<double>")


def vocabulary_index_join(df: DataFrame, vocab: DataFrame, feature: str, out: str) -> DataFrame:
    """Index lookup for vocabularies too large to inline: a left join on the exact value."""
    v = vocab.where(F.col("feature") == feature).select(F.col("value").alias("_v"), F.col("index").alias(out))
    return (df.join(v, df[feature].cast("string") == F.col("_v"), "left").drop("_v")
            .withColumn(out, F.coalesce(F.col(out), F.lit(-1))))


class FeatureScaler(Estimator):
    """``pyspark.ml`` estimator: fits a :class:`FittedTransform` on the rows it is given."""

    def __init__(self, numeric: Sequence[str] = (), categorical: Sequence[str] = ()):
        super().__init__()
        self.numeric = list(numeric)
        self.categorical = list(categorical)

    def _fit(self, dataset: DataFrame) -> "FeatureScalerModel":
        return FeatureScalerModel(FittedTransform.fit(dataset, self.numeric, self.categorical))


class FeatureScalerModel(Model):
    """Applies a fitted transform: z-scored numerics, vocabulary indices and the assembled vector."""

    def __init__(self, fitted: FittedTransform, output: str = "features"):
        super().__init__()
        self.fitted = fitted
        self.output = output

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.fitted.indices(self.fitted.transform(self.fitted.with_vector(dataset, self.output)))
