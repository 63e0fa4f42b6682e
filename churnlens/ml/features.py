"""Model features from the account master.

Every master column except the key, the name, the label and the signup date
becomes a feature. Numbers keep their value, booleans give 1 or 0, and each
text column gives one 0/1 indicator per level except the first level in
code-point order (the baseline). Levels come from the whole master, before the
split; a level seen only later (or a null) encodes as all zeros, like the
baseline. ``churn_flag`` stays a feature by default, although it records past
churn; pass ``exclude=("churn_flag",)`` for a model that does not see it.

The encoding is a fitted MLlib pipeline (string indexers built from the sorted
levels, a one-hot encoder, a vector assembler), so it is saved and reloaded
together with each model. Levels are counted on the executors first: a column with
more than ``MOST_LEVELS``, such as free text, is hashed into ``HASHED_FEATURES`` features, and
the names of its levels never reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import (
    ElementwiseProduct,
    FeatureHasher,
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions.columns import salted_hash

NOT_FEATURES = ("account_id", "account_name", "churned", "signup_date", "churn_risk_score")
LABEL = "churned"
#: Text columns with more levels are hashed into so many features each.
MOST_LEVELS = 10_000
HASHED_FEATURES = 4096
SPLIT_SEED = 42
TEST_SHARE = 0.2


class FeatureSpec:
    """Which master columns feed the model, and the levels of its text columns."""

    def __init__(self, numeric: list[str], categorical: dict[str, list[str]], hashed: Sequence[str] = ()):
        self.numeric = numeric
        self.categorical = categorical  # column -> all levels in code-point order
        self.hashed = list(hashed)  # columns with too many levels to list

    @property
    def names(self) -> list[str]:
        """Feature names in vector order: numbers, ``<column>_<level>`` indicators, ``<column>#<hash>`` ones."""
        names = list(self.numeric)
        for column, levels in self.categorical.items():
            names += [f"{column}_{level}" for level in levels[1:]]
        return names + [f"{column}#{i}" for column in self.hashed for i in range(HASHED_FEATURES)]

    def text_levels(self) -> dict[str, int]:
        """How many features each text column gives."""
        return {c: len(levels) - 1 for c, levels in self.categorical.items()} | dict.fromkeys(self.hashed, HASHED_FEATURES)


def feature_spec(master: DataFrame, exclude: Sequence[str] = ()) -> FeatureSpec:
    """Pick the feature columns from the master's schema and collect text levels.

    Columns with a single level carry no information and are left out. The names of at most
    ``MOST_LEVELS`` levels a column are collected to the Spark driver.
    """
    skip = set(NOT_FEATURES) | set(exclude)
    numeric, text = [], []
    for field in master.schema.fields:
        if field.name in skip:
            continue
        if isinstance(field.dataType, T.StringType):
            text.append(field.name)
        elif isinstance(field.dataType, (T.NumericType, T.BooleanType)):
            numeric.append(field.name)
    categorical: dict[str, list[str]] = {}
    hashed: list[str] = []
    if text:
        counts = {r["column"]: r["count"] for r in _levels(master, text).groupBy("column").count().collect()}
        hashed = [c for c in text if counts.get(c, 0) > MOST_LEVELS]
        text = [c for c in text if c not in hashed]
    if text:
        found: dict[str, list[str]] = {c: [] for c in text}
        for row in _levels(master, text).collect():
            found[row["column"]].append(row["level"])
        for column in text:
            # Python orders str by code point, as Spark orders UTF-8 text.
            ordered = sorted(found[column])
            if len(ordered) > 1:
                categorical[column] = ordered
    return FeatureSpec(numeric, categorical, hashed)


def _levels(master: DataFrame, text: list[str]) -> DataFrame:
    return master.unpivot([], text, "column", "level").where(F.col("level").isNotNull()).distinct()


def encoding_pipeline(spec: FeatureSpec, output: str = "features",
                      spark: SparkSession | None = None) -> PipelineModel:
    """A fitted pipeline that turns master rows into the feature vector ``output``."""
    stages = []
    vec_cols = []
    for column, levels in spec.categorical.items():
        stages.append(StringIndexerModel.from_labels(
            levels[1:], inputCol=column, outputCol=f"{column}__idx", handleInvalid="keep"))
        vec_cols.append(f"{column}__vec")
    hashers = [FeatureHasher(inputCols=[c], outputCol=f"{c}__hash", numFeatures=HASHED_FEATURES) for c in spec.hashed]
    stages += hashers
    assembler = VectorAssembler(inputCols=spec.numeric + vec_cols + [h.getOutputCol() for h in hashers], outputCol=output,
                                handleInvalid="error")
    last = [assembler, *_tree_inputs(spec)]
    if not spec.categorical:
        return PipelineModel(stages + last)
    # The indexer maps the baseline, unseen levels and null to one extra last
    # index; dropping the last category makes all of those encode as zeros.
    encoder = OneHotEncoder(inputCols=[f"{c}__idx" for c in spec.categorical],
                            outputCols=vec_cols, dropLast=True)
    return Pipeline(stages=stages + [encoder, *last]).fit(
        _empty_like(spec, spark or SparkSession.builder.getOrCreate()))


def _tree_inputs(spec: FeatureSpec) -> list[Transformer]:
    """Stages that add ``tree_inputs``: the numbers, and one number for the level of each text column."""
    stages: list[Transformer] = []
    if spec.hashed:
        hashes = [f"IF(`{c}` IS NULL, -1, pmod(xxhash64(`{c}`), {HASHED_FEATURES})) AS `{c}__bucket`" for c in spec.hashed]
        stages.append(SQLTransformer(statement=f"SELECT *, {', '.join(hashes)} FROM __THIS__"))
    columns = [*spec.numeric, *(f"{c}__idx" for c in spec.categorical), *(f"{c}__bucket" for c in spec.hashed)]
    return [*stages, VectorAssembler(inputCols=columns, outputCol="tree_inputs", handleInvalid="error")]


def _empty_like(spec: FeatureSpec, spark: SparkSession) -> DataFrame:
    """The one-hot encoder reads category counts from column metadata only, so it
    is fitted on an empty frame that carries the indexers' metadata."""
    fields = [T.StructField(c, T.DoubleType()) for c in spec.numeric]
    fields += [T.StructField(c, T.StringType()) for c in [*spec.categorical, *spec.hashed]]
    return spark.createDataFrame([], T.StructType(fields))


def is_test(seed: int = SPLIT_SEED, share: float = TEST_SHARE):
    """True for the held-out accounts: hash of ``'split:<seed>:<account_id>'`` below
    ``share * 2**32``. Depends only on the account id."""
    return salted_hash("split", seed, "account_id") < F.lit(float(share * 2 ** 32))


def train_test_split(master: DataFrame, seed: int = SPLIT_SEED, share: float = TEST_SHARE
                     ) -> DataFrame:
    """Every account with ``is_test``."""
    return master.select("account_id", is_test(seed, share).alias("is_test"))


def long_features(encoded: DataFrame, names: list[str], vector: str = "features",
                  value: str = "value") -> DataFrame:
    """One row per account and feature: (account_id, feature, ``value``)."""
    name_array = F.array(*[F.lit(n) for n in names])
    return (encoded.select("account_id", F.posexplode(vector_to_array(vector)).alias("i", "v"))
            .select("account_id", F.element_at(name_array, F.col("i") + 1).alias("feature"),
                    F.col("v").alias(value)))


def fit_standardizer(train: DataFrame, vector: str = "features", output: str = "scaled"
                     ) -> PipelineModel:
    """z-scores from training rows: centre on the mean, divide by the population
    standard deviation (divide by n); a constant feature is only centred.

    MLlib's scaler reports the sample deviation, so it is rescaled by
    sqrt((n - 1) / n); the statistics stay inside the returned pipeline.
    """
    center = StandardScaler(inputCol=vector, outputCol="_centered", withMean=True,
                            withStd=False).fit(train)
    n = train.count()
    factor = ((n - 1) / n) ** 0.5 if n > 1 else 0.0
    inverse = [1.0 / (s * factor) if s * factor > 0 else 1.0 for s in center.std.toArray()]
    scale = ElementwiseProduct(scalingVec=Vectors.dense(inverse), inputCol="_centered",
                               outputCol=output)
    return PipelineModel([center, scale])
