"""Training, saving, reloading and scoring the churn models.

Each fitted pipeline (feature encoding included) is stored with its hold-out AUC in a
committed run, marked with the inputs that it was trained on. A job that needs a model takes
the stored one for the present inputs and settings, and fits that model alone if there is none,
so one set of inputs is fitted once however many reports read its scores. Before that the master
is stored, if it wasn't: training and scoring go over it several times.
"""

from __future__ import annotations

import dataclasses
import hashlib
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.ml import features as feats
from churnlens.ml.models import MODEL_NAMES, TrainedModels, TrainingSettings, fit_boosted, probability, score, train_models
from churnlens.plans.build import current_master, input_fingerprint, report_master, results_store
from churnlens.plans.jobs import account_snapshots
from churnlens.session import dataset_root
from churnlens.sources.raw import drop_copies, read_raw, table_path
from churnlens.sources.store import Run, RunStore

SCORED_COLUMNS = ("account_id", "churned", "churn_risk_score")
DASHBOARD_MODEL = "gradient_boosted_trees"
#: The standard models without the feature that records past churn.
BEHAVIOUR_ONLY = TrainingSettings(exclude=("churn_flag",))


def model_part(name: str, settings: TrainingSettings | None = None) -> str:
    """Where a run keeps the model ``name``: models with other settings never take its place."""
    values = dataclasses.asdict(settings or TrainingSettings())
    values.pop("models")  # which others were fitted with it doesn't matter
    return f"models/{hashlib.sha1(repr(sorted(values.items())).encode()).hexdigest()[:12]}/{name}"


def save_models(run: Run, trained: TrainedModels, settings: TrainingSettings) -> None:
    """Write the fitted pipelines, AUCs and coefficients into ``run`` (not committed)."""
    for metrics in trained.metrics:
        name = metrics[0]
        part = model_part(name, settings)
        trained.pipelines[name].write().save(run.path(f"{part}/pipeline"))
        auc = run.spark.createDataFrame([metrics], "model string, auc double, n_train bigint, n_test bigint")
        run.write_table(auc.coalesce(1), f"{part}/auc")
        if name == "logistic_regression":
            weights = run.spark.createDataFrame(trained.coefficients, "feature string, coefficient double")
            run.write_table(weights.coalesce(1), f"{part}/coefficients")


def trained_runs(spark: SparkSession, raw_dir: str, names: Sequence[str] = MODEL_NAMES,
                 settings: TrainingSettings | None = None, retrain: bool = False) -> dict[str, Run]:
    """The run that holds each model for the present inputs. Those missing are trained, with ``retrain`` all."""
    settings = settings or TrainingSettings()
    store, inputs = results_store(spark, raw_dir), input_fingerprint(spark, raw_dir)
    found = {n: None if retrain else store.latest(model_part(n, settings), inputs) for n in names}
    missing = tuple(n for n, run in found.items() if run is None)
    if missing:
        master = current_master(spark, raw_dir)
        run = store.begin()
        trained = train_models(master, dataclasses.replace(settings, models=missing))
        save_models(run, trained, settings)
        run.commit(inputs)
        found |= dict.fromkeys(missing, run)
    return found


def load_pipeline(run: Run, name: str = DASHBOARD_MODEL, settings: TrainingSettings | None = None) -> PipelineModel:
    return PipelineModel.load(run.path(f"{model_part(name, settings)}/pipeline"))


# ---------------------------------------------------------------- jobs

def train_churn_models(spark: SparkSession, raw_dir: str, settings: TrainingSettings | None = None,
                       retrain: bool = False) -> DataFrame:
    """Hold-out ROC AUC of the three models: (model, auc, n_train, n_test)."""
    runs = trained_runs(spark, raw_dir, settings=settings, retrain=retrain)
    paths = [run.path(f"{model_part(name, settings)}/auc") for name, run in runs.items()]
    return spark.read.parquet(*paths).orderBy("model")


def train_churn_models_without_churn_flag(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The same for models that don't see ``churn_flag``: what behaviour alone tells."""
    return train_churn_models(spark, raw_dir, BEHAVIOUR_ONLY)


def scored_master(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The master with ``churn_risk_score`` from the boosted model.

    Reads the scores that a refresh or :func:`score_accounts` stored for the present
    inputs, unless the model was trained anew since; otherwise scores the master lazily.
    """
    run = trained_runs(spark, raw_dir, [DASHBOARD_MODEL])[DASHBOARD_MODEL]
    stored = results_store(spark, raw_dir).latest("scored", input_fingerprint(spark, raw_dir))
    if stored and stored.run_id >= run.run_id:
        return spark.read.parquet(stored.path("scored"))
    return score(load_pipeline(run), report_master(spark, raw_dir))


def score_accounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Score every account with the boosted model and store master plus score.

    The scored table is a part of its own, apart from the master, which is left unchanged.
    """
    model = trained_runs(spark, raw_dir, [DASHBOARD_MODEL])[DASHBOARD_MODEL]
    inputs = input_fingerprint(spark, raw_dir)
    run = results_store(spark, raw_dir).begin()
    stored = run.write_table(score(load_pipeline(model), report_master(spark, raw_dir)), "scored")
    run.commit(inputs)
    return stored.select(*SCORED_COLUMNS)


def saved_model_rescore(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reload the saved boosted pipeline in a fresh session, without refitting, and
    rescore every account, as a restarted service would."""
    run = trained_runs(spark, raw_dir, [DASHBOARD_MODEL])[DASHBOARD_MODEL]
    session = spark.newSession()
    return score(load_pipeline(run), report_master(session, raw_dir)).select("account_id", "churn_risk_score")


def _test_predictions(spark: SparkSession, raw_dir: str, model: str) -> DataFrame:
    run = trained_runs(spark, raw_dir, [model])[model]
    master = report_master(spark, raw_dir).where(feats.is_test())
    scored = load_pipeline(run, model).transform(master)
    return scored.select("account_id", probability(scored).alias("probability"))


def fit_gradient_boosted_trees(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Class-1 probability of the boosted model for each held-out account."""
    return _test_predictions(spark, raw_dir, "gradient_boosted_trees")


def fit_random_forest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Class-1 probability of the random forest for each held-out account."""
    return _test_predictions(spark, raw_dir, "random_forest")


def fit_logistic_regression(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weights of the L2 logistic regression on z-scored features, plus the intercept."""
    name = "logistic_regression"
    run = trained_runs(spark, raw_dir, [name])[name]
    return spark.read.parquet(run.path(f"{model_part(name)}/coefficients"))


def encode_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Model features per account in long form: (account_id, feature, value)."""
    master = report_master(spark, raw_dir)
    # The levels need only the account text columns; the rest of the plan is
    # pruned away for that step.
    spec = feats.feature_spec(master)
    encoded = feats.encoding_pipeline(spec, spark=spark).transform(master)
    return feats.long_features(encoded, spec.names)


def standardize_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """z-scores of every feature from training-account statistics: (account_id, feature, z)."""
    master = report_master(spark, raw_dir)
    spec = feats.feature_spec(master)
    encoded = feats.encoding_pipeline(spec, spark=spark).transform(master)
    scaler = feats.fit_standardizer(encoded.where(~feats.is_test()))
    return feats.long_features(scaler.transform(encoded), spec.names, vector="scaled",
                               value="z")


def train_test_split(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every account with ``is_test``: a repeatable fifth held out by key hash."""
    accounts = drop_copies(read_raw(spark, table_path(raw_dir, "accounts"), "accounts"),
                           "accounts", [])
    return feats.train_test_split(accounts)


FORECAST_KEYS = ("snapshot_date", "account_id", "churned_next_90d")


def churn_forecast(spark: SparkSession, raw_dir: str, train_until: str = "2025-09-30",
                   settings: TrainingSettings | None = None) -> DataFrame:
    """Which customers will leave within 90 days: (snapshot_date, account_id, churned_next_90d, probability).

    The boosted model learns from the quarter ends up to ``train_until`` and judges the later
    ones, so its skill can be measured on accounts as they stood before anything was known.
    The pipeline and the forecast are stored in one run.
    """
    settings = settings or TrainingSettings()
    run = RunStore(spark, f"{dataset_root(spark, raw_dir)}/forecast").begin()
    snapshots = run.write_table(account_snapshots(spark, raw_dir), "snapshots")
    inputs = [c for c in snapshots.columns if c not in FORECAST_KEYS]
    past = snapshots.where(F.col("snapshot_date") <= F.lit(train_until).cast("date"))
    past = past.withColumn("label", F.col("churned_next_90d").cast("double"))
    assembler = VectorAssembler(inputCols=inputs, outputCol="tree_inputs")
    pipeline = PipelineModel([assembler, fit_boosted(assembler.transform(past), feats.FeatureSpec(inputs, {}), settings)])
    pipeline.write().save(run.path("pipeline"))
    judged = pipeline.transform(snapshots.where(F.col("snapshot_date") > F.lit(train_until).cast("date")))
    stored = run.write_table(judged.select(*FORECAST_KEYS, probability(judged).alias("probability")), "forecast")
    run.commit()
    return stored
