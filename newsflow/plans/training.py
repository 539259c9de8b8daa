"""Train both section classifiers on the archived corpus and evaluate them on held-out rows.

Plan of a training run:

1. Keep rows with a code and a text; split them 80/20 by a hash of the text.
2. Fit the feature bundle on the training rows (IDF and label dictionary).
3. Transform every row once and persist the features: logistic regression makes up to
   25 passes over them, naive Bayes one, and the evaluation one more.
4. Fit both models, score the test rows with both in one pass, reduce the scores to a
   confusion table and derive all metrics from it.
5. Save the bundle and both models, and append the run's metrics to the log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.operators import metrics as M
from newsflow.plans.features import (
    FeatureBundle,
    FeatureSettings,
    feature_stages,
    labelled_rows,
    text_stages,
    vector_summary,
    with_class_type,
)
from newsflow.plans.models import MODEL_NAMES, LRSettings, load_models, lr_train, nb_train, predict, prediction_columns, save_model
from newsflow.session import ensure_checkpoint_dir
from newsflow.sources.csv import csv_scan


@dataclass
class TrainedModels:
    bundle: FeatureBundle
    models: dict
    features: DataFrame  # every labelled row: features, label and per-row summaries, persisted

    @property
    def train(self) -> DataFrame:
        return self.features.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.features.where(F.col("split") == "test")

    def release(self) -> None:
        self.features.unpersist()


def fit_models(corpus: DataFrame, settings: FeatureSettings = FeatureSettings(),
               lr_settings: LRSettings = LRSettings(), smoothing: float = 1.0,
               models: tuple = ("lr", "nb")) -> TrainedModels:
    """Split, fit the bundle on train rows, then fit the requested models.

    Text is tokenized and hashed once: the hashed rows are persisted, IDF and the label
    dictionary are fitted on their train subset, and the fitted stages are assembled
    into the same pipeline a ``Pipeline.fit`` would give, without two more passes of
    tokenizing over the corpus.
    """
    rows = labelled_rows(corpus, settings).select("line_no", settings.code_col, settings.text_col, "split")
    settings = with_class_type(settings, rows)
    stages = text_stages(settings)
    hashed = (
        PipelineModel(stages=stages).transform(rows)
        .withColumn("tokens", F.size("filtered").cast("int"))
        .drop("words", "filtered", "text_ascii")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    train_hashed = hashed.where(F.col("split") == "train")
    idf, indexer = feature_stages(settings)[-2:]
    idf_model = idf.fit(train_hashed)
    indexer_model = indexer.fit(train_hashed)
    bundle = FeatureBundle(model=PipelineModel(stages=[*stages, idf_model, indexer_model]), settings=settings)
    # The same bundle applied to the hashed rows: only IDF and labels remain to run.
    features = (
        vector_summary(bundle.apply_fitted(hashed))
        .select("line_no", settings.code_col, settings.text_col, "split", "features", "label",
                "tokens", "buckets", "weight_sum")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    features.count()
    hashed.unpersist()
    trained = TrainedModels(bundle=bundle, models={}, features=features)
    add_models(trained, models, lr_settings, smoothing)
    return trained


def add_models(trained: TrainedModels, models: tuple, lr_settings: LRSettings = LRSettings(), smoothing: float = 1.0) -> None:
    """Fit those of ``models`` that ``trained`` does not have yet, on its train rows."""
    if "lr" in models and "lr" not in trained.models:
        trained.models["lr"] = lr_train(trained.train, lr_settings)
    if "nb" in models and "nb" not in trained.models:
        trained.models["nb"] = nb_train(trained.train, smoothing)


def scored_rows(trained: TrainedModels, rows: DataFrame | None = None,
                models: dict | None = None) -> DataFrame:
    """Long form: one row per (test row, model) with label, prediction, probability, score and codes.

    Every model scores the rows in the same pass; an ``explode`` of per-model structs
    then lays the results out one row per model.
    """
    models = models or trained.models
    rows = trained.test if rows is None else rows
    scored = predict(models, rows)
    code = trained.bundle.settings.code_col
    per_model = F.array(*[
        F.struct(
            F.lit(name).alias("model"),
            *prediction_columns(name),
            trained.bundle.code_of(f"{name}_prediction").alias("predicted_code"),
        )
        for name in models
    ])
    return scored.select(
        "line_no", "text", "label", F.col(code).alias("true_code"), F.explode(per_model).alias("m")
    ).select(
        "line_no", "m.model", "text", "label", "m.prediction", "m.probability", "m.score", "true_code",
        "m.predicted_code",
    )


def evaluate(scored: DataFrame) -> DataFrame:
    """Per model: rows, correct, accuracy, error and weighted metrics over the scored rows."""
    return M.summary(M.confusion(scored, ["model"]), ["model"])


def metrics_log(metrics: DataFrame, run_id: str, path: str) -> None:
    """Append one run's metrics as ``(run_id, model, metric, value)``; a re-run run_id is replaced."""
    (M.long_form(metrics.select("model", *M.METRICS), ["model"])
     .withColumn("run_id", F.lit(run_id))
     .select("run_id", "model", "metric", F.col("value").cast("double"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(path))


def read_metrics_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("model string, metric string, value double, run_id string").parquet(path).select("run_id", "model", "metric", "value")


def save_all(trained: TrainedModels, model_folder: str, overwrite: bool = False) -> None:
    """Bundle in ``features/``, classifiers in ``lr/`` and ``nb/``; existing folders only replaced on request."""
    folder = model_folder.rstrip("/")
    trained.bundle.save(f"{folder}/features", overwrite=overwrite)
    for name, model in trained.models.items():
        save_model(model, f"{folder}/{name}", overwrite=overwrite)


def load_all(spark: SparkSession, model_folder: str, models: tuple = MODEL_NAMES) -> tuple[FeatureBundle, dict]:
    folder = model_folder.rstrip("/")
    return FeatureBundle.load(spark, f"{folder}/features"), load_models(folder, models)


def train_classifiers(
    spark: SparkSession,
    corpus_path: str,
    model_folder: str,
    run_id: str,
    *,
    corpus_format: str = "parquet",
    log_path: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Entry point: train on a corpus, save bundle and models, log metrics; returns per-model metrics.

    ``corpus_format`` is ``parquet`` (a table with line_no, code, text) or ``csv`` (the
    headerless archive written by the stream archiver; line numbers are then assigned).
    """
    if corpus_format == "csv":
        corpus = csv_scan(spark, corpus_path).withColumn("line_no", F.monotonically_increasing_id())
    else:
        corpus = spark.read.parquet(corpus_path)
    trained = fit_models(corpus)
    try:
        save_all(trained, model_folder, overwrite=overwrite)
        # The metrics (a few rows) are written to the checkpoint folder so the cached
        # features can be released before returning.
        ensure_checkpoint_dir(spark)
        metrics = evaluate(scored_rows(trained)).checkpoint(eager=True)
        if log_path:
            metrics_log(metrics, run_id, log_path)
    finally:
        trained.release()
    return report_columns(metrics)


def report_columns(m: DataFrame) -> DataFrame:
    return m.select(
        "model", F.col("rows").alias("test_rows"), "correct", "accuracy",
        "weighted_precision", "weighted_recall", "weighted_f1",
    )
