"""The feature bundle: split, tokens, stop words, hashed counts, IDF and labels as one fitted unit.

Training and scoring must turn text into exactly the same vectors, so everything
that is fitted (IDF weights, the label dictionary) and every setting (bucket count,
stop words, split seed) is saved together and loaded together.

The bundle is an MLlib ``PipelineModel``: ``Tokenizer -> StopWordsRemover ->
HashingTF -> IDF -> StringIndexer``.  All five stages are JVM transformers, so a
scoring plan has no Python evaluation in it.  IDF and the label dictionary are fitted
on training rows only; a code never seen in training gets a null label.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field, replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    SQLTransformer,
    StopWordsRemover,
    StringIndexer,
    StringIndexerModel,
    Tokenizer,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions.text import STOP_WORDS
from newsflow.functions.vectors import vector_entries, vector_parts

NUM_FEATURES = 3000
SPLIT_SEED = 100
TRAIN_PERCENT = 80


@dataclass(frozen=True)
class FeatureSettings:
    num_features: int = NUM_FEATURES
    seed: int = SPLIT_SEED
    train_percent: int = TRAIN_PERCENT
    min_doc_freq: int = 0
    stop_words: list = field(default_factory=lambda: list(STOP_WORDS))
    text_col: str = "text"
    code_col: str = "code"
    # Delete non-ASCII characters before tokenizing, for training and scoring alike.
    ascii_only: bool = False
    # Spark type of the class column; predicted classes are returned in it.
    class_type: str = "int"


# ---------------------------------------------------------------- split


def split_bucket(text: str | Column, seed: int = SPLIT_SEED) -> Column:
    """First 8 hex digits of md5('<seed>:' || text) as an unsigned integer, modulo 100.

    A pure function of the text, so exact copies land together and repartitioning
    changes nothing (unlike ``randomSplit``).
    """
    t = F.col(text) if isinstance(text, str) else text
    digest = F.md5(F.concat(F.lit(f"{seed}:"), t))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def train_test_split(df: DataFrame, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT,
                     text_col: str | None = "text") -> DataFrame:
    """Adds ``bucket`` and ``split`` ('train' or 'test') to every row with non-null text.

    With ``text_col=None`` the split is per row instead, with a seeded uniform draw
    (what ``randomSplit`` does): copies of a text may then fall on both sides, and the
    result depends on how the input is partitioned.
    """
    if text_col is None:
        bucket = F.floor(F.rand(seed) * 100).cast("int")
        df = df.where(F.col("text").isNotNull())
    else:
        bucket = split_bucket(text_col, seed)
        df = df.where(F.col(text_col).isNotNull())
    return (
        df.withColumn("bucket", bucket)
        .withColumn("split", F.when(F.col("bucket") >= train_percent, "test").otherwise("train"))
    )


def labelled_rows(corpus: DataFrame, settings: FeatureSettings = FeatureSettings()) -> DataFrame:
    """Corpus rows usable for training and evaluation: non-null code and text, with their split."""
    return train_test_split(
        corpus.where(F.col(settings.code_col).isNotNull()),
        settings.seed, settings.train_percent, settings.text_col,
    )


# ---------------------------------------------------------------- pipeline


def text_stages(settings: FeatureSettings = FeatureSettings()) -> list:
    """Transformers from text to hashed counts: nothing in them is fitted."""
    stages = []
    source = settings.text_col
    if settings.ascii_only:
        stages.append(SQLTransformer(
            statement=f"SELECT *, regexp_replace({source}, '[^\\\\x00-\\\\x7F]', '') AS text_ascii FROM __THIS__"
        ))
        source = "text_ascii"
    return stages + [
        Tokenizer(inputCol=source, outputCol="words"),
        StopWordsRemover(inputCol="words", outputCol="filtered", stopWords=settings.stop_words,
                         caseSensitive=False, locale="en_US"),
        HashingTF(inputCol="filtered", outputCol="rawFeatures", numFeatures=settings.num_features,
                  binary=False),
    ]


def feature_stages(settings: FeatureSettings = FeatureSettings()) -> list:
    """Text stages, then the two fitted ones: IDF weights and the label dictionary (always last)."""
    return text_stages(settings) + [
        IDF(inputCol="rawFeatures", outputCol="features", minDocFreq=settings.min_doc_freq),
        StringIndexer(inputCol=settings.code_col, outputCol="label_index",
                      stringOrderType="frequencyDesc", handleInvalid="error"),
    ]


@dataclass
class FeatureBundle:
    """A fitted feature pipeline with its settings."""

    model: PipelineModel
    settings: FeatureSettings = field(default_factory=FeatureSettings)

    # -- fitted parts
    @property
    def indexer(self) -> StringIndexerModel:
        return self.model.stages[-1]

    @property
    def labels(self) -> list[str]:
        """Codes as text, position = label."""
        return list(self.indexer.labels)

    @property
    def idf_weights(self) -> list[float]:
        return list(self.model.stages[-2].idf.toArray())

    def label_table(self, spark: SparkSession) -> DataFrame:
        """``(code int, label double)``: one row per class of the fitted model."""
        rows = [(int(c), float(i)) for i, c in enumerate(self.labels)]
        return spark.createDataFrame(rows, "code int, label double")

    def class_table(self, spark: SparkSession) -> DataFrame:
        """``(class string, label double)`` for any class column."""
        return spark.createDataFrame([(c, float(i)) for i, c in enumerate(self.labels)], "class string, label double")

    def code_of(self, prediction: str | Column) -> Column:
        """The class of a predicted label, as a literal lookup (classes are model-sized).

        Classes come back in the type the class column had when the bundle was fitted.
        """
        p = F.col(prediction) if isinstance(prediction, str) else prediction
        codes = F.array(*[F.lit(c) for c in self.labels]).cast(f"array<{self.settings.class_type}>")
        return F.get(codes, p.cast("int"))

    # -- applying
    def transform(self, df: DataFrame) -> DataFrame:
        """Adds words, filtered, rawFeatures, features and ``label`` (null for unseen codes).

        Rows need non-null text.  Without a code column the label stage is skipped and
        ``label`` is null.
        """
        self.indexer.setHandleInvalid("keep")
        return self._labels(self.model.transform(df))

    def apply_fitted(self, hashed: DataFrame) -> DataFrame:
        """IDF and labels only, for rows that already carry ``rawFeatures``."""
        self.indexer.setHandleInvalid("keep")
        out = PipelineModel(stages=self.model.stages[-2:]).transform(hashed)
        return self._labels(out)

    def _labels(self, out: DataFrame) -> DataFrame:
        n = len(self.labels)
        if "label_index" in out.columns:
            # A fresh expression drops the indexer's nominal metadata, which would
            # otherwise announce a phantom class for unseen codes.
            label = F.when(F.col("label_index") < n, F.col("label_index")).cast("double")
            return out.withColumn("label", label).drop("label_index")
        return out.withColumn("label", F.lit(None).cast("double"))

    # -- persistence
    def save(self, path: str, overwrite: bool = False) -> None:
        writer = self.model.write()
        if overwrite:
            writer = writer.overwrite()
        writer.save(f"{path.rstrip('/')}/pipeline")
        spark = SparkSession.getActiveSession()
        s = self.settings
        payload = json.dumps({k: getattr(s, k) for k in s.__dataclass_fields__})
        (spark.createDataFrame([(payload,)], "settings string").coalesce(1)
         .write.mode("overwrite" if overwrite else "errorifexists").text(f"{path.rstrip('/')}/settings"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureBundle":
        model = PipelineModel.load(f"{path.rstrip('/')}/pipeline")
        raw = spark.read.text(f"{path.rstrip('/')}/settings").first()[0]
        return cls(model=model, settings=FeatureSettings(**json.loads(raw)))


def with_class_type(settings: FeatureSettings, df: DataFrame) -> FeatureSettings:
    """``settings`` recording the Spark type of ``df``'s class column."""
    return replace(settings, class_type=dict(df.dtypes)[settings.code_col])


def fit_features(train: DataFrame, settings: FeatureSettings = FeatureSettings()) -> FeatureBundle:
    """Fit IDF and the label dictionary on ``train`` (rows with non-null code and text)."""
    settings = with_class_type(settings, train)
    model = Pipeline(stages=feature_stages(settings)).fit(train)
    return FeatureBundle(model=model, settings=settings)


# ---------------------------------------------------------------- flat views


def bucket_rows(df: DataFrame, vector_col: str, value_name: str, keys: list[str]) -> DataFrame:
    """One row per stored entry of a sparse vector: ``keys..., bucket, <value_name>``."""
    return (
        df.select(*keys, F.explode(vector_entries(vector_col)).alias("e"))
        .select(*keys, F.col("e.bucket").cast("int").alias("bucket"),
                F.col("e.value").alias(value_name))
    )


def vector_summary(features: DataFrame) -> DataFrame:
    """Adds buckets (entries of ``rawFeatures`` with a positive count) and weight_sum (of ``features``)."""
    raw = vector_parts("rawFeatures")
    tfidf = vector_parts("features")
    return (
        features.withColumn("buckets", F.size(F.filter(raw["values"], lambda v: v > 0)).cast("int"))
        .withColumn("weight_sum", F.aggregate(tfidf["values"], F.lit(0.0), lambda a, v: a + v))
    )
