"""Featurize arriving records with the saved bundle; IDF weights stay frozen.

This is a plain streaming projection: decode, the bundle's JVM text stages, and an
explode of the sparse TF-IDF entries, written with the exactly-once Parquet sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsflow.plans.features import FeatureBundle, bucket_rows
from newsflow.sources.topics import topic_read
from newsflow.streaming.runner import start
from newsflow.streaming.score import decoded_records

KEYS = ["topic_partition", "record_offset"]


def featurize(records: DataFrame, bundle: FeatureBundle) -> DataFrame:
    """``(topic_partition, record_offset, bucket, weight)`` for every record with text."""
    good = decoded_records(records).where(F.col("text").isNotNull()).select(*KEYS, "text")
    return bucket_rows(bundle.transform(good), "features", "weight", KEYS)


def stream_featurize(spark: SparkSession, source: str, bundle_path: str, output: str, checkpoint: str, *,
                     topic: str = "news-score", max_per_trigger: int = 1000, trigger: str | None = None,
                     kafka: dict | None = None) -> StreamingQuery:
    """Entry point: write the TF-IDF entries of arriving records to ``output``."""
    bundle = FeatureBundle.load(spark, bundle_path)
    stream = topic_read(spark, source, max_per_trigger, topic=topic, kafka=kafka)
    return start(featurize(stream, bundle), checkpoint, trigger=trigger, sink="parquet", path=output)
