"""Streaming ingestion of delivered lines into a typed line table.

Lines arrive as Parquet files in a landing folder. The stream parses each line once (features
as floats with the sentinel, entity indicators) and appends it to a Parquet table partitioned by
micro-batch and period. A repeated export is an exact copy, so it is found among the stored lines
of its own period, whenever it comes; the stream keeps no state but its source offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from leadspark.config import ENTITY_INDICATORS, LABEL
from leadspark.functions import features as fx
from leadspark.plans.prepare import parsed_feature_map
from leadspark.streaming.batches import store_new_rows

TYPED_COLUMNS = ("rec_id", "partition", "key_value", "loaded_at", "features", *ENTITY_INDICATORS, LABEL)


def typed_lines(raw: DataFrame) -> DataFrame:
    """Raw text lines to typed lines: parsed feature map, indicators and integer label."""
    return raw.select(
        "rec_id", "partition", "key_value", "loaded_at", parsed_feature_map().alias("features"),
        *fx.entity_indicators(), F.col(LABEL).cast("int").alias(LABEL),
    )


def start_line_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    table_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the typed-line stream from ``landing_dir`` into ``table_dir``."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)

    def on_batch(lines: DataFrame, batch_id: int) -> None:
        store_new_rows(lines, batch_id, table_dir, ["rec_id"])

    typed = typed_lines(reader.parquet(landing_dir))
    writer = typed.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_typed_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed line table; the period partition is read back as text."""
    stored = spark.read.parquet(table_dir).withColumn("partition", F.col("partition").cast("string"))
    return stored.select(*TYPED_COLUMNS)
