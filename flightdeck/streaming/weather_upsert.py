"""Fetched weather files applied to the stored weather as they land.

Payload files are read as a file stream.  Each micro-batch applies its files
in fetch order (ties by path) as a year upsert against the current weather
version and writes the next version.  The set of files in one batch is
small (one row per fetched file), so only their paths and years reach the
driver; the weather rows stay on executors.  Re-running a batch after a
failure applies the same files to the same starting version, so replays are
harmless; the checkpoint keeps which files were consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from flightdeck.plans.upserts import weather_year_upsert
from flightdeck.plans.warehouse import Warehouse
from flightdeck.sources.weather_json import unnest_weather_days

PAYLOADS = StructType(
    [
        StructField("path", StringType()),
        StructField("year", IntegerType()),
        StructField("fetched_at", TimestampType()),
        StructField("body", StringType()),
    ]
)


def apply_payload_batch(wh: Warehouse, batch: DataFrame) -> int:
    """Apply the files of one batch in fetch order; returns how many were applied."""
    files = batch.select("path", "year", "fetched_at").distinct().orderBy("fetched_at", "path").collect()
    for f in files:
        incoming = unnest_weather_days(batch.where(F.col("path") == f["path"]))
        merged = weather_year_upsert(wh.weather(), incoming, int(f["year"]), f["fetched_at"])
        wh.write_weather(merged)
    return len(files)


def weather_upsert_stream(spark: SparkSession, payloads_dir: str, wh: Warehouse, checkpoint: str,
                          available_now: bool = True):
    """Start the stream; returns the StreamingQuery (already finished when ``available_now``)."""
    payloads = spark.readStream.schema(PAYLOADS).parquet(payloads_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        apply_payload_batch(wh, batch)
        batch.unpersist()

    writer = payloads.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
