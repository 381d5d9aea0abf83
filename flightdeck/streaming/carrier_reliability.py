"""The monthly carrier reliability mart, kept current while flights stream in.

Flights are read as a file stream, staged and joined to the stored weather
(a stream-static left join, exactly as the fact does), then aggregated per
(carrier, month) in Spark's state store.  No watermark is set: late rows for
old months keep updating their month, so no month closes early; the state
holds one row per carrier-month, bounded by carriers x months.  Each
micro-batch rewrites the small mart from the complete aggregate; restarts
resume from the checkpointed offsets and state, so no flight counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.operators import marts, staging, star
from flightdeck.schemas import FLIGHTS


def carrier_reliability_stream(spark: SparkSession, flights_dir: str, weather: DataFrame, mart_path: str,
                               checkpoint: str,
                               max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream; returns the StreamingQuery (already finished when ``available_now``)."""
    reader = spark.readStream.schema(FLIGHTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    flights = reader.parquet(flights_dir)
    fact = star.fact_flights(
        star.flights_enriched(staging.stage_flights(flights), staging.stage_weather_daily(weather))
    )
    mart = marts.mart_carrier_reliability(fact)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(mart_path)

    writer = (
        mart.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_mart(spark: SparkSession, mart_path: str) -> DataFrame:
    return spark.read.parquet(mart_path)
