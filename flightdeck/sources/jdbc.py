"""Bulk export of a table into an external SQL warehouse over JDBC.

Each Spark task opens its own connection and inserts its partition in
batches of ``batch_size`` rows, so the copy is spread over executors and
never passes through the driver.  NULLs are sent as SQL NULLs and column
types map to the database's integer, double, date and timestamp types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_BATCH_SIZE = 10_000


def export_to_sql_warehouse(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                            batch_size: int = DEFAULT_BATCH_SIZE, mode: str = "append",
                            num_partitions: int | None = None) -> None:
    """Write ``df`` to ``table`` at ``url`` in batches.

    ``num_partitions`` caps concurrent connections (the database's limit,
    not Spark's); partitions are coalesced to it without a shuffle.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    writer = out.write.mode(mode).option("batchsize", str(batch_size))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.jdbc(url, table, properties=properties or {})


def read_sql_table(spark: SparkSession, url: str, table: str,
                   properties: dict[str, str] | None = None) -> DataFrame:
    """Read a warehouse table back, for checking an export."""
    return spark.read.jdbc(url, table, properties=properties or {})
