"""Divide records into shards of nearly equal size by range partitioning.

Records are ordered by the hash of their text, so equal texts lie side by
side.  Keys are sampled in proportion to the size of their records, and the
quantiles of the sample cut the order into ranges.  A range that is overfull,
because one text fills it, is subdivided by record.  Running totals inside the
ranges, and over them, then place every record exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Records that one range should hold, and keys to sample for each range.
RANGE_ROWS, KEYS_PER_RANGE = 500_000, 50

# A group of equal texts stays in one shard if it fills no more of it than this.
WHOLE_GROUP = 0.01


def balanced_shards(records: DataFrame, shards: int, *, id: str = "doc_id", text: str = "text", overhead: int = 8,
                    range_rows: int = RANGE_ROWS) -> DataFrame:
    """``id``, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` (its place in the shard, from 0) of each record.

    The size is the UTF-8 bytes of the text plus ``overhead``; a NULL text has
    none and counts as an empty one.  Shards differ by about one record, or by
    one small group of equal texts.  Rows that repeat an id, and those without
    one, are placed like all others.
    """
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = records.select(F.col(id).alias("id"), (F.octet_length(value) + overhead).cast("long").alias("size"),
                          F.crc32(value).alias("text_crc32"), F.xxhash64(value).alias("key"))
    total = rows.agg(F.sum("size").alias("size"), F.count("*").alias("rows")).first()
    if not total.rows:
        return rows.select(F.col("id").alias(id), "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))

    ranges = max(4 * shards, -(-total.rows // range_rows))
    drawn = rows.where(F.rand(5) * total.size < F.col("size") * ranges * KEYS_PER_RANGE).select("key").toPandas()["key"]
    splitters = np.unique(np.quantile(np.sort(drawn.to_numpy()), np.arange(1, ranges) / ranges, method="lower")) if len(drawn) else np.empty(0, dtype=np.int64)

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, key.to_numpy(), side="right").astype(np.int32))

    rows = rows.withColumn("range", range_of("key"))
    filled = rows.groupBy("range").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).toPandas()
    most = 3 * max(total.size / ranges, 1)
    parts = {int(r.range): int(np.ceil(r["size"] / most)) for _, r in filled.iterrows() if r["size"] > most}
    part = F.lit(0)
    if parts:
        table = F.create_map(*[F.lit(x) for pair in parts.items() for x in pair])
        part = F.pmod(F.xxhash64("id", "size"), F.coalesce(table[F.col("range")], F.lit(1))).cast("int")
    rows = rows.withColumn("part", part)

    place = ["range", "part"]
    before = rows.groupBy(place).agg(F.sum("size").alias("size"), F.count("*").alias("rows")).toPandas().sort_values(place)
    before["bytes_before"], before["rows_before"] = before["size"].cumsum() - before["size"], before["rows"].cumsum() - before["rows"]
    before = records.sparkSession.createDataFrame(before[[*place, "bytes_before", "rows_before"]], "range int, part int, bytes_before long, rows_before long")
    running = Window.partitionBy(*place).orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group = Window.partitionBy(*place, "key")
    rows = rows.join(F.broadcast(before), place)  # one row for each range
    rows = rows.withColumn("end", F.col("bytes_before") + F.sum("size").over(running)).withColumn("rank", F.col("rows_before") + F.count("*").over(running) - 1)
    rows = rows.withColumn("group_end", F.max("end").over(group)).withColumn("group_size", F.sum("size").over(group))
    whole = F.col("group_size") <= WHOLE_GROUP * total.size / shards
    middle = F.when(whole, F.col("group_end") - F.col("group_size") / 2).otherwise(F.col("end") - F.col("size") / 2)
    rows = rows.withColumn("shard", F.least(F.floor(middle * shards / total.size), F.lit(shards - 1)).cast("int"))
    first = rows.groupBy("shard").agg(F.min("rank").alias("first"))
    rows = rows.join(F.broadcast(first), "shard")  # one row for each shard
    return rows.select(F.col("id").alias(id), "size", "text_crc32", "shard", (F.col("rank") - F.col("first")).alias("slot"))
