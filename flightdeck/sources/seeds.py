"""Lookup lists: carrier names and the hub list.

Both are small, fixed-size inputs (tens of rows), read with explicit schemas;
joins against them are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.schemas import CARRIER_SEED, HUB_LIST


def read_carrier_seed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Carrier names from a ``carrier_code,carrier_name`` CSV with a header."""
    return spark.read.schema(CARRIER_SEED).option("header", True).csv(path)


def read_hub_list_csv(spark: SparkSession, path: str) -> DataFrame:
    """The hub list from a CSV with a header in the hub list's column order."""
    return spark.read.schema(HUB_LIST).option("header", True).csv(path)


def seed_lookups(carrier_seed: DataFrame, hub_list: DataFrame) -> DataFrame:
    """Both lookups in one (kind, code, name) relation, values as given."""
    carriers = carrier_seed.select(
        F.lit("carrier").alias("kind"), F.col("carrier_code").alias("code"), F.col("carrier_name").alias("name")
    )
    hubs = hub_list.select(
        F.lit("hub").alias("kind"), F.col("iata_code").alias("code"), F.col("airport_name").alias("name")
    )
    return carriers.unionByName(hubs)


# Expected-result SQL (DuckDB dialect) over the stored tables, used by the tests.
SEED_LOOKUPS_SQL = """
SELECT 'carrier' AS kind, carrier_code AS code, carrier_name AS name FROM carrier_seed
UNION ALL
SELECT 'hub', iata_code, airport_name FROM hub_list
"""
