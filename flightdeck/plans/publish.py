"""Publish the warehouse in the catalog, for dashboards and other sessions.

Schema ``raw`` names the stored source tables, ``staging`` has views on them,
and ``analytics`` has the dimensions, the fact and the marts as tables.  Each
publication writes the tables to new folders and then points their names there,
so readers find either the old or the new contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.functions import flags
from flightdeck.operators import marts, star
from flightdeck.operators.staging import STAGED_FLIGHT_COLUMNS
from flightdeck.schemas import REQUIRED_CODES, TARGET_COLUMNS
from flightdeck.session import new_run_dir

RELATIONS_SCHEMA = "schema_name string, relation_name string, kind string, row_count bigint"


def _staged(column: str) -> str:
    if column in REQUIRED_CODES:
        return f"upper(trim({column})) AS {column}"
    return f"coalesce({column}, 0D) AS {column}" if column in ("cancelled", "diverted") else column


# The staging models as views, each after those it reads.  The views and the functions of the same
# models (operators.staging and operators.star) have the same contents.
STAGING_VIEWS = {
    "stg_flights": f"""
        SELECT *, CASE WHEN cancelled = 1 OR arr_delay IS NULL THEN NULL
                       WHEN arr_delay <= {flags.ON_TIME_THRESHOLD_MIN}D THEN 1 ELSE 0 END AS is_on_time
        FROM (SELECT {", ".join(map(_staged, TARGET_COLUMNS))} FROM raw.flights
              WHERE fl_date IS NOT NULL AND {" AND ".join(f"{c} IS NOT NULL" for c in REQUIRED_CODES)})""",
    "stg_weather_daily": f"""
        SELECT *, CASE WHEN precip_mm >= {flags.SEVERE_PRECIP_MM}D OR wind_max_kmh >= {flags.SEVERE_WIND_KMH}D THEN 'severe'
                       WHEN precip_mm >= {flags.ADVERSE_PRECIP_MM}D OR wind_max_kmh >= {flags.ADVERSE_WIND_KMH}D THEN 'adverse'
                       ELSE 'fair' END AS weather_bucket
        FROM (SELECT upper(trim(airport_iata)) AS airport_iata, weather_date, temp_max_c, temp_min_c, coalesce(precip_mm, 0D) AS precip_mm,
                     coalesce(wind_max_kmh, 0D) AS wind_max_kmh, weather_code FROM raw.weather_daily)""",
    "stg_airports": "SELECT upper(trim(iata_code)) AS iata_code, airport_name, city, state, latitude, longitude, is_hub FROM raw.airports",
    "stg_ingestion_runs": """
        SELECT run_id, lower(trim(source_name)) AS source_name, started_at, finished_at, lower(trim(status)) AS status, row_count, notes
        FROM raw.ingestion_runs WHERE source_name IS NOT NULL AND status IS NOT NULL""",
    "int_flights_enriched": f"""
        SELECT {", ".join(f"f.{c}" for c in STAGED_FLIGHT_COLUMNS)},
               {", ".join(f"w.{c} AS {name}" for c, name in star.ORIGIN_WEATHER_COLUMNS.items())},
               coalesce(w.weather_bucket, '{star.UNKNOWN_BUCKET}') AS origin_weather_bucket
        FROM staging.stg_flights f LEFT JOIN staging.stg_weather_daily w ON f.origin = w.airport_iata AND f.fl_date = w.weather_date""",
}

ANALYTICS_TABLES = ("carrier_names", "dim_date", "dim_carrier", "dim_airport", "fct_flights", "mart_carrier_reliability",
                    "mart_airport_ops", "mart_weather_impact", "mart_route_performance")


def _point(spark: SparkSession, name: str, folder: str) -> None:
    """Make a table name stand for the Parquet files in a folder."""
    quoted = folder.replace("\\", "\\\\").replace("'", "\\'")
    if spark.catalog.tableExists(name):
        if spark.table(name).schema == spark.read.parquet(folder).schema:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{quoted}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")  # only the name goes: the files are not the catalog's
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{quoted}'")


def publish_warehouse(spark: SparkSession, raw: dict[str, str], carrier_seed: DataFrame) -> None:
    """Publish all relations from the stored tables.

    ``raw`` gives the Parquet folder or file of ``flights``, ``weather_daily``,
    ``airports`` and ``ingestion_runs``.  Publishing again replaces contents.
    """
    for schema in ("raw", "staging", "analytics"):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{new_run_dir(spark, schema)}'")
    for name, path in raw.items():
        _point(spark, f"raw.{name}", path)
    for name, query in STAGING_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW staging.{name} AS {query}")

    def write(name: str, rows: DataFrame) -> DataFrame:
        folder = new_run_dir(spark, name)
        rows.write.parquet(folder)
        _point(spark, f"analytics.{name}", folder)
        return spark.table(f"analytics.{name}")

    flights = spark.table("staging.stg_flights")
    write("carrier_names", carrier_seed)
    write("dim_date", star.dim_date(flights))
    write("dim_carrier", star.dim_carrier(flights, carrier_seed))
    write("dim_airport", star.dim_airport(flights, spark.table("staging.stg_airports")))
    # Files hold few months each and are sorted by date, so that scans skip most of them.
    fact = star.fact_flights(spark.table("staging.int_flights_enriched"))
    fact = write("fct_flights", fact.hint("rebalance", "year", "month").sortWithinPartitions("fl_date", "origin_airport"))
    for mart in (marts.mart_carrier_reliability, marts.mart_airport_ops, marts.mart_weather_impact, marts.mart_route_performance):
        write(mart.__name__, mart(fact))


def published_relations(spark: SparkSession) -> DataFrame:
    """Schema, name, kind and rows of every published relation, as another session reads them by name."""
    reader = spark.newSession()
    found = []
    for schema, names in (("staging", STAGING_VIEWS), ("analytics", ANALYTICS_TABLES)):
        for name in names:
            kind = "view" if reader.catalog.getTable(f"{schema}.{name}").tableType == "VIEW" else "table"
            found.append((schema, name, kind, reader.table(f"{schema}.{name}").count()))
    return spark.createDataFrame(found, RELATIONS_SCHEMA)
