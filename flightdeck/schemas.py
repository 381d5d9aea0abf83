"""Fixed schemas of the raw tables and the archive header alias table."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 26 flight columns an archive must supply, in stored order, with their types.
FLIGHT_SOURCE_COLUMNS: list[tuple[str, str]] = [
    ("fl_date", "date"),
    ("year", "int"),
    ("month", "int"),
    ("op_unique_carrier", "string"),
    ("op_carrier_fl_num", "string"),
    ("origin", "string"),
    ("dest", "string"),
    ("crs_dep_time", "int"),
    ("dep_time", "int"),
    ("dep_delay", "double"),
    ("taxi_out", "double"),
    ("taxi_in", "double"),
    ("crs_arr_time", "int"),
    ("arr_time", "int"),
    ("arr_delay", "double"),
    ("cancelled", "double"),
    ("diverted", "double"),
    ("crs_elapsed_time", "double"),
    ("actual_elapsed_time", "double"),
    ("air_time", "double"),
    ("distance", "double"),
    ("carrier_delay", "double"),
    ("weather_delay", "double"),
    ("nas_delay", "double"),
    ("security_delay", "double"),
    ("late_aircraft_delay", "double"),
]

TARGET_COLUMNS: list[str] = [name for name, _ in FLIGHT_SOURCE_COLUMNS]

INT_COLUMNS: list[str] = [n for n, t in FLIGHT_SOURCE_COLUMNS if t == "int"]
DOUBLE_COLUMNS: list[str] = [n for n, t in FLIGHT_SOURCE_COLUMNS if t == "double"]
REQUIRED_CODES: list[str] = ["op_unique_carrier", "origin", "dest"]

# Archive header names accepted for each target column, in priority order.
# Archive vintages differ in naming; the first alias found wins.
HEADER_ALIASES: dict[str, list[str]] = {
    "fl_date": ["FlightDate", "FL_DATE"],
    "year": ["Year", "YEAR"],
    "month": ["Month", "MONTH"],
    "op_unique_carrier": ["Reporting_Airline", "OP_UNIQUE_CARRIER", "UniqueCarrier"],
    "op_carrier_fl_num": ["Flight_Number_Reporting_Airline", "OP_CARRIER_FL_NUM", "FlightNum"],
    "origin": ["Origin", "ORIGIN"],
    "dest": ["Dest", "DEST"],
    "crs_dep_time": ["CRSDepTime", "CRS_DEP_TIME"],
    "dep_time": ["DepTime", "DEP_TIME"],
    "dep_delay": ["DepDelay", "DEP_DELAY"],
    "taxi_out": ["TaxiOut", "TAXI_OUT"],
    "taxi_in": ["TaxiIn", "TAXI_IN"],
    "crs_arr_time": ["CRSArrTime", "CRS_ARR_TIME"],
    "arr_time": ["ArrTime", "ARR_TIME"],
    "arr_delay": ["ArrDelay", "ARR_DELAY"],
    "cancelled": ["Cancelled", "CANCELLED"],
    "diverted": ["Diverted", "DIVERTED"],
    "crs_elapsed_time": ["CRSElapsedTime", "CRS_ELAPSED_TIME"],
    "actual_elapsed_time": ["ActualElapsedTime", "ACTUAL_ELAPSED_TIME"],
    "air_time": ["AirTime", "AIR_TIME"],
    "distance": ["Distance", "DISTANCE"],
    "carrier_delay": ["CarrierDelay", "CARRIER_DELAY"],
    "weather_delay": ["WeatherDelay", "WEATHER_DELAY"],
    "nas_delay": ["NASDelay", "NAS_DELAY"],
    "security_delay": ["SecurityDelay", "SECURITY_DELAY"],
    "late_aircraft_delay": ["LateAircraftDelay", "LATE_AIRCRAFT_DELAY"],
}

_SPARK_TYPES = {
    "date": DateType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
}

FLIGHTS = StructType(
    [StructField(n, _SPARK_TYPES[t]) for n, t in FLIGHT_SOURCE_COLUMNS]
    + [
        StructField("source_file", StringType()),
        StructField("loaded_at", TimestampType()),
    ]
)

WEATHER_DAILY = StructType(
    [
        StructField("airport_iata", StringType()),
        StructField("weather_date", DateType()),
        StructField("temp_max_c", DoubleType()),
        StructField("temp_min_c", DoubleType()),
        StructField("precip_mm", DoubleType()),
        StructField("wind_max_kmh", DoubleType()),
        StructField("weather_code", IntegerType()),
        StructField("loaded_at", TimestampType()),
    ]
)

AIRPORTS = StructType(
    [
        StructField("iata_code", StringType()),
        StructField("airport_name", StringType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("is_hub", BooleanType()),
    ]
)

HUB_LIST = StructType(
    [StructField("list_pos", IntegerType())]
    + [f for f in AIRPORTS.fields if f.name != "is_hub"]
)

LOAD_RUNS = StructType(
    [
        StructField("run_id", LongType()),
        StructField("source_name", StringType()),
        StructField("started_at", TimestampType()),
        StructField("finished_at", TimestampType()),
        StructField("status", StringType()),
        StructField("row_count", LongType()),
        StructField("notes", StringType()),
    ]
)

CARRIER_SEED = StructType(
    [StructField("carrier_code", StringType()), StructField("carrier_name", StringType())]
)

# Shape of one fetched weather file: an array of airport blocks.  Only the
# fields the loader reads are declared; everything else in a block is ignored.
WEATHER_DAILY_ARRAYS = StructType(
    [
        StructField("time", ArrayType(StringType())),
        StructField("temperature_2m_max", ArrayType(DoubleType())),
        StructField("temperature_2m_min", ArrayType(DoubleType())),
        StructField("precipitation_sum", ArrayType(DoubleType())),
        StructField("wind_speed_10m_max", ArrayType(DoubleType())),
        StructField("weather_code", ArrayType(IntegerType())),
    ]
)

WEATHER_PAYLOAD = ArrayType(
    StructType(
        [
            StructField("airport_iata", StringType()),
            StructField("daily", WEATHER_DAILY_ARRAYS),
        ]
    )
)

# Declared keys and required columns of the raw tables.
RAW_REQUIRED: dict[str, list[str]] = {
    "flight_rows": ["fl_date", "op_unique_carrier", "origin", "dest", "loaded_at"],
    "weather_daily": ["airport_iata", "weather_date", "loaded_at"],
    "airports": ["iata_code", "latitude", "longitude", "is_hub"],
    "load_runs": ["run_id", "source_name", "started_at", "status"],
}
