"""Command line for the jobs and queries, for use with ``spark-submit``.

Examples::

    spark-submit --py-files flightdeck.zip flightdeck/__main__.py query mart_carrier_reliability \\
        --tables /data/tables --out /data/out/carriers
    python -m flightdeck load-flights --warehouse /wh --tables /data/tables --folder /landing/drop-01 --year 2024
    python -m flightdeck load-weather --warehouse /wh --tables /data/tables \\
        --payload /landing/weather/hubs_daily_2024.json --year 2024
    python -m flightdeck build --warehouse /wh --tables /data/tables --as-of 2025-01-15T06:00:00

``--tables`` names the folder holding the stored tables (``<name>.parquet``);
``--warehouse`` names the warehouse root the loads and the build write to.
Times are UTC; the load time defaults to now.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import inspect
import sys

from flightdeck import queries
from flightdeck.plans import build, daily, loads
from flightdeck.plans.warehouse import Warehouse
from flightdeck.session import build_session
from flightdeck.sources import landing
from flightdeck.tables import Tables


def _time(text: str | None) -> _dt.datetime:
    if not text:
        return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    return _dt.datetime.fromisoformat(text).replace(tzinfo=None)


def _query_names() -> list[str]:
    return sorted(
        name for name, fn in vars(queries).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == queries.__name__
        and fn.__code__.co_varnames[:2] == ("spark", "tables_dir")
        and fn.__annotations__.get("return") == "DataFrame"
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="flightdeck")
    sub = parser.add_subparsers(dest="command", required=True)

    q = sub.add_parser("query", help="run a named query and write its result as Parquet")
    q.add_argument("name", choices=_query_names())
    q.add_argument("--tables", required=True)
    q.add_argument("--out", required=True)

    lf = sub.add_parser("load-flights", help="load one landing folder's year of archives")
    lf.add_argument("--warehouse", required=True)
    lf.add_argument("--tables", required=True)
    lf.add_argument("--folder", required=True)
    lf.add_argument("--year", type=int, required=True)
    lf.add_argument("--load-time")
    lf.add_argument("--require-weather", action="store_true", help="load nothing unless the year's weather file has been fetched")

    lw = sub.add_parser("load-weather", help="upsert hubs and load one fetched weather file")
    lw.add_argument("--warehouse", required=True)
    lw.add_argument("--tables", required=True)
    lw.add_argument("--payload", required=True)
    lw.add_argument("--year", type=int, required=True)
    lw.add_argument("--load-time")

    b = sub.add_parser("build", help="gate on freshness, build and test the warehouse")
    b.add_argument("--warehouse", required=True)
    b.add_argument("--tables", required=True, help="folder with the carrier seed")
    b.add_argument("--as-of")

    d = sub.add_parser("daily", help="the daily chain for one year")
    d.add_argument("--warehouse", required=True)
    d.add_argument("--tables", required=True)
    d.add_argument("--year", type=int, required=True)
    d.add_argument("--payload", required=True)
    d.add_argument("--load-time")
    d.add_argument("--retries", type=int, default=2)
    d.add_argument("--require-weather", action="store_true", help="stop before loading if the weather file is missing")

    args = parser.parse_args(argv)
    spark = build_session("flightdeck")
    t = Tables(spark, args.tables)

    if args.command == "query":
        getattr(queries, args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)
        return 0
    wh = Warehouse(spark, args.warehouse)
    if args.command == "load-flights":
        landing.require_sources(t.landed_files(), t.weather_payloads(), args.folder, args.year, args.require_weather)
        out = loads.load_flights_year(spark, wh, t.landed_files(), t.archive_lines(), args.folder, args.year,
                                      _time(args.load_time))
    elif args.command == "load-weather":
        out = loads.load_weather_year(spark, wh, t.hub_list(), t.weather_payloads(), args.payload, args.year,
                                      _time(args.load_time))
        out = out.groupBy().count()
    elif args.command == "build":
        out = build.build_warehouse(spark, wh, t.carrier_seed(), _time(args.as_of))
    else:
        out = daily.daily_refresh_run(spark, wh, t.landed_files(), t.archive_lines(), t.weather_payloads(),
                                      t.hub_list(), t.carrier_seed(), args.year, args.payload,
                                      _time(args.load_time), retries=args.retries, require_weather=args.require_weather)
    out.show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
