"""flightdeck: airline on-time and hub-weather analytics on Spark.

The package turns landed monthly on-time archives and fetched daily hub weather
into a star schema and monthly marts, with audited, idempotent loads and data
tests along the way.  Every operator is a function from DataFrames to
DataFrames; I/O lives at the edges (``sources`` and ``plans``).

Layout
------
``functions``  column expressions shared by several operators
``sources``    readers for landed files, archive lines, weather JSON and seeds
``operators``  staging, star schema, marts, reports, data tests, analytics
``plans``      jobs that write tables: loads, upserts, warehouse build, daily chain
``streaming``  Structured Streaming versions of the loads and of one mart
``queries``    one function per named query, taking ``(spark, tables_dir)``
``schemas``    fixed schemas of the raw tables and the header alias table
``session``    session settings for scale and the shared checkpoint folder
``tables``     access to the stored tables of one folder

``python -m flightdeck`` runs queries and jobs from the command line.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
