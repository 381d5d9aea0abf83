"""Intermediate tables in the shared folder that the cluster names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flightdeck.session import new_run_dir


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to a new folder under the checkpoint folder and read them back.

    A lost executor then costs a reread, not a recomputation, and later steps
    read only the columns they need.  The folder stays, as results read it.
    """
    path = new_run_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
