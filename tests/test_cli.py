"""The command line writes a query's result as Parquet."""

from __future__ import annotations

import os
import tempfile

from flightdeck import queries
from flightdeck.__main__ import main


def test_query_command_writes_parquet(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "dim_date")
    assert main(["query", "dim_date", "--tables", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == queries.dim_date(spark, sf001).count()
