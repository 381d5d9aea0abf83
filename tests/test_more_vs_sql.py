"""More queries against SQL that states their expected results."""

from __future__ import annotations

import pytest

from flightdeck import queries
from flightdeck.operators import quality
from flightdeck.plans import upserts
from flightdeck.sources import landing, seeds
from tests.oracle import assert_same, duckdb_result

CASES = [
    ("source_manifest", queries.source_manifest, landing.LATEST_YEAR_MANIFEST_SQL),
    ("seed_lookups", queries.seed_lookups, seeds.SEED_LOOKUPS_SQL),
    ("hub_airport_upsert", queries.hub_airport_upsert, upserts.HUB_AIRPORT_UPSERT_SQL),
    ("raw_constraints", queries.raw_constraints, quality.RAW_CONSTRAINTS_SQL),
    ("source_freshness", queries.source_freshness, quality.SOURCE_FRESHNESS_LATEST_LOAD_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_sql(spark, request, folder, name, query, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same(query(spark, tables_dir), duckdb_result(tables_dir, sql))
