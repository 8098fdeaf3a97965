"""Every query with reference SQL returns the same rows as DuckDB does.

Run on the smallest sample and on the sample with NULLs, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

import spokestar.queries as q
from spokestar.queries.reference_sql import ORACLE_SQL
from tests.reference import assert_same_bag

# Query name -> library query function of (spark, folder).
QUERIES = {name: getattr(q, name) for name in ORACLE_SQL}


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference(spark, request, folder, name):
    source = request.getfixturevalue(folder)
    assert_same_bag(QUERIES[name](spark, source), source, ORACLE_SQL[name])
