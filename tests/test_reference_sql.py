"""Each query with reference SQL equals it, on the small tables and on the
copy with nulls, repeated rows and repeated keys."""

import pytest

from stockyard import queries
from stockyard.reference_sql import REFERENCE_SQL
from tests.compare import assert_same, duck


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_query_matches_reference_sql(spark, request, name, which):
    base = request.getfixturevalue(which)
    got = getattr(queries, name)(spark, base).collect()
    want = duck(base).execute(REFERENCE_SQL[name]).fetchall()
    assert_same(got, want)
