"""Every batch job against its reference SQL run by DuckDB on the same tables."""

import pytest

from compare import assert_same_rows, duck
from paysift.plans import batch
from paysift.plans.reference_sql import REFERENCE_SQL

NAMES = sorted(REFERENCE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_sf001(spark, sf001, name):
    got = getattr(batch, name)(spark, sf001).toPandas()
    want = duck(sf001, REFERENCE_SQL[name])
    assert_same_rows(got, want)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_odd_rows(spark, odd_dir, name):
    got = getattr(batch, name)(spark, odd_dir).toPandas()
    want = duck(odd_dir, REFERENCE_SQL[name])
    assert_same_rows(got, want)
