"""Every query with a DuckDB statement of its result agrees with it, on the smallest tables and on the odd copy."""

import pytest

from cases import SQL_CASES, TABLES
from frames import data_dir, diff_against_sql


@pytest.mark.parametrize("name", sorted(SQL_CASES))
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_query_matches_sql(spark, name, sf):
    fn, sql = SQL_CASES[name]
    base = data_dir(sf)
    df = fn(spark, base)
    assert diff_against_sql(df, sql, base, TABLES, df.columns) is None
