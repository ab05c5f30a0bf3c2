"""Every report with a DuckDB statement returns the same bag of rows as it."""

import pytest

from slotyard import entrypoints
from slotyard.oracle import ORACLE_SQL
from tests.support import assert_same_bag, data_dir, duckdb_rows


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, name, folder):
    path = data_dir(folder)
    result = getattr(entrypoints, name)(spark, path)
    columns, expected = duckdb_rows(path, ORACLE_SQL[name])
    assert result.columns == columns
    assert_same_bag(result.collect(), expected, name)
