"""Every job that has a plain-SQL statement of its result matches it in DuckDB,
on the regular tables and on the copy with nulls, repeats and bad keys."""

from __future__ import annotations

import pytest

from shelfstat import sql_statements
from shelfstat.sources.tables import read_tables

from .conftest import data_dir
from .oracle import assert_same, duck

CASES = sorted(sql_statements.STATEMENTS)


@pytest.fixture(scope="module")
def bundles(spark):
    return {name: (read_tables(spark, data_dir(name)), duck(data_dir(name))) for name in ("sf0.01", "odd")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_sql(bundles, name, folder):
    tables, con = bundles[folder]
    job, sql = sql_statements.STATEMENTS[name]
    assert_same(job(tables), con, sql)
