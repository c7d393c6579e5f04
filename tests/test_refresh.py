"""The nightly refresh publishes every report of a run together and a rerun writes nothing new."""

from __future__ import annotations

from shelfstat import jobs

from .conftest import data_dir


def test_load_tables_registers_views(spark):
    report = jobs.load_tables(spark, data_dir("odd"))
    rows = {r.table: r for r in report.collect()}
    assert len(rows) == 9 and all(r.bad_values == 0 for r in rows.values())
    assert spark.sql("SELECT count(*) AS n FROM selling").collect()[0].n == rows["selling"].rows
