"""Tests for registering warehouse tables and querying them by name in Spark SQL."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from snapweave.plans.web.growth import growth_accounting_load
from snapweave.plans.web.sql_report import (
    WEEKLY_BROWSER_STATES_SQL,
    warehouse_sql_report,
)
from snapweave.sources.sql_catalog import SqlCatalog
from snapweave.sources.warehouse import ConstraintViolation, TableSpec, Warehouse
from tests.compare import assert_matches_sql, expected_sql, plan_of, collect_sorted
from tests.tables import make_df

VISITS = TableSpec("visits", "day int, name string", partition_by=("day",))


def test_report_prunes_partitions_and_skips_raw_hits(
    strained_spark, awkward_dir, empty_dir, warehouse
):
    spark = strained_spark
    options = {"database": "weekly", "warehouse": warehouse}
    warehouse_sql_report(spark, awkward_dir, weekday=2, **options)
    growth_accounting_load(spark, empty_dir, day=date(2023, 2, 1), warehouse=warehouse)
    max_date_df = spark.sql("SELECT max(date) FROM weekly.users_growth_accounting")
    assert collect_sorted(max_date_df) == [(date(2023, 2, 1),)]

    for file in Path(warehouse).glob("user*/*=*/*.parquet"):
        if date.fromisoformat(file.parent.name[-10:]).isoweekday() != 7:
            file.write_bytes(b"deliberately corrupted by the test")
    warehouse_sql_report(spark, empty_dir, more_tables=("players",), **options)
    report = spark.table("weekly.weekly_browser_states")
    assert_matches_sql(report, expected_sql(warehouse_sql_report), awkward_dir)
    assert spark.table("weekly.players").isEmpty()

    catalog = SqlCatalog(Warehouse(spark, warehouse), "weekly")
    plan = plan_of(catalog.sql(WEEKLY_BROWSER_STATES_SQL, weekday=0))
    pruning_columns = re.findall(
        r"PartitionFilters: .*?dynamicpruningexpression\((\w+)", plan
    )
    assert set(pruning_columns) == {"active_dt", "date"}


def test_registered_table_reflects_new_data_and_size_statistics(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's a {warehouse"))
    catalog = SqlCatalog(warehouse)
    visits = warehouse.table(VISITS)
    catalog.register(VISITS)
    visits.publish(make_df(spark, VISITS.schema, [(1, "a"), (2, "b")]))
    assert collect_sorted(catalog.sql("SELECT name FROM {database}.visits")) == [
        ("a",),
        ("b",),
    ]
    visits.publish(make_df(spark, VISITS.schema, [(2, "c"), (3, "d")]))
    filtered_df = catalog.sql(
        "SELECT name FROM {database}.visits WHERE day >= :day", day=2
    )
    assert collect_sorted(filtered_df) == [("c",), ("d",)]

    cost_plan = catalog.sql("EXPLAIN COST TABLE {database}.visits").first()[0]
    details = dict(
        collect_sorted(
            catalog.sql("DESC EXTENDED {database}.visits"), "col_name", "data_type"
        )
    )
    size_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert details["Statistics"].startswith(f"{size_bytes} bytes")
    assert "sizeInBytes" in cost_plan and "rowCount" not in cost_plan


def test_store_overwrites_table_atomically(spark, warehouse):
    catalog = SqlCatalog(Warehouse(spark, warehouse))
    catalog.store("numbers", spark.range(3))
    catalog.store(
        "numbers", catalog.sql("SELECT id + 1 AS next FROM {database}.numbers")
    )
    with pytest.raises(PySparkException):
        catalog.store(
            "numbers", catalog.sql("SELECT 1 / (next - 2) AS x FROM {database}.numbers")
        )
    assert collect_sorted(catalog.sql("SELECT next FROM {database}.numbers")) == [
        (1,),
        (2,),
        (3,),
    ]


def test_rejects_conflicting_and_invalid_table_names(spark, tmp_path):
    first, second = (
        SqlCatalog(Warehouse(spark, str(tmp_path / n)), "shared") for n in ("w", "w2")
    )
    first.register(VISITS)
    with pytest.raises(ConstraintViolation, match="already names"):
        second.register(VISITS)
    with pytest.raises(ValueError, match="must be a letter"):
        first.store("x; DROP TABLE visits", spark.range(1))
