"""Helpers for comparing job results against DuckDB and inspecting query plans."""

from __future__ import annotations

import importlib
import importlib.util
import re
from collections.abc import Iterator
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from snapweave.catalog import Job


def expected_sql(job: Job) -> str | None:
    """Return the job's reference query from its companion ``_sql`` module, if there is one."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


def run_sql(sql: str, source_dir: str) -> pa.Table:
    """Run a query in an in-process DuckDB with the raw tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            if path.stem in sql:
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
                )
        return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [f.name for f in actual.schema if pa.types.is_floating(f.type)]
    sort_columns = [
        name for name in actual.column_names if name not in float_columns
    ] + float_columns
    sort_keys = [(name, "ascending") for name in sort_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in sort_columns:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            for actual_row, expected_row in zip(
                actual.to_pylist(), expected.to_pylist()
            ):
                assert (
                    actual_row[name] == expected_row[name]
                ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, source_dir: str) -> None:
    assert_same_table(df.toArrow(), run_sql(sql, source_dir))


def sql_rows(sql: str, source_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, source_dir).to_pylist()]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in ascending order with nulls first, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def plan_of(rows: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def count_shuffles(rows: DataFrame) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan_of(rows), re.MULTILINE))


def get_shuffle_subplans(rows: DataFrame) -> list[str]:
    """Return the physical plan subtree rooted at each shuffle exchange."""

    def iter_shuffle_subplans(node) -> Iterator[str]:
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.initialPlan()
        if node.nodeName() == "Exchange":
            yield node.toString()
        for i in range(node.children().size()):
            yield from iter_shuffle_subplans(node.children().apply(i))

    return list(iter_shuffle_subplans(rows._jdf.queryExecution().executedPlan()))
