"""Schema discovery and column pruning for graph properties."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from snapweave.plans.games.graph_model import EDGES
from snapweave.sources import property_columns
from snapweave.sources.property_columns import PropertyColumns
from snapweave.sources.warehouse import Warehouse
from tests.compare import collect_sorted
from tests.tables import get_file_mtimes, make_df

OBJECTS = [
    '{"n": 1, "a.b": "x", "_own": 5, "N": 2}',
    '{"n": -2.5e300, "list": [1], "nested": {"n": 9}}',
    '{"n": "7", "flag": true}',
    '{"n": null}',
    "{}",
    "[1]",
    None,
]


def _store_properties(
    tables: Warehouse, edge_type: str, *payloads: str | None
) -> PropertyColumns:
    rows = [
        (str(n), "player", "1", "game", edge_type, payload)
        for n, payload in enumerate(payloads)
    ]
    edges = make_df(tables.folder.spark, EDGES.schema, rows).coalesce(1)
    tables.table(EDGES).publish(edges, edge_type)
    return PropertyColumns(tables, EDGES)


@pytest.mark.parametrize("most_columns", [1, 100])
def test_discovers_and_reads_arbitrary_names_and_types(
    spark, warehouse, monkeypatch, most_columns
):
    monkeypatch.setattr(property_columns, "MOST_COLUMNS", most_columns)
    properties = _store_properties(Warehouse(spark, warehouse), "plays_in", *OBJECTS)
    assert collect_sorted(properties.catalog().drop("edge_type")) == [
        ("N", "number", 1, 2.0, 2.0),
        ("a.b", "string", 1, None, None),
        ("flag", "boolean", 1, None, None),
        ("list", "array", 1, None, None),
        ("n", "null", 1, None, None),
        ("n", "number", 2, -2.5e300, 1.0),
        ("n", "string", 1, None, None),
        ("nested", "object", 1, None, None),
    ]
    assert ("_own",) in collect_sorted(properties.catalog(private=True), "property")
    values = properties.read(
        "plays_in", n="int", N="int", list="array<int>", **{"a.b": "string"}
    )
    assert [row[5:] for row in collect_sorted(values)] == [
        (1, 2, None, "x"),
        (None, None, [1], None),
        (7, None, None, None),
        *[(None, None, None, None)] * 4,
    ]


def test_reading_one_property_prunes_other_columns(spark, warehouse):
    tables = Warehouse(spark, warehouse)
    payloads = (f'{{"pts": {n}, "note": "text {n}"}}' for n in range(50))
    properties = _store_properties(tables, "plays_in", *payloads)
    properties.catalog()
    (file,) = Path(warehouse).rglob("rows/*.parquet")

    # Deliberately corrupt the note and JSON column chunks, and regenerate the file's checksum.
    content = bytearray(file.read_bytes())
    row_group = pq.ParquetFile(file).metadata.row_group(0)
    columns = {
        chunk.path_in_schema: chunk
        for chunk in map(row_group.column, range(row_group.num_columns))
    }
    for path, column in columns.items():
        if path.startswith(("p_note.", "properties")):
            start = column.dictionary_page_offset or column.data_page_offset
            size = column.total_compressed_size
            content[start : start + size] = b"\xff" * size
    target_path = tables.folder / str(file.relative_to(warehouse))
    stream = target_path._file_system.create(target_path._location)
    stream.write(content)
    stream.close()

    assert columns["p_pts.typed_value"].physical_type == "INT64"
    assert collect_sorted(properties.read("plays_in", pts="int"), "pts") == [
        (n,) for n in range(50)
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        properties.read("plays_in", note="string").collect()


def test_refreshes_only_changed_edge_types(spark, warehouse):
    tables = Warehouse(spark, warehouse)
    unchanged_path = f"{warehouse}/edges_properties/plays_for"
    assert PropertyColumns(tables, EDGES).catalog().isEmpty()
    _store_properties(tables, "plays_in", '{"pts": 1}')
    _store_properties(tables, "plays_for", '{"pts": 2}').catalog()
    before = get_file_mtimes(unchanged_path)
    catalog = _store_properties(tables, "plays_in", '{"pts": 3}').catalog()
    assert collect_sorted(catalog, "edge_type", "max_value") == [
        ("plays_for", 2.0),
        ("plays_in", 3.0),
    ]
    assert get_file_mtimes(unchanged_path) == before
