"""Wildcard lookups in the trigram index, checked against a full scan."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from snapweave.folders import Folder
from snapweave.functions.wildcards import Wildcard
from snapweave.plans.search.names import name_index_search
from snapweave.sources.trigram_index import TrigramIndex
from tests.compare import collect_sorted
from tests.tables import make_df, hit, write_tables

# Includes wildcards, regex metacharacters and the index's padding characters.
CHARACTERS = "aaabbA é物🙂\n%_\\.\x02\x03"


def test_index_search_matches_sql_like(spark, warehouse):
    rng = random.Random(0)
    values = [
        "".join(rng.choices(CHARACTERS, k=rng.randint(0, 7))) for _ in range(1500)
    ]
    values += ["ab" * 3000 + "物", None]
    patterns = {
        "",
        "%",
        "_",
        "__",
        "_%",
        "%%",
        "%物",
        "%🙂%",
        "🙂%🙂",
        "%ab%ab%物",
        "unheard",
    }
    for value in rng.sample(values[:1500], 40):
        escaped = [
            f"\\{character}" if character in "%_\\" else character
            for character in value
        ]
        patterns.add(
            "".join(rng.choice([token, token, token, "_", "%"]) for token in escaped)
        )

    df = make_df(
        spark, "source string, value string", [(rng.choice("xy"), v) for v in values]
    )
    index = TrigramIndex(Folder(spark, warehouse))
    index.build(df)
    candidates_df = df.withColumn("pattern", F.explode(F.lit(sorted(patterns))))
    matches_df = candidates_df.where(F.like("value", "pattern")).select(
        "pattern", "source", "value"
    )
    expected = Counter(map(tuple, matches_df.collect()))
    assert collect_sorted(index.search(patterns)) == sorted(
        (*key, n) for key, n in expected.items()
    )


def test_rare_substring_search_skips_unrelated_shards(
    spark, tmp_path, empty_dir, warehouse
):
    target_url = "/page/語x" + "a" * 50_000
    urls = [*(f"/page/{i}" for i in range(400)), target_url, target_url]
    source_dir = write_tables(
        tmp_path, web_events=[hit(1, "2023-01-01", url) for url in urls]
    )
    name_index_search(spark, source_dir, patterns=(), warehouse=warehouse)
    for file in Path(warehouse).rglob("shard=*/*.parquet"):
        if target_url not in pq.ParquetFile(file).read()["value"].to_pylist():
            file.write_bytes(b"deliberately corrupted by the test")

    matching = ("%語%", r"/page/\語\x%")
    non_matching = ("%nowhere%", "%語%a%a%a%a%a%p%")
    result = name_index_search(
        spark, empty_dir, patterns=matching + non_matching, warehouse=warehouse
    )
    assert collect_sorted(result) == [
        (pattern, "url", target_url, 2) for pattern in matching
    ]
    assert name_index_search(
        spark, empty_dir, rebuild=True, warehouse=warehouse
    ).isEmpty()


def test_rejects_pattern_with_trailing_escape():
    assert Wildcard("%a\\\\%").clues() == {"a\\"}
    with pytest.raises(ValueError, match="escapes nothing"):
        Wildcard("a\\")
