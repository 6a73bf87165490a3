"""Small test corpora. All texts are synthetic, and the low-quality ones are intentional."""

from __future__ import annotations

import random
import re
import string

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.tables import make_df

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that the operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "group",
    "hash",
    "draw",
    "count",
    "batch",
    "original",
    "_parts",
    "a.b",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_COMMON_WORDS = ["the", "of", "and", "to", "in", "a", "is", "it"]
_SYLLABLES = ["ba", "ke", "li", "mo", "nu", "ré", "sa", "ti"]


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int = 120) -> str:
    rng = random.Random(seed)
    sampled_words = (
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.4
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [20, 1, 1])[0] for word in sampled_words
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and long texts, exact and near duplicates, and repeated rows."""
    footer = "All Rights Reserved by nobody"
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "\n\n",
        "one",
        "One  TWO three",
        "ÉCOLE İİ ß",
        "école ii ss",
    ]
    texts += [
        "a\u00a0b\u2003c\x1cd\x85e \x00",
        "🙂" * 10,
        "🙂" * 10 + "\n🙂🙂",
        "日本語の文章。 " * 30,
    ]
    texts += [
        generate_text(0),
        generate_text(0),
        generate_text(0).upper(),
        generate_text(0) + " tail",
        generate_text(1, 40_000),
    ]
    texts += [
        f"{footer}\n{generate_text(2)}\n{footer}",
        f" \t{footer.lower()}\r\n{footer}",
        footer,
    ]
    texts += [
        "spam " * 60,
        "## $$ | <b> & 100% *\n" * 5,
        "x" * 70_000,
        "<|endoftext|> it's  so \n",
    ]
    texts += [generate_text(seed) for seed in range(3, 20)]
    sources = ["web", "web", None, "Books", "～", "🙂"]
    rows = [
        (7 * i - 20, text, None if i % 5 == 0 else "xx", sources[i % 6])
        for i, text in enumerate(texts)
    ]
    rows += [
        (None, f"{footer}\n{generate_text(30)}", "xx", "web"),
        (None, generate_text(31), None, None),
    ]
    rows += [
        (2**63 - 1, generate_text(3), "xx", "web"),
        (rows[25][0], generate_text(32), "xx", "blank"),
    ]
    return [*rows, rows[0], rows[12], rows[17], rows[18]]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, SCHEMA, rows)


def documents_from_texts(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return documents(
        spark, [(doc_id, text, "xx", "web") for doc_id, text in enumerate(texts)]
    )


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with the operators' temporary columns and ``output_columns``."""
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *output_columns)),
    )


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, asserting that the ``CONFLICTING_COLUMNS`` are preserved.

    The operator's input must have been built with ``with_conflicting_columns``.
    """
    assert len(set(df.columns)) == len(df.columns)
    rows = df.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def read_sample_table(sample_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{sample_dir}/{table_name}.parquet").to_pylist()
