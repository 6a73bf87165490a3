"""Test each pipeline stage on synthetic cases, and the pipeline end to end."""

from __future__ import annotations

import subprocess
import sys
from collections import Counter

import numpy as np
import pytest
from pyspark import cloudpickle
from tokenizers import Tokenizer

import corpus_pipeline
from snapweave.llm import (
    jobs,
    language_model,
    packing,
    quality_classifier,
    quality_rules,
    simhash,
)
from snapweave.scratch import materialize
from tests.compare import collect_sorted
from tests.llm import corpus
from tests.tables import make_df

JUNK, COPY, NEAR_COPY, WITH_FOOTER = range(10_000, 10_004)


@pytest.fixture(scope="module")
def outputs(spark, sample_dir) -> list[list[dict]]:
    """Return the input and each stage's output for high-quality samples plus four synthetic cases."""
    high_quality_ids = {
        row["doc_id"]
        for row in corpus.read_sample_table(sample_dir, "labels")
        if row["quality"]
    }
    sample = corpus.read_sample_table(sample_dir, "documents")
    rows = [
        tuple(row.values())[:4] for row in sample if row["doc_id"] in high_quality_ids
    ]
    longest_text = max((row[1] for row in rows), key=len)
    single_line_text = " ".join(reversed(longest_text.split()))
    footer = max(rows[0][1].split("\n"), key=len)
    synthetic_texts = {
        -1: single_line_text,
        JUNK: "$$$ ".join(longest_text.split()),
        COPY: rows[1][1],
        NEAR_COPY: f"{single_line_text} more",
        WITH_FOOTER: f"{single_line_text[:900]}\n{footer}",
    }
    rows += [(doc_id, text, None, None) for doc_id, text in synthetic_texts.items()]
    rows += [(None, None, None, None), (-2, "", None, None), rows[2]]
    docs_df = corpus.with_conflicting_columns(
        corpus.documents(spark, rows), "score", "copy", "n_lines"
    )
    results = [corpus.collect_records(docs_df)]
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, sample_dir)).rows
        results.append(docs_df.toArrow().to_pylist())
    return results


def _texts(rows: list[dict]) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in rows}


def test_stages_preserve_input_columns(outputs):
    extra_columns = list(outputs[0][0].items())[4:]
    assert all(
        list(row.items())[4:] == extra_columns for rows in outputs[:-1] for row in rows
    )


def test_each_stage_removes_only_targeted_content(outputs):
    original, classified, trimmed, deduped, _ = map(_texts, outputs[:-1])
    assert JUNK not in classified
    assert len(classified) >= 0.98 * len(original)
    assert trimmed.keys() == classified.keys()
    assert trimmed[WITH_FOOTER] == original[WITH_FOOTER].split("\n")[0]
    assert len(trimmed[COPY]) < 0.05 * len(original[COPY])
    assert deduped[-1] == original[-1]
    dropped_ids = trimmed.keys() - deduped.keys()
    assert {doc_id for doc_id in dropped_ids if len(trimmed[doc_id] or "") > 50} == {
        NEAR_COPY
    }
    assert len(outputs[3]) == len(deduped)


def test_line_dedup_updates_n_chars(spark, sample_dir):
    docs_df = corpus.documents_from_texts(
        spark, ["a repeated line\none", "a repeated line\ntwo"]
    )
    docs_df = docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    trimmed_df = corpus_pipeline.remove_repeated_lines(spark, docs_df, sample_dir)
    assert trimmed_df.dtypes == docs_df.dtypes
    assert collect_sorted(trimmed_df, "doc_id", "n_chars") == [(0, 19), (1, 3)]


def test_packed_chunks_decode_to_mixed_documents(outputs):
    *_, mixed_rows, chunks = outputs
    copy_counts = Counter(row["doc_id"] for row in mixed_rows)
    assert set(copy_counts.values()) == {1, 2}
    assert (
        Counter(chunk["doc_id"] for chunk in chunks if chunk["start"] == 0)
        == copy_counts
    )
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    for doc_id, text in _texts(mixed_rows).items():
        ids_by_start = {
            chunk["start"]: chunk["ids"]
            for chunk in chunks
            if chunk["doc_id"] == doc_id
        }
        *ids, end_id = np.frombuffer(
            b"".join(ids_by_start[start] for start in sorted(ids_by_start)), "<u4"
        ).tolist()
        assert (tokenizer.decode(ids), end_id) == (text or "", jobs.END_ID)


@pytest.mark.parametrize("rows", [[], corpus.edge_case_rows()], ids=["empty", "odd"])
def test_pipeline_end_to_end(spark, tmp_path, rows):
    corpus.documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = make_df(
        spark, "doc_id bigint, quality int", [(row[0], 1) for row in rows]
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    packed_doc_ids = {
        chunk.doc_id for chunk in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert packed_doc_ids <= {row[0] for row in rows}
    assert len(packed_doc_ids) >= len(rows) / 2


def test_executor_code_unpickles_without_library_installed(tmp_path):
    executor_code = [
        language_model.ModelHead,
        language_model._compute_head_scores,
        packing._pack_pool,
        packing.TextEncoder,
        quality_classifier.passage_features,
        quality_rules._match_language_profiles,
        simhash._build_spanning_forest,
    ]
    load_script = "import pickle, sys; sys.modules['snapweave'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps(executor_code)
    subprocess.run(
        [sys.executable, "-c", load_script], input=pickled, cwd=tmp_path, check=True
    )
