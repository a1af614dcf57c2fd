"""Integration tests for the corpus pipeline."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from claimwright import storage
from claimwright.storage import materialize
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    doc,
    prose,
    table,
)

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="Set TOKENIZER_DIR"
)

BOILERPLATE_LINE = "kata roni kuna"


def test_each_stage_processes_previous_stage_output(spark):
    languages = enumerate(list(SYLLABLES) * 30, 100)
    clean_rows = [
        doc(i, prose(i, 300, lang), lang, f"site {i % 2}") for i, lang in languages
    ]
    boilerplate_rows = [
        doc(i, f"{text}\n{BOILERPLATE_LINE}", lang, source)
        for i, text, lang, source, _ in clean_rows
    ]
    duplicates = [
        doc(i + 100, text.replace(" ", "  "), None) for i, text, *_ in clean_rows[:5]
    ]
    docs = table(spark, boilerplate_rows + duplicates + EDGE_CASE_DOCUMENTS)
    input_dtypes, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""))
        outputs[name] = docs.collect()
    ids = {name: {row.doc_id for row in rows} for name, rows in outputs.items()}

    assert ids["language_id"] == {
        *range(100, 190),
        *range(200, 205),
        *range(9005, 9010),
        None,
    }
    assert {row.lang for row in outputs["language_id"]} == set(SYLLABLES)
    assert len(outputs["line_dedup"]) == len(outputs["language_id"])
    assert set(clean_rows) < {row[:5] for row in outputs["line_dedup"]}
    assert ids["simhash_near_dedup"] == ids["line_dedup"] - set(range(200, 205))
    assert len(outputs["simhash_near_dedup"]) == len(outputs["line_dedup"]) - 6
    assert set() < set(outputs["source_mixing"]) < set(outputs["simhash_near_dedup"])
    assert ids["packing"] == ids["source_mixing"]


def test_run_leaves_no_intermediate_text_in_scratch_directory(
    spark, tmp_path, monkeypatch
):
    scratch = storage.Folder(spark, str(tmp_path / "scratch"))
    monkeypatch.setattr(
        storage, "scratch_folder", lambda _: scratch.temporary_child("step").path
    )
    rows = [
        dict(zip(DOCUMENT_SCHEMA.names, doc(i, prose(i)), strict=True))
        for i in range(20)
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA), tmp_path / "documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
    files = tmp_path.glob("scratch/**/*.parquet")
    stored_columns = {name for file in files for name in pq.read_schema(file).names}
    assert "ids" in stored_columns and "text" not in stored_columns


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    pq.write_table(DOCUMENT_SCHEMA.empty_table(), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
