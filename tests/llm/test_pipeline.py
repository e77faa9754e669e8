"""End-to-end tests for the corpus pipeline, in which each stage consumes the previous stage's output."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from houselights.llm.packing import Packing
from houselights.scratch import materialize
from tests.llm import corpora
from tests.llm.corpora import documents, sort_rows, generate_prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def collect_stage_results(spark, docs):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1] if results else docs, "")))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return [result.collect() for result in results]


def test_removes_low_quality_and_duplicate_text_and_preserves_clean_documents(
    spark, tmp_path
):
    passage = generate_prose(99, 70)
    texts = {doc_id: generate_prose(doc_id, 200) for doc_id in range(30)}
    texts |= {
        30: texts[0].upper(),
        31: None,
        32: texts[1],
        33: corpora.apply_random_edits(texts[2], 0, 2),
    }
    texts |= {
        34: f"{generate_prose(34, 100)} {passage}",
        35: f"{generate_prose(35, 100)}\n{passage}",
    }
    docs = documents(
        spark,
        [
            (n, text, "en", f"source{n % 3}", text and len(text))
            for n, text in texts.items()
        ],
        SCHEMA,
    )
    filtered, deduplicated, trimmed, mixed, pieces = collect_stage_results(spark, docs)

    assert {row.doc_id for row in filtered} == texts.keys() - {30, 31}
    assert {row.doc_id for row in deduplicated} == texts.keys() - {30, 31, 32, 33}
    assert {
        row.doc_id: row.text for row in trimmed if row.text != texts[row.doc_id]
    } == {35: generate_prose(35, 100) + "\n"}
    assert all(row.n_chars == len(row.text) for row in trimmed + mixed)

    total = sum(len(row.text.split()) for row in trimmed)
    word_counts = Counter()
    for row in mixed:
        word_counts[row.source] += len(row.text.split())
    assert word_counts == pytest.approx(
        {"source0": total * 5 / 8, "source1": total * 2 / 8, "source2": total / 8},
        abs=0.5,
    )
    assert sum(piece.length for piece in pieces) == sum(
        len(corpora.encode_token_ids("byte_bpe_50k.json", row.text, 1)) for row in mixed
    )

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert sort_rows(corpus_pipeline.run(spark, str(tmp_path)).collect()) == sort_rows(
        pieces
    )

    corpus_pipeline.write_training_data(spark, str(tmp_path), str(tmp_path / "out"))
    packing = Packing.read(spark, str(tmp_path / "out"))
    output_df = spark.read.parquet(str(tmp_path / "out/documents"))
    token_ids = [
        n for row in packing.sequences.collect() for n in np.frombuffer(row.ids, "<u4")
    ]
    assert Counter(token_ids) == Counter(
        n
        for row in mixed
        for n in corpora.encode_token_ids("byte_bpe_50k.json", row.text, 1)
    )
    assert sort_rows(packing.index().collect()) == sort_rows(pieces) and sort_rows(
        output_df.collect()
    ) == sort_rows(mixed)


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in corpora.make_edge_case_documents()
    ]
    filtered, deduplicated, *_, pieces = collect_stage_results(
        spark, corpora.with_clashing_columns(documents(spark, rows, SCHEMA))
    )
    assert [
        sum(row.doc_id == 5 for row in stage_rows)
        for stage_rows in (filtered, deduplicated)
    ] == [2, 1]
    assert {5, None} <= {piece.doc_id for piece in pieces}


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in corpora.make_edge_case_documents()
    ]
    docs = materialize(corpora.with_clashing_columns(documents(spark, rows, SCHEMA)))
    deduplicated, trimmed, mixed, pieces = (
        stage(spark, docs, "").collect() for _, stage in corpus_pipeline.STAGES[1:]
    )
    for stage_rows in (deduplicated, trimmed):
        assert {(10, None), (11, "")} <= {(row.doc_id, row.text) for row in stage_rows}
    assert Counter(row.text for row in mixed) == Counter(
        row[1] for row in rows if corpora.words(row[1])
    )
    assert (
        len(trimmed)
        == len({(piece.doc_id, piece["copy"]) for piece in pieces})
        == len(rows)
    )


def test_handles_empty_input(spark):
    assert collect_stage_results(spark, documents(spark, [], SCHEMA)) == [[]] * 5
