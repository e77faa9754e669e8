"""Tests that null and duplicate ids do not cause shard skew and that operator results are independent of sharding."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark import TaskContext

from houselights.llm.jaccard import JaccardJoin
from houselights.llm.packing import TieredPacker
from houselights.llm.shards import SHARDS_PER_TASK, Shards
from houselights.scratch import materialize
from tests.llm import corpora
from tests.llm.corpora import documents, sort_rows, generate_prose
from tests.llm.test_repeats import PARAMETRIZE_DEDUP_KINDS

SHARD_BYTES = 10_000


def make_skewed_id_documents():
    """Return rows in roughly equal thirds: null ids, duplicates of a single row, and distinct ids."""
    texts = [text for _, text in corpora.make_skewed_documents(200)]
    null_id_rows = [(None, text) for text in (*texts[:100], None, "")]
    return [*null_id_rows, *[(7, generate_prose(9, 70))] * 100, *enumerate(texts[100:])]


def test_splits_skewed_ids_into_balanced_shards_in_corpus_order(
    spark, large_table_plans
):
    rows = [*make_skewed_id_documents(), *[(8, None)] * 2000]
    sharded = Shards.of(
        corpora.with_clashing_columns(documents(spark, rows)), SHARD_BYTES
    )
    assignments = sort_rows(sharded.rows.select("doc_id", "text", "shard").collect())
    assert [row[:2] for row in assignments] == sort_rows(rows)
    bytes_by_shard = Counter()
    for _, text, shard in assignments:
        bytes_by_shard[shard] += len((text or "").encode()) + 32
    assert (
        max(bytes_by_shard.values()) < 2 * SHARD_BYTES
        and max(bytes_by_shard) == sharded.count - 1
    )
    null_id_shards = [shard for doc_id, _, shard in assignments if doc_id is None]
    assert null_id_shards == sorted(null_id_shards)


@PARAMETRIZE_DEDUP_KINDS
def test_removes_repeated_substrings_with_skewed_ids(spark, check, kind):
    check(spark, make_skewed_id_documents(), kind(shard_bytes=SHARD_BYTES))


def test_removes_near_duplicates_with_skewed_ids(spark):
    rows = sort_rows(make_skewed_id_documents())
    texts = [corpora.words((text or "").lower()) for _, text in rows]
    shingles = [set(zip(*(words[start:] for start in range(5)))) for words in texts]
    _, component_ids = corpora.brute_force_components(
        len(rows),
        lambda a, b: shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b]),
    )
    deduplicated_df = JaccardJoin(shard_bytes=SHARD_BYTES).deduplicate(
        documents(spark, rows)
    )
    assert sort_rows(deduplicated_df.collect()) == [
        rows[index] for index in sorted(set(component_ids))
    ]


def test_packing_numbers_duplicate_ids_consecutively_across_shards(spark):
    rows = sort_rows(make_skewed_id_documents())
    tokenizer_file = "byte_bpe_50k.json"
    pieces = (
        TieredPacker(tokenizer_file, 1, shard_bytes=SHARD_BYTES)
        .pack(documents(spark, rows))
        .index()
    )
    id_counts, expected = Counter(), []
    for doc_id, text in rows:
        expected.append(
            (
                doc_id,
                id_counts[doc_id],
                len(corpora.encode_token_ids(tokenizer_file, text, 1)),
            )
        )
        id_counts[doc_id] += 1
    assert (
        sort_rows(pieces.groupBy("doc_id", "copy").sum("length").collect()) == expected
    )


@pytest.mark.parametrize("tasks", [10, 20])
def test_task_count_scales_with_shard_count(spark, tasks):
    docs = materialize(
        spark.range(tasks * SHARDS_PER_TASK * 10).selectExpr(
            "id AS doc_id", "repeat('x', 100) AS text"
        )
    )
    sharded = Shards.of(docs, 1000)
    sizes_df = sharded.map(
        lambda shard: shard[:1].append_column("rows", [[len(shard)]]),
        "shard long, rows long",
    )
    task_rows_df = sharded.map_with(
        sizes_df,
        lambda shard, size: pa.table(
            {"task": [TaskContext.get().partitionId()], "rows": size["rows"]}
        ),
        "task long, rows long",
    )
    assert tuple(
        task_rows_df.selectExpr("count(DISTINCT task)", "sum(rows)").first()
    ) == (tasks, docs.count())
