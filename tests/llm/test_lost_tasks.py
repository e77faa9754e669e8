"""Tests that task failures, such as those caused by executor loss, do not change results or expose partial files."""

import pytest
from pyspark import TaskContext

from houselights.llm import shards, task_files
from houselights.llm.jaccard import JaccardJoin
from houselights.llm.packing import TieredPacker
from houselights.llm.substring_dedup import SubstringDedup
from houselights.llm.suffix_dedup import SuffixArrayDedup
from houselights.llm.token_files import TokenWriter, read_token_files
from tests.llm.corpora import documents, make_skewed_documents, sort_rows

OPERATORS = {
    "jaccard": lambda docs: JaccardJoin(shard_bytes=30_000).deduplicate(docs),
    "suffix array": lambda docs: SuffixArrayDedup(shard_bytes=30_000).clean(docs),
    "substrings": lambda docs: SubstringDedup(shard_bytes=30_000).clean(docs),
    "packing": lambda docs: TieredPacker("byte_bpe_50k.json", 1, shard_bytes=30_000)
    .pack(docs)
    .index(),
}


def fail_first_attempt(func):
    """Wrap ``func`` so that it runs to completion and then raises on each task's first attempt."""

    def wrapper(*args, **kwargs):
        result = func(*args, **kwargs)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is gone")
        return result

    return wrapper


@pytest.mark.parametrize("name", OPERATORS)
def test_shard_task_retries_are_idempotent(spark, monkeypatch, name):
    docs = documents(spark, make_skewed_documents(60))
    per_shard = shards._per_shard
    expected = sort_rows(OPERATORS[name](docs).collect())
    monkeypatch.setattr(
        shards, "_per_shard", lambda *args: fail_first_attempt(per_shard(*args))
    )
    assert sort_rows(OPERATORS[name](docs.repartition(5)).collect()) == expected


def test_token_file_writes_are_idempotent(spark, tmp_path):
    class FlakyTokenWriter(TokenWriter):
        _write_file = fail_first_attempt(TokenWriter._write_file)

    docs = documents(spark, make_skewed_documents(60))
    for writer_cls in (TokenWriter, FlakyTokenWriter):
        writer_cls("word_bpe_49k.json", 2, file_text_bytes=20_000).write(
            docs, str(tmp_path / writer_cls.__name__)
        )
    first_output, second_output = (
        read_token_files(spark, str(output_dir)).collect()
        for output_dir in tmp_path.iterdir()
    )
    assert sorted(first_output) == sorted(second_output) and len(first_output) == 60


def test_partially_written_file_is_not_visible(tmp_path):
    with pytest.raises(ConnectionError), task_files.create_file(
        f"file:{tmp_path}/part.bin"
    ) as file:
        file.write(b"half")
        raise ConnectionError("the executor is gone")
    assert all(path.name.startswith(".") for path in tmp_path.iterdir())
