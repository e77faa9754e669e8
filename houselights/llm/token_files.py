"""Store a corpus as files of Huffman-coded token ids, in document order.

Texts are tokenised once and token frequencies are counted over the whole corpus. A single Huffman code is built from
those counts and shared by all tasks. The output folder holds the token files and a Parquet table ``manifest`` with each
file's ``name``, ``n_ids`` and ``start``, the number of ids in all preceding files. Each file is self-contained and has
the following layout, with all numbers little-endian:

    header       "HUFFIDS1", then vocabulary size, ids per block, document count and id count (64 bits each)
    lengths      one byte per vocabulary id: its canonical code length, or 0 if unused
    documents    per document: its id (64 bits), token count (32 bits) and a null flag for the id (8 bits)
    checkpoints  per block: its starting bit offset in the payload (64 bits)
    payload      the codewords, most significant bit first
    checksum     the CRC-32 of all of the above (32 bits)
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from houselights.llm import arrays, frames, task_files
from houselights.llm.batches import pack, rebatch_by_bytes
from houselights.llm.huffman import CanonicalCode, limited_code_lengths
from houselights.llm.tokenizing import broadcast_tokenizer, encoder_for
from houselights.scratch import ScratchWorkspace
from houselights.shipping import ship_package
from houselights.sources.files import Folder

MAGIC = b"HUFFIDS1"
MANIFEST = "manifest"
_HEADER = struct.Struct("<8s4Q")
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("n_tokens", "<u4"), ("id_is_null", "?")]
)
_CHUNK_SCHEMA = (
    "name string, n_ids long, documents binary, ids binary, counts map<int, int>"
)
_FILES_PER_TASK = 8


@dataclass(frozen=True)
class TokenFile:
    """In-memory representation of a token file."""

    code: CanonicalCode
    block_ids: int
    documents: np.ndarray
    checkpoints: np.ndarray
    payload: bytes

    @property
    def n_ids(self) -> int:
        return int(self.documents["n_tokens"].sum())

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(
            MAGIC,
            len(self.code.lengths),
            self.block_ids,
            len(self.documents),
            self.n_ids,
        )
        tables = (self.code.lengths, self.documents, self.checkpoints.astype("<i8"))
        content = b"".join(
            [header, *(table.tobytes() for table in tables), self.payload]
        )
        return content + zlib.crc32(content).to_bytes(4, "little")

    @classmethod
    def from_bytes(cls, content: bytes) -> TokenFile:
        if not content.startswith(MAGIC) or zlib.crc32(content[:-4]) != int.from_bytes(
            content[-4:], "little"
        ):
            raise ValueError("this is no token file, or it is damaged")
        _, vocab_size, block_ids, n_documents, n_ids = _HEADER.unpack_from(content)
        tables, offset = [], _HEADER.size
        for dtype, count in (
            (np.uint8, vocab_size),
            (_DOCUMENT_DTYPE, n_documents),
            ("<i8", -(-n_ids // block_ids)),
        ):
            tables.append(np.frombuffer(content, dtype, count, offset))
            offset += tables[-1].nbytes
        return cls(CanonicalCode(tables[0]), block_ids, *tables[1:], content[offset:-4])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, decoding only the blocks that overlap the range."""
        first_block = start // self.block_ids
        end = min(end, self.n_ids)
        blocks = self.code.decode(
            self.payload,
            self.checkpoints[first_block : -(-end // self.block_ids)],
            self.block_ids,
        )
        return blocks.ravel()[
            start - first_block * self.block_ids : end - first_block * self.block_ids
        ]


@dataclass(frozen=True)
class TokenWriter:
    """Writes each document's token ids followed by ``end_id``.

    Each file holds whole documents totalling about ``file_text_bytes`` of text.
    """

    tokenizer_file: str
    end_id: int
    max_code_bits: int = 20
    block_ids: int = 512
    file_text_bytes: int = 4 << 20

    def write(self, docs: DataFrame, folder: str) -> None:
        """Write the token files and manifest to a new or empty folder.

        A null or empty text is encoded as just ``end_id``. Duplicate rows are kept, rows with the same id are ordered
        by text, and null ids sort last. Empty input produces an empty manifest. A document is never split across tasks
        or files, so its token ids must stay under 2 GB.
        """
        spark = docs.sparkSession
        folder = task_files.create_output_folder(spark, folder)
        with ScratchWorkspace(spark, "token-ids") as workspace:
            chunks = workspace.store(
                self._tokenise(docs, broadcast_tokenizer(spark, self.tokenizer_file))
            )
            code = spark.sparkContext.broadcast(self._global_code(chunks))

            def write_files(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    for row in range(len(batch)):
                        self._write_file(
                            folder, code.value, **batch.slice(row, 1).to_pylist()[0]
                        )
                    yield batch.select(["name", "n_ids"])

            written = workspace.store(
                chunks.drop("counts").mapInArrow(write_files, "name string, n_ids long")
            )
            manifest = frames.with_exclusive_prefix_sum(
                written, "start", F.col("n_ids"), [], ["name"], workspace
            )
            manifest.write.parquet(f"{folder}/{MANIFEST}")

    def _tokenise(self, docs: DataFrame, tokenizer: Broadcast) -> DataFrame:
        """Return one row per output file with its uncompressed ids and their counts. Names sort in document order."""
        rows = docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), frames.valid_utf8_text()
        )
        n_partitions = frames.count_splits(
            docs,
            frames.total_bytes(docs, "text"),
            _FILES_PER_TASK * self.file_text_bytes,
        )
        # A short text prefix spreads rows with the same id without putting full texts in the sampled range bounds.
        by_id, by_prefix, by_text = map(
            F.asc_nulls_last, ("doc_id", F.left("text", F.lit(16)), "text")
        )
        partitioned = rows.repartitionByRange(n_partitions, by_id, by_prefix)
        ordered = partitioned.sortWithinPartitions(by_id, by_text).withColumn(
            "task", F.spark_partition_id()
        )

        def tokenise_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk_index, chunk in enumerate(
                rebatch_by_bytes(batches, "text", self.file_text_bytes)
            ):
                ids, offsets = encoder_for(tokenizer.value).encode(
                    chunk["text"], self.end_id
                )
                fields = (
                    chunk["doc_id"].fill_null(0),
                    np.diff(offsets),
                    chunk["doc_id"].is_null(),
                )
                counts = np.bincount(ids).astype(np.int32)
                used_ids = np.flatnonzero(counts).astype(np.int32)
                yield pa.record_batch(
                    {
                        "name": [
                            f"tokens-{chunk['task'][0].as_py():08d}-{chunk_index:06d}.bin"
                        ],
                        "n_ids": [len(ids)],
                        "documents": [
                            np.rec.fromarrays(fields, _DOCUMENT_DTYPE).tobytes()
                        ],
                        "ids": [ids.astype(np.min_scalar_type(used_ids[-1])).tobytes()],
                        "counts": pa.MapArray.from_arrays(
                            [0, len(used_ids)], used_ids, counts[used_ids]
                        ),
                    }
                )

        return ordered.mapInArrow(tokenise_partition, _CHUNK_SCHEMA)

    def _global_code(self, chunks: DataFrame) -> CanonicalCode:
        """Build the Huffman code from corpus-wide token counts. Collects at most one row per vocabulary id."""
        totals = (
            chunks.select(F.explode("counts"))
            .groupBy("key")
            .agg(F.sum("value").alias("total"))
            .toArrow()
        )
        counts = np.zeros(totals["key"].to_numpy().max(initial=0) + 1, np.int64)
        counts[totals["key"].to_numpy()] = totals["total"].to_numpy()
        return CanonicalCode(limited_code_lengths(counts, self.max_code_bits))

    def _write_file(
        self,
        folder: str,
        code: CanonicalCode,
        name: str,
        n_ids: int,
        documents: bytes,
        ids: bytes,
    ) -> None:
        payload, checkpoints = code.encode(
            np.frombuffer(ids, f"u{len(ids) // n_ids}"), self.block_ids
        )
        token_file = TokenFile(
            code,
            self.block_ids,
            np.frombuffer(documents, _DOCUMENT_DTYPE),
            checkpoints,
            payload,
        )
        with task_files.create_file(f"{folder}/{name}") as file:
            file.write(token_file.to_bytes())


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, corpus offset ``start``, ``n_tokens`` and little-endian uint32 ``ids``."""
    ship_package(spark)
    folder, manifest = Folder(spark, folder).uri(), spark.read.parquet(
        f"{folder}/{MANIFEST}"
    )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with task_files.open_file(f"{folder}/{entry['name']}") as stream:
                file = TokenFile.from_bytes(stream.read())
            offsets = arrays.lengths_to_offsets(file.documents["n_tokens"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        file.documents["doc_id"].copy(),
                        mask=file.documents["id_is_null"].copy(),
                    ),
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pack(
                        file.ids(0, file.n_ids).astype("<u4", copy=False), offsets
                    ),
                }
            )

    n_files = manifest.count()
    n_partitions = max(
        1,
        -(-n_files // _FILES_PER_TASK),
        min(n_files, spark.sparkContext.defaultParallelism),
    )
    return manifest.repartition(n_partitions).mapInArrow(
        read_files, "doc_id long, start long, n_tokens long, ids binary"
    )
