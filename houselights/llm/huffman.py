"""Canonical, length-limited Huffman coding of token ids, with table-based decoding of independent blocks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from houselights.llm import arrays

# A code plus its bit offset within a byte (up to 7) must fit in the decoder's 32-bit read window.
MAX_CODE_BITS = 24
_IDS_PER_BATCH = 1 << 16


def limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge. Unused ids get length 0.

    See Larmore and Hirschberg, "A Fast Algorithm for Optimal Length-Limited Huffman Codes".
    """
    used = np.flatnonzero(counts)
    if not 0 < max_bits <= MAX_CODE_BITS or len(used) > 1 << max_bits:
        raise ValueError(
            f"{len(used)} ids cannot have codes of {max_bits} bits; the most allowed is {MAX_CODE_BITS}"
        )
    used = used[np.argsort(counts[used], kind="stable")]
    packages, leaf_masks = np.zeros(0, np.int64), []
    for _ in range(max_bits):
        items = np.concatenate([counts[used], packages])
        order = np.argsort(items, kind="stable")
        leaf_masks.append(order < len(used))
        packages = items[order[: len(items) // 2 * 2]].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(len(used), 2 * len(used) - 2)
    for is_leaf in reversed(leaf_masks):
        n_leaves = is_leaf[:n_selected].sum()
        lengths[used[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


@dataclass(frozen=True)
class CanonicalCode:
    """A canonical Huffman code, fully defined by its code lengths. Codewords are assigned in (length, id) order."""

    lengths: np.ndarray

    def _table_shares(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids in canonical order, their decoding table entry counts, and the table index width in bits."""
        ids = np.argsort(self.lengths, kind="stable")[np.sum(self.lengths == 0) :]
        bits = int(self.lengths.max())
        return ids, 1 << bits - self.lengths[ids].astype(np.int64), bits

    def encode(self, ids: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Encode ids as an MSB-first bitstream and return it with the bit offset of every ``block_size``-th id."""
        sorted_ids, entry_counts, bits = self._table_shares()
        left_aligned = np.zeros(len(self.lengths), np.uint64)
        left_aligned[sorted_ids] = (
            arrays.lengths_to_offsets(entry_counts)[:-1].astype(np.uint64) << 64 - bits
        )
        lengths = self.lengths[ids]
        if not lengths.all():
            raise ValueError("an id has no code")
        offsets = arrays.lengths_to_offsets(lengths)
        words = np.zeros(offsets[-1] // 32 + 2, np.uint32)
        for batch_start in range(0, len(ids), _IDS_PER_BATCH):
            starts = offsets[:-1][batch_start : batch_start + _IDS_PER_BATCH]
            shifted = left_aligned[ids[batch_start : batch_start + _IDS_PER_BATCH]] >> (
                starts & 31
            ).view(np.uint64)
            run_starts = arrays.run_offsets(starts >> 5)[:-1]
            merged = np.bitwise_or.reduceat(shifted, run_starts)
            word_index = starts[run_starts] >> 5
            words[word_index] |= (merged >> 32).astype(np.uint32)
            words[word_index + 1] |= merged.astype(np.uint32)
        return (
            words.astype(">u4").tobytes()[: -(-offsets[-1] // 8)],
            offsets[:-1:block_size],
        )

    def decode(
        self, payload: bytes, bit_offsets: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode one row of ``block_size`` ids per bit offset. Ids past the end of the payload are undefined.

        Decoding is vectorised across blocks: each step looks up the next bits of every block in the decoding table.
        """
        sorted_ids, entry_counts, bits = self._table_shares()
        table = np.repeat(
            (sorted_ids << 5 | self.lengths[sorted_ids]).astype(np.uint32), entry_counts
        )
        padded = payload + bytes(block_size * bits // 8 + 8)
        byte_windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        entries = np.empty((block_size, len(bit_offsets)), np.uint32)
        positions = bit_offsets.astype(np.int64)
        for step_entries in entries:
            window = byte_windows[positions >> 3] << (positions & 7).astype(np.uint32)
            table.take(window >> 32 - bits, out=step_entries, mode="clip")
            positions += step_entries & 31
        return entries.T >> 5
