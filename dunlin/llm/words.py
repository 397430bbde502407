"""Extract words and word shingles from the UTF-8 bytes of a batch of texts, without a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dunlin.llm.arrays import (
    SPLITMIX_GAMMA,
    from_binary,
    splitmix64,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    rolling_hashes,
)

LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class WordOffsets:
    """Byte offsets of the words in a batch of texts.

    `data` holds the texts' bytes, each text terminated by a newline, and `bounds` holds the per-text byte offsets. Word
    `i` is `data[starts[i]:ends[i]]`, and `offsets` groups the words by text. `fold_case` lowercases ASCII letters.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.data, self.bounds = from_binary(
            pc.ascii_lower(terminated) if fold_case else terminated, np.uint8
        )
        is_whitespace = (self.data == 0x20) | (
            (self.data >= 0x09) & (self.data <= 0x0D)
        )
        boundaries = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return self.range_hashes(self.starts, self.ends)

    def range_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range, computed in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = ends - starts
        hashes = splitmix64(
            (uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * SPLITMIX_GAMMA
        )
        long_ranges = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_ranges] - 1) // 8
        block_indices = concat_ranges(1, extra_block_counts)
        block_starts = (
            np.repeat(starts[long_ranges], extra_block_counts) + 8 * block_indices
        )
        extra_blocks = (
            uint64_view[block_starts]
            & LOW_BYTE_MASKS[
                np.minimum(
                    np.repeat(ends[long_ranges], extra_block_counts) - block_starts, 8
                )
            ]
        )
        hashes[long_ranges] += np.add.reduceat(
            splitmix64(extra_blocks ^ splitmix64(block_indices)),
            counts_to_offsets(extra_block_counts)[:-1],
        )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return `width`-word shingle hashes in order, and per-text offsets. A shorter non-empty text has one shingle."""
        padded_offsets = counts_to_offsets(self.counts + width - 1)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], self.counts)] = self.hashes()
        counts = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        return rolling_hashes(padded, width)[
            concat_ranges(padded_offsets[:-1], counts)
        ], counts_to_offsets(counts)

    def text_of_word(self) -> np.ndarray:
        return offsets_to_row_indices(self.offsets)

    def text_of_byte(self, sorted_positions: np.ndarray) -> np.ndarray:
        return offsets_to_row_indices(np.searchsorted(sorted_positions, self.bounds))
