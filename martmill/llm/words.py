"""Dictionary-encode texts as arrays of word ids, in blocks of a few megabytes.

Words are delimited by space, tab, line feed, vertical tab, form feed and carriage return.
Expensive operations run once per distinct word in a block, and results are looked up by word id.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martmill.llm.arrays import lengths_to_offsets, slices_by_size

BLOCK_BYTES = 2 << 20

# Per-row overhead added to each text's size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 256


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. Text `i` consists of `distinct[ids[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def total(self, word_values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum values over the words of each text, given one integer per distinct word."""
        return self.total_by_place(np.asarray(word_values)[self.ids])

    def total_by_place(self, position_values: np.ndarray) -> np.ndarray:
        """Sum values over the words of each text, given one integer per position in `ids`."""
        return np.diff(lengths_to_offsets(position_values)[self.offsets])


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts into dictionary-encoded words. Texts must be non-null."""
    parts = pc.ascii_split_whitespace(texts)
    return dictionary_encode_parts(parts, pc.not_equal(parts.flatten(), ""))


def dictionary_encode_parts(parts: pa.ListArray, mask: pa.BooleanArray) -> EncodedWords:
    """Dictionary-encode the parts of each text, such as words or lines, selected by `mask`."""
    encoded = parts.flatten().filter(mask).dictionary_encode()
    offsets = lengths_to_offsets(np.asarray(mask))[parts.offsets.to_numpy()]
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts, about `block_bytes` bytes per slice. Texts must be non-null."""
    return slices_by_size(pc.binary_length(texts).to_numpy() + _ROW_BYTES, block_bytes)


def iter_row_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks with about `block_bytes` bytes in the `text` column."""
    return (
        batch[block]
        for batch in batches
        for block in iter_text_blocks(batch["text"], block_bytes)
    )
