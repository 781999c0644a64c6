"""Document-level quality signals for separating prose from low-quality text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from martmill.llm.arrays import (
    run_start_mask,
    from_byte_buffer,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from martmill.llm.frames import with_text_columns
from martmill.llm.words import EncodedWords, dictionary_encode_parts, split_words

SIGNALS = {
    "n_words": "words",
    "n_distinct_words": "different words",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_lines": "lines that hold a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "n_repeat_words": "words inside any run of eight that the text has twice or more",
    "n_letter_words": "words with a letter",
    "n_upper_words": "words of two or more characters, all in capitals",
    "n_mark_run_words": "words with two symbols, exclamation or question marks in a row",
    "n_stop_words": "common function words",
    "n_stutter_words": "words that equal the word before",
}

# English, German, French and Spanish stop words, one language per line.
STOP_WORDS = """
    a and are as at be by for from have in is it of on that the this to was with
    auf das den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
""".split()

_REPEAT_WINDOW = 8
_BLOCK_BYTES = 1 << 20


def with_text_signals(docs: DataFrame) -> DataFrame:
    """Add a bigint column for each entry in `SIGNALS`. All are 0 for null or empty text."""
    schema = ", ".join(f"{name} long" for name in SIGNALS)
    return with_text_columns(docs, _compute_signals, schema, _BLOCK_BYTES)


def _compute_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    distinct_words = words.distinct
    word_lengths = pc.utf8_length(words.distinct)
    raw_lines = pc.split_pattern(texts, "\n")
    lines = dictionary_encode_parts(
        raw_lines, pc.not_equal(pc.ascii_trim_whitespace(raw_lines.flatten()), "")
    )
    repeats_previous = (np.diff(words.ids, prepend=-1) == 0) & (
        concat_ranges(0, words.per_text) > 0
    )
    return {
        "n_words": words.per_text,
        "n_distinct_words": _count_distinct_per_text(words),
        "word_chars": words.total(word_lengths),
        "n_symbols": words.total(
            pc.count_substring_regex(distinct_words, "[#*$%&|<>]")
        ),
        "n_lines": lines.per_text,
        "n_dup_lines": lines.per_text - _count_distinct_per_text(lines),
        "n_repeat_words": words.total_by_place(_repeated_window_mask(words)),
        "n_letter_words": words.total(pc.match_substring_regex(distinct_words, r"\pL")),
        "n_upper_words": words.total(
            pc.and_(pc.utf8_is_upper(distinct_words), pc.greater(word_lengths, 1))
        ),
        "n_mark_run_words": words.total(
            pc.match_substring_regex(distinct_words, "[!?#*$%&|<>]{2}")
        ),
        "n_stop_words": words.total(
            pc.is_in(pc.utf8_lower(distinct_words), pa.array(STOP_WORDS))
        ),
        "n_stutter_words": words.total_by_place(repeats_previous),
    }


def _count_distinct_per_text(parts: EncodedWords) -> np.ndarray:
    packed_keys = np.sort(lengths_to_segment_ids(parts.per_text) << 32 | parts.ids)
    return np.bincount(
        packed_keys[run_start_mask(packed_keys)] >> 32, minlength=len(parts.per_text)
    )


def _repeated_window_mask(words: EncodedWords) -> np.ndarray:
    windows_per_text = np.maximum(words.per_text - (_REPEAT_WINDOW - 1), 0)
    starts = concat_ranges(words.offsets[:-1], windows_per_text)
    is_repeat_start = np.zeros(len(words.ids) + _REPEAT_WINDOW - 1, bool)
    if len(starts):
        windows = np.empty((len(starts), _REPEAT_WINDOW + 1), np.int32)
        windows[:, 0] = lengths_to_segment_ids(windows_per_text)
        windows[:, 1:] = sliding_window_view(words.ids, _REPEAT_WINDOW)[starts]
        window_keys = from_byte_buffer(
            windows, np.arange(len(starts) + 1) * windows.strides[0]
        )
        window_ids = window_keys.dictionary_encode().indices.to_numpy()
        is_repeat_start[starts + _REPEAT_WINDOW - 1] = (
            np.bincount(window_ids)[window_ids] > 1
        )
    cumulative_repeats = lengths_to_offsets(is_repeat_start)
    return cumulative_repeats[_REPEAT_WINDOW:] > cumulative_repeats[:-_REPEAT_WINDOW]
