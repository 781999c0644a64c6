"""Normalise text obfuscated to evade abuse filters: `1d10t`, `i d i o t`, `id iot`, `idiooot`.

The text is modelled as the output of a noisy channel. Each character can be kept, replaced with a
letter it resembles, or deleted, and each candidate has a cost. Viterbi decoding finds the
lowest-cost path through this lattice under a character 4-gram model. The model is trained on the
unobfuscated words of the corpus itself, so it matches the corpus's languages.
"""

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import make_valid_utf8

from martmill.llm.arrays import (
    to_byte_buffer,
    run_start_mask,
    to_code_points,
    from_byte_buffer,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    slices_by_size,
    utf8_widths,
)
from martmill.llm.frames import text_or_empty
from martmill.llm.words import EncodedWords, iter_row_blocks, split_words

# Maps leetspeak digits and symbols to the letters they can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}

# Channel costs in nats. Doubled letters are common in real words, so deleting one has a high cost.
_HOMOGLYPH_COST = 2.5
_SEPARATOR_COST = 0.5
_SPLIT_COST = 9.0
_ATTACHED_SYMBOL_COST = 5.0
_DOUBLED_LETTER_COST = 7.0
_ELONGATION_COST = 0.5

# The model's alphabet: the word boundary, any digit, a to z, and twelve buckets for other letters.
_BOUNDARY = 0
_DIGIT = 1
_LETTER_A = 2
_OTHER_LETTERS = 28
_SYMBOLS = 40
_NGRAM_ORDER = 4
_NUM_STATES = _SYMBOLS ** (_NGRAM_ORDER - 1)

_NOTHING, _SPACE = 0, ord(" ")
_MIN_SPACED_RUN = 3
# Longer runs without a space are split into consecutive lattices.
_LATTICE_LENGTH = 128
_DECODE_BATCH_SIZE = 1 << 18


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a character 4-gram model and return each symbol's cost in nats per three-symbol state.

    Uses all texts, with Witten-Bell interpolation. The table has a fixed size of 10 MB.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_STATES * _SYMBOLS, np.int64)
        for block in iter_row_blocks(batches):
            np.add.at(counts, *_count_clean_ngrams(split_words(block["text"])))
        yield pa.record_batch(
            {"gram": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    ngrams = (
        docs.select(make_valid_utf8(text_or_empty()).alias("text"))
        .mapInArrow(count_ngrams, "gram long, count long")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((_SYMBOLS,) * _NGRAM_ORDER)
    counts.flat[ngrams["gram"].to_numpy()] = ngrams["count"].to_numpy()
    probs = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for backoff_level in reversed(range(_NGRAM_ORDER)):
        level_counts = counts.sum(axis=tuple(range(backoff_level)))
        num_types = np.maximum((level_counts > 0).sum(axis=-1, keepdims=True), 1)
        probs = (level_counts + num_types * probs) / (
            level_counts.sum(axis=-1, keepdims=True) + num_types
        )
    return -np.log(probs, dtype=np.float32).reshape(_NUM_STATES, _SYMBOLS)


def deobfuscate(texts: pa.Array, model: np.ndarray) -> pa.Array:
    """Decode each text to its most likely words, lowercased and each followed by one space."""
    tokens = _join_fragments(split_words(texts), model)
    code_points, symbols, lengths = _encode_words(tokens.distinct)
    candidates, costs = _build_lattice(code_points, symbols, lengths)

    starts = np.flatnonzero(concat_ranges(0, lengths) % _LATTICE_LENGTH == 0)
    bounds = np.append(starts, len(code_points))
    is_ambiguous = (
        np.diff(lengths_to_offsets(np.isfinite(costs[1:]).any(axis=0))[bounds]) > 0
    )
    starts = starts[is_ambiguous]
    sizes = np.diff(bounds)[is_ambiguous]
    decoded = candidates[0].copy()
    for batch in slices_by_size(sizes, _DECODE_BATCH_SIZE):
        for positions, best in _viterbi_decode(
            candidates, costs, symbols, starts[batch], sizes[batch], model
        ):
            decoded[positions] = best

    token_ids = lengths_to_segment_ids(lengths)[decoded != _NOTHING]
    decoded = decoded[decoded != _NOTHING]
    keep_mask = (decoded != _SPACE) | (np.roll(decoded, 1) != _SPACE)
    token_ids = token_ids[keep_mask]
    decoded = decoded[keep_mask]
    widths = np.bincount(token_ids, utf8_widths(decoded), len(lengths)).astype(np.int64)
    content = np.frombuffer(decoded.tobytes().decode("utf-32-le").encode(), np.uint8)
    content, offsets = to_byte_buffer(
        from_byte_buffer(content, lengths_to_offsets(widths)).take(tokens.ids)
    )
    return from_byte_buffer(content, offsets[tokens.offsets]).view(pa.string())


def _join_fragments(words: EncodedWords, model: np.ndarray) -> EncodedWords:
    """Merge each run of possible word fragments into one token, to be decoded as one lattice."""
    is_first = concat_ranges(0, words.per_text) == 0
    joins_previous = (
        _continues_spaced_run(words, is_first) | _continues_word(words, model)
    ) & ~is_first
    in_run = joins_previous | np.roll(joins_previous, -1)

    run_offsets = np.append(
        np.flatnonzero(~joins_previous[in_run]), in_run.sum()
    ).astype(np.int32)
    runs = pa.ListArray.from_arrays(run_offsets, words.distinct.take(words.ids[in_run]))
    ids = words.ids.copy()
    ids[in_run & ~joins_previous] = len(words.distinct) + np.arange(len(runs))
    vocabulary = pa.concat_arrays([words.distinct, pc.binary_join(runs, " ")])
    return EncodedWords(
        vocabulary,
        ids[~joins_previous],
        lengths_to_offsets(~joins_previous)[words.offsets],
    )


def _continues_spaced_run(words: EncodedWords, is_first: np.ndarray) -> np.ndarray:
    """Flag every word but the first in each run of single characters, such as `i d i o t,`."""
    is_single_char = pc.match_substring_regex(words.distinct, r"^\pP*[\pL\pN!$+@]\pP*$")
    is_single_char = np.asarray(is_single_char)[words.ids]
    is_run_start = run_start_mask(is_single_char) | is_first
    run_lengths = np.diff(np.flatnonzero(is_run_start), append=len(is_single_char))
    return (
        is_single_char
        & ~is_run_start
        & np.repeat(run_lengths >= _MIN_SPACED_RUN, run_lengths)
    )


def _continues_word(words: EncodedWords, model: np.ndarray) -> np.ndarray:
    """Flag the words where deleting the preceding space lowers the total cost, as in `id iot`.

    This depends only on the three symbols on either side of the space, so most spaces are resolved
    here and never enter a lattice.
    """
    _, symbols, lengths = _encode_words(words.distinct)
    starts = lengths_to_offsets(lengths)[:-1]
    ends = np.cumsum(lengths) - 1
    heads = [
        symbols[np.minimum(starts + offset, ends)] for offset in range(_NGRAM_ORDER - 1)
    ]
    end_state = np.zeros_like(heads[0])
    for lag in range(_NGRAM_ORDER - 1, 0, -1):
        end_state = _advance_state(
            end_state, symbols[np.maximum(ends - lag, starts - 1)]
        )

    def sequence_cost(state: np.ndarray, next_symbols: list[np.ndarray]) -> np.ndarray:
        total, in_word = 0, True
        for symbol in next_symbols:
            total += model.take(state * _SYMBOLS + symbol) * in_word
            state = _advance_state(state, symbol)
            in_word = in_word & (symbol != _BOUNDARY)
        return total

    end_cost = np.where(
        end_state % _SYMBOLS >= _LETTER_A, model[end_state, _BOUNDARY], -np.inf
    )
    start_cost = np.where(
        heads[0] >= _LETTER_A, sequence_cost(np.zeros_like(end_state), heads), -np.inf
    )
    previous_ids = np.roll(words.ids, 1)
    merge_gain = end_cost[previous_ids] + start_cost[words.ids] - _SPLIT_COST
    candidates = np.flatnonzero(merge_gain > 0)
    left = previous_ids[candidates]
    right = words.ids[candidates]
    merge_gain[candidates] -= sequence_cost(
        end_state[left], [head[right] for head in heads]
    )
    return merge_gain > 0


def _advance_state(state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    """Return the model state after consuming `symbol`. A word boundary resets the state."""
    return np.where(
        symbol == _BOUNDARY, _BOUNDARY, (state * _SYMBOLS + symbol) % _NUM_STATES
    )


def _encode_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the code points, symbols and lengths of the words, lowercased and space-terminated."""
    normalised = pc.utf8_lower(pc.utf8_normalize(words, "NFKC"))
    code_points, lengths = to_code_points(
        pc.binary_join_element_wise(normalised, "", " ")
    )
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    symbol_table = np.zeros(code_points.max(initial=0) + 1, np.int32)
    symbol_table[unique_code_points] = [
        _char_to_symbol(chr(code_point)) for code_point in unique_code_points
    ]
    return code_points, symbol_table[code_points], lengths


def _char_to_symbol(character: str) -> int:
    if "a" <= character <= "z":
        return _LETTER_A + ord(character) - ord("a")
    if unicodedata.category(character)[0] in "LM":
        return _OTHER_LETTERS + ord(character) % (_SYMBOLS - _OTHER_LETTERS)
    return _DIGIT if character.isdigit() else _BOUNDARY


def _count_clean_ngrams(words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return the 4-grams and counts of numbers and of alphabetic words with no tripled letter."""
    stripped = pc.ascii_trim(words.distinct, ".,;:!?\"'()")
    is_clean = pc.or_(pc.utf8_is_alpha(stripped), pc.utf8_is_digit(stripped))
    counts = np.bincount(words.ids)[np.asarray(is_clean)]
    code_points, symbols, lengths = _encode_words(stripped.filter(is_clean))
    word_ids = lengths_to_segment_ids(lengths)
    positions = concat_ranges(0, lengths)
    is_repeat = ~run_start_mask(code_points) & (symbols != _DIGIT)
    counts[word_ids[is_repeat & np.roll(is_repeat, 1)]] = 0
    ngrams = sum(
        np.roll(symbols, lag) * (positions >= lag) * _SYMBOLS**lag
        for lag in range(_NGRAM_ORDER)
    )
    return ngrams, counts[word_ids]


def _build_lattice(
    code_points: np.ndarray, symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return four candidates per character and their costs: itself, two letters, and deletion."""
    candidates = np.full((4, len(code_points)), _NOTHING, "<i4")
    costs = np.full(candidates.shape, np.inf, np.float32)
    candidates[0], costs[0] = np.where(symbols == _BOUNDARY, _SPACE, code_points), 0
    for glyph, letters in HOMOGLYPHS.items():
        positions = np.flatnonzero(code_points == ord(glyph))
        for option, letter in enumerate(letters, start=1):
            candidates[option, positions], costs[option, positions] = (
                ord(letter),
                _HOMOGLYPH_COST,
            )

    is_repeat = ~run_start_mask(code_points)
    costs[3, is_repeat] = _DOUBLED_LETTER_COST
    costs[3, is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))] = (
        _ELONGATION_COST
    )
    costs[3, (symbols == _BOUNDARY) & (np.roll(code_points, -1) != _SPACE)] = (
        _SEPARATOR_COST
    )
    costs[3, np.cumsum(lengths) - 1] = np.inf
    # A homoglyph symbol directly before a letter is rarely just punctuation.
    is_attached = (
        (symbols == _BOUNDARY)
        & np.isfinite(costs[1])
        & (np.roll(symbols, -1) >= _LETTER_A)
    )
    costs[::3, is_attached] += _ATTACHED_SYMBOL_COST
    return candidates, costs


def _viterbi_decode(
    candidates: np.ndarray,
    costs: np.ndarray,
    symbols: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    model: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Decode a batch of lattices, yielding positions and their code points on the best path."""
    lattice_id = np.arange(len(starts))
    state = np.zeros_like(starts)
    score = np.zeros(len(starts))
    active, backpointers = lattice_id, []
    for step in range(sizes.max()):
        position = starts[lattice_id[active]] + step
        option, parent = np.nonzero(np.isfinite(costs[:, position]))
        position = position[parent]
        parent = active[parent]
        lattice_id = lattice_id[parent]
        state = state[parent]
        candidate = candidates[option, position]

        symbol = np.where(
            option % 3 == 0, symbols[position], candidate - ord("a") + _LETTER_A
        )
        is_epsilon = (candidate == _NOTHING) | (
            (symbol == _BOUNDARY) & (state == _BOUNDARY)
        )
        score = (
            score[parent]
            + costs[option, position]
            + np.where(is_epsilon, 0, model[state, symbol])
        )
        done = sizes[lattice_id] == step + 1
        state = np.where(
            done, _BOUNDARY, np.where(is_epsilon, state, _advance_state(state, symbol))
        )

        state_key = lattice_id * _NUM_STATES + state
        order = np.lexsort((score, state_key))
        best = order[run_start_mask(state_key[order])]
        lattice_id = lattice_id[best]
        state = state[best]
        score = score[best]
        done = done[best]
        backpointers.append(
            (position[best], candidate[best], parent[best], np.flatnonzero(done))
        )
        active = np.flatnonzero(~done)

    for position, candidate, parent, finished in reversed(backpointers):
        active = np.append(active, finished)
        yield position[active], candidate[active]
        active = parent[active]
