"""Count tokens under a unigram vocabulary without materializing them.

A unigram tokenizer segments text into the pieces with the highest total log probability (Kudo, 2018).
The best score of a prefix is independent of what follows it. Each task therefore inserts the distinct
pre-tokens of a block of texts into a trie, computes each node's Viterbi forward score once for all
pre-tokens sharing that prefix, and stores the token count at each pre-token's terminal node. A text's
token count is the sum of those terminal counts. No shuffle is required.
"""

from collections import deque
from collections.abc import Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from martmill.llm.arrays import (
    to_byte_buffer,
    run_start_mask,
    to_code_points,
    from_byte_buffer,
    lengths_to_offsets,
    utf8_widths,
)
from martmill.llm.frames import with_text_columns
from martmill.llm.words import EncodedWords

# SentencePiece's space marker, and its unknown-character penalty relative to the lowest piece score.
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_UNKNOWN_PENALTY = 10.0

_CODE_POINT_BITS = 21
_ROOT, _NO_MATCH = 0, -1
_BLOCK_BYTES = 8 << 20
# Beyond this depth the trie no longer branches, so each vectorized step would process a single node.
_MAX_TRIE_DEPTH = 256


class UnigramVocabulary:
    """Vocabulary pieces and their log probabilities, stored as a trie over code points.

    An out-of-vocabulary character counts as one token, or one per UTF-8 byte with `byte_fallback`.
    """

    def __init__(
        self, log_probabilities: Mapping[str, float], byte_fallback: bool = True
    ):
        if not log_probabilities or "" in log_probabilities:
            raise ValueError("A vocabulary needs pieces, and none of them may be empty")
        self.log_probabilities = dict(log_probabilities)
        self.byte_fallback = byte_fallback
        self.unknown_score = min(log_probabilities.values()) - _UNKNOWN_PENALTY
        self.longest = max(map(len, log_probabilities))

        edges, terminal_states = {}, []
        for piece in log_probabilities:
            state = _ROOT
            for character in piece:
                state = edges.setdefault(
                    state << _CODE_POINT_BITS | ord(character), len(edges) + 1
                )
            terminal_states.append(state)
        self._edges, self._targets = np.array(sorted(edges.items())).T.copy()
        self.scores = np.full(len(edges) + 2, -np.inf)
        self.scores[terminal_states] = list(log_probabilities.values())

        # Byte pairs that can be adjacent within a piece or a multi-byte character.
        self.joins = np.zeros((256, 256), bool)
        self.joins[:, 0x80:0xC0] = True
        for pair in {
            pair for piece in log_probabilities for pair in pairwise(piece.encode())
        }:
            self.joins[pair] = True

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramVocabulary":
        """Load the vocabulary of a SentencePiece model. Its normalization rules are not applied.

        Unigram model scores are used unchanged. A BPE model only has merge ranks, so its pieces are
        assigned probabilities by Zipf's law and the resulting counts only approximate the model's
        own.
        """
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        scores = np.array([model.get_score(i) for i in regular_ids])
        if (scores == scores.round()).all():
            zipf_weights = 1 / np.arange(1, len(regular_ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        pieces = [model.id_to_piece(i).replace(_SPACE_MARKER, " ") for i in regular_ids]
        return cls(dict(zip(pieces, scores.tolist())), any(map(model.is_byte, ids)))

    def step(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Advance each row of trie states by that row's code point."""
        rows, columns = np.nonzero(states != _NO_MATCH)
        edge_keys = states[rows, columns] << _CODE_POINT_BITS | code_points[rows]
        edge_indices = np.searchsorted(self._edges[:-1], edge_keys)
        next_states = np.full_like(states, _NO_MATCH)
        next_states[rows, columns] = np.where(
            self._edges[edge_indices] == edge_keys,
            self._targets[edge_indices],
            _NO_MATCH,
        )
        return next_states


def with_token_counts(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add `n_pretokens` and `n_tokens` for each full text, excluding BOS and EOS tokens.

    As in SentencePiece, a space is prepended to the text, and ties between segmentations go to the
    longer last piece. Pre-tokens end at boundaries that no piece can span, such as before a space.

    Requires `text`, and returns one row per input row, including duplicates. Null or empty text has
    zero tokens. Existing columns with the output names are overwritten.
    """
    count_fn = partial(_count_tokens, vocabulary=vocabulary)
    return with_text_columns(
        docs, count_fn, "n_pretokens long, n_tokens long", _BLOCK_BYTES
    )


def _count_tokens(
    texts: pa.Array, vocabulary: UnigramVocabulary
) -> dict[str, np.ndarray]:
    pretokens = _pretokenize(texts, vocabulary)
    distinct = pretokens.distinct
    counts = np.empty(len(pretokens.distinct), np.int64)
    exceeds_depth = pc.utf8_length(distinct).to_numpy() > _MAX_TRIE_DEPTH
    order = pc.sort_indices(distinct).to_numpy()
    order = order[~exceeds_depth[order]]
    counts[order] = _count_tokens_with_trie(distinct.take(order), vocabulary)
    counts[exceeds_depth] = [
        _count_tokens_sequentially(text, vocabulary)
        for text in distinct.filter(exceeds_depth).to_pylist()
    ]
    return {"n_pretokens": pretokens.per_text, "n_tokens": pretokens.total(counts)}


def _pretokenize(texts: pa.Array, vocabulary: UnigramVocabulary) -> EncodedWords:
    prefixed = pc.binary_join_element_wise(
        "", pc.replace_substring(texts, _SPACE_MARKER, " "), " "
    )
    buffer, offsets = to_byte_buffer(pc.if_else(pc.equal(texts, ""), "", prefixed))
    is_boundary = np.ones(len(buffer) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joins.ravel()[
        buffer[:-1].astype(np.uint16) << 8 | buffer[1:]
    ]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = from_byte_buffer(buffer, boundaries).view(pa.string()).dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


def _count_tokens_with_trie(
    pretokens: pa.Array, vocabulary: UnigramVocabulary
) -> np.ndarray:
    """Count the tokens in each pre-token by building their trie level by level. Input must be sorted.

    `states`, `scores` and `counts` have one row per node of the current level and one column per
    suffix that could still extend to a piece, shortest first. They hold the vocabulary state reached
    by the suffix, and the best score and token count of the prefix before it.
    """
    code_points, lengths = to_code_points(pretokens)
    offsets = lengths_to_offsets(lengths)
    terminal_counts = np.zeros(len(pretokens), np.int64)
    active = np.arange(len(pretokens))
    node_ids = np.zeros(len(pretokens), np.int64)
    states = np.full((1, 1), _ROOT)
    scores = np.zeros((1, 1))
    counts = np.zeros((1, 1), np.int32)

    for depth in range(lengths.max(initial=0)):
        next_chars = code_points[offsets[active] + depth]
        is_new_node = run_start_mask(node_ids) | run_start_mask(next_chars)
        parent_ids = node_ids[is_new_node]
        node_chars = next_chars[is_new_node]
        node_ids = np.cumsum(is_new_node) - 1
        states = vocabulary.step(states[parent_ids], node_chars)
        scores = scores[parent_ids]
        counts = counts[parent_ids]

        candidate_scores = scores + vocabulary.scores[states]
        is_unknown = np.isinf(candidate_scores[:, 0])
        candidate_scores[is_unknown, 0] = (
            scores[is_unknown, 0] + vocabulary.unknown_score
        )
        backpointers = (
            candidate_scores.shape[1] - 1 - candidate_scores[:, ::-1].argmax(axis=1)
        )
        best_indices = np.arange(len(backpointers)), backpointers
        uses_byte_fallback = is_unknown & (backpointers == 0) & vocabulary.byte_fallback
        node_counts = counts[best_indices] + 1
        node_counts[uses_byte_fallback] += (
            utf8_widths(node_chars[uses_byte_fallback]) - 1
        )

        is_terminal = lengths[active] == depth + 1
        terminal_counts[active[is_terminal]] = node_counts[node_ids[is_terminal]]
        active = active[~is_terminal]
        node_ids = node_ids[~is_terminal]
        partial_matches = np.flatnonzero((states != _NO_MATCH).any(axis=0))
        states = np.column_stack(
            [np.full(len(node_counts), _ROOT), states[:, partial_matches]]
        )
        scores = np.column_stack(
            [candidate_scores[best_indices], scores[:, partial_matches]]
        )
        counts = np.column_stack([node_counts, counts[:, partial_matches]])
    return terminal_counts


def _count_tokens_sequentially(pretoken: str, vocabulary: UnigramVocabulary) -> int:
    """Run the Viterbi forward pass on one long pre-token, such as a million identical letters."""
    recent_prefixes = deque([(0.0, 0)], vocabulary.longest)
    get_score = vocabulary.log_probabilities.get
    for end, character in enumerate(pretoken, start=1):
        candidates = [
            (score + piece_score, count + 1)
            for start, (score, count) in enumerate(
                recent_prefixes, start=end - len(recent_prefixes)
            )
            if (piece_score := get_score(pretoken[start:end])) is not None
        ]
        if get_score(character) is None:
            num_tokens = len(character.encode()) if vocabulary.byte_fallback else 1
            candidates.append(
                (
                    recent_prefixes[-1][0] + vocabulary.unknown_score,
                    recent_prefixes[-1][1] + num_tokens,
                )
            )
        recent_prefixes.append(max(candidates, key=lambda candidate: candidate[0]))
    return recent_prefixes[-1][1]
