"""Score documents for toxicity after `deobfuscation` has restored obfuscated words.

The model is a logistic regression over a lexicon learned from labeled documents. Terms are whole
words and word prefixes, so one term covers the inflections of a stem. Spark counts all terms and
selects those most strongly associated with the toxic label. Their weights are then fitted with an L1
penalty and a non-negativity constraint, so benign words cannot offset toxic ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    lit,
    log,
    regexp_extract_all,
    when,
    xxhash64,
)

from martmill.llm.arrays import lengths_to_offsets, lengths_to_segment_ids
from martmill.llm.deobfuscation import fit_character_model, deobfuscate
from martmill.llm.frames import materialize_to_scratch, with_text_columns
from martmill.llm.words import iter_row_blocks, split_words
from martmill.operators.sizing import get_shuffle_partitions

# Terms are prefixes of these lengths, taken from a word plus its trailing space.
_TERM_LENGTHS = (4, 5, 6, 7, 8, 40)
_TYPICAL_WORD_COUNT = 300
# A term is decisive if its toxic document count is at least this multiple of (clean count + 1).
_DECISIVE_ODDS = 10
_L1_PENALTY = 0.3
_L2_PENALTY = 0.01
_TRAINING_STEPS = 1500


@dataclass(frozen=True)
class ToxicityModel:
    """A character model, a lexicon, and the weights of the lexicon terms and the intercept.

    The lexicon maps each term to whether it is decisive, meaning it rarely occurs in clean texts.
    """

    characters: np.ndarray
    terms: dict[str, bool]
    weights: np.ndarray


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 1_000,
) -> ToxicityModel:
    """Train a toxicity model on the documents labeled 0 or 1 in `labels` (`doc_id, toxic`).

    The character model is fitted on all documents without labels. The classifier is fitted on at
    most `max_examples` labeled ids, sampled by hash, and keeps at most `max_terms` terms; these
    limits bound the data that is broadcast and collected. Null ids and null labels are skipped. An
    id with multiple labels is toxic if any label is, and an id with multiple texts uses the
    lexicographically smallest. With no training examples, no text is scored as toxic.
    """
    character_model = fit_character_model(docs)
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .repartition(get_shuffle_partitions(docs.sparkSession), "doc_id")
    )
    examples = materialize_to_scratch(
        with_text_columns(
            examples,
            lambda texts: {"text": deobfuscate(texts, character_model)},
            "text string",
        )
    )
    terms = _select_top_terms(examples, max_terms)
    return ToxicityModel(character_model, terms, _fit_weights(examples, terms))


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, keep_restored: bool = False
) -> DataFrame:
    """Add a `toxicity` score from 0 to 1 and, optionally, the deobfuscated text as `restored`.

    Requires `text`, the only column the score depends on, and returns one row per input row. Null
    and empty texts score the same as a text with no lexicon terms. Existing columns with the output
    names are overwritten.
    """

    def score_texts(texts: pa.Array) -> dict:
        restored = deobfuscate(texts, model.characters)
        rows, features, values = _extract_features(restored, model.terms)
        logit = np.bincount(rows, values * model.weights[features], len(texts))
        return {"toxicity": _sigmoid(logit), "restored": restored}

    return with_text_columns(
        docs, score_texts, "toxicity double" + ", restored string" * keep_restored
    )


def _select_top_terms(examples: DataFrame, max_terms: int) -> dict[str, bool]:
    """Select the terms most associated with toxicity by log-likelihood ratio (Dunning, 1993)."""
    label_counts = [
        count_if(col("toxic")).alias("bad"),
        count_if(~col("toxic")).alias("good"),
    ]
    total_toxic, total_clean = examples.agg(*label_counts).first()

    def log_likelihood(count_a: Column, count_b: Column) -> Column:
        summands = [
            when(n > 0, n * log(n / (count_a + count_b))) for n in (count_a, count_b)
        ]
        return sum(coalesce(summand, lit(0.0)) for summand in summands)

    term_arrays = [
        regexp_extract_all("text", lit(f"([^ ]{{{length}}}|[^ ]+ )(?:(?<! )[^ ]* )?"))
        for length in _TERM_LENGTHS
    ]
    toxic_count = col("bad")
    clean_count = col("good")
    top_terms = (
        examples.select(
            "toxic", explode(array_distinct(concat(*term_arrays))).alias("term")
        )
        .groupBy("term")
        .agg(*label_counts)
        .filter(
            (toxic_count > 1) & (toxic_count * total_clean > clean_count * total_toxic)
        )
        .orderBy(
            desc(
                log_likelihood(toxic_count, clean_count)
                + log_likelihood(total_toxic - toxic_count, total_clean - clean_count)
            ),
            "term",
        )
        .limit(max_terms)
    )
    return {
        row.term: row.bad >= _DECISIVE_ODDS * (row.good + 1)
        for row in top_terms.collect()
    }


def _extract_features(
    texts: pa.Array, terms: dict[str, bool]
) -> tuple[np.ndarray, ...]:
    """Return features of deobfuscated texts in COO format (rows, features, values), sorted by row.

    Term counts are log-scaled and normalized by text length, since a long text may contain a term
    by chance. Decisive terms are not normalized, so no amount of clean text can mask a toxic passage.
    """
    words = split_words(texts)
    lexicon = pa.array(list(terms), pa.string())
    padded_words = pc.binary_join_element_wise(words.distinct, "", " ")
    word_rows = lengths_to_segment_ids(words.per_text)
    num_features = len(terms) + 1
    flat_indices = [np.arange(len(texts)) * num_features + len(terms)]
    previous_term_ids = -1
    for length in _TERM_LENGTHS:
        term_ids = pc.index_in(
            pc.utf8_slice_codeunits(padded_words, 0, length), lexicon
        )
        term_ids = term_ids.fill_null(-1).to_numpy()
        positions = np.flatnonzero(
            ((term_ids >= 0) & (term_ids != previous_term_ids))[words.ids]
        )
        flat_indices.append(
            word_rows[positions] * num_features + term_ids[words.ids[positions]]
        )
        previous_term_ids = term_ids

    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, features = np.divmod(flat_indices, num_features)
    is_decisive = np.array([*terms.values(), True])[features]
    length_norm = np.where(
        is_decisive, 1, 1 + words.per_text[rows] / _TYPICAL_WORD_COUNT
    )
    return (
        rows,
        features,
        np.where(features < len(terms), np.log1p(counts / length_norm), 1.0),
    )


def _fit_weights(examples: DataFrame, terms: dict[str, bool]) -> np.ndarray:
    """Fit a regularized logistic regression using accelerated projected gradient descent."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_row_blocks(batches):
            rows, features, values = _extract_features(block["text"], terms)
            offsets = lengths_to_offsets(np.bincount(rows)).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "toxic": block["toxic"],
                    "features": pa.ListArray.from_arrays(
                        offsets, features.astype(np.int32)
                    ),
                    "values": pa.ListArray.from_arrays(
                        offsets, values.astype(np.float32)
                    ),
                }
            )

    schema = "doc_id long, toxic boolean, features array<int>, values array<float>"
    hashed_examples = examples.withColumn("doc_id", xxhash64("doc_id"))
    table = hashed_examples.mapInArrow(featurize, schema).toArrow().sort_by("doc_id")
    rows = lengths_to_segment_ids(pc.list_value_length(table["features"]).to_numpy())
    features, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("features", "values")
    )
    labels = table["toxic"].to_numpy()
    num_features = len(terms) + 1

    # Per-weight upper bound on the curvature of the logistic loss, so its inverse is a safe step size.
    curvature = (
        np.bincount(features, values * np.bincount(rows, values)[rows], num_features)
        / 4
        + 1
    )
    lower_bounds = np.append(np.zeros(len(terms)), -np.inf)
    weights = lookahead = np.zeros(num_features)
    for step in range(_TRAINING_STEPS):
        residuals = (
            _sigmoid(np.bincount(rows, values * lookahead[features], len(labels)))
            - labels
        )
        gradient = (
            np.bincount(features, values * residuals[rows], num_features)
            + _L1_PENALTY
            + _L2_PENALTY * lookahead
        )
        previous_weights = weights
        weights = np.maximum(lookahead - gradient / curvature, lower_bounds)
        lookahead = weights + step / (step + 3) * (weights - previous_weights)
    return weights


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logit))
