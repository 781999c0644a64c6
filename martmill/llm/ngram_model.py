"""Train a word trigram model on a corpus of any size and store it as `ngram_trie` shards.

A text is tokenized into ASCII-lowercased words followed by one end token. No n-grams are pruned.
Smoothing is hierarchical Dirichlet (MacKay and Peto, 1995), on top of add-half unigrams:

    P(w)       = (c(w) + 0.5) / (N + 0.5 (V + 1))
    P(w | v)   = (P(w) + c(v w) / A) * backoff(v)
    P(w | u v) = (P(w) + c(v w) / A + c(u v w) / B(v)) * backoff(u v)

The parenthesised term is the unnormalised probability. The backoff weight is the reciprocal of its
sum over all words, which depends only on the context counts. `A` is the bigram prior. `B(v)` is the
trigram prior divided by `1 + c(v) / A`, where a rare word's count is treated as 0.

Each trie node stores its unnormalised probability and its backoff weight as a context. A token's
longest match is the next token's context, so one lookup returns both, and a text's score is an
order-independent sum over its tokens. This lets `ngram_scoring` route each token independently.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields, replace
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from martmill.llm.arrays import factorize, lengths_to_offsets
from martmill.llm.elias_fano import EliasFano
from martmill.llm.frames import map_text_blocks, materialize_to_scratch, text_or_empty
from martmill.llm.ngram_routing import (
    BLOCK_BYTES,
    BOUNDARY_ID,
    MESSAGE_SCHEMA,
    ShardRouter,
    pair_keys,
    hash_tokens,
    decode_varints,
    encode_messages,
)
from martmill.llm.ngram_trie import Level, NgramTrie, pack_quantised_logs
from martmill.operators.scratch import materialize_if_needed
from martmill.operators.sizing import get_shuffle_partitions
from martmill.sources.folder import Folder

# Minimum share of all tokens for a frequent word or hot pair, which bounds the size of the router.
_FREQUENT_WORD_MIN_SHARE = 2**-22
_FREQUENT_WORD_MIN_COUNT = 32
_PARTS_PER_SHARD = 16
_SETTINGS_TABLE = "settings"
_FILES_TABLE = "files"


@dataclass(frozen=True)
class SmoothingParams:
    """The number of training `tokens`, the vocabulary size (`types`), and the two priors."""

    tokens: int
    types: int
    bigram_prior: float
    trigram_prior: float

    def unigram(self, count: np.ndarray | int) -> np.ndarray:
        """Return the smoothed unigram probability of a word with the given count."""
        return (count + 0.5) / (self.tokens + 0.5 * (self.types + 1))


@dataclass(frozen=True)
class NgramModel:
    """A trained trigram model. `files` maps each `shard` to its file `location`."""

    smoothing: SmoothingParams
    routing: ShardRouter
    files: DataFrame

    @classmethod
    def load(cls, folder: Folder) -> "NgramModel":
        """Load a model saved to `folder` by `train_ngram_model`, in this or any other session."""
        settings_row = folder.read(_SETTINGS_TABLE).toArrow()
        settings = {
            name: (
                scalar.values.to_numpy()
                if isinstance(scalar, pa.ListScalar)
                else scalar.as_py()
            )
            for name, (scalar,) in zip(settings_row.column_names, settings_row.columns)
        }
        components = [
            klass(*(settings[f.name] for f in fields(klass)))
            for klass in (SmoothingParams, ShardRouter)
        ]
        return cls(*components, folder.read(_FILES_TABLE))


def train_ngram_model(
    docs: DataFrame,
    folder: Folder | None = None,
    *,
    bigram_prior: float = 300.0,
    trigram_prior: float = 100.0,
    shard_tokens: int = 2_000_000,
) -> NgramModel:
    """Train a trigram model on the `text` column and save it to `folder`.

    Executors must be able to write to `folder` through Arrow; it defaults to a new directory in the
    shared folder. Null texts are treated as empty, and duplicate rows are all counted. A model
    trained on no rows assigns probability 1 to every text. `shard_tokens` bounds task memory and
    does not affect scores.
    """
    texts = materialize_if_needed(docs).select(text_or_empty().alias("text"))
    num_tokens, vocab_size, router = _count_words(texts, shard_tokens)
    router = _add_hot_pairs(router, texts)
    smoothing = SmoothingParams(num_tokens, vocab_size, bigram_prior, trigram_prior)
    spark = docs.sparkSession
    folder = folder or Folder(spark)
    tries_dir = folder.path("tries")

    def emit_trigram_counts(block: pa.RecordBatch) -> Iterator[dict]:
        trigrams, counts = router.trigrams(block["text"])[0].tallied()
        yield encode_messages(
            router.shard(trigrams), {**trigrams._asdict(), "count": counts}
        )

    def write_shard(messages: pa.Table) -> pa.Table:
        shard = messages["shard"][0].as_py()
        # Each task attempt writes a unique file, and only the committed attempt's file is recorded.
        location = f"{tries_dir}/shard-{shard}-{uuid4().hex}.arrow"
        _build_trie(messages, router, smoothing).save(location)
        return pa.table({"shard": [shard], "location": [location]})

    schema = f"{MESSAGE_SCHEMA}, count binary"
    shard_ids, replicas = router.residents()
    placeholders = pa.table(
        encode_messages(
            shard_ids, {**replicas._asdict(), "count": np.zeros_like(shard_ids)}
        )
    )
    shard_files = (
        map_text_blocks(texts, emit_trigram_counts, schema, BLOCK_BYTES)
        .union(spark.createDataFrame(placeholders, schema))
        .repartition(get_shuffle_partitions(spark), "shard")
        .groupBy("shard")
        .applyInArrow(write_shard, "shard long, location string")
    )
    shard_files = folder.save(_FILES_TABLE, materialize_to_scratch(shard_files))
    settings = pa.Table.from_pylist([vars(smoothing) | vars(router)])
    folder.save(_SETTINGS_TABLE, spark.createDataFrame(settings))
    return NgramModel(smoothing, router, shard_files)


def _count_words(texts: DataFrame, shard_tokens: int) -> tuple[int, int, ShardRouter]:
    """Return the token count, the vocabulary size, and a router holding the frequent words."""

    def count_block_words(block: pa.RecordBatch) -> Iterator[dict]:
        keys, counts = np.unique(hash_tokens(block["text"])[0], return_counts=True)
        yield {"key": keys, "count": counts}

    vocabulary = materialize_to_scratch(_aggregate_counts(texts, count_block_words))
    num_tokens, vocab_size = vocabulary.agg(
        zeroifnull(F.sum("count")), F.count("*")
    ).first()
    min_count = max(
        math.ceil(num_tokens * _FREQUENT_WORD_MIN_SHARE), _FREQUENT_WORD_MIN_COUNT
    )
    frequent_words = vocabulary.filter(
        (col("count") >= min_count) | (col("key") == BOUNDARY_ID)
    )
    hashes, counts = (
        _collect_sorted_by_key(frequent_words)
        if num_tokens
        else np.zeros((2, 1), np.int64)
    )
    by_rank = np.lexsort((-counts, hashes != BOUNDARY_ID))
    num_shards = max(math.ceil(num_tokens / shard_tokens), 1)
    part_tokens = max(shard_tokens // _PARTS_PER_SHARD, min_count)
    return (
        num_tokens,
        vocab_size,
        ShardRouter(
            num_shards, part_tokens, hashes, by_rank.argsort(), counts[by_rank]
        ),
    )


def _add_hot_pairs(router: ShardRouter, texts: DataFrame) -> ShardRouter:
    """Add the pairs with a count of at least `part_tokens`. Only two hot words can form one."""

    def count_block_pairs(block: pa.RecordBatch) -> Iterator[dict]:
        word, previous, _ = router.trigrams(block["text"])[0]
        both_hot = np.flatnonzero(np.maximum(word, previous) <= router.last_crowded())
        keys, counts = np.unique(
            pair_keys(word[both_hot], previous[both_hot]), return_counts=True
        )
        yield {"key": keys, "count": counts}

    hot_pairs = _aggregate_counts(texts, count_block_pairs).filter(
        col("count") >= router.part_tokens
    )
    pairs, counts = _collect_sorted_by_key(hot_pairs)
    return replace(router, pairs=pairs, pair_counts=counts)


def _build_trie(
    messages: pa.Table, router: ShardRouter, smoothing: SmoothingParams
) -> NgramTrie:
    """Aggregate and smooth one shard's trigram counts, and encode them level by level."""

    def decode_column(name: str) -> np.ndarray:
        return decode_varints(messages[name].combine_chunks())

    def descend(node: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each trigram's node on the next level, and the parent and word of each new node."""
        node_keys, child = factorize(node.astype(np.int64) * len(contexts) + word)
        return child, *np.divmod(node_keys, len(contexts))

    def trigram_weight(middle_word: np.ndarray) -> np.ndarray:
        return (1 + router.count(middle_word) * bigram_weight) / smoothing.trigram_prior

    trigram_counts = decode_column("count")
    words = pa.array(decode_column("word"))
    roots = np.sort(words.unique())
    node = pc.index_in(words, pa.array(roots)).to_numpy()
    contexts, ranks = factorize(
        np.append(decode_column("previous"), decode_column("earlier")).astype(np.int32)
    )
    previous, earlier = ranks.reshape(2, -1)
    bigram_weight = 1 / smoothing.bigram_prior
    # An end token resets the context to the start of a text, regardless of the preceding words.
    num_texts = router.counts[BOUNDARY_ID]
    start_backoff = (
        1 / (1 + num_texts * bigram_weight) / (1 + num_texts / smoothing.trigram_prior)
    )

    node_counts = np.maximum(
        np.bincount(node, trigram_counts).astype(np.int64), router.count(roots)
    )
    cumulative_counts = EliasFano.encode(lengths_to_offsets(node_counts))
    mass = smoothing.unigram(node_counts)
    normaliser = 1 + node_counts * bigram_weight
    probabilities = [pack_quantised_logs(mass)]
    backoffs = [
        pack_quantised_logs(
            np.where(roots == BOUNDARY_ID, start_backoff, 1 / normaliser)
        )
    ]

    node, parent, word = descend(node, previous)
    levels = [Level.encode(len(roots), parent, word)]
    node_counts = np.maximum(
        np.bincount(node, trigram_counts),
        router.pair_count(roots[parent], contexts[word]),
    )
    mass = mass[parent] + node_counts * bigram_weight
    weight = trigram_weight(contexts)[word]
    normaliser = normaliser[parent] + node_counts * trigram_weight(roots)[parent]
    probabilities.append(pack_quantised_logs(mass))
    backoffs.append(
        pack_quantised_logs(
            np.where(roots[parent] == BOUNDARY_ID, start_backoff, 1 / normaliser)
        )
    )

    node, parent, word = descend(node, earlier)
    levels.append(Level.encode(len(mass), parent, word))
    probabilities.append(
        pack_quantised_logs(
            mass[parent] + np.bincount(node, trigram_counts) * weight[parent]
        )
    )
    return NgramTrie(
        roots,
        cumulative_counts,
        contexts.astype(np.int32),
        levels,
        probabilities,
        backoffs,
    )


def _aggregate_counts(
    texts: DataFrame, count_fn: Callable[[pa.RecordBatch], Iterator[dict]]
) -> DataFrame:
    partial_counts = map_text_blocks(
        texts, count_fn, "key long, count long", BLOCK_BYTES
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _collect_sorted_by_key(counts_df: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in counts_df.toArrow().sort_by("key").columns]
