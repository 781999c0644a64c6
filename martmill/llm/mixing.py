"""Mix sources to target weights by Poisson resampling, using only built-in DataFrame functions.

A source's repetition rate is its target size in the output divided by its input size. Each
document's copy count is drawn from a Poisson distribution with that mean, by inverse transform
sampling on a hash of the document. Documents are sampled independently, so even a very large source
needs no per-source window or sort, and task retries produce the same counts.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    element_at,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from martmill.llm.frames import text_or_empty, with_row_hash
from martmill.operators.joins import Lookup, look_up
from martmill.operators.naming import unique_column_name
from martmill.operators.scratch import materialize, materialize_if_needed
from martmill.operators.sizing import get_shuffle_partitions, estimate_task_count

# Counts more than this many standard deviations from the mean are too rare for a 53-bit sample.
_POISSON_TAIL_STDDEVS = 12
_COPIES_PER_STEP = 1024
_TARGET_COLUMNS = ("target_share", "repetition_rate")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Upsample and downsample documents to each source's target share, in random order.

    Adds the source's `target_share` and `repetition_rate`, a zero-based `copy` index, and
    `shuffle_key`, by which the result is globally sorted. See `compute_repetition_rates` for the
    targets. They are met in expectation: even at a rate of 1, about 37% of the documents are
    dropped and 26% appear more than once.

    Requires `doc_id`, `text` and `source`. Null ids and sources are treated as ordinary values, and
    null text as empty. Rows that are duplicates on all three columns are sampled independently,
    based on their input position, so the shares hold regardless of duplication. Sampling of all
    other rows depends on the seed but not on the input partitioning. Existing columns with the same
    names as the added ones are replaced.
    """
    docs = materialize_if_needed(docs)
    rates_df = compute_repetition_rates(
        docs, weights, temperature=temperature, epochs=epochs, size=size
    )
    hash_col, cdf_col, count_col, step_col = (
        unique_column_name(docs, s) for s in ("draw", "table", "count", "step")
    )
    rates_df = rates_df.drop("size").toDF("source", *_TARGET_COLUMNS)
    cdf_df = materialize(
        rates_df.withColumn(cdf_col, _build_poisson_cdf(col("repetition_rate")))
    )
    cdf_lookup = Lookup(cdf_df, ["source"], null_safe=True)
    hashed_df = with_row_hash(
        docs.drop(*_TARGET_COLUMNS),
        hash_col,
        lit(seed),
        "doc_id",
        "source",
        text_or_empty(),
    )

    # Explode in two steps to keep the arrays short when a small source has a very high rate.
    last_copy = col(count_col) - 1
    step_starts = when(
        last_copy >= 0, sequence(lit(0), last_copy, lit(_COPIES_PER_STEP))
    )
    copy_indices = sequence(
        step_col, least(col(step_col) + (_COPIES_PER_STEP - 1), last_copy)
    )
    replicated_df = (
        look_up(hashed_df, cdf_lookup, spread_by=[hash_col])
        .withColumn(
            count_col, _inverse_cdf(col(cdf_col), _hash_to_unit_interval(col(hash_col)))
        )
        .withColumn(step_col, explode(step_starts))
        .withColumn("copy", explode(copy_indices))
        .withColumn("shuffle_key", _hash_to_unit_interval(xxhash64(hash_col, "copy")))
        .drop(hash_col, cdf_col, count_col, step_col)
    )
    # The keys are uniform, so the range partition boundaries are known without sampling the data.
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    partition_id = (col("shuffle_key") * num_partitions).cast("int")
    return replicated_df.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("shuffle_key")


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return each source's `size`, target `share` of the output, and `rate` (mean copy count).

    Sizes are in characters unless `size` gives another measure, such as a column of token counts;
    every document counts as at least 1. The output is `epochs` times as large as the input.

    Shares are proportional to `weights`, normalised over the sources that have documents; unlisted
    sources get a share of 0. Without `weights`, shares are proportional to
    `size ** (1 / temperature)`, so 1 keeps the original distribution and higher values flatten it.
    """
    if not all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()]):
        raise ValueError("Weights and epochs must be finite and not negative")
    if not temperature > 0:
        raise ValueError("The temperature must be positive")
    doc_size = greatest(length("text") if size is None else size, lit(1))
    weight = F.pow("size", 1 / temperature) if weights is None else lit(0.0)
    if weights:
        source = col("source")
        weight_cases = [
            when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        weight = coalesce(*weight_cases, weight)
    sources_df = materialize(
        docs.groupBy("source")
        .agg(F.sum(doc_size).alias("size"))
        .withColumn("weight", weight)
    )
    total_size, total_weight = sources_df.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1)
    rate = share * (epochs * float(total_size or 0)) / col("size")
    return sources_df.coalesce(estimate_task_count(sources_df)).select(
        "source", "size", share.alias("share"), rate.alias("rate")
    )


def _build_poisson_cdf(rate: Column) -> Column:
    """Build a truncated, unnormalised Poisson CDF: `cumulative` masses from the `lowest` count.

    Starting from a mass of 1 near the mean, rather than `exp(-rate)`, avoids underflow for large
    rates.
    """
    half_width = _POISSON_TAIL_STDDEVS * (sqrt(rate) + 1)
    min_count = greatest(floor(rate - half_width), lit(0))

    def make_state(mass: Column, cumulative: Column) -> Column:
        return struct(mass.alias("mass"), cumulative.alias("cumulative"))

    def accumulate(acc: Column, count: Column) -> Column:
        mass = acc.mass * rate / count
        total = element_at(acc.cumulative, -1) + mass
        return make_state(mass, array_append(acc.cumulative, total))

    counts = sequence(min_count + 1, ceil(rate + half_width))
    cdf = aggregate(counts, make_state(lit(1.0), array(lit(1.0))), accumulate)
    return struct(min_count.alias("lowest"), cdf.cumulative.alias("cumulative"))


def _inverse_cdf(cdf: Column, probability: Column) -> Column:
    """Return the smallest count whose cumulative probability exceeds `probability`."""
    threshold = array(probability * element_at(cdf.cumulative, -1))
    num_below = transform(
        threshold, lambda t: F.size(F.filter(cdf.cumulative, lambda c: c <= t))
    )
    return cdf.lowest + num_below[0]


def _hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a 64-bit hash to a double in [0, 1)."""
    return shiftrightunsigned(hash_value, 11) / float(1 << 53)
