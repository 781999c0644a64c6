"""Bin-pack document pieces into as few training sequences as possible, without splitting them.

Pieces are sorted by length and assigned round-robin to pools of bounded size, so every pool has the
same length distribution and duplicate documents are spread across pools. Each pool is optimised by
an island-model genetic algorithm. Each island is one shuffle group, and between epochs its best
packing migrates to the next island in its pool. The search uses only the piece lengths.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from martmill.llm.bin_genetics import Island
from martmill.llm.frames import materialize_to_scratch
from martmill.operators.ordering import with_row_number
from martmill.operators.sizing import get_shuffle_partitions

_GENOMES_SCHEMA = pa.schema(
    {
        "pool": pa.int64(),
        "island": pa.int32(),
        "lengths": pa.list_(pa.int32()),
        "genomes": pa.list_(pa.list_(pa.int32())),
        "cost": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. Even an optimally packed pool wastes half a sequence on average."""

    pool_pieces: int = 16_384
    islands: int = 3
    population: int = 6
    epochs: int = 3
    generations: int = 40
    seed: int = 0


def pack_pieces(
    pieces: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, filling each sequence contiguously from 0.

    Requires `doc_id`, `piece` and `length`, as produced by `tokenize_into_pieces`. Every input row
    is returned once, including duplicates and rows with a null id. Raises `ValueError` if a length
    is null or outside 1 to `capacity`. Existing `sequence_id` and `offset` columns are replaced.
    Length ties are broken by `doc_id` and `piece`, so the result does not depend on row order.
    """
    rows = materialize_to_scratch(
        pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    )
    length = col("row.length")
    row_number = col("number")
    pool = col("pool")
    num_pieces, num_valid = rows.agg(
        count("*"), count_if(length.between(1, capacity))
    ).first()
    if num_valid < num_pieces:
        raise ValueError(
            f"{num_pieces - num_valid} pieces have no length from 1 to {capacity}"
        )
    num_pools = max(math.ceil(num_pieces / config.pool_pieces), 1)

    rows = with_row_number(
        rows, ["row.length", "row.doc_id", "row.piece"], "number", first=0
    )
    sorted_lengths = sort_array(collect_list(length.cast("int")))
    pools = rows.groupBy((row_number % num_pools).alias("pool")).agg(
        sorted_lengths.alias("lengths")
    )
    slots = _evolve_pools(pools, capacity, config, num_pools).select(
        "pool", posexplode(arrays_zip("genome", "lengths")).alias("place", "slot")
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(row_number.desc())
    assignments = slots.select(
        (col("place").cast("long") * num_pools + pool).alias("number"),
        (col("slot.genome").cast("long") * num_pools + pool).alias("sequence_id"),
        col("slot.lengths").alias("length"),
    ).withColumn("offset", F.sum("length").over(sequence_window) - col("length"))
    return rows.join(assignments.hint("merge"), "number").select(
        "row.*", "sequence_id", "offset"
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated `ids` and each piece's doc id and offset."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _evolve_pools(
    pools: DataFrame, capacity: int, config: EvolutionConfig, num_pools: int
) -> DataFrame:
    """Return each `pool, lengths` row with the best `genome` found by any of the pool's islands."""
    num_partitions = min(
        num_pools * config.islands, get_shuffle_partitions(pools.sparkSession)
    )
    islands = pools.select(
        "pool",
        explode(sequence(lit(0), lit(config.islands - 1))).alias("island"),
        "lengths",
        array().cast("array<array<int>>").alias("genomes"),
    )
    for epoch in range(config.epochs):
        islands = (
            islands.repartition(num_partitions, "pool", "island")
            .groupBy("pool", "island")
            .applyInArrow(
                _make_epoch_fn(epoch, capacity, config),
                from_arrow_schema(_GENOMES_SCHEMA),
            )
        )
    best = F.min(struct("cost", col("genomes")[0].alias("genome"), "lengths"))
    return islands.groupBy("pool").agg(best.alias("best")).select("pool", "best.*")


def _make_epoch_fn(
    epoch: int, capacity: int, config: EvolutionConfig
) -> Callable[[pa.Table], pa.Table]:
    def evolve_island(group: pa.Table) -> pa.Table:
        """Evolve an island's population and incoming migrant into a new population and migrant."""
        pool_id = group["pool"][0].as_py()
        island_id = group["island"][0].as_py()
        lengths = group["lengths"][0].values.to_numpy()
        genomes = (
            group["genomes"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        )
        island = Island(
            lengths, capacity, seed=[config.seed, pool_id, island_id, epoch]
        )
        # Shuffle order is arbitrary, so sort to keep the offspring identical across task retries.
        genomes = island.evolve(
            sorted(genomes, key=np.ndarray.tobytes),
            config.population,
            config.generations,
        )
        common_fields = {
            "pool": pool_id,
            "lengths": lengths,
            "cost": island.cost(genomes[0]),
        }
        population_row = {**common_fields, "island": island_id, "genomes": genomes}
        migrant_row = {
            **common_fields,
            "island": (island_id + 1) % config.islands,
            "genomes": genomes[:1],
        }
        return pa.Table.from_pylist([population_row, migrant_row], _GENOMES_SCHEMA)

    return evolve_island
