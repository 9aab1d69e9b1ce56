"""Pack documents into as few training sequences as possible, splitting only those that are too long.

Pieces are hash-partitioned into shards of bounded size, each an independent bin-packing problem. A shard
is solved with an island-model genetic algorithm, where each island is a Spark group that evolves its own
population. Between epochs, a shuffle migrates each island's best packing to the next island in the ring.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.bin_evolution import GeneticBinPacker
from riskloom.llm.tasks import (
    Columns,
    to_binary_array,
    lengths_to_offsets,
    map_batches,
    map_groups,
    iter_text_slices,
    sanitize_text,
)
from riskloom.llm.tokenizing import encode_documents, read_tokenizer
from riskloom.sources.scratch import materialize

SEQUENCE_TOKENS = 2048

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_ISLAND_SCHEMA = "shard long, island int, lengths array<int>, population array<array<int>>, cost double"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic search settings. Each shard wastes about half a sequence, so larger shards pack tighter but take longer."""

    shard_pieces: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 8
    seed: int = 42


def tokenize_and_split(
    docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (32-bit
    little-endian). A null or empty text yields a single one-token piece. Every row is processed regardless of
    its id, including duplicates; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    return map_batches(
        texts,
        partial(_pieces, read_tokenizer(tokenizer), capacity, end_id),
        _PIECE_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    search: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, replacing any existing columns of those names.

    Pieces in a sequence are contiguous from offset 0 and their total ``length`` is at most ``capacity``. No shard
    uses more sequences than best-fit decreasing would. Rows whose length is null or outside 1 to ``capacity``
    get nulls. Rows are sharded by input position, so duplicates do not cause skew.
    """
    indexed = pieces.select(
        F.struct("*").alias("piece"),
        F.monotonically_increasing_id().alias("row"),
        "length",
    )
    materialized = materialize(indexed)
    short_pieces = materialized.filter(F.col("length").between(1, capacity - 1)).select(
        "row", F.col("length").cast("int")
    )
    n_shards = max(1, -(-short_pieces.count() // search.shard_pieces))
    shards = short_pieces.groupBy(
        F.pmod(F.xxhash64("row"), F.lit(n_shards)).alias("shard")
    ).agg(F.sort_array(F.collect_list(F.struct("length", "row"))).alias("items"))

    packed_shards = shards.join(_find_best_packings(shards, capacity, search), "shard")
    binned = packed_shards.select(
        "shard", F.inline(F.arrays_zip("items", "bin"))
    ).select("shard", "bin", "items.*")
    sequence_window = Window.partitionBy("shard", "bin").orderBy("row")
    assignments = binned.select(
        "row",
        F.first("row").over(sequence_window).alias("sequence_id"),
        (F.sum("length").over(sequence_window) - F.col("length")).alias("offset"),
    )
    is_full = F.col("length") == capacity
    passthrough_columns = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    return materialized.join(assignments, "row", "left").select(
        *(F.col("piece")[name].alias(name) for name in passthrough_columns),
        F.when(is_full, F.col("row"))
        .otherwise(F.col("sequence_id"))
        .alias("sequence_id"),
        F.when(is_full, 0).otherwise(F.col("offset")).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, its pieces' ``doc_ids`` and ``offsets``, and the concatenated ``ids``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def _pieces(
    definition: str, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for part in iter_text_slices(batches):
        ids, bounds = encode_documents(definition, part["text"], end_id)
        n_pieces = -(-np.diff(bounds) // capacity)
        doc_indices = np.repeat(np.arange(part.num_rows), n_pieces)
        piece_indices = (
            np.arange(len(doc_indices)) - lengths_to_offsets(n_pieces)[doc_indices]
        )
        piece_offsets = np.append(
            bounds[doc_indices] + piece_indices * capacity, len(ids)
        )
        yield {
            "doc_id": part["doc_id"].take(doc_indices),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": np.diff(piece_offsets),
            "ids": to_binary_array(ids, piece_offsets),
        }


def _find_best_packings(
    shards: DataFrame, capacity: int, search: EvolutionConfig
) -> DataFrame:
    """Return each shard's ``bin`` assignments from the lowest-cost packing across its islands."""
    islands = shards.select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.lit(search.islands - 1))).alias("island"),
        F.col("items.length").alias("lengths"),
        F.array().cast("array<array<int>>").alias("population"),
    )
    next_island = ((F.col("island") + 1) % search.islands).alias("island")
    local_population = F.struct("island", "lengths", "population")
    migrant = F.struct(
        next_island, "lengths", F.slice("population", 1, 1).alias("population")
    )
    for epoch in range(search.epochs):
        epoch_input = (
            islands.select("shard", F.inline(F.array(local_population, migrant)))
            if epoch
            else islands
        )
        islands = map_groups(
            epoch_input,
            ["shard", "island"],
            partial(_run_epoch, capacity, search, epoch),
            _ISLAND_SCHEMA,
        )
    return islands.groupBy("shard").agg(
        F.min_by(F.col("population")[0], F.struct("cost", "island")).alias("bin")
    )


def _run_epoch(
    capacity: int, search: EvolutionConfig, epoch: int, group: pa.Table
) -> Columns:
    """Evolve one island for one epoch. Deterministic given the seed and input packings, so task retries are safe."""
    shard = group["shard"][0].as_py()
    island = group["island"][0].as_py()
    lengths = group["lengths"][0].values
    packer = GeneticBinPacker(
        lengths.to_numpy(),
        capacity,
        np.random.default_rng([search.seed, shard, island, epoch]),
    )
    input_packings = sorted(
        (packing.values.to_numpy() for row in group["population"] for packing in row),
        key=bytes,
    )
    population = packer.evolve(
        input_packings or packer.founders(search.population),
        search.population,
        search.generations,
    )
    return {
        "shard": [shard],
        "island": [island],
        "lengths": [lengths.to_numpy()],
        "population": [population],
        "cost": [packer.cost(population[0])],
    }
