"""Bin-pack tokenized documents into fixed-length sequences, splitting only documents that exceed that length.

Pieces are sorted by length and assigned to pools round-robin, so every pool has the length distribution of the corpus
and packs nearly as well as the full corpus would. Each pool is packed by an island-model grouping genetic algorithm,
with each island processed as a separate group. Between epochs, a shuffle migrates each island's best packing to the
next island.
"""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    get,
    greatest,
    lit,
    min_by,
    octet_length,
    posexplode,
    sort_array,
    struct,
)

from docklake.llm.byte_pairs import ByteLevelBPEEncoder
from docklake.llm.frames import unique_column_name, add_row_numbers, stored
from docklake.llm.genetic import Island
from docklake.llm.text import make_text_udf
from docklake.llm.words import WORD_BATCH_LIMITS

_ID_BYTES = 4
_INDIVIDUAL_SCHEMA = (
    "pool long, island long, epochs long, lengths array<int>, bins array<int>"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. Each task holds ``population`` packings of at most ``pool_size`` pieces."""

    pool_size: int = 4_096
    islands: int = 3
    epochs: int = 3
    generations: int = 20
    population: int = 4
    seed: int = 0


def _split_token_ids(
    ids: np.ndarray, text_offsets: np.ndarray, end_id: int, capacity: int
) -> pa.ListArray:
    """Append ``end_id`` to each text in the concatenated ``ids`` and split it into pieces, counting from its end."""
    ids = np.insert(ids, text_offsets[1:], end_id).astype("<u4")
    text_ends = text_offsets[1:] + np.arange(1, len(text_offsets))
    piece_counts = -(-np.diff(text_ends, prepend=0) // capacity)
    pieces_after = (
        np.repeat(np.cumsum(piece_counts), piece_counts)
        - np.arange(piece_counts.sum())
        - 1
    )
    byte_offsets = _ID_BYTES * np.append(
        0, np.repeat(text_ends, piece_counts) - pieces_after * capacity
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    pieces = pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(piece_counts)), pa.int32()), pieces
    )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result only if it exceeds ``capacity`` tokens.

    Returns the id column, the zero-based ``piece`` index, its ``start`` token offset in the document, its ``length``,
    and its ``ids`` as little-endian uint32 values. Only a document's first piece can be shorter than ``capacity``.
    Null or empty text yields one piece containing only the end id. Every row produces its own pieces, even if its id
    is null or duplicated, and other columns are ignored. ``tokenizer_path`` points to a ``tokenizers`` library file.
    """
    encoder = ByteLevelBPEEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    tokenize_udf = make_text_udf(
        lambda texts: _split_token_ids(*encoder.encode(texts), end_id, capacity),
        "array<binary>",
        **WORD_BATCH_LIMITS,
    )

    def count_tokens(ids: Column) -> Column:
        return (octet_length(ids) / _ID_BYTES).cast("long")

    tokenized = docs.select(
        col(id_column).alias("doc"), tokenize_udf(text_column).alias("pieces")
    )
    tokenized = tokenized.withColumn("first_length", count_tokens(get("pieces", 0)))
    start = greatest(
        col("first_length") + (col("piece").cast("long") - 1) * capacity, lit(0)
    )
    return tokenized.select(
        "doc", "first_length", posexplode("pieces").alias("piece", "ids")
    ).select(
        col("doc").alias(id_column),
        "piece",
        start.alias("start"),
        count_tokens(col("ids")).alias("length"),
        "ids",
    )


def pack_sequences(
    pieces: DataFrame,
    capacity: int,
    id_column: str = "doc_id",
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, starting at 0 with no gaps.

    Every ``length`` must be between 1 and ``capacity``. All rows are packed, including duplicates, and other columns
    are passed through. Length ties are broken by id, so the result is deterministic. A pool never uses more sequences
    than best-fit decreasing would. All columns are materialized and shuffled, so drop unneeded ones first.
    """
    pieces = stored(pieces)
    has_valid_length = coalesce(col("length").between(1, capacity), lit(False))
    short_count, invalid_count = pieces.agg(
        count_if(col("length") < capacity), count_if(~has_valid_length)
    ).first()
    if invalid_count:
        raise ValueError(f"{invalid_count} pieces have no length from 1 to {capacity}")
    num_pools = max(1, -(-short_count // evolution.pool_size))
    row_number_column = unique_column_name(pieces, "number")
    assignment_column = unique_column_name(pieces, "place")
    numbered = add_row_numbers(pieces, row_number_column, ["length", id_column])

    # Short pieces are numbered first and their sequence ids stay in that range, so full pieces can use their row number.
    items = numbered.filter(col("length") < capacity).select(
        col(row_number_column).alias("number"), "length"
    )
    assignments = _pack_pools(items, num_pools, capacity, evolution).select(
        struct("*").alias(assignment_column)
    )
    joined = numbered.join(
        assignments.hint("merge"),
        col(row_number_column) == col(assignment_column)["number"],
        "left",
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc(row_number_column))
    return (
        joined.withColumn(
            "sequence_id",
            coalesce(col(assignment_column)["sequence_id"], row_number_column),
        )
        .withColumn("offset", F.sum("length").over(sequence_window) - col("length"))
        .drop(row_number_column, assignment_column)
    )


def _pack_pools(
    items: DataFrame, num_pools: int, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Return the ``sequence_id`` for each ``number``. Item ``n`` has index ``n // num_pools`` in pool ``n % num_pools``."""

    def run_epoch(individuals: pa.Table) -> pa.Table:
        pool_id = individuals["pool"][0].as_py()
        island_id = individuals["island"][0].as_py()
        lengths = individuals["lengths"].drop_null()[0].values.to_numpy()
        completed_epochs = individuals["epochs"][0].as_py()
        island = Island(
            lengths, capacity, (evolution.seed, pool_id, island_id, completed_epochs)
        )
        parents = (
            [bins.values.to_numpy() for bins in individuals["bins"]]
            if completed_epochs
            else island.found(evolution.population)
        )
        population = island.evolve(parents, evolution.population, evolution.generations)
        target_islands = [island_id] * len(population) + [
            (island_id + 1) % evolution.islands
        ]
        packings = (
            population[:1]
            if completed_epochs + 1 == evolution.epochs
            else [*population, population[0]]
        )
        return pa.table(
            {
                "pool": [pool_id] * len(packings),
                "island": target_islands[: len(packings)],
                "epochs": [completed_epochs + 1] * len(packings),
                "lengths": [lengths] + [None] * (len(packings) - 1),
                "bins": packings,
            }
        )

    individuals = (
        items.groupBy((col("number") % num_pools).alias("pool"))
        .agg(sort_array(collect_list(col("length").cast("int"))).alias("lengths"))
        .select(
            "*",
            explode(lit(list(range(evolution.islands)))).alias("island"),
            lit(0).alias("epochs"),
        )
    )
    # These rows are small but expensive to process, so fix the partition count to prevent AQE from coalescing them.
    num_partitions = min(
        num_pools * evolution.islands,
        int(items.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    for _ in range(evolution.epochs):
        individuals = (
            individuals.repartition(num_partitions, "pool", "island")
            .groupBy("pool", "island")
            .applyInArrow(run_epoch, _INDIVIDUAL_SCHEMA)
        )
    best_packings = individuals.groupBy("pool").agg(
        min_by("bins", struct(array_max("bins"), "island")).alias("bins")
    )
    return best_packings.select("pool", posexplode("bins").alias("seat", "bin")).select(
        (col("seat").cast("long") * num_pools + col("pool")).alias("number"),
        (col("bin").cast("long") * num_pools + col("pool")).alias("sequence_id"),
    )


def assemble_sequences(packed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, its ``documents`` and their start ``offsets``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", col(id_column).alias("doc"), "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("members"))
        .select(
            "sequence_id",
            aggregate("members.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("members.doc").alias("documents"),
            col("members.offset").alias("offsets"),
        )
    )
