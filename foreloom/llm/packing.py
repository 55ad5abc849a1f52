"""Bin-pack document pieces into training sequences and report a lower bound on the sequence count."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreloom.llm.kernels.bin_packing import best_fit_decreasing, lower_bound
from foreloom.llm.tasks import ship_package
from foreloom.sources.scratch import materialize

_PLACEMENT_SCHEMA = (
    "piece_no long, draw long, length long, partition long, sequence long, offset long, "
    "n_sequences long, lower_bound long"
)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    partition_pieces: int = 65_536,
    exchange_rounds: int = 3,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, with no gaps between pieces.

    Pieces must have a ``doc_id``, a ``piece`` number and a ``length`` from 1 to ``capacity``; any other
    length raises ValueError. They are hashed into partitions of about ``partition_pieces`` rows, each
    packed with best-fit decreasing. A partition is optimal if ``n_sequences`` equals its ``lower_bound``.
    The remaining partitions are paired differently in each round, and each pair's underfilled
    sequences are repacked together. The new packing is kept only if it uses fewer sequences.

    The output also includes both statistics and the ``partition``. Other columns pass through unless
    they share a name with one of these five. Duplicate rows are packed once per occurrence, and
    ties in length are broken by a hash of the IDs.
    """
    ship_package(pieces.sparkSession)
    indexed_pieces = materialize(
        pieces.select(
            F.monotonically_increasing_id().alias("piece_no"),
            F.struct("*").alias("row"),
        )
    )

    def pack_partition(partition: pd.DataFrame) -> pd.DataFrame:
        return _add_packing_stats(_pack_best_fit(partition, capacity), capacity)

    def repack_pair(pair: pd.DataFrame) -> pd.DataFrame:
        return _repack_partition_pair(pair, capacity)

    partitioned, n_partitions = _assign_partitions(
        indexed_pieces, capacity, partition_pieces
    )
    placements = materialize(
        partitioned.groupBy("partition").applyInPandas(
            pack_partition, _PLACEMENT_SCHEMA
        )
    )
    for bit in range(min(exchange_rounds, (n_partitions - 1).bit_length())):
        above_bound = placements.where("n_sequences > lower_bound")
        if above_bound.isEmpty():
            break
        pairs = above_bound.withColumn(
            "pair", F.col("partition").bitwiseOR(1 << bit)
        ).groupBy("pair")
        optimal = placements.where("n_sequences = lower_bound")
        placements = materialize(
            optimal.unionByName(pairs.applyInPandas(repack_pair, _PLACEMENT_SCHEMA))
        )

    row = F.col("row").withField(
        "sequence_id", F.expr("shiftleft(partition, 32) | sequence")
    )
    for name in ("offset", "partition", "n_sequences", "lower_bound"):
        row = row.withField(name, F.col(name))
    return (
        indexed_pieces.join(placements, "piece_no")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated ``ids``, total ``length`` and ordered ``pieces`` for each ``sequence_id``."""
    sorted_pieces = F.expr(
        "array_sort(collect_list(struct(offset, length, doc_id, piece, ids))) AS parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("length"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids)) AS ids",
            "length",
            "transform(parts, part -> struct(part.doc_id, part.piece, part.offset, part.length)) AS pieces",
        )
    )


def _assign_partitions(
    indexed_pieces: DataFrame, capacity: int, partition_pieces: int
) -> tuple[DataFrame, int]:
    """Validate lengths and hash-partition pieces evenly, returning the assignments and the partition count."""
    lengths = indexed_pieces.selectExpr(
        "piece_no",
        "xxhash64(row.doc_id, row.piece) AS draw",
        "bigint(row.length) AS length",
    )
    n_pieces, n_valid = lengths.selectExpr(
        "count(*)", f"count_if(length BETWEEN 1 AND {capacity})"
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length between 1 and {capacity}"
        )
    n_partitions = max(math.ceil(n_pieces / partition_pieces), 1)
    partitioned = lengths.selectExpr("*", f"pmod(draw, {n_partitions}) AS partition")
    if (
        n_partitions > 1
        and not partitioned.groupBy("partition")
        .count()
        .where(f"count > {2 * partition_pieces}")
        .isEmpty()
    ):
        # Hashing IDs makes packing deterministic, but heavily duplicated IDs cause skew, so fall back to piece_no.
        partitioned = lengths.selectExpr(
            "*", f"pmod(xxhash64(piece_no), {n_partitions}) AS partition"
        )
    return partitioned, n_partitions


def _pack_best_fit(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    pieces = pieces.sort_values(["draw", "piece_no"])
    sequences, offsets = best_fit_decreasing(pieces["length"].to_numpy(), capacity)
    return pieces.assign(sequence=sequences, offset=offsets)


def _add_packing_stats(partition: pd.DataFrame, capacity: int) -> pd.DataFrame:
    unique_sequences, dense_ids = np.unique(partition["sequence"], return_inverse=True)
    bound = lower_bound(partition["length"].to_numpy(), capacity)
    return partition.assign(
        sequence=dense_ids, n_sequences=len(unique_sequences), lower_bound=bound
    )


def _repack_partition_pair(pair: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Repack two partitions' underfilled sequences and, if that uses fewer, redistribute them round-robin."""
    pair = pair.drop(columns="pair")
    is_underfilled = (
        pair.groupby(["partition", "sequence"])["length"].transform("sum") < capacity
    )
    repacked = _pack_best_fit(pair[is_underfilled], capacity)
    if (repacked["offset"] == 0).sum() >= (pair["offset"][is_underfilled] == 0).sum():
        return pair
    partition_ids = np.unique(pair["partition"])
    repacked["partition"] = partition_ids[repacked["sequence"] % len(partition_ids)]
    repacked["sequence"] += len(pair)
    combined = pd.concat([pair[~is_underfilled], repacked])
    return pd.concat(
        _add_packing_stats(partition, capacity)
        for _, partition in combined.groupby("partition")
    )
