"""Best-fit bin packing of pieces into training sequences, in bulk-synchronous supersteps.

Each superstep range-sorts the pending pieces together with the gaps (remaining capacity) of the open sequences,
largest first. Assignment then reduces to bracket matching: a gap is an opening bracket and a piece is a closing one.
Each piece matches its best fit, the smallest gap that can hold it and is not taken by a higher-ranked piece.
Matching brackets have the same nesting depth, and depths are derived from ranks, so each depth is processed
independently and in parallel. The gaps are then updated for the next superstep. The driver sees only the number of
pieces and gaps of each size.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.columns import unwrap, wrap
from tillhouse.llm.ordering import range_rank
from tillhouse.operators.reshape import union_all
from tillhouse.scratch import ScratchDir, stage
from tillhouse.session import create_local_df


def pack_best_fit(
    pieces: DataFrame, capacity: int, *, length_column: str = "length"
) -> DataFrame:
    """Bin-pack rows into sequences of at most ``capacity`` tokens, adding ``sequence_id`` and ``offset``.

    Pieces are contiguous from offset 0 in each sequence. Sequence ids are unique but not consecutive. Duplicate rows
    are packed separately, and pieces of equal length are prioritised in read order. Every row is assigned unless its
    length is null, below 1 or above ``capacity``, in which case both columns are null.
    """
    rows = stage(
        wrap(
            pieces,
            size=F.col(length_column).cast("long"),
            id=F.monotonically_increasing_id(),
        )
    )
    size = F.col("size")
    # Two pieces longer than half the capacity cannot share a sequence, so each starts its own immediately.
    is_large = size.between(capacity // 2 + 1, capacity)
    is_small = F.coalesce(size.between(1, capacity // 2), F.lit(False))
    sequence_id = F.col("id") * 2
    gaps = rows.filter(is_large & (size < capacity)).select(
        sequence_id.alias("id"), (capacity - size).alias("size")
    )
    assignments = _place(rows.filter(is_small).select("id", "size"), gaps, capacity)
    large_piece_columns = {
        "sequence_id": F.when(is_large, sequence_id),
        "offset": F.when(is_large, F.lit(0).cast("long")),
    }
    packed_df = (
        rows.filter(~is_small)
        .withColumns(large_piece_columns)
        .unionByName(rows.filter(is_small).join(assignments, "id"))
    )
    return unwrap(packed_df, sequence_id=F.col("sequence_id"), offset=F.col("offset"))


def assemble_sequences(packed_df: DataFrame, *, ids_column: str = "ids") -> DataFrame:
    """Return one row per ``sequence_id``, with its token ``ids`` and the start ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", F.col(ids_column).alias("ids")))
    )
    sequences = (
        packed_df.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
    )
    return sequences.select(
        "sequence_id",
        F.flatten("pieces.ids").alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def sequences_needed(pieces: np.ndarray, gaps: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed, given histograms of piece and gap sizes.

    For every size, the pieces at least that long must fit in the gaps at least that long plus the new sequences,
    both by token count and by piece count.
    """
    capacity = len(gaps) - 1
    sizes = np.arange(capacity + 1)
    excess_tokens = np.cumsum(((pieces - gaps) * sizes)[::-1])
    lower_bound = -(-int(excess_tokens.max()) // capacity)
    piece_suffix_sums = np.cumsum(pieces[::-1])[::-1]
    gap_suffix_sums = np.cumsum(gaps[::-1])[::-1]
    for size in np.flatnonzero(pieces):
        excess_pieces = int(piece_suffix_sums[size] - gap_suffix_sums[size::size].sum())
        lower_bound = max(lower_bound, -(-excess_pieces // int(capacity // size)))
    return max(lower_bound, 0)


def _place(pending_df: DataFrame, gaps: DataFrame, capacity: int) -> DataFrame:
    """Assign every pending piece to a sequence, returning ``id``, ``sequence_id`` and ``offset``.

    Both inputs have ``id`` and ``size`` columns. Each superstep opens only as many empty sequences as the lower
    bound requires. New sequences have odd ids, and existing ones have even ids.
    """
    spark = pending_df.sparkSession
    size = F.col("size")
    assignments = [create_local_df(spark, [], "id long, sequence_id long, offset long")]
    total_opened = 0
    with ScratchDir(spark) as scratch:
        while min_size := pending_df.agg(F.min(size)).first()[0]:
            entries = _build_sweep_entries(pending_df, is_gap=0).unionByName(
                _build_sweep_entries(gaps.filter(size >= min_size), is_gap=1)
            )
            ranked_df, counts = range_rank(entries, "kind", ["id"], scratch)

            empty_kind = 2 * capacity + 1
            histogram = np.array([counts[kind] for kind in range(empty_kind + 1)])
            num_new_sequences = sequences_needed(histogram[0::2], histogram[1::2])
            new_sequence_id, rank = (
                2 * (F.col("id") + total_opened) + 1,
                F.col("id") + counts[empty_kind],
            )
            ranked_df = ranked_df.union(
                spark.range(num_new_sequences).select(
                    new_sequence_id, F.lit(empty_kind), rank
                )
            )
            counts[empty_kind] += num_new_sequences
            total_opened += num_new_sequences

            match_results = scratch.stage(_match_pieces_to_gaps(ranked_df, counts))
            matched_df = match_results.filter(F.col("sequence_id").isNotNull())
            offset_in_gap = (
                F.sum(size).over(
                    Window.partitionBy("sequence_id").orderBy(size.desc(), "id")
                )
                - size
            )
            assignments.append(
                matched_df.select(
                    "id",
                    "sequence_id",
                    (capacity - F.col("gap") + offset_in_gap).alias("offset"),
                )
            )
            pending_df = match_results.filter(F.col("sequence_id").isNull()).select(
                "id", "size"
            )
            previous_gaps = ranked_df.filter(F.col("kind") % 2 == 1).select(
                "id", F.shiftright("kind", 1).alias("size")
            )
            gaps = (
                previous_gaps.union(matched_df.select("sequence_id", -size))
                .groupBy("id")
                .agg(F.sum(size).alias("size"))
            )
        return stage(union_all(assignments))


def _build_sweep_entries(rows: DataFrame, is_gap: int) -> DataFrame:
    """Return ``id`` and the sort key ``kind``, which orders by size and puts a gap above pieces of the same size."""
    return rows.select("id", (2 * F.col("size") + is_gap).cast("int").alias("kind"))


def _match_pieces_to_gaps(ranked_df: DataFrame, counts: Counter[int]) -> DataFrame:
    """Return each piece's ``id`` and ``size`` with its matched ``sequence_id`` and ``gap``, or nulls if unmatched.

    A gap opens one bracket for each time the longest pending piece fits in it, so that short pieces do not
    need one superstep each. Each depth holds at most one piece and one gap of each size, however skewed the sizes are.
    """
    max_piece_size = max(kind // 2 for kind in counts if kind % 2 == 0)
    depth, depth_offsets, piece_end_depths = 0, [], []
    for kind in sorted(counts, reverse=True):
        size, is_gap = divmod(kind, 2)
        step = max(1, size // max_piece_size) if is_gap else -1
        depth_offsets.append((kind, size, step, depth))
        depth += step * counts[kind]
        if not is_gap:
            piece_end_depths.append(depth)
    depth_offsets_df = create_local_df(
        ranked_df.sparkSession,
        depth_offsets,
        "kind int, size long, step long, carry long",
    )

    depth_before = F.col("carry") + F.col("rank") * F.col("step")
    depth_after = depth_before + F.col("step")
    min_depth = (
        F.greatest(F.least(depth_before, depth_after), F.lit(min(piece_end_depths))) + 1
    )
    max_depth = F.greatest(depth_before, depth_after)
    candidates = ranked_df.join(F.broadcast(depth_offsets_df), "kind").filter(
        min_depth <= max_depth
    )
    brackets = candidates.select(
        "id", "kind", "size", F.explode(F.sequence(min_depth, max_depth)).alias("depth")
    )
    # Gaps and pieces alternate within a depth, so the row preceding a piece is its matching gap.
    depth_window = Window.partitionBy("depth").orderBy(F.desc("kind"))
    match_columns = {
        "sequence_id": F.lag("id").over(depth_window),
        "gap": F.lag("size").over(depth_window),
    }
    return (
        brackets.withColumns(match_columns)
        .filter(F.col("kind") % 2 == 0)
        .select("id", "size", *match_columns)
    )
