"""Approximate Euclidean nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each vector is assigned to the cell defined by the nearest centroids of its two halves, and consecutive cells are
grouped into segments of roughly equal size. Each query is shuffled to the segments that contain its nearest cells,
where the entries of those cells are reranked by exact distance. Neither the full set of vectors nor the queries are
collected or broadcast.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.codebooks import Codebooks
from tillhouse.llm.sparse import spans
from tillhouse.llm.training import sample_bottom_k
from tillhouse.llm.workers import build_list_array, share
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import dedup_top_row, top_n_per_key
from tillhouse.scratch import ScratchDir, stage

NEIGHBOURS_SCHEMA = "query_id long, id long, score double"
ROWS_PER_CELL = 8


@dataclass(frozen=True)
class CellDirectory:
    """Entry count and segment range of each cell. A hot cell spans multiple segments."""

    codebooks: Codebooks
    sizes: np.ndarray
    first_segments: np.ndarray
    segment_counts: np.ndarray

    def filled_cells(self, query: np.ndarray) -> Iterator[int]:
        """Iterate over the non-empty cells, nearest first."""
        return (cell for cell in self.codebooks.traverse(query) if self.sizes[cell])

    def visits(
        self, query: np.ndarray, depth: int, min_entries: int
    ) -> tuple[np.ndarray, pa.ListArray]:
        """Return the segments to probe and the cells to probe in each.

        Selects the ``depth`` nearest non-empty cells, or more if needed to reach ``min_entries`` entries.
        """
        probed_cells, entry_count = [], 0
        for cell in self.filled_cells(query):
            probed_cells.append(cell)
            entry_count += self.sizes[cell]
            if len(probed_cells) >= depth and entry_count >= min_entries:
                break
        cells = np.sort(np.array(probed_cells, np.int32))
        cell_indices, segments = spans(
            self.first_segments[cells],
            self.first_segments[cells] + self.segment_counts[cells],
        )
        unique_segments, segment_indices = np.unique(segments, return_inverse=True)
        return unique_segments, build_list_array(
            segment_indices, cells[cell_indices], len(unique_segments)
        )


@dataclass(frozen=True)
class MultiIndex:
    """The indexed ``entries`` (``id``, ``vector``, ``cell``, ``segment``) and a sample of them for tuning."""

    entries: DataFrame
    directory: CellDirectory
    sample_ids: np.ndarray
    sample: np.ndarray


def build_index(
    df: DataFrame,
    *,
    max_centroids: int = 1024,
    max_sample_values: int = 2**21,
    segment_values: int = 2**18,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> MultiIndex:
    """Build an inverted multi-index over the valid vectors in ``df``.

    Each vector half gets at most ``max_centroids`` centroids, which bounds the directory size. Centroids are fitted
    on a random sample of distinct vectors, capped at ``max_sample_values`` components in total. Each segment holds
    about ``segment_values`` components.

    A row is skipped if its id is null, or if its vector is null, is all zeros, has a null or non-finite component,
    or does not have the most common length. Duplicate ids are resolved by keeping the vector that sorts first.
    """
    spark = df.sparkSession
    with ScratchDir(spark) as scratch:
        valid_df = scratch.stage(_select_valid_vectors(df, id_column, vector_column))
        length_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
        dimensions, count = length_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        vectors = valid_df.filter(F.size("vector") == dimensions)
        sample_keys = vectors.groupBy(F.xxhash64("vector").alias("draw")).agg(
            F.min("id").alias("id")
        )
        sample_keys = sample_bottom_k(
            sample_keys,
            F.col("draw"),
            max(1, max_sample_values // dimensions),
            population=sample_keys.count(),
        )
        sample_table = (
            vectors.join(F.broadcast(sample_keys), "id").toArrow().sort_by("draw")
        )
        sample = _to_matrix(sample_table["vector"], dimensions)
        num_centroids = min(max_centroids, math.isqrt(count // ROWS_PER_CELL) + 1)
        codebooks = Codebooks.fit(
            sample if count else np.zeros((1, dimensions)), num_centroids
        )
        broadcast_codebooks = share(spark, codebooks)

        @F.arrow_udf("long")
        def assign_cell(batch: pa.Array) -> pa.Array:
            return pa.array(
                broadcast_codebooks.value.cells_of(_to_matrix(batch, dimensions))
            )

        assigned_df = stage(vectors.withColumn("cell", assign_cell("vector")))

    cell_counts = assigned_df.groupBy("cell").count().toArrow()
    sizes = np.zeros(codebooks.cell_count, np.int64)
    sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    rows_per_segment = max(1, segment_values // dimensions)
    first_segments = (np.cumsum(sizes) - sizes) // rows_per_segment
    segment_counts = np.maximum(1, sizes // rows_per_segment)
    cell_segments = spark.createDataFrame(
        pa.table(
            {
                "cell": np.arange(len(sizes)),
                "first": first_segments,
                "spread": segment_counts,
            }
        )
    )
    segment = F.col("first") + F.pmod(F.xxhash64("id"), F.col("spread"))
    entries = assigned_df.join(F.broadcast(cell_segments), "cell").select(
        "id", "vector", "cell", segment.alias("segment")
    )
    return MultiIndex(
        entries,
        CellDirectory(codebooks, sizes, first_segments, segment_counts),
        sample_table["id"].to_numpy(),
        sample,
    )


def tune_probe_depth(
    index: MultiIndex, k: int, recall: float, max_trials: int = 200
) -> int:
    """Estimate how many cells a query must probe to reach the target ``recall`` at ``k``.

    Ground truth comes from a brute-force search of all entries for up to ``max_trials`` vectors of the index's sample.
    """
    trial_ids = index.sample_ids[:max_trials]
    trials = index.sample[:max_trials]
    broadcast_trials = share(index.entries.sparkSession, (trial_ids, trials))
    entries = index.entries.select("id", "vector", "cell")
    candidates = entries.mapInArrow(
        partial(_brute_force_search, broadcast_trials, k),
        f"{NEIGHBOURS_SCHEMA}, cell long",
    )
    true_cells = defaultdict(list)
    for row in _select_top_k(candidates, k).collect():
        true_cells[row.query_id].append(row.cell)
    depths = []
    for trial_id, trial in zip(trial_ids, trials, strict=True):
        target_cells = true_cells[trial_id]
        expected_count = len(depths) + len(true_cells[trial_id])
        for depth, cell in enumerate(index.directory.filled_cells(trial), start=1):
            depths += [depth] * target_cells.count(cell)
            if len(depths) == expected_count:
                break
    return int(np.quantile(depths or [1], recall, method="higher"))


def search(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    depth: int,
    *,
    queries_per_task: int = 2048,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find each query's ``k`` nearest entries within its ``depth`` nearest cells.

    Returns ``query_id``, ``rank``, the id column and ``score``, the exact distance in double precision. Ranks start
    at 1, and ties go to the lower id. The entry with the query's own id is excluded. A query probes additional cells
    until it has ``k`` entries or the index is exhausted. Rows that ``build_index`` would skip get no results. To limit
    skew, a segment probed by more than ``queries_per_task`` queries is salted across multiple tasks.
    """
    spark = queries.sparkSession
    dimensions = index.sample.shape[1]
    valid_queries = _select_valid_vectors(queries, id_column, vector_column).filter(
        F.size("vector") == dimensions
    )
    plan_probes = partial(
        _plan_probes, share(spark, index.directory), dimensions, depth, k + 1
    )
    probes = stage(
        valid_queries.mapInArrow(
            plan_probes,
            "query_id long, query array<double>, segment long, cells array<int>",
        )
    )
    salt_counts = stage(
        probes.groupBy("segment").agg(
            F.ceil(F.count("*") / queries_per_task).alias("teams")
        )
    )
    salted_probes = lookup(probes, salt_counts, ["segment"], "inner").withColumn(
        "team", F.pmod(F.xxhash64("query_id"), "teams")
    )
    salted_entries = lookup(index.entries, salt_counts, ["segment"], "inner")
    salted_entries = salted_entries.withColumn(
        "team", F.explode(F.sequence(F.lit(0), F.col("teams") - 1))
    )
    cogrouped = (
        salted_probes.drop("teams")
        .groupBy("segment", "team")
        .cogroup(salted_entries.drop("teams").groupBy("segment", "team"))
    )

    def rerank(segment_probes: pa.Table, entries: pa.Table) -> pa.Table:
        return _rerank(segment_probes, entries.sort_by("cell"), dimensions, k)

    neighbours = _select_top_k(cogrouped.applyInArrow(rerank, NEIGHBOURS_SCHEMA), k)
    return neighbours.select("query_id", "rank", F.col("id").alias(id_column), "score")


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    valid_df = vectors.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return dedup_top_row(valid_df, ["id"], [F.col("vector")])


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    return top_n_per_key(
        candidates, ["query_id"], [F.col("score"), F.col("id")], k, "rank"
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return (
        pc.list_flatten(vectors)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), dimensions)
    )


def _find_k_nearest(
    query_id: int, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the indices and distances of the ``k`` vectors nearest to ``query``, excluding ``query_id`` itself."""
    distances = np.sqrt(np.square(vectors - query).sum(axis=1))
    order = np.lexsort((ids, distances))[: k + 1]
    top_indices = order[ids[order] != query_id][:k]
    return top_indices, distances[top_indices]


def _brute_force_search(
    trials: Broadcast, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trial_ids, queries = trials.value
    for batch in batches:
        ids = batch["id"].to_numpy()
        cells = batch["cell"].to_numpy()
        vectors = _to_matrix(batch["vector"], queries.shape[1])
        for query_id, query in zip(trial_ids, queries, strict=True):
            top_indices, scores = _find_k_nearest(query_id, query, ids, vectors, k)
            yield _build_result_batch(query_id, ids[top_indices], scores).append_column(
                "cell", pa.array(cells[top_indices])
            )


def _plan_probes(
    directory: Broadcast,
    dimensions: int,
    depth: int,
    min_entries: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for query_id, query in zip(
            batch["id"].to_numpy(), _to_matrix(batch["vector"], dimensions), strict=True
        ):
            segments, cells = directory.value.visits(query, depth, min_entries)
            query_vectors = pa.array([query] * len(segments), pa.list_(pa.float64()))
            query_ids = np.full(len(segments), query_id)
            yield pa.record_batch(
                {
                    "query_id": query_ids,
                    "query": query_vectors,
                    "segment": segments,
                    "cells": cells,
                }
            )


def _rerank(probes: pa.Table, entries: pa.Table, dimensions: int, k: int) -> pa.Table:
    """Return each query's ``k`` nearest entries within its probed cells. ``entries`` must be sorted by cell."""
    ids = entries["id"].to_numpy()
    cells = entries["cell"].to_numpy()
    vectors = _to_matrix(entries["vector"], dimensions)
    results = [_build_result_batch(0, ids[:0], np.zeros(0))]
    queries = _to_matrix(probes["query"], dimensions)
    for query_id, query, probed_cells in zip(
        probes["query_id"].to_numpy(), queries, probes["cells"], strict=True
    ):
        _, candidate_indices = spans(
            *(
                np.searchsorted(cells, probed_cells.values.to_numpy(), side)
                for side in ("left", "right")
            )
        )
        top_indices, scores = _find_k_nearest(
            query_id, query, ids[candidate_indices], vectors[candidate_indices], k
        )
        results.append(
            _build_result_batch(query_id, ids[candidate_indices[top_indices]], scores)
        )
    return pa.Table.from_batches(results).combine_chunks()


def _build_result_batch(
    query_id: int, ids: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"query_id": np.full(len(ids), query_id, np.int64), "id": ids, "score": scores}
    )
