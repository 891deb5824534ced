"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.scratch import ScratchDir, stage

# Reseeding the random node order guarantees progress. Reusing it for a few passes lets a star graph contract in two.
PASSES_PER_ORDER = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another by a bigint edge ``(a, b)``.

    A component's ID is one of its node IDs. In each pass, every node selects the lowest-hash node among itself and
    its neighbours as its representative, and merges into that node's own representative. This shrinks any graph by
    a constant factor on average, so even a long chain takes a logarithmic number of passes, each cheaper than the last.
    """
    with ScratchDir(edges.sparkSession) as scratch:
        edges = scratch.stage(_normalize_edges(edges))
        contractions = []
        while not contractions or not edges.isEmpty():
            representatives = scratch.stage(
                _select_representatives(
                    edges, seed=len(contractions) // PASSES_PER_ORDER
                )
            )
            contraction = scratch.stage(
                _relabel(representatives, "component", representatives)
            )
            edges = scratch.stage(
                _normalize_edges(
                    _relabel(_relabel(edges, "a", contraction), "b", contraction)
                )
            )
            contractions.append(contraction)
        labels = contractions.pop()
        while len(contractions) > 1:
            labels = scratch.stage(_relabel(contractions.pop(), "component", labels))
        return stage(
            _relabel(contractions[0], "component", labels) if contractions else labels
        )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_node = F.when(
        F.xxhash64("a", F.lit(seed)) < F.xxhash64("b", F.lit(seed)), F.col("a")
    ).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("winner")
    )
    return candidates.groupBy("node").agg(
        F.min_by("winner", F.xxhash64("winner", F.lit(seed))).alias("component")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = lookup(df, labels.toDF(column, "_label"), [column])
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")
