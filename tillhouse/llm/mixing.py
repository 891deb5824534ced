"""Temperature mixing: each source's weight is its share of all tokens, raised to a common exponent and normalised.

An exponent of 1 preserves the corpus distribution, and 0 weights all sources uniformly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.columns import array_literal, unwrap, wrap
from tillhouse.operators.joins import lookup
from tillhouse.scratch import ScratchDir, stage

# Each job evaluates every exponent reachable in this many bisection steps, so sources are never collected.
BISECTION_STEPS_PER_JOB = 6
BISECTION_JOBS = 4
EPSILON = 1e-12


def estimate_token_count(text: Column | str) -> Column:
    """Estimate a document's token count as its word count plus one end-of-document token."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)) + 1


def find_exponent(
    sources: DataFrame, budget: float, target_entropy: float, max_epochs: float
) -> float:
    """Use bisection to find the lowest exponent that stays within ``target_entropy`` and ``max_epochs``.

    ``sources`` must have one row per source, with a positive ``tokens`` count. Both the entropy and the smallest
    source's epoch count decrease as the exponent increases. Returns 1 if no lower exponent satisfies both limits.
    """
    steps = 2**BISECTION_STEPS_PER_JOB
    raw_weight = F.pow("tokens", "exponent")
    entropy = F.log(F.sum(raw_weight)) - F.sum(raw_weight * F.log(raw_weight)) / F.sum(
        raw_weight
    )
    epochs = F.max(raw_weight / F.col("tokens")) * budget / F.sum(raw_weight)
    is_feasible = (entropy <= target_entropy * F.log(F.count("*")) + EPSILON) & (
        epochs <= max_epochs + EPSILON
    )
    low, high = 0.0, 1.0
    for _ in range(BISECTION_JOBS):
        step = (high - low) / steps
        candidates = array_literal([low + step * i for i in range(steps)], "double")
        trials = (
            sources.withColumn("exponent", F.explode(candidates))
            .groupBy("exponent")
            .agg(is_feasible)
            .collect()
        )
        high = min((exponent for exponent, passed in trials if passed), default=high)
        low = max(low, high - step)
        if low == high:
            break
    return high


def mix_sources(
    docs: DataFrame,
    tokens: Column,
    *,
    budget: int | None = None,
    target_entropy: float = 1.0,
    max_epochs: float = math.inf,
    seed: int = 0,
    source_column: str = "source",
    id_column: str = "doc_id",
) -> DataFrame:
    """Sample about ``budget`` tokens (default: the corpus total), returning one row per sampled document per epoch.

    Weights are flattened until their entropy reaches ``target_entropy`` (a fraction of the maximum) or a source
    would exceed ``max_epochs``. Each source's documents are hashed into blocks, and the block order is reshuffled
    every epoch. The last epoch is truncated at the source's token quota, to within half a document. This cutoff is
    computed from aggregates and applied to the documents as a filter.

    Adds ``source_weight``, ``exponent``, ``epoch`` (zero-based) and ``position``. Sorting by ``position`` interleaves
    the sources evenly and preserves their block order. A null source is treated as its own source. Null or negative
    ``tokens`` count as zero, and sources with no tokens are dropped. Rows with the same source and id, including
    duplicates and null ids, are all counted and sampled together. The result is independent of input partitioning.
    """
    if (
        not 0 <= target_entropy <= 1
        or max_epochs <= 0
        or (budget is not None and budget < 0)
    ):
        raise ValueError(
            "The entropy must be a share, the epochs positive, and the budget not negative."
        )
    source_key = F.coalesce(
        F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit("")
    )
    id_hash = F.xxhash64(F.lit(seed), id_column)
    keyed = wrap(
        docs,
        source=source_key,
        ticket=id_hash,
        tokens=F.greatest(tokens.cast("long"), F.lit(0)),
    )
    with ScratchDir(docs.sparkSession) as scratch:
        doc_sizes = scratch.stage(keyed.drop("row"))
        totals = doc_sizes.groupBy("source").agg(
            F.sum("tokens").alias("tokens"), F.count("*").alias("documents")
        )
        sources = scratch.stage(totals.filter(F.col("tokens") > 0).hint("rebalance"))
        total_tokens, max_source_docs = (
            sources.agg(F.sum("tokens"), F.max("documents")).fillna(0).first()
        )
        budget = total_tokens if budget is None else budget
        if total_tokens and budget > max_epochs * total_tokens:
            raise ValueError(
                f"{total_tokens} tokens cannot fill a budget of {budget} in {max_epochs} epochs."
            )
        exponent = find_exponent(sources, budget, target_entropy, max_epochs)
        block = F.pmod("ticket", F.lit(math.isqrt(max_source_docs) + 1))
        quotas = _compute_quotas(sources, budget, exponent)
        cutoffs = stage(
            _compute_epoch_cutoffs(
                doc_sizes.withColumn("block", block), quotas, seed, scratch
            ).hint("rebalance")
        )
    candidates = lookup(
        keyed.drop("tokens").withColumn("block", block), cutoffs, ["source"], "inner"
    )
    candidates = candidates.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), "last_epoch"))
    )
    candidates = candidates.withColumn("turn", _block_permutation_key(seed, "epoch"))
    in_budget = F.array("epoch", "turn", "ticket") <= F.array(
        "last_epoch", "last_turn", "last_ticket"
    )
    return unwrap(
        candidates.filter(in_budget),
        source_weight=F.col("weight"),
        exponent=F.lit(exponent),
        epoch=F.col("epoch"),
        position=F.try_divide(
            F.col("epoch") + F.col("turn") / 2.0**64 + 0.5, F.col("epochs")
        ),
    )


def _compute_quotas(sources: DataFrame, budget: int, exponent: float) -> DataFrame:
    """Compute each source's weight, epoch count and token quota for its final partial epoch (``wanted``)."""
    raw_weight = F.pow("tokens", F.lit(exponent))
    weight = raw_weight / (sources.agg(F.sum(raw_weight)).first()[0] or 1.0)
    quota = F.round(weight * budget).cast("long")
    return sources.select(
        "source",
        weight.alias("weight"),
        (quota / F.col("tokens")).alias("epochs"),
        F.call_function("div", quota, F.col("tokens")).cast("int").alias("last_epoch"),
        (quota % F.col("tokens")).alias("wanted"),
    )


def _compute_epoch_cutoffs(
    doc_sizes: DataFrame, quotas: DataFrame, seed: int, scratch: ScratchDir
) -> DataFrame:
    """Find the block where each source's final epoch ends and the last document, if any, to include from it.

    The block count is about the square root of the largest source's document count, which keeps the partitions of
    both windows to roughly that size.
    """
    tokens = F.sum("tokens").alias("tokens")
    blocks = lookup(
        doc_sizes.groupBy("source", "block").agg(tokens), quotas, ["source"], "inner"
    )
    blocks = blocks.withColumn("last_turn", _block_permutation_key(seed, "last_epoch"))
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("source").orderBy("last_turn")
    ) - F.col("tokens")
    blocks = blocks.withColumn("wanted", F.col("wanted") - preceding_tokens)
    last_blocks = scratch.stage(
        blocks.filter(F.col("wanted").between(0, F.col("tokens") - 1)).drop("tokens")
    )

    group_keys = ["source", "weight", "epochs", "last_epoch", "last_turn"]
    block_docs = (
        doc_sizes.join(last_blocks, ["source", "block"])
        .groupBy(*group_keys, "wanted", "ticket")
        .agg(tokens)
    )
    doc_midpoint = (
        F.sum("tokens").over(Window.partitionBy("source").orderBy("ticket"))
        - F.col("tokens") / 2
    )
    flagged_docs = block_docs.withColumn(
        "taken", F.when(doc_midpoint < F.col("wanted"), F.col("ticket"))
    )
    return flagged_docs.groupBy(*group_keys).agg(F.max("taken").alias("last_ticket"))


def _block_permutation_key(seed: int, epoch_column: str) -> Column:
    """Return a deterministic sort key that permutes a source's blocks for each epoch."""
    return F.xxhash64(F.lit(seed), "source", epoch_column, "block")
