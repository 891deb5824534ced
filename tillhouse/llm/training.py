"""Shared training utilities: bounded sampling of labelled texts and an L-BFGS optimiser."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import sanitize_text
from tillhouse.operators.ranking import dedup_top_row
from tillhouse.scratch import ScratchDir

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sample_bottom_k(
    df: DataFrame, row_hash: Column, k: int, population: int
) -> DataFrame:
    """Return the ``k`` rows with the lowest ``row_hash``, a uniform 64-bit hash, from at least ``population`` rows.

    A plain top-k would send ``k`` rows from every task to a single task. Pre-filtering on the hash means that only
    a small multiple of ``k`` rows is shuffled in total.
    """
    fraction = min(1.0, (2 * k + 100) / max(population, 1))
    return (
        df.filter(row_hash <= min(int(fraction * 2**64), 2**64 - 1) - 2**63)
        .orderBy(row_hash)
        .limit(k)
    )


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_examples: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return ``id``, ``label`` and ``text`` for at most ``max_examples`` labelled documents, sampled by id hash.

    Sampling shuffles only ids, and ``max_examples`` bounds the broadcast used to join their texts.
    Ids must be integers. Null ids and labels are dropped. Each id keeps its highest label and its first text in
    sort order. Examples are then deduplicated by text and label.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    id_labels = labels.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(label_column).cast("int").alias("label"),
    )
    labelled_ids = (
        id_labels.dropna()
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts, "id", "left_semi")
    )
    sampled_ids = sample_bottom_k(
        labelled_ids, F.xxhash64("id"), max_examples, population=labelled_ids.count()
    )
    examples = dedup_top_row(
        texts.join(F.broadcast(sampled_ids), "id"), ["id"], [F.col("text")]
    )
    examples = examples.withColumn("digest", F.xxhash64("text"))
    return dedup_top_row(examples, ["digest", "label"], [F.col("id")]).select(
        "id", "label", "text"
    )


def collect_examples(examples: DataFrame, max_entries: int) -> pa.Table:
    """Collect examples to the driver in id hash order, up to a total of ``max_entries`` vector entries.

    ``examples`` has an ``id`` and a sparse ``vector``. The limit bounds memory even if every sampled text is long.
    """
    with ScratchDir(examples.sparkSession) as scratch:
        staged = scratch.stage(
            examples.withColumns(
                {"draw": F.xxhash64("id"), "entries": F.size("vector")}
            )
        )
        sizes = staged.select("draw", "entries").toArrow().sort_by("draw")
        cutoff = int(
            np.searchsorted(
                np.cumsum(sizes["entries"].to_numpy()), max_entries, side="right"
            )
        )
        if cutoff < len(sizes):
            staged = staged.filter(F.col("draw") < sizes["draw"][cutoff].as_py())
        return staged.toArrow().sort_by("draw")


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimise(
    objective: Objective,
    initial_point: np.ndarray,
    max_steps: int = 100,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimise a smooth ``objective``, which returns its value and gradient, using L-BFGS."""
    point = initial_point
    value, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        new_value, new_gradient = objective(point + step)
        while not new_value <= value + 1e-4 * (gradient @ step) and step @ step > 1e-24:
            step = step / 2
            new_value, new_gradient = objective(point + step)
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        converged = value - new_value <= tolerance * abs(value)
        point = point + step
        value = new_value
        gradient = new_gradient
        if converged:
            break
    return point


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian estimated from recent steps (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(1.0, float(np.linalg.norm(gradient)))
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append((step @ direction) / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= (step @ grad_delta) / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - (grad_delta @ direction) / (step @ grad_delta)
        ) * step
    return direction
