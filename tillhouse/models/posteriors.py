"""The arithmetic of naive Bayes for one group of examples, inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Examples and tokens are taken a step at a time: at most this many, and fewer if a matrix would outgrow its cells.
STEP_ROWS, STEP_CELLS = 512, 2**21

# Scores this close differ only by the order in which they were summed.
TIE_TOLERANCE = 1e-11


def predict_labels(
    examples: pa.Table, model: pa.Table, usual: int, usual_prior: float
) -> pa.Table:
    """Replace ``tokens`` by the ``_code`` of the likeliest label, the lowest of a tie, and its ``confidence``.

    ``model`` has the ``weight`` that a ``token`` adds to the log ``prior`` of a label's ``code``. The ``usual`` label
    competes even if it is absent there. All other absent labels share the rest of the priors.
    """
    codes, first, columns = np.unique(
        np.append(model["code"], usual), return_index=True, return_inverse=True
    )
    priors = np.append(model["prior"], usual_prior)[first]
    unmet = max(1 - priors.sum(), 0.0)
    entries = pa.table(
        {"token": model["token"], "column": columns[:-1], "weight": model["weight"]}
    )
    by_token = entries.group_by("token", use_threads=False).aggregate(
        [("column", "list"), ("weight", "list")]
    )

    bags = examples["tokens"].combine_chunks()
    known = pc.index_in(bags.flatten(), by_token["token"].combine_chunks())
    owners = pc.list_parent_indices(bags).filter(known.is_valid()).to_numpy()
    tokens = known.drop_null().to_numpy()
    predicted = np.empty(len(bags), np.int64)
    confidence = np.empty(len(bags))
    step = min(STEP_ROWS, STEP_CELLS // len(codes) + 1)
    for start in range(0, len(bags), step):
        end = min(start + step, len(bags))
        theirs = slice(*np.searchsorted(owners, [start, end]))
        scores = np.tile(np.log(priors), (end - start, 1))
        _add_weights(scores, owners[theirs] - start, tokens[theirs], by_token, step)
        best = scores.max(axis=1)
        scores -= best[:, None]
        predicted[start:end] = codes[(scores >= -TIE_TOLERANCE).argmax(axis=1)]
        confidence[start:end] = 1 / (
            np.exp(scores, out=scores).sum(axis=1) + unmet * np.exp(-best)
        )
    return (
        examples.drop_columns("tokens")
        .append_column("_code", [predicted])
        .append_column("confidence", [confidence])
    )


def _add_weights(
    scores: np.ndarray,
    rows: np.ndarray,
    tokens: np.ndarray,
    by_token: pa.Table,
    step: int,
) -> None:
    """To each of ``rows`` of ``scores``, add the weights of the token beside it, which is a row of ``by_token``."""
    distinct, places = np.unique(tokens, return_inverse=True)
    for start in range(0, len(distinct), step):
        some, among = (
            by_token.take(distinct[start : start + step]),
            places // step == start // step,
        )
        counts = np.zeros((len(scores), len(some)))
        weights = np.zeros((len(some), scores.shape[1]))
        np.add.at(counts, (rows[among], places[among] - start), 1.0)
        columns, values = (
            some[name].combine_chunks() for name in ("column_list", "weight_list")
        )
        weights[
            pc.list_parent_indices(columns).to_numpy(), columns.flatten().to_numpy()
        ] = values.flatten().to_numpy()
        scores += counts @ weights
