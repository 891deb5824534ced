"""An exact similarity join for strings at Levenshtein distance 1."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_one_edit_pairs(
    df: DataFrame, text_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Find all pairs ``text_a < text_b`` that match on ``within`` and differ by one insertion, deletion or substitution.

    ``df`` must be distinct. Two such strings become equal after deleting at most one character from each, so they
    are joined on hashes of their deletion variants, and only candidate pairs are joined back to their text for
    verification. The number of strings sharing a variant is bounded by its length times the alphabet size,
    regardless of how many strings share a prefix.
    """
    with_ids = df.select(*within, text_col, F.xxhash64(text_col, *within).alias("_id"))
    deletion_pos = F.col("_gap")
    variant = F.concat(
        F.substring(text_col, 1, deletion_pos), F.substr(text_col, deletion_pos + 2)
    )
    with_positions = with_ids.withColumn(
        "_gap", F.explode(F.sequence(F.lit(0), F.length(text_col)))
    )
    variant_hashes = with_positions.select(F.xxhash64(variant, *within), "_id")
    # Force a sort-merge join: Spark estimates the variants at the size of the input and might broadcast many times that.
    variant_matches = variant_hashes.toDF("_form", "_a").join(
        variant_hashes.toDF("_form", "_b").hint("merge"), "_form"
    )
    candidates = (
        variant_matches.filter("_a != _b")
        .select("_a", "_b")
        .distinct()
        .join(with_ids.toDF(*within, "text_a", "_a"), "_a")
        .join(with_ids.select(text_col, "_id").toDF("text_b", "_b"), "_b")
    )
    verified = candidates.filter(
        "text_a < text_b AND levenshtein(text_a, text_b, 1) = 1"
    )
    return verified.select(*within, "text_a", "text_b")
