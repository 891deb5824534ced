"""Unsupervised record linkage between master records and the customers in the daily extracts.

Implements the Fellegi-Sunter model (JASA, 1969). Each record pair is described by a comparison vector with one
agreement level per field. The u-probabilities (level frequencies among non-matches) are estimated from random
pairs, and the m-probabilities (among matches) are learned by expectation maximisation. Both need only the counts
of the agreement patterns, of which there are a few hundred at most.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.cleansing.customers import deduplicate_daily_extracts, plausible_age
from tillhouse.functions.text import full_name, normalize_text
from tillhouse.operators.joins import lookup
from tillhouse.operators.similarity import find_one_edit_pairs
from tillhouse.scratch import ScratchDir
from tillhouse.session import run_concurrently

RECORD_COLUMNS = ("custno", "firstname", "lastname", "age", "profession")
NUM_COMPARED_FIELDS = 5
SAME, CLOSE, DIFFERENT, UNKNOWN = range(4)

# Master rows are undated, so their ages may be up to this many years out of date.
STALE_YEARS = 4
EM_ITERATIONS = 50
PSEUDO_COUNT = 0.5

# Maps the fields of each blocking key to the field that is masked within that block.
BLOCKING_RULES = {
    ("name", "job"): None,
    ("name",): "job",
    ("first", "job"): "last",
    ("last", "job"): "first",
}

# Sentinel for a masked field. It cannot match a name or profession, as those are compared in lower case.
ANY_OTHER = "ANY OTHER"


@dataclass(frozen=True)
class LinkageModel:
    """Log odds that two records match: a ``prior`` plus a weight per field and agreement level."""

    prior: float
    weights: np.ndarray

    def odds(self, pattern_col: str) -> Column:
        """Return the match odds for a column of agreement patterns."""
        terms = [
            F.get(F.lit(level_weights), F.get(pattern_col, i))
            for i, level_weights in enumerate(self.weights.tolist())
        ]
        return F.exp(sum(terms, F.lit(self.prior)))


def link_customers(consumers: DataFrame, extracts: DataFrame, today: date) -> DataFrame:
    """Return each distinct master row with its most likely ``daily_custno``, ``match_probability`` and ``linked`` flag.

    A record is compared with every version of the customer with the same number, and with customers of a
    compatible age who share either its full name (within one edit) or its profession and first or last name.
    Customers who would produce the same agreement pattern are compared once and share the probability, so a
    common name cannot inflate the number of pairs. The lowest customer number represents the group.
    """
    spark = consumers.sparkSession
    scratch = ScratchDir(spark)
    master, daily = run_concurrently(
        spark,
        lambda: scratch.stage(_master_records(consumers, today)),
        lambda: scratch.stage(_daily_records(extracts)),
    )
    master_count = master.count()
    daily_count = daily.count()
    pairs, random_counts = run_concurrently(
        spark,
        lambda: scratch.stage(
            _candidate_pairs(master, daily, scratch).select(
                "record", "daily.custno", "holders", _comparison_vector()
            )
        ),
        lambda: _pattern_counts(
            _random_pairs(master, daily, max(daily_count, 1)).select(
                _comparison_vector()
            )
        ),
    )
    model = fit_model(
        _pattern_counts(pairs.dropna(subset=["custno"])),
        random_counts,
        master_count * daily_count,
    )

    odds = F.when(F.isnotnull("custno"), model.odds("pattern")).otherwise(0.0)
    represented_odds = F.sum(odds * (F.col("holders") - 1)).alias("represented")
    candidates = pairs.groupBy("record", "custno").agg(
        F.max(odds).alias("odds"), represented_odds
    )
    probability = F.max("odds") / (1 + F.sum(F.col("odds") + F.col("represented")))
    best_matches = candidates.groupBy("record").agg(
        F.min(F.struct(-F.col("odds"), "custno"))["custno"].alias("daily_custno"),
        probability.alias("match_probability"),
    )
    return best_matches.selectExpr(
        "record.*",
        "daily_custno",
        "match_probability",
        "match_probability > 0.5 AS linked",
    )


def fit_model(
    candidate_counts: list[tuple], random_counts: list[tuple], total_pairs: int
) -> LinkageModel:
    """Fit the model by EM from the ``(pattern, count)`` tuples of candidate pairs and random pairs."""
    u_probs = _level_frequencies(*_as_arrays(random_counts))
    patterns, counts = _as_arrays(candidate_counts)
    match_probs = np.mean(patterns <= CLOSE, axis=1)
    for _ in range(EM_ITERATIONS):
        expected_matches = match_probs @ counts + PSEUDO_COUNT
        prior = np.log(expected_matches / max(total_pairs - expected_matches, 1))
        weights = np.zeros((NUM_COMPARED_FIELDS, UNKNOWN + 1))
        weights[:, :UNKNOWN] = np.log(
            _level_frequencies(patterns, counts * match_probs) / u_probs
        )
        log_odds = prior + weights[np.arange(NUM_COMPARED_FIELDS), patterns].sum(axis=1)
        match_probs = 1 / (1 + np.exp(-log_odds))
    return LinkageModel(float(prior), weights)


def _as_arrays(pattern_counts: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    patterns = np.array([pattern for pattern, _ in pattern_counts], dtype=int).reshape(
        -1, NUM_COMPARED_FIELDS
    )
    return patterns, np.array([count for _, count in pattern_counts], dtype=float)


def _level_frequencies(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the smoothed frequency of each agreement level per field, among pairs where the field is known."""
    totals = (
        np.stack([counts @ (patterns == level) for level in range(UNKNOWN)], axis=1)
        + PSEUDO_COUNT
    )
    return totals / totals.sum(axis=1, keepdims=True)


def _pattern_counts(pairs: DataFrame) -> list[tuple]:
    return sorted(pairs.groupBy("pattern").count().collect())


def _comparison_columns(birth_year: Column) -> list[Column]:
    text_cols = {"first": "firstname", "last": "lastname", "job": "profession"}
    return [
        F.col("custno"),
        *(normalize_text(column).alias(name) for name, column in text_cols.items()),
        birth_year.alias("born"),
    ]


def _master_records(consumers: DataFrame, today: date) -> DataFrame:
    fields = F.struct(*_comparison_columns(today.year - plausible_age())).alias(
        "master"
    )
    return (
        consumers.select(*RECORD_COLUMNS)
        .distinct()
        .select(F.struct(*RECORD_COLUMNS).alias("record"), fields)
    )


def _daily_records(extracts: DataFrame) -> DataFrame:
    """Return each version of a customer's name and profession. Uses birth year, since age changes over time."""
    normalized = deduplicate_daily_extracts(extracts).select(
        *_comparison_columns(F.year("datadt") - plausible_age())
    )
    versions = normalized.groupBy("custno", "first", "last", "job").agg(
        F.min("born").alias("born")
    )
    return versions.select(F.struct("*").alias("daily"))


def _comparison_vector() -> Column:
    def compare_field(
        field: str, is_same: Column | None = None, is_close: Column | None = None
    ) -> Column:
        is_same = (
            F.col(f"master.{field}") == F.col(f"daily.{field}")
            if is_same is None
            else is_same
        )
        level = F.when(is_same.isNull(), UNKNOWN).when(is_same, SAME)
        return (level if is_close is None else level.when(is_close, CLOSE)).otherwise(
            DIFFERENT
        )

    def compare_name(field: str) -> Column:
        return compare_field(
            field, is_close=F.levenshtein(f"master.{field}", f"daily.{field}", 1) == 1
        )

    year_diff = F.col("master.born") - F.col("daily.born")
    birth_level = compare_field(
        "born", F.abs(year_diff) <= 1, year_diff.between(0, STALE_YEARS)
    )
    return F.array(
        compare_field("custno"),
        compare_name("first"),
        compare_name("last"),
        birth_level,
        compare_field("job"),
    ).alias("pattern")


def _candidate_pairs(
    master: DataFrame, daily: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Generate candidate pairs of ``master`` and ``daily`` records. Every master record appears at least once.

    ``holders`` is the number of customers that the daily record represents.
    """
    custno_pairs = lookup(
        master.select("*", "master.custno"),
        daily.select("*", "daily.custno"),
        ["custno"],
    )

    named_master = master.withColumn(
        "name", full_name("master.first", "master.last", " ")
    )
    named_daily = daily.withColumn("name", full_name("daily.first", "daily.last", " "))
    names = (
        named_master.select("name")
        .union(named_daily.select("name"))
        .dropna()
        .distinct()
    )
    symmetric_pairs = find_one_edit_pairs(names, "name").selectExpr(
        "stack(2, text_a, text_b, text_b, text_a) AS (name, other)"
    )
    name_variants = lookup(
        named_master, scratch.stage(symmetric_pairs), ["name"], "inner"
    )
    spellings = named_master.unionByName(
        name_variants.selectExpr("record", "master", "other AS name")
    )
    blocking_keys = F.array(
        *(_blocking_key("master", fields) for fields in BLOCKING_RULES)
    )
    master_blocks = (
        spellings.select("record", "master", F.explode(blocking_keys).alias("block"))
        .dropna()
        .distinct()
    )

    entries = [
        F.struct(
            _blocking_key("daily", fields).alias("block"),
            _masked_record(BLOCKING_RULES[fields]),
        )
        for fields in BLOCKING_RULES
    ]
    daily_blocks = named_daily.select(
        "daily.custno", F.inline(F.array(*entries))
    ).dropna()
    customer_count = F.count_distinct("custno").alias("holders")
    representatives = daily_blocks.groupBy("block", "seen").agg(
        F.min("custno").alias("custno"), customer_count
    )
    block_index = scratch.stage(
        representatives.select(
            "block", F.struct("custno", "seen.*").alias("daily"), "holders"
        )
    )
    is_age_compatible = F.expr(
        f"coalesce(master.born - daily.born BETWEEN -1 AND {STALE_YEARS}, true)"
    )
    blocked_pairs = lookup(
        master_blocks, block_index, ["block"], "inner", is_age_compatible
    ).drop("block")
    return blocked_pairs.unionByName(
        custno_pairs.drop("custno").withColumn("holders", F.lit(1))
    )


def _blocking_key(side: str, fields: tuple[str, ...]) -> Column:
    """Hash ``fields`` into a blocking key, or return null if any of them is null."""
    columns = [field if field == "name" else f"{side}.{field}" for field in fields]
    return F.when(
        F.concat(*columns).isNotNull(), F.xxhash64(F.lit(" ".join(fields)), *columns)
    )


def _masked_record(masked_field: str | None) -> Column:
    """Return the daily record with ``masked_field`` replaced by ``ANY_OTHER``, unless it is null.

    Pairs that do agree on that field are still compared unmasked in the name-and-job block.
    """
    fields = {name: F.col(f"daily.{name}") for name in ("first", "last", "job", "born")}
    if masked_field:
        fields[masked_field] = F.when(fields[masked_field].isNotNull(), ANY_OTHER)
    return F.struct(*(value.alias(name) for name, value in fields.items())).alias(
        "seen"
    )


def _random_pairs(master: DataFrame, daily: DataFrame, num_buckets: int) -> DataFrame:
    """Sample pseudo-random pairs by joining master records to one daily record per hash bucket."""
    daily_by_bucket = daily.groupBy(
        F.pmod(F.xxhash64("daily"), F.lit(num_buckets)).alias("slot")
    ).agg(F.min("daily").alias("daily"))
    return master.withColumn(
        "slot", F.pmod(F.xxhash64(F.lit("chance"), "record"), F.lit(num_buckets))
    ).join(daily_by_bucket, "slot")
