"""Upserts into a date-partitioned table.

An update usually moves a row to another date partition. A merge therefore rewrites the partitions that receive
rows or contain an incoming key, and drops any left empty. Only the keys are read from other partitions.
Existing keys that match the batch are found first. This set is usually small regardless of batch and table size,
so the unmatched existing rows can be rewritten without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_literal
from tillhouse.operators.joins import null_safe_join, bloom_prefilter
from tillhouse.operators.reshape import distinct_dates
from tillhouse.operators.skew import fits_broadcast
from tillhouse.scratch import ScratchDir
from tillhouse.tables.table import Table


def merge_rows(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    deduplicate: Callable[[DataFrame], DataFrame],
    before_write: Callable[[list[date]], None] | None = None,
    are_gathered: bool = False,
) -> None:
    """Upsert ``source_df`` into a table with one row per key.

    ``deduplicate`` reduces its input to one row per key, such as the latest. It receives both the existing and
    incoming rows for a key, so the merge is idempotent and independent of batch order. ``before_write`` is
    called with the partition dates that are about to change.

    Set ``are_gathered`` if the input is already range-partitioned by date and key, so that new partitions are
    written without a shuffle.
    """

    def rebalance_if_needed(df: DataFrame) -> DataFrame:
        return df if are_gathered else table.gathered(df)

    if not table.ensure(source_df).partitions() and before_write is None:
        table.replace_dates(rebalance_if_needed(deduplicate(source_df)))
        return
    with ScratchDir(table.spark) as scratch:
        incoming_df = scratch.stage(deduplicate(source_df))
        date_column = table.date_column
        if date_column in keys:
            # Keys cannot change partition, so rows for new dates have no matches and no partition is left empty.
            dates = distinct_dates(incoming_df, date_column)
            is_new = F.col(date_column).isin(
                [date_literal(d) for d in sorted(set(dates).difference(table.dates()))]
            )
            upserts_df = incoming_df.filter(~is_new | F.isnull(date_column))
            matched_df = scratch.stage(
                _find_matching_keys(table.read(dates), upserts_df, keys, date_column)
            )
        else:
            upserts_df = incoming_df
            matched_df = scratch.stage(
                _find_matching_keys(table.read(), upserts_df, keys, date_column)
            )
            dates = distinct_dates(
                incoming_df.select(date_column).union(matched_df.select(date_column)),
                date_column,
            )
        if not dates:
            return
        if before_write:
            before_write(dates)
        target_df, matched_keys = table.read(dates), matched_df.select(*keys)
        if can_broadcast := fits_broadcast(matched_keys):
            matched_keys = F.broadcast(matched_keys)
        unchanged_df = null_safe_join(target_df, matched_keys, keys, "left_anti")
        deduped_df = deduplicate(
            null_safe_join(target_df, matched_keys, keys, "left_semi").unionByName(
                upserts_df
            )
        )
        if can_broadcast:
            merged_df = unchanged_df.unionByName(table.gathered(deduped_df))
        else:
            merged_df = table.gathered(unchanged_df.unionByName(deduped_df))
        if date_column in keys:
            table.replace_dates(
                merged_df.unionByName(rebalance_if_needed(incoming_df.filter(is_new)))
            )
        else:
            table.replace_dates(merged_df, dates)


def _find_matching_keys(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str], date_column: str
) -> DataFrame:
    """Return the key and date columns of the ``target_df`` rows whose key appears in ``source_df``."""
    candidates_df = bloom_prefilter(
        target_df.select(*dict.fromkeys([*keys, date_column])), source_df, keys
    )
    return null_safe_join(candidates_df, source_df.select(*keys), keys, "left_semi")
