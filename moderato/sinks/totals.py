"""Incremental aggregation into a table of running totals."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from moderato.functions.clock import timestamp_literal
from moderato.operators.ticks import get_time_span
from moderato.scratch import cached
from moderato.sinks.versioned import VersionedTable


def add_to_totals(
    table: VersionedTable,
    increments: DataFrame,
    time_column: str,
    batch_id: int | None = None,
    combine: Mapping[str, Callable[[str], Column]] | None = None,
    finish: Callable[[DataFrame], DataFrame] = lambda totals: totals,
    note: dict | None = None,
) -> None:
    """Upsert the sum of `increments` and the stored rows. `combine` overrides the aggregate function per column.

    `time_column` must be part of the table's key. Only stored rows whose timestamps appear in `increments`
    are read and rewritten. `finish` receives all totals for those timestamps, so it can derive shares across
    rows as well as per-row ratios.
    """
    value_columns = [name for name in increments.columns if name not in table.key]

    def aggregate_and_upsert(partial_totals: DataFrame) -> None:
        totals = partial_totals.groupBy(*table.key).agg(
            *((combine or {}).get(c, F.sum)(c).alias(c) for c in value_columns)
        )
        table.upsert(finish(totals), batch_id, note)

    stored_totals = table.read_if_any(batch_id)
    if stored_totals is None:
        aggregate_and_upsert(increments)
        return
    with cached(increments):
        min_ts, max_ts = get_time_span(increments, time_column)
        affected_totals = stored_totals.where(
            col(time_column).between(
                timestamp_literal(min_ts), timestamp_literal(max_ts)
            )
        ).join(increments.select(time_column), time_column, "left_semi")
        aggregate_and_upsert(
            affected_totals.select(*increments.columns).unionByName(increments)
        )
