"""Streaming aggregation of raw gauge lines into daily river statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from overbank.operators.readings import RIVER_DAY, clean_river, river_by_day
from overbank.sources.store import Outputs, StoredTable
from overbank.streaming.upserts import start_upserts


def start_daily_river(
    lines: DataFrame, states: DataFrame, outputs: Outputs, interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``daily_river`` table from a stream of raw gauge lines.

    There is no watermark, so late-arriving readings always update their event date. The state holds one
    small aggregate per day. Full aggregates are upserted rather than deltas, so batch replays are idempotent.
    """
    return start_upserts(
        river_by_day(clean_river(lines, states)),
        _daily_river_table(outputs),
        lambda batch_df, _: batch_df,
        interval,
    )


def read_daily_river(outputs: Outputs) -> DataFrame:
    """Read the stored statistics per district, day and measure."""
    return _daily_river_table(outputs).read()


def _daily_river_table(outputs: Outputs) -> StoredTable:
    return outputs.table(
        "daily_river", RIVER_DAY, partition="year(date) * 100 + month(date)"
    )
