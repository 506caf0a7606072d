"""Upsert sink shared by both streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from overbank.sources.store import StoredTable


def start_upserts(
    stream_df: DataFrame,
    table: StoredTable,
    get_changed_rows: Callable[[DataFrame, int], DataFrame],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that upserts the rows changed by each micro-batch.

    Without a ``trigger_interval``, the query processes all available input and then stops.
    The checkpoint is stored in the table directory because the two must stay consistent.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(
            lambda batch_df, batch_id: table.upsert(
                get_changed_rows(batch_df, batch_id)
            )
        )
        .option("checkpointLocation", f"{table.path}/checkpoint")
        .trigger(**trigger)
        .start()
    )
