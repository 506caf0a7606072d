"""Fixed-length daily rain and river sequences, one per state and year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    explode,
    lit,
    make_date,
    row_number,
    sequence,
    year,
)

from overbank.operators.events import PHASE_DAYS, STATE_YEAR_KEY

SEQUENCE_VALUES = ["rain_mean", "rain_sum", "river_mean", "river_max"]
MONSOON_DAYS = 30
EVENT_SEQUENCE_DAYS = 90
# The month and day on which a monsoon sequence ends.
MONSOON_END = (8, 31)


def sequence_years(state_days: DataFrame) -> DataFrame:
    """Return the distinct (state, year) pairs that have readings, and therefore a monsoon sequence."""
    return state_days.select("state", year("date").alias("year")).distinct()


def sequences_to_monsoon_end(
    state_days: DataFrame, length: int = MONSOON_DAYS
) -> DataFrame:
    """Build a ``length``-day sequence ending on 31 August for each state and year with readings."""
    last_day = make_date("year", *map(lit, MONSOON_END))
    anchors = sequence_years(state_days).withColumn(
        "first_day", date_sub(last_day, length - 1)
    )
    return hydro_sequences(state_days, anchors, length)


def sequences_around_events(
    state_days: DataFrame,
    events: DataFrame,
    length: int = EVENT_SEQUENCE_DAYS,
    lead_days: int = PHASE_DAYS,
) -> DataFrame:
    """Build a ``length``-day sequence starting ``lead_days`` before each event."""
    anchors = events.select(
        "event_id",
        "state",
        col("event_year").alias("year"),
        date_sub("start_date", lead_days).alias("first_day"),
    )
    return hydro_sequences(state_days, anchors, length)


def hydro_sequences(
    state_days: DataFrame, anchors: DataFrame, length: int
) -> DataFrame:
    """Expand each anchor into ``length`` daily rows from its ``first_day``, filling missing days and values with 0."""
    steps = anchors.withColumn("step", explode(sequence(lit(0), lit(length - 1))))
    days = steps.withColumn("date", date_add("first_day", "step")).join(
        state_days, ["state", "date"], "left"
    )
    keys = anchors.drop("first_day").columns
    return days.select(*keys, "step", "date", *SEQUENCE_VALUES).fillna(
        0.0, SEQUENCE_VALUES
    )


def normalise_for_signature(steps: DataFrame) -> DataFrame:
    """Cast values to single precision for a stable signature, since a sum's last bits depend on summation order."""
    return steps.withColumns(
        {name: col(name).cast("float") for name in SEQUENCE_VALUES}
    )


def attach_sequence_index(nodes: DataFrame, state_years: DataFrame) -> DataFrame:
    """Add the global ``sequence_index`` of each node's sequence, or null if it has none.

    ``state_years`` has one row per configured state and calendar year, so an unpartitioned window is safe.
    """
    position = row_number().over(Window.orderBy("state", "year")).cast("long") - 1
    index_lookup = state_years.select(
        "state", col("year").alias("event_year"), position.alias("sequence_index")
    )
    return nodes.join(index_lookup, STATE_YEAR_KEY, "left")
