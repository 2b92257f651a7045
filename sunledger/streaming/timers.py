"""Event-time timers that emit a key after a timeout, even if no new rows arrive for it."""

from __future__ import annotations

import datetime
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    col,
    explode,
    timestamp_millis,
    unix_millis,
    when,
)

from sunledger.functions.moments import (
    to_event_time,
    duration_to_micros,
    to_epoch_micros,
    to_interval_string,
)

# The resolution of Spark's watermarks.
_TICK = datetime.timedelta(milliseconds=1)


def emit_expired_timers(
    stream: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    timeout: datetime.timedelta,
    only: Column,
) -> DataFrame:
    """Emit the key of each row matching `only` once stream time is more than `timeout` past the row's event time.

    Stream time is the maximum event time across all rows, encoded by `_step`. It takes effect in the next
    micro-batch, which Spark runs even without new data. Keys may be emitted more often than necessary. A row whose
    timeout has already expired on arrival may not register a timer.

    Each timer is a (key, step) aggregation group that Spark emits and evicts when the watermark reaches it. This
    limits state to recent events and spreads hot keys across tasks. The query must run in append mode.
    """
    # Shift timers back by the watermark delay to compensate for it. This also places them before their row's step.
    delay_steps = 2 * math.ceil(timeout / _TICK) + 3
    event_step = _step(col(time_col))
    deadline_step = _step(col(time_col) + timeout)
    # A deadline between two milliseconds can expire within its own step, so set timers at that step and the next.
    timers = array(
        deadline_step + 1 - delay_steps,
        when(deadline_step % 2 != 0, deadline_step - delay_steps),
    )
    steps = array_append(
        when(only, array_compact(timers)).otherwise(array()), event_step
    )
    return (
        stream.select(
            *key_cols,
            timestamp_millis(event_step).alias("_now"),
            explode(steps).alias("_step"),
        )
        .withColumn("_clock", timestamp_millis("_step"))
        .withWatermark("_clock", to_interval_string(delay_steps * _TICK))
        # Each row's own step is needed only to advance the watermark. Keep just the timer rows.
        .filter(col("_clock") < col("_now"))
        .groupBy(*key_cols, "_clock")
        .count()
        .select(*key_cols)
    )


def _step(timestamp: Column) -> Column:
    """Encode a timestamp in half-millisecond steps: even on an exact millisecond, odd anywhere in between.

    Mapping each step to one watermark tick distinguishes a time exactly at a deadline from one just past it.
    """
    return 2 * unix_millis(to_event_time(timestamp)) + (
        to_epoch_micros(timestamp) % duration_to_micros(_TICK) != 0
    ).cast("int")
