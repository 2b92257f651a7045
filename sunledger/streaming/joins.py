"""A stream-stream left outer join that keeps state bounded without losing late matches.

Most matching rows arrive close together. Spark's interval join handles those and evicts each row from state once
the watermark passes its window. Unmatched left rows are written immediately with null right columns and
reconciled through the store, against right rows that were persisted earlier or that arrive at any later time.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from sunledger.functions.moments import to_event_time, to_interval_string
from sunledger.operators.rows import all_of, first_per_key, all_not_null, union_all
from sunledger.runtime import materialize
from sunledger.schemas import Table
from sunledger.sources.scopes import matching
from sunledger.sources.store import Store
from sunledger.streaming.files import start


@dataclass(frozen=True)
class IntervalJoin:
    """Incrementally maintains the left outer join of two streams as a table.

    Attributes:
        result: The output table, which has the same key as the left stream.
        partners: The table that persists the right rows. Its key is the join key, and must
            start with an integer column that increases over time, which the store uses for file skipping.
        left_time, right_time: Each side's event-time column, a timestamp without time zone.
        window: The maximum event-time difference, in either direction, for rows to match in Spark's state.
        lateness: The watermark delay. Like `window`, it does not affect the result.

    On each side, rows with the same key must be exact duplicates. Rows with a null in a key or event time are dropped.
    """

    result: Table
    partners: Table
    left_time: str
    right_time: str
    window: datetime.timedelta
    lateness: datetime.timedelta

    def keep_current(
        self, left: DataFrame, right: DataFrame, store: Store, interval: str | None
    ) -> StreamingQuery:
        """Start the streaming join, resuming from its checkpoint in the store if one exists."""
        # The left side is used twice. Repartitioning lets Spark reuse the exchange and compute it only once.
        left = left.select(*self._left_columns).filter(
            all_not_null([*self.result.key, *self._on, self.left_time])
        )
        left = left.repartition(*self.result.key)
        right = right.select(*self.partners.columns).filter(
            all_not_null([*self._on, self.right_time])
        )
        events = union_all(
            [
                self._recent_pairs(left, right),
                left,
                right.withColumn("_is_partner", lit(True)),
            ]
        )
        process_batch = partial(
            self._settle, store=store.create([self.result, self.partners])
        )
        return start(
            events, store, self.result.name, process_batch, interval, mode="append"
        )

    @cached_property
    def _on(self) -> list[str]:
        return list(self.partners.key)

    @cached_property
    def _left_columns(self) -> list[str]:
        return [
            name
            for name in self.result.columns
            if name in self._on or name not in self.partners.columns
        ]

    def _recent_pairs(self, left: DataFrame, right: DataFrame) -> DataFrame:
        def watermark_and_deduplicate(
            df: DataFrame, time_col: str, watermark_col: str
        ) -> DataFrame:
            watermarked_df = df.withColumn(
                watermark_col, to_event_time(time_col)
            ).withWatermark(watermark_col, to_interval_string(self.lateness))
            return watermarked_df.dropDuplicates()

        right = right.withColumnsRenamed({name: f"_right_{name}" for name in self._on})
        window_sql = f"INTERVAL {to_interval_string(self.window)}"
        in_window = expr(
            f"_right_at >= _left_at - {window_sql} AND _right_at <= _left_at + {window_sql}"
        )
        condition = (
            all_of(col(name) == col(f"_right_{name}") for name in self._on) & in_window
        )
        matched_df = watermark_and_deduplicate(left, self.left_time, "_left_at").join(
            watermark_and_deduplicate(right, self.right_time, "_right_at"), condition
        )
        return matched_df.select(*self.result.columns)

    def _settle(self, events: DataFrame, store: Store) -> None:
        """Upsert a micro-batch's matched and unmatched rows, and reconcile stored rows whose match has now arrived."""
        events = materialize(events, "join-events")
        if events.isEmpty():
            return
        new_right_df = events.filter("_is_partner").select(*self.partners.columns)
        store.put(self.partners, new_right_df.distinct())

        is_unmatched = isnull(self.right_time)
        pending_df = store.live(self.result, matching(new_right_df, *self._on)).filter(
            is_unmatched
        )
        updates_df = union_all(
            df.select(*self.result.columns)
            for df in (events.filter(isnull("_is_partner")), pending_df)
        )
        updates_df = materialize(
            first_per_key(updates_df, self.result.key, is_unmatched), "join-rows"
        )
        unmatched_df = updates_df.filter(is_unmatched).select(*self._left_columns)
        stored_right_df = store.live(
            self.partners, matching(unmatched_df, *self._on)
        ).select(*self.partners.columns)
        store.put(
            self.result,
            updates_df.filter(~is_unmatched).unionByName(
                unmatched_df.join(stored_right_df, self._on, "left")
            ),
        )
