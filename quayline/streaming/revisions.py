"""Incremental recomputation of results affected by late-arriving data.

A watermark would drop rows that arrive too late. Order-dependent streams instead retain their
input and recompute results only for the keys in a batch, starting from each key's earliest
timestamp. A late row requires more recomputation for its key but is never dropped.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayline.frames import LookupTable
from quayline.functions.times import interval, timestamp_literal
from quayline.sources.warehouse import DELETE_FLAG, PART_LABEL, Parts, Transaction

# Maximum number of per-batch parts in a table before they are compacted into daily parts.
MAX_BATCH_PARTS = 32

_END_OF_DAY = " 24:00"
_FAR_FUTURE = datetime(9999, 12, 31)


class AffectedKeys:
    """The keys affected by a batch, each with its earliest timestamp as ``since``."""

    def __init__(self, df: DataFrame, keys: Sequence[str], time: Column) -> None:
        self._keys = list(keys)
        observation = Observation()
        starts_df = df.groupBy(*keys).agg(F.min(time).alias("since"))
        self.starts = LookupTable(
            starts_df.observe(observation, F.min("since").cast("string").alias("since"))
        )
        self.earliest = datetime.fromisoformat(
            observation.get["since"] or str(_FAR_FUTURE)
        )

    def among(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the affected keys and add their ``since`` column."""
        return self.starts.join(df, self._keys)

    def mark(self, df: DataFrame, time: str) -> DataFrame:
        joined_df = self.starts.join(df, self._keys, "left")
        return joined_df.withColumn(DELETE_FLAG, F.col(time) >= F.col("since"))


@dataclass(frozen=True)
class TimeIndexedTable:
    """A table whose parts are labelled by their maximum ``time``, so reads can prune older parts."""

    commit: Transaction
    name: str
    time: str

    def add(self, df: DataFrame, label: str) -> DataFrame:
        """Append a batch and return its rows as read back from storage."""
        observation = Observation()
        observed_df = df.observe(
            observation, F.max(self.time).cast("string").alias("latest")
        )
        staged = self.commit.warehouse.stage(observed_df, label)
        max_time = observation.get["latest"]
        parts = (
            staged.relabelled(lambda _: f"{max_time} {label}")
            if max_time
            else staged.only([])
        )
        self.commit.put(self.name, parts)
        self._fold_batches()
        return staged.read()

    def rows_of(
        self, affected: AffectedKeys, lookback: timedelta = timedelta()
    ) -> DataFrame:
        """Return each affected key's rows at or after its start time minus ``lookback``."""
        start = max(affected.earliest, datetime.min + lookback) - lookback
        time_col = F.col(self.time)
        recent_df = affected.among(
            self._since(start).read().filter(time_col >= timestamp_literal(start))
        )
        return recent_df.filter(time_col >= F.col("since") - interval(lookback)).drop(
            "since"
        )

    def revise(self, affected: AffectedKeys, df: DataFrame, label: str) -> None:
        """Overwrite each affected key from its start time onward with ``df``. Other parts are unchanged."""
        updates_df = (
            affected.mark(df, self.time).filter(DELETE_FLAG).select(*df.columns)
        )
        recent_parts = self._since(affected.earliest, updates_df.schema)
        self.commit.delete(
            self.name,
            recent_parts,
            lambda stored_df: affected.mark(stored_df, self.time),
        )
        self.add(updates_df, label)

    def _since(self, start: datetime, schema: StructType | None = None) -> Parts:
        parts = self.commit.table(self.name, schema)
        min_label = str(start.replace(microsecond=0))
        return parts.only(label for label in parts.labels if label >= min_label)

    def _fold_batches(self) -> None:
        parts = self.commit.table(self.name)
        batch_parts = parts.only(
            label for label in parts.labels if not label.endswith(_END_OF_DAY)
        )
        if len(batch_parts.labels) > MAX_BATCH_PARTS:
            day_col = F.concat(
                F.col(self.time).cast("date").cast("string"), F.lit(_END_OF_DAY)
            )
            day_labels = (
                label
                for (label,) in batch_parts.read()
                .select(day_col)
                .distinct()
                .toLocalIterator()
            )
            df = (
                parts.only([*batch_parts.labels, *day_labels])
                .read()
                .withColumn(PART_LABEL, day_col)
            )
            compacted = self.commit.warehouse.stage(
                df.hint("rebalance", PART_LABEL), F.col(PART_LABEL)
            )
            self.commit.put(self.name, compacted, dropping=batch_parts.labels)
