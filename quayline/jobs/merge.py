"""Upserts into range-partitioned tables that hold one row per key."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from quayline.frames import LookupTable
from quayline.functions.columns import nested_literal, named
from quayline.jobs.load import stage_validated_records
from quayline.jobs.logs import log_row_count
from quayline.model import Entity, Run
from quayline.operators.comparison import SOURCE, TARGET
from quayline.operators.shaping import nullify_lossy_values, validate_records
from quayline.operators.versions import newest
from quayline.sources.warehouse import PART_LABEL, Transaction, Warehouse

# The target partition size is this many rows times the table's partition count, so size and count
# both grow with the table. The size is capped at a few hundred megabytes.
ROWS_PER_PART_AND_PART = 512
MAX_ROWS_PER_PART = 2_000_000
SAMPLES_PER_PART = 16

_FIRST, _FROM = "first", "from "
_INCOMING = "_is_incoming"


class KeyRanges:
    """Range partitioning of a key column, with lower bounds encoded in the partition labels."""

    def __init__(self, column: StructField, labels: set[str]) -> None:
        self._column = column
        self._order = Decimal if isinstance(column.dataType, NumericType) else str
        lower_bounds = (
            label.removeprefix(_FROM) for label in labels if label.startswith(_FROM)
        )
        self._starts = sorted(lower_bounds, key=self._order)
        self.labels = set(map(self.label, range(len(self._starts) + 1)))

    def split(self, keys: DataFrame, rows_per_part: int) -> "KeyRanges":
        """Split ranges holding at least ``2 * rows_per_part`` keys, estimated by hash sampling.

        Only a few keys per output partition are collected to the driver.
        """
        hash_bucket = F.pmod(
            F.xxhash64(*map(named, keys.columns)), F.lit(rows_per_part)
        )
        sample_df = keys.filter(hash_bucket < SAMPLES_PER_PART).distinct()
        samples_by_range = defaultdict(list)
        labels = set(self.labels)
        for number, key in sample_df.select(
            self.number(), sample_df[0].cast("string")
        ).collect():
            samples_by_range[number].append(key)
        for samples in samples_by_range.values():
            samples.sort(key=self._order)
            num_parts = len(samples) // SAMPLES_PER_PART
            labels |= {
                _FROM + samples[len(samples) * i // num_parts]
                for i in range(1, num_parts)
            }
        return KeyRanges(self._column, labels)

    def label(self, number: int | str) -> str:
        return _FROM + self._starts[int(number) - 1] if int(number) else _FIRST

    def number(self) -> Column:
        """Return each row's range index, found by binary search. Nulls map to the first range."""
        lower_bounds = nested_literal(self._starts, "array<string>")
        lower_bounds = lower_bounds.cast(
            f"array<{self._column.dataType.simpleString()}>"
        )
        steps = [2**bit for bit in reversed(range(len(self._starts).bit_length()))]

        def advance_index(index: Column, step: Column) -> Column:
            meets_lower_bound = F.get(lower_bounds, index + step - 1) <= named(
                self._column.name
            )
            return F.when(meets_lower_bound, index + step).otherwise(index)

        return F.aggregate(nested_literal(steps, "array<int>"), F.lit(0), advance_index)


@dataclass(frozen=True)
class KeyedTable:
    """A warehouse table that keeps the highest-ranked row per key. Keys must not be null.

    Rows are ordered by the ``rank`` columns, with nulls lowest and ties resolved in favour of the
    incoming row. The columns in ``totals`` are summed over all rows with the same key.

    The table is range-partitioned on the first key column. A range is split once it reaches
    twice the target partition size, regardless of the key distribution.
    """

    name: str
    keys: Sequence[str]
    rank: Sequence[str] = ()
    totals: Sequence[str] = ()

    def merge(self, txn: Transaction, changes_df: DataFrame) -> None:
        """Upsert rows by key. ``changes_df`` is read twice, so it should be materialized.

        Only ranges containing a changed key are read. Within them, only rows with changed keys
        are aggregated; the rest are preserved with an anti-join.
        """
        keys = list(self.keys)
        column = changes_df.schema[self.keys[0]]
        existing_parts = txn.table(self.name, changes_df.schema)
        changed_keys = LookupTable(changes_df.select(*map(named, keys)).distinct())
        old_ranges = KeyRanges(column, existing_parts.labels)
        affected_parts = existing_parts
        if existing_parts.labels:
            range_ids = (
                changed_keys.rows.select(old_ranges.number())
                .distinct()
                .take(len(existing_parts.labels) + 1)
            )
            # A partition that is not a key range, such as an adopted one, can contain any key.
            affected_parts = existing_parts.without(
                old_ranges.labels - {old_ranges.label(i) for (i,) in range_ids}
            )
        estimated_rows = (
            ROWS_PER_PART_AND_PART * len(existing_parts.labels) ** 2
            + changed_keys.row_count
            + 1
        )
        rows_per_part = min(
            isqrt(ROWS_PER_PART_AND_PART * estimated_rows), MAX_ROWS_PER_PART
        )
        output_keys_df = changed_keys.rows.union(
            affected_parts.read().select(*map(named, keys))
        )
        new_ranges = old_ranges.split(output_keys_df, rows_per_part)

        df = changes_df.withColumn(_INCOMING, F.lit(True))
        matched_df = changed_keys.join(
            affected_parts.read(), keys, "left_semi"
        ).withColumn(_INCOMING, F.lit(False))
        df = df.unionByName(matched_df, allowMissingColumns=True)
        sums = {name: F.sum(name) for name in self.totals}
        upserted_df = newest(df, keys, [*self.rank, _INCOMING], sums).drop(_INCOMING)
        upserted_df = upserted_df.withColumn(PART_LABEL, new_ranges.number()).hint(
            "rebalance", PART_LABEL
        )
        unchanged_df = changed_keys.join(
            affected_parts.read(), keys, "left_anti"
        ).withColumn(PART_LABEL, new_ranges.number())
        if not changed_keys.is_small:
            # The join shuffled these rows, so rebalance to avoid one file per task and range.
            unchanged_df = unchanged_df.hint("rebalance", PART_LABEL)
        df = upserted_df.unionByName(unchanged_df, allowMissingColumns=True)
        staged_parts = txn.warehouse.stage(df, F.col(PART_LABEL)).relabelled(
            new_ranges.label
        )
        txn.put(self.name, staged_parts, dropping=affected_parts.labels)
        # Concurrent merges must not both create ranges, so force a write conflict on the later one.
        txn.swap_note(self.name, min(staged_parts.folders.values(), default=None))

    def fill(self, warehouse: Warehouse, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not exist."""
        with warehouse.transaction(self.name) as txn:
            if self.name not in txn.table_names:
                self.merge(txn, df)


def merge_landed(
    txn: Transaction,
    table: KeyedTable,
    entity: Entity,
    landed_df: DataFrame,
    label: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Merge valid landed records and quarantine invalid ones under ``label``.

    Each record adds 1 to the table's totals. ``keep`` lists additional landed columns to store.
    Returns the valid records.
    """
    valid_parts, invalid_parts = stage_validated_records(
        txn.warehouse, validate_records(landed_df, entity, keep), label
    )
    txn.put(entity.quarantine, invalid_parts, dropping=[label])
    valid_df = valid_parts.read()
    table.merge(
        txn,
        valid_df.withColumns({name: F.lit(1).cast("bigint") for name in table.totals}),
    )
    return valid_df


def upsert(
    warehouse: Warehouse,
    table: KeyedTable,
    entity: Entity,
    run: Run,
    landed_df: DataFrame,
    keep: Sequence[str] = (),
) -> None:
    """Merge landed records, quarantine invalid ones and log the row count in one transaction."""
    with warehouse.transaction(table.name) as txn:
        merged_df = merge_landed(
            txn, table, entity, landed_df, entity.run_label(run.run_id), keep
        )
        log_row_count(txn, entity, run, merged_df.count())


def add_repair_columns(df: DataFrame) -> DataFrame:
    """Add the two status columns that ``repair_from_source`` maintains."""
    return df.withColumns(
        {"is_deleted": F.lit(False), "repair_action": F.lit("unchanged")}
    )


def repair_from_source(
    warehouse: Warehouse, table: KeyedTable, source: DataFrame, run: Run
) -> DataFrame:
    """Reconcile a keyed table with its source in one transaction and return the changed rows.

    The table must have the source's columns, ``run_id`` and those from ``add_repair_columns``.
    Missing rows are ``inserted``, mismatched rows are ``updated``, and rows no longer in the
    source are flagged as ``deleted`` (a soft delete). Unchanged partitions are not rewritten.
    """
    keys = list(table.keys)
    value_columns = [name for name in source.columns if name not in keys]
    values = F.struct(*map(named, value_columns))
    is_active = F.col("is_deleted").eqNullSafe(False)
    action = (
        F.when(F.col(SOURCE).isNull(), F.when(is_active, "deleted"))
        .when(~is_active, "inserted")
        .when(F.col(SOURCE) != F.col(TARGET), "updated")
    )
    with warehouse.transaction(table.name) as txn:
        expected_df = nullify_lossy_values(source, value_columns).select(
            *keys, values.alias(SOURCE)
        )
        joined_df = txn.table(table.name).read().join(expected_df, keys, "full")
        joined_df = joined_df.withColumn("stored", values)
        changes_df = (
            nullify_lossy_values(joined_df, value_columns)
            .withColumn(TARGET, values)
            .filter(action.isNotNull())
            .select(
                *keys,
                *(
                    F.coalesce(SOURCE, "stored")[name].alias(name)
                    for name in value_columns
                ),
                F.lit(run.run_id).alias("run_id"),
                F.col(SOURCE).isNull().alias("is_deleted"),
                action.alias("repair_action"),
            )
        )
        staged_changes_df = warehouse.stage(changes_df).read()
        table.merge(txn, staged_changes_df)
    return staged_changes_df
