"""Trace row lineage by run and job ID."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.frames import LookupTable
from quayline.functions.columns import zero_if_null
from quayline.functions.json_text import as_string, get_field, parse_document
from quayline.operators.versions import LOAD_ORDER, get_current_rows

_JOB_KEY = ["run_id", "job_id"]


def trace_jobs(
    audit_df: DataFrame, landed_df: DataFrame, target_df: DataFrame, key: str
) -> DataFrame:
    """Return the row counts and load state of each extraction job found in any of the inputs."""
    audited_jobs_df = audit_df.select(
        *_JOB_KEY,
        "source_server",
        F.col("created_at").alias("audited_at"),
        as_string(
            get_field(parse_document(F.col("data_json")), "CONFIG_PARAMETER_01")
        ).alias("parameter_01"),
    )
    landed_jobs_df = landed_df.groupBy(*_JOB_KEY).agg(F.count("*").alias("landed_rows"))
    loaded_jobs_df = target_df.groupBy(*_JOB_KEY).agg(
        F.count("*").alias("loaded_rows"), F.count_distinct(key).alias("loaded_keys")
    )
    job_state = (
        F.when(F.col("loaded_rows") > F.col("loaded_keys"), "loaded_with_repeats")
        .when(F.col("loaded_rows") > 0, "loaded")
        .when(F.col("landed_rows") > 0, "landed")
        .otherwise("no_data")
    )
    return (
        audited_jobs_df.join(
            landed_jobs_df.join(loaded_jobs_df, _JOB_KEY, "full"), _JOB_KEY, "full"
        )
        .withColumns(
            {
                name: zero_if_null(name)
                for name in ("landed_rows", "loaded_rows", "loaded_keys")
            }
        )
        .withColumn("job_state", job_state)
    )


def compute_removal_effects(
    removed_df: DataFrame,
    remaining_df: DataFrame,
    key: str,
    output_columns: Sequence[str],
) -> DataFrame:
    """Report the effect of removing rows on each of their keys, with the resulting current row.

    The ``effect`` is ``gone``, ``reverted`` to an older row, or ``unaffected``. Only the
    remaining rows of those keys are ranked, not the whole table.
    """
    affected_keys = LookupTable(
        removed_df.groupBy(key).agg(
            F.count("*").alias("removed_rows"),
            F.max(F.struct(*LOAD_ORDER)).alias("last_removed"),
        )
    )
    current_df = get_current_rows(
        affected_keys.join(remaining_df, key, "left_semi"),
        key,
        [*output_columns, *LOAD_ORDER],
    )
    effect = (
        F.when(F.col("job_id").isNull(), "gone")
        .when(F.col("last_removed") > F.struct(*LOAD_ORDER), "reverted")
        .otherwise("unaffected")
    )
    return affected_keys.rows.join(current_df, key, "left").select(
        key, "removed_rows", effect.alias("effect"), *output_columns
    )
