"""Compare plans with their reference SQL on a small dataset with injected edge cases and skew.

One payment and one monitored table each account for a third of their table's rows. Keys include
a dense range and extreme values, and nulls, ties and duplicate rows appear throughout.
"""

import pytest
from pyspark.sql import functions as F

from quayline.operators import timelines
from tests.tables import connect_duckdb, get_data_folder
from tests.test_plans import check_selected_plans

_EDGE_CASE_PAYMENT_COLUMNS = """
    CASE hash(payment_id) % 19 WHEN 0 THEN NULL WHEN 1 THEN 'NULL_VALUE' ELSE status END AS status,
    CASE hash(payment_id) % 17 WHEN 0 THEN -0.0::DOUBLE WHEN 1 THEN 0.0 WHEN 2 THEN 'inf'::DOUBLE
         ELSE fx_rate END AS fx_rate,
    CASE hash(payment_id) % 13 WHEN 0 THEN NULL WHEN 1 THEN TIMESTAMP '1969-12-31 23:00:00'
         ELSE modified_at END AS modified_at"""

_DENSE_KEYS_SQL = """
    SELECT p.* REPLACE (3000000000 + n AS payment_id)
    FROM (FROM src_payments ORDER BY payment_id LIMIT 1) p, range(400) r(n)"""

EDGE_CASE_TABLES = {
    "src_payments": f"""
        SELECT * REPLACE ({_EDGE_CASE_PAYMENT_COLUMNS}) FROM src_payments
        UNION ALL {_DENSE_KEYS_SQL}
        UNION ALL SELECT * REPLACE (
            unnest([-1, 0, -1099511627776, 4611686018427387905]) AS payment_id)
        FROM (FROM src_payments ORDER BY payment_id LIMIT 1)""",
    "wh_payments": f"""
        SELECT * REPLACE (
            {_EDGE_CASE_PAYMENT_COLUMNS}, if(hash(payment_id) % 11 = 0, NULL, tenant_db) AS tenant_db)
        FROM wh_payments
        UNION ALL SELECT *, 'dense', 'dense', TIMESTAMP '2024-01-01' FROM ({_DENSE_KEYS_SQL})
        WHERE payment_id % 50 > 0
        UNION ALL SELECT w.* REPLACE (
            -7 AS payment_id, 'job-' || n // 2 AS job_id,
            nullif(hash(n // 2) % 3, 0)::DECIMAL(18, 2) AS amount,
            job_run_at + to_minutes(n // 6 * 25) AS job_run_at)
        FROM (FROM wh_payments ORDER BY payment_id LIMIT 1) w, range(500) r(n)""",
    "measurement_log": """
        SELECT * FROM measurement_log
        UNION ALL SELECT
            TIMESTAMP '2024-01-10' + to_minutes((n // 4 * 37 + hash(n) % 2 * 30)::BIGINT),
            table_id, 'hot', nullif(100 + hash(n, 1) % 9, 100)::BIGINT,
            TIMESTAMP '2024-01-10'
                + to_minutes(n // 4 * 37 - nullif(hash(n, 2) % 12, 0)::INT * 400),
            if(n % 2 = 0, 'warehouse', 'erp-01'), 'job-' || n, 'run-' || n // 3
        FROM (SELECT arg_min(table_id, data_freshness_threshold) AS table_id FROM check_catalog
              WHERE data_freshness_threshold > 400 AND row_count_threshold_percent > 0),
             (FROM range(900) UNION ALL FROM range(0, 900, 7)) r(n)""",
    "check_catalog": "FROM check_catalog",
}

PLANS = [
    "extraction.payment_key_gaps",
    "extraction.tenant_backlog",
    "health.alarm_episodes",
    "health.count_movements",
    "health.growth_forecast",
    "health.learned_thresholds",
    "health.unmeasured_tables",
    "health.warehouse_delays",
    "health.weekly_freshness",
    "landing.payments_as_csv",
    "reconciliation.backfill_windows",
    "reconciliation.chunk_checksums",
    "reconciliation.column_profiles",
    "reconciliation.daily_totals",
    "reconciliation.differing_payments",
    "reconciliation.mismatch_ranges",
    "reconciliation.payment_history",
    "reconciliation.repair_payments",
    "reconciliation.unmatched_payments",
    "streams.alarm_transitions",
]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    with connect_duckdb(get_data_folder("sf0.001")) as connection:
        for name, sql in EDGE_CASE_TABLES.items():
            connection.execute(f"COPY ({sql}) TO '{folder / name}.parquet'")
    return str(folder)


@pytest.fixture(scope="module", autouse=True)
def small_keys_count_as_heavy():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(timelines, "HEAVY_ROWS", 200)
        patch.setattr(timelines, "BLOCK_ROWS", 20)
        yield


@pytest.fixture(scope="module")
def checks(request, spark, odd_dir):
    return check_selected_plans(request, spark, odd_dir)


@pytest.mark.parametrize("name", PLANS)
def test_plan_matches_reference_sql(checks, name):
    checks[name].result()


def test_only_skewed_key_is_split_into_blocks(spark, odd_dir):
    payments_df = spark.read.parquet(f"{odd_dir}/wh_payments.parquet")
    skewed_keys = timelines.find_skewed_keys(payments_df, "payment_id")
    assert skewed_keys == [-7]

    def count_rows_per_block(timeline, df):
        block = F.lit(timeline.block).alias("block")
        return df.groupBy(*timeline.keys, block).count().select("count")

    sizes_df = timelines.apply_over_timelines(
        count_rows_per_block, payments_df, "payment_id", ["job_run_at"], skewed_keys
    )
    assert max(size for (size,) in sizes_df.collect()) < 25


def test_tied_rows_are_split_into_blocks_and_match_single_window_result(spark):
    tied_df = spark.range(300).selectExpr("1 AS key", "id div 200 AS time")

    def add_row_numbers(timeline, df):
        scanned_df = timeline.scan(df, previous=["time"], totals={"n": F.lit(1)})
        return scanned_df.select(
            "n", "time", "previous.time", F.lit(timeline.block)
        ).toDF(*"abcd")

    unsplit_rows, split_rows = (
        sorted(
            timelines.apply_over_timelines(
                add_row_numbers, tied_df, "key", ["time"], skewed_keys
            ).collect()
        )
        for skewed_keys in ([], [1])
    )
    assert [row[:3] for row in unsplit_rows] == [row[:3] for row in split_rows]
    assert len({block for *_, block in split_rows}) == 300 // 20
