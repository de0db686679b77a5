"""Test estimates and predictions against exact results."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import numpy as np
import pytest

from quayline.jobs import stale_risk
from quayline.operators import sketches
from quayline.operators.key_filter import KeyFilter
from quayline.plans import estimates, health
from quayline.plans.health_sql import STALENESS_BASELINE
from tests.support import (
    CATALOG_SCHEMA,
    FIXED_NOW,
    LOG_SCHEMA,
    list_data_files,
    make_catalog_row,
    rows,
)
from tests.tables import connect_duckdb, get_data_folder


@pytest.fixture(scope="module")
def large_dir():
    """Return the path to a dataset large enough that sketch results are approximate."""
    return get_data_folder("sf0.1")


@pytest.fixture(scope="module")
def exact(large_dir):
    with connect_duckdb(large_dir) as connection:
        yield lambda sql: connection.execute(sql).fetchall()


def test_distinct_key_estimates_are_within_five_percent(spark, large_dir, exact):
    exact_rows = exact(
        """SELECT side, period, count(*), count(DISTINCT payment_id), count(DISTINCT account_id)
           FROM (SELECT *, unnest([coalesce(created_at::DATE::VARCHAR, 'undated'), 'all']) AS period
                 FROM (SELECT 'source' AS side, * FROM src_payments
                       UNION ALL BY NAME SELECT 'target' AS side, * FROM wh_payments))
           GROUP BY ALL"""
    )
    estimated_rows = rows(estimates.distinct_keys(spark, large_dir))
    for actual, expected in zip(estimated_rows, sorted(exact_rows), strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=3)


def check_chunks(chunks, keys, max_chunks):
    num_chunks = min(max_chunks, len(keys))
    upper_bounds = [chunk[2] for chunk in chunks]
    assert [chunk[:2] for chunk in chunks] == list(
        enumerate([None, *upper_bounds[:-1]])
    )[:num_chunks]
    assert (
        upper_bounds == sorted(set(upper_bounds) & set(keys))
        and upper_bounds[-1:] == keys[-1:]
    )
    for number, upper_bound in enumerate(upper_bounds, 1):
        cumulative_rows = sum(chunk[3] for chunk in chunks[:number])
        assert cumulative_rows == bisect_right(keys, upper_bound)
        assert (
            abs(cumulative_rows - number * len(keys) / num_chunks)
            <= 0.002 * len(keys) + 1
        )


def test_chunk_sizes_are_balanced(spark, large_dir, exact):
    keys = [key for (key,) in exact("SELECT payment_id FROM src_payments ORDER BY 1")]
    check_chunks(rows(estimates.chunk_bounds(spark, large_dir)), keys, 32)


@pytest.mark.parametrize("count", [0, 1, 31, 32, 33, 100])
def test_chunk_bounds_are_exact_for_small_inputs_with_large_keys(frame, count):
    keys = [2**62 + n for n in range(count)]
    check_chunks(
        rows(sketches.estimate_chunk_bounds(frame(zip(keys), "id bigint"), "id", 32)),
        keys,
        32,
    )


def test_lag_quantiles_are_within_rank_error_tolerance(spark, large_dir, exact):
    lags_by_tenant = dict(
        exact(
            """SELECT tenant_db, list_sort(list(date_sub('second', modified_at, job_run_at)))
               FROM wh_payments WHERE modified_at IS NOT NULL GROUP BY tenant_db"""
        )
    )
    for tenant, count, max_lag, *quantiles in rows(
        estimates.extraction_lags(spark, large_dir)
    ):
        lags = lags_by_tenant.pop(tenant)
        assert (count, max_lag) == (len(lags), lags[-1]) and quantiles == sorted(
            quantiles
        )
        for probability, lag in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            assert (
                lag in lags
                and bisect_left(lags, lag) <= (probability + 0.005) * count + 1
            )
            assert bisect_right(lags, lag) >= (probability - 0.005) * count - 1
    assert not lags_by_tenant


def test_detects_all_hot_keys_and_excludes_infrequent_keys(spark, large_dir, exact):
    ((total,),) = exact("SELECT count(*) FROM src_payments")
    exact_counts = exact("""SELECT (name, value), count(*)
           FROM (UNPIVOT (SELECT account_id::VARCHAR AS account_id, tenant_db FROM src_payments)
                 ON account_id, tenant_db) GROUP BY ALL""")
    hot_keys = {
        (name, value): n
        for name, value, n in rows(estimates.hot_keys(spark, large_dir))
    }
    assert {key for key, n in exact_counts if n >= 0.005 * total} <= hot_keys.keys()
    assert hot_keys.keys() <= {key for key, n in exact_counts if n >= 0.0025 * total}
    assert all(
        abs(hot_keys[key] - n) <= 0.0025 * total
        for key, n in exact_counts
        if key in hot_keys
    )


def test_missing_key_detection_has_high_recall_and_no_false_positives(
    spark, large_dir, exact, lake
):
    missing = exact(
        "SELECT payment_id, tenant_db FROM src_payments ANTI JOIN wh_payments USING (payment_id)"
    )
    detected = rows(estimates.missing_keys(spark, large_dir, lake))
    assert len(set(detected)) == len(detected) >= 0.99 * len(missing) and set(
        detected
    ) <= set(missing)
    ((target_count,),) = exact("SELECT count(*) FROM wh_payments")
    assert (
        sum(file.stat().st_size for file in list_data_files(lake.root.path))
        < 3 * target_count
    )


def test_empty_key_filter_reports_all_keys_absent(spark):
    assert KeyFilter.of(spark.range(0), "id").absent(spark.range(3), "id").count() == 3


def roc_area(is_stale, scores):
    is_stale = np.array(is_stale)
    scores = np.array(scores, dtype=float)
    return (
        np.sign(np.subtract.outer(scores[is_stale], scores[~is_stale])).mean() + 1
    ) / 2


def test_model_outperforms_baseline_on_holdout_readings(spark, large_dir, exact, lake):
    model_rows = rows(health.staleness_risk(spark, large_dir, lake))
    baseline_rows = sorted(exact(STALENESS_BASELINE))
    assert [row[:3] for row in model_rows] == [row[:3] for row in baseline_rows]
    assert all(0 <= row[3] <= 1 for row in model_rows)
    is_stale = [row[2] for row in baseline_rows]
    model_auc, baseline_auc = (
        roc_area(is_stale, [row[3] for row in scored])
        for scored in (model_rows, baseline_rows)
    )
    assert model_auc > baseline_auc
    reported_auc = dict(rows(lake.warehouse.read(stale_risk.QUALITY_TABLE)))
    assert reported_auc == pytest.approx({"model": model_auc, "baseline": baseline_auc})


def test_features_do_not_leak_current_or_future_readings(frame):
    day = timedelta(days=1)
    catalog_df = frame([make_catalog_row(1, "target")], CATALOG_SCHEMA)

    def build_features(*latest_timestamps):
        log_rows = [
            (1, "warehouse", "r", f"j{n}", FIXED_NOW + n * day, n, ts)
            for n, ts in enumerate(latest_timestamps)
        ]
        examples_df = stale_risk.build_training_examples(
            frame(log_rows, LOG_SCHEMA), catalog_df, "warehouse"
        )
        return rows(examples_df.select("job_id", "inputs"))[:2]

    assert build_features(
        FIXED_NOW, FIXED_NOW + day, FIXED_NOW + 2 * day
    ) == build_features(FIXED_NOW, None)


def test_model_is_saved_with_empty_or_single_class_training_data(frame, lake):
    log_df = frame(
        [(1, "warehouse", "r", f"j{n}", FIXED_NOW, 1, None) for n in range(2)],
        LOG_SCHEMA,
    )
    examples_df = stale_risk.build_training_examples(
        log_df, frame([make_catalog_row(1, "target")], CATALOG_SCHEMA), "warehouse"
    )
    for days in (0, 1):
        model_path = lake.new_model_path("risk")
        stale_risk.train_and_score(
            lake.warehouse, examples_df, FIXED_NOW.date() + timedelta(days), model_path
        )
        risks = [
            row.risk for row in stale_risk.score(examples_df, model_path).collect()
        ]
        assert min(risks) > 0.5 if days else risks == [0.5, 0.5]
