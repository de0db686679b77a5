"""Compare each plan with its reference SQL on the ledger dataset."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import duckdb
import pytest

from quayline import Lake
from quayline.cli import available_plans
from quayline.plans import extraction, health, reconciliation
from quayline.plans.documents_sql import SHIPMENT_BATCHES
from quayline.plans.extraction_sql import CHANGED_PAYMENTS, NEW_PAYMENTS
from quayline.plans.reconciliation_sql import CHUNKS_IN_SYNC
from quayline.plans.streams_sql import DISTINCT_TICKETS
from quayline.session import run_concurrently
from tests.support import rows
from tests.tables import assert_matches_sql, connect_duckdb, get_data_folder

PLANS = available_plans()

# Plans with columns that SQL cannot reproduce, mapped to (reference SQL, ignored columns).
PARTIALLY_SPECIFIED_PLANS = {
    "documents.shipment_batches": (SHIPMENT_BATCHES, ["file_name"]),
    "reconciliation.chunk_checksums": (
        CHUNKS_IN_SYNC,
        ["src_checksum", "tgt_checksum"],
    ),
    "streams.distinct_tickets": (DISTINCT_TICKETS, ["fetched_at"]),
}

# Plans that run stored SQL or produce estimates or predictions. These are tested separately.
PLANS_WITHOUT_SQL = {
    "extraction.configured_entities",
    "health.land_custom_probes",
    "health.staleness_risk",
    *(name for name in PLANS if name.startswith(("configured.", "estimates."))),
}

# Plans that modify a table, so a non-idempotent rerun would change the result.
RERUN_PLANS = [
    "health.health_check",
    "loading.append_landed_runs",
    "loading.consolidate_servers",
    "loading.ingest_late_payments",
    "loading.ingest_payments",
    "loading.merge_payments",
    "loading.replace_accounts",
    "reconciliation.repair_payments",
    "streams.append_payments",
]


def check_plan(spark, name, folder, *lake):
    module_name, function_name = name.split(".")
    sql, ignored_columns = PARTIALLY_SPECIFIED_PLANS.get(name) or (
        getattr(
            import_module(f"quayline.plans.{module_name}_sql"), function_name.upper()
        ),
        [],
    )
    assert_matches_sql(PLANS[name](spark, folder, *lake), sql, folder, ignored_columns)


def check_selected_plans(request, spark, folder):
    """Check the plans for the module's selected tests and return futures keyed by plan name.

    The checks run concurrently because they spend most of their time waiting.
    """
    tests = (item for item in request.session.items if item.module is request.module)
    plan_names = [
        test.callspec.params["name"] for test in tests if "name" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(check_plan, spark, name, folder) for name in plan_names
        }


@pytest.fixture(scope="module")
def checks(request, spark, data_dir):
    return check_selected_plans(request, spark, data_dir)


@pytest.mark.parametrize("name", sorted(PLANS.keys() - PLANS_WITHOUT_SQL))
def test_plan_matches_reference_sql(checks, name):
    checks[name].result()


def test_plan_rerun_is_idempotent(spark, tmp_path):
    def check_twice(name):
        for _ in range(2):
            check_plan(
                spark,
                name,
                get_data_folder("sf0.001"),
                Lake(spark, str(tmp_path / name)),
            )

    run_concurrently(check_twice, RERUN_PLANS)


def test_checksums_have_bounded_length_and_match_only_when_in_sync(spark, data_dir):
    for chunk in reconciliation.chunk_checksums(spark, data_dir).collect():
        assert 0 < len(chunk.src_checksum) <= 64 and 0 < len(chunk.tgt_checksum) <= 64
        assert (chunk.src_checksum == chunk.tgt_checksum) == chunk.in_sync


def test_configured_entity_extraction_matches_reference_sql(spark, data_dir, lake):
    def get_expected_outcome(sql):
        with connect_duckdb(data_dir) as connection:
            count_sql = f"SELECT count(*), count(DISTINCT iteration) FROM ({sql})"
            return "landed", *connection.execute(count_sql).fetchall()[0]

    accounts_sql = "SELECT 0 AS iteration FROM src_accounts"
    expected = {
        "accounts": get_expected_outcome(accounts_sql),
        "home_accounts": get_expected_outcome(
            f"{accounts_sql} WHERE active AND country = 'XA'"
        ),
        "foreign_accounts": get_expected_outcome(
            f"{accounts_sql} WHERE country = 'XZ'"
        ),
        "payments": get_expected_outcome(CHANGED_PAYMENTS),
        "payments_by_key": get_expected_outcome(NEW_PAYMENTS),
        "accounts_narrow": ("column_mismatch", 0, 0),
        "accounts_reordered": ("column_mismatch", 0, 0),
        "accounts_archive": ("bad_config", 0, 0),
        "payments_draft": ("bad_config", 0, 0),
        "payments_feed": ("bad_config", 0, 0),
    }
    outcomes = rows(extraction.configured_entities(spark, data_dir, lake))
    assert {name: tuple(outcome) for name, *outcome in outcomes} == expected
    audited_entities = rows(lake.warehouse.read("run_audit").select("entity"))
    assert audited_entities == [
        (name,) for name, outcome, *_ in outcomes if outcome != "bad_config"
    ]


def test_custom_probes_match_duckdb_results(spark, data_dir):
    expected = {}
    with connect_duckdb(data_dir) as connection:
        probes_sql = (
            "SELECT table_id, sql_statement FROM check_catalog WHERE server_name = ?"
        )
        for table_id, statement in connection.execute(
            probes_sql, ["erp-reports"]
        ).fetchall():
            try:
                expected[table_id] = (
                    "measured",
                    *connection.execute(statement).fetchall()[0],
                )
            except duckdb.Error:
                expected[table_id] = ("failed", None, None)
    actual = rows(health.land_custom_probes(spark, data_dir))
    assert {row[0]: row[2:] for row in actual} == expected
    assert {outcome for outcome, *_ in expected.values()} == {"measured", "failed"}
