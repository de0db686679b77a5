"""End-to-end tests that run complete configs through the CLI, as a scheduler would."""

import json
from datetime import datetime
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from quayline import cli
from quayline.config import EntityConfig, declared_type
from quayline.sources.sql import SparkSql
from tests.support import CATALOG_SCHEMA, make_catalog_row, rows

WATERMARK_PREDICATE = "id > {lower_watermark_value} AND id <= {upper_watermark_value}"


def make_steps(*statements, **last_step_options):
    steps = [{"priority": n, "statement": [sql]} for n, sql in enumerate(statements)]
    return [*steps[:-1], steps[-1] | last_step_options]


def config(
    statements=(f"SELECT id, at FROM items WHERE {WATERMARK_PREDICATE}",),
    source=None,
    target=None,
):
    return {
        "source": {
            "system": "shop",
            "entity": "items",
            "extraction_type": "incremental",
            "output_file_type": "csv",
            "output_path_format": "{system}/{source_server}/{entity}/{RUN_ID}/{iteration}.csv",
            "chunk": {"size": 2, "max_source_watermark_offset": 4},
            "extraction_steps": make_steps(*statements, persist=True),
            **(source or {}),
        },
        "watermark_start": {
            "statement": ["SELECT MAX(id) AS loaded ", "FROM loaded_items"],
            "type": "integer",
            "default": -1,
        },
        "target": {
            "target_schema": "history",
            "target_table": "loaded_items",
            "target_column_list": {"Id": "INTEGER", "At": "TIMESTAMP"},
            **(target or {}),
        },
    }


@pytest.fixture
def tables(frame, tmp_path):
    items = frame(
        [(n, datetime(2024, 1, 20 + n)) for n in range(10)],
        "id bigint, at timestamp_ntz",
    )
    items.write.parquet(str(tmp_path / "tables" / "items.parquet"))
    return tmp_path / "tables"


@pytest.fixture
def as_file(tmp_path):
    def write_config(cfg):
        path = tmp_path / f"{uuid4().hex}.json"
        path.write_text(json.dumps(cfg))
        return str(path)

    return write_config


@pytest.fixture
def command(spark, lake, tables, as_file, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(subcommand, cfg, run_id, *extra_args):
        path_args = [
            "--config",
            as_file(cfg),
            "--lake",
            lake.root.path,
            "--tables",
            str(tables),
        ]
        job_args = ["--run-id", run_id, "--server", "erp", "--clock", "2024-01-31"]
        return cli.main([subcommand, *path_args, *job_args, *extra_args])

    return run_cli


def landed_rows(lake, cfg, run_id, *columns):
    entity = EntityConfig("items", cfg).entity("erp")
    return rows(lake.landing.run(entity, run_id).read().select(*columns))


def test_runs_resume_from_target_watermark_and_retries_are_idempotent(command, lake):
    for run_id in ("first", "second", "second"):
        assert (
            command("extract", config(), run_id)
            == command("load", config(), run_id)
            == 0
        )
    loaded = lake.warehouse.read("history.loaded_items").select("id", "run_id")
    assert rows(loaded) == [(n, "first" if n < 4 else "second") for n in range(8)]
    assert (lake.root / "landing/shop/erp/items/landed_run=first").exists()


def test_backfill_does_not_require_target_table(command, lake):
    predicate = "at > '{lower_watermark_value}' AND at <= '{upper_watermark_value}'"
    cfg = config(
        [f"SELECT * FROM items WHERE {predicate} AND id <> {{CONFIG_PARAMETER_01}}"]
    )
    overrides = [
        "--start",
        "2024-01-21",
        "--watermark-type",
        "datetime",
        "--offset",
        "3",
    ]
    parameter_args = ["--parameter", "CONFIG_PARAMETER_01=2"]
    assert command("extract", cfg, "b", *overrides, *parameter_args) == 0
    assert landed_rows(lake, cfg, "b", "ID", "iteration") == [("3", 0), ("4", 1)]


def test_non_filter_steps_run_once_per_chunk(command, lake):
    view_sql = f"CREATE OR REPLACE TEMPORARY VIEW chunk AS SELECT * FROM items WHERE {WATERMARK_PREDICATE}"
    cfg = config([view_sql, "SELECT sum(id) AS id, max(at) AS at FROM chunk"])
    assert command("extract", cfg, "r") == 0
    assert landed_rows(lake, cfg, "r", "ID", "iteration") == [("1", 0), ("5", 1)]


def test_load_steps_run_in_spark(command, lake):
    cast_sql = "SELECT * FROM (SELECT {variant_target_columns} FROM {STAGE}) AS t({target_columns})"
    load_steps = make_steps(
        cast_sql, into="{target_schema}.{target_table}", check_rows_loaded=True
    )
    cfg = config(target={"load_steps": load_steps})
    assert command("extract", cfg, "r") == command("load", cfg, "r") == 0
    assert rows(lake.warehouse.read("history.loaded_items"))[-1] == (
        3,
        datetime(2024, 1, 23),
    )
    assert lake.warehouse.read("row_counts").first().total_rows_loaded == 4


def test_collection_is_extracted_and_loaded_as_whole_documents(
    command, lake, frame, tables
):
    notes = [
        ("a", datetime(2024, 1, 31), "x"),
        ("b", datetime(2024, 1, 30), "y"),
        ("c", None, "x"),
    ]
    schema = "_id string, at timestamp_ntz, tag string"
    frame(notes, schema).write.parquet(str(tables / "notes.parquet"))
    source = {
        "entity": "notes",
        "source_schema": "notes",
        "date_field": "at",
        "previous_x_days": 2,
    }
    cfg = {
        "source": {**source, "additional_filter": ["tag <> 'y'"], "incremental": True}
    }
    assert command("extract", cfg, "r") == command("load", cfg, "r") == 0
    ((document_json,),) = rows(
        lake.warehouse.read("notes").select(F.to_json("document"))
    )
    assert json.loads(document_json) == {
        "_id": {"$oid": "a"},
        "at": {"$date": "2024-01-31T00:00:00Z"},
        "tag": "x",
    }


def test_health_check_covers_all_servers_and_honors_fail_on_alarm(
    command, lake, frame, tables
):
    metrics_sql = "SELECT count(*) AS TOTAL, max(at) AS MAX_DATETIME FROM items"
    catalog = [
        make_catalog_row(1, "source", sql=metrics_sql),
        make_catalog_row(2, "source", sql=metrics_sql, server="crm"),
        make_catalog_row(1, "target", sql=metrics_sql, minutes=None),
        make_catalog_row(2, "target", sql=f"{metrics_sql} WHERE id < 5", minutes=None),
    ]
    frame(catalog, CATALOG_SCHEMA).write.parquet(str(tables / "checks.parquet"))
    cfg = config(
        source={
            "extraction_type": "health_check",
            "health_check_threshold_table": "checks",
            "extraction_steps": [],
        },
        target={
            "health_check_target_server_label": "warehouse",
            "health_check_fail_on_alarm": True,
        },
    )
    for server in ("erp", "crm"):
        assert command("extract", cfg, "r", "--server", server) == 0
    assert command("load", cfg, "r") == 1
    history = lake.warehouse.read("alert_history").select(
        "tgt_table_id", "row_count_alarm"
    )
    assert rows(history) == [(1, 0), (2, 1)]


@pytest.mark.parametrize(
    "source",
    [
        {"extraction_type": "changes"},
        {"output_file_type": "xml"},
        {"chunk": None},
        {"entity": ""},
    ],
)
def test_invalid_config_writes_nothing(command, lake, source):
    assert command("extract", config(source=source), "r") == 1
    assert not lake.root.exists()


def test_declared_type_normalizes_sql_type_names():
    sql_types = [
        "VARCHAR(50)",
        "NUMBER(12, 2)",
        "NUMBER",
        "DATETIME2(3)",
        "bigint",
        "GEOGRAPHY",
    ]
    expected = [
        "string",
        "decimal(12,2)",
        "decimal(38,0)",
        "timestamp",
        "bigint",
        "GEOGRAPHY",
    ]
    assert list(map(declared_type, sql_types)) == expected
    extended_types = [
        "VARIANT",
        "VARBINARY(max)",
        "TIME(7)",
        "TIMESTAMP(6) WITH TIME ZONE",
    ]
    assert list(map(declared_type, extended_types)) == [
        "variant",
        "binary",
        "time",
        "timestamp_tz",
    ]


@pytest.mark.parametrize("mode", ["incremental", "full"])
def test_loads_are_isolated_per_server(command, lake, mode):
    predicate = WATERMARK_PREDICATE if mode == "incremental" else "id < 4"
    for server, run_id, key_filter in (("a", "1", "id >= 2"), ("b", "2", "id < 2")):
        query = f"SELECT * FROM items WHERE {predicate} AND {key_filter}"
        cfg = config([query], {"extraction_type": mode})
        for subcommand in ("extract", "load"):
            assert command(subcommand, cfg, run_id, "--server", server) == 0
    assert rows(lake.warehouse.read("history.loaded_items").select("id")) == list(
        zip(range(4))
    )


@pytest.mark.parametrize(
    ("items", "declared"),
    [
        ('id AS "I d", at AS at', {}),
        ("id, date_trunc('day', at) AS at", {"column": "id"}),
    ],
)
def test_row_wise_range_query_scans_source_once(
    command, lake, monkeypatch, items, declared
):
    chunk = {"size": 2, "max_source_watermark_offset": 6, **declared}
    cfg = config(
        [f"SELECT {items} FROM items WHERE {WATERMARK_PREDICATE}"], {"chunk": chunk}
    )
    calls = []
    monkeypatch.setattr(
        SparkSql, "query", lambda *args: calls.append(args) or SparkSql.run(*args)
    )
    assert command("extract", cfg, "r") == 0
    expected = [(str(key), key // 2) for key in range(6)]
    assert landed_rows(lake, cfg, "r", "ID", "iteration") == expected
    assert sum("FROM items" in statement for _, statement, _ in calls) == 1
