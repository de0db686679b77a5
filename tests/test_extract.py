import csv
import json
from dataclasses import replace

import pytest

from quayline.errors import ColumnMismatchError, ConfigError, IncompleteRunError
from quayline.functions.landed_text import column_list, build_cast_sql
from quayline.jobs.extract import extract, extract_with_checkpoints, read_landed_run
from quayline.jobs.load import load_run
from quayline.operators.increments import Increment
from quayline.sources.landing import read_external_runs
from tests.support import (
    EDGE_CASE_STRINGS,
    FIXED_NOW,
    ITEM_SCHEMA,
    ITEMS,
    RUN,
    list_data_files,
    make_failing_source,
    rows,
)

RETRY_RUN = replace(RUN, job_id="job-2")


@pytest.fixture
def items(spark):
    return spark.range(1, 31, numPartitions=2).selectExpr(
        "id", "concat('item ', id) AS name"
    )


def keys(landed_run):
    return [key for (key,) in rows(read_landed_run(landed_run, ITEMS).select("id"))]


@pytest.mark.parametrize("file_type", ["csv", "json", "parquet"])
def test_edge_case_strings_round_trip(frame, lake, file_type):
    entity = replace(ITEMS, file_type=file_type)
    source_rows = list(enumerate([*EDGE_CASE_STRINGS, None]))
    landed_run = extract(lake, entity, RUN, frame(source_rows, ITEM_SCHEMA))
    assert rows(read_landed_run(landed_run, entity)) == [
        (*row, "run-1", "job-1", FIXED_NOW, 0) for row in source_rows
    ]


def test_csv_output_is_compatible_with_stdlib_reader(frame, lake):
    source_rows = list(enumerate(EDGE_CASE_STRINGS))
    landed_run = extract(
        lake,
        replace(ITEMS, file_type="csv"),
        RUN,
        frame(source_rows, ITEM_SCHEMA).coalesce(1),
    )
    (path,) = list_data_files(landed_run.folder.path)
    with open(path, newline="", encoding="utf-8") as csv_file:
        header, *records = csv.reader(csv_file)
    assert header == ["ID", "NAME", "RUN_ID", "JOB_ID", "JOB_RUN_AT"]
    assert sorted((int(key), name) for key, name, *_ in records) == source_rows
    assert records[0][2:] == ["run-1", "job-1", "2024-01-31 00:00:00"]


def test_audit_row_is_written_despite_column_mismatch(lake, items):
    with pytest.raises(ColumnMismatchError):
        extract(
            lake,
            ITEMS,
            RUN,
            items.select("name", "id").limit(0),
            {"CONFIG_PARAMETER_02": "x"},
        )
    (audit_row,) = lake.warehouse.read("run_audit").collect()
    assert (
        audit_row[:4] == ("job-1", "run-1", "items", "erp")
        and audit_row.created_at == FIXED_NOW
    )
    data = json.loads(audit_row.data_json)
    assert (data["CONFIG_PARAMETER_01"], data["CONFIG_PARAMETER_02"]) == ("", "x")
    assert lake.landing.finished_runs(ITEMS) == []


def test_empty_tables_and_chunks_write_no_files(lake, items):
    assert list_data_files(extract(lake, ITEMS, RUN, items.limit(0)).folder.path) == []
    assert keys(lake.landing.run(ITEMS, RUN.run_id)) == []
    sparse_df = items.filter("id NOT BETWEEN 11 AND 20")
    assert extract(
        lake, ITEMS, RUN, Increment(0, 40, 10).take(sparse_df, "id")
    ).chunks == [0, 2]


def test_rerun_overwrites_only_the_same_run_id(lake, items):
    other_run = extract(lake, ITEMS, replace(RUN, run_id="../other"), items)
    other_files = list_data_files(other_run.folder.path)
    extract(lake, ITEMS, RUN, Increment(0, 30, 10).take(items, "id"))
    rerun = extract(lake, ITEMS, RETRY_RUN, Increment(0, 2, 10).take(items, "id"))
    assert keys(rerun) == [1, 2] and len(rerun.unreferenced()) == 1
    assert (
        list_data_files(other_run.folder.path) == other_files
        and len(keys(other_run)) == 30
    )
    assert lake.landing.finished_runs(ITEMS) == ["../other", "run-1"]
    assert all("run-1" in path for path in rerun.read().inputFiles())


def test_failed_rerun_preserves_previous_output(lake, items):
    extract(lake, ITEMS, RUN, items)
    with pytest.raises(Exception, match="connection lost"):
        extract(lake, ITEMS, RETRY_RUN, make_failing_source(items, 20))
    assert keys(lake.landing.run(ITEMS, RUN.run_id)) == list(range(1, 31))


@pytest.mark.parametrize("lost_at", [1, 18, 30])
def test_restart_resumes_from_last_checkpoint(lake, items, lost_at):
    def run_extract(run, source_df):
        increment = Increment(0, 30, 10)
        return extract_with_checkpoints(
            lake, ITEMS, run, increment, lambda batch: batch.take(source_df, "id"), 14
        )

    with pytest.raises(Exception, match="connection lost"):
        run_extract(RUN, make_failing_source(items, lost_at))
    assert lake.landing.finished_runs(ITEMS) == []
    with pytest.raises(IncompleteRunError):
        lake.landing.run(ITEMS, RUN.run_id).read()

    landed_run = run_extract(RETRY_RUN, items)
    checkpoint_key = (lost_at - 1) // 14 * 14
    assert rows(
        read_landed_run(landed_run, ITEMS).select("id", "iteration", "job_id")
    ) == [
        (key, (key - 1) // 10, "job-1" if key <= checkpoint_key else "job-2")
        for key in range(1, 31)
    ]
    assert rows(lake.warehouse.read("run_audit").select("job_id")) == [
        ("job-1",),
        ("job-2",),
    ]


def test_external_files_are_read_as_strings(spark, tmp_path):
    contents = {
        "csv": 'ID,NAME\n1.0,\n2,"a\r\nb"\n',
        "json_array": '[{"ID": "3", "NAME": "NULL_VALUE"},\n {"NAME": "", "ID": "4"}]',
        "json_lines": '{"ID": "5", "NAME": " x "}\n',
    }
    for file_format, content in contents.items():
        (tmp_path / file_format).mkdir()
        (tmp_path / file_format / "0.data").write_bytes(content.encode())
    result_df = read_external_runs(
        spark, {str(tmp_path / name): name for name in contents}, ITEMS.columns
    )
    assert rows(result_df.select("ID", "NAME", "file_format")) == [
        ("1.0", "", "csv"),
        ("2", "a\r\nb", "csv"),
        ("3", "NULL_VALUE", "json_array"),
        ("4", "", "json_array"),
        ("5", " x ", "json_lines"),
    ]


def test_rejects_csv_with_mismatched_header(spark, tmp_path):
    (tmp_path / "0.csv").write_text("NAME,ID\nx,1\n")
    with pytest.raises(Exception, match="header"):
        read_external_runs(spark, {str(tmp_path): "csv"}, ITEMS.columns).collect()


def test_rejects_unsupported_file_types(spark):
    with pytest.raises(ConfigError):
        replace(ITEMS, file_type="xml")
    with pytest.raises(ConfigError):
        read_external_runs(spark, {"anywhere": "xml"}, ITEMS.columns)


@pytest.mark.parametrize("in_chunks", [False, True])
def test_source_columns_do_not_collide_with_internal_columns(frame, lake, in_chunks):
    source_df = frame(
        [(1, "own", 7)], "id bigint, source_file string, iteration bigint"
    )
    entity = replace(ITEMS, columns=column_list(source_df.schema), file_type="csv")
    input_df = Increment(-1, 5, 1).take(source_df, "id") if in_chunks else source_df
    landed_run = extract(lake, entity, RUN, input_df)
    load_run(lake, entity, RUN)
    assert rows(lake.warehouse.read("items").select(*source_df.columns)) == [
        (1, "own", 7)
    ]
    assert (
        landed_run.chunks
        == [read_landed_run(landed_run, entity).first()[-1]]
        == [int(in_chunks)]
    )


@pytest.mark.parametrize("file_type", ["csv", "json", "parquet"])
def test_variant_binary_interval_and_timestamp_values_round_trip(
    spark, lake, file_type
):
    # Both timestamps are at 02:30 in the session time zone because DST ends between them.
    source_df = spark.sql(
        """VALUES (1L, TIMESTAMP_LTZ '2023-10-29 00:30:00.000001Z', X'', parse_json('[null, "é"]'),
                   INTERVAL '23:59:59.999999' HOUR TO SECOND),
                  (2, TIMESTAMP_LTZ '2023-10-29 01:30:00Z', X'00FF', parse_json('{"a": []}'),
                   INTERVAL '00:00:00' HOUR TO SECOND),
                  (3, NULL, NULL, NULL, NULL) AS t(id, instant, bytes, nested, time)"""
    )
    entity = replace(ITEMS, columns=column_list(source_df.schema), file_type=file_type)
    landed_run = extract(lake, entity, RUN, source_df)
    cast_exprs = (
        build_cast_sql(f"nullif({name}, 'NULL_VALUE')", dtype)
        for name, dtype in entity.columns.items()
    )
    comparison_exprs = (
        "id",
        "unix_micros(instant)",
        "bytes",
        "to_json(nested)",
        "time",
    )
    sql_cast_df = landed_run.read().selectExpr(*cast_exprs).toDF(*source_df.columns)
    for typed_df in (read_landed_run(landed_run, entity), sql_cast_df):
        assert typed_df.dtypes[:5] == source_df.dtypes
        assert rows(typed_df.selectExpr(*comparison_exprs)) == rows(
            source_df.selectExpr(*comparison_exprs)
        )


def test_gather_option_writes_one_file_per_chunk(lake, items):
    repartitioned_df = Increment(0, 30, 10).take(items, "id").repartition(4)
    landed_run = extract(lake, replace(ITEMS, gather=True), RUN, repartitioned_df)
    assert (
        len(list_data_files(landed_run.folder.path)) == 3
        and len(keys(landed_run)) == 30
    )
