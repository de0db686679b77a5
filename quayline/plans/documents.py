"""Plans for the ledger's document collections: typed shipments and schemaless tickets."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.config import DocumentSelection
from quayline.frames import union_all
from quayline.functions.extended_json import (
    parse_tagged_date,
    parse_tagged_decimal,
    parse_object_id,
)
from quayline.functions.json_text import (
    as_array,
    as_integer,
    as_object,
    as_string,
    get_field,
)
from quayline.functions.landed_text import column_list
from quayline.functions.slices import MINUTES_PER_DAY
from quayline.functions.times import EPOCH, as_instant, timestamp_literal, time_of_day
from quayline.jobs import documents as jobs
from quayline.jobs.extract import extract
from quayline.jobs.load import load_run
from quayline.jobs.merge import KeyedTable
from quayline.model import FILE_TYPES, Entity
from quayline.operators import documents, slicing
from quayline.operators.documents import DOCUMENT, readable
from quayline.operators.slicing import SLICE_COLUMNS, DateRange
from quayline.plans.ledger import LAST_DAY, RUN, SHIPMENTS, TICKETS
from quayline.session import run_concurrently
from quayline.sources.dataset import Dataset
from quayline.sources.documents import Collection, JsonCollection, TypedCollection
from quayline.sources.lake import Lake
from quayline.sources.landing import LandedRun

SHIPMENT_DATES = ("created_at", "updated_at", "delivery.delivered_at")
TICKET_DATES = ("createdAt", "updatedAt")

ALL_DAYS = DateRange.resolve(LAST_DAY, date(2023, 12, 1))
THIS_YEAR = DateRange.resolve(LAST_DAY, date(2024, 1, 1))
LAST_WEEK = DateRange.resolve(LAST_DAY, trailing_days=7)

URGENT_TICKETS = (
    {"status": {"$nin": ["closed", None]}},
    {"$or": [{"priority": {"$gte": 3}}, {"refund": {"$exists": True}}]},
)


def _read_shipments(spark: SparkSession, data_dir: str) -> TypedCollection:
    return TypedCollection(Dataset(spark, data_dir)["shipment_docs"], SHIPMENTS.key)


def _read_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir)["ticket_docs"]


def _read_typed(
    landed_run: LandedRun, shipments: TypedCollection, *columns: str
) -> DataFrame:
    schema = shipments.rows.select(*columns or "*").schema
    return jobs.read_typed_documents(landed_run.read_documents(), schema, SHIPMENTS.key)


def shipments_in_range(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Land non-draft shipments for a date range in seven-hour slices, and read them back."""
    shipments = _read_shipments(spark, data_dir)
    selection = DocumentSelection(
        SHIPMENT_DATES,
        DateRange(date(2023, 12, 10), date(2024, 1, 25)),
        minutes=420,
        filters=("status IS DISTINCT FROM 'draft'",),
    )
    lake = lake or Lake.scratch(spark)
    landed_run = jobs.extract_documents(lake, SHIPMENTS, RUN, shipments, selection)
    output_cols = ("object_id", "status", "declared_value")
    parcel_count = F.array_size("parcels").alias("parcel_count")
    return _read_typed(landed_run, shipments, *output_cols, "parcels").select(
        *SLICE_COLUMNS, *output_cols, parcel_count
    )


def _land_tickets(
    lake: Lake, tickets: Collection, selection: DocumentSelection
) -> DataFrame:
    landed_run = jobs.extract_documents(lake, TICKETS, RUN, tickets, selection)
    oid = parse_object_id(get_field(F.parse_json("text"), "_id")).alias("oid")
    return (
        landed_run.read_documents()
        .groupBy(*SLICE_COLUMNS, oid)
        .agg(F.count("*").alias("copies"))
    )


def recent_tickets(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Land the last seven days of tickets in hourly slices, and count rows per ticket and slice."""
    tickets = JsonCollection(_read_tickets(spark, data_dir), "doc_json")
    selection = DocumentSelection(TICKET_DATES, LAST_WEEK)
    return _land_tickets(lake or Lake.scratch(spark), tickets, selection)


def urgent_tickets(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    store: Collection | None = None,
) -> DataFrame:
    """Land this year's non-closed tickets that have a high priority or a refund, in daily slices.

    If a live ``store`` is given, the filter is pushed down in its native query language.
    Otherwise, Spark filters the dataset's export of the collection.
    """
    status, priority, refund = (
        get_field(F.col(DOCUMENT), n) for n in ("status", "priority", "refund")
    )
    is_high_priority = as_string(priority).isNull() & (priority.try_cast("double") >= 3)
    spark_filters = (
        as_string(status) != "closed",
        is_high_priority | refund.isNotNull(),
    )
    tickets = store or JsonCollection(_read_tickets(spark, data_dir), "doc_json")
    filters = URGENT_TICKETS if store else spark_filters
    selection = DocumentSelection(TICKET_DATES, THIS_YEAR, MINUTES_PER_DAY, filters)
    return _land_tickets(lake or Lake.scratch(spark), tickets, selection)


def shipment_tags(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Land all shipments as Extended JSON, and list every type-tagged value in the files."""
    shipments = _read_shipments(spark, data_dir)
    landed_run = jobs.land_collection(
        lake or Lake.scratch(spark), SHIPMENTS, RUN, shipments
    )
    object_id = F.get_json_object("text", "$._id.$oid").alias("object_id")
    return documents.tagged_values(
        landed_run.read_documents().select(object_id, "text"), "text"
    )


def shipments_as_json(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Round-trip all shipments through Extended JSON and return every field, one row per parcel."""
    shipments = _read_shipments(spark, data_dir)
    landed_run = jobs.land_collection(
        lake or Lake.scratch(spark), SHIPMENTS, RUN, shipments
    )
    parcels = F.posexplode_outer("parcels").alias("parcel_index", "parcel")
    round_trip_df = _read_typed(landed_run, shipments).select("*", parcels)
    return round_trip_df.select(
        *(
            "object_id",
            "account_id",
            "status",
            "created_at",
            "updated_at",
            "delivery.carrier",
        ),
        *("delivery.delivered_at", "delivery.address.*", "declared_value", "tags"),
        F.hex("signature").alias("signature_hex"),
        "parcel_index",
        "parcel.*",
    )


def shipments_as_table(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Land the shipments as a table in each file type, load them, and list their parcels.

    The target tables store nested columns as variants. Binary, time-of-day and timezone-aware
    timestamp columns keep their own types.
    """
    lake, created_at, updated_at = (
        lake or Lake.scratch(spark),
        F.col("created_at"),
        F.col("updated_at"),
    )
    time_cols = {
        "updated_at": as_instant(updated_at),
        "created_time": time_of_day(created_at),
    }
    source_df = _read_shipments(spark, data_dir).rows.withColumns(time_cols)

    def extract_and_load(file_type: str) -> DataFrame:
        entity = Entity(
            f"shipments_{file_type}", column_list(source_df.schema), file_type
        )
        extract(lake, entity, RUN, source_df)
        load_run(lake, entity, RUN)
        return lake.warehouse.read(entity.target).withColumn(
            "file_type", F.lit(file_type)
        )

    nested_cols = {
        n: F.col(n).cast(source_df.schema[n].dataType)
        for n in ("delivery", "parcels", "tags")
    }
    time_str = F.substring(
        (timestamp_literal(EPOCH) + F.col("created_time")).cast("string"), 12, 15
    )
    return (
        union_all(run_concurrently(extract_and_load, FILE_TYPES))
        .withColumns(nested_cols)
        .withColumn("parcel_count", F.array_size("parcels"))
        .select("*", F.posexplode_outer("parcels").alias("parcel_index", "parcel"))
        .select(
            *("file_type", "object_id", "parcel_index", "parcel.*", "parcel_count"),
            *(
                "delivery.carrier",
                "delivery.delivered_at",
                "delivery.address.city",
                "tags",
            ),
            F.lower(F.hex("signature")).alias("signature_hex"),
            F.overlay(F.lit("00:00:00.000000"), time_str, 1).alias("created_time"),
            F.unix_micros("updated_at").alias("updated_micros"),
        )
    )


def shipment_batches(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Land shipments by update date in numbered, full batches, and count documents per file."""
    shipments = _read_shipments(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    batch_size = slicing.batch_size_for(shipments.rows.count(), batches=200)
    landed_run = jobs.land_numbered_batches(
        lake, SHIPMENTS, RUN, shipments, "updated_at", MINUTES_PER_DAY, batch_size
    )
    return (
        landed_run.read_documents()
        .groupBy(*SLICE_COLUMNS, "batch_number", "source_file")
        .agg(F.count("*").alias("document_count"))
        .withColumn("file_name", F.regexp_extract("source_file", "slice_date=.*", 0))
        .drop("source_file")
    )


def capped_shipment_files(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Land shipments by creation date, and report whether the files stay within the batch size."""
    shipments = _read_shipments(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    batch_size = slicing.batch_size_for(shipments.rows.count(), batches=100)
    selection = DocumentSelection(
        ("created_at",), ALL_DAYS, MINUTES_PER_DAY, batch_size=batch_size
    )
    landed_run = jobs.extract_documents(lake, SHIPMENTS, RUN, shipments, selection)
    files_df = (
        landed_run.read_documents().groupBy(*SLICE_COLUMNS, "source_file").count()
    )
    return files_df.groupBy(*SLICE_COLUMNS).agg(
        F.sum("count").alias("document_count"),
        (F.max("count") <= batch_size).alias("within_batch_size"),
    )


def ingest_shipments(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Land shipments by day, load them into a parent and a parcels table, and join the two."""
    shipments, lake = _read_shipments(spark, data_dir), lake or Lake.scratch(spark)
    selection = DocumentSelection(
        ("created_at", "updated_at"), ALL_DAYS, MINUTES_PER_DAY
    )
    jobs.extract_documents(lake, SHIPMENTS, RUN, shipments, selection)
    jobs.load_nested_documents(
        lake, SHIPMENTS, RUN, shipments.rows.schema, {"parcels": "parcels"}
    )
    parent_df, parcels_df = (
        lake.warehouse.table(name).only([SHIPMENTS.run_label(RUN.run_id)]).read()
        for name in (SHIPMENTS.target, "parcels")
    )
    return parent_df.join(parcels_df, "object_id", "left").select(
        "object_id",
        "landed_copies",
        "account_id",
        "delivery.carrier",
        "declared_value",
        F.col("position").alias("parcel_index"),
        "element.*",
    )


def _ticket_columns(ticket: Column) -> dict[str, Column]:
    priority = get_field(ticket, "priority")
    priority_from_string = F.regexp_extract(
        as_string(priority), r"\A\d{1,18}\z", 0
    ).try_cast("bigint")
    return {
        "account_id": as_integer(get_field(ticket, "accountId")),
        "priority": F.coalesce(as_integer(priority), priority_from_string),
        "status": as_string(get_field(ticket, "status")),
        "subject": as_string(get_field(ticket, "subject")),
        "created_at": parse_tagged_date(get_field(ticket, "createdAt")),
        "updated_at": parse_tagged_date(get_field(ticket, "updatedAt")),
        "closed_at": parse_tagged_date(get_field(ticket, "closedAt")),
        "refund": parse_tagged_decimal(get_field(ticket, "refund"), "decimal(18,2)"),
        "comment_count": F.array_size(as_array(get_field(ticket, "comments"))),
    }


def latest_tickets(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert all fetched tickets into a typed table and return each ticket's latest state."""
    warehouse = (lake or Lake.scratch(spark)).warehouse
    table = KeyedTable(TICKETS.target, ["object_id"], rank=("updated_at", "fetched_at"))
    tickets_df = _read_tickets(spark, data_dir)
    jobs.upsert_documents(
        warehouse, table, TICKETS, RUN, tickets_df, "doc_json", _ticket_columns
    )
    return warehouse.read(table.name).drop("doc_json")


def ticket_comments(tickets_df: DataFrame) -> DataFrame:
    """Return one row per comment. Expects ``object_id``, ``fetched_at`` and variant ``document``."""
    ticket = F.col(DOCUMENT)
    comment = F.col("comment")
    comments = F.posexplode(as_array(get_field(ticket, "comments"))).alias(
        "comment_index", "comment"
    )
    with_locale_df = tickets_df.withColumn(
        "requester_locale", as_string(get_field(ticket, "requester.locale"))
    )
    return with_locale_df.select("*", comments).select(
        "object_id",
        "fetched_at",
        "comment_index",
        parse_tagged_date(get_field(comment, "at")).alias("commented_at"),
        as_string(get_field(comment, "author")).alias("author"),
        as_string(get_field(comment, "text")).alias("comment_text"),
        "requester_locale",
    )


def ticket_outline(tickets_df: DataFrame) -> DataFrame:
    """Return the ID, requester locale and field count of each fetched ticket's ``document``."""
    ticket = F.col(DOCUMENT)
    return tickets_df.select(
        "object_id",
        "fetched_at",
        parse_object_id(get_field(ticket, "_id")).alias("oid"),
        as_string(get_field(ticket, "requester.locale")).alias("requester_locale"),
        F.size(as_object(ticket)).alias("field_count"),
    )


def claim_outline(claims_df: DataFrame) -> DataFrame:
    """Return summary fields and the JSON string for claims loaded as whole documents."""
    claim = F.col(DOCUMENT)
    return claims_df.select(
        *("run_id", "object_id", "copies", "file_id"),
        F.size(as_object(claim)).alias("field_count"),
        as_string(get_field(claim, "status")).alias("status"),
        as_string(get_field(claim, "subject")).alias("subject"),
        F.array_size(as_array(get_field(claim, "items"))).alias("item_count"),
        F.to_json(claim).alias("doc_json"),
    )


def ticket_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field path in the tickets, reporting its types and their frequencies."""
    return documents.schema_profile(
        _read_tickets(spark, data_dir), "object_id", "doc_json"
    )


def ticket_fetch_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of ticket changes captured for each lookback window length in days."""
    timestamps = (
        parse_tagged_date(get_field(F.col(DOCUMENT), name))
        for name in ("updatedAt", "createdAt")
    )
    tickets_df = readable(_read_tickets(spark, data_dir), "doc_json")
    return documents.fetch_delays(tickets_df, "object_id", F.coalesce(*timestamps))


def _select_shipments(
    spark: SparkSession, data_dir: str, selection: DocumentSelection
) -> DataFrame:
    timestamps = [F.col(name) for name in selection.date_fields]
    timestamps_in_range = [F.when(selection.dates.holds(ts), ts) for ts in timestamps]
    predicate = slicing.is_selected(timestamps, selection.dates, selection.filters)
    selected_df = _read_shipments(spark, data_dir).rows.filter(predicate)
    return selected_df.select(
        "object_id",
        sum(ts.isNotNull().cast("int") for ts in timestamps_in_range).alias(
            "matched_fields"
        ),
        F.array_min(F.array(*timestamps_in_range)).alias("first_match"),
    )


def shipments_created_this_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments created this year, with ``created_at`` as ``first_match``."""
    selection = DocumentSelection(("created_at",), THIS_YEAR)
    return _select_shipments(spark, data_dir, selection).drop("matched_fields")


def shipments_updated_last_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments updated in the last seven days, with ``updated_at`` as ``first_match``."""
    selection = DocumentSelection(("updated_at",), LAST_WEEK)
    return _select_shipments(spark, data_dir, selection).drop("matched_fields")


def unsigned_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return this year's deliveries with a declared value of at least 100 and no signature."""
    filters = ("status = 'delivered'", "declared_value >= 100", "signature IS NULL")
    selection = DocumentSelection(
        ("delivery.delivered_at",), THIS_YEAR, filters=filters
    )
    return _select_shipments(spark, data_dir, selection).drop("matched_fields")


def active_bulk_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-test shipments to XA or XB with a multi-piece parcel and any date this year."""
    filters = (
        "delivery.address.country IN ('XA', 'XB')",
        "array_max(parcels.quantity) >= 2",
        "array_contains(tags, 'test') IS NOT TRUE",
    )
    selection = DocumentSelection(SHIPMENT_DATES, THIS_YEAR, filters=filters)
    return _select_shipments(spark, data_dir, selection)


def shipments_per_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shipments created in each seven-hour slice."""
    sliced_df = slicing.explode_into_slices(
        _read_shipments(spark, data_dir).rows, [F.col("created_at")], minutes=420
    )
    return sliced_df.groupBy(*SLICE_COLUMNS).agg(F.count("*").alias("document_count"))


def shipment_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per shipment and hourly slice that any of its date fields falls in."""
    timestamps = [F.col(name) for name in SHIPMENT_DATES]
    sliced_df = slicing.explode_into_slices(
        _read_shipments(spark, data_dir).rows, timestamps, minutes=60
    )
    return sliced_df.select("object_id", *SLICE_COLUMNS)


def balanced_shipment_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan slices over shipment update times, using narrower slices for high-volume periods."""
    shipments_df = _read_shipments(spark, data_dir).rows
    batch_size = slicing.batch_size_for(shipments_df.count(), batches=500)
    return slicing.plan_balanced_slices(shipments_df, F.col("updated_at"), batch_size)
