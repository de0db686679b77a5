"""The command line: one command per job, for a scheduler to call."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from quayline import plans
from quayline.config import NOT_SET, EntityConfig, Overrides
from quayline.errors import ConfigError, QuaylineError
from quayline.jobs.configured_extract import Extraction
from quayline.jobs.configured_load import load_entity, views_before_run
from quayline.jobs.documents import extract_configured
from quayline.model import Run
from quayline.session import build_session
from quayline.sources.database import Database
from quayline.sources.dataset import Dataset
from quayline.sources.documents import (
    Collection,
    DocumentStore,
    JsonCollection,
    TypedCollection,
)
from quayline.sources.lake import Lake
from quayline.sources.locations import Location
from quayline.sources.sql import SparkSql, SqlEngine, Views

logger = logging.getLogger("quayline")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return the process exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        options.command(build_session(), options)
    except QuaylineError as error:
        logger.error("%s: %s", type(error).__name__, error)
        return 1
    return 0


def available_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in plans, keyed by ``module.function`` name."""
    plans_by_name = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        module = import_module(f"{plans.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if (
                not name.startswith("_")
                and "data_dir" in inspect.signature(function).parameters
            ):
                plans_by_name[f"{module_info.name}.{name}"] = function
    return plans_by_name


def _build_parser() -> argparse.ArgumentParser:
    job_parser = argparse.ArgumentParser(add_help=False)
    job_parser.add_argument("--config", required=True, help="the entity's JSON config")
    job_parser.add_argument(
        "--lake", required=True, help="the folder of the landing area and warehouse"
    )
    job_parser.add_argument(
        "--run-id", required=True, help="shared by an extraction and its load"
    )
    job_parser.add_argument(
        "--server", default="", help="a label for the source server"
    )
    job_parser.add_argument(
        "--tables", help="a folder of <name>.parquet tables that SQL can read"
    )
    job_parser.add_argument(
        "--target-connection", help="JSON file with an external warehouse's options"
    )
    job_parser.add_argument(
        "--parameter", action="append", default=[], metavar="NAME=VALUE"
    )
    job_parser.add_argument(
        "--clock", type=datetime.fromisoformat, help="act as if it were this UTC time"
    )

    parser = argparse.ArgumentParser(prog="quayline", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    extract_parser = subparsers.add_parser(
        "extract", parents=[job_parser], help="land one run of an entity"
    )
    extract_parser.add_argument(
        "--source-connection", help="JSON file with the source's options"
    )
    backfill_group = extract_parser.add_argument_group("overrides for a backfill")
    backfill_group.add_argument(
        "--start", help="resume here instead of at the target's watermark"
    )
    backfill_group.add_argument(
        "--watermark-type", help="integer or datetime, if not the config's"
    )
    backfill_group.add_argument(
        "--time-format", help="the strptime format of --start; ISO by default"
    )
    backfill_group.add_argument("--offset", help="how many keys or days to take")
    extract_parser.set_defaults(command=_extract)

    load_parser = subparsers.add_parser(
        "load", parents=[job_parser], help="load one landed run of an entity"
    )
    load_parser.set_defaults(command=_load)

    plan_parser = subparsers.add_parser(
        "plan", help="run a ready-made plan over the ledger dataset"
    )
    plan_parser.add_argument(
        "name", choices=available_plans(), metavar="name", help="one of %(choices)s"
    )
    plan_parser.add_argument("--tables", required=True, help="the dataset's folder")
    plan_parser.add_argument(
        "--lake", help="where the plan writes; a scratch folder by default"
    )
    plan_parser.add_argument(
        "--output", help="a new folder for the result; else its first rows are shown"
    )
    plan_parser.set_defaults(command=_plan)
    return parser


def _extract(spark: SparkSession, options: argparse.Namespace) -> None:
    lake, config, run = _build_job_context(spark, options)
    entity = config.entity(options.server)
    if config.is_collection:
        collection_factory = partial(_collection, spark, options, config)
        landed = extract_configured(
            lake, config, run, options.server, run.clock.date(), collection_factory
        )
    else:
        pre_run_views = views_before_run(lake, entity, run)
        watermark_type = options.watermark_type or config.watermark.get("type")
        landed = Extraction(
            config,
            run,
            options.server,
            source=_create_engine(spark, options, options.source_connection, {}),
            target=_create_engine(
                spark, options, options.target_connection, pre_run_views
            ),
            overrides=Overrides.parse(
                options.start, watermark_type, options.time_format, options.offset
            ),
            parameters=_get_parameters(options),
        ).land_in(lake)
    if landed:
        logger.info("landed %d rows in %s", landed.row_count, landed.folder.path)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    lake, config, run = _build_job_context(spark, options)
    target = _create_engine(
        spark, options, options.target_connection, lake.warehouse.views()
    )
    load_entity(lake, config, run, options.server, target, _get_parameters(options))
    logger.info("loaded run %s of %s", run.run_id, config.name)


def _plan(spark: SparkSession, options: argparse.Namespace) -> None:
    plan = available_plans()[options.name]
    use_lake = options.lake and "lake" in inspect.signature(plan).parameters
    result_df = plan(
        spark,
        options.tables,
        **({"lake": Lake(spark, options.lake)} if use_lake else {}),
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _build_job_context(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[Lake, EntityConfig, Run]:
    run = Run(options.run_id)
    config = EntityConfig.parse(_read_text(spark, options.config))
    return (
        Lake(spark, options.lake),
        config,
        replace(run, clock=options.clock or run.clock),
    )


def _read_text(spark: SparkSession, path: str) -> str:
    file = Location(spark, path)
    if not file.exists():
        raise ConfigError(f"there is no file {path}")
    return file.read_text()


def _get_parameters(options: argparse.Namespace) -> dict[str, str]:
    if malformed := [pair for pair in options.parameter if "=" not in pair]:
        raise ConfigError(f"parameters must be given as NAME=VALUE: {malformed}")
    parameters = dict(pair.split("=", 1) for pair in options.parameter)
    return {name: value for name, value in parameters.items() if value != NOT_SET}


def _create_engine(
    spark: SparkSession,
    options: argparse.Namespace,
    connection: str | None,
    views: Views,
) -> SqlEngine:
    if connection:
        settings = json.loads(_read_text(spark, connection))
        if "url" not in settings:
            raise ConfigError(f"{connection} has no JDBC url")
        return Database(
            spark, settings.pop("url"), {k: str(v) for k, v in settings.items()}
        )
    tables = Dataset(spark, options.tables).views() if options.tables else {}
    return SparkSql(spark, {**tables, **views})


def _collection(
    spark: SparkSession, options: argparse.Namespace, config: EntityConfig
) -> Collection:
    source = config.source
    if options.source_connection:
        namespace = {
            "database": source.get("source_database"),
            "collection": source["source_schema"],
        }
        settings = json.loads(_read_text(spark, options.source_connection))
        return DocumentStore(spark, namespace | settings, source.get("document_schema"))
    if not options.tables:
        raise ConfigError(
            "a collection is read from --source-connection or from --tables"
        )
    df = Dataset(spark, options.tables)[source["source_schema"]]
    if "text_column" in source:
        return JsonCollection(df, source["text_column"])
    return TypedCollection(df, source.get("id_column", "_id"))
