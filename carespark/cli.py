"""Command-line interface. Each job and report is a subcommand with arguments derived from its function signature."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import os
import pkgutil
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from carespark.functions.pseudonyms import PseudonymKey
from carespark.operators.imaging import burned_in, deidentify, written_reports
from carespark.plans import maintenance
from carespark.plans.clinical import jobs as clinical_jobs
from carespark.plans.clinical import reports as clinical_reports
from carespark.plans.genomics import jobs as genomics_jobs
from carespark.plans.genomics import reports as genomics_reports
from carespark.plans.imaging import jobs as imaging_jobs
from carespark.plans.imaging import reports as imaging_reports
from carespark.plans.imaging import volume_jobs
from carespark.plans.pharmacy import jobs as pharmacy_jobs
from carespark.plans.pharmacy import reports as pharmacy_reports
from carespark.session import build_session, workspace
from carespark.sources import tables
from carespark.sources.catalog import list_image_files
from carespark.sources.listing import read_text_files
from carespark.streaming import arrivals, catalog_views
from carespark.streaming import clinical as clinical_streams
from carespark.streaming import imaging as imaging_streams
from carespark.streaming import pharmacy as pharmacy_streams
from carespark.streaming.runner import AVAILABLE_NOW, Schedule

KEY_ENV_VARS = ("CARESPARK_KEY", "CARESPARK_TWEAK")

JOBS: dict[str, Callable] = {
    "fhir-flatten": clinical_jobs.publish_flat_tables,
    "fhir-store": clinical_jobs.publish_resource_tables,
    "fhir-flag-duplicates": clinical_jobs.flag_duplicates,
    "fhir-merge": clinical_jobs.merge_resources,
    "fhir-export": clinical_jobs.export_bulk,
    "fhir-stream-claims": clinical_streams.ingest_claims,
    "images-ingest": imaging_jobs.ingest_folder,
    "images-sql": imaging_jobs.query_catalog,
    "images-segment": imaging_jobs.segment_catalog,
    "images-retry": imaging_jobs.retry_backlog,
    "images-deidentify": imaging_jobs.deidentify_files,
    "images-share-headers": deidentify.shareable_headers,
    "images-read-text": burned_in.recognise_text,
    "images-redact": imaging_jobs.redact_images,
    "images-gallery": imaging_jobs.build_gallery,
    "images-stack": volume_jobs.export_volumes,
    "images-measure": volume_jobs.measure_segments,
    "images-train": volume_jobs.train_segmentation_model,
    "images-predict": volume_jobs.segment_with_model,
    "images-rank": volume_jobs.rank_unlabelled_series,
    "images-describe": written_reports.write_reports,
    "images-stream-watch": arrivals.watch_folder,
    "images-stream-list": imaging_streams.catalog_arrivals,
    "images-stream-ingest": imaging_streams.ingest_arrivals,
    "images-stream-segment": imaging_streams.segment_new_series,
    "images-stream-masks": imaging_streams.catalog_masks,
    "images-stream-loop": imaging_streams.segmentation_loop,
    "images-stream-xrays": imaging_streams.report_on_xrays,
    "images-stream-current": catalog_views.keep_current_catalog,
    "images-stream-bursts": catalog_views.track_bursts,
    "stock-publish": pharmacy_jobs.publish_stock_table,
    "searches-stream-answer": pharmacy_streams.answer_searches,
    "searches-stream-count": pharmacy_streams.count_searches,
    "dna-generate": genomics_jobs.generate_sequences,
    "dna-fold": genomics_jobs.predict_structures,
    "dna-translate": genomics_jobs.publish_candidates,
    "dna-fold-proteins": genomics_jobs.fold_candidates,
    "dna-graphs": genomics_jobs.build_graphs,
    "dna-design": genomics_jobs.design_structures,
    "table-current": maintenance.current_rows,
    "table-compact": maintenance.compact_table,
}
REPORTS: dict[str, Callable] = {
    name: function
    for module in (
        clinical_reports,
        imaging_reports,
        pharmacy_reports,
        genomics_reports,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# argparse options by type annotation. Parameters of other types keep their defaults.
_ARGPARSE_OPTIONS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "tuple[int, int]": {"type": int, "nargs": 2},
    "Sequence[str]": {"nargs": "+"},
    "Collection[str]": {"nargs": "+"},
    "ModelLoader": {
        "type": pkgutil.resolve_name,
        "help": "the function that loads the model, as module:name",
    },
    "Decoder": {
        "type": pkgutil.resolve_name,
        "help": "a function that decodes compressed images, as module:name",
    },
    "DataFrame": {"help": "a table name, or the path of Parquet files"},
}
_FOLDER_ARGUMENTS = ("files", "incoming")


def _type_name(parameter: inspect.Parameter) -> str:
    return parameter.annotation.removesuffix(" | None")


def _make_mapping_parser(default: object) -> Callable[[str], object]:
    def settings(text: str) -> object:
        return dataclasses.replace(default, **json.loads(text))

    return settings


def _get_argparse_options(parameter: inspect.Parameter) -> dict | None:
    """Return the argparse options for a parameter, or None if it has no generated command-line argument."""
    if parameter.name in _FOLDER_ARGUMENTS:
        return {"help": "a folder or glob of files"}
    if dataclasses.is_dataclass(parameter.default) and parameter.name != "schedule":
        defaults = json.dumps(dataclasses.asdict(parameter.default))
        return {
            "type": _make_mapping_parser(parameter.default),
            "metavar": "JSON",
            "help": f"changes to {defaults}",
        }
    return _ARGPARSE_OPTIONS_BY_TYPE.get(_type_name(parameter))


def _add_command(subparsers, name: str, function: Callable) -> None:
    description = inspect.getdoc(function).replace("``", "")
    command = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    command.set_defaults(function=function)
    signature = inspect.signature(function)
    for parameter in signature.parameters.values():
        options = _get_argparse_options(parameter)
        if options is not None and parameter.default is parameter.empty:
            command.add_argument(parameter.name, **options)
        elif options is not None:
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                **options,
            )
    if "schedule" in signature.parameters:
        command.add_argument(
            "--every",
            help="keep running, with a micro-batch at this interval, such as '1 minute'",
        )
        command.add_argument(
            "--files-per-trigger", type=int, default=AVAILABLE_NOW.files_per_trigger
        )
    if "key" in signature.parameters:
        command.epilog = (
            "The key and tweak are read, in hex, from the variables {} and {}.".format(
                *KEY_ENV_VARS
            )
        )
    if signature.return_annotation == "DataFrame":
        command.add_argument(
            "--output",
            help="write the result to this new Parquet folder, and don't show its start",
        )


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "carespark", description="Healthcare data jobs on Apache Spark."
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in JOBS.items():
        _add_command(subparsers, name, function)
    report_parser = subparsers.add_parser(
        "report", help="Run a named report on a folder of Parquet datasets."
    )
    report_subparsers = report_parser.add_subparsers(required=True, metavar="report")
    for name, function in REPORTS.items():
        _add_command(report_subparsers, name, function)
    return parser


def _read_input(
    spark: SparkSession, function: Callable, name: str, location: str
) -> DataFrame:
    """Load a DataFrame argument from a directory of FHIR bundles or images, a Parquet path, or a table."""
    if name in _FOLDER_ARGUMENTS:
        expects_bundles = function.__module__ == clinical_jobs.__name__
        return (
            read_text_files(spark, location)
            if expects_bundles
            else list_image_files(spark, location)
        )
    is_path = "/" in location or location.endswith(".parquet")
    return (
        spark.read.parquet(location) if is_path else tables.load_table(spark, location)
    )


def _run_command(
    spark: SparkSession, function: Callable, kwargs: dict, cli_args: dict
) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        if _type_name(parameter) == "SparkSession":
            kwargs[name] = spark
        elif _type_name(parameter) == "DataFrame" and kwargs[name] is not None:
            kwargs[name] = _read_input(spark, function, name, kwargs[name])
    result = function(**kwargs)

    if cli_args.get("every"):
        spark.streams.awaitAnyTermination()
    elif cli_args.get("output"):
        result.write.parquet(cli_args["output"])
    elif isinstance(result, DataFrame):
        result.show()


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    cli_args = vars(parser.parse_args(argv))
    function = cli_args["function"]
    parameters = inspect.signature(function).parameters
    kwargs = {name: cli_args[name] for name in parameters if name in cli_args}
    try:
        if "key" in parameters:
            kwargs["key"] = PseudonymKey(
                *(os.environ.get(name, "") for name in KEY_ENV_VARS)
            )
        if "schedule" in parameters:
            kwargs["schedule"] = Schedule(
                cli_args["every"], files_per_trigger=cli_args["files_per_trigger"]
            )
    except ValueError as error:
        parser.error(str(error))

    spark = SparkSession.getActiveSession() or build_session(
        settings=dict(cli_args["conf"] or ())
    )
    # Only clean up scratch data for jobs: a report may reference files it wrote to the shared directory.
    with workspace(spark) if function in JOBS.values() else nullcontext():
        _run_command(spark, function, kwargs, cli_args)
