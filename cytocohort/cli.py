"""Load, validate, update and analyze a store of immune-cell counts."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import SparkSession

from cytocohort.catalog import QUERIES
from cytocohort.errors import CytocohortError
from cytocohort.plans.analysis.cohorts import STANDARD_STUDY, Study
from cytocohort.plans.loading import jobs as loading
from cytocohort.plans.maintenance import jobs as maintenance
from cytocohort.plans.models import jobs as models
from cytocohort.plans.publishing import dashboard
from cytocohort.plans.publishing import jobs as publishing
from cytocohort.plans.quality.jobs import verify_round_trip, verify_uploads
from cytocohort.runtime.session import build_session
from cytocohort.sources.csv_files import read_upload_files
from cytocohort.sources.results import read_result
from cytocohort.sources.store import get_panel
from cytocohort.sources.versions import (
    get_current_version,
    publish_tables,
    list_superseded_folders,
)
from cytocohort.streaming import readings, sheets

MODELS = {
    "classifier": models.train_classifier,
    "profiles": models.cluster_profiles,
    "components": models.find_components,
    "project-effects": models.remove_project_effects,
}
STREAMS = {
    "sheet-load": sheets.SheetLoad,
    "arm-means": sheets.ArmMeans,
    "baseline-counts": sheets.BaselineCounts,
    "daily-intake": sheets.DailyIntake,
    "feed-validation": readings.FeedValidation,
    "sample-shares": readings.SampleShares,
}


def _run(
    spark: SparkSession, sheet_path: str, store: str, output: str, **study
) -> None:
    """Load a sheet and publish its analysis, resuming where a previous run stopped."""
    publishing.load_and_publish(spark, sheet_path, store, output, Study(**study))


def _analyze(spark: SparkSession, store: str, output: str, **study) -> None:
    """Publish the summaries, statistics, baseline subsets, box plots and report for a store."""
    publishing.publish_analysis(spark, store, output, study=Study(**study))


def _update(
    spark: SparkSession,
    sheet: str,
    feed: str,
    requests: str,
    store: str,
    output: str,
    **study,
) -> None:
    """Apply a sheet, recounts and withdrawals to a store atomically, and publish its results."""
    maintenance.update_and_publish(
        spark, sheet, feed, requests, store, output, Study(**study)
    )


def _extend(
    spark: SparkSession, feed_path: str, store: str, output: str, **study
) -> None:
    """Extend a store to the listed populations using a feed's readings, and publish its results."""
    maintenance.extend_and_publish(spark, feed_path, store, output, Study(**study))


def _reload(spark: SparkSession, sheet_path: str, store: str) -> None:
    """Overwrite the store with a sheet, unless the sheet has invalid rows or duplicate samples."""
    if not loading.load_sheet_strictly(spark, sheet_path, store).accepted:
        raise CytocohortError("The sheet was refused, and the store is unchanged")


def _load_files(spark: SparkSession, folder: str, store: str) -> None:
    """Overwrite the store with a folder of CSV files, accepting or rejecting each as a whole."""
    loaded = loading.load_uploads(read_upload_files(spark, folder), store)
    loaded.read("uploads").groupBy("status").count().show()


def _scan_files(spark: SparkSession, folder: str, output: str) -> None:
    """Count the readable records in a folder of CSV files, and list the rejected files."""
    print(
        loading.scan_uploads(read_upload_files(spark, folder), output).count(),
        "records",
    )
    get_current_version(spark, output).read("refused_files").show(truncate=False)


def _verify(spark: SparkSession, sheet_path: str, store: str, report: str) -> None:
    """Verify that the sheet round-trips through the store, and show example mismatched rows."""
    verify_round_trip(spark, sheet_path, store, report).show()
    get_current_version(spark, report).read("examples").show(truncate=False)


def _verify_files(spark: SparkSession, folder: str, store: str, report: str) -> None:
    """Verify that the store contains the records of each CSV file in a folder, unchanged."""
    verify_uploads(read_upload_files(spark, folder), store, report).groupBy(
        "status"
    ).count().show()


def _dashboard(spark: SparkSession, results: str) -> None:
    """Show key metrics and a preview of the published results."""
    version = get_current_version(spark, results)
    dashboard.key_figures(version).show()
    tables = {name: read_result(version, name) for name in dashboard.DASHBOARD_TABLES}
    preview_df = dashboard.previews(tables, panel=get_panel(version))
    preview_df.show(len(tables) * dashboard.PREVIEW_ROWS, truncate=False)


def _fit(spark: SparkSession, model: str, store: str, output: str) -> None:
    """Fit a model to the store and publish it."""
    MODELS[model](spark, store, output)


def _stream(
    spark: SparkSession,
    kind: str,
    source: str,
    output: str,
    store: str | None,
    every: str | None,
) -> None:
    """Incrementally update live tables from the new Parquet files in a folder."""
    if (STREAMS[kind] is readings.FeedValidation) != bool(store):
        raise CytocohortError(
            "--store is needed for feed-validation, and for no other stream"
        )
    stream = (
        STREAMS[kind](spark, output, store) if store else STREAMS[kind](spark, output)
    )
    if every:
        stream.start(source, processingTime=every).awaitTermination()
    else:
        stream.catch_up(source)


def _query(spark: SparkSession, name: str, data_dir: str, output: str | None) -> None:
    """Run a named query on a data folder, and show its first rows or publish the full result."""
    result_df = QUERIES[name](spark, data_dir)
    if output:
        publish_tables(spark, output, **{name: result_df})
    else:
        result_df.show(truncate=False)


def _locate(spark: SparkSession, location: str) -> None:
    """List a location's current table folders and its superseded folders."""
    for name, table in get_current_version(spark, location).tables.items():
        print(name, *table.paths, sep="\t")
    for folder in list_superseded_folders(spark, location):
        print("(superseded)", folder, sep="\t")


def _get_help_text(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Arguments are passed to the job by keyword."""
    parser = argparse.ArgumentParser(prog="cytocohort", description=__doc__)
    parser.add_argument("--master", help="where to run, unless spark-submit has set it")
    subparsers = parser.add_subparsers(metavar="command", required=True)

    def add_command(
        name: str,
        job: Callable,
        *paths: str,
        choice_arg: tuple[str, dict] | None = None,
    ):
        subparser = subparsers.add_parser(
            name, help=_get_help_text(job), description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        if choice_arg:
            arg_name, choices = choice_arg
            subparser.add_argument(arg_name, metavar=arg_name, choices=choices)
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
            subparser.epilog = "\n".join(
                f"{key}: {_get_help_text(choices[key])}" for key in choices
            )
        for path in paths:
            subparser.add_argument(path)
        return subparser

    run = add_command("run", _run, "sheet_path", "store", "output")
    add_command("load", loading.load_sheet, "sheet_path", "store")
    add_command("reload", _reload, "sheet_path", "store")
    add_command("load-files", _load_files, "folder", "store")
    add_command("scan-files", _scan_files, "folder", "output")
    add_command("verify", _verify, "sheet_path", "store", "report")
    add_command("verify-files", _verify_files, "folder", "store", "report")
    analyze = add_command("analyze", _analyze, "store", "output")
    update = add_command(
        "update", _update, "sheet", "feed", "requests", "store", "output"
    )
    extend = add_command("extend", _extend, "feed_path", "store", "output")
    for subparser in (run, analyze, update, extend):
        for field, default in asdict(STANDARD_STUDY).items():
            kwargs = (
                {"nargs": "+"}
                if isinstance(default, tuple)
                else {"type": type(default)}
            )
            option = "--" + field.replace("_", "-")
            subparser.add_argument(
                option, default=default, help=f"by default {default}", **kwargs
            )
    add_command("dashboard", _dashboard, "results")
    add_command("export", publishing.export_records, "results", "output")
    add_command("merge", maintenance.merge_sheet, "sheet_path", "store")
    add_command("refresh", maintenance.refresh_summary, "feed_path", "store", "output")
    add_command("recount", maintenance.apply_recounts, "feed_path", "store")
    add_command("history", maintenance.record_history, "feed_path", "store", "output")
    add_command("withdraw", maintenance.apply_withdrawals, "requests_path", "store")
    add_command("fit", _fit, "store", "output", choice_arg=("model", MODELS))
    add_command("assign", models.assign_profiles, "profiles", "store", "output")
    stream = add_command(
        "stream", _stream, "source", "output", choice_arg=("kind", STREAMS)
    )
    stream.add_argument(
        "--store", help="the store that feed-validation checks readings against"
    )
    stream.add_argument(
        "--every", help='keep running, with a batch this often, as in "5 minutes"'
    )
    query = add_command("query", _query, "data_dir", choice_arg=("name", QUERIES))
    query.add_argument(
        "--output", help="publish the result to this location, as Parquet"
    )
    add_command("locate", _locate, "location")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = vars(build_parser().parse_args(argv))
    job, master = args.pop("job"), args.pop("master")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cytocohort").setLevel(logging.INFO)
    try:
        job(SparkSession.getActiveSession() or build_session(master), **args)
    except CytocohortError as error:
        print(f"cytocohort: {error}", file=sys.stderr)
        return 1
    return 0
