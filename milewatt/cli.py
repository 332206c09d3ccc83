"""Command-line interface for loading CSV files, generating the study report, and running jobs by name."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from milewatt import report
from milewatt.assumptions import CORRECTED, STUDY
from milewatt.ingest.load import RejectedLinesError, load, load_summary
from milewatt.plans.catalog import JOBS
from milewatt.plans.study import labelled_report
from milewatt.session import build_session
from milewatt.sources import csv_files
from milewatt.sources.delimited import export_delimited
from milewatt.sources.schemas import SERIES_TABLES, SURVEY_TABLES, TableSchema
from milewatt.sources.store import Store
from milewatt.streaming.deliveries import ingest_inbox, landing_report
from milewatt.workspace import scratch_scope


def _get_input_paths(
    options: argparse.Namespace, tables: Sequence[TableSchema]
) -> dict[str, str]:
    return {
        table.name: path for table in tables if (path := getattr(options, table.name))
    }


def _load_command(options: argparse.Namespace) -> None:
    survey_paths = _get_input_paths(options, SURVEY_TABLES)
    energy_paths = _get_input_paths(options, SERIES_TABLES)
    if survey_paths and options.deliveries:
        raise SystemExit(
            "Give the survey files one by one or as --deliveries, not both"
        )
    if not (survey_paths or energy_paths or options.deliveries):
        raise SystemExit("Give at least one file to load")
    spark = build_session(options.master)
    # Fail fast if the target is already in use, before reading any files.
    Store.create(spark, options.target, options.replace)
    with scratch_scope(spark):
        survey_lines = (
            csv_files.read_survey_files(spark, survey_paths) if survey_paths else None
        )
        if options.deliveries:
            survey_lines = csv_files.read_deliveries(spark, options.deliveries)
        energy_lines = (
            csv_files.read_energy_files(spark, energy_paths) if energy_paths else None
        )
        store = load(
            options.target,
            survey_lines,
            energy_lines,
            replace=options.replace,
            strict=options.strict,
        )
    load_summary(store).show(truncate=False)


def _watch_command(options: argparse.Namespace) -> None:
    job = ingest_inbox(build_session(options.master), options.inbox)
    if options.every:
        job.start(options.target, options.every).awaitTermination()
    else:
        landing_report(job.catch_up(options.target)).show(truncate=False)


def _report_command(options: argparse.Namespace) -> None:
    questions = options.question or report.QUESTIONS
    assumptions = CORRECTED if options.corrected else STUDY
    lines = labelled_report(
        build_session(options.master),
        options.tables,
        options.target,
        questions,
        assumptions,
    )
    for row in lines.toLocalIterator():
        print(row.line)


def _run_command(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    job_kwargs = {"target": options.target} if options.target else {}
    if job_kwargs and "target" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.job} stores no tables of its own; keep its result with --output"
        )
    result = job(build_session(options.master), options.tables, **job_kwargs)
    if not options.output:
        result.show(truncate=False)
    elif options.format == "text":
        export_delimited(result, options.output)
    else:
        result.write.parquet(options.output)


def _list_jobs_command(_options: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="milewatt", description="Household travel and energy analytics on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit doesn't set one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    load_parser = subparsers.add_parser(
        "load", help="load CSV files into typed tables that appear together"
    )
    load_parser.add_argument("target", help="the folder to load into")
    for table in (*SURVEY_TABLES, *SERIES_TABLES):
        load_parser.add_argument(
            f"--{table.name.replace('_', '-')}",
            metavar="CSV",
            help=f"the file for {table.name}",
        )
    load_parser.add_argument(
        "--deliveries",
        metavar="FOLDER",
        help="survey files laid out as <delivery id>/<table>.csv",
    )
    load_parser.add_argument(
        "--strict", action="store_true", help="load nothing if any line is rejected"
    )
    load_parser.add_argument(
        "--replace", action="store_true", help="supersede a finished load at the target"
    )
    load_parser.set_defaults(action=_load_command)

    watch_parser = subparsers.add_parser(
        "watch", help="land newly arrived survey files, each exactly once"
    )
    watch_parser.add_argument(
        "inbox", help="where files appear, as <delivery id>/<table>.csv"
    )
    watch_parser.add_argument("target", help="the folder of the landing tables")
    watch_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, and look this often, as in '5 minutes'",
    )
    watch_parser.set_defaults(action=_watch_command)

    report_parser = subparsers.add_parser("report", help="answer the study's questions")
    report_parser.add_argument("tables", help="the location of the tables")
    report_parser.add_argument(
        "--target", help="the folder for the results and the document"
    )
    report_parser.add_argument(
        "--question",
        action="append",
        choices=report.QUESTIONS,
        help="repeatable; default: all",
    )
    report_parser.add_argument(
        "--corrected", action="store_true", help="leave out the study's simplifications"
    )
    report_parser.set_defaults(action=_report_command)

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="a name that the jobs command lists"
    )
    run_parser.add_argument("tables", help="the location of the tables")
    run_parser.add_argument(
        "--target", help="the folder for the tables that the job itself stores"
    )
    run_parser.add_argument(
        "--output",
        help="a new folder for the result; without one, its first rows are shown",
    )
    run_parser.add_argument(
        "--format",
        choices=("parquet", "text"),
        default="parquet",
        help="the format of the output",
    )
    run_parser.set_defaults(action=_run_command)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(
        action=_list_jobs_command
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("milewatt").setLevel(logging.INFO)
    try:
        options.action(options)
    except (FileExistsError, RejectedLinesError) as exc:
        raise SystemExit(str(exc)) from None
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise
        raise SystemExit(str(error)) from None
