"""Command-line interface. Run ``python -m gatebook --help`` for usage."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gatebook import jobs
from gatebook.analyses.distributions import DEFAULT_BINS
from gatebook.analyses.quality import audit_headers
from gatebook.analyses.rankings import DEFAULT_VISITEE, DEFAULT_TOP_K
from gatebook.analyses.reports import MULTIPLIERS, with_bin_edges
from gatebook.conventions import LENIENT, STANDARD, Convention
from gatebook.functions.bins import EqualWidthBins
from gatebook.functions.times import NAMED_TIME_PARSERS
from gatebook.plans.catalog import all_plans
from gatebook.schema import TIME_COLUMNS
from gatebook.session import build_session
from gatebook.sinks.conformed import conform_exports
from gatebook.sinks.strict_load import load_strict
from gatebook.sources.archive import archive_exports
from gatebook.sources.exports import load_typed_exports
from gatebook.streaming.ingest import ExportIngest

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

# Whitespace is significant in names, but Spark's CSV writer trims it by default.
# Other output formats ignore these options.
_CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, plan in all_plans().items():
            print(f"{name:28} {inspect.getdoc(plan)}")
        return
    result = options.command(build_session(), options)
    if options.output:
        result.write.save(options.output, format=options.format, **_CSV_WRITE_OPTIONS)
    else:
        result.show(options.rows, truncate=False)


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compute the row count, four rankings, three summaries and three histograms."""
    bins = _bins(options)
    convention = _build_convention(options)
    report_args = (options.top, options.visitee, options.preview, bins, convention)
    report = jobs.report(spark, options.folder, *report_args)
    return with_bin_edges(report, bins) if options.edges else report


def _drift(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compare each month's histograms with those of the earlier months."""
    return jobs.compute_release_drift(spark, options.folder, _bins(options))


def _conform(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write exports of any schema and time format to one table and report unparseable timestamps."""
    convention = _build_convention(options)
    folders = {folder: folder for folder in options.folders}
    result = conform_exports(
        spark, folders, options.target, convention.types, convention.time_forms
    )
    return result.unreadable


def _lenient_report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compute three rankings and three histograms using the lenient convention."""
    return jobs.lenient_report(spark, options.folder, options.top, options.preview)


def _growth(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compute six statistics on the records replicated by each multiplier."""
    return jobs.run_scaling_experiment(
        spark, options.folder, options.multipliers, options.convention
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load the files as one typed table."""
    convention = _build_convention(options)
    return load_typed_exports(
        spark, options.folder, convention, options.by_name, options.strict
    )


def _audit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Check each file's header and field counts."""
    return audit_headers(archive_exports(spark, options.folder))


def _quarantine(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the valid records, quarantine the rejected lines and report the rejects."""
    lines = archive_exports(spark, options.folder)
    return load_strict(lines, options.target, _build_convention(options)).quarantine


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Incrementally append files added since the last run to a table."""
    job = ExportIngest(
        spark, options.folder, options.target, _build_convention(options)
    )
    job.start(options.every).awaitTermination()
    return job.summary()


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a predefined query on a folder of stored tables."""
    return all_plans()[options.plan](spark, options.data_dir)


def _build_convention(options: argparse.Namespace) -> Convention:
    time_formats = {}
    for column, time_format in options.time_form:
        for name in TIME_COLUMNS if column == "all" else [column]:
            time_formats.setdefault(name, []).append(time_format)
    base = getattr(options, "convention", STANDARD)
    return replace(
        base, time_forms=time_formats, types=dict(getattr(options, "type", []))
    )


def _bins(options: argparse.Namespace) -> dict[str, EqualWidthBins]:
    return {
        name: EqualWidthBins(float(lo), float(hi), int(n))
        for name, lo, hi, n in options.bins
    }


def _build_parser() -> argparse.ArgumentParser:
    def make_parent() -> argparse.ArgumentParser:
        return argparse.ArgumentParser(add_help=False)

    output = make_parent()
    folder = make_parent()
    target = make_parent()
    lenient = make_parent()
    top = make_parent()
    output.add_argument(
        "--output", help="write the result to this new folder instead of printing"
    )
    output.add_argument(
        "--format", default="parquet", choices=["parquet", "csv", "json"]
    )
    output.add_argument("--rows", type=int, default=300, help="how many rows to print")
    folder.add_argument("folder", help="folder of published CSV files")
    target.add_argument("target", help="folder for the job's tables")
    top.add_argument(
        "--top", type=int, default=DEFAULT_TOP_K, help="length of each ranking"
    )
    lenient.add_argument(
        "--lenient",
        dest="convention",
        action="store_const",
        const=LENIENT,
        default=STANDARD,
        help="read and count by the lenient convention",
    )

    def make_repeatable_option(
        flag: str, *metavars: str, help_text: str
    ) -> argparse.ArgumentParser:
        parent = make_parent()
        parent.add_argument(
            flag,
            action="append",
            default=[],
            nargs=len(metavars),
            metavar=metavars,
            help=help_text,
        )
        return parent

    bins = make_repeatable_option(
        "--bins",
        "MEASURE",
        "LO",
        "HI",
        "COUNT",
        help_text=f"even bins for {', '.join(DEFAULT_BINS)}",
    )
    time_formats = make_repeatable_option(
        "--time-form",
        "COLUMN",
        "FORM",
        help_text=f"a form for a time column or all: {', '.join(NAMED_TIME_PARSERS)} or a Spark pattern",
    )
    types = make_repeatable_option(
        "--type", "COLUMN", "TYPE", help_text="read a column as this Spark type"
    )

    parser = argparse.ArgumentParser(
        prog="gatebook", description="Visitor-log analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command, *parents: argparse.ArgumentParser):
        help_text = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, parents=[*parents, output], help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        return subparser

    report = add_command("report", _report, folder, top, bins, time_formats)
    report.add_argument("--edges", action="store_true", help="show each bin's edges")
    report.add_argument(
        "--visitee", default=DEFAULT_VISITEE, help="whose visitors to rank"
    )
    report.add_argument(
        "--preview", type=int, default=20, help="records to show while loading"
    )
    lenient_report = add_command("lenient-report", _lenient_report, folder, top)
    lenient_report.add_argument(
        "--preview", type=int, default=5, help="records to show first"
    )
    growth = add_command("growth", _growth, folder, lenient)
    growth.add_argument(
        "--multipliers", type=int, nargs="+", default=MULTIPLIERS, metavar="N"
    )
    load = add_command("load", _load, folder, lenient, time_formats, types)
    load.add_argument(
        "--strict", action="store_true", help="fail on a bad time or party size"
    )
    load.add_argument(
        "--by-name", action="store_true", help="find columns by their headers"
    )
    conform = add_command("conform", _conform, target, time_formats, types)
    conform.add_argument("folders", nargs="+", help="folders of published CSV files")
    add_command("drift", _drift, folder, bins)
    add_command("audit", _audit, folder)
    add_command("quarantine", _quarantine, folder, target, lenient, time_formats)
    ingest = add_command(
        "ingest", _ingest, folder, target, lenient, time_formats, types
    )
    ingest.add_argument(
        "--every", metavar="INTERVAL", help="keep watching, as in '5 minutes'"
    )
    run = add_command("run", _run)
    run.add_argument(
        "plan", choices=all_plans(), metavar="plan", help="see the list command"
    )
    run.add_argument(
        "data_dir", help="folder with visit_log.parquet and the other tables"
    )
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser
