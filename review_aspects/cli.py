"""Command-line interface."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from review_aspects.functions.bands import HIGH_MIN, LOW_MAX, Bands
from review_aspects.operators.lexicon import Lexicon
from review_aspects.operators.report import DEFAULT_LAYOUT, LAYOUTS, format_report
from review_aspects.plans.catalog import JOBS
from review_aspects.report_job import build_report
from review_aspects.session import build_session
from review_aspects.sources.dictionary_files import (
    UTF_8,
    CharsetError,
    dictionary_paths,
    read_dictionaries,
)
from review_aspects.sources.report_files import append_report
from review_aspects.sources.stored_table import StoredTable
from review_aspects.streaming.feeds import stream_review_lines
from review_aspects.streaming.running_totals import RunningReport


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "low_max" in args and args.low_max >= args.high_min:
        parser.error("--low-max must be below --high-min")
    try:
        args.command(args)
    except (FileNotFoundError, CharsetError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _run_report(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    report = build_report(
        spark,
        args.reviews,
        args.dictionaries,
        args.low_max,
        args.high_min,
        layout=_layout(args),
        encoding=args.encoding,
    )
    _write_report(report, args.output)


def _run_update(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    entries = read_dictionaries(
        spark, args.dictionaries, dictionary_paths(), args.encoding
    )
    job = RunningReport(
        spark, args.state, Lexicon(entries), Bands(args.low_max, args.high_min)
    )
    job.catch_up(stream_review_lines(spark, args.reviews))
    _write_report(format_report(job.result(), _layout(args)), args.output)


def _run_job(args: argparse.Namespace) -> None:
    result = JOBS[args.job](build_session(args.master), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def _run_compact(args: argparse.Namespace) -> None:
    table = StoredTable(build_session(args.master), args.table)
    table.compact()
    print(*table.superseded_folders(), sep="\n")


def _list_jobs(_: argparse.Namespace) -> None:
    width = max(map(len, JOBS))
    for name, job in JOBS.items():
        print(f"{name:{width}}  {inspect.getdoc(job).splitlines()[0]}")


def _layout(args: argparse.Namespace) -> str:
    return args.layout or (DEFAULT_LAYOUT if args.output else "console")


def _write_report(report: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        append_report(report, output_dir)
    else:
        print(*(row.line for row in report.orderBy("line_no").collect()), sep="\n")


def _build_parser() -> argparse.ArgumentParser:
    session = argparse.ArgumentParser(add_help=False)
    session.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )

    files = argparse.ArgumentParser(add_help=False, parents=[session])
    files.add_argument(
        "--reviews", required=True, help="text files of id,score,time,comment lines"
    )
    files.add_argument(
        "--dictionaries", required=True, help="folder of <parent>/<leaf>.txt files"
    )
    files.add_argument(
        "--encoding", default=UTF_8, help="charset of the dictionaries, such as gbk"
    )
    files.add_argument(
        "--output", help="folder to add the report to; by default it is printed"
    )
    files.add_argument("--low-max", type=int, default=LOW_MAX, help="highest low score")
    files.add_argument(
        "--high-min", type=int, default=HIGH_MIN, help="lowest high score"
    )
    files.add_argument(
        "--layout", choices=LAYOUTS, help="by default it follows the destination"
    )

    parser = argparse.ArgumentParser(prog="review-aspects")
    commands = parser.add_subparsers(required=True)

    report = commands.add_parser(
        "report", parents=[files], help="report on review files"
    )
    report.set_defaults(command=_run_report)

    update = commands.add_parser(
        "update", parents=[files], help="report, reading only new files"
    )
    update.add_argument(
        "--state", required=True, help="folder that keeps the totals between runs"
    )
    update.set_defaults(command=_run_update)

    run = commands.add_parser(
        "run", parents=[session], help="run a job on the warehouse tables"
    )
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--data", required=True, help="folder of the Parquet tables")
    run.add_argument(
        "--output", help="new Parquet folder for the result; by default it is shown"
    )
    run.add_argument("--rows", type=int, default=80, help="how many rows to show")
    run.set_defaults(command=_run_job)

    compact = commands.add_parser(
        "compact",
        parents=[session],
        help="fold a table's changes and list the unused folders",
    )
    compact.add_argument(
        "table", help="folder of a table that deliveries or a stream keep current"
    )
    compact.set_defaults(command=_run_compact)

    commands.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)
    return parser
