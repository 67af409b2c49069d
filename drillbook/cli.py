"""Command-line interface: ``python -m drillbook <command>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from drillbook.analytics import accuracy
from drillbook.functions.rates import CATEGORIES, WEAK_THRESHOLD
from drillbook.jobs import (
    erasure,
    incremental,
    indexes,
    migration,
    publishing,
    refresh,
    store,
    weak_points,
)
from drillbook.plans.registry import named_queries
from drillbook.session import build_session, configure
from drillbook.sources import schemas
from drillbook.sources.readers import ListFolders, Source
from drillbook.sources.tables import open_table, publish
from drillbook.store import reads
from drillbook.store.layout import (
    ACCURACY,
    MAX_VERSIONS,
    POINT_INDEX,
    QUESTION_INDEX,
    WEAK_POINTS,
    ColumnFamily,
)
from drillbook.streaming import activity, ingest
from drillbook.streaming import indexes as index_stream
from drillbook.streaming import store as store_stream
from drillbook.streaming import weak_points as weak_point_streams

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_DOCUMENT_INPUTS = ("questions", "legacy_questions")
_STORE_INPUTS = ("store", "mutations")

_LIST_STREAMS = {
    "ingest": ingest.ingest,
    "weak-points": weak_point_streams.keep_current,
    "counts": incremental.load_new_exports,
    "alerts": weak_point_streams.raise_alerts,
    "daily-practice": activity.count_daily_practice,
    "sessions": activity.track_sessions,
    "corrections": activity.track_corrections,
}


def _has_parameter(function: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(function).parameters


def _build_source(args: argparse.Namespace, name: str) -> Source:
    """Build a ``Source`` from an input's arguments, merging in the shared settings unless it sets its own format."""
    path, format, options, columns = (
        getattr(args, f"{name}{suffix}")
        for suffix in ("", "_format", "_option", "_column")
    )
    if format is None:
        format = args.format
        options = args.option + options
        columns = args.column + columns
    return Source(path or None, format, dict(options), dict(columns))


def _sources(args: argparse.Namespace, *names: str) -> list[Source]:
    return [_build_source(args, name) for name in names]


def _get_list_folders(args: argparse.Namespace) -> ListFolders:
    return ListFolders(args.finish, args.wrong, args.collect, args.list_format)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a data folder."""
    query = named_queries()[args.name]
    result = (
        query(spark, args.data, args.output)
        if _has_parameter(query, "output")
        else query(spark, args.data)
    )
    return publish(result, args.output, "result") if args.output else result


def _write_puts_if_requested(
    args: argparse.Namespace, family: ColumnFamily, cells: DataFrame
) -> DataFrame:
    return (
        publishing.write_puts(family.table, cells, args.output) if args.puts else cells
    )


def _run_weak_points(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Find each user's weak points from the finish, wrong and collect lists."""
    cells = weak_points.run(
        spark,
        _build_source(args, "questions"),
        _get_list_folders(args),
        args.output,
        args.threshold,
    )
    return _write_puts_if_requested(args, WEAK_POINTS, cells)


def _run_question_index(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the index of questions per subject, area and point."""
    cells = indexes.build_question_index(
        spark, _build_source(args, "questions"), args.output
    )
    return _write_puts_if_requested(args, QUESTION_INDEX, cells)


def _run_point_index(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the index of points per subject and area."""
    return _write_puts_if_requested(
        args,
        POINT_INDEX,
        indexes.build_point_index(spark, _build_source(args, "questions"), args.output),
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh the weak points and both indexes as new versions in the store."""
    *document_sources, store_source = _sources(args, *_DOCUMENT_INPUTS, "store")
    return refresh.run(
        spark,
        *document_sources,
        _get_list_folders(args),
        store_source,
        args.output,
        args.threshold,
        args.run_id,
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the weak points and both indexes as a log of puts, and apply it with the pending mutations."""
    document_sources = _sources(args, *_DOCUMENT_INPUTS)
    store_sources = _sources(args, *_STORE_INPUTS)
    return publishing.run(
        spark,
        *document_sources,
        _get_list_folders(args),
        *store_sources,
        args.output,
        args.threshold,
        args.run_id,
    )


def _migrate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the weak points that change when the current questions replace the legacy ones."""
    return migration.run(
        spark,
        *_sources(args, *_DOCUMENT_INPUTS),
        _get_list_folders(args),
        args.output,
        args.threshold,
    )


def _apply_mutations(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply puts and row deletes to an export of the store."""
    return store.apply_mutations(
        spark, *_sources(args, *_STORE_INPUTS), args.output, args.max_versions
    )


def _restore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Restore the store's values to an earlier point in time."""
    return store.restore(
        spark, _build_source(args, "store"), args.output, args.to, args.run_id
    )


def _erase(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the lists, the store and its pending mutations without the deleted accounts."""
    return erasure.run(
        spark,
        _get_list_folders(args),
        *_sources(args, *_STORE_INPUTS),
        args.output,
        args.run_id,
    )


def _read_store_cells(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return _build_source(args, "store").read_checked(spark, schemas.CELLS)


def _get_row(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the current cells of one row of the store, or an accuracy row as a typed record."""
    if not args.typed:
        return reads.get(_read_store_cells(spark, args), args.table, args.row)
    if args.table != ACCURACY.table:
        raise SystemExit(f"Only the table '{ACCURACY.table}' has typed records.")
    return accuracy.record(_read_store_cells(spark, args), args.row)


def _scan(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the current cells of one column family in a row key range."""
    family = ColumnFamily(args.table, args.family, args.qualifier)
    return reads.scan(
        _read_store_cells(spark, args), family, args.start, args.stop
    ).orderBy("row_key", "qualifier")


def _stream_lists(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a job incrementally on the list files added since its last run."""
    job = _LIST_STREAMS[args.job]
    job_kwargs = (
        {"threshold": args.threshold} if _has_parameter(job, "threshold") else {}
    )
    if _has_parameter(job, "questions"):
        if args.questions is None:
            raise SystemExit(f"The job '{args.job}' needs --questions.")
        job_kwargs["questions"] = _build_source(args, "questions").read_checked(
            spark, schemas.QUESTIONS
        )
    return job(spark, _get_list_folders(args), output=args.output, **job_kwargs)


def _stream_questions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add new question documents to both indexes."""
    return index_stream.update_indexes(spark, args.landing, args.output)


def _stream_mutations(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply new mutations to a replica of the store."""
    return store_stream.mirror(
        spark, _read_store_cells(spark, args), args.landing, args.output
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy a job's table to a new folder of plain files, or append it through an installed connector."""
    df = open_table(spark, args.table).read()
    df.write.save(
        args.to,
        args.format,
        "errorifexists" if args.to else "append",
        **dict(args.option),
    )
    return df


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


_KEY_VALUE_KWARGS = {
    "type": _parse_key_value,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}


def _add_format_arguments(
    parser: argparse.ArgumentParser, prefix: str, help_label: str
) -> None:
    default = None if prefix else "parquet"
    parser.add_argument(
        f"--{prefix}format",
        default=default,
        help=f"file format or connector of {help_label}",
    )
    parser.add_argument(
        f"--{prefix}option",
        help="an option of that format or connector",
        **_KEY_VALUE_KWARGS,
    )


def _add_source_arguments(
    parser: argparse.ArgumentParser, prefix: str, help_label: str
) -> None:
    _add_format_arguments(parser, prefix, help_label)
    parser.add_argument(
        f"--{prefix}column",
        help=f"a declared column and its name in {help_label}",
        **_KEY_VALUE_KWARGS,
    )


def _build_parent_parsers() -> dict[str, argparse.ArgumentParser]:
    parsers = {
        name: argparse.ArgumentParser(add_help=False)
        for name in ("lists", "threshold", "puts", "run")
    }
    parsers["lists"].add_argument(
        "--list-format", default="text", help="format of the list files (default: text)"
    )
    for category in CATEGORIES:
        parsers["lists"].add_argument(
            f"--{category}", required=True, metavar="PATH", help="a folder or a glob"
        )
    parsers["threshold"].add_argument(
        "--threshold", type=float, default=WEAK_THRESHOLD, help="higher rates are weak"
    )
    parsers["puts"].add_argument(
        "--puts",
        action="store_true",
        help="also write the cells as mutations, to OUTPUT/puts",
    )
    parsers["run"].add_argument(
        "--run-id",
        help="the same for a run and its restarts (default: a digest of the inputs)",
    )
    return parsers


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="drillbook", description="Exam-practice analytics on Apache Spark."
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="rows of the result to print; 0 for none",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")
    parent_parsers = _build_parent_parsers()

    def add_command(
        name: str,
        handler: Command,
        required: Sequence[str],
        *parent_names: str,
        optional: Sequence[str] = (),
    ):
        parents = [parent_parsers[parent_name] for parent_name in parent_names]
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        inputs = {*required, *optional} & {*_DOCUMENT_INPUTS, *_STORE_INPUTS}
        for option in (*required, *optional):
            flag = option.replace("_", "-")
            subparser.add_argument(f"--{flag}", required=option in required)
            if option in inputs:
                _add_source_arguments(subparser, f"{flag}-", "this input")
        if inputs:
            _add_source_arguments(
                subparser, "", "the inputs that have no format of their own"
            )
        return subparser

    query_parser = add_command("query", _run_query, ["data"])
    query_parser.add_argument(
        "name",
        choices=sorted(named_queries()),
        metavar="NAME",
        help="see the command 'list'",
    )
    query_parser.add_argument(
        "--output", help="where to keep the result and the query's own tables"
    )

    add_command(
        "weak-points",
        _run_weak_points,
        ["questions", "output"],
        "lists",
        "threshold",
        "puts",
    )
    add_command("question-index", _run_question_index, ["questions", "output"], "puts")
    add_command("point-index", _run_point_index, ["questions", "output"], "puts")
    add_command(
        "refresh",
        _refresh,
        [*_DOCUMENT_INPUTS, "store", "output"],
        "lists",
        "threshold",
        "run",
    )
    add_command(
        "publish",
        _publish,
        [*_DOCUMENT_INPUTS, *_STORE_INPUTS, "output"],
        "lists",
        "threshold",
        "run",
    )
    add_command(
        "migrate", _migrate, [*_DOCUMENT_INPUTS, "output"], "lists", "threshold"
    )

    mutations_parser = add_command(
        "apply-mutations", _apply_mutations, [*_STORE_INPUTS, "output"]
    )
    mutations_parser.add_argument(
        "--max-versions",
        type=int,
        default=MAX_VERSIONS,
        help="versions to keep per cell",
    )
    restore_parser = add_command("restore", _restore, ["store", "output"], "run")
    restore_parser.add_argument(
        "--to",
        required=True,
        type=datetime.fromisoformat,
        help="the moment, as 2024-03-25T00:00:00",
    )
    add_command("erase", _erase, [*_STORE_INPUTS, "output"], "lists", "run")
    get_parser = add_command("get", _get_row, ["store", "table", "row"])
    get_parser.add_argument(
        "--typed", action="store_true", help="show one typed record"
    )
    scan_parser = add_command("scan", _scan, ["store", "table", "family", "start"])
    scan_parser.add_argument("--stop", help="the first row key that is left out")
    scan_parser.add_argument("--qualifier", help="show only this column")

    follow_parser = add_command(
        "follow-lists",
        _stream_lists,
        ["output"],
        "lists",
        "threshold",
        optional=["questions"],
    )
    follow_parser.add_argument("job", choices=_LIST_STREAMS)
    add_command("follow-questions", _stream_questions, ["landing", "output"])
    add_command("follow-mutations", _stream_mutations, ["store", "landing", "output"])

    export_parser = add_command("export", _export, ["table"])
    export_parser.add_argument("--to", help="the new folder, for a file format")
    _add_format_arguments(export_parser, "", "the copy")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name:26} {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("drillbook").setLevel(logging.INFO)
    result = args.run(
        configure(SparkSession.getActiveSession() or build_session()), args
    )
    if args.show:
        result.show(args.show, truncate=60)
