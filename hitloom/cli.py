"""Turn web-server access logs into request, session and feature tables."""

import argparse
import logging
import os
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hitloom.geo.cache import CountryCache
from hitloom.geo.cache_files import merge_cache_files, read_cache_files
from hitloom.geo.networks import CidrResolver
from hitloom.geo.resolvers import (
    PAUSE_SECONDS,
    TOKEN_ENV_VAR,
    LiveResolver,
    make_http_lookup,
)
from hitloom.operators.profiling import table_shape
from hitloom.operators.sessions import SESSION_TIMEOUT_MINUTES
from hitloom.plans import feature_table
from hitloom.plans.ingest import ingest_logs
from hitloom.plans.whole_job import run_pipeline
from hitloom.queries.catalog import discover_queries
from hitloom.reports.sessions import (
    TOP_SESSIONS_LIMIT,
    requests_per_session,
    top_sessions,
)
from hitloom.session import build_session
from hitloom.sources.log_register import rotation_order
from hitloom.sources.stores import (
    read_requests,
    read_unnumbered_chunks,
    open_request_store,
)


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("hitloom").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except (FileExistsError, FileNotFoundError) as exc:
        raise SystemExit(str(exc)) from exc


def _run_pipeline(arguments: argparse.Namespace) -> None:
    settings = replace(
        _build_settings(arguments), resume=arguments.append, file_order=arguments.order
    )
    outputs = run_pipeline(_spark(), arguments.logs, arguments.output, settings)
    outputs.preview.show(truncate=30)
    _print_summary(outputs.features, outputs.ranking)
    outputs.report.show(truncate=False, vertical=True)


def _ingest(arguments: argparse.Namespace) -> None:
    paths = arguments.store, arguments.rejects
    requests = ingest_logs(
        _spark(),
        arguments.logs,
        *paths,
        arguments.append,
        arguments.order,
        arguments.closed,
    )
    table_shape(requests.drop("seq")).show()


def _import_chunks(arguments: argparse.Namespace) -> None:
    store = open_request_store(_spark(), arguments.store)
    if store.latest():
        raise SystemExit(
            f"{arguments.store} is not empty; chunks can only be imported into a new store"
        )
    store.append(read_unnumbered_chunks(_spark(), arguments.chunks))
    table_shape(store.read().drop("seq")).show()


def _import_cache(arguments: argparse.Namespace) -> None:
    report = merge_cache_files(
        CountryCache(_spark(), arguments.cache),
        read_cache_files(_spark(), arguments.files),
    )
    report.selectExpr(
        "count(file_id) AS added", "count_if(distinct_values > 1) AS disputed"
    ).show()


def _features(arguments: argparse.Namespace) -> None:
    requests = read_requests(_spark(), arguments.store)
    features = feature_table.build_feature_table(
        requests, _build_settings(arguments), arguments.encode
    )
    feature_table.write_feature_table(features, arguments.output)
    _print_summary(features, top_sessions(requests_per_session(features.cleaned)))


def _run_query(arguments: argparse.Namespace) -> None:
    result = discover_queries()[arguments.name](_spark(), arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=60)


def _list_queries(arguments: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:27}{query.__doc__.splitlines()[0]}")


def _print_summary(features: feature_table.FeatureTable, ranking: DataFrame) -> None:
    features.profile().orderBy("column_no").show(
        len(features.rows.columns), truncate=False
    )
    ranking.show(TOP_SESSIONS_LIMIT, truncate=False)


def _spark() -> SparkSession:
    if SparkSession.getActiveSession() is None:
        build_session().sparkContext.setLogLevel("ERROR")
    return SparkSession.active()


def _build_settings(arguments: argparse.Namespace) -> feature_table.JobSettings:
    resolver = None
    if arguments.service_url:
        if TOKEN_ENV_VAR not in os.environ:
            raise SystemExit(
                f"--service-url needs the service's token in {TOKEN_ENV_VAR}"
            )
        resolver = LiveResolver(
            make_http_lookup(arguments.service_url, os.environ[TOKEN_ENV_VAR]),
            arguments.pause,
        )
    elif arguments.networks:
        resolver = CidrResolver(_spark().read.parquet(arguments.networks))
    return feature_table.JobSettings(
        resolver, arguments.cache, arguments.session_minutes
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hitloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    run_parser = subparsers.add_parser(
        "run", help="the whole job: from text logs to the feature table and its reports"
    )
    _add_log_arguments(run_parser)
    run_parser.add_argument(
        "--output", required=True, help="folder for all that the job writes"
    )
    _add_job_arguments(run_parser)
    run_parser.set_defaults(run=_run_pipeline)

    ingest_parser = subparsers.add_parser(
        "ingest", help="parse text logs into a request store"
    )
    _add_log_arguments(ingest_parser)
    ingest_parser.add_argument("--store", required=True, help="folder for the requests")
    ingest_parser.add_argument(
        "--rejects", required=True, help="folder for malformed lines"
    )
    ingest_parser.add_argument(
        "--closed",
        action="store_true",
        help="with --append, take an unterminated last line too",
    )
    ingest_parser.set_defaults(run=_ingest)

    chunks_parser = subparsers.add_parser(
        "import-chunks", help="start a request store from Parquet chunks that lack seq"
    )
    chunks_parser.add_argument("chunks", help="folder of chunks, numbered in log order")
    chunks_parser.add_argument(
        "--store", required=True, help="new folder for the requests"
    )
    chunks_parser.set_defaults(run=_import_chunks)

    cache_parser = subparsers.add_parser(
        "import-cache", help="add JSON cache files to the country cache"
    )
    cache_parser.add_argument("files", nargs="+", help="JSON files or glob patterns")
    cache_parser.add_argument(
        "--cache", required=True, help="folder of the country cache"
    )
    cache_parser.set_defaults(run=_import_cache)

    for name, encoded_columns, help_text in (
        (
            "features",
            feature_table.ENCODED_COLUMNS,
            "build the feature table of a store, profile it and rank its sessions",
        ),
        ("explore", (), "the same, with the method left as text"),
    ):
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument(
            "--store", required=True, help="folder of stored requests"
        )
        subparser.add_argument("--output", required=True, help="folder for the table")
        _add_job_arguments(subparser)
        subparser.set_defaults(run=_features, encode=encoded_columns)

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query over a site's tables"
    )
    query_parser.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="see the `queries` command",
    )
    query_parser.add_argument("data_dir", help="folder that holds the tables")
    query_parser.add_argument(
        "--output",
        help="write the result to this new folder instead of showing its first rows",
    )
    query_parser.set_defaults(run=_run_query)

    subparsers.add_parser("queries", help="list the ready-made queries").set_defaults(
        run=_list_queries
    )
    return parser


def _add_log_arguments(parser: argparse.ArgumentParser) -> None:
    rotated_help = (
        "read access.log.2 before access.log.1 and access.log, instead of going by path"
    )
    parser.add_argument(
        "logs",
        nargs="+",
        help="log files, folders or quoted glob patterns, oldest first",
    )
    parser.add_argument(
        "--rotated",
        dest="order",
        action="store_const",
        const=rotation_order,
        help=rotated_help,
    )
    parser.add_argument(
        "--append",
        action="store_true",
        help="add to an existing store, or resume a stopped run",
    )


def _add_job_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--cache", help="folder of the country cache, which keeps lookups between runs"
    )
    parser.add_argument(
        "--session-minutes",
        type=float,
        default=SESSION_TIMEOUT_MINUTES,
        help="idle limit of a session",
    )
    parser.add_argument(
        "--pause",
        type=float,
        default=PAUSE_SECONDS,
        help="seconds between calls to the service",
    )
    resolver_group = parser.add_mutually_exclusive_group()
    resolver_group.add_argument(
        "--service-url",
        help=f"geolocation service, with {{ip}} in it; token in {TOKEN_ENV_VAR}",
    )
    resolver_group.add_argument(
        "--networks",
        help="Parquet table of networks and their countries, to resolve offline",
    )
