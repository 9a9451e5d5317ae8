"""Tests for the command-line interface, using synthetic logs and cache files."""

import pyarrow.parquet as pq
import pytest

from hitloom.cli import main
from hitloom.geo.cache import CountryCache
from hitloom.sources.schemas import NETWORKS_SCHEMA, REQUESTS_SCHEMA
from hitloom.sources.stores import read_requests
from hitloom.sources.tables import Table
from tests.building import build_arrow_table, line, request
from tests.comparing import rows_of


@pytest.mark.parametrize(
    ("command", "method_column"), [("features", "method_GET"), ("explore", "method")]
)
def test_ingests_log_and_builds_table(
    spark, frame, tmp_path, capsys, command, method_column
):
    store_path, networks_path, output_path = (
        str(tmp_path / name) for name in ("store", "networks", "table")
    )
    clients = ["192.0.2.1", "192.0.2.1", "192.0.2.1", "203.0.113.9"]
    (tmp_path / "access.log").write_text(
        "".join(line(request(0, client))[2] + "\n" for client in clients)
    )
    frame(NETWORKS_SCHEMA, [("192.0.2.0/24", "ES")]).write.parquet(networks_path)

    main(
        [
            "ingest",
            f"{tmp_path}/*.log",
            "--store",
            store_path,
            "--rejects",
            str(tmp_path / "rejects"),
        ]
    )
    main(
        [
            command,
            "--store",
            store_path,
            "--output",
            output_path,
            "--networks",
            networks_path,
        ]
    )
    assert rows_of(
        Table(spark, output_path).read().groupBy("country_code").count()
    ) == [("ES", 2), ("Unknown", 1)]
    stdout = capsys.readouterr().out
    assert f"|{method_column} " in stdout and "192.0.2.1_0" in stdout


def test_run_command_executes_full_pipeline(spark, tmp_path, capsys):
    for name, clients in (("access.log.1", "ab"), ("access.log", "aa")):
        (tmp_path / name).write_text(
            "".join(line(request(0, client))[2] + "\n" for client in clients) + "junk"
        )
    main(
        [
            "run",
            f"{tmp_path}/access.log*",
            "--rotated",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    features_df = Table(spark, str(tmp_path / "out" / "features")).read()
    assert [
        session_id for _, session_id in rows_of(features_df, "seq", "session_global_id")
    ] == ["b_0", "a_0", "a_0"]
    stdout = capsys.readouterr().out.replace(" ", "")
    assert all(
        text in stdout
        for text in (
            "|method_GET|",
            "|1|a_0|2|",
            "line_count|6",
            "rejected|2",
            "dropped_gap|1",
        )
    )


def test_imports_chunks_in_numeric_order(spark, tmp_path):
    chunks_dir = tmp_path / "chunks"
    store_path = str(tmp_path / "store")
    chunks_dir.mkdir()
    for name, clients in (("v2_250", "dc"), ("v2_1000", "ba")):
        arrow_table = build_arrow_table(
            REQUESTS_SCHEMA, [request(0, client) for client in clients]
        )
        pq.write_table(arrow_table.drop_columns("seq"), chunks_dir / f"{name}.parquet")

    main(["import-chunks", str(chunks_dir), "--store", store_path])
    assert (
        "".join(
            client
            for _, client in rows_of(read_requests(spark, store_path), "seq", "client")
        )
        == "dcba"
    )
    with pytest.raises(SystemExit, match="not empty"):
        main(["import-chunks", str(chunks_dir), "--store", store_path])


def test_imports_cache_files(spark, tmp_path):
    (tmp_path / "cache.json").write_text('{"192.0.2.1": "ES"}')
    main(
        [
            "import-cache",
            str(tmp_path / "cache.json"),
            "--cache",
            str(tmp_path / "countries"),
        ]
    )
    assert rows_of(CountryCache(spark, str(tmp_path / "countries")).countries()) == [
        ("192.0.2.1", "ES")
    ]


def test_lists_and_runs_queries(spark, small_site, tmp_path, capsys):
    main(["queries"])
    assert "stream_sessions" in capsys.readouterr().out
    main(["query", "table_shape", small_site, "--output", str(tmp_path / "shape")])
    assert rows_of(spark.read.parquet(str(tmp_path / "shape")), "column_count") == [
        (9,)
    ]
