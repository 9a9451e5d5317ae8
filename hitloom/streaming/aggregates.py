"""Streaming aggregation jobs. Each pre-aggregates a micro-batch before shuffling or joining it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.functions.folds import count_where, total
from hitloom.functions.http import IS_SERVER_ERROR, TOTAL_BYTES
from hitloom.functions.sql import aliased_columns, text, string_array_literal
from hitloom.geo.enrich import add_country_to_aggregates
from hitloom.models.classifier import Classifier
from hitloom.operators.joins import filter_by_keys
from hitloom.operators.parsing import (
    parse_lines,
    parse_timestamps,
    filter_valid_timestamps,
)
from hitloom.scratch import cached
from hitloom.sources.keyed_tables import day_partition_expr
from hitloom.sources.schemas import DOUBLE, LONG, TEXT, TIME, columns
from hitloom.streaming.job import StreamJob

WINDOWS_SCHEMA = columns(
    window_start=TIME,
    country_code=TEXT,
    num_requests=LONG,
    total_bytes=LONG,
    server_errors=LONG,
)
PROFILE_SCHEMA = columns(
    method=TEXT,
    num_requests=LONG,
    first_seq=LONG,
    unreadable_times=LONG,
    null_sizes=LONG,
    min_size=LONG,
    max_size=LONG,
    mean_size=DOUBLE,
    size_std=DOUBLE,
)
CLIENT_PREDICTIONS_SCHEMA = columns(
    client=TEXT, num_requests=LONG, prediction=TEXT, votes=LONG
)

_WINDOW_KEY = ["window_start", "country_code"]
_WINDOW_AGGREGATIONS = {
    "num_requests": total("1"),
    "total_bytes": TOTAL_BYTES,
    "server_errors": count_where(IS_SERVER_ERROR),
}


class TrafficWindowStream(StreamJob):
    """Aggregates requests, bytes and server errors per country over sliding event-time windows.

    Windows never close, so late data is always counted. Each micro-batch is aggregated per client before
    the country join, then merged into the stored windows of the affected day partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        countries: DataFrame,
        length: str = "10 minutes",
        step: str = "5 minutes",
    ):
        super().__init__(spark, folder)
        layout = {"part": day_partition_expr("window_start"), "cluster_by": _WINDOW_KEY}
        self.windows = self.keyed_table(
            "windows", WINDOWS_SCHEMA, _WINDOW_KEY, **layout
        )
        self.countries = countries
        self.window = F.window("datetime", length, step)

    def transform(self, lines: DataFrame) -> DataFrame:
        return filter_valid_timestamps(parse_lines(lines)).select(
            "client", "datetime", "status", "size_in_bytes"
        )

    def write(self, batch: DataFrame, label: str) -> None:
        partial_aggs = aliased_columns(
            **{name: agg.of_rows() for name, agg in _WINDOW_AGGREGATIONS.items()}
        )
        merge_aggs = aliased_columns(
            **{
                name: agg.of_partials(name)
                for name, agg in _WINDOW_AGGREGATIONS.items()
            }
        )
        client_totals = (
            batch.groupBy("client", self.window)
            .agg(*partial_aggs)
            .withColumn("window_start", F.col("window.start"))
        )
        countries = filter_by_keys(
            self.countries, batch.selectExpr("client AS ip").distinct()
        )
        with cached(
            add_country_to_aggregates(client_totals, countries)
            .groupBy(*_WINDOW_KEY)
            .agg(*merge_aggs)
        ) as batch_totals:
            stored_totals = self.windows.find(batch_totals.select(*_WINDOW_KEY))
            self.windows.upsert(
                batch_totals.unionByName(stored_totals)
                .groupBy(*_WINDOW_KEY)
                .agg(*merge_aggs),
                label,
            )

    def result(self) -> DataFrame:
        return self.windows.read()


class ProfileStream(StreamJob):
    """Computes null counts and size statistics per HTTP method, replacing the output after each micro-batch."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.profile = self.table("profile", PROFILE_SCHEMA)

    def transform(self, lines: DataFrame) -> DataFrame:
        statistics = aliased_columns(
            num_requests="count(*)",
            first_seq="min(seq)",
            unreadable_times="count_if(datetime IS NULL)",
            null_sizes="count_if(size_in_bytes IS NULL)",
            min_size="min(size_in_bytes)",
            max_size="max(size_in_bytes)",
            mean_size="avg(size_in_bytes)",
            size_std="stddev_samp(size_in_bytes)",
        )
        return parse_timestamps(parse_lines(lines)).groupBy("method").agg(*statistics)

    def write(self, batch: DataFrame, label: str) -> None:
        self.profile.replace(batch, label)

    def result(self) -> DataFrame:
        return self.profile.read()


class ScoringStream(StreamJob):
    """Scores each request with a fitted classifier and assigns each client the label with the most `votes`."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, classifier: Classifier):
        super().__init__(spark, folder)
        self.judgements = self.keyed_table(
            "judgements", CLIENT_PREDICTIONS_SCHEMA, ["client"]
        )
        self.classifier = classifier

    def transform(self, lines: DataFrame) -> DataFrame:
        # Labels are in ascending order, so ties resolve to the smallest label.
        labels = self.classifier.labels or [None]
        vote_counts_expr = f"array({', '.join(f'count_if(prediction <=> {text(label)})' for label in labels)})"
        top_label_expr = f"element_at({string_array_literal(labels)}, CAST(array_position(tally, votes) AS INT))"
        return (
            self.classifier.predict(parse_lines(lines))
            .groupBy("client")
            .agg(*aliased_columns(num_requests="count(*)", tally=vote_counts_expr))
            .selectExpr(
                "client",
                "num_requests",
                "array_max(tally) AS votes",
                f"{top_label_expr} AS prediction",
            )
        )

    def write(self, batch: DataFrame, label: str) -> None:
        self.judgements.upsert(batch, label)

    def result(self) -> DataFrame:
        return self.judgements.read()
