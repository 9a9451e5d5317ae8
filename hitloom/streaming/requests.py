"""Streaming jobs that write one row per request."""

from pyspark.sql import DataFrame, SparkSession

from hitloom.functions.sql import aliased_columns
from hitloom.geo.cache import CountryCache
from hitloom.geo.resolvers import Resolver
from hitloom.operators.gaps import add_client_gap, add_request_gap
from hitloom.operators.joins import lookup_join
from hitloom.operators.parsing import parse_lines, parse_timestamps, get_rejected_lines
from hitloom.operators.ranking import top_n
from hitloom.scratch import cached
from hitloom.sources.keyed_tables import DEFAULT_NUM_BUCKETS, hash_partition_expr
from hitloom.sources.schemas import BOOLEAN, DOUBLE, LONG, TEXT, TIME, columns
from hitloom.sources.stores import open_quarantine_table, open_request_store
from hitloom.streaming.job import StreamJob

GEOLOCATED_REQUESTS_SCHEMA = columns(
    seq=LONG, client=TEXT, country_code=TEXT, looked_up=BOOLEAN
)
GAPS_SCHEMA = columns(
    seq=LONG,
    client=TEXT,
    datetime=TIME,
    datetime_delta_ms=DOUBLE,
    client_delta_ms=DOUBLE,
)
LAST_REQUESTS_SCHEMA = columns(client=TEXT, seq=LONG, datetime=TIME)


class IngestStream(StreamJob):
    """Appends valid log lines to the request store and malformed lines to the quarantine table."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.requests = open_request_store(spark, f"{output_dir}/requests")
        self.rejects = open_quarantine_table(spark, f"{output_dir}/rejects")

    def transform(self, lines_df: DataFrame) -> DataFrame:
        return lines_df

    def write(self, batch_df: DataFrame, label: str) -> None:
        self.requests.append(parse_lines(batch_df), label)
        self.rejects.append(get_rejected_lines(batch_df), label)

    def result(self) -> DataFrame:
        """Return the union of parsed requests and rejected lines, one row per input line."""
        return self.requests.read().unionByName(
            self.rejects.read().drop("log_file"), allowMissingColumns=True
        )


class CountryStream(StreamJob):
    """Enriches requests with country codes and caches new lookups. `looked_up` flags the request that triggered one."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        cache: CountryCache,
        resolver: Resolver,
    ):
        super().__init__(spark, output_dir)
        self.located = self.table("located", GEOLOCATED_REQUESTS_SCHEMA)
        self.cache = cache
        self.resolver = resolver

    def transform(self, lines_df: DataFrame) -> DataFrame:
        return parse_lines(lines_df).select("seq", "client")

    def write(self, batch_df: DataFrame, label: str) -> None:
        ips_df = batch_df.groupBy(*aliased_columns(ip="client")).agg(
            *aliased_columns(first_seq="min(seq)")
        )
        with cached(self.cache.entries_of(ips_df)) as cache_hits_df:
            resolved_df = self.cache.resolve(
                ips_df.join(cache_hits_df, "ip", "left_anti"), self.resolver
            )
            lookup_df = cache_hits_df.unionByName(resolved_df).selectExpr(
                "ip AS client", "country_code", "first_seq"
            )
            enriched_df = lookup_join(batch_df, lookup_df, ["client"])
            self.located.append(
                enriched_df.selectExpr("*", "seq <=> first_seq AS looked_up"), label
            )

    def result(self) -> DataFrame:
        return self.located.read()


class GapStream(StreamJob):
    """Writes the time since the previous request, both globally and per client.

    Batches must arrive in `seq` order. The state holds the latest request overall and the latest per client.
    Per-client state is hashed into `num_buckets` buckets, so a batch reads only the buckets for its clients.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        num_buckets: int = DEFAULT_NUM_BUCKETS,
    ):
        super().__init__(spark, output_dir)
        self.gaps = self.table("gaps", GAPS_SCHEMA)
        self.last_of_all = self.table("last_of_all", LAST_REQUESTS_SCHEMA)
        partition_expr = hash_partition_expr("client", num_buckets)
        self.last_requests = self.keyed_table(
            "last_requests", LAST_REQUESTS_SCHEMA, ["client"], part=partition_expr
        )

    def transform(self, lines_df: DataFrame) -> DataFrame:
        return parse_timestamps(parse_lines(lines_df)).select(
            *LAST_REQUESTS_SCHEMA.names
        )

    def write(self, batch_df: DataFrame, label: str) -> None:
        latest_df = batch_df.groupBy("client").agg(
            *aliased_columns(seq="max(seq)", datetime="max_by(datetime, seq)")
        )
        # Include the latest requests from earlier batches so gaps are computed across batch boundaries.
        state_df = self.last_requests.find(latest_df.select("client")).unionByName(
            self.last_of_all.read()
        )
        combined_df = batch_df.selectExpr("*", "true AS is_new").unionByName(
            state_df.selectExpr("*", "false AS is_new")
        )
        with cached(combined_df):
            self.gaps.append(
                add_client_gap(add_request_gap(combined_df)).where("is_new"), label
            )
        self.last_of_all.replace(top_n(batch_df, ["-seq"], 1), label)
        self.last_requests.upsert(latest_df, label)

    def result(self) -> DataFrame:
        return self.gaps.read()
