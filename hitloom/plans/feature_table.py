"""The main pipeline: enrich requests with countries, gaps and sessions, then clean, scale and encode them.

Step order matters. Gaps and sessions are computed before incomplete rows are dropped, so a
dropped row still affects adjacent rows' values, and the log's first request, which has no gap, is
always dropped. Scaling bounds and categories are then fitted on the remaining rows.

Enrichment needs only a few small columns. It runs once on a narrow table, which is materialized and reused
for fitting, profiling, ranking and reporting. The text columns are joined back only for the wide table.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.geo.cache import CountryCache
from hitloom.geo.enrich import add_country_code
from hitloom.geo.resolvers import Resolver
from hitloom.operators.cleaning import drop_incomplete_rows
from hitloom.operators.features import FittedFeatures
from hitloom.operators.gaps import (
    REQUEST_GAP,
    SESSION_GAP,
    add_request_gap,
    add_session_gap,
    add_sessions,
)
from hitloom.operators.ordering import RowSample
from hitloom.operators.parsing import parse_timestamps
from hitloom.operators.profiling import profile_encoded
from hitloom.operators.sessions import SESSION_TIMEOUT_MINUTES
from hitloom.plans.ingest import LogSource, ingest_logs
from hitloom.reports.sessions import requests_per_session, top_sessions
from hitloom.sources.log_register import FileOrder
from hitloom.sources.stores import read_requests
from hitloom.sources.tables import Table

logger = logging.getLogger(__name__)

SCALED_COLUMNS = (REQUEST_GAP, SESSION_GAP, "size_in_bytes")
ENCODED_COLUMNS = ("method",)
IDENTIFIER_COLUMNS = ("userid", "client")
# Pass-through columns. They account for most of a row's size, and the pipeline only checks them for nulls.
TEXT_COLUMNS = ("request", "status", "referer", "user_agent")

_CLEANED_COLUMNS = (
    "seq",
    "datetime",
    "method",
    *TEXT_COLUMNS,
    "country_code",
    "session_global_id",
    *SCALED_COLUMNS,
)
# Beyond this many indicator columns, reading them all back costs more than rejoining the text columns.
_READ_BACK_WIDTH = 100


@dataclass(frozen=True)
class JobSettings:
    """Configuration for the feature pipeline.

    Attributes:
        resolver: Looks up the country of uncached IP addresses. If None, their country is `Unknown`.
        cache_path: Path of the country cache shared between runs. If None, lookups are not persisted.
        session_minutes: Session inactivity timeout in minutes.
        resume: Append to the output of a previous or interrupted run instead of raising an error.
        file_order: Sort key for log files; see `ingest_logs`.
    """

    resolver: Resolver | None = None
    cache_path: str | None = None
    session_minutes: float = SESSION_TIMEOUT_MINUTES
    resume: bool = False
    file_order: FileOrder | None = None


@dataclass(frozen=True)
class FeatureTable:
    """The pipeline output, with the scaling bounds and categories needed to transform later logs consistently.

    Attributes:
        enriched: The narrow table of all `requests`, before cleaning.
        written: The wide table read back from storage, if it was written.
    """

    requests: DataFrame
    enriched: DataFrame
    fitted: FittedFeatures
    written: DataFrame | None = None

    @property
    def cleaned(self) -> DataFrame:
        return drop_incomplete_rows(self.enriched)

    @property
    def rows(self) -> DataFrame:
        """The wide table: one indicator column per category, then the scaled columns, then the rest."""
        return (
            self.fitted.apply(self._with_texts())
            if self.written is None
            else self.written
        )

    def packed(self) -> DataFrame:
        """Return the table with its indicator columns packed into one array; see `FittedFeatures.pack`."""
        if (
            self.written is not None
            and self.fitted.categories.width <= _READ_BACK_WIDTH
        ):
            return self.fitted.pack_encoded(self.written)
        return self.fitted.pack(self.fitted.scale(self._with_texts()))

    def profile(self) -> DataFrame:
        """Profile the wide table, excluding `seq`. Text columns are non-null after cleaning, so they are not read."""
        placeholder_df = self.cleaned.withColumns(
            {name: F.lit("") for name in TEXT_COLUMNS}
        ).select(*_CLEANED_COLUMNS[1:])
        return profile_encoded(
            self.fitted.scale(placeholder_df),
            self.fitted.categories,
            self.fitted.row_count,
        )

    def _with_texts(self) -> DataFrame:
        # Force a sort-merge join: the text columns compress so well that Spark could underestimate and broadcast them.
        return self.cleaned.join(
            self.requests.select("seq", *TEXT_COLUMNS).hint("merge"), "seq"
        ).selectExpr(*_CLEANED_COLUMNS)


def log_to_explore_table(
    spark: SparkSession, log: LogSource, output_dir: str, settings: JobSettings
) -> DataFrame:
    """Ingest a log into `output_dir` and return the result of `build_explore_table`."""
    return build_explore_table(
        ingest_to_output_dir(spark, log, output_dir, settings), settings
    )


def log_to_feature_table(
    spark: SparkSession, log: LogSource, output_dir: str, settings: JobSettings
) -> FeatureTable:
    """Ingest a log into `output_dir` and return the result of `build_feature_table`."""
    return build_feature_table(
        ingest_to_output_dir(spark, log, output_dir, settings), settings
    )


def log_to_top_sessions(
    spark: SparkSession, log: LogSource, output_dir: str, settings: JobSettings
) -> DataFrame:
    """Ingest a log into `output_dir` and rank its sessions by request count, excluding incomplete rows."""
    enriched_df = enrich_requests(
        ingest_to_output_dir(spark, log, output_dir, settings), settings
    )
    return rank_sessions(drop_incomplete_rows(enriched_df), output_dir)


def rank_sessions(cleaned_df: DataFrame, output_dir: str) -> DataFrame:
    """Write per-session request counts to `output_dir`/session_counts and return the top sessions."""
    counts_table = Table(cleaned_df.sparkSession, f"{output_dir}/session_counts")
    counts_table.replace(requests_per_session(cleaned_df))
    return top_sessions(counts_table.read())


def store_to_feature_table(
    spark: SparkSession, store_path: str, table_path: str, settings: JobSettings
) -> FeatureTable:
    """Build the feature table from the request store and write it to `table_path`.

    Rerunning the job, even after an interruption, produces one complete table and reuses cached lookups.
    """
    return write_feature_table(
        build_feature_table(read_requests(spark, store_path), settings), table_path
    )


def write_feature_table(features: FeatureTable, path: str) -> FeatureTable:
    """Write the wide table and save its scaling bounds and categories alongside it in `_fitted-<commit number>`."""
    df = features.rows
    table = Table(df.sparkSession, path)
    commit = table.replace(df)
    features.fitted.save(df.sparkSession, f"{path}/_fitted-{commit.number}")
    written_df = df.sparkSession.read.schema(df.schema).parquet(commit.files)
    return FeatureTable(
        features.requests, features.enriched, features.fitted, written_df
    )


def build_explore_table(requests: DataFrame, settings: JobSettings) -> DataFrame:
    """Return enriched, cleaned requests with both gaps and the size scaled to [0, 1]. `method` is not encoded."""
    return build_feature_table(requests, settings, encode=()).rows


def build_feature_table(
    requests: DataFrame,
    settings: JobSettings,
    encode: tuple[str, ...] = ENCODED_COLUMNS,
) -> FeatureTable:
    """Build the same table as `build_explore_table`, with `method` one-hot encoded into leading indicator columns."""
    enriched_df = enrich_requests(requests, settings)
    fitted = FittedFeatures.fit(
        drop_incomplete_rows(enriched_df), scale=SCALED_COLUMNS, encode=encode
    )
    logger.info(
        "after cleaning: %d rows, %d columns, no missing values",
        fitted.row_count,
        len(_CLEANED_COLUMNS) - 1,
    )
    return FeatureTable(requests, enriched_df, fitted)


def enrich_requests(requests: DataFrame, settings: JobSettings) -> DataFrame:
    """Eagerly compute each request's country, gaps and session. `texts` is null if any omitted column is null."""
    cache = (
        CountryCache(requests.sparkSession, settings.cache_path)
        if settings.cache_path
        else None
    )
    text_flag_expr = f"IF({' OR '.join(f'{name} IS NULL' for name in ('userid', *TEXT_COLUMNS))}, NULL, true) AS texts"
    narrow_df = requests.selectExpr(
        "seq", "client", "datetime", "method", "size_in_bytes", text_flag_expr
    )
    sample = RowSample.of(
        parse_timestamps(requests.select("seq", "client", "datetime"))
    ).stored()
    return (
        add_country_code(narrow_df, settings.resolver, cache)
        .transform(add_request_gap, sample=sample)
        .transform(add_sessions, settings.session_minutes, sample=sample, stored=True)
        .drop("client_session_no")
    )


def add_gaps(requests: DataFrame) -> DataFrame:
    """Add request and session gaps using the default session timeout, so the table has all `SCALED_COLUMNS`."""
    return add_session_gap(add_request_gap(requests))


def replace_text_with_flags(requests: DataFrame) -> DataFrame:
    """Replace each text column with a null-preserving flag, which makes sorts cheaper without affecting cleaning."""
    return requests.withColumns(
        {name: F.expr(f"IF({name} IS NULL, NULL, true)") for name in TEXT_COLUMNS}
    )


def ingest_to_output_dir(
    spark: SparkSession, log: LogSource, output_dir: str, settings: JobSettings
) -> DataFrame:
    paths = f"{output_dir}/requests", f"{output_dir}/rejects"
    return ingest_logs(
        spark,
        log,
        *paths,
        append=settings.resume,
        order=settings.file_order,
        closed=True,
    )
