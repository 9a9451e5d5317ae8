"""A persisted feature table that is updated incrementally from new logs and corrected for late-arriving data.

Scaling bounds and HTTP method categories are fitted once, so the table stays compatible with trained models.
Sessions are keyed by `client` and `session_start`, because sequential IDs would shift. An update recomputes only
what can change: request gaps in the `seq` range of the new lines, and each affected client's sessions from
its earliest new timestamp onward.

Countries, gaps and sessions are computed on a narrow projection. The other columns are shuffled once, when
they are joined back, and that shuffle also partitions the rows by day for both tables. One sample of the incoming
requests provides the range partition boundaries for all three sort orders: log, session and day.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hitloom.functions.folds import max_of
from hitloom.functions.log_time import SECONDS_PER_DAY, build_time_predicate
from hitloom.functions.sql import aliased_columns, quoted
from hitloom.geo.cache import CountryCache
from hitloom.geo.enrich import add_country_code
from hitloom.operators.cleaning import drop_incomplete_rows
from hitloom.operators.features import FittedFeatures
from hitloom.operators.gaps import (
    REQUEST_GAP,
    SESSION_GAP,
    add_request_gap,
    mark_session_boundaries,
)
from hitloom.operators.joins import (
    fits_broadcast,
    range_partitioned_join,
    lookup_join,
    filter_by_keys,
)
from hitloom.operators.ordering import RowSample
from hitloom.operators.parsing import parse_lines, parse_timestamps
from hitloom.plans.feature_table import (
    ENCODED_COLUMNS,
    SCALED_COLUMNS,
    TEXT_COLUMNS,
    JobSettings,
)
from hitloom.scratch import checkpoint, materialize, unique_name
from hitloom.sources.keyed_tables import (
    TOMBSTONE_COLUMN,
    KeyedTable,
    day_partition_expr,
)
from hitloom.sources.schemas import (
    BOOLEAN,
    DOUBLE,
    LONG,
    TEXT,
    TIME,
    columns,
    create_empty_df,
)

# All requests and their derived columns, before cleaning and scaling.
ENRICHED_SCHEMA = columns(
    seq=LONG,
    datetime=TIME,
    **dict.fromkeys([*TEXT_COLUMNS, "country_code", "client"], TEXT),
    session_start=TIME,
    is_new=BOOLEAN,
    userid=TEXT,
    method=TEXT,
    size_in_bytes=LONG,
    **dict.fromkeys([REQUEST_GAP, SESSION_GAP], DOUBLE),
)
# These columns are immutable, and nothing is derived from them before scaling and encoding.
_DETAIL_COLUMNS = (*TEXT_COLUMNS, "is_new", "userid", "method", "size_in_bytes")
_NARROW_SCHEMA = StructType(
    [column for column in ENRICHED_SCHEMA if column.name not in _DETAIL_COLUMNS]
)
_DAY_PARTITION = day_partition_expr("datetime")


class FeatureStore:
    """Manages the feature store tables under `folder`. To resume an interrupted run, retry with the same input."""

    def __init__(self, spark: SparkSession, folder: str, settings: JobSettings):
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self.steps = self._table("steps", ENRICHED_SCHEMA, reach="seq")

    def start_from(self, requests: DataFrame) -> None:
        """Initialize the table from `requests` and fit the scaling bounds and categories. No-op if it exists."""
        if self.steps.next_number():
            return
        sample = RowSample.of(
            parse_timestamps(requests.select("seq", "client", "datetime"))
        ).stored()
        narrow_df = self._with_sessions(
            add_request_gap(self._located(requests), sample=sample), sample
        )
        fit_name = unique_name("fitted")

        def fit_and_save(enriched_df: DataFrame) -> FittedFeatures:
            fitted = FittedFeatures.fit(
                drop_incomplete_rows(enriched_df), SCALED_COLUMNS, ENCODED_COLUMNS
            )
            fitted.save(self.spark, f"{self.folder}/{fit_name}")
            return fitted

        self._store(
            narrow_df,
            _select_details(requests.withColumn("is_new", F.lit(False))),
            sample,
            fit_and_save,
            fit_name,
        )

    def add_log(self, lines: DataFrame) -> None:
        """Add the well-formed lines whose `seq` is not yet in the table, flagged as `is_new`."""
        [[min_seq, max_seq]] = lines.selectExpr("min(seq)", "max(seq)").collect()
        if min_seq is None:
            return
        existing_keys = (
            self.steps.versions(self._days_around(min_seq))
            .where(f"seq BETWEEN {min_seq} AND {max_seq}")
            .select("seq")
        )
        new_lines = lines.join(
            (
                F.broadcast(existing_keys)
                if fits_broadcast(existing_keys)
                else existing_keys
            ),
            "seq",
            "left_anti",
        )
        new_requests = materialize(
            parse_timestamps(parse_lines(new_lines)).selectExpr("*", "true AS is_new"),
            "requests",
        )
        if new_requests.isEmpty():
            return
        sample = RowSample.of(new_requests.select("seq", "client", "datetime")).stored()
        updates_df = materialize(
            self._with_request_gaps(new_requests, min_seq, max_seq, sample), "arrivals"
        )
        affected_df = self._with_later_requests(updates_df)
        changed_df = self._with_sessions(
            affected_df, sample.including(affected_df.where("_stored"))
        ).where("_changed")
        revised_df = materialize(
            changed_df.where("_stored").select("seq", "client", "datetime"), "revised"
        )
        details_df = _select_details(new_requests).unionByName(
            self._stored_details(revised_df)
        )
        self._store(
            changed_df,
            details_df,
            sample.including(revised_df),
            lambda _: self.fitted(),
            self._fit_name(),
        )

    def fitted(self) -> FittedFeatures:
        return FittedFeatures.load(self.spark, f"{self.folder}/{self._fit_name()}")

    def read(self) -> DataFrame:
        """Read the wide feature table, which excludes requests with missing values."""
        return self._features(self.fitted(), self._fit_name()).read()

    def _located(self, requests: DataFrame) -> DataFrame:
        cache = (
            CountryCache(self.spark, self.settings.cache_path)
            if self.settings.cache_path
            else None
        )
        parsed_df = parse_timestamps(requests.select("seq", "client", "datetime"))
        geolocated_df = add_country_code(parsed_df, self.settings.resolver, cache)
        flagged_df = geolocated_df.selectExpr(
            "*", "false AS _stored", "true AS _changed"
        )
        return flagged_df.unionByName(
            create_empty_df(self.spark, _NARROW_SCHEMA), allowMissingColumns=True
        )

    def _with_request_gaps(
        self, new_requests: DataFrame, min_seq: int, max_seq: int, sample: RowSample
    ) -> DataFrame:
        """Return new requests with their gaps, plus existing requests whose gap changes due to a new predecessor."""
        adjacent_seq_exprs = (
            f"max(IF(seq < {min_seq}, seq, NULL))",
            f"min(IF(seq > {max_seq}, seq, NULL))",
        )
        days = self._days_around(min_seq)
        [[previous_seq, next_seq]] = (
            self.steps.versions(days).selectExpr(*adjacent_seq_exprs).collect()
        )
        range_predicate = f"seq BETWEEN {min_seq if previous_seq is None else previous_seq} AND {max_seq if next_seq is None else next_seq}"
        existing_df = self._steps_where(range_predicate, days)
        combined_df = (
            self._located(new_requests)
            .unionByName(existing_df)
            .selectExpr("*", f"{REQUEST_GAP} AS _gap")
        )
        changed_predicate = (
            f"seq >= {min_seq} AND (_changed OR NOT _gap <=> {REQUEST_GAP})"
        )
        updates_df = add_request_gap(
            combined_df, sample=sample.including(existing_df)
        ).where(changed_predicate)
        return updates_df.selectExpr(
            *_NARROW_SCHEMA.names, "_stored", "true AS _changed"
        )

    def _with_later_requests(self, updates_df: DataFrame) -> DataFrame:
        """Add each affected client's existing requests, starting one session timeout before its earliest update."""
        cutoff_expr = f"min(unix_micros(datetime)) - {math.ceil(self.settings.session_minutes * 60_000_000)}"
        client_cutoffs = checkpoint(
            updates_df.where("datetime IS NOT NULL")
            .groupBy("client")
            .agg(*aliased_columns(_reach=cutoff_expr))
        )
        [[min_cutoff]] = client_cutoffs.selectExpr("min(_reach)").collect()
        if min_cutoff is None:
            return updates_df
        days = {
            day
            for day in self.steps.reaches()
            if day >= min_cutoff // (SECONDS_PER_DAY * 1_000_000)
        }
        recent_df = self._steps_where(
            build_time_predicate("datetime", ">=", min_cutoff), days
        )
        in_range_df = lookup_join(recent_df, client_cutoffs, ["client"], "inner").where(
            "unix_micros(datetime) >= _reach"
        )
        affected_df = in_range_df.drop("_reach").join(
            updates_df.where("_stored").select("seq"), "seq", "left_anti"
        )
        return updates_df.unionByName(materialize(affected_df, "affected"))

    def _with_sessions(self, df: DataFrame, sample: RowSample) -> DataFrame:
        """Recompute sessions. If a client's first row in `df` is already stored, its session values remain valid."""
        previous_df = df.withColumnsRenamed(
            {"session_start": "_start", SESSION_GAP: "_gap"}
        )
        session_start_expr = "CASE WHEN _previous IS NULL THEN coalesce(_start, datetime) WHEN _break THEN datetime END"
        ordered = mark_session_boundaries(
            previous_df, self.settings.session_minutes, sample=sample
        )
        ordered = ordered.derive(
            **{SESSION_GAP: f"IF(_previous IS NULL, coalesce(_gap, 0), {SESSION_GAP})"}
        )
        ordered = replace(
            ordered,
            frame=ordered.derive(_opens=session_start_expr).frame.drop(
                "_previous", "_idle_ms", "_break"
            ),
        )
        ordered = ordered.running(
            per_group={"session_start": max_of("_opens")}, stored=True
        )
        changed_expr = f"_changed OR NOT (_start <=> session_start AND _gap <=> {SESSION_GAP}) AS _changed"
        return ordered.rows().selectExpr(*_NARROW_SCHEMA.names, "_stored", changed_expr)

    def _stored_details(self, df: DataFrame) -> DataFrame:
        days = {day for [day] in df.selectExpr(_DAY_PARTITION).distinct().collect()}
        return _select_details(
            filter_by_keys(self.steps.versions(days), df.select("seq"))
        )

    def _store(
        self,
        narrow_df: DataFrame,
        details_df: DataFrame,
        sample: RowSample,
        get_fitted: Callable[[DataFrame], FittedFeatures],
        fit_name: str,
    ) -> None:
        def upsert_features(written_df: DataFrame) -> None:
            fitted = get_fitted(written_df)
            self._features(fitted, fit_name).upsert(
                _build_feature_rows(written_df, fitted), gathered=True
            )

        with_day_df = narrow_df.selectExpr(
            f"{_DAY_PARTITION} AS _day", *_NARROW_SCHEMA.names
        )
        sample = replace(
            sample, rows=sample.rows.selectExpr(f"{_DAY_PARTITION} AS _day", "seq")
        )
        enriched_df = range_partitioned_join(
            with_day_df, details_df, ["_day", "seq"], sample=sample
        )
        # Commit `steps` last: it tracks which lines are processed, so a retry after an interruption repeats both writes.
        self.steps.upsert(
            enriched_df,
            f"{fit_name}/{self.steps.next_number()}",
            gathered=True,
            before_commit=upsert_features,
        )

    def _fit_name(self) -> str:
        if not (label := self.steps.last_label()):
            raise FileNotFoundError(
                f"no feature table has been started in {self.folder}"
            )
        return label.partition("/")[0]

    def _features(self, fitted: FittedFeatures, fit_name: str) -> KeyedTable:
        return self._table(
            f"{fit_name}/features",
            _build_feature_rows(create_empty_df(self.spark, ENRICHED_SCHEMA), fitted)
            .drop(TOMBSTONE_COLUMN)
            .schema,
        )

    def _days_around(self, seq: int) -> set[int]:
        """Return the day partitions that cover the request preceding `seq` and all later requests."""
        max_seq_by_day = self.steps.reaches()
        lower_bound = max(
            (max_seq for max_seq in max_seq_by_day.values() if max_seq < seq),
            default=seq,
        )
        return {
            day for day, max_seq in max_seq_by_day.items() if max_seq >= lower_bound
        }

    def _steps_where(self, condition: str, days: set[int]) -> DataFrame:
        enriched_df = self.steps.read(days, lambda df: df.where(condition))
        return enriched_df.selectExpr(
            *_NARROW_SCHEMA.names, "true AS _stored", "false AS _changed"
        )

    def _table(
        self, name: str, schema: StructType, reach: str | None = None
    ) -> KeyedTable:
        path = f"{self.folder}/{name}"
        return KeyedTable(
            self.spark,
            path,
            schema,
            ["seq"],
            _DAY_PARTITION,
            reach,
            cluster_by=["seq"],
            codec="zstd",
        )


def _select_details(requests: DataFrame) -> DataFrame:
    return parse_timestamps(requests).selectExpr(
        f"{_DAY_PARTITION} AS _day", "seq", *_DETAIL_COLUMNS
    )


def _build_feature_rows(enriched_df: DataFrame, fitted: FittedFeatures) -> DataFrame:
    has_nulls = " OR ".join(f"{quoted(name)} IS NULL" for name in ENRICHED_SCHEMA.names)
    return fitted.apply(
        enriched_df.selectExpr(
            *ENRICHED_SCHEMA.names, f"{has_nulls} AS {TOMBSTONE_COLUMN}"
        ).drop("userid")
    )
