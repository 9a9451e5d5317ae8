"""Standalone queries for the cleaning, profiling, scaling and encoding steps."""

from pyspark.sql import DataFrame, SparkSession

from hitloom.geo.enrich import add_cached_country, add_country_to_aggregates
from hitloom.operators import cleaning, profiling
from hitloom.operators.features import FittedFeatures
from hitloom.operators.gaps import add_request_gap
from hitloom.operators.ordering import add_row_index
from hitloom.operators.parsing import filter_valid_timestamps
from hitloom.plans.feature_table import (
    ENCODED_COLUMNS,
    IDENTIFIER_COLUMNS,
    SCALED_COLUMNS,
    add_gaps,
    replace_text_with_flags,
)
from hitloom.queries import shared_sql as sql
from hitloom.queries.inputs import cached_countries, load_new_requests, stored_requests
from hitloom.scratch import checkpoint, materialize, new_scratch_path
from hitloom.sources.datasets import load

CATEGORICAL_COLUMNS = ("method", "status", "country_code")


def _numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_gaps(stored_requests(spark, data_dir)).selectExpr(*SCALED_COLUMNS)


def _located(requests: DataFrame, data_dir: str) -> DataFrame:
    return add_cached_country(
        requests, cached_countries(requests.sparkSession, data_dir), keep_nulls=True
    )


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop requests with any missing value, including country, and index the rest from 0 by client and time."""
    complete = cleaning.drop_incomplete_rows(
        filter_valid_timestamps(_located(stored_requests(spark, data_dir), data_dir))
    )
    indexed = add_row_index(
        materialize(complete, "complete"), ["client", "datetime", "seq"]
    )
    return indexed.selectExpr("seq", "row_index", "* EXCEPT (seq, row_index)")


COMPLETE_REQUESTS_SQL = f"""
SELECT seq, row_number() OVER (ORDER BY client, datetime, seq) - 1 AS row_index, {sql.REQUEST_COLUMNS}, country_code
FROM {sql.with_cached_country(sql.timed("stored_requests"), keep_nulls=True)}
WHERE size_in_bytes IS NOT NULL AND country_code IS NOT NULL"""


def renumber_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a contiguous, zero-based index to the complete stored requests in `seq` order."""
    complete = cleaning.drop_incomplete_rows(stored_requests(spark, data_dir))
    return add_row_index(checkpoint(complete.select("seq")), ["seq"])


LOG_ORDER_NUMBERS_SQL = """
SELECT seq, row_number() OVER (ORDER BY seq) - 1 AS row_index FROM stored_requests WHERE size_in_bytes IS NOT NULL"""


def drop_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the user and client identifier columns from the stored requests."""
    return cleaning.drop_columns(stored_requests(spark, data_dir), *IDENTIFIER_COLUMNS)


ANONYMOUS_REQUESTS_SQL = "SELECT * EXCLUDE (userid, client) FROM stored_requests"


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and percentage of missing values per column of the enriched requests, before cleaning."""
    enriched = _located(
        add_request_gap(replace_text_with_flags(stored_requests(spark, data_dir))),
        data_dir,
    )
    return profiling.missing_value_report(enriched.drop("seq"))


MISSING_VALUES_SQL = f"""
WITH enriched AS (
    SELECT {sql.REQUEST_COLUMNS}, datetime_delta_ms, country_code
    FROM {sql.with_cached_country(sql.with_gaps("stored_requests"), keep_nulls=True)})
SELECT column_name, row_count - filled AS missing_count,
       round_even(100::DOUBLE * missing_count / nullif(row_count, 0) * 100, 0) / 100 AS missing_pct
FROM (UNPIVOT (SELECT count(COLUMNS(*)), count(*) AS row_count FROM enriched)
      ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled)"""


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, type and non-null count of each column of the stored requests."""
    return profiling.table_info(stored_requests(spark, data_dir).drop("seq"))


COLUMN_INFO_SQL = f"""
SELECT column_name, list_position(string_split('{sql.REQUEST_COLUMNS}', ', '), column_name) AS column_no,
       if(column_name = 'size_in_bytes', 'bigint', 'string') AS data_type, non_null, row_count, 9 AS column_count
FROM (UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (seq))), count(*) AS row_count FROM stored_requests)
      ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE non_null)"""


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the stored requests."""
    return profiling.table_shape(stored_requests(spark, data_dir).drop("seq"))


TABLE_SHAPE_SQL = "SELECT count(*) AS row_count, 9 AS column_count FROM stored_requests"


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact count, mean, standard deviation, min, max and quartiles of response size and both gaps."""
    return profiling.describe(_numbers(spark, data_dir))


NUMERIC_STATISTICS_SQL = f"WITH gaps AS {sql.with_gaps('stored_requests')}" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(value) AS n, {sql.STATISTICS}
    FROM (SELECT {name}::DOUBLE AS value FROM gaps)""" for name in sql.NUMERIC_COLUMNS
)


def describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of response size and both gaps, without ranking every value."""
    return profiling.describe_approx(_numbers(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of response size and both gaps to identify redundant features."""
    return profiling.correlations(_numbers(spark, data_dir))


CORRELATIONS_SQL = f"WITH gaps AS {sql.with_gaps('stored_requests')}" + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n,
           if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM gaps WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a in sql.NUMERIC_COLUMNS
    for b in sql.NUMERIC_COLUMNS
    if a < b
)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale response size and both gaps to [0, 1], preserving nulls."""
    numeric_features = checkpoint(
        add_gaps(stored_requests(spark, data_dir)).selectExpr("seq", *SCALED_COLUMNS)
    )
    return FittedFeatures.fit(numeric_features, scale=SCALED_COLUMNS).scale(
        numeric_features
    )


SCALED_NUMBERS_SQL = (
    f"SELECT {sql.SCALED_NUMERIC_COLUMNS}, seq FROM {sql.with_gaps('stored_requests')}"
)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode method, status and country, returning the names and indices of each row's three active columns."""
    requests = _located(stored_requests(spark, data_dir), data_dir).select(
        "seq", *CATEGORICAL_COLUMNS
    )
    fitted = FittedFeatures.fit(requests, encode=CATEGORICAL_COLUMNS)
    return fitted.pack(requests).selectExpr(
        "seq", f"{fitted.categories.width} AS width", "hot_columns", "hot_places"
    )


HOT_COLUMNS_SQL = f"""
WITH cells AS (
    SELECT seq, unnest([0, 1, 2]) AS source_no, unnest(['method', 'status', 'country_code']) AS source,
           unnest([method, status, country_code]) AS value
    FROM {sql.with_cached_country("stored_requests", keep_nulls=True)}),
placed AS (SELECT *, (dense_rank() OVER (ORDER BY source_no, value NULLS LAST) - 1)::INT AS place FROM cells)
SELECT seq, (SELECT max(place) + 1 FROM placed) AS width,
       list(source || '_' || coalesce(value, 'nan') ORDER BY place) AS hot_columns,
       list(place ORDER BY place) AS hot_places
FROM placed GROUP BY seq"""


def apply_fitted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale and encode the new log using saved bounds and categories fitted on the stored requests."""
    path = new_scratch_path(spark, "fitted")
    FittedFeatures.fit(
        add_gaps(stored_requests(spark, data_dir)), SCALED_COLUMNS, ENCODED_COLUMNS
    ).save(spark, path)

    fitted = FittedFeatures.load(spark, path)
    new_requests = load_new_requests(spark, data_dir).select(
        "seq", "client", "datetime", "method", "size_in_bytes"
    )
    packed = fitted.pack(fitted.scale(add_gaps(materialize(new_requests, "requests"))))
    return packed.selectExpr(
        "seq", "indicators", "hot_places[0] IS NULL AS unseen_method", *SCALED_COLUMNS
    )


APPLIED_FEATURES_SQL = f"""
WITH fitted AS {sql.fitted(sql.with_gaps("stored_requests"))}
SELECT seq, {sql.FITTED_FEATURES}
FROM (SELECT *, (SELECT fitted FROM fitted) AS f FROM {sql.with_gaps(sql.ACCEPTED)})"""


def clean_scale_encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the cleaning, scaling and encoding steps to `events`, a table that is not an access log."""
    complete = cleaning.drop_incomplete_rows(
        load(spark, data_dir, "events"), finite=True
    )
    events = cleaning.drop_columns(complete, "props")
    fitted = FittedFeatures.fit(events, scale=["value"], encode=["event_type"])
    packed = fitted.pack(fitted.scale(events))
    return packed.selectExpr(
        "hot_columns[0] AS hot_column",
        "indicators",
        "value",
        "event_id",
        "ts",
        "user_id",
    )


ENCODED_EVENTS_SQL = f"""
WITH complete AS (FROM events WHERE COLUMNS(*) IS NOT NULL AND isfinite(value))
SELECT 'event_type_' || event_type AS hot_column, [(t = event_type)::DOUBLE FOR t IN types] AS indicators,
       {sql.scaled("value")}, event_id, ts, user_id
FROM (SELECT *, (SELECT list(DISTINCT event_type ORDER BY event_type) FROM complete) AS types FROM complete)"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure categorical drift between the store and the new log to check whether fitted encodings still apply."""
    stored_counts, new_counts = (
        add_country_to_aggregates(
            requests.groupBy("client", "method", "status").count(),
            cached_countries(spark, data_dir),
        )
        for requests in (
            stored_requests(spark, data_dir),
            load_new_requests(spark, data_dir),
        )
    )
    return profiling.category_drift(
        stored_counts, new_counts, CATEGORICAL_COLUMNS, copies="count"
    )


CATEGORY_DRIFT_SQL = f"""
WITH sides AS (
    SELECT method, status, country_code, false AS is_new FROM {sql.with_cached_country("stored_requests")}
    UNION ALL SELECT method, status, country_code, true FROM {sql.with_cached_country(sql.ACCEPTED)}),
shares AS (
    SELECT column_name, category, count(*) FILTER (NOT is_new) AS stored_count, count(*) FILTER (is_new) AS new_count,
           stored_count / nullif(sum(stored_count) OVER (PARTITION BY column_name), 0) AS stored_share,
           new_count / nullif(sum(new_count) OVER (PARTITION BY column_name), 0) AS new_share
    FROM (UNPIVOT sides ON method, status, country_code INTO NAME column_name VALUE category)
    GROUP BY column_name, category)
SELECT *, sum(abs(stored_share - new_share)) OVER (PARTITION BY column_name) / 2 AS distance FROM shares"""
