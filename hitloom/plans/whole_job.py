"""The end-to-end pipeline from a raw log to all outputs, with a report of line and lookup counts."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.functions.sql import aliased_exprs
from hitloom.geo.cache import CountryCache
from hitloom.geo.resolvers import ERROR
from hitloom.operators.gaps import REQUEST_GAP
from hitloom.operators.ranking import top_n
from hitloom.plans.feature_table import (
    FeatureTable,
    JobSettings,
    log_to_feature_table,
    rank_sessions,
    write_feature_table,
)
from hitloom.plans.ingest import LogSource
from hitloom.session import run_concurrently
from hitloom.sources.stores import open_quarantine_table

PREVIEW_ROWS = 5

# An accepted line that is later dropped counts towards the first metric whose column is null.
_DROP_METRIC_COLUMNS = {
    "dropped_time": "datetime",
    "dropped_gap": REQUEST_GAP,
    "dropped_size": "size_in_bytes",
    "dropped_country": "country_code",
}


@dataclass(frozen=True)
class JobOutputs:
    """The written `features`, their `preview` in client and time order, the session `ranking` and a `report` row."""

    features: FeatureTable
    preview: DataFrame
    ranking: DataFrame
    report: DataFrame


def run_pipeline(
    spark: SparkSession, log_source: LogSource, output_dir: str, settings: JobSettings
) -> JobOutputs:
    """Write `requests`, `rejects`, `features` and `session_counts` to `output_dir`.

    The country cache is also stored there, as `countries`, unless `settings.cache_path` is set.
    """
    settings = replace(
        settings, cache_path=settings.cache_path or f"{output_dir}/countries"
    )
    cache_table = CountryCache(spark, settings.cache_path).table
    first_commit_number = cache_table.next_number()
    features = write_feature_table(
        log_to_feature_table(spark, log_source, output_dir, settings),
        f"{output_dir}/features",
    )
    ranking = rank_sessions(features.cleaned, output_dir)

    first_rows = top_n(
        features.cleaned, ["client", "datetime", "seq"], PREVIEW_ROWS
    ).select("place", "seq")
    preview_seqs = [seq for _, seq in sorted(first_rows.collect())]
    preview_seqs_expr = (
        f"CAST(array({', '.join(f'{seq}L' for seq in preview_seqs)}) AS ARRAY<BIGINT>)"
    )
    preview = features.rows.where(F.col("seq").isin(preview_seqs)).orderBy(
        F.expr(f"array_position({preview_seqs_expr}, seq)")
    )

    rejects = open_quarantine_table(spark, f"{output_dir}/rejects").read()
    lookups = cache_table.written_since(first_commit_number)
    report = _build_run_report(
        features, _count(features, rejects, ranking, lookups), preview_seqs_expr
    )
    return JobOutputs(features, preview, ranking, report)


def _count(
    features: FeatureTable, rejects: DataFrame, ranking: DataFrame, lookups: DataFrame
) -> dict[str, int]:
    drop_reason_expr = f"CASE {' '.join(f'WHEN {column} IS NULL THEN {name!r}' for name, column in _DROP_METRIC_COLUMNS.items())} END"
    drop_count_exprs = {
        name: f"count_if({drop_reason_expr} = {name!r})"
        for name in _DROP_METRIC_COLUMNS
    }
    metric_dfs = [
        features.enriched.selectExpr(
            *aliased_exprs(accepted="count(*)", **drop_count_exprs)
        ),
        features.enriched.selectExpr("count(DISTINCT session_global_id) AS sessions"),
        features.cleaned.selectExpr(
            "count(DISTINCT session_global_id) AS kept_sessions"
        ),
        rejects.selectExpr("count(*) AS rejected"),
        ranking.selectExpr("coalesce(sum(num_requests), 0) AS top_requests"),
        lookups.selectExpr(
            *aliased_exprs(
                lookups="count(*)", failed_lookups=f"count_if(country_code = '{ERROR}')"
            )
        ),
    ]
    rows = run_concurrently(rejects.sparkSession, *(df.first for df in metric_dfs))
    return {name: count for row in rows for name, count in row.asDict().items()}


def _build_run_report(
    features: FeatureTable, counts: dict[str, int], preview_seqs_expr: str
) -> DataFrame:
    def build_count_literals(*names: str) -> dict[str, str]:
        return {name: f"{counts[name]}L" for name in names}

    report_exprs = aliased_exprs(
        line_count=f"{counts['accepted'] + counts['rejected']}L",
        **build_count_literals("rejected", *_DROP_METRIC_COLUMNS),
        feature_rows=f"{features.fitted.row_count}L",
        feature_columns=str(len(features.rows.columns) - 1),
        **build_count_literals(
            "lookups", "failed_lookups", "sessions", "kept_sessions", "top_requests"
        ),
        preview=preview_seqs_expr,
    )
    return features.rows.sparkSession.sql(f"SELECT {', '.join(report_exprs)}")
