"""Unsupervised clustering and anomaly detection for sessions."""

import math
from collections import defaultdict
from collections.abc import Mapping

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.functions.http import IS_HTTP_ERROR, HAS_NO_REFERER
from hitloom.functions.sql import aliased_exprs, aliased_columns, number
from hitloom.models.traffic_features import SESSION_FEATURES, compute_session_metrics
from hitloom.operators.features import minmax_scale
from hitloom.operators.sessions import SESSION_TIMEOUT_MINUTES
from hitloom.reports.sessions import compute_session_ratios
from hitloom.scratch import checkpoint


def cluster_sessions(
    requests: DataFrame,
    num_clusters: int = 5,
    seed: int = 0,
    timeout_minutes: float = SESSION_TIMEOUT_MINUTES,
) -> DataFrame:
    """Cluster sessions with k-means on request count, duration, error rate and missing-referer rate.

    Returns each session's `features` (scaled to [0, 1]), 0-based `cluster_no` and cluster centroid (`centre`).
    """
    ratio_conditions = {"failed": IS_HTTP_ERROR, "no_referer": HAS_NO_REFERER}
    features = {
        "size": "ln(1 + num_requests)",
        "length": "ln(1 + duration_s)",
        **{name: name for name in ratio_conditions},
    }
    sessions = _add_scaled_features(
        compute_session_ratios(requests, ratio_conditions, timeout_minutes), features
    )

    # Short sessions often have identical features, so deduplicating into weighted points shrinks the k-means input.
    points_df = checkpoint(
        sessions.groupBy("features").agg(*aliased_columns(weight="count(*)"))
    )
    centroids = []
    if not points_df.isEmpty():
        kmeans = KMeans(
            k=num_clusters, seed=seed, weightCol="weight", initSteps=3, tol=1e-3
        )
        centroids = kmeans.fit(
            points_df.withColumn("features", array_to_vector(F.expr("features")))
        ).clusterCenters()

    centroid_literals = ", ".join(
        f"array({', '.join(map(number, centroid))})"
        for centroid in sorted(map(tuple, centroids))
    )
    centroids_expr = f"CAST(array({centroid_literals}) AS ARRAY<ARRAY<DOUBLE>>)"
    distance_expr = " + ".join(
        f"pow(features[{i}] - centre[{i}], 2)" for i in range(len(features))
    )
    return sessions.selectExpr(
        "*", f"transform({centroids_expr}, centre -> {distance_expr}) AS distances"
    ).selectExpr(
        "client",
        "session_start",
        "features",
        "CAST(array_position(distances, array_min(distances)) - 1 AS INT) AS cluster_no",
        f"get({centroids_expr}, cluster_no) AS centre",
    )


def score_anomalies(
    requests: DataFrame,
    num_bins: int = 10,
    timeout_minutes: float = SESSION_TIMEOUT_MINUTES,
) -> DataFrame:
    """Compute an anomaly `score` for each session; higher scores indicate rarer behaviour.

    Uses the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012): the sum over all
    features of the negative log of the fraction of sessions in the same bin.
    """
    sessions = _add_scaled_features(
        compute_session_metrics(requests, timeout_minutes), SESSION_FEATURES.numeric
    )
    bin_exprs = [
        f"least(int(features[{i}] * {num_bins}), {num_bins - 1})"
        for i in range(len(SESSION_FEATURES.numeric))
    ]
    binned_df = sessions.selectExpr(
        f"posexplode(array({', '.join(bin_exprs)})) AS (place, bin)"
    )
    histograms = defaultdict(dict)
    for feature_idx, bin_idx, count in (
        binned_df.groupBy("place", "bin").count().collect()
    ):
        histograms[feature_idx][bin_idx] = count

    score_terms = ["0D"]
    for feature_idx, counts in sorted(histograms.items()):
        bin_scores = (
            math.log(sum(counts.values()) / counts.get(bin_idx, 1))
            for bin_idx in range(num_bins)
        )
        score_terms.append(
            f"array({', '.join(map(number, bin_scores))})[{bin_exprs[feature_idx]}]"
        )
    return sessions.selectExpr(
        "client", "session_start", "num_requests", f"{' + '.join(score_terms)} AS score"
    )


def _add_scaled_features(sessions: DataFrame, features: Mapping[str, str]) -> DataFrame:
    """Return sessions with a `features` array, each element min-max scaled to [0, 1] across all sessions."""
    passthrough_cols = ["client", "session_start", "num_requests"]
    feature_exprs = {f"feature_{name}": expr for name, expr in features.items()}
    scaled_df = minmax_scale(
        checkpoint(
            sessions.selectExpr(*passthrough_cols, *aliased_exprs(**feature_exprs))
        ),
        list(feature_exprs),
    )
    return scaled_df.selectExpr(
        *passthrough_cols, f"array({', '.join(feature_exprs)}) AS features"
    )
