"""Feature definitions for requests and sessions. No feature uses `client`, `userid`, `seq` or a label.

Request features depend on a single log line, so streaming and batch scoring give identical results. Their
categorical values have bounded cardinality by construction, even for arbitrary input from scanners.
"""

from pyspark.sql import DataFrame

from hitloom.functions.http import IS_HTTP_ERROR, HAS_NO_REFERER, REQUEST_PATH, is_page
from hitloom.functions.sql import aliased_columns
from hitloom.models.classifier import FeatureSpec
from hitloom.operators.sessions import SESSION_TIMEOUT_MINUTES
from hitloom.reports.sessions import compute_session_ratios

_USER_AGENT_TYPE = """CASE
    WHEN trim(user_agent) IN ('', '-') THEN 'none'
    WHEN lower(user_agent) LIKE ANY ('%bot%', '%crawl%', '%spider%') THEN 'robot'
    WHEN contains(user_agent, '(') THEN 'browser'
    ELSE 'tool'
END"""
_METHOD = (
    "IF(method IN ('GET', 'HEAD', 'POST', 'PUT', 'DELETE', 'OPTIONS'), method, 'other')"
)
_PATH_SECTION = f"lower(substring_index({REQUEST_PATH}, '/', 2))"
# Matches hidden files, directory traversal, injected quotes and sensitive file extensions.
_IS_PROBE = r"request RLIKE r'(?i)/\.|%2[7ef]|\.(?:php|sql|ini|bak|env|cgi)\b'"

REQUEST_ONLY_FEATURES = FeatureSpec(
    numeric={
        "no_referer": HAS_NO_REFERER,
        "page": is_page(REQUEST_PATH),
        "probe": _IS_PROBE,
        "query": "contains(request, '?')",
        "target_length": "floor(log2(1 + length(request)))",
    },
    categorical={
        "method": _METHOD,
        "agent": _USER_AGENT_TYPE,
        "section": f"pmod(xxhash64({_PATH_SECTION}), 64)",
    },
)
"""Features derived from the request alone, available before the response is sent."""

REQUEST_FEATURES = FeatureSpec(
    numeric={
        **REQUEST_ONLY_FEATURES.numeric,
        "size": "floor(log2(1D + greatest(size_in_bytes, 0)))",
    },
    categorical={
        "method": _METHOD,
        "agent": _USER_AGENT_TYPE,
        "status": "IF(left(status, 1) IN ('2', '3', '4', '5'), left(status, 1), 'other')",
    },
)
"""Request and response features for classifying client types."""

_SESSION_RATIO_CONDITIONS = {
    "get_share": "method = 'GET'",
    "failed_share": IS_HTTP_ERROR,
    "no_referer_share": HAS_NO_REFERER,
    "page_share": is_page(REQUEST_PATH),
    "probe_share": _IS_PROBE,
    "robot_share": "agent_kind = 'robot'",
    "browser_share": "agent_kind = 'browser'",
}
SESSION_FEATURES = FeatureSpec(
    numeric={
        "requests": "ln(num_requests)",
        "duration": "ln(1 + duration_s)",
        "mean_gap": "ln(1 + duration_s / greatest(num_requests - 1, 1))",
        **{name: name for name in _SESSION_RATIO_CONDITIONS},
    }
)
"""Session features, computed from the output of `compute_session_metrics`."""


def compute_session_metrics(
    requests: DataFrame, timeout_minutes: float = SESSION_TIMEOUT_MINUTES
) -> DataFrame:
    """Return one row per session with the columns required by SESSION_FEATURES."""
    return compute_session_ratios(
        requests.selectExpr("*", f"{_USER_AGENT_TYPE} AS agent_kind"),
        _SESSION_RATIO_CONDITIONS,
        timeout_minutes,
    )


def get_latest_labels(client_labels: DataFrame) -> DataFrame:
    """Return the latest non-null `label` and its `label_id` for each `client`."""
    labelled_df = client_labels.where("label IS NOT NULL")
    return labelled_df.groupBy("client").agg(
        *aliased_columns(label="max_by(label, label_id)", label_id="max(label_id)")
    )
