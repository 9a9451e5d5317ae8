"""HTTP request predicates and derived values, as expressions over the columns of the request table."""

from hitloom.functions.folds import sum_or_null

# Logged sizes can be implausibly large. A total that overflows 64 bits becomes null instead of failing the job.
TOTAL_BYTES = sum_or_null("coalesce(size_in_bytes, 0)")

IS_ANONYMOUS = "userid = '-'"
IS_CLIENT_ERROR = "startswith(status, '4')"
IS_SERVER_ERROR = "startswith(status, '5')"
IS_HTTP_ERROR = f"({IS_CLIENT_ERROR} OR {IS_SERVER_ERROR})"
HAS_NO_REFERER = "referer IN ('-', '')"
REQUEST_PATH = "substring_index(request, '?', 1)"


def is_page(path: str) -> str:
    """True for an absolute path whose last segment has no file extension."""
    return f"(startswith({path}, '/') AND NOT contains(substring_index({path}, '/', -1), '.'))"
