"""Expressions to validate and parse combined log format lines, and to diagnose malformed ones."""

from collections.abc import Iterable

from hitloom.functions.sql import text

# The fields of a combined-format line, in order, separated by single spaces. The user agent needs only
# its opening quote: it extends to the next quote or the end of the line, and the rest is ignored.
FIELD_PATTERNS = {
    "identity": r"\S+ \S+ \S+",
    "time": r"\[[^\]]+\]",
    "request": r'"[A-Z]+ [^ "]* HTTP/[0-9.]+"',
    "status": r"[0-9]{3}",
    "size": r"(?:[0-9]+|-)",
    "referer": r'"[^"]*"',
    "agent": r'"',
}
REQUEST_WITH_SPACES = r'"[A-Z]+ [^"]* HTTP/[0-9.]+"'


def is_well_formed(line: str) -> str:
    """True if the line is in combined format; false otherwise, including for null."""
    return _matches_leading_fields(line, FIELD_PATTERNS.values())


def is_recoverable(line: str) -> str:
    """Like `is_well_formed`, but the request target may contain spaces and the line may end after the size."""
    head = [
        FIELD_PATTERNS["identity"],
        FIELD_PATTERNS["time"],
        REQUEST_WITH_SPACES,
        FIELD_PATTERNS["status"],
        FIELD_PATTERNS["size"],
    ]
    return _matches_leading_fields(
        line, head, rf"(?:\z| {FIELD_PATTERNS['referer']} {FIELD_PATTERNS['agent']})"
    )


def has_client_and_time(line: str) -> str:
    """True if the line starts with well-formed identity and time fields."""
    return _matches_leading_fields(
        line, [FIELD_PATTERNS["identity"], FIELD_PATTERNS["time"]]
    )


def first_invalid_field(line: str) -> str:
    """Return the name of the first invalid field in a malformed line, or `blank` for a blank line."""
    *leading_fields, last_field = FIELD_PATTERNS
    patterns = list(FIELD_PATTERNS.values())
    checks = [
        _matches_leading_fields(line, patterns[:count], r"(?: |\z)")
        for count in range(1, len(FIELD_PATTERNS))
    ]
    branches = " ".join(
        f"WHEN NOT {check} THEN '{name}'" for name, check in zip(leading_fields, checks)
    )
    return f"CASE WHEN coalesce(trim({line}), '') = '' THEN 'blank' {branches} ELSE '{last_field}' END"


def build_split_exprs(line: str) -> dict[str, str]:
    """Build the intermediate columns that split a well-formed or recoverable line. Each builds on earlier ones.

    Once a line is validated, its fields can be located by delimiter. These five splits are several
    times faster than one regular expression per field.
    """
    return {
        "_tokens": f"split({line}, ' ', 4)",
        "_time": r"split(get(_tokens, 3), r'\]', 2)",
        "_quoted": """split(get(_time, 1), '"', 7)""",
        "_words": "split(get(_quoted, 1), ' ')",
        "_numbers": "split(get(_quoted, 2), ' ')",
    }


# Expressions for the nine request fields, over the columns from `build_split_exprs`.
REQUEST_FIELDS = {
    "client": "get(_tokens, 0)",
    "userid": "get(_tokens, 2)",
    "datetime": "substr(get(_time, 0), 2)",
    "method": "get(_words, 0)",
    "request": "IF(size(_words) > 3, array_join(slice(_words, 2, size(_words) - 2), ' '), get(_words, 1))",
    "status": "get(_numbers, 1)",
    "size_in_bytes": "try_cast(IF(get(_numbers, 2) = '-', NULL, get(_numbers, 2)) AS BIGINT)",
    "referer": "coalesce(get(_quoted, 3), '-')",
    "user_agent": "coalesce(get(_quoted, 5), '-')",
}


def _matches_leading_fields(
    line: str, field_patterns: Iterable[str], suffix: str = ""
) -> str:
    # (?U) makes \S exclude Unicode whitespace too.
    pattern = "(?U)^" + " ".join(field_patterns) + suffix
    return f"coalesce({line} RLIKE {text(pattern)}, false)"
