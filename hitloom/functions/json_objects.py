"""Strict parsing of JSON objects."""

from hitloom.functions.sql import text

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"(?>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
# Captures the text before the next unquoted number, then the number itself, unless it is in key position.
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:{_STRING_PATTERN}|[^"0-9-]++)*+)({_NUMBER_PATTERN})(?!\s*:)'
)


def parse_object_entries(document: str) -> str:
    """Parse the top-level (key, value) pairs in document order; null unless the input is exactly one JSON object.

    Duplicate keys are preserved. Values other than strings and nulls are returned as JSON text, with
    numbers in their original form.
    """
    # from_json rounds numbers, so pass them through as strings, tagged with a digest the document cannot forge.
    tagged = f"""regexp_replace({document}, {text(_NEXT_NUMBER_PATTERN)}, concat('$1"', digest, '$2"'))"""
    untagged = (
        f"""regexp_replace(entry.value, concat('"?', digest, '([^"]+)"?'), '$1')"""
    )
    restored = f"named_struct('key', entry.key, 'value', IF(contains(entry.value, digest), {untagged}, entry.value))"

    # from_json also ignores trailing content after the first value. To detect it, parse the document as the
    # first element of a two-element array, with the digest as a sentinel in the second.
    wrapped = f"""concat('[', {tagged}, ',{{"":"', digest, '"}}]')"""
    parsed = (
        f"from_json({wrapped}, 'array<map<string,string>>', {_STRICT_JSON_OPTIONS})"
    )
    entries = f"transform(map_entries(get(pair, 0)), entry -> {restored})"
    validated = f"IF(size(pair) = 2 AND get(pair, 1)[''] = digest, {entries}, NULL)"
    return _let_binding(
        "digest", f"sha1({document})", _let_binding("pair", parsed, validated)
    )


def _let_binding(name: str, value: str, expression: str) -> str:
    """Bind `name` to `value` within `expression`, so that `value` is evaluated only once."""
    return f"transform(array({value}), {name} -> {expression})[0]"
