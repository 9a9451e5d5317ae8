"""Normalize IPv4 and IPv6 addresses to hex strings, so both families share the same prefix-matching logic."""

from hitloom.functions.sql import text

# IPv4: dotted decimal without leading zeros. IPv6: eight hextets, or up to seven with a single '::'.
_IPV4_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_HEXTET = r"[0-9A-Fa-f]{1,4}"
_HEXTETS = rf"(?:{_HEXTET}(?::{_HEXTET}){{0,6}})?"
IPV4_PATTERN = rf"^{_IPV4_OCTET}(?:\.{_IPV4_OCTET}){{3}}\z"
IPV6_PATTERN = (
    rf"^(?:{_HEXTET}(?::{_HEXTET}){{7}}|(?!(?::*+[^:]++){{8}}){_HEXTETS}::{_HEXTETS})\z"
)


def ip_to_hex(address: str) -> str:
    """Convert an IP address to hex: 8 digits for IPv4, 32 for IPv6, null for any other string."""
    octets = f"transform(split({address}, '[.]'), octet -> lpad(hex(try_cast(octet AS INT)), 2, '0'))"
    head, tail = (
        _pad_hextets(f"coalesce(get(split({address}, '::'), {index}), '')")
        for index in (0, 1)
    )
    return f"""CASE
        WHEN {address} RLIKE {text(IPV4_PATTERN)} THEN array_join({octets}, '')
        WHEN {address} RLIKE {text(IPV6_PATTERN)} THEN concat(rpad({head}, 32 - length({tail}), '0'), {tail})
    END"""


def network_prefix_key(hex_ip: str, prefix_len: str) -> str:
    """Build a join key that matches only for addresses of the same family that share their first `prefix_len` bits."""
    next_nibble = f"CAST(conv(substr(concat({hex_ip}, '0'), {prefix_len} div 4 + 1, 1), 16, 10) AS INT)"
    full_nibbles = f"substr({hex_ip}, 1, {prefix_len} div 4)"
    return f"concat(length({hex_ip}), '/', {prefix_len}, '/', {full_nibbles}, shiftright({next_nibble}, 4 - {prefix_len} % 4))"


def _pad_hextets(hextets: str) -> str:
    non_empty = (
        f"array_remove(split(translate({hextets}, 'abcdef', 'ABCDEF'), ':'), '')"
    )
    return f"array_join(transform({non_empty}, part -> lpad(part, 4, '0')), '')"
