"""Offline IP-to-country resolution by longest-prefix match against a table of CIDR networks."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from hitloom.functions.addresses import ip_to_hex, network_prefix_key
from hitloom.functions.sql import aliased_exprs, aliased_columns, quoted
from hitloom.geo.resolvers import UNKNOWN
from hitloom.operators.joins import lookup_join
from hitloom.scratch import checkpoint


@dataclass(frozen=True)
class CidrResolver:
    """A resolver backed by a table of `network` (IPv4 or IPv6 CIDR notation) and `country_code`.

    It also adds the most specific `network` containing each address. Invalid or unmatched addresses
    get a null network and `Unknown`. Malformed networks are ignored.

    To avoid a range join, each address is truncated to every prefix length in use (at most 129),
    and the prefixes are matched with an equi-join.
    """

    networks: DataFrame

    def __call__(self, addresses: DataFrame, attempt: int = 1) -> DataFrame:
        prefixes = checkpoint(self._by_prefix())
        prefix_lengths = (
            prefixes.selectExpr("_family", "_match.bits").distinct().collect()
        )
        ipv4_lengths, ipv6_lengths = (
            ", ".join(str(bits) for family, bits in prefix_lengths if family == width)
            for width in (32, 128)
        )
        candidates = (
            addresses.selectExpr("*", f"{ip_to_hex('ip')} AS _digits")
            .selectExpr(
                "*",
                f"CASE length(_digits) WHEN 8 THEN array({ipv4_lengths}) WHEN 32 THEN array({ipv6_lengths}) END AS _all",
            )
            .selectExpr("*", "explode_outer(CAST(_all AS ARRAY<INT>)) AS _bits")
            .selectExpr("*", f"{network_prefix_key('_digits', '_bits')} AS _prefix")
        )
        columns = [quoted(name) for name in addresses.columns]
        match_exprs = aliased_exprs(
            network="_best.network",
            country_code=f"IF(_best IS NULL, '{UNKNOWN}', _best.country_code)",
        )
        return (
            lookup_join(
                candidates,
                prefixes.selectExpr("_prefix", "_match.*"),
                ["_prefix"],
                spread_by="ip",
            )
            .groupBy(*columns)
            .agg(*aliased_columns(_best="max_by(struct(network, country_code), bits)"))
            .selectExpr(*columns, *match_exprs)
        )

    def _by_prefix(self) -> DataFrame:
        """Deduplicate networks by prefix, keeping the lexicographically smallest of equivalent CIDR strings."""
        parsed = self.networks.where(r"network RLIKE r'^[^/]+/[0-9]+\z'").selectExpr(
            "*",
            *aliased_exprs(
                bits="try_cast(substring_index(network, '/', -1) AS INT)",
                address="substring_index(network, '/', 1)",
            ),
        )
        valid = parsed.selectExpr(
            "*", f"explode(array({ip_to_hex('address')})) AS digits"
        ).where("bits <= 4 * length(digits)")
        grouped = valid.groupBy(
            *aliased_columns(
                _prefix=network_prefix_key("digits", "bits"),
                _family="4 * length(digits)",
            )
        )
        return grouped.agg(
            *aliased_columns(_match="min(struct(bits, network, country_code))")
        )
