"""Enrich requests with country codes."""

from pyspark.sql import DataFrame

from hitloom.functions.sql import aliased_columns, quoted
from hitloom.geo.cache import CountryCache
from hitloom.geo.resolvers import UNKNOWN, Resolver
from hitloom.operators.joins import lookup_join
from hitloom.scratch import checkpoint


def add_country_code(
    df: DataFrame,
    resolver: Resolver | None,
    cache: CountryCache | None = None,
    ip: str = "client",
    name: str = "country_code",
) -> DataFrame:
    """Add a country code column, resolving each uncached address once. A null address yields null.

    Lookups run eagerly and are saved to `cache`, including failures, so evaluating the result never
    repeats them. Without a cache, nothing is persisted for later runs. Without a resolver, uncached
    addresses are returned as `Unknown` and remain uncached.
    """
    if resolver is None:
        empty_lookup = df.selectExpr(
            f"{quoted(ip)} AS ip", "string(NULL) AS country_code"
        ).limit(0)
        cached_or_unknown = (
            f"IF(_cached OR {quoted(ip)} IS NULL, _country, '{UNKNOWN}')"
        )
        return _join_countries(
            df,
            cache.countries() if cache else empty_lookup,
            ip,
            name,
            cached_or_unknown,
        )
    addresses = df.selectExpr(f"{quoted(ip)} AS ip").where("ip IS NOT NULL").distinct()
    if cache is None:
        countries = checkpoint(resolver(addresses).selectExpr("ip", "country_code"))
    else:
        cache.fill(addresses, resolver)
        countries = cache.countries()
    return _join_countries(df, countries, ip, name, "_country")


def add_cached_country(
    df: DataFrame,
    countries: DataFrame,
    keep_nulls: bool = False,
    ip: str = "client",
    name: str = "country_code",
) -> DataFrame:
    """Add a country code column by joining a table of `ip` and `country_code`, without calling a resolver.

    Unmatched addresses become `Unknown`. So do addresses with a null entry, unless `keep_nulls` is set.
    """
    is_known = "_cached" if keep_nulls else "_country IS NOT NULL"
    return _join_countries(
        df, countries, ip, name, f"IF({is_known}, _country, '{UNKNOWN}')"
    )


def add_country_to_aggregates(aggregates: DataFrame, countries: DataFrame) -> DataFrame:
    """Like `add_cached_country`, but for aggregates such as sessions, which have little skew on `client`."""
    joined = aggregates.join(
        countries.selectExpr("ip AS client", "country_code"), "client", "left"
    )
    return joined.selectExpr(
        *aggregates.columns, f"coalesce(country_code, '{UNKNOWN}') AS country_code"
    )


def resolve_cache_misses(
    requests: DataFrame, countries: DataFrame, resolver: Resolver
) -> DataFrame:
    """Eagerly resolve each client missing from `countries` once, returning `ip`, `num_requests` and the result."""
    addresses = requests.groupBy(*aliased_columns(ip="client")).agg(
        *aliased_columns(num_requests="count(*)")
    )
    return checkpoint(resolver(addresses.join(countries, "ip", "left_anti")))


def count_lookups_per_file(requests: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute lookups, hit rate and cumulative cache size per `log_file`, assuming files are enriched in name order."""
    ip_counts = checkpoint(
        requests.groupBy("log_file", *aliased_columns(ip="client")).agg(
            *aliased_columns(requests="count(*)")
        )
    )
    cache_misses = (
        ip_counts.groupBy("ip")
        .agg(*aliased_columns(log_file="min(log_file)"))
        .join(countries, "ip", "left_anti")
    )
    per_file = (
        ip_counts.selectExpr("log_file", "requests", "1 AS addresses", "0 AS lookups")
        .union(cache_misses.selectExpr("log_file", "0", "0", "1"))
        .groupBy("log_file")
        .agg(
            *aliased_columns(
                num_requests="sum(requests)",
                addresses="sum(addresses)",
                lookups="sum(lookups)",
            )
        )
    )
    # The unpartitioned window is safe: its input is one row per file, regardless of file size.
    return per_file.selectExpr(
        "*",
        "(num_requests - lookups) / num_requests AS hit_rate",
        f"{countries.count()} + sum(lookups) OVER (ORDER BY log_file) AS cache_size",
    )


def _join_countries(
    df: DataFrame, countries: DataFrame, ip: str, name: str, country_expr: str
) -> DataFrame:
    lookup = countries.selectExpr(
        f"ip AS {quoted(ip)}", "country_code AS _country", "true AS _cached"
    )
    other_columns = [quoted(column) for column in df.columns if column != name]
    salt_expr = "seq" if "seq" in df.columns else ", ".join(other_columns)
    return lookup_join(df, lookup, [ip], spread_by=salt_expr).selectExpr(
        *other_columns, f"{country_expr} AS {quoted(name)}"
    )
