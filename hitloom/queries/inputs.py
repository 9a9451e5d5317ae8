"""Input loaders and setup helpers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from hitloom.geo.cache import CountryCache
from hitloom.geo.resolvers import ReplayResolver
from hitloom.models.classifier import Classifier, Examples
from hitloom.models.traffic_features import REQUEST_FEATURES, get_latest_labels
from hitloom.operators.parsing import parse_lines
from hitloom.scratch import new_scratch_path
from hitloom.sources.datasets import load
from hitloom.sources.stores import open_request_store
from hitloom.sources.tables import Table


def stored_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "stored_requests")


def load_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "access_log")


def load_new_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log awaiting ingestion, dropping malformed lines."""
    return parse_lines(load_log_lines(spark, data_dir))


def cached_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "geo_cache")


def load_latest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_labels(load(spark, data_dir, "client_labels"))


def recorded_service(spark: SparkSession, data_dir: str) -> ReplayResolver:
    return ReplayResolver(load(spark, data_dir, "geo_replies"))


def working_cache(spark: SparkSession, data_dir: str, buckets: int = 1) -> CountryCache:
    """Create a writable scratch copy of the country cache. Full scans do not benefit from `buckets`."""
    cache = CountryCache(spark, new_scratch_path(spark, "country-cache"), buckets)
    cache.add(cached_countries(spark, data_dir))
    return cache


def copy_request_store(spark: SparkSession, data_dir: str) -> Table:
    """Create a writable scratch copy of the request store."""
    store = open_request_store(spark, new_scratch_path(spark, "requests"))
    store.append(stored_requests(spark, data_dir))
    return store


def build_request_examples(
    spark: SparkSession, data_dir: str, part: str = "0"
) -> Examples:
    """Build training examples from the stored requests of labelled clients."""
    return Examples.of(
        stored_requests(spark, data_dir),
        "label",
        REQUEST_FEATURES,
        part,
        load_latest_labels(spark, data_dir),
    )


def train_and_reload_classifier(spark: SparkSession, data_dir: str) -> Classifier:
    """Train a classifier on all request examples, save it, and return the reloaded model."""
    model_dir = new_scratch_path(spark, "models")
    Classifier.train_on_any(build_request_examples(spark, data_dir)).save(
        spark, model_dir, "requests"
    )
    return Classifier.load(spark, model_dir, "requests")
