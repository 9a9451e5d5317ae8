"""Classification, clustering and anomaly scoring queries.

Holdout splits and cross-validation folds of labelled data are keyed on `label_id`, so a client's rows stay in one split.
"""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession

from hitloom.functions.http import IS_HTTP_ERROR
from hitloom.models import unsupervised
from hitloom.models.classifier import Classifier, Examples, train_and_evaluate
from hitloom.models.traffic_features import (
    REQUEST_ONLY_FEATURES,
    SESSION_FEATURES,
    compute_session_metrics,
)
from hitloom.models.tuning import cross_validate
from hitloom.operators.joins import lookup_join
from hitloom.queries.inputs import (
    load_new_requests,
    build_request_examples,
    train_and_reload_classifier,
    stored_requests,
    load_latest_labels,
)
from hitloom.scratch import checkpoint, new_scratch_path

logger = logging.getLogger(__name__)

HOLDOUT_PREDICATE = "coalesce(label_id % 5 = 0, false)"
NUM_FOLDS = 3
PARAM_GRID = tuple(
    {"regParam": reg_param, "maxIter": 15} for reg_param in (0.001, 0.01, 0.1, 1.0)
)


def model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a human/crawler/scanner request classifier and return its confusion matrix."""
    _, confusion_matrix = train_and_evaluate(
        build_request_examples(spark, data_dir, part=HOLDOUT_PREDICATE)
    )
    return confusion_matrix


def model_save_load_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the request store, save and reload it, then classify every request in the new log."""
    predictions = train_and_reload_classifier(spark, data_dir).predict(
        load_new_requests(spark, data_dir)
    )
    labelled_predictions = lookup_join(
        predictions, load_latest_labels(spark, data_dir), ["client"]
    )
    return labelled_predictions.select(
        "seq", "client", "label", "prediction", "probability"
    )


def model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate four regularisation strengths for the request classifier and save the best model."""
    examples = build_request_examples(
        spark, data_dir, part=f"pmod(label_id, {NUM_FOLDS})"
    )
    best_model, report = cross_validate(
        examples, NUM_FOLDS, LogisticRegression, PARAM_GRID
    )
    best_model.save(spark, new_scratch_path(spark, "models"), "tuned-requests")
    return report


def failed_request_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict HTTP errors from request-only features on a 20% holdout of the request store."""
    requests = stored_requests(spark, data_dir)
    holdout_predicate = "seq % 5 = 0"
    classifier, confusion_matrix = train_and_evaluate(
        Examples.of(
            requests, IS_HTTP_ERROR, REQUEST_ONLY_FEATURES, part=holdout_predicate
        ),
        balance=False,
    )
    for row in confusion_matrix.collect():
        logger.info(
            "held out: %d requests with failed=%s were predicted %s",
            row.n,
            row.label,
            row.prediction,
        )
    failure_probability = "IF(prediction = 'true', probability, 1 - probability)"
    predictions = classifier.predict(requests.where(holdout_predicate))
    return predictions.selectExpr(
        "seq",
        f"{IS_HTTP_ERROR} AS failed",
        f"{failure_probability} AS probability",
        f"{failure_probability} > 0.5 AS prediction",
    )


def session_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify sessions as human, crawler or scanner from behavioural features."""
    session_metrics = compute_session_metrics(stored_requests(spark, data_dir))
    sessions = checkpoint(
        session_metrics.join(load_latest_labels(spark, data_dir), "client", "left")
    )
    classifier = Classifier.train_on_any(
        Examples.of(
            sessions.where(f"NOT {HOLDOUT_PREDICATE}"), "label", SESSION_FEATURES
        )
    )
    classifier.save(spark, new_scratch_path(spark, "models"), "sessions")
    return classifier.predict(sessions).selectExpr(
        "client",
        "session_start",
        "label",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "prediction",
        "probability",
    )


def session_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sessions into five behavioural clusters without using labels."""
    return unsupervised.cluster_sessions(stored_requests(spark, data_dir))


def session_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per session. The client's label is included but does not affect the score."""
    scores = unsupervised.score_anomalies(stored_requests(spark, data_dir))
    labelled_scores = scores.join(load_latest_labels(spark, data_dir), "client", "left")
    return labelled_scores.select(
        "client", "session_start", "num_requests", "label", "score"
    )
