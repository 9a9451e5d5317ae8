"""Tests for the model lifecycle and each model's quality on holdout data."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import Observation
from pyspark.sql import functions as F

from hitloom.models.classifier import (
    Classifier,
    Examples,
    FeatureSpec,
    train_and_evaluate,
)
from hitloom.plans.feature_table import SCALED_COLUMNS, JobSettings, build_feature_table
from hitloom.queries import models, streams
from hitloom.queries import shared_sql as sql
from hitloom.queries.inputs import stored_requests
from tests.comparing import connect, rows_of, fetch_sql_rows

SHAPE_FEATURES = FeatureSpec(numeric={"size": "size"}, categorical={"colour": "colour"})
SCHEMA = "id long, size double, colour string, kind string"
LATEST_LABELS_SQL = """(
    SELECT client, arg_max(label, label_id) AS label, max(label_id) AS label_id
    FROM client_labels WHERE label IS NOT NULL GROUP BY client)"""
LABELLED_REQUESTS_SQL = f"stored_requests JOIN {LATEST_LABELS_SQL} USING (client)"


@pytest.fixture
def shapes(frame):
    return frame(
        SCHEMA,
        [
            (n, float(n % 5), *(("red", "apple") if n % 4 else ("blue", "plum")))
            for n in range(40)
        ],
    )


def mean_recall(pairs: list[tuple]) -> float:
    outcomes_by_label = defaultdict(list)
    for label, prediction in pairs:
        outcomes_by_label[label].append(label == prediction)
    return np.mean(
        [
            np.mean(outcomes)
            for label, outcomes in outcomes_by_label.items()
            if label is not None
        ]
    )


def compute_pairwise_auc(
    positive_scores: list[float], negative_scores: list[float]
) -> float:
    return (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2


@pytest.mark.parametrize(
    "make_estimator", [lambda: None, lambda: DecisionTreeClassifier(maxDepth=2)]
)
def test_save_and_load_preserves_predictions(
    spark, frame, shapes, tmp_path, make_estimator
):
    trained_model = Classifier.train(
        Examples.of(shapes, "kind", SHAPE_FEATURES), make_estimator()
    )
    assert trained_model.save(spark, str(tmp_path), "fruit") == str(tmp_path / "fruit")
    loaded_model = Classifier.load(spark, str(tmp_path), "fruit")

    input_df = frame(
        SCHEMA,
        [
            (1, 2.0, "red"),
            (2, None, "blue"),
            (3, 1e9, "unseen"),
            (4, float("nan"), None),
        ],
    ).drop("kind")
    predictions = rows_of(
        loaded_model.predict(input_df), "id", "prediction", "probability"
    )
    assert predictions == rows_of(
        trained_model.predict(input_df), "id", "prediction", "probability"
    )
    assert [prediction for _, prediction, _ in predictions[:2]] == ["apple", "plum"]
    assert all(0.5 <= probability <= 1 for _, _, probability in predictions)
    with pytest.raises(FileNotFoundError):
        Classifier.load(spark, str(tmp_path), "vegetables")


def test_holdout_rows_do_not_leak_into_model_or_encoding(frame, shapes):
    holdout_df = frame(
        SCHEMA,
        [(-1, 1.0, "red", "plum"), (-2, 1.0, "red", "plum"), (-3, 1.0, "blue", "fig")],
    )
    unlabelled_df = frame(SCHEMA, [(99, 500.0, "green", None)])
    examples = Examples.of(
        shapes.union(holdout_df).union(unlabelled_df),
        "kind",
        SHAPE_FEATURES,
        part="id < 0",
    )
    classifier, confusion_matrix = train_and_evaluate(examples)
    assert classifier.labels == ["apple", "plum"]
    assert classifier.fitted.bounds == {"feature_size": [0, 4]}
    cells = rows_of(confusion_matrix)
    assert len(cells) == 9
    assert [cell for cell in cells if cell[2]] == [
        ("fig", "plum", 1, 1),
        ("plum", "apple", 2, 2),
    ]


def test_training_accepts_single_class_and_raises_without_labels(shapes):
    classifier = Classifier.train(Examples.of(shapes, "'same'", SHAPE_FEATURES))
    assert set(rows_of(classifier.predict(shapes), "prediction", "probability")) == {
        ("same", 1)
    }
    with pytest.raises(ValueError, match="no labelled examples"):
        Classifier.train(Examples.of(shapes, "NULL", SHAPE_FEATURES))


@pytest.mark.parametrize(
    "query",
    [
        models.model_train,
        models.model_save_load_predict,
        models.failed_request_classifier,
        models.session_classifier,
        streams.stream_scoring,
    ],
)
def test_classifiers_return_no_rows_for_empty_tables(spark, empty_site, query):
    assert rows_of(query(spark, empty_site)) == []


def test_tuning_on_empty_tables_reports_every_trial(spark, empty_site):
    trials = rows_of(
        models.model_tuning(spark, empty_site),
        "setting_no",
        "fold",
        "test_rows",
        "accuracy",
        "chosen",
    )
    assert trials == [
        (setting, fold, 0, None, setting == 1)
        for setting in (1, 2, 3, 4)
        for fold in range(3)
    ]


def test_supports_high_cardinality_labels(spark):
    assert (
        len(
            Examples.of(
                spark.range(1_500), "id", FeatureSpec(numeric={"id": "id"})
            ).label_sizes()
        )
        == 1_500
    )


def test_scoring_works_in_spark_session_with_observed_metrics(shapes):
    shapes.observe(Observation(), F.count("*")).collect()
    assert (
        len(
            Classifier.train(Examples.of(shapes, "kind", SHAPE_FEATURES))
            .predict(shapes.repartition(2))
            .collect()
        )
        == 40
    )


def test_trains_on_wide_feature_table(spark, small_site):
    feature_table = build_feature_table(
        stored_requests(spark, small_site), JobSettings()
    )
    features = FeatureSpec(
        numeric={
            name: name for name in [*feature_table.fitted.labels(), *SCALED_COLUMNS]
        }
    )
    _, confusion_matrix = train_and_evaluate(
        Examples.of(feature_table.rows, "method_GET = 1", features, part="seq % 5 = 0")
    )
    assert [n == total > 0 for _, _, n, total in rows_of(confusion_matrix)] == [
        True,
        False,
        False,
        True,
    ]


def test_request_classifier(spark, medium_site):
    confusion_matrix = rows_of(models.model_train(spark, medium_site))
    totals_sql = f"SELECT label, count(*) FILTER (label_id % 5 = 0) FROM {LABELLED_REQUESTS_SQL} GROUP BY label"
    for label, total in fetch_sql_rows(medium_site, totals_sql):
        label_cells = [cell for cell in confusion_matrix if cell[0] == label]
        assert len(label_cells) == 3 and {cell[3] for cell in label_cells} == {
            total
        } == {sum(cell[2] for cell in label_cells)}
    assert (
        np.mean(
            [
                n / total
                for label, prediction, n, total in confusion_matrix
                if label == prediction
            ]
        )
        >= 0.6
    )


def test_classifies_every_accepted_line_of_new_log(spark, medium_site):
    predictions = rows_of(models.model_save_load_predict(spark, medium_site))
    lines_sql = f"SELECT seq, client, label FROM {sql.ACCEPTED} LEFT JOIN {LATEST_LABELS_SQL} USING (client) ORDER BY seq"
    assert [row[:3] for row in predictions] == fetch_sql_rows(medium_site, lines_sql)
    assert all(0 <= row[4] <= 1 for row in predictions)
    assert mean_recall([row[2:4] for row in predictions]) >= 0.6


def test_stream_predictions_match_majority_vote_of_batch_predictions(
    spark, medium_site
):
    votes = defaultdict(Counter)
    for _, client, label, prediction, _ in rows_of(
        models.model_save_load_predict(spark, medium_site)
    ):
        votes[client, label][prediction] += 1
    expected = [
        (
            client,
            vote_counts.total(),
            label,
            *max(sorted(vote_counts.items()), key=lambda item: item[1]),
        )
        for (client, label), vote_counts in votes.items()
    ]
    stream_predictions = rows_of(streams.stream_scoring(spark, medium_site))
    assert stream_predictions == sorted(expected)
    assert mean_recall([row[2:4] for row in stream_predictions]) >= 0.6


def test_tuning(spark, medium_site):
    report = models.model_tuning(spark, medium_site).collect()
    fold_counts, label_counts = map(
        Counter,
        zip(
            *fetch_sql_rows(
                medium_site, f"SELECT label_id % 3, label FROM {LABELLED_REQUESTS_SQL}"
            )
        ),
    )
    expected_sizes = [
        (setting, fold, fold_counts.total() - fold_counts[fold], fold_counts[fold])
        for setting in range(1, 5)
        for fold in range(3)
    ]
    assert (
        sorted(
            (row.setting_no, row.fold, row.train_rows, row.test_rows) for row in report
        )
        == expected_sizes
    )
    assert len({row.params for row in report}) == 4

    correct_counts = {
        setting: sum(row.correct for row in report if row.setting_no == setting)
        for setting in (1, 2, 3, 4)
    }
    assert {row.setting_no for row in report if row.chosen} == {
        max(correct_counts, key=correct_counts.get)
    }
    assert max(correct_counts.values()) > max(label_counts.values())


def test_failed_request_classifier(spark, medium_site):
    predictions = rows_of(models.failed_request_classifier(spark, medium_site))
    holdout_sql = "SELECT seq, status[1] IN ('4', '5') FROM stored_requests WHERE seq % 5 = 0 ORDER BY seq"
    assert [row[:2] for row in predictions] == fetch_sql_rows(medium_site, holdout_sql)
    assert all(
        prediction == (probability > 0.5)
        for _, _, probability, prediction in predictions
    )
    assert (
        compute_pairwise_auc(
            *(
                [row[2] for row in predictions if row[1] == failed]
                for failed in (True, False)
            )
        )
        >= 0.7
    )


def test_session_classifier(spark, medium_site):
    predictions = rows_of(models.session_classifier(spark, medium_site))
    expected = connect(medium_site).sql(
        f"""SELECT client, session_start, label, coalesce(label_id % 5 = 0, false)
            FROM {sql.sessions("stored_requests")} LEFT JOIN {LATEST_LABELS_SQL} USING (client) ORDER BY client, session_start"""
    )
    assert [row[:4] for row in predictions] == expected.fetchall()
    assert (
        mean_recall(
            [
                (label, prediction)
                for _, _, label, is_holdout, prediction, _ in predictions
                if is_holdout
            ]
        )
        >= 0.65
    )


def test_session_clusters(spark, medium_site):
    _, _, points, cluster_ids, centroids = map(
        np.array, zip(*rows_of(models.session_clusters(spark, medium_site)))
    )
    raw_features = connect(medium_site).sql(
        f"""SELECT ln(1 + count(*)), ln(1 + date_diff('second', session_start, max(datetime))),
                   {sql.FAILED_COUNT} / count(*), avg((referer IN ('-', ''))::INT)
            FROM {sql.session_steps("stored_requests")} GROUP BY client, session_start ORDER BY client, session_start"""
    )
    raw_features = np.array(raw_features.fetchall())
    assert points == pytest.approx(
        (raw_features - raw_features.min(axis=0)) / np.ptp(raw_features, axis=0)
    )

    assert set(cluster_ids) == set(range(5))
    assigned_sq_distances = ((points - centroids) ** 2).sum(axis=1)
    all_sq_distances = ((points[:, None] - np.unique(centroids, axis=0)) ** 2).sum(
        axis=2
    )
    assert assigned_sq_distances == pytest.approx(all_sq_distances.min(axis=1))
    assert (
        assigned_sq_distances.sum() <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_scanners_have_higher_anomaly_scores_than_humans(spark, medium_site):
    labelled_scores = rows_of(
        models.session_anomaly_scores(spark, medium_site), "label", "score"
    )
    assert np.isfinite([score for _, score in labelled_scores]).all()
    scanner_scores, human_scores = (
        [score for label, score in labelled_scores if label == target]
        for target in ("scanner", "human")
    )
    assert compute_pairwise_auc(scanner_scores, human_scores) >= 0.75


@pytest.mark.parametrize(
    "query",
    [
        models.model_train,
        models.model_save_load_predict,
        models.failed_request_classifier,
        models.session_classifier,
        models.session_clusters,
        models.session_anomaly_scores,
    ],
)
def test_edge_case_rows_produce_no_nulls_or_nans(
    spark, awkward_site, no_broadcasts, query
):
    rows = rows_of(query(spark, awkward_site).drop("label"))
    assert rows and all(
        value is not None and value == value for row in rows for value in row
    )


@pytest.mark.parametrize(
    "query", [models.session_clusters, models.session_anomaly_scores]
)
def test_unsupervised_models_return_no_rows_without_sessions(spark, empty_site, query):
    assert query(spark, empty_site).collect() == []
