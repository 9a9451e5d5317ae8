"""Train, evaluate, save, load and apply a classifier on any DataFrame."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.ml import Estimator, Model, classification
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.folders import read_text_file, write_text_file
from hitloom.functions.sql import (
    aliased_exprs,
    aliased_columns,
    number,
    quoted,
    text,
    string_array_literal,
)
from hitloom.operators.features import FittedFeatures
from hitloom.scratch import checkpoint

# Imputed for null numeric features; scaled training values lie within [0, 1].
_MISSING = "-1D"
_COLUMN_PARAMS = {
    "featuresCol": "_vector",
    "labelCol": "_label_no",
    "weightCol": "_weight",
    "predictionCol": "_predicted",
    "probabilityCol": "_chances",
    "rawPredictionCol": "",
}


@dataclass(frozen=True)
class FeatureSpec:
    """Model features as named SQL expressions. `numeric` features are scaled and `categorical` ones are encoded."""

    numeric: Mapping[str, str] = field(default_factory=dict)
    categorical: Mapping[str, str] = field(default_factory=dict)

    @property
    def numeric_columns(self) -> list[str]:
        return [f"feature_{name}" for name in self.numeric]

    @property
    def categorical_columns(self) -> list[str]:
        return [f"feature_{name}" for name in self.categorical]

    def expressions(self) -> dict[str, str]:
        exprs = [
            *(f"CAST({expr} AS DOUBLE)" for expr in self.numeric.values()),
            *self.categorical.values(),
        ]
        return dict(zip(self.numeric_columns + self.categorical_columns, exprs))


@dataclass(frozen=True)
class Examples:
    """Labelled rows aggregated by label, split and feature values, with the row count in `copies`.

    The counts are used as sample weights. With low-cardinality features, one pass reduces billions
    of requests to thousands of rows, and training iterates only over those.
    """

    counts: DataFrame
    features: FeatureSpec

    @classmethod
    def of(
        cls,
        df: DataFrame,
        label: str,
        features: FeatureSpec,
        part: str = "0",
        labels_df: DataFrame | None = None,
    ) -> Examples:
        """Build examples from the rows whose `label` expression is not null. The `part` expression assigns the split.

        If `labels_df` is given, both expressions refer to it instead, and it is joined on the columns it shares
        with `df`. Rows are pre-aggregated before the join, so their raw text is never shuffled.
        """
        if labels_df is None:
            weighted_df = df.selectExpr(
                "*", *aliased_exprs(**features.expressions(), _copies="1")
            )
        else:
            join_keys = [name for name in labels_df.columns if name in df.columns]
            aggregated_df = df.groupBy(
                *join_keys, *aliased_columns(**features.expressions())
            ).agg(*aliased_columns(_copies="count(*)"))
            weighted_df = aggregated_df.join(labels_df, join_keys)
        group_cols = [
            *aliased_columns(label=f"CAST({label} AS STRING)", part=part),
            *features.expressions(),
        ]
        counts = (
            weighted_df.where(f"({label}) IS NOT NULL")
            .groupBy(*group_cols)
            .agg(*aliased_columns(copies="sum(_copies)"))
        )
        return cls(checkpoint(counts), features)

    def where(self, condition: str) -> Examples:
        """Filter the examples by a condition on `part`."""
        return replace(self, counts=self.counts.where(condition))

    def label_sizes(self, condition: str = "true") -> dict[str, int]:
        """Count each label's examples that match a condition on `part`, sorted by label."""
        return dict(
            sorted(
                self.counts.groupBy("label")
                .agg(F.expr(f"sum(IF({condition}, copies, 0))"))
                .collect()
            )
        )


@dataclass(frozen=True)
class Classifier:
    """A fitted model with everything needed to score new rows: features, scaling bounds, categories and labels.

    A classifier trained on no examples has no labels and no model, and predicts null.
    """

    features: FeatureSpec
    fitted: FittedFeatures
    labels: Sequence[str]
    model: Model | None

    @classmethod
    def train(
        cls,
        examples: Examples,
        estimator: Estimator | None = None,
        balance: bool = True,
    ) -> Classifier:
        """Fit the scaling, encoding and model using only `examples`.

        Args:
            estimator: Any probabilistic classifier from `pyspark.ml.classification` that supports
                sample weights, with its hyperparameters set. Defaults to logistic regression.
            balance: Give each class the same total weight, so that rare classes are not ignored.
        """
        classifier = cls.train_on_any(examples, estimator, balance)
        if not classifier.labels:
            raise ValueError("there are no labelled examples to train on")
        return classifier

    @classmethod
    def train_on_any(
        cls,
        examples: Examples,
        estimator: Estimator | None = None,
        balance: bool = True,
    ) -> Classifier:
        """Like `train`, but allow empty input so that a scheduled job does not fail on a day without data."""
        return cls._fit(examples, examples.label_sizes(), estimator, balance)

    @classmethod
    def _fit(
        cls,
        examples: Examples,
        label_counts: Mapping[str, int],
        estimator: Estimator | None,
        balance: bool,
    ) -> Classifier:
        label_counts, features = {
            label: count for label, count in label_counts.items() if count
        }, examples.features
        fitted = FittedFeatures.fit(
            examples.counts, features.numeric_columns, features.categorical_columns
        )
        if not label_counts:
            return cls(features, fitted, [], None)

        mean_count = sum(label_counts.values()) / len(label_counts)
        class_weights = ", ".join(
            number(mean_count / count if balance else 1)
            for count in label_counts.values()
        )
        train_df = _add_feature_vector(examples.counts, fitted).selectExpr(
            "_vector",
            f"CAST(array_position({string_array_literal(label_counts)}, label) - 1 AS INT) AS _label_no",
            f"copies * array({class_weights})[_label_no] AS _weight",
        )
        estimator = estimator or classification.LogisticRegression(
            maxIter=25, regParam=0.001, tol=1e-4
        )
        model = estimator.fit(
            train_df,
            {
                estimator.getParam(name): column
                for name, column in _COLUMN_PARAMS.items()
            },
        )
        return cls(features, fitted, list(label_counts), _drop_training_summary(model))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the most likely label as `prediction`, with its `probability`. Supports streaming DataFrames."""
        scored_df = self._score(
            df.selectExpr("*", *aliased_exprs(**self.features.expressions()))
        )
        return scored_df.selectExpr(
            *map(quoted, df.columns), "prediction", "probability"
        )

    def test(self, examples: Examples) -> DataFrame:
        """Score the examples and return their `label`, `part`, `copies` and `prediction`."""
        return self._score(examples.counts).selectExpr(
            "label", "part", "copies", "prediction"
        )

    def save(self, spark: SparkSession, directory: str, name: str) -> str:
        """Save the classifier to `directory/name`, which must not exist yet, and return the path."""
        path = f"{directory}/{name}"
        self.fitted.save(spark, f"{path}/fitted_features")
        if self.model:
            self.model.write().save(f"{path}/model")
        # Write the metadata last so that an incomplete save cannot be loaded.
        model_class = self.model and type(self.model).__name__
        metadata = {
            "features": asdict(self.features),
            "labels": self.labels,
            "model": model_class,
        }
        write_text_file(
            spark, f"{path}/classifier.json", json.dumps(metadata, indent=1)
        )
        return path

    @classmethod
    def load(cls, spark: SparkSession, directory: str, name: str) -> Classifier:
        """Load a classifier written by `save`. The training data is not needed."""
        path = f"{directory}/{name}"
        metadata = json.loads(read_text_file(spark, f"{path}/classifier.json"))
        return cls(
            FeatureSpec(**metadata["features"]),
            FittedFeatures.load(spark, f"{path}/fitted_features"),
            metadata["labels"],
            metadata["model"]
            and getattr(classification, metadata["model"]).load(f"{path}/model"),
        )

    def _score(self, features_df: DataFrame) -> DataFrame:
        if not self.model:
            return features_df.selectExpr(
                "*", *aliased_exprs(probability=number(None), prediction=text(None))
            )
        scored_df = self.model.transform(_add_feature_vector(features_df, self.fitted))
        return scored_df.withColumn(
            "_chances", vector_to_array(F.expr("_chances"))
        ).selectExpr(
            "*",
            "array_max(_chances) AS probability",
            f"get({string_array_literal(self.labels)}, CAST(array_position(_chances, probability) - 1 AS INT)) AS prediction",
        )


def train_and_evaluate(
    examples: Examples, estimator: Estimator | None = None, balance: bool = True
) -> tuple[Classifier, DataFrame]:
    """Hold out the examples whose `part` is true, train on the rest, and return the model and confusion matrix."""
    train_condition = "part IS NOT TRUE"
    label_counts = examples.label_sizes(train_condition)
    classifier = Classifier._fit(
        examples.where(train_condition), label_counts, estimator, balance
    )
    return classifier, confusion_matrix(
        classifier.test(examples.where("part")), list(label_counts)
    )


def confusion_matrix(predictions_df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return the count `n` and `label_total` for every (`label`, `prediction`) pair of `labels`, including zeros."""
    labels_expr = string_array_literal(labels)
    zero_counts_df = predictions_df.sparkSession.sql(
        f"SELECT explode({labels_expr}) AS label, 0L AS copies"
    )
    return (
        predictions_df.unionByName(
            zero_counts_df.selectExpr("*", f"explode({labels_expr}) AS prediction"),
            allowMissingColumns=True,
        )
        .groupBy("label", "prediction")
        .agg(*aliased_columns(n="sum(copies)"))
        .selectExpr("*", "sum(n) OVER (PARTITION BY label) AS label_total")
        .where("prediction IS NOT NULL")
    )


def _add_feature_vector(features_df: DataFrame, fitted: FittedFeatures) -> DataFrame:
    numeric_exprs = ", ".join(
        f"coalesce({quoted(name)}, {_MISSING})" for name in fitted.bounds
    )
    feature_array = F.expr(f"concat(indicators, array({numeric_exprs}))")
    return fitted.pack(fitted.scale(features_df)).withColumn(
        "_vector", array_to_vector(feature_array)
    )


def _drop_training_summary(model: Model) -> Model:
    """Drop the training summary, which would otherwise be serialised with every scoring task.

    It references the SparkSession, and in Spark 4.1 a session that has used `observe` cannot be serialised.
    """
    if getattr(model, "hasSummary", False):
        model._call_java("setSummary", SparkSession.active()._jvm.scala.Option.empty())
    return model
