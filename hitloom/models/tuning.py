"""Hyperparameter tuning with k-fold cross-validation."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from hitloom.models.classifier import Classifier, Examples
from hitloom.session import run_concurrently


class _Trial(NamedTuple):
    setting_no: int
    fold: int
    params: str
    test_rows: int
    correct: int


def cross_validate(
    examples: Examples,
    num_folds: int,
    estimator_cls: type[Estimator],
    param_grid: Sequence[Mapping[str, Any]],
) -> tuple[Classifier, DataFrame]:
    """Evaluate each parameter set on each fold, then refit the best one on all examples.

    An example's `part` is its 0-based fold. Derive it from the client to avoid leaking clients between
    the training and test sets. The scaling, encoding and model are all fitted without the held-out fold.
    The parameter set with the most correct predictions is selected, with ties going to the first.

    Returns:
        The final classifier, and a report with one row per parameter set and fold.
    """
    spark = examples.counts.sparkSession
    fold_sizes = dict(
        examples.counts.groupBy("part").sum("copies").limit(num_folds + 1).collect()
    )
    if not set(fold_sizes) <= set(range(num_folds)):
        raise ValueError(
            f"every example's part must be a fold from 0 to {num_folds - 1}"
        )
    example_count = sum(fold_sizes.values())

    def run_trial(setting_no: int, fold: int) -> _Trial:
        params = param_grid[setting_no - 1]
        test_rows = fold_sizes.get(fold, 0)
        correct = 0
        if 0 < test_rows < example_count:
            classifier = Classifier.train(
                examples.where(f"part != {fold}"),
                estimator_cls(**params),
                balance=False,
            )
            predictions_df = classifier.test(examples.where(f"part = {fold}"))
            [[correct]] = predictions_df.selectExpr(
                "sum(IF(prediction = label, copies, 0))"
            ).collect()
        params_str = ", ".join(f"{name}={value}" for name, value in params.items())
        return _Trial(
            setting_no,
            fold,
            f"{estimator_cls.__name__}({params_str})",
            test_rows,
            correct,
        )

    setting_nos = range(1, len(param_grid) + 1)
    trials = run_concurrently(
        spark,
        *(
            partial(run_trial, setting_no, fold)
            for setting_no in setting_nos
            for fold in range(num_folds)
        ),
    )
    best_setting_no = max(
        setting_nos,
        key=lambda setting_no: sum(
            trial.correct for trial in trials if trial.setting_no == setting_no
        ),
    )
    report_df = spark.createDataFrame(
        pa.Table.from_pylist([trial._asdict() for trial in trials])
    ).selectExpr(
        "CAST(setting_no AS INT)",
        "CAST(fold AS INT)",
        "params",
        f"{example_count} - test_rows AS train_rows",
        "test_rows",
        "correct",
        "try_divide(correct, test_rows) AS accuracy",
        f"setting_no = {best_setting_no} AS chosen",
    )
    return (
        Classifier.train_on_any(
            examples, estimator_cls(**param_grid[best_setting_no - 1]), balance=False
        ),
        report_df,
    )
