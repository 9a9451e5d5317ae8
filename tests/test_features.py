"""Tests for cleaning, profiling, scaling and encoding on generic, non-log DataFrames."""

import numpy as np
import pytest

from hitloom.operators import profiling
from hitloom.operators.cleaning import drop_columns, drop_incomplete_rows
from hitloom.operators.features import FittedFeatures, minmax_scale, one_hot_encode
from hitloom.operators.ordering import add_row_index
from tests.comparing import rows_of

NAN = float("nan")


@pytest.fixture
def mixed(frame):
    rows = [
        (1, -10.0, 7.0, "POST"),
        (2, 0.0, 7.0, "POST"),
        (3, 30.0, 7.0, "GET"),
        (4, NAN, None, None),
    ]
    return frame("id long, x double, k double, m string", rows)


@pytest.mark.parametrize("missing", [NAN, None])
def test_null_and_nan_are_treated_as_missing(frame, missing):
    df = frame(
        "`a.1` double, b float, c string",
        [(1.0, 4.0, ""), (2.0, missing, "NaN"), (missing, 6.0, "-")],
    )
    assert rows_of(drop_incomplete_rows(df)) == [(1.0, 4.0, "")]
    assert rows_of(add_row_index(drop_incomplete_rows(df), ["b"])) == [
        (1.0, 4.0, "", 0)
    ]
    assert rows_of(profiling.missing_value_report(df)) == [
        ("a.1", 1, 33.33),
        ("b", 1, 33.33),
        ("c", 0, 0.0),
    ]


def test_missing_percentage_rounds_half_to_even(spark):
    assert rows_of(
        profiling.missing_value_report(spark.range(32).selectExpr("nullif(id, 0) AS x"))
    ) == [("x", 1, 3.12)]


def test_invalid_arguments_raise_errors(mixed):
    assert drop_columns(mixed, "x", "m").columns == ["id", "k"]
    with pytest.raises(KeyError, match="no such column: X"):
        drop_columns(mixed, "X")
    with pytest.raises(TypeError):
        drop_incomplete_rows([(1, 2)])
    with pytest.raises(TypeError):
        minmax_scale(mixed, ["m"])


def test_describe_matches_numpy(frame):
    rng = np.random.default_rng(5)
    continuous = rng.normal(1e9, 3, 500)
    discrete = rng.choice([0, 0, 0, 1, 4], 500)
    rows = [
        (x, int(y), 2.5 if i == 0 else NAN, None, "text")
        for i, (x, y) in enumerate(zip(continuous, discrete))
    ]
    summary_df = profiling.describe(
        frame("spread double, tied int, single double, empty long, text string", rows)
    )
    stats_by_column = {name: stats for name, *stats in rows_of(summary_df)}

    assert set(stats_by_column) == {"spread", "tied", "single", "empty"}
    for name, values in (("spread", continuous), ("tied", discrete)):
        assert stats_by_column[name][:3] == pytest.approx(
            [500, values.mean(), values.std(ddof=1)], rel=1e-9
        )
        assert stats_by_column[name][3:] == pytest.approx(
            np.percentile(values, [0, 25, 50, 75, 100]), rel=1e-15
        )
    assert stats_by_column["single"] == [1, 2.5, None, 2.5, 2.5, 2.5, 2.5, 2.5]
    assert stats_by_column["empty"] == [0] + [None] * 7


def test_correlations_use_pairwise_complete_rows(frame):
    rows = [
        (2.0, 1, 0.1),
        (4.0, 2, 0.1),
        (6.0, 3, 0.1),
        (NAN, 9, None),
        (None, None, 5.0),
    ]
    correlations_df = profiling.correlations(frame("b double, a long, c double", rows))
    assert rows_of(correlations_df) == [
        ("a", "b", 3, pytest.approx(1)),
        ("a", "c", 3, None),
        ("b", "c", 3, None),
    ]


def test_minmax_scale(mixed):
    scaled_df = minmax_scale(mixed, ["k", "x"])
    assert scaled_df.dtypes == [
        ("k", "double"),
        ("x", "double"),
        ("id", "bigint"),
        ("m", "string"),
    ]
    assert rows_of(scaled_df, "id", "x", "k") == [
        (1, 0, 0),
        (2, 0.25, 0),
        (3, 1, 0),
        (4, None, None),
    ]


def test_minmax_scale_handles_extreme_values_and_all_null_columns(frame):
    df = frame(
        "wide double, empty long", [(-1.5e308, None), (0.0, None), (1.5e308, None)]
    )
    assert rows_of(minmax_scale(df, df.columns)) == [(0, None), (0.5, None), (1, None)]


def test_one_hot_encode(mixed):
    encoded_df = one_hot_encode(mixed, ["m"])
    assert encoded_df.columns == ["m_GET", "m_POST", "m_nan", "id", "x", "k"]
    assert rows_of(encoded_df, "id", *encoded_df.columns[:3]) == [
        (1, 0, 1, 0),
        (2, 0, 1, 0),
        (3, 1, 0, 0),
        (4, 0, 0, 1),
    ]


def test_numeric_categories_are_encoded_in_numeric_order(frame):
    encoded_df = one_hot_encode(
        frame("n int, x double", [(10, NAN), (9, 0.5), (None, 0.5)]), ["x", "n"]
    )
    assert encoded_df.columns == ["x_0.5", "x_nan", "n_9", "n_10", "n_nan"]
    assert rows_of(encoded_df) == [(0, 1, 0, 1, 0), (1, 0, 0, 0, 1), (1, 0, 1, 0, 0)]


def test_one_hot_encode_resolves_column_name_collisions(frame):
    values = ["${env:HOME}", "A", "a", "a_2", "id", "it's a.b`c\\", "nan", None]
    encoded_df = one_hot_encode(
        frame("c_id long, c string", list(enumerate(values))), ["c"]
    )
    expected_columns = [
        "c_${env:HOME}",
        "c_A",
        "c_a_3",
        "c_a_2",
        "c_id_2",
        "c_it's a.b`c\\",
        "c_nan",
        "c_nan_2",
        "c_id",
    ]
    assert encoded_df.columns == expected_columns
    assert all(
        row[:-1] == tuple(float(i == row[-1]) for i in range(8))
        for row in rows_of(encoded_df)
    )
    assert rows_of(profiling.profile(encoded_df), "column_no", "column_name") == list(
        enumerate(expected_columns, 1)
    )


def test_reloaded_fitted_features_transform_new_rows(spark, frame, mixed, tmp_path):
    path = str(tmp_path / "fit")
    fitted = FittedFeatures.fit(mixed, scale=["x", "k"], encode=["m"])
    fitted.save(spark, path)
    loaded = FittedFeatures.load(spark, path)
    assert (loaded.bounds, loaded.labels(), loaded.row_count) == (
        fitted.bounds,
        fitted.labels(),
        4,
    )

    new_df = frame(mixed.schema, [(5, 70.0, 9.0, "PUT"), (6, -20.0, 7.0, None)])
    packed_df = loaded.pack(loaded.scale(new_df))
    assert rows_of(
        loaded.pack_encoded(loaded.apply(new_df)), *packed_df.columns
    ) == rows_of(packed_df)
    assert rows_of(
        packed_df, "id", "x", "k", "indicators", "hot_places", "hot_columns"
    ) == [
        (5, 2, 2, [0, 0, 0], [None], [None]),
        (6, -0.25, 0, [0, 0, 1], [2], ["m_nan"]),
    ]


def test_encodes_high_cardinality_columns(spark, no_broadcasts, monkeypatch):
    monkeypatch.setattr("hitloom.operators.categories._BROADCAST_BYTES", 1_000)
    df = spark.range(150_000).selectExpr(
        "id AS seq", "IF(id < 120000, id, NULL) AS code", "id % 2 AS parity"
    )
    fitted = FittedFeatures.fit(df, encode=["code", "parity"])
    expected_sql = "array(int(least(seq, 120000)), int(120001 + seq % 2))"
    assert fitted.categories.width == 120_003
    assert rows_of(
        fitted.pack(df), f"count_if(hot_places = {expected_sql})", "count(*)"
    ) == [(150_000, 150_000)]


def test_profile_encoded_matches_profile_of_wide_table(mixed):
    fitted = FittedFeatures.fit(mixed, encode=["m"])
    expected = rows_of(profiling.profile(fitted.encode(mixed)))
    assert rows_of(profiling.profile_encoded(mixed, fitted.categories, 4)) == list(
        map(pytest.approx, expected)
    )
