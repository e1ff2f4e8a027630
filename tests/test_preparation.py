"""Tests for cleaning, statistics, scalers and categorical encoding."""

import statistics
from math import inf, nan

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from classmill.operators import categories, cleaning
from classmill.operators.scaling import MeanImputer, MinMaxScaler, StandardScaler
from classmill.operators.statistics import (
    Moments,
    estimate_distinct,
    position_statistics,
)
from classmill.sources.tables import create_small_dataframe
from tests.support import collect_sorted_tuples


class TestCleaning:
    def test_selects_columns_by_position(self, spark):
        df = create_small_dataframe(spark, [], "a int, b int, c int, d int, e int")
        assert cleaning.select_by_position(df, slice(2), -1, 2).columns == [
            "a",
            "b",
            "e",
            "c",
        ]
        assert cleaning.move_label_first(df, skip=2).columns == ["e", "c", "d"]

    def test_drops_rows_only_on_exact_sentinel_match(self, spark):
        rows = [(1, "?", "a"), (2, "a?", " ?"), (3, None, None), (4, None, "?")]
        df = create_small_dataframe(spark, rows, "id int, a string, b string")
        assert collect_sorted_tuples(cleaning.drop_sentinel_rows(df).select("id")) == [
            (2,),
            (3,),
        ]

    def test_drops_rows_with_missing_values(self, spark):
        df = create_small_dataframe(
            spark, [("", nan), (" ", 0.0), (None, None)], "a string, b double"
        )
        for column in df.columns:
            assert collect_sorted_tuples(cleaning.drop_missing_rows(df, column)) == [
                (" ", 0.0)
            ]

    def test_casts_numbers_and_maps_missing_values_to_null(self, spark):
        df = create_small_dataframe(spark, [("7.25", 1), ("", None)], "a string, b int")
        assert collect_sorted_tuples(cleaning.cast_numeric(df, ["a", "b"])) == [
            (None, None),
            (7.25, 1.0),
        ]

    def test_cast_raises_on_non_numeric_string(self, spark):
        with pytest.raises(PySparkException, match="a is not a number: 7d"):
            cleaning.cast_numeric(
                create_small_dataframe(spark, [("7d",)], "a string"), ["a"]
            ).collect()


class TestStatistics:
    @hypothesis_settings(database=None, deadline=None)
    @given(st.lists(st.none() | st.floats(-1e3, 1e3), max_size=30))
    def test_merged_moments_match_full_sample_statistics(self, values):
        merged = Moments()
        for value in values:
            merged = merged.merge(Moments(1) if value is None else Moments(1, 1, value))
        non_null = [value for value in values if value is not None]
        assert (merged.rows, merged.present) == (len(values), len(non_null))
        if len(non_null) > 1:
            imputed = [
                statistics.mean(non_null) if value is None else value
                for value in values
            ]
            assert merged.mean == pytest.approx(statistics.mean(non_null), abs=1e-9)
            assert merged.deviation == pytest.approx(
                statistics.stdev(non_null), abs=1e-9
            )
            assert merged.imputed().deviation == pytest.approx(
                statistics.stdev(imputed), abs=1e-9
            )

    def test_computes_statistics_per_array_position(self, spark):
        df = create_small_dataframe(
            spark, [([0, 7],), ([1, 7],), ([2, 7],)], "x array<int>"
        )
        actual = collect_sorted_tuples(position_statistics(df, "x", 2))
        assert actual == [(0, 3, 2, 1.0, 1.0, 0, 2), (1, 3, 3, 7.0, 0.0, 7, 7)]

    def test_approx_distinct_counts_are_within_tolerance(self, spark):
        df = spark.range(300_000).selectExpr(
            "string(id div 2) AS many",
            "string(id % 3) AS few",
            "if(id > 5, '', NULL) AS none",
        )
        few, many, none = collect_sorted_tuples(estimate_distinct(df, df.columns))
        assert many == ("many", 300_000, pytest.approx(150_000, rel=0.03))
        assert (few, none) == (("few", 300_000, 3), ("none", 0, 0))


class TestScalers:
    def test_imputer_applies_training_mean_to_new_rows(self, spark):
        train_df = create_small_dataframe(
            spark, zip([10.0, None, 20.0, inf]), "x double"
        )
        test_df = create_small_dataframe(spark, zip([nan, 99.0]), "x double")
        assert collect_sorted_tuples(
            MeanImputer.fit(train_df, ["x"]).transform(test_df)
        ) == [(15.0,), (99.0,)]

    def test_imputer_raises_when_all_values_are_missing(self, spark):
        with pytest.raises(ValueError, match="no age is present"):
            MeanImputer.fit(
                create_small_dataframe(spark, zip([None, nan]), "age double"), ["age"]
            )

    def test_standard_scaler_uses_sample_stddev_and_zeroes_constant_columns(
        self, spark
    ):
        df = create_small_dataframe(
            spark, [(1.0, 0.1), (2.0, 0.1), (3.0, 0.1)], "x double, y double"
        )
        scaled_df = StandardScaler.fit(df, ["x", "y"]).transform(df)
        assert collect_sorted_tuples(scaled_df) == [(-1, 0), (0, 0), (1, 0)]

    def test_min_max_scaler_does_not_clip_and_zeroes_constant_and_missing_values(
        self, spark
    ):
        schema = "x double, constant double, empty double"
        train_df = create_small_dataframe(
            spark, [(1.0, 5.0, None), (3.0, 5.0, None)], schema
        )
        test_df = create_small_dataframe(
            spark, [(2.0, 5.0, 1.0), (5.0, 9.0, None), (None, None, 1.0)], schema
        )
        scaled_df = MinMaxScaler.fit(train_df, train_df.columns).transform(test_df)
        assert collect_sorted_tuples(scaled_df) == [(0, 0, 0), (0.5, 0, 0), (2, 0, 0)]


class TestCategories:
    def test_one_hot_encoder_maps_unseen_and_null_values_to_zeros(self, spark):
        train_df = create_small_dataframe(
            spark, zip(["S", "C", None, "Q", "S"]), "port string"
        )
        encoder = categories.OneHotEncoder.fit(train_df, "port")
        test_df = create_small_dataframe(
            spark, zip(["C", "S", "Z", None]), "port string"
        )
        assert encoder.names == ["port_C", "port_Q", "port_S"]
        assert collect_sorted_tuples(encoder.transform(test_df)) == [
            (None, None, [0, 0, 0]),
            ("C", 0, [1, 0, 0]),
            ("S", 2, [0, 0, 1]),
            ("Z", None, [0, 0, 0]),
        ]

    def test_one_hot_encoder_rejects_high_cardinality_column(self, spark, monkeypatch):
        monkeypatch.setattr(categories, "MOST_INDICATORS", 5)
        with pytest.raises(ValueError, match="use a dictionary"):
            categories.OneHotEncoder.fit(
                spark.range(6).select(col("id").cast("string")), "id"
            )

    @pytest.mark.usefixtures("many_slices")
    def test_dictionary_uses_code_point_order_and_maps_unseen_values_to_null(
        self, spark
    ):
        train_df = create_small_dataframe(
            spark, zip(["\U0001f600", "Ａ", "a", "B", None, ""]), "x string"
        )
        test_df = create_small_dataframe(
            spark, enumerate([None, "a", "\U0001f600", "new"]), "id int, x string"
        )
        dictionary = categories.build_dictionary(train_df, ["x"])
        encoded_df = categories.dictionary_encode(test_df, dictionary, ["x"])
        assert collect_sorted_tuples(encoded_df) == [(0, 0), (1, 2), (2, 4), (3, None)]
