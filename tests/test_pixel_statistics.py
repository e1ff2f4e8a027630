"""Tests for pixel statistics on one Parquet row group, which a single task must scan and filter."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import expr, posexplode

from classmill.operators.statistics import position_statistics
from classmill.plans.digits import sql as digit_sql
from classmill.plans.digits.images import NUM_PIXELS
from classmill.plans.digits.pixels import digit_pixel_statistics
from classmill.sources.tables import create_small_dataframe
from tests.support import (
    assert_matches_sql,
    assert_same_table,
    append_input_files,
    get_physical_plan,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def images() -> list[dict]:
    # Synthetic data: random noise, duplicates of one image (a fifth of the rows) and invalid rows.
    noise = np.random.default_rng(0).integers(256, size=(1_200, NUM_PIXELS)).tolist()
    first, tail = noise[0], noise[0][2:]
    malformed = [
        None,
        [],
        tail,
        [0, *first],
        [None, 0, *tail],
        [-1, 300, *tail],
        [-1, None, *tail],
    ]
    rows = [(image_id, image_id % 10, pixels) for image_id, pixels in enumerate(noise)]
    rows += [rows[0]] * 300
    rows += [(1, 1, pixels) for pixels in malformed]
    rows += [(None, label, first) for label in (None, -1, 3, 10)]
    return [
        dict(zip(["image_id", "label", "pixels"], row, strict=True)) for row in rows
    ]


@pytest.fixture(scope="module")
def data_dir(images, tmp_path_factory) -> str:
    return append_input_files(tmp_path_factory.mktemp("images"), "digit_images", images)


def test_counts_duplicate_images_and_excludes_invalid_images(spark, data_dir):
    stats_df = digit_pixel_statistics(spark, data_dir)
    assert collect_sorted_tuples(stats_df.select("images").distinct()) == [(1_502,)]
    assert_matches_sql(stats_df, digit_sql.PIXEL_STATISTICS, data_dir)


@pytest.mark.parametrize("rows", [0, 1_200])
def test_returns_one_row_per_pixel_when_no_images_are_labeled(
    spark, images, tmp_path, rows
):
    unlabeled = [image | {"label": None} for image in images[:rows]]
    stats_df = digit_pixel_statistics(
        spark, append_input_files(tmp_path, "digit_images", unlabeled)
    )
    expected = [(pixel, 0, 0, None, None, None, None) for pixel in range(NUM_PIXELS)]
    assert collect_sorted_tuples(stats_df.drop("pixel_row", "pixel_column")) == expected


def test_validation_short_circuits_after_one_array_scan_for_valid_images(
    spark, data_dir
):
    plan = get_physical_plan(digit_pixel_statistics(spark, data_dir))
    assert re.search(r"CASE WHEN NOT array_contains\(pixels#\d+, -1\) THEN true", plan)


def test_zero_pixels_are_filtered_from_all_aggregates_except_count(spark, data_dir):
    plan = get_physical_plan(digit_pixel_statistics(spark, data_dir))
    (aggregates,) = re.findall(r"Functions \[\d+\]: \[partial_(.*)\]", plan)
    unfiltered = [
        call for call in aggregates.split(", partial_") if "FILTER" not in call
    ]
    assert [call.partition("(")[0] for call in unfiltered] == ["count"]


@pytest.mark.parametrize(
    ("element_type", "arrays"),
    [
        ("int", []),
        ("int", [None, [], [None, None]]),
        ("int", [[0, 5, None]]),
        ("int", [[0, 9, -9], [0, 0, 0], [0, 9, -9], [0, 9, -4]]),
        (
            "int",
            [
                [2**31 - 1, -(2**31), 10**9],
                [2**31 - 1, 0, 10**9 + 1],
                [0, 2**31 - 1, None],
            ],
        ),
        ("tinyint", [[1], [-1, 0], [0, None, 3, 0], None, [0, 2, 4, 0, 7]]),
        ("double", [[0.1, float("nan"), 0.0], [0.1, 0.0, -0.5], [0.1, 1.0, 0.25]]),
    ],
)
def test_position_statistics_match_builtin_aggregates_on_edge_cases(
    spark, element_type, arrays
):
    # The synthetic arrays cover nulls, ragged lengths, and constant, negative and extreme values.
    df = create_small_dataframe(
        spark, ([array] for array in arrays), f"x array<{element_type}>"
    )
    padding_df = create_small_dataframe(
        spark, [([None] * 3,)], f"x array<{element_type}>"
    )
    exploded_df = df.union(padding_df).select(posexplode("x").alias("position", "v"))
    expected_df = exploded_df.groupBy("position").agg(
        expr("count(v) AS rows"),
        expr("count_if(v != 0) AS nonzero"),
        expr("avg(v) AS mean"),
        expr("if(min(v) = max(v), 0, stddev_samp(v)) AS deviation"),
        expr("min(v) AS minimum"),
        expr("max(v) AS maximum"),
    )
    assert_same_table(position_statistics(df, "x", 3).toArrow(), expected_df.toArrow())
