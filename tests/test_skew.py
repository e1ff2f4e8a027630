"""Tests for joins and ordering under skew, where a hot key or duplicate row is 1/3 of the data."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, desc, lit, when

from classmill.operators import ordering
from classmill.operators.joins import HotKeys, Lookup, join_one_to_one
from classmill.sources.tables import create_small_dataframe
from tests.support import (
    get_max_partition_size,
    simulate_executor_loss,
    get_physical_plan,
    collect_sorted_tuples,
)

NUM_ROWS = 6_000

pytestmark = pytest.mark.usefixtures("many_slices")


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    """Return skewed rows: a third are duplicates of one row, and another third share its key."""
    rng = random.Random(1)
    keys = [None, *(f"key {i}" for i in range(300))]
    records = [("hot", 5.0)] * (NUM_ROWS // 3)
    records += [("hot", float(rng.randrange(1_500))) for _ in range(NUM_ROWS // 3)]
    records += [
        (rng.choice(keys), float(rng.randrange(9))) for _ in range(NUM_ROWS // 3)
    ]
    return rng.sample(records, NUM_ROWS)


@pytest.fixture
def frame(spark, records):
    return create_small_dataframe(
        spark, records, "key string, value double"
    ).repartition(24)


class TestLookup:
    @pytest.fixture
    def codes(self) -> dict:
        return {"hot": -1, **{f"key {i}": i for i in range(0, 400, 2)}}

    def join(self, spark, frame, codes):
        lookup_df = create_small_dataframe(spark, codes.items(), "key string, code int")
        return Lookup(lookup_df, ["key"]).join(frame)

    def test_small_lookup_is_broadcast(self, spark, frame, records, codes):
        joined_df = self.join(spark, frame, codes)
        assert "BroadcastHashJoin" in get_physical_plan(joined_df)
        assert Counter(collect_sorted_tuples(joined_df)) == Counter(
            (*row, codes.get(row[0])) for row in records
        )

    @pytest.mark.usefixtures("no_broadcast")
    def test_large_lookup_salts_hot_key_across_partitions(
        self, spark, frame, records, codes
    ):
        joined_df = self.join(spark, frame, codes)
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert Counter(collect_sorted_tuples(joined_df)) == Counter(
            (*row, codes.get(row[0])) for row in records
        )
        assert get_max_partition_size(joined_df) < NUM_ROWS / 3

    @pytest.mark.usefixtures("no_broadcast")
    def test_salts_hot_key_from_single_input_partition(self, spark, codes):
        df = spark.range(NUM_ROWS, numPartitions=1).withColumn("key", lit("hot"))
        assert get_max_partition_size(self.join(spark, df, codes)) < NUM_ROWS / 3

    def test_rejects_mismatched_join_key_types(self, spark):
        with pytest.raises(TypeError, match="same type"):
            Lookup(create_small_dataframe(spark, [(1,)], "id int"), ["id"]).join(
                spark.range(1)
            )

    def test_size_estimate_includes_strings_and_arrays(self, spark):
        lookup_df = create_small_dataframe(
            spark, [("k" * 1_000, [0.0] * 1_000)], "key string, x array<double>"
        )
        assert 9_000 < Lookup(lookup_df, ["key"]).size < 9_100

    def test_salts_only_hot_keys(self, spark, frame):
        assert HotKeys.find(frame, ["key"]).salts == [22]
        assert HotKeys.find(spark.range(NUM_ROWS), ["id"]).salts == []
        assert HotKeys.find(spark.range(0), ["id"]).salts == []


class TestAlignRows:
    def test_joins_by_key_regardless_of_row_order(self, spark):
        left_df = create_small_dataframe(
            spark, [(1, "a"), (2, "b")], "id int, x string"
        )
        right_df = create_small_dataframe(
            spark, [(2, "B"), (1, "A")], "id int, y string"
        )
        assert collect_sorted_tuples(join_one_to_one(left_df, right_df, "id")) == [
            (1, "a", "A"),
            (2, "b", "B"),
        ]

    def test_raises_on_unmatched_row(self, spark):
        with pytest.raises(PySparkException, match="only one of the tables has id 2"):
            join_one_to_one(spark.range(2), spark.range(3), "id").collect()


class TestOrdering:
    def test_ranks_are_exact_when_duplicates_span_partitions(
        self, spark, frame, records
    ):
        ranked_df = ordering.rank_in_groups(frame, ["key"], "value", {"rows": lit(1)})
        groups = defaultdict(list)
        for key, value in sorted(records, key=lambda record: record[1]):
            groups[key].append(value)
        expected = (
            (k, value, groups[k].index(value) + 1, len(groups[k]))
            for k, value in records
        )
        simulate_executor_loss(spark)
        assert Counter(collect_sorted_tuples(ranked_df)) == Counter(expected)
        assert get_max_partition_size(ranked_df) < NUM_ROWS / 3

    def test_running_totals_carry_across_partitions(self, frame, records):
        counts_df = frame.groupBy("key", "value").count()
        actual_df = ordering.running_totals(
            counts_df, ["key"], [desc("value")], ["count"]
        )
        group_sizes = Counter(key for key, _ in records)
        running_totals = Counter()
        expected = set()
        for (key, value), count in sorted(
            Counter(records).items(), key=lambda item: -item[0][1]
        ):
            running_totals[key] += count
            expected.add((key, value, count, running_totals[key], group_sizes[key]))
        assert Counter(collect_sorted_tuples(actual_df)) == Counter(expected)

    @pytest.mark.parametrize("group_by", [[], ["side"]])
    def test_row_numbering_is_consecutive_and_avoids_single_partition(
        self, spark, group_by
    ):
        df = spark.range(1_000).withColumn("side", when(col("id") >= 100, "large"))
        numbered_df = ordering.number_rows(
            df.repartition(5), group_by, ["id"], "number"
        )
        assert "SinglePartition" not in get_physical_plan(numbered_df)
        expected = [
            (key, key - 100 if group_by and key >= 100 else key) for key in range(1_000)
        ]
        assert collect_sorted_tuples(numbered_df.select("id", "number")) == expected

    @pytest.mark.parametrize("place", [0, 1, 700, 1_003, 1_004])
    def test_order_statistic_is_exact_for_clustered_and_extreme_keys(
        self, spark, place
    ):
        keys = [-(2**63), -5, *range(2**40, 2**40 + 7_000, 7), 2**62, 2**63 - 1]
        df = create_small_dataframe(spark, zip(keys), "key bigint")
        expected = keys[place] if place < len(keys) else None
        assert ordering.order_statistic(df, "key", lambda _: place) == expected

    def test_head_applies_offset(self, spark):
        assert collect_sorted_tuples(
            ordering.head(spark.range(9, -1, -1), ["id"], 2, offset=3)
        ) == [(3,), (4,)]

    def test_top_n_per_group_limits_before_shuffle(self, frame, records):
        top_df = ordering.top_n_per_group(frame, ["key"], [desc("value")], 2)
        assert "2, Partial" in get_physical_plan(top_df)
        expected = sorted(value for key, value in records if key == "hot")[-2:]
        assert [
            value for key, value, _ in collect_sorted_tuples(top_df) if key == "hot"
        ] == expected


def test_duplicate_numbering_is_distributed_across_partitions(frame, records):
    numbered_df = ordering.number_duplicates(frame, "copy")
    expected = {
        (*row, i) for row, count in Counter(records).items() for i in range(count)
    }
    assert Counter(collect_sorted_tuples(numbered_df)) == Counter(expected)
    assert get_max_partition_size(numbered_df) < NUM_ROWS / 3
