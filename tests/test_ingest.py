"""Tests for ingesting and auditing raw lines. The malformed lines are synthetic."""

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from classmill.operators import headers, ingest
from classmill.sources.schemas import LINES_SCHEMA
from classmill.sources.tables import create_small_dataframe
from tests.support import make_line_rows, collect_sorted_tuples

FILES = {
    "train/a.csv": [
        "id,label,name\r",
        '1,0,"x,y"',
        "id,label,name",
        "",
        '2,1,"x',
        "z,1,",
        "3,7,",
    ],
    "train/headless.csv": ["4,1,", "4,1,", "id,label,name"],
    "score/b.csv": ["id,name", "5, y ", "6,1,y"],
}


@pytest.fixture
def lines(spark):
    return create_small_dataframe(
        spark, reversed(make_line_rows(FILES)), LINES_SCHEMA.toDDL()
    )


def parse(lines_df):
    schema = StructType.fromDDL("id bigint, label int, name string")
    is_valid = ~ingest.in_labeled_folder() | col("label").isin(0, 1)
    return ingest.parse_records(lines_df, schema, ",", "label", is_valid)


def test_load_counts_every_line_as_accepted_quarantined_or_header(lines, store):
    result = ingest.load_records(parse(lines), store)
    assert collect_sorted_tuples(
        result.records.select("id", "label", "name", "folder")
    ) == [
        (1, 0, "x,y", "train"),
        (4, 1, None, "train"),
        (4, 1, None, "train"),
        (5, None, " y ", "score"),
    ]
    assert collect_sorted_tuples(
        store.read("quarantine").select("line", "reason", "field_count")
    ) == [
        ("", "field_count", 1),
        ('2,1,"x', "broken", None),
        ("3,7,", "bad_value", 3),
        ("6,1,y", "field_count", 3),
        ("id,label,name", "bad_value", 3),
        ("z,1,", "bad_value", 3),
    ]
    assert result.counts == {"lines": 13, "accepted": 4, "quarantined": 6, "headers": 3}


def test_drops_first_line_and_its_duplicates_per_file(lines):
    data_lines_df = headers.drop_header_lines(lines)
    assert sorted(row.line_id for row in data_lines_df.collect()) == [
        1,
        3,
        4,
        5,
        6,
        9,
        11,
        12,
    ]


def test_audit_checks_field_counts_against_header(lines):
    assert collect_sorted_tuples(headers.audit_files(lines, ",")) == [
        ("score", "b.csv", 2, 1, 2, 1),
        ("train", "a.csv", 3, 2, 5, 2),
        ("train", "headless.csv", 3, 2, 1, 0),
    ]


def test_infers_narrowest_type_that_fits_all_rows(spark):
    csv_lines = ["a,b,c,d,e", "1,1,1,1,1", "2,,2.5,?,two", "3,3"]
    lines_df = create_small_dataframe(
        spark, make_line_rows({"train/a.csv": csv_lines}), LINES_SCHEMA.toDDL()
    )
    inferred = headers.infer_types(lines_df, ",", 5).orderBy("position").collect()
    assert [row.inferred_type for row in inferred] == [
        "bigint",
        *["double"] * 2,
        *["string"] * 2,
    ]


def test_parse_vectors_validates_length_label_and_numeric_values(spark):
    files = {
        "train/a.csv": ["2,0,-1.5", "3,0,0", "2,0,", "2,0"],
        "score/b.csv": ['"1",2', '1,"2'],
    }
    lines_df = create_small_dataframe(
        spark, make_line_rows(files), LINES_SCHEMA.toDDL()
    )
    parsed = (
        ingest.parse_vectors(lines_df, "x", length=2, classes=3)
        .orderBy("line_id")
        .collect()
    )
    expected_reasons = [None, "bad_value", "bad_value", "field_count", None, "broken"]
    assert [row.reason for row in parsed] == expected_reasons
    accepted = [(row.label, row.x) for row in parsed if not row.reason]
    assert accepted == [(2, [0, -1.5]), (None, [1, 2])]
