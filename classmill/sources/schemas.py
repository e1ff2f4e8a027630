"""Schemas for the input tables and for the records in delimited files."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT, _TIME = StringType(), TimestampType()


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return the schema without the named fields."""
    return StructType([field for field in schema if field.name not in names])


# One row per line of a delimited file. Only files in the "train" folder are labeled.
LINES_SCHEMA = StructType(
    _fields(line_id=_LONG, folder=_TEXT, file_name=_TEXT, line=_TEXT)
)
FILE_KEY = ["folder", "file_name"]
LABELED_FOLDER = "train"

PASSENGER_RECORD_SCHEMA = StructType(
    _fields(
        passenger_id=_LONG,
        survived=_INT,
        pclass=_INT,
        name=_TEXT,
        sex=_TEXT,
        age=_DOUBLE,
        sibsp=_INT,
        parch=_INT,
        ticket=_TEXT,
        fare=_DOUBLE,
        cabin=_TEXT,
        embarked=_TEXT,
    )
)
PASSENGERS_SCHEMA = StructType([*PASSENGER_RECORD_SCHEMA, *_fields(recorded_at=_TIME)])

# Three measures are strings because they may contain a missing-value marker instead of a number.
PAGE_MEASURES_SCHEMA = StructType(
    _fields(
        alchemy_category_score=_TEXT,
        avglinksize=_DOUBLE,
        commonlinkratio_1=_DOUBLE,
        commonlinkratio_2=_DOUBLE,
        commonlinkratio_3=_DOUBLE,
        commonlinkratio_4=_DOUBLE,
        packed_size_ratio=_DOUBLE,
        media_ratio=_DOUBLE,
        uses_frames=_LONG,
        script_ratio=_DOUBLE,
        has_home_link=_LONG,
        markup_ratio=_DOUBLE,
        picture_ratio=_DOUBLE,
        is_news=_TEXT,
        lengthylinkdomain=_LONG,
        linkwordscore=_LONG,
        news_front_page=_TEXT,
        non_markup_alphanum_characters=_LONG,
        numberoflinks=_LONG,
        numwords_in_url=_LONG,
        parametrizedlinkratio=_DOUBLE,
        spelling_errors_ratio=_DOUBLE,
    )
)
PAGE_RECORD_SCHEMA = StructType(
    [
        *_fields(url=_TEXT, urlid=_LONG, boilerplate=_TEXT, alchemy_category=_TEXT),
        *PAGE_MEASURES_SCHEMA,
        *_fields(label=_INT),
    ]
)

TABLE_SCHEMAS = {
    "passenger_lines": LINES_SCHEMA,
    "passengers": PASSENGERS_SCHEMA,
    "passenger_arrivals": drop_fields(PASSENGERS_SCHEMA, "survived"),
    "passenger_outcomes": StructType(
        _fields(passenger_id=_LONG, survived=_INT, reported_at=_TIME)
    ),
    "digit_lines": LINES_SCHEMA,
    "digit_images": StructType(
        _fields(image_id=_LONG, label=_INT, pixels=ArrayType(_INT))
    ),
    "digit_scans": StructType(
        _fields(image_id=_LONG, pixels=ArrayType(_INT), scanned_at=_TIME)
    ),
    "tree_nodes": StructType(
        _fields(node_path=_TEXT, pixel=_INT, threshold=_DOUBLE, digit=_INT)
    ),
    "web_page_lines": LINES_SCHEMA,
    "web_pages": StructType(
        [*_fields(row_id=_LONG, crawled_at=_TIME), *PAGE_RECORD_SCHEMA]
    ),
    "network_weights": StructType(
        _fields(
            link_name=_TEXT, layer=_INT, from_unit=_TEXT, to_unit=_TEXT, weight=_DOUBLE
        )
    ),
}
