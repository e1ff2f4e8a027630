"""Input tables with edge cases and hot keys. All added rows and malformed lines are synthetic."""

from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

from classmill.sources.schemas import PAGE_RECORD_SCHEMA, TABLE_SCHEMAS
from tests.support import append_input_files, make_line_rows, read_sample_table

BASE_TIMESTAMP = datetime(2025, 2, 1, 12, tzinfo=UTC)
WEEK = timedelta(days=7)
MICROSECOND = timedelta(microseconds=1)

BASE_PASSENGER = {
    "passenger_id": 1,
    "survived": 1,
    "pclass": 2,
    "name": "Doe, Ms. Ada",
    "sex": "female",
    "age": 30.0,
    "sibsp": 0,
    "parch": 1,
    "ticket": "GROUP 1",
    "fare": 20.5,
    "embarked": "C",
    "recorded_at": BASE_TIMESTAMP,
}
PASSENGER_EDGE_CASES = [
    {"sex": "Male", "embarked": "c", "ticket": "group 1"},
    {"sex": "", "embarked": "", "ticket": "", "cabin": ""},
    {"embarked": " ", "ticket": " ", "cabin": " "},
    {"age": nan, "fare": inf, "ticket": "\U0001f6a2"},
    {"age": -inf, "fare": -3.0, "ticket": "Ａ"},
    {"age": 900.0, "pclass": 0, "sibsp": -1, "ticket": "é"},
    {
        "pclass": 7,
        "ticket": "é",
        "recorded_at": datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
    },
    {"survived": 2},
    {"survived": None},
    dict.fromkeys(BASE_PASSENGER.keys() - {"passenger_id", "survived"}),
]
PAGE_EDGE_CASES = [
    {"url": "?"},
    {"boilerplate": "?", "is_news": "?"},
    {"url": " ?", "boilerplate": "？"},
    {"url": None, "boilerplate": "", "alchemy_category": ""},
    {"alchemy_category": None, "is_news": None, "news_front_page": ""},
    {"alchemy_category": 'it\'s "odd" \\ `here`'},
    {"alchemy_category": "\U0001f4f0", "alchemy_category_score": " +.5E0 "},
    {"alchemy_category": "Ａ", "avglinksize": 1e12},
    {"alchemy_category_score": "NaN"},
    {"is_news": "1d"},
    {"news_front_page": " "},
    {"avglinksize": nan, "media_ratio": -inf, "numberoflinks": None},
    {"label": None},
    {"label": 2},
]


def write_edge_case_tables(sample_dir: Path, data_dir: Path) -> str:
    """Write each table as three files and return the data directory."""
    extra_rows = {
        "passengers": _make_passengers(hot_rows=500),
        "passenger_arrivals": _make_passengers(hot_rows=150),
        "passenger_outcomes": _make_outcomes(),
        "passenger_lines": _make_passenger_lines(),
        "digit_images": _make_images(),
        "digit_scans": _make_images(),
        "digit_lines": _make_digit_lines(),
        "tree_nodes": [
            {"node_path": "X", "pixel": 784, "threshold": nan, "digit": 11},
            {"node_path": "T" + "L" * 20, "pixel": -1, "threshold": None, "digit": 3},
        ],
        "web_pages": _make_pages(),
        "web_page_lines": _make_page_lines(),
        "network_weights": _make_network_weights(),
    }
    for name in TABLE_SCHEMAS:
        append_input_files(
            data_dir,
            name,
            [*extra_rows[name], *read_sample_table(sample_dir, name).to_pylist()],
            files=3,
        )
    return str(data_dir)


def make_page(**overrides) -> dict:
    """Build a valid page record, then apply any field overrides."""
    defaults_by_type = {"string": "1", "double": 0.25, "bigint": 3, "int": 1}
    fields = {
        field.name: defaults_by_type[field.dataType.simpleString()]
        for field in PAGE_RECORD_SCHEMA
    }
    return {**fields, "alchemy_category": "business", **overrides}


def _make_passengers(hot_rows: int) -> list[dict]:
    ids = [-(2**63), 2**63 - 1, *range(2, len(PASSENGER_EDGE_CASES))]
    pairs = zip(ids, PASSENGER_EDGE_CASES, strict=True)
    edge_case_rows = [
        {**BASE_PASSENGER, **overrides, "passenger_id": key} for key, overrides in pairs
    ]
    corrections = [
        {**BASE_PASSENGER, "sex": "male"},
        {**BASE_PASSENGER, "fare": 999.0, "recorded_at": None},
    ]
    return [*edge_case_rows, *corrections, *[BASE_PASSENGER] * hot_rows]


def _make_outcomes() -> list[dict]:
    reports = [
        *[(1, 0, BASE_TIMESTAMP + WEEK)] * 100,
        (1, 1, BASE_TIMESTAMP + WEEK),
        (2, 1, None),
        (2, 0, BASE_TIMESTAMP - MICROSECOND),
        (3, 1, BASE_TIMESTAMP),
        (3, 0, BASE_TIMESTAMP + WEEK + MICROSECOND),
        (4, 0, None),
        (4, 1, None),
        (5, 2, BASE_TIMESTAMP),
        (5, None, BASE_TIMESTAMP),
        (999, 1, BASE_TIMESTAMP),
    ]
    return [
        dict(zip(TABLE_SCHEMAS["passenger_outcomes"].names, row, strict=True))
        for row in reports
    ]


def _make_passenger_lines() -> list[dict]:
    valid_line = '7,1,3,"Doe, Mr. ""Al"", Jr.",male, 33. ,+1,0,007,7.5E-2,,S'
    edge_case_lines = [
        "",
        "\r",
        valid_line + ",",
        valid_line[:20],
        valid_line + "\r\r",
        valid_line.replace("7,1", "7,2", 1),
        valid_line.replace("7,1", ",1", 1),
        valid_line.replace("7,1", "9223372036854775808,1", 1),
        valid_line.replace(",3,", ",3.0,"),
        valid_line.replace(",3,", ",2147483648,"),
        valid_line.replace(" 33. ", "NaN"),
        valid_line.replace(" 33. ", "1e999"),
        valid_line.replace(" 33. ", " "),
        valid_line.replace("male", 'ma"le'),
        '"8","0","","back\\slash\\","",""," 1","2","",".5","",""',
    ]
    files = {
        "train/damaged.csv": ["id,label\r", *edge_case_lines, "id,label"],
        "train/no header.csv": [valid_line] * 150,
        "train/broken header.csv": ['"id', valid_line, '"id'],
        "Train/other case.csv": ["id", valid_line, valid_line.replace("7,1", "8", 1)],
        "/nameless folder.csv": ["id", valid_line.replace("7,1", "9", 1), "id"],
        "007 é=%/odd folder.csv": ["id", valid_line.replace("7,1", "10", 1), "id"],
    }
    return make_line_rows(files, first_id=-50)


def _make_images() -> list[dict]:
    stripes = [200 * (pixel % 3 == 0) for pixel in range(784)]
    pixel_arrays = [
        None,
        [],
        stripes[1:],
        [*stripes, 0],
        [None, *stripes[1:]],
        [-1, None, *stripes[2:]],
        [-1, *stripes[1:]],
        [2**31 - 1, -(2**31), *stripes[2:]],
        [0] * 784,
        *[stripes] * 50,
    ]
    labeled_images = [(4, pixels) for pixels in pixel_arrays] + [
        (label, stripes) for label in (None, -1, 10, 7)
    ]
    return [
        {
            "image_id": key,
            "label": label,
            "pixels": pixels,
            "scanned_at": BASE_TIMESTAMP if key % 4 else None,
        }
        for key, (label, pixels) in enumerate(labeled_images, start=-3)
    ]


def _make_digit_lines() -> list[dict]:
    suffix = ",".join(["0", "128"] * 391)
    prefixes = [
        "3,0,0",
        "3,007,1",
        '"3"," 1.5",-2e3',
        " +3 ,.5,5.",
        "3.0,0,0",
        "10,0,0",
        ",0,0",
    ]
    prefixes += [
        "3,,0",
        "3,NaN,0",
        "3,0",
        "3,0,0,0",
        '3,"0,0',
        f"3,{'9' * 400},0",
        "3,0],0",
    ]
    lines = [
        "label,pixels",
        "",
        *(f"{prefix},{suffix}" for prefix in prefixes),
        f"3,0,{suffix},",
    ]
    return make_line_rows(
        {"train/odd.csv": lines, "score/odd.csv": [line + "\r" for line in lines]}
    )


def _make_pages() -> list[dict]:
    pages = [make_page(**overrides) for overrides in PAGE_EDGE_CASES] + [
        make_page(label=0)
    ] * 60
    ids = [-(2**63), 2**63 - 1, *range(len(pages) - 2)]
    return [
        {**fields, "row_id": key, "crawled_at": BASE_TIMESTAMP if key % 4 else None}
        for key, fields in zip(ids, reversed(pages), strict=True)
    ]


def _make_page_lines() -> list[dict]:
    edge_cases = [
        {"boilerplate": '"a\t""quoted"" tab"'},
        {"boilerplate": 'a "lost quote'},
        {"alchemy_category": "unheard of", "avglinksize": -5e3},
        {"alchemy_category": "", "label": ""},
        {"alchemy_category": "", "avglinksize": ""},
        {"numberoflinks": "?"},
        {"urlid": "1.5"},
        {"urlid": "9" * 20},
        {"is_news": "yes"},
        {"label": "1\t1"},
    ]
    lines = [
        "\t".join(map(str, make_page(**overrides).values())) for overrides in edge_cases
    ]
    header = "\t".join(PAGE_RECORD_SCHEMA.names)
    return make_line_rows({"elsewhere/odd.tsv": [header, *lines, header + "\r", ""]})


def _make_network_weights() -> list[dict]:
    edges = [
        ("second link", 1, "is_news", "a00", 0.125),
        ("unknown input", 1, "no such measure", "a01", 5.0),
        ("new unit", 1, "bias", "extra", 0.5),
        ("from the new unit", 2, "extra", "b00", 0.25),
        ("unknown unit", 2, "nowhere", "b01", 5.0),
        ("other output", 3, "b00", "unused", 5.0),
        ("other layer", 4, "out", "out", 5.0),
    ]
    return [
        dict(zip(TABLE_SCHEMAS["network_weights"].names, edge, strict=True))
        for edge in edges
    ]
