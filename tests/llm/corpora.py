"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from classmill.sources.tables import create_small_dataframe

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ñé çö an er ing".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "two  words",
    "É é no break \x1c\x85 here",
    "nul\x00byte and 😀 emoji, 漢字 too",
    "x" * 300,
    "line\nline\n\n \n \nline\r\nline",
]

# Column names the operators use internally, added to inputs to test for collisions.
CONFLICTING_COLUMN_NAMES = (
    "row shard bucket size offset profile node cell part spans score weight key count length "
    "piece copies taken target place quality label kept _slice _place _group _salt"
).split()


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate random pronounceable words with few repeats."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def make_near_duplicate(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random substitutions."""
    edited_words = list(words)
    for _ in range(num_edits):
        edited_words[rng.randrange(len(edited_words))] = generate_words(rng, 1)[0]
    return edited_words


def assign_doc_ids(
    texts: list[str | None], seed: int = 0
) -> list[tuple[int, str | None]]:
    """Pair the texts with shuffled, non-contiguous ids, some of them negative."""
    ids = [7 * i - 20 for i in range(len(texts))]
    random.Random(seed).shuffle(ids)
    return list(zip(ids, texts))


def make_documents_df(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a 3-partition DataFrame of ``doc_id, text``, ``extra_schema`` and conflicting columns."""
    df = create_small_dataframe(
        spark, rows, f"doc_id bigint, text string{extra_schema}"
    ).repartition(3)
    conflicting_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.withColumns(conflicting_columns)


def collect_by_doc_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the ids are unique."""
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
