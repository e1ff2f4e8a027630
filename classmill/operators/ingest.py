"""Load tables of text lines into typed records, and account for every line left out.

A *parsed* table has one row per line: the line's own columns, the record's columns,
``field_count``, and ``reason``, which is null for an accepted line and otherwise ``broken``,
``field_count`` or ``bad_value``. Parsing looks at one line at a time, so it works on streams too.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_insert,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    size,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructType

from classmill.functions.arrays import is_complete
from classmill.functions.keys import digest
from classmill.functions.text import (
    parse_integer,
    parse_numbers,
    parse_values,
    split_fields,
    strip_carriage_return,
)
from classmill.operators.headers import mark_headers
from classmill.sources.lines import TextFileSelection, read_lines
from classmill.sources.schemas import LABELED_FOLDER, LINES_SCHEMA
from classmill.sources.store import Store
from classmill.sources.tables import repartition_if_needed

_REJECTED_COLUMNS = [*LINES_SCHEMA.names, "reason", "field_count"]


@dataclass(frozen=True)
class LoadResult:
    """The stored outcome of a load.

    ``counts`` gives the ``lines`` read, and how many were ``accepted``, ``quarantined`` or
    ``headers``; for text files also the ``files`` read and the ``excluded_files``. Loads of the
    same lines have the same ``digest``, if they were asked for one.
    """

    records: DataFrame
    quarantine: DataFrame
    counts: dict[str, int]
    digest: str | None


@dataclass(frozen=True)
class FileFormat:
    """One kind of delivered files: the name of their line table, their separator and parser."""

    table: str
    separator: str
    parse: Callable[[DataFrame], DataFrame]

    def load(
        self,
        data_dir: str,
        store: Store,
        files: TextFileSelection = TextFileSelection(),
        with_digest: bool = False,
    ) -> LoadResult:
        """Store a data folder's files of this kind as typed records and a quarantine."""
        lines, file_counts = read_lines(data_dir, self.table, store, files)
        load = load_records(
            self.parse(repartition_if_needed(lines)), store, with_digest=with_digest
        )
        return replace(load, counts=load.counts | file_counts)

    def rejected(self, lines: DataFrame) -> DataFrame:
        """The lines that a load leaves out, header copies included, with their ``reason``."""
        # A filter would be pushed below the parsing and repeat it for each test; a generator stays.
        if_rejected = when(isnotnull("reason"), array(struct(*_REJECTED_COLUMNS)))
        return _mark_rejected_headers(
            self.parse(repartition_if_needed(lines)).select(inline(if_rejected)), lines
        )


def in_labeled_folder() -> Column:
    """Whether a line or record comes from the folder of labeled files."""
    return col("folder") == LABELED_FOLDER


def parse_records(
    lines: DataFrame,
    schema: StructType,
    separator: str,
    label: str | None = None,
    is_valid: Column | None = None,
) -> DataFrame:
    """Parse lines whose fields are the columns of ``schema``; each must be empty or fit its type.

    If ``label`` is given, lines outside the labeled folder lack that field. ``is_valid`` is a
    further test on the record's columns.
    """
    fields = col("_fields")
    cut = (
        lines.withColumn("_text", strip_carriage_return(col("line")))
        .withColumn("_fields", split_fields(col("_text"), separator))
        .withColumn("field_count", array_size(fields))
    )
    width = lit(len(schema))
    if label:
        padded = array_insert(fields, schema.names.index(label) + 1, "")
        cut = cut.withColumn(
            "_fields", when(in_labeled_folder(), fields).otherwise(padded)
        )
        width = when(in_labeled_folder(), width).otherwise(width - 1)

    # Parsing all fields of a type together keeps the generated code small enough to be compiled.
    values = {}
    fits = lit(True) if is_valid is None else is_valid
    for data_type in dict.fromkeys(column.dataType for column in schema):
        names = [column.name for column in schema if column.dataType == data_type]
        texts = array(*(get(fields, schema.names.index(name)) for name in names))
        parsed = f"_{data_type.simpleString()}_values"
        cut = cut.withColumn(parsed, parse_values(texts, data_type))
        values.update({name: get(parsed, place) for place, name in enumerate(names)})
        if not isinstance(data_type, StringType):
            fits &= size(array_compact(parsed)) == size(array_remove(texts, ""))
    typed = cut.withColumns(values)
    return typed.select(
        *LINES_SCHEMA.names,
        *schema.names,
        "field_count",
        _rejection_reason(width, fits),
    )


def parse_vectors(lines: DataFrame, name: str, length: int, classes: int) -> DataFrame:
    """Parse lines of ``length`` comma-separated numbers into the array column ``name``.

    In the labeled folder an integer ``label`` below ``classes`` comes first.
    """
    labeled = in_labeled_folder()
    numbers = col("_numbers")
    first_field = regexp_extract("_text", '\\A"?+([^",]*+)', 1)
    values = {
        "label": when(labeled, parse_integer(first_field, "int")),
        name: when(labeled, F.slice(numbers, 2, length)).otherwise(numbers),
        "field_count": array_size(numbers),
    }
    has_label = get(numbers, 0).isNotNull() & col("label").between(0, classes - 1)
    fits = is_complete(col(name), length) & (~labeled | has_label)
    return (
        lines.withColumn("_text", strip_carriage_return(col("line")))
        .withColumn("_numbers", parse_numbers(col("_text")))
        .withColumns(values)
        .select(
            *LINES_SCHEMA.names,
            *values,
            _rejection_reason(labeled.cast("int") + length, fits),
        )
    )


def load_records(
    parsed: DataFrame,
    store: Store,
    partition_by: Sequence[str] = ("status", "folder"),
    with_digest: bool = False,
) -> LoadResult:
    """Write the tables ``records`` and ``quarantine``; header copies enter neither result.

    The lines are parsed once, by a write that divides them by ``status`` and ``folder``. Accepted
    records are then read from their own folders, and only rejected lines keep their text.
    """
    measure = {"lines": count("*"), "accepted": count_if(isnull("reason"))}
    if with_digest:
        measure["digest"] = digest(parsed.columns)
    stored = store.write("records", with_status(parsed), partition_by, measure)
    # A copy of a line shares its fate, so an accepted first line need not be compared with any.
    rejected = _mark_rejected_headers(
        filter_by_status(stored, "rejected"), _fill_null_folder(stored)
    )
    faulty = rejected.filter(col("reason") != "header")
    quarantine = store.write("quarantine", faulty, measure={"quarantined": count("*")})

    counts = store.figures("records") | store.figures("quarantine")
    lines_digest = counts.pop("digest", None)
    counts["headers"] = counts["lines"] - counts["accepted"] - counts["quarantined"]
    records = filter_by_status(stored, "accepted").drop("line", "field_count", "reason")
    return LoadResult(records, quarantine, counts, lines_digest)


def with_status(parsed: DataFrame) -> DataFrame:
    """Add ``status``, accepted or rejected, and keep the text of rejected lines only."""
    rejected = isnotnull("reason")
    status = when(rejected, "rejected").otherwise("accepted")
    return parsed.withColumns({"status": status, "line": when(rejected, col("line"))})


def filter_by_status(stored: DataFrame, status: str) -> DataFrame:
    """The stored lines of one status."""
    return _fill_null_folder(stored.filter(col("status") == status).drop("status"))


def _fill_null_folder(stored: DataFrame) -> DataFrame:
    """An empty folder name comes back from a partition path as null."""
    return stored.fillna("", ["folder"])


def _mark_rejected_headers(rejected: DataFrame, lines: DataFrame) -> DataFrame:
    reason = when(col("is_header"), "header").otherwise(col("reason"))
    marked = mark_headers(rejected.select(*_REJECTED_COLUMNS), lines)
    return marked.withColumn("reason", reason).select(*_REJECTED_COLUMNS)


def _rejection_reason(width: Column, fits: Column) -> Column:
    field_count = col("field_count")
    return (
        when(field_count.isNull(), "broken")
        .when(field_count != width, "field_count")
        .when(~coalesce(fits, lit(False)), "bad_value")
        .alias("reason")
    )
