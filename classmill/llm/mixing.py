"""Mix sources to target weights by weighted sampling without replacement, in pure Spark SQL.

Each source contributes as many full epochs as fit in its target. For the remainder, each document
gets an exponential key divided by its quality weight (Efraimidis and Spirakis, 2006), and documents
are selected in key order until their cumulative size reaches the target. Running totals are
computed in slices, which handles both heavily skewed sources and large numbers of sources.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    get,
    greatest,
    isnan,
    least,
    lit,
    log,
    monotonically_increasing_id,
    nullifzero,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from classmill.llm.corpus import materialize, row_as_struct, words
from classmill.operators.joins import Lookup
from classmill.operators.ordering import number_rows, repeat_rows, running_totals

_UNIFORM_BITS = 52


@dataclass(frozen=True)
class MixSettings:
    """Settings for mixing sources.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence
    cycled over the sources in code point order, nulls last. The mix contains ``budget`` times the
    corpus word count and uses each text at most ``most_epochs`` times. With ``cut_last``, the
    document that crosses a source's target is truncated to meet the target exactly; otherwise it
    is included in full if that brings the total closer to the target.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget: float = 1.0
    most_epochs: int = 3
    cut_last: bool = True
    seed: int = 10

    def __post_init__(self):
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(values) < 0 or self.budget < 0 or self.most_epochs < 1:
            raise ValueError(
                "weights and budget must not be negative, nor most_epochs below 1"
            )


def mix_sources(
    documents: DataFrame,
    settings: MixSettings = MixSettings(),
    quality: Column | None = None,
) -> DataFrame:
    """Compute how many words to sample from each ``doc_id, text, source`` row.

    The output columns are ``doc_id, size, source_size, target, taken, source, quality, row_key``.
    Sizes are in words, and ``taken`` includes repeats. Any budget a source cannot fill within its
    epoch limit is redistributed to the others by weight. ``quality`` is a positive sampling weight
    that defaults to lexical diversity; rows with any other value are sampled last. Sampling keys
    are hashes of the seed and row, so results are deterministic under any partitioning.

    A null text has size 0, and a source with no words has target 0. Null is treated as a separate
    source, and null ids are passed through. Duplicate rows are all counted and returned; they get
    the same key and are therefore sampled consecutively. Empty input returns no rows; other
    columns are ignored.
    """
    rows = materialize(_measure_documents(documents, quality))
    target_lookup = Lookup(_targets(rows, settings), ["source_key"])

    uniform = shiftrightunsigned(
        xxhash64(lit(settings.seed), "row_key"), 64 - _UNIFORM_BITS
    )
    exponential = -log((uniform + 0.5) / float(1 << _UNIFORM_BITS))
    has_weight = (col("quality") > 0) & ~isnan("quality")
    key = when(has_weight, exponential / col("quality")).otherwise(float("inf"))
    sort_cols = ["key", "row_key", "row_number"]
    cumulative = running_totals(
        rows.withColumn("key", key), ["source_key"], sort_cols, ["size"]
    )

    size = col("size")
    source_size = col("total_size")
    target_size = F.round("target").cast("bigint")
    epochs = zeroifnull(call_function("div", target_size, nullifzero(source_size)))
    remaining = target_size - epochs * source_size - (col("running_size") - size)
    if settings.cut_last:
        partial_epoch_words = greatest(lit(0), least(size, remaining))
    else:
        partial_epoch_words = when(2 * remaining >= size, size).otherwise(0)
    return target_lookup.join(cumulative, keys_like=rows).select(
        "doc_id",
        "size",
        source_size.alias("source_size"),
        "target",
        (epochs * size + partial_epoch_words).alias("taken"),
        "source",
        "quality",
        "row_key",
    )


def apply_mix(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """Return each document, with all its columns, once per full copy sampled in ``mix``.

    Wordless documents contribute nothing and are dropped. Rows with the same id, source and text
    are represented by an arbitrary one of them.
    """
    join_keys = ["id_key", "row_key"]
    copies = F.sum(expr("taken div nullif(size, 0)")).alias("copies")
    counts = mix.groupBy(_id_key(), "row_key").agg(
        copies, (count("*") > 1).alias("is_repeated")
    )
    counts = materialize(counts.filter(col("copies") > 0))
    rows = documents.select(row_as_struct(documents), _id_key(), _row_key())

    unique_rows = rows.join(counts.filter("not is_repeated"), join_keys)
    mixed = unique_rows.select("row", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )
    if counts.filter("is_repeated").isEmpty():
        return mixed
    deduplicated = rows.dropDuplicates(join_keys).join(
        counts.filter("is_repeated"), join_keys
    )
    return mixed.union(repeat_rows(deduplicated, "copies").select("row.*"))


def lexical_diversity(word_list: Column) -> Column:
    """Return the square of Herdan's C (log distinct words / log total words), in (0, 1].

    The measure is largely independent of text length and is low for repetitive text.
    """
    return (
        log(F.size(array_distinct(word_list)) + 2) / log(F.size(word_list) + 2)
    ) ** 2


def _row_key() -> Column:
    return xxhash64("doc_id", "source", "text").alias("row_key")


def _id_key() -> Column:
    return concat_ws("", "doc_id").alias("id_key")


def _measure_documents(documents: DataFrame, quality: Column | None) -> DataFrame:
    override = [] if quality is None else [quality.cast("double").alias("given")]
    tokenized = documents.select(
        "doc_id", "source", _row_key(), words().alias("words"), *override
    )
    # Build a non-null join key that also sorts the null source last.
    source_key = coalesce(concat(lit("="), "source"), lit("~"))
    return tokenized.select(
        "doc_id",
        "source",
        "row_key",
        source_key.alias("source_key"),
        monotonically_increasing_id().alias("row_number"),
        F.size("words").cast("bigint").alias("size"),
        (col("given") if override else lexical_diversity(col("words"))).alias(
            "quality"
        ),
    )


def _targets(rows: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute source targets by water-filling: weight times a common level, capped at the ceiling.

    Sources saturate in order of ceiling / weight. Assuming that all sources before a given one are
    saturated yields a candidate level for the rest, and the true level is the maximum candidate.
    This redistributes the excess in a single step.
    """
    sizes = rows.groupBy("source_key", "source").agg(F.sum("size").alias("size"))
    sources = _with_source_weights(sizes, settings.weights)
    sources = sources.withColumn("ceiling", col("size") * settings.most_epochs)
    saturation_order = [try_divide("ceiling", "weight").asc_nulls_last(), "source_key"]
    sources = running_totals(
        sources, [], saturation_order, ["size", "ceiling", "weight"]
    )

    words_left = (
        settings.budget * col("total_size") - col("running_ceiling") + col("ceiling")
    )
    weight_left = col("total_weight") - col("running_weight") + col("weight")
    candidate_levels = when(col("weight") > 0, words_left / weight_left)
    level = sources.agg(F.max(candidate_levels)).first()[0] or 0.0
    target = least(col("ceiling").cast("double"), col("weight") * level)
    return sources.select("source_key", target.alias("target"))


def _with_source_weights(
    sources: DataFrame, weights: Mapping | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), float(weights[name]))
            for name in weights
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    cycle = lit([float(weight) for weight in weights])
    numbered = number_rows(sources, [], ["source_key"], "place")
    return numbered.withColumn(
        "weight", get(cycle, (col("place") % len(weights)).cast("int"))
    )
