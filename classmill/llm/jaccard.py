"""Exact Jaccard similarity self-join of documents on word n-grams, using prefix trees.

1. ``shingles`` sorts each document's set in a global order, and merges documents with the same
   similarity to all others, such as exact duplicates, into one weighted profile.
2. ``set_cells`` groups potentially similar profiles into blocks of bounded size.
3. ``prefix_tree`` stores a block in a trie and joins it with another in a single traversal.
4. ``components`` computes the connected components of the resulting links.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from classmill.llm.components import connected_components
from classmill.llm.corpus import doc_id, materialize, row_as_struct
from classmill.llm.set_cells import SetCells
from classmill.llm.shingles import build_ordered_sets, aggregate_profiles


@dataclass(frozen=True)
class JoinSettings:
    """Settings for linking documents whose ``ngram``-word shingles have Jaccard >= ``threshold``.

    A block is limited to roughly ``block_sets`` sets and ``block_shingles`` shingles. These limits
    bound per-task memory and do not affect the result.
    """

    ngram: int = 5
    threshold: float = 0.8
    block_sets: int = 512
    block_shingles: int = 1 << 18

    def __post_init__(self):
        if self.ngram < 1 or not 0 < self.threshold <= 1:
            raise ValueError("ngram must be positive, and the threshold in (0, 1]")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, to avoid rounding errors in comparisons."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def jaccard_join(
    documents: DataFrame,
    settings: JoinSettings = JoinSettings(),
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, n_links`` for every ``doc_id, text`` row.

    Each document is represented by the distinct shingles of its full ASCII-lowercased text; a text
    shorter than ``ngram`` words is a single shingle. ``n_links`` counts the other rows at or above
    the similarity threshold, and ``component_id`` is the smallest id in the connected component.
    Shingles are compared by hash. With ``count_links=False``, ``n_links`` is omitted and the same
    components are found without an all-pairs comparison within large near-duplicate clusters.

    Null or wordless texts have an empty set and no links. The same applies to rows with a null id,
    whose component is null. Duplicate rows are all returned and linked like any identical texts;
    rows that share an id may merge their components. Empty input returns no rows; other columns
    are ignored.
    """
    sets = materialize(build_ordered_sets(documents, settings.ngram, settings.ratio))
    profiles = materialize(aggregate_profiles(sets))
    cells = SetCells(
        profiles, settings.ratio, settings.block_sets, settings.block_shingles
    )
    links = cells.all_links() if count_links else cells.spanning_links()
    link_summary = materialize(
        _summarize_profile_links(profiles, links, settings.ratio)
    )

    # Fall back to doc_id for rows without a profile to avoid skew on a null join key.
    join_key = coalesce("profile", col("doc_id").cast("string").cast("binary"))
    keyed = sets.select("doc_id", "n_shingles", join_key.alias("profile"))
    clusters = keyed.join(link_summary, "profile", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
    )
    return clusters if count_links else clusters.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Wordless texts and rows with a null id are never considered near duplicates and are kept. Rows
    that share an id are deduplicated by keeping the one with the smallest text hash.
    """
    clusters = jaccard_join(documents, settings, count_links=False)
    dup_ids = materialize(
        clusters.filter(col("component_id") < col("doc_id")).select("doc_id")
    )
    rows = documents.select(
        row_as_struct(documents), doc_id(), xxhash64("text").alias("variant")
    )
    row_num = row_number().over(Window.partitionBy("doc_id").orderBy("variant"))
    first_per_id = (
        rows.filter(isnotnull("doc_id"))
        .withColumn("place", row_num)
        .filter("place = 1")
    )
    deduplicated = first_per_id.join(dup_ids.distinct(), "doc_id", "left_anti").select(
        "row.*"
    )
    return deduplicated.union(rows.filter(isnull("doc_id")).select("row.*"))


def _summarize_profile_links(
    profiles: DataFrame, links: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return ``profile, component_id, n_links`` for profiles whose documents have any links."""
    components = connected_components(links.select("first_id", "root_id"))
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("outer_links"))
    intra_profile_links = when(_has_self_link(ratio), col("weight") - 1).otherwise(0)
    return (
        profiles.join(link_counts, "node", "left")
        .withColumn("n_links", zeroifnull("outer_links") + intra_profile_links)
        .filter(col("n_links") > 0)
        .join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select(
            "profile",
            coalesce("component", "first_id").alias("component_id"),
            "n_links",
        )
    )


def _has_self_link(ratio: Fraction) -> Column:
    """Check whether two documents with the same profile meet the similarity threshold.

    Their intersection is exactly the profile's shared shingles.
    """
    overlap = col("n_shared").cast("bigint")
    return ratio.denominator * overlap >= ratio.numerator * (
        2 * col("n_shingles") - overlap
    )
