"""Five-stage pipeline that turns raw documents into training batches.

Each stage takes the Spark session, the previous stage's documents and the input table directory.
Its output is materialized as Parquet in the shared directory and read back by the next stage, so
no stage is recomputed and losing an executor only affects its running tasks.

Every stage processes full texts of any length and returns an empty table for empty input. All but
the last preserve every input column, regardless of name, including nulls in columns they don't read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from classmill.llm.corpus import materialize, read_corpus_table
from classmill.llm.jaccard import drop_near_duplicates
from classmill.llm.mixing import MixSettings, apply_mix, mix_sources
from classmill.llm.packing import pack_batches
from classmill.llm.secret_model import SecretModel
from classmill.llm.secret_scan import generate_training_samples, redact_secrets
from classmill.llm.tokenizing import Vocabulary
from classmill.llm.toxicity import ToxicityModel, drop_toxic


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on the ``labels`` table and drop the documents it flags.

    Documents scoring exactly 0.5 are dropped. Null and empty texts are kept. Scores depend only on
    the text, so null ids have no effect and duplicate rows get the same result.
    """
    return drop_toxic(
        docs, ToxicityModel.fit(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates.

    The 0.8 similarity threshold is inclusive. Duplicate rows are reduced to one. Null texts, texts
    with no words and rows with a null id are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact keys and tokens with a placeholder. All rows are kept, including duplicates.

    Null and empty texts are unchanged; ``n_chars`` is updated when a text is redacted.
    """
    return redact_secrets(docs, SecretModel.fit(generate_training_samples(docs)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so each source has its target share of words.

    Null is treated as a separate source. Null texts and texts with no words are dropped. Duplicate
    rows and rows with a null id each count; sampling ties are broken by a row hash.
    """
    return apply_mix(docs, mix_sources(docs, MixSettings(cut_last=False)))


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each token sequence to a length bucket, batch and slot.

    Null and empty texts yield only the end token, and long texts are split into several sequences.
    Every upsampled copy from the mixing stage is packed, as are rows with a null id.
    """
    return pack_batches(docs, Vocabulary.load(spark).token_count(col("text")) + 1)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix_to_weights),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the batches."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
