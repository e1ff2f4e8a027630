"""Jobs that run each corpus operator with production settings on a directory's full tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    to_json,
    transform,
)

from classmill.llm.compression import QualityRules, fit_bands, evaluate_quality
from classmill.llm.corpus import assign_fold, read_corpus_table
from classmill.llm.jaccard import JoinSettings, jaccard_join
from classmill.llm.language_model import LanguageModelSettings, score_corpus
from classmill.llm.mixing import MixSettings, mix_sources
from classmill.llm.packing import PackingSettings, pack_batches
from classmill.llm.pivot_search import PivotIndex, SearchSettings, quantize
from classmill.llm.repeats import RepeatSettings, remove_repeats
from classmill.llm.secret_model import SecretModel
from classmill.llm.secret_scan import (
    PATTERN_KINDS,
    ScanSettings,
    generate_training_samples,
    scan_secrets,
)
from classmill.llm.token_files import read_token_files, write_token_files
from classmill.llm.tokenizing import Vocabulary
from classmill.llm.toxicity import ToxicityModel, ToxicitySettings, score_toxicity
from classmill.session import new_scratch_path
from classmill.sources.tables import LIGHT_TASK_BYTES, repartition_if_needed


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, using five-word shingles."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"), settings)


def quality_verdicts(
    spark: SparkSession, data_dir: str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the corpus-fitted bands."""
    documents = _read_partitioned_documents(spark, data_dir)
    quality = evaluate_quality(documents, fit_bands(documents, rules))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept", "reason"]
    return quality.select(
        *leading_cols, *(c for c in quality.columns if c not in leading_cols)
    )


def source_mix(
    spark: SparkSession, data_dir: str, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the words sampled per document, with sources weighted 5, 2, 1, 5, ... in name order."""
    return mix_sources(_read_partitioned_documents(spark, data_dir), settings).drop(
        "row_key"
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents to token files, read them back and return their offsets and checksums."""
    output_dir = output or new_scratch_path(spark)
    documents = read_corpus_table(spark, data_dir, "documents")
    write_token_files(documents, output_dir, Vocabulary.load(spark, tokenizer))
    stored = read_token_files(spark, output_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def length_bucket_batches(
    spark: SparkSession, data_dir: str, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Assign each token sequence to a batch, counting one end-of-text token per document."""
    n_tokens = Vocabulary.load(spark).token_count(col("text")) + 1
    return pack_batches(
        _read_partitioned_documents(spark, data_dir), n_tokens, settings
    )


def repeated_passage_report(
    spark: SparkSession, data_dir: str, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove repeats of 100+ bytes; report each document's removal counts and output checksum."""
    return remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), settings
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_report(
    spark: SparkSession, data_dir: str, settings: ScanSettings = ScanSettings()
) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with regex match counts and checksum."""
    documents = _read_partitioned_documents(spark, data_dir)
    findings = scan_secrets(
        documents, SecretModel.fit(generate_training_samples(documents)), settings
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(labels, ",")

    return findings.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Return each document's toxicity score and offending sentences, holding out 20% of labels."""
    documents = _read_partitioned_documents(spark, data_dir)
    held_out = assign_fold("doc_id", 5) == 0
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    return score_toxicity(
        documents, ToxicityModel.fit(documents, labels, settings)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        to_json("offending").alias("offending_sentences"),
    )


def language_model_scores(
    spark: SparkSession,
    data_dir: str,
    settings: LanguageModelSettings = LanguageModelSettings(),
) -> DataFrame:
    """Return each document's log10 probability under the unigram and hidden Markov models.

    One seventh of the documents is held out from training.
    """
    documents = _read_partitioned_documents(spark, data_dir)
    return score_corpus(
        documents, assign_fold("doc_id", 7) != 2, settings
    ).scores.select(
        "doc_id",
        (~col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def top_inner_products(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    query_every: int = 50,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the top ``k`` matches for each embedding whose id is divisible by ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.withColumn("vector", quantize(col("embedding")))
    index = PivotIndex.build(vectors, settings)
    return index.search(index.table.filter(col("vec_id") % query_every == 0), k)


JOBS = {
    job.__name__: job
    for job in (
        quality_verdicts,
        toxicity_scores,
        secret_report,
        near_duplicate_classes,
        repeated_passage_report,
        language_model_scores,
        top_inner_products,
        source_mix,
        token_file_round_trip,
        length_bucket_batches,
    )
}


def _read_partitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(
        read_corpus_table(spark, data_dir, "documents"), LIGHT_TASK_BYTES
    )
