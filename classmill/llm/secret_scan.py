"""Detect and redact secrets using regex rules and a token randomness model, in pure Spark SQL."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    explode,
    get,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from classmill.llm.corpus import row_as_struct, words
from classmill.llm.secret_model import (
    TOKEN_CHARACTER,
    SecretModel,
    generate_identifiers,
    generate_random_strings,
)
from classmill.llm.spans import locate_matches, replace_spans
from classmill.session import get_parallelism

REDACTION_MARKER = "[SECRET]"

_WORDS_PER_IDENTIFIER = 3


class _Rule(NamedTuple):
    """Regex rule whose capture ``group`` holds a secret of at least ``least_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 0

    def secret(self, match: Column) -> Column:
        return regexp_extract(match, self.pattern, self.group) if self.group else match


# Credential assignments, cloud access key ids and long hexadecimal strings.
_RULES = (
    _Rule(
        "assign",
        "(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_length=12,
    ),
    _Rule("access", "AKIA[A-Z0-9]{14,}"),
    _Rule("hex", "[0-9a-f]{16,}"),
)
PATTERN_KINDS = [rule.kind for rule in _RULES]
MODEL_KIND = "random"


@dataclass(frozen=True)
class ScanSettings:
    """Minimum length and log-likelihood ratio (in bits) for the model to flag a token."""

    least_length: int = 20
    least_bits: float = 10.0


def generate_training_samples(
    documents: DataFrame, max_documents: int = 2_000, max_phrases: int = 5_000
) -> DataFrame:
    """Generate synthetic ``token, is_secret`` training rows for an unlabelled corpus.

    About ``max_documents`` documents are sampled by hash. Up to ``max_phrases`` short phrases from
    them are formatted as identifiers in common styles, so the model learns the languages in the
    corpus. Each phrase also seeds one random string per common encoding.
    """
    stride = max(1, documents.count() // max_documents)
    sampled_docs = documents.filter(pmod(xxhash64("doc_id"), lit(stride)) == 0)
    normalized = lower(regexp_replace("text", "[^A-Za-z]+", " "))
    phrases = regexp_extract_all(
        normalized, lit(f"(?:[a-z]+ ?){{1,{_WORDS_PER_IDENTIFIER}}}"), 0
    )
    salt = xxhash64("phrase")
    phrase_df = sampled_docs.select(explode(phrases).alias("phrase")).distinct()
    phrase_df = (
        phrase_df.orderBy(salt)
        .limit(max_phrases)
        .repartition(get_parallelism(documents.sparkSession))
    )
    tokens_by_label = create_map(
        lit(False),
        generate_identifiers(words("phrase"), salt),
        lit(True),
        generate_random_strings(salt),
    )
    labelled = phrase_df.select(explode(tokens_by_label).alias("is_secret", "tokens"))
    return labelled.select(explode("tokens").alias("token"), "is_secret")


def scan_secrets(
    documents: DataFrame, model: SecretModel, settings: ScanSettings = ScanSettings()
) -> DataFrame:
    """Return ``doc_id, spans`` of secrets per ``doc_id, text`` row, in one pass with no shuffle.

    A span has ``kind, start, end, secret_start``, with zero-based code point offsets and an
    exclusive end. For assignments, ``start`` points to the name and ``secret_start`` to the value.
    Each pattern yields its leftmost non-overlapping matches, but spans of different kinds may
    overlap. The model adds ``random`` spans for long, random-looking tokens, unless a pattern's
    secret ends at the same offset and is at least as long. Spans are sorted by start, then by kind:
    assign, access, hex, random.

    Null or empty text has no spans, and long texts are never truncated. Rows are scanned
    independently, so duplicate rows get identical results and null ids pass through. Empty input
    returns no rows, and other columns are ignored.
    """
    return _with_spans(documents.select("doc_id", "text"), model, settings).drop("text")


def redact_secrets(
    documents: DataFrame, model: SecretModel, settings: ScanSettings = ScanSettings()
) -> DataFrame:
    """Replace each secret found by ``scan_secrets`` with a marker, keeping all rows and columns.

    Overlapping or adjacent secrets share one marker. Texts without secrets, including nulls, are
    unchanged. If an ``n_chars`` column exists, it is recomputed for the redacted texts.
    """
    scanned = _with_spans(
        documents.select(row_as_struct(documents), "text"), model, settings
    )
    secrets = transform(
        "spans",
        lambda span: struct(span.secret_start.alias("start"), span.end.alias("end")),
    )
    redacted = scanned.withColumn(
        "text", replace_spans(col("text"), secrets, REDACTION_MARKER)
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in documents.columns:
        n_chars = when(size("spans") > 0, length("text")).otherwise(col("row.n_chars"))
        row = row.withField(
            "n_chars", n_chars.cast(documents.schema["n_chars"].dataType)
        )
    return redacted.select(row.alias("row")).select("row.*")


def _with_spans(df: DataFrame, model: SecretModel, settings: ScanSettings) -> DataFrame:
    text = coalesce("text", lit(""))
    token_pattern = (
        f"(?<!{TOKEN_CHARACTER}){TOKEN_CHARACTER}{{{settings.least_length},}}"
    )
    rules = [*_RULES, _Rule(MODEL_KIND, token_pattern)]
    match_cols = {
        rule.kind: regexp_extract_all(text, lit(rule.pattern), 0) for rule in rules
    }

    def find_spans(order: int, rule: _Rule) -> Column:
        def is_secret(candidate: Column) -> Column:
            if rule.kind == MODEL_KIND:
                return model.log_ratio(candidate.match) >= settings.least_bits
            return length(rule.secret(candidate.match)) >= rule.least_length

        def to_span(candidate: Column) -> Column:
            secret_start = candidate.end - length(rule.secret(candidate.match))
            fields = {
                "end": candidate.end,
                "secret_start": secret_start,
                "order": lit(order),
            }
            return _struct(fields | {"start": candidate.start, "kind": lit(rule.kind)})

        candidates = locate_matches(text, rule.pattern, col(rule.kind))
        return transform(F.filter(candidates, is_secret), to_span)

    # Sorting by (end, secret_start) puts a duplicate model span right after its regex span.
    by_end = sort_array(
        concat(*(find_spans(order, rule) for order, rule in enumerate(rules)))
    )

    def is_not_duplicate(span: Column, i: Column) -> Column:
        return (span.kind != MODEL_KIND) | ~span.end.eqNullSafe(
            get("by_end", i - 1).end
        )

    def select_fields(spans: Column, *names: str) -> Column:
        return transform(
            spans, lambda span: _struct({name: span[name] for name in names})
        )

    deduped = select_fields(
        F.filter("by_end", is_not_duplicate),
        "start",
        "order",
        "kind",
        "end",
        "secret_start",
    )
    spans = select_fields(sort_array(deduped), "kind", "start", "end", "secret_start")
    matched = df.withColumns(match_cols).withColumn("by_end", by_end)
    return matched.select(*df.columns, spans.alias("spans"))


def _struct(fields: dict[str, Column]) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
