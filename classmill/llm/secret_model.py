"""Character-level Markov models of random strings and ordinary identifiers, in Spark SQL."""

import math
import string
from collections import Counter
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    base64,
    col,
    concat,
    concat_ws,
    explode,
    get,
    initcap,
    lit,
    pmod,
    regexp_replace,
    sha2,
    split,
    substring,
    transform,
    translate,
    unhex,
    upper,
    zeroifnull,
)

from classmill.functions.arrays import constant_array
from classmill.llm.spans import let

# Characters used in identifiers and in hexadecimal, base32, base64 and URL-safe strings.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"

# State 0 represents both the start of a token and any character outside the alphabet.
_STATES = len(ALPHABET) + 1
_STATE_OF_CODE = [ALPHABET.find(chr(code)) + 1 for code in range(128)]
_CLASSES = [string.ascii_lowercase, string.ascii_uppercase, string.digits, *"+/_-"]
_CLASS_OF_STATE = [
    None,
    *(chars for char in ALPHABET for chars in _CLASSES if char in chars),
]

# Interpolation weight of the character-class model in each transition. This smoothing keeps words
# in languages missing from the training samples from being scored as random.
_CLASS_SMOOTHING_WEIGHT = 0.3


@dataclass(frozen=True)
class SecretModel:
    """Log2 likelihood ratios (random string vs. identifier) for each character transition."""

    log_ratios: list[float]

    @classmethod
    def fit(cls, samples: DataFrame) -> Self:
        """Fit the model on character bigram counts from ``token, is_secret`` rows.

        Rows with nulls are dropped. If either class has no samples, there is nothing to compare and
        every token scores 0. At most two counts per bigram are collected to the driver.
        """
        bigrams = explode(_transition_ids(col("token"))).alias("pair")
        labelled = samples.select(col("is_secret").cast("boolean"), bigrams).dropna()
        counts = {True: Counter(), False: Counter()}
        for is_secret, bigram, count in (
            labelled.groupBy("is_secret", "pair").count().collect()
        ):
            counts[is_secret][bigram] = count
        if not all(counts.values()):
            return cls([0.0] * _STATES**2)
        secret_probs = _transition_probabilities(counts[True])
        identifier_probs = _transition_probabilities(counts[False])
        ratios = [math.log2(p / q) for p, q in zip(secret_probs, identifier_probs)]
        # Separator lines and placeholders repeat a character, which is not evidence of randomness.
        ratios[:: _STATES + 1] = (min(ratio, 0.0) for ratio in ratios[:: _STATES + 1])
        return cls(ratios)

    def log_ratio(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio in bits; positive means it looks random."""
        ratios = constant_array(self.log_ratios, "double")
        return aggregate(
            _transition_ids(token), lit(0.0), lambda acc, i: acc + ratios[i]
        )


def generate_identifiers(words: Column, salt: Column) -> Column:
    """Generate identifiers in common naming styles from an array of lowercase words."""
    digits = pmod(salt, F.pow(10, 1 + pmod(salt, 7) % 4).cast("int")).cast("string")
    capitalized_words = transform(words, lambda word: initcap(word))
    pascal_case = array_join(capitalized_words, "")
    return array(
        *(array_join(words, separator) for separator in ("", "_", "-", "/")),
        *(upper(array_join(words, separator)) for separator in ("", "_")),
        pascal_case,
        concat(words[0], pascal_case, digits),
        concat(words[0], substring(digits, 1, 2), pascal_case),
        concat_ws("_", words, digits),
        concat_ws("/", words[0], digits, concat_ws("-", digits, capitalized_words)),
    )


def generate_random_strings(salt: Column) -> Column:
    """Generate pseudorandom strings in common key encodings by hashing ``salt``."""

    def hex_digest(namespace: str, n_bits: int) -> Column:
        return sha2(concat_ws(":", lit(namespace), salt), n_bits)

    def base64_digest(namespace: str) -> Column:
        return base64(unhex(hex_digest(namespace, 384)))

    return array(
        substring(hex_digest("hex", 256), 1, 40),
        upper(substring(hex_digest("HEX", 256), 1, 32)),
        substring(base64_digest("base64"), 1, 40),
        translate(substring(base64_digest("url"), 1, 40), "+/", "-_"),
        regexp_replace(base64_digest("upper"), "[^A-Z0-9]", ""),
        regexp_replace(base64_digest("lower"), "[^a-z0-9]", ""),
    )


def _transition_ids(token: Column) -> Column:
    """Encode each pair of consecutive states in the token as a transition id."""
    state_lookup = constant_array(_STATE_OF_CODE, "int")
    chars = split(token, "")
    states = transform(chars, lambda char: zeroifnull(get(state_lookup, F.ascii(char))))

    def encode_transitions(state_ids: Column) -> Column:
        return transform(
            state_ids,
            lambda state, i: zeroifnull(get(state_ids, i - 1)) * _STATES + state,
        )

    return let(states, encode_transitions)


def _transition_probabilities(counts: Counter) -> list[float]:
    """Estimate transition probabilities by interpolating bigram and character-class estimates."""
    class_sizes = Counter(_CLASS_OF_STATE)
    class_counts = Counter()
    for bigram, count in counts.items():
        class_counts[
            _CLASS_OF_STATE[bigram // _STATES], _CLASS_OF_STATE[bigram % _STATES]
        ] += count
    probabilities = []
    for state, from_class in enumerate(_CLASS_OF_STATE):
        row_counts = [
            counts[state * _STATES + next_state] for next_state in range(_STATES)
        ]
        class_total = sum(
            class_counts[from_class, to_class] + 1 for to_class in class_sizes
        )
        for count, to_class in zip(row_counts, _CLASS_OF_STATE):
            p_class = (
                (class_counts[from_class, to_class] + 1)
                / class_total
                / class_sizes[to_class]
            )
            p_char = (count + p_class) / (sum(row_counts) + 1)
            probabilities.append(
                (1 - _CLASS_SMOOTHING_WEIGHT) * p_char
                + _CLASS_SMOOTHING_WEIGHT * p_class
            )
    return probabilities
