"""Character-level Markov models that distinguish random strings from ordinary identifiers.

A first-order chain is fitted to each class of string by counting transitions in Spark. A string's
score is the mean log-likelihood ratio of its transitions under the two models; a positive score
means it is more likely random. The ratio lookup table has a fixed size and is embedded as a literal
in the scoring expression.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.expressions import let

# Characters used in hex, base64 and URL-safe base64 strings, grouped by class.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/=_-",
)
ALPHABET = "".join(_CHARACTER_CLASSES)
CHARACTER_PATTERN = "[A-Za-z0-9+/=_-]"

_CLASS_BY_CHARACTER = {
    character: char_class
    for char_class in _CHARACTER_CLASSES
    for character in char_class
}
_ASCII_SIZE = 128
# Smoothing: the weight of character-level estimates grows with their count, up to _MOST_TRUST.
_PRIOR_COUNT, _MOST_TRUST = 50, 0.8


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios keyed by character bigram."""

    ratios: dict[str, float]

    @classmethod
    def fit(cls, samples: DataFrame) -> RandomnessModel:
        """Fit on all (token, is_secret) rows, ignoring nulls and characters outside ALPHABET.

        If either class has no samples, every string scores 0.
        """
        bigrams = F.regexp_extract_all(
            "token", F.lit(f"(?=({CHARACTER_PATTERN}{{2}}))"), 1
        )
        transitions = samples.select(
            F.col("is_secret").cast("boolean"), F.explode(bigrams)
        )
        counts = {True: Counter(), False: Counter()}
        for is_secret, bigram, count in (
            transitions.dropna().groupBy(1, 2).count().collect()
        ):
            counts[is_secret][bigram] = count
        if not all(counts.values()):
            return cls({})
        random_log_probs = _transition_log_probabilities(counts[True])
        ordinary_log_probs = _transition_log_probabilities(counts[False])
        return cls(
            {
                bigram: random_log_probs[bigram] - ordinary_log_probs[bigram]
                for bigram in random_log_probs
            }
        )

    def score(self, token: Column, max_bigram_score: float = math.inf) -> Column:
        """Return an ASCII string's mean log-likelihood ratio, or null if under two characters."""
        bigrams = (
            chr(a) + chr(b) for a in range(_ASCII_SIZE) for b in range(_ASCII_SIZE)
        )
        ratios_csv = ",".join(
            f"{min(self.ratios.get(bigram, 0), max_bigram_score):.4g}"
            for bigram in bigrams
        )
        lookup = F.split(F.lit(ratios_csv), ",").cast("array<double>")

        def mean_ratio(codes: Column) -> Column:
            bigram_ids = F.transform(
                codes, lambda code, i: F.get(codes, i - 1) * _ASCII_SIZE + code
            )
            total = F.aggregate(
                bigram_ids,
                F.lit(0.0),
                lambda acc, idx: acc + F.nvl(F.get(lookup, idx), F.lit(0.0)),
            )
            return F.try_divide(total, F.size(codes) - 1)

        return let(
            F.transform(F.split(token, ""), lambda char: F.ascii(char)), mean_ratio
        )


def _transition_log_probabilities(counts: Counter) -> dict[str, float]:
    """Return transition log probabilities, smoothed towards character-class transitions."""
    class_counts = Counter()
    for (first, second), count in counts.items():
        class_counts[_CLASS_BY_CHARACTER[first], _CLASS_BY_CHARACTER[second]] += count
    log_probs = {}
    for first, first_class in _CLASS_BY_CHARACTER.items():
        char_total = sum(counts[first + second] for second in ALPHABET)
        class_total = sum(
            class_counts[first_class, second_class] + 1
            for second_class in _CHARACTER_CLASSES
        )
        weight = _MOST_TRUST * char_total / (char_total + _PRIOR_COUNT)
        for second, second_class in _CLASS_BY_CHARACTER.items():
            backoff_prob = (
                (class_counts[first_class, second_class] + 1)
                / class_total
                / len(second_class)
            )
            bigram_prob = counts[first + second] / max(char_total, 1)
            log_probs[first + second] = math.log(
                weight * bigram_prob + (1 - weight) * backoff_prob
            )
    return log_probs
