"""Detect credentials in text using only DataFrame operations, without a shuffle.

Three regex rules match secrets with a known format. A `RandomnessModel` adds strings that no rule
covers and that look more like random keys than identifiers; it never suppresses a rule match.
A short string must reach the same total score as one of `MIN_RANDOM_RUN_CHARS` characters.

A null or empty text has no secrets. Every input row produces one output row, even if its id is
null or duplicated, and an empty table produces an empty result. The cost is O(n log n) in the
number of matches in a text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.documents import doc_id, sanitise_text
from matchframe.llm.expressions import let, prefix_sums
from matchframe.llm.markov import CHARACTER_PATTERN, RandomnessModel

# Strings at least this long are classified by mean score, and shorter ones by total score.
MIN_RANDOM_RUN_CHARS = 20
# Log-likelihood ratio, in nats per character, above which a string is classified as random.
RANDOMNESS_THRESHOLD = 0.5
TRAINING_DOCUMENTS = 2_000

# A value assigned to a credential-like name, a cloud access key id, and a long hexadecimal string.
RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
SECRET_KINDS = (*RULES, "random")

_MIN_ASSIGNED_CHARS = 6
# Per-bigram score cap (in nats) for short strings, so a rare bigram such as "3D" is not flagged.
_MAX_BIGRAM_SCORE = 3.0
_WORDS_PER_SAMPLE = 16


def find_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    threshold: float = RANDOMNESS_THRESHOLD,
    min_chars: int = 2,
) -> DataFrame:
    """Return each row's doc_id and `spans` (kind, start, end), ordered by start, then `SECRET_KINDS`.

    Offsets count code points from 0, and the end is exclusive. An `assign` span includes the name.
    """
    texts = documents.select(doc_id(), sanitise_text().alias("text"))
    text = F.col("text")

    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, RULES["assign"], 2)) >= _MIN_ASSIGNED_CHARS
        )

    total_threshold = threshold * (MIN_RANDOM_RUN_CHARS - 1)

    def is_random(match: Column) -> Column:
        size = F.length(match)
        total_score = model.score(match, _MAX_BIGRAM_SCORE) * (size - 1)
        short_case = F.when(size < MIN_RANDOM_RUN_CHARS, total_score > total_threshold)
        return short_case.otherwise(model.score(match) > threshold)

    # Shorter runs have too few bigrams to exceed the total score threshold.
    min_run_length = min(
        int(total_threshold / _MAX_BIGRAM_SCORE) + 2, MIN_RANDOM_RUN_CHARS
    )
    candidate_pattern = f"(?<!{CHARACTER_PATTERN}){CHARACTER_PATTERN}{{{max(min_chars, min_run_length)},}}"
    spans = F.concat(
        _find_match_spans(text, "assign", RULES["assign"], has_long_value),
        _find_match_spans(text, "access", RULES["access"], F.isnotnull),
        _find_match_spans(text, "hex", RULES["hex"], F.isnotnull),
        _find_match_spans(text, "random", candidate_pattern, is_random),
    )
    return texts.select(
        "doc_id", let(F.sort_array(spans), _label_and_filter_spans).alias("spans")
    )


def _find_match_spans(
    text: Column, kind: str, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return (start, kind rank, end) for the leftmost non-overlapping matches that pass `predicate`.

    Spark does not report match offsets, so they are computed as prefix sums of match and gap lengths.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_sums(
            F.zip_with(gaps, matches, lambda gap, m: F.length(gap) + m["size"])
        )

        def build_span(match: Column, end: Column) -> Column:
            start = end - match["size"]
            rank = F.lit(SECRET_KINDS.index(kind))
            fields = start.alias("start"), rank.alias("rank"), end.alias("end")
            return F.when(match["accepted"], F.struct(*fields))

        spans = F.array_compact(F.zip_with(matches, ends, build_span))
        return F.when(F.exists(matches, lambda m: m["accepted"]), spans).otherwise(
            F.array()
        )

    def evaluate_match(match: Column) -> Column:
        return F.struct(
            F.length(match).alias("size"), predicate(match).alias("accepted")
        )

    return let(
        F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), evaluate_match),
        locate_matches,
    )


def _label_and_filter_spans(ordered: Column) -> Column:
    """Label sorted spans by kind and drop model detections contained in the preceding span."""

    def should_keep(span: Column, index: Column) -> Column:
        is_covered = F.get(ordered, index - 1)["end"] >= span["end"]
        return (span["rank"] < len(RULES)) | (index == 0) | ~is_covered

    def label_span(span: Column) -> Column:
        kind = F.lit(list(SECRET_KINDS))[span["rank"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return F.transform(F.filter(ordered, should_keep), label_span)


def generate_labelled_samples(
    documents: DataFrame, n_documents: int = TRAINING_DOCUMENTS
) -> DataFrame:
    """Generate (token, is_secret) training rows for a corpus without manual labels.

    About `n_documents` texts are sampled by hash. Positive examples are the values matched by the
    rules, plus digests of the texts' words in common key encodings. Negative examples are
    identifiers built from those words in common naming styles.
    """
    sample_interval = -(-documents.count() // n_documents) or 1
    sampled = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(sample_interval)) == 0)
    texts = sampled.select(sanitise_text().alias("text"))

    word, gap = "([A-Za-z]++)", "[^A-Za-z]++"
    phrase_pattern = (
        f"{word}{gap}{word}{gap}{word}(?:{gap}[A-Za-z]++){{0,{_WORDS_PER_SAMPLE - 3}}}"
    )
    phrases = F.regexp_extract_all("text", F.lit(phrase_pattern), 0)
    synthetic_samples = F.transform(
        phrases, lambda phrase: let(F.split(F.lower(phrase), gap), _synthesise_samples)
    )
    rule_matches = [
        F.regexp_extract_all("text", F.lit(pattern), 2 if kind == "assign" else 0)
        for kind, pattern in RULES.items()
    ]
    rule_samples = F.transform(
        F.concat(*rule_matches), lambda value: _sample_struct(value, True)
    )
    return texts.select(F.inline(F.concat(F.flatten(synthetic_samples), rule_samples)))


def _synthesise_samples(words: Column) -> Column:
    parts = [words[i] for i in range(3)]
    digest = F.sha1(F.concat_ws(" ", words))
    encoded = F.base64(F.unhex(digest))
    number = F.pmod(F.hash(words), F.lit(2100)).cast("string")
    keys = [
        digest,
        encoded,
        F.translate(F.reverse(encoded), "+/=", "-_"),
        F.upper(encoded),
    ]
    identifiers = [
        *(F.concat_ws(separator, *parts) for separator in ("", "_", "-", "/")),
        F.concat(*map(F.initcap, parts)),
        F.upper(F.concat_ws("_", *parts)),
        F.concat(parts[0], F.lit("="), parts[1], F.initcap(parts[2]), number),
        F.concat_ws("-", parts[0], number, F.reverse(number), parts[1]),
    ]
    return F.array(
        *(_sample_struct(k, True) for k in keys),
        *(_sample_struct(i, False) for i in identifiers),
    )


def _sample_struct(token: Column, is_secret: bool) -> Column:
    return F.struct(token.alias("token"), F.lit(is_secret).alias("is_secret"))
