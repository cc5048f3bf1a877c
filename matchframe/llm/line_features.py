"""Language-independent line features for the quality model: text shape and repetition."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np

from matchframe.llm.batches import CharacterClassifier, to_code_points

FEATURES = (
    "upper_share",
    "letter_share",
    "digit_share",
    "space_share",
    "stop_share",
    "symbol_share",
    "repeated_word_share",
    "distinct_word_share",
    "log_word_length",
    "starts_upper",
    "ends_with_stop",
    "repeats_previous_line",
    "log_length",
)

_UPPER, _LETTER, _DIGIT, _SPACE, _STOP, _SYMBOL = _CLASSES = range(6)
# Punctuation commonly used in Latin and CJK prose.
_PUNCTUATION = ".,;:?'\"()-’“”«»。，、？"
_STRETCH_CHARS = 1 << 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _classify(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _UPPER if category == "Lu" else _LETTER
    if category[0] == "N":
        return _DIGIT
    return (
        _SPACE
        if character.isspace()
        else _STOP if character in _PUNCTUATION else _SYMBOL
    )


_character_classifier = CharacterClassifier(_classify)


@dataclass(frozen=True)
class LineBatch:
    """Concatenated line features for a batch of texts. Line lengths include the newline."""

    features: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> LineBatch:
        """Extract line features from `texts`. Every text has at least one line, possibly empty."""
        joined = "\n".join(texts) + "\n"
        start = 0
        chunk_features = []
        while start < len(joined):
            end = joined.find("\n", start + _STRETCH_CHARS) + 1 or len(joined)
            chunk_features.append(
                _extract_local_features(to_code_points(joined[start:end]))
            )
            start = end
        local_features, lengths, hashes = (
            np.concatenate(parts) for parts in zip(*chunk_features)
        )
        line_counts = np.array([text.count("\n") + 1 for text in texts])
        repeats_previous = (hashes == np.roll(hashes, 1)) & (lengths > 1)
        repeats_previous[np.cumsum(line_counts) - line_counts] = False
        features = np.column_stack(
            [local_features, repeats_previous, np.log10(lengths)]
        )
        return cls(features, lengths, line_counts)


def _extract_local_features(
    code_points: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each line's context-independent features, its length and a hash of its words."""
    ends = np.flatnonzero(code_points == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    lengths = ends - starts + 1
    classes = _character_classifier(code_points)
    counts = np.array(
        [np.add.reduceat(classes == c, starts, dtype=np.int32) for c in _CLASSES]
    )

    is_non_space = classes != _SPACE
    char_hashes = code_points * is_non_space
    char_hashes[1:] += char_hashes[:-1] * _HASH_MULTIPLIER
    char_hashes *= (char_hashes >> 11 | 1) * is_non_space
    word_starts = np.flatnonzero(is_non_space & ~np.roll(is_non_space, 1))
    n_words = np.diff(word_starts.searchsorted(ends), prepend=0)
    word_line_idx = np.repeat(np.arange(len(ends)), n_words)
    word_keys = word_line_idx << 32 | np.add.reduceat(
        char_hashes, word_starts, dtype=np.uint32
    )
    n_words = np.maximum(n_words, 1)

    def adjacent_duplicate_ratio(keys: np.ndarray) -> np.ndarray:
        duplicate_line_idx = word_line_idx[1:][keys[1:] == keys[:-1]]
        return np.bincount(duplicate_line_idx, minlength=len(ends)) / n_words

    features = [
        *np.sqrt(counts / lengths),
        adjacent_duplicate_ratio(word_keys),
        1 - adjacent_duplicate_ratio(np.sort(word_keys)),
        np.log10(1 + (lengths - counts[_SPACE]) / n_words),
        classes[starts] == _UPPER,
        classes[ends - 1] == _STOP,
    ]
    return (
        np.column_stack(features),
        lengths,
        np.add.reduceat(char_hashes, starts, dtype=np.uint32),
    )
