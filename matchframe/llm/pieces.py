"""Pre-tokenisation for byte-level BPE: split text into pieces that are merged independently.

A piece is an English contraction suffix, a run of whitespace, or a run of letters, digits or other
symbols with an optional leading space.
"""

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from matchframe.llm.batches import CharacterClassifier, to_code_points

# A piece boundary depends only on characters within this distance.
CONTEXT_CHARS = 4

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_CLASS_EXAMPLES = ("a", "1", "!")
_WHITESPACE_CLASS = len(_CLASS_EXAMPLES)


def _classify(character: str) -> int:
    """Classify a character using `tokenizers`, whose Unicode version may differ from Python's."""
    pre_tokenise = ByteLevel(add_prefix_space=False).pre_tokenize_str
    class_matches = [
        len(pre_tokenise(example + character)) == 1 for example in _CLASS_EXAMPLES
    ]
    return class_matches.index(True) if any(class_matches) else _WHITESPACE_CLASS


_character_classifier = CharacterClassifier(_classify)


def find_piece_boundaries(data: np.ndarray, text_boundaries: np.ndarray) -> np.ndarray:
    """Return a mask of piece boundaries over the len(data) + 1 offsets of a UTF-8 byte array.

    `text_boundaries` marks the offsets where a text starts or ends, including both ends of `data`.
    """
    is_char_boundary = np.append(data & 0xC0 != 0x80, True)
    code_points = to_code_points(data.tobytes().decode())
    classes = _character_classifier(code_points)
    text_boundaries = text_boundaries[is_char_boundary]
    starts = text_boundaries.copy()
    starts[1:-1] |= classes[1:] != classes[:-1]

    is_last_whitespace = (
        (classes[:-1] == _WHITESPACE_CLASS)
        & (classes[1:] != _WHITESPACE_CLASS)
        & ~text_boundaries[1:-1]
    )
    starts[:-2] |= is_last_whitespace
    starts[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & starts[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~text_boundaries[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        starts[matches + 1] = False
        starts[matches + 1 + len(suffix)] = True

    piece_boundaries = np.zeros(len(is_char_boundary), bool)
    piece_boundaries[is_char_boundary] = starts
    return piece_boundaries
