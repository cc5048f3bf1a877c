"""A byte-level BPE vocabulary that encodes and decodes whole Arrow columns."""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchframe.llm.batches import pack_binary_array, unpack_binary_array
from matchframe.llm.merge_trees import EMPTY, MergeRules, merge_many, merge_one
from matchframe.llm.pieces import CONTEXT_CHARS, find_piece_boundaries

DEFAULT_FILE = "byte_bpe_50k.json"

# Maximum leaves per vectorised merge, and the minimum tree count at which vectorising is worthwhile.
_MAX_LEAVES_PER_BATCH = 1 << 17
_MIN_TREES_PER_BATCH = 16


@dataclass(frozen=True)
class Encoding:
    """The tokens of concatenated texts. Offsets are in bytes from the start of the first text."""

    ids: pa.Array
    text_offsets: np.ndarray
    piece_offsets: np.ndarray
    tokens_before_piece: np.ndarray

    @property
    def tokens_before_text(self) -> np.ndarray:
        return self.tokens_before_piece[
            np.searchsorted(self.piece_offsets, self.text_offsets)
        ]

    def by_text(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(self.tokens_before_text, pa.int32()), self.ids
        )


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary of a few megabytes, loaded once and serialised to executors with each job."""

    byte_ids: np.ndarray
    merges: MergeRules
    spellings: pa.Array
    specials: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a JSON file in the `tokenizers` format; defaults to DEFAULT_FILE in $TOKENIZER_DIR."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        config = json.loads(file.read_text(encoding="utf-8"))
        if not _is_supported(config):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
        vocab = config["model"]["vocab"]
        symbols = _byte_symbols()
        pairs = (
            r.split(" ") if isinstance(r, str) else r for r in config["model"]["merges"]
        )
        rules = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64
        ).reshape(-1, 3)
        special_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(symbols)}
        id_to_bytes = {token_id: text for text, token_id in special_tokens.items()}
        for token, token_id in vocab.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(
                    symbol_to_byte[symbol] for symbol in token
                )
        token_bytes = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)]
        )
        byte_ids = np.array([vocab[symbol] for symbol in symbols], np.int32)
        return cls(byte_ids, MergeRules(rules), token_bytes, special_tokens)

    @property
    def context_bytes(self) -> int:
        """The maximum distance in bytes at which surrounding text can affect a piece boundary."""
        return 4 * (CONTEXT_CHARS + 1) + max(map(len, self.specials), default=0)

    def encode(self, texts: pa.Array) -> Encoding:
        """Encode UTF-8 texts, merging each distinct piece once. Special tokens map to their own ids."""
        data, offsets = unpack_binary_array(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[offsets] = True
        matches = (
            m.span()
            for text in self.specials
            for m in re.finditer(re.escape(text), data)
        )
        special_spans = [
            (start, end)
            for start, end in matches
            if not is_split[start + 1 : end].any()
        ]
        is_split[[offset for span in special_spans for offset in span]] = True
        is_boundary = find_piece_boundaries(data, is_split)
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False

        piece_offsets = np.flatnonzero(is_boundary)
        pieces = pack_binary_array(data, piece_offsets).dictionary_encode()
        tokens = self._merge(pieces.dictionary).take(pieces.indices)
        return Encoding(
            tokens.flatten(), offsets, piece_offsets, tokens.offsets.to_numpy()
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode lists of token ids, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        data, offsets = unpack_binary_array(
            self.spellings.take(valid_ids).fill_null(b"")
        )
        ends = np.cumsum(token_ids.value_lengths().fill_null(0).to_numpy())
        texts = pack_binary_array(data, offsets[np.append(0, ends)]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _merge(self, pieces: pa.Array) -> pa.LargeListArray:
        """Return each piece's token ids. Pieces are padded to powers of two and batched by width."""
        data, offsets = unpack_binary_array(pieces)
        tokens = self.byte_ids[data]
        lengths = np.diff(offsets)
        for text, token_id in self.specials.items():
            if (index := pc.index(pieces, text).as_py()) >= 0:
                tokens[offsets[index] : offsets[index + 1]] = [token_id] + [EMPTY] * (
                    len(text) - 1
                )
        widths = 1 << np.frexp(lengths)[1].astype(np.int64)
        for width in np.unique(widths).tolist():
            piece_indices = np.flatnonzero(widths == width)
            batch_size = max(_MAX_LEAVES_PER_BATCH // width, 1)
            for rows in np.split(
                piece_indices, range(batch_size, len(piece_indices), batch_size)
            ):
                valid_mask = np.arange(width) < lengths[rows, None]
                positions = (offsets[rows, None] + np.arange(width))[valid_mask]
                padded_tokens = np.full(valid_mask.shape, EMPTY, np.int32)
                padded_tokens[valid_mask] = tokens[positions]
                if len(rows) >= _MIN_TREES_PER_BATCH:
                    padded_tokens = merge_many(padded_tokens, self.merges)
                else:
                    padded_tokens = np.stack(
                        [merge_one(row, self.merges) for row in padded_tokens]
                    )
                tokens[positions] = padded_tokens[valid_mask]
        is_token = tokens != EMPTY
        return pa.LargeListArray.from_arrays(
            np.append(0, np.cumsum(is_token))[offsets], tokens[is_token]
        )


def _byte_symbols() -> list[str]:
    """Map each byte to its own character if visible, else to the next unused one from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(fallback_chars)
        for c in map(chr, range(256))
    ]


def _is_supported(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    added_tokens = config["added_tokens"]
    texts = [token["content"] for token in added_tokens]
    prefixes = {text[:length] for text in texts for length in range(1, len(text))}
    suffixes = {text[start:] for text in texts for start in range(1, len(text))}
    overlapping = prefixes & suffixes or any(
        a != b and a in b for a in texts for b in texts
    )
    return (
        model["type"] == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
        and not overlapping
    )
