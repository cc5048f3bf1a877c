import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchframe.llm import bpe, queries
from matchframe.llm.documents import read_table
from matchframe.llm.token_counts import count_tokens
from matchframe.llm.vocabulary import Vocabulary
from tests.llm.corpus import make_documents_df, sort_rows, make_edge_case_rows, prose

FRAGMENTS = [
    *[
        "'",
        "'s",
        "'t",
        "'re",
        "'ve",
        "'m",
        "'ll",
        "'d",
        "'S",
        "r",
        "l",
        "e",
        "aaa",
        "the",
        "12",
    ],
    *[
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\x85",
        "\x1c",
        "　",
        "!",
        "é",
        "é",
        "語",
        "🙂",
        "½",
    ],
    *["<|endoftext|>", "<|endof", "text|>"],
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")
).map("".join)


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=20))
def test_encoding_matches_reference_tokenizer_and_round_trips(
    vocabulary, library, texts
):
    ids = vocabulary.encode(pa.array(texts).cast(pa.binary())).by_text()
    assert ids.to_pylist() == [get_token_ids(library, text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == texts


def test_equal_rank_pairs_merge_left_to_right_in_short_and_long_texts(
    vocabulary, library
):
    texts = [
        pattern * count
        for pattern in ("a", "ab", "=", " ")
        for count in [*range(70), 3_001]
    ]
    ids = vocabulary.encode(pa.array(texts).cast(pa.binary())).by_text()
    assert ids.to_pylist() == [get_token_ids(library, text) for text in texts]


def test_encodes_and_decodes_each_dataframe_row(spark, vocabulary, library):
    encoded_df = bpe.encode(make_documents_df(spark, make_edge_case_rows()), vocabulary)
    assert sort_rows(encoded_df) == sort_rows(
        (doc_id, get_token_ids(library, text)) for doc_id, text in make_edge_case_rows()
    )
    decoded_df = bpe.decode(encoded_df, vocabulary)
    assert sort_rows(decoded_df) == sort_rows(
        (doc_id, text or "") for doc_id, text in make_edge_case_rows()
    )


def test_decode_handles_invalid_utf8_and_unknown_ids(spark, vocabulary, library):
    rng = random.Random(1)
    sequences = [
        [50_256, 60_000, 13],
        [],
        *[rng.choices(range(300), k=9) for _ in range(200)],
    ]
    rows = [*enumerate(sequences), (-1, None), (-2, [None, -5, 13])]
    encoded_df = make_documents_df(spark, rows, "doc_id long, token_ids array<int>")
    expected = {
        i: library.decode(ids, skip_special_tokens=False)
        for i, ids in enumerate(sequences)
    }
    assert dict(bpe.decode(encoded_df, vocabulary).collect()) == expected | {
        -1: "",
        -2: ".",
    }


def test_rejects_non_byte_level_tokenizers(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(str(tokenizer_dir / "word_bpe_49k.json"))


@pytest.mark.parametrize(("chunk_bytes", "overlap"), [(16_384, 128), (90, 40), (5, 1)])
def test_chunked_token_counts_match_full_text_counts(
    spark, vocabulary, library, chunk_bytes, overlap
):
    rng = random.Random(2)
    fuzzed_rows = [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=20 * doc_id))) for doc_id in range(60)
    ]
    rows = [*fuzzed_rows, *make_edge_case_rows(), *make_edge_case_rows()[3:4]]
    counts_df = count_tokens(
        make_documents_df(spark, rows), vocabulary, chunk_bytes, overlap
    )
    expected = [
        (doc_id, len((text or "").encode()), len(get_token_ids(library, text)))
        for doc_id, text in rows
    ]
    assert sort_rows(counts_df.drop("overlap")) == sort_rows(expected)


def test_overlap_grows_only_when_chunks_do_not_align(spark, vocabulary):
    rows = [
        (1, "Short."),
        (2, prose(1, 500)),
        (3, f"{prose(1, 100)} {'ab' * 400} {prose(2, 400)}"),
    ]
    counts_df = count_tokens(
        make_documents_df(spark, rows), vocabulary, chunk_bytes=256, overlap=64
    )
    overlaps = dict(counts_df.select("doc_id", "overlap").collect())
    assert (overlaps[1], overlaps[2]) == (0, 64) and overlaps[3] > 64


def test_handles_empty_input(spark, vocabulary):
    assert bpe.encode_and_decode(make_documents_df(spark, []), vocabulary).isEmpty()
    assert count_tokens(make_documents_df(spark, []), vocabulary).isEmpty()


def test_reports_match_reference_tokenizer(spark, small_dir, library):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = read_table(spark, small_dir).select("doc_id", "text").collect()
    reference_rows = [
        (doc_id, text, get_token_ids(library, text)) for doc_id, text in rows
    ]
    expected_round_trips = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(t))
        for doc_id, t, ids in reference_rows
    ]
    expected_counts = [
        (doc_id, len(text.encode()), len(ids), len(ids) > 512)
        for doc_id, text, ids in reference_rows
    ]
    assert sort_rows(queries.token_round_trips(spark, small_dir)) == sort_rows(
        expected_round_trips
    )
    assert sort_rows(
        queries.token_counts(spark, small_dir).drop("overlap")
    ) == sort_rows(expected_counts)
