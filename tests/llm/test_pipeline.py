import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from matchframe.llm.documents import read_table
from tests.llm.corpus import make_documents_df, make_edge_case_rows

SCHEMA = "doc_id long, text string, source string"
EDGE_CASE_ROWS = [
    (*row, None if i % 3 else "web") for i, row in enumerate(make_edge_case_rows())
]


def test_each_stage_consumes_previous_stage_output(spark, tiny_dir, tmp_path, library):
    docs_df = original_df = read_table(spark, tiny_dir)
    outputs = [original_df.collect()]
    for name, apply in corpus_pipeline.STAGES:
        assert docs_df.dtypes == original_df.dtypes
        apply(spark, docs_df, tiny_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        outputs.append(docs_df.collect())
    raw, filtered, exact_deduped, near_deduped, mixed, encoded = outputs
    assert (
        set(raw) > set(filtered) > set(exact_deduped) >= set(near_deduped) >= set(mixed)
    )
    assert max(Counter(mixed).values()) == 2

    texts = {row.doc_id: row.text for row in mixed}
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    for row in encoded:
        assert (
            row.token_ids
            == library.encode(texts[row.doc_id], add_special_tokens=False).ids
        )
        assert (
            row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
        )
    assert sorted(corpus_pipeline.run(spark, tiny_dir).collect()) == sorted(encoded)


def apply_and_collect(spark, tiny_dir, apply, rows) -> Counter:
    docs_df = make_documents_df(spark, rows, SCHEMA)
    result_df = apply(spark, docs_df, tiny_dir)
    assert result_df.dtypes == docs_df.dtypes
    return Counter(row[:3] for row in result_df.collect())


@pytest.mark.parametrize("apply", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_no_rows(spark, tiny_dir, apply):
    assert apply(spark, make_documents_df(spark, [], SCHEMA), tiny_dir).isEmpty()


def test_quality_filter_depends_only_on_text(spark, tiny_dir):
    texts = {row.text for row in read_table(spark, tiny_dir).collect()} | {
        row[1] for row in EDGE_CASE_ROWS
    }
    rows = [(doc_id, text, None) for text in texts for doc_id in (1, 1, None)]
    output_counts = apply_and_collect(
        spark, tiny_dir, corpus_pipeline.filter_quality, rows
    )
    accepted = {text for _, text, _ in output_counts}
    assert (
        accepted
        and accepted < texts
        and output_counts == Counter(row for row in rows if row[1] in accepted)
    )


@pytest.mark.parametrize(
    ("apply", "blanks"),
    [
        (corpus_pipeline.drop_exact_copies, [101, 103]),
        (corpus_pipeline.drop_near_copies, [101]),
    ],
)
def test_deduplication_keeps_one_edge_case_row_per_group(
    spark, tiny_dir, apply, blanks
):
    retained_ids = sorted(
        doc_id
        for doc_id, *_ in apply_and_collect(
            spark, tiny_dir, apply, EDGE_CASE_ROWS
        ).elements()
    )
    assert retained_ids == [-(2**63), *blanks, 104, 105, 106, 107, 108, 108]


def test_mixing_edge_case_rows_respects_copy_limit(spark, tiny_dir):
    output_counts = apply_and_collect(
        spark, tiny_dir, corpus_pipeline.mix_sources, EDGE_CASE_ROWS
    )
    input_counts = Counter(EDGE_CASE_ROWS)
    assert output_counts <= input_counts + input_counts and output_counts.total() > len(
        EDGE_CASE_ROWS
    )
    assert all(
        output_counts[row] == 1 for row in EDGE_CASE_ROWS if not (row[1] or "").strip()
    )


def test_edge_case_rows_are_tokenized_independently(spark, tiny_dir, library):
    encoded = corpus_pipeline.tokenize(
        spark, make_documents_df(spark, EDGE_CASE_ROWS, SCHEMA), tiny_dir
    ).collect()
    expected = [
        library.encode(text or "", add_special_tokens=False).ids
        for _, text, _ in EDGE_CASE_ROWS
    ]
    assert sorted(row.token_ids for row in encoded) == sorted(expected)
