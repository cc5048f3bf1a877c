import hashlib
import re

import duckdb
from pyspark.sql import functions as F

from matchframe.llm import exact_dedup, queries
from matchframe.llm.documents import document_key
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    prose,
    min_non_null,
)

ROWS = [
    (3, prose(1, 900)),
    (1, prose(1, 900).replace(" ", " \t").replace("\n", "\r\n")),
    (2, prose(1, 900) + " "),
    (4, prose(1, 900).upper()),
    (5, prose(1, 900).replace(" ", "\xa0", 1)),
    (6, f"{prose(2, 300)} {prose(3, 300)}"),
    (7, f"{prose(3, 300)} {prose(2, 300)}"),
    (8, " "),
    *[
        (1_000 + i, prose("crowd", 30))
        for i in range(exact_dedup.HOT_KEY_THRESHOLD + 5)
    ],
    *make_edge_case_rows(),
]


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_duplicate_groups_match_full_text_comparison(spark):
    normalized = {row: normal(row[1]) for row in ROWS}
    expected = []
    for (doc_id, _), text in normalized.items():
        ids = [row[0] for row in ROWS if normalized[row] == text]
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.append(
            (doc_id, min_non_null(ids), len(ids), doc_id == min_non_null(ids), digest)
        )
    assert sort_rows(
        exact_dedup.find_duplicate_groups(make_documents_df(spark, ROWS), 8)
    ) == sort_rows(expected)


def test_deduplication_keeps_one_complete_row_per_text(spark):
    corpus_df = make_documents_df(spark, ROWS)
    deduplicated_df = exact_dedup.drop_exact_duplicates(corpus_df)
    rows = deduplicated_df.collect()
    assert deduplicated_df.dtypes == corpus_df.dtypes and set(rows) <= set(
        corpus_df.collect()
    )
    assert sorted(normal(row.text) for row in rows) == sorted(
        {normal(text) for _, text in ROWS}
    )


def test_chunking_is_lossless_and_stable_under_insertion(spark):
    texts = [
        prose(1, 2_000),
        "New words first. " + prose(1, 2_000),
        "é🙂" * 20_000,
        " a  b ",
        "",
    ]
    chunks_col = exact_dedup.split_content_defined_chunks(F.col("text"), 16)
    chunks = dict(
        make_documents_df(spark, enumerate(texts))
        .select("doc_id", chunks_col)
        .collect()
    )
    assert ["".join(chunks[doc_id]) for doc_id in range(len(texts))] == texts
    assert len(chunks[0]) > 50 and len(set(chunks[0]) - set(chunks[1])) == 1
    assert max(map(len, chunks[2])) == exact_dedup.MAX_CHUNK_CHARS


def test_chunk_hash_collisions_are_resolved_by_content(spark):
    rows = [(0, "p"), (1, "q"), (2, "p"), *[(3 + i, "xy"[i % 2]) for i in range(300)]]
    chunks_df = make_documents_df(spark, rows).select(
        document_key(), F.lit(0), "text", (F.col("doc_id") < 3).cast("long")
    )
    chunk_ids_df = exact_dedup.assign_chunk_ids(
        chunks_df.toDF("key", "position", "chunk", "hash")
    )
    first_doc_ids = dict(chunk_ids_df.select("key.doc_id", "chunk_id.doc_id").collect())
    assert first_doc_ids == {
        doc_id: {"p": 0, "q": 1, "x": 3, "y": 4}[text] for doc_id, text in rows
    }


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_report_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'")
        expected = conn.sql(exact_dedup.DUPLICATE_GROUPS_SQL).fetchall()
    assert sort_rows(queries.exact_copies(spark, small_dir)) == sort_rows(expected)
