import pytest

from matchframe.llm.documents import deduplicate_documents, document_key, drop_documents
from matchframe.session import create_local_dataframe
from tests.llm.corpus import sort_rows

# The extra column names deliberately collide with internal temporary columns.
CONFLICTING_SCHEMA = "doc_id long, text string, place long, key string"


def test_deduplicates_by_id_and_text(spark):
    expected = [
        (1, "a", 1, "x"),
        (1, "b", 5, "x"),
        (2, "a", 3, None),
        (None, "a", 1, "x"),
    ]
    duplicates = [(1, "a", 1, "x"), (1, "a", 2, "a"), (None, "a", 7, "x")]
    result_df = deduplicate_documents(
        create_local_dataframe(spark, duplicates + expected, CONFLICTING_SCHEMA),
        document_key(),
    )
    assert sort_rows(result_df.select("row.*")) == sort_rows(expected)


@pytest.mark.parametrize("broadcast_bytes", [-1, 1 << 20])
def test_drops_documents_by_key_and_deduplicates_the_rest(
    spark, configure, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    expected = [(1, "a", 1, "x"), (2, "a", 3, None), (None, None, 1, "x")]
    to_drop = [(1, "b", 5, "x"), (3, "a", 1, "x"), (None, "a", 7, "x")]
    keys_df = create_local_dataframe(spark, to_drop, CONFLICTING_SCHEMA).select(
        document_key()
    )
    result_df = drop_documents(
        create_local_dataframe(
            spark, to_drop + expected + expected[::2], CONFLICTING_SCHEMA
        ),
        keys_df,
    )
    assert sort_rows(result_df) == sort_rows(expected)


def test_dropping_few_documents_avoids_shuffle_when_ids_are_unique(spark, capsys):
    documents_df = create_local_dataframe(
        spark, [(doc_id, "a", 1, "x") for doc_id in range(9)], CONFLICTING_SCHEMA
    )
    result_df = drop_documents(
        documents_df, documents_df.where("doc_id < 2").select(document_key())
    )
    result_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out and result_df.count() == 7
