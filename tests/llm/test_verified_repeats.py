import random

import pytest

from matchframe.llm import repeats
from matchframe.llm.suffix_index import SuffixIndex
from matchframe.llm.verified_repeats import VerifiedRepeats
from tests.llm.corpus import make_documents_df, sort_rows, make_edge_case_rows, prose
from tests.llm.test_repeats import brute_force, collect_results

LENGTH = 70


def test_incremental_updates_match_brute_force_and_compare_only_new_candidates(
    spark, folder, monkeypatch
):
    rng = random.Random(0)
    original_compare = repeats.compare_excerpts
    compared_ids = []
    fragments = [prose(seed, rng.randint(5, 25)) for seed in range(25)]
    mixed_rows = [
        (doc_id, " ".join(rng.choices(fragments, k=3))) for doc_id in range(20)
    ]
    unique_text, shared_text, duplicate_text = (
        prose(seed, 40) for seed in ("lone", "shared", "again")
    )
    batches = [
        [
            *mixed_rows[:10],
            *make_edge_case_rows(),
            (50, unique_text),
            (51, f"<{shared_text[:180]}"),
            (52, shared_text),
            (53, duplicate_text),
        ],
        [*mixed_rows[10:], (53, duplicate_text)],
        [(60, f"[{unique_text[40:]}] {prose('own', 30)} [{shared_text[120:]}]")],
    ]

    def spy_compare(excerpts, *args):
        compared_ids.append({row.key.doc_id for row in excerpts.collect()})
        return original_compare(excerpts, *args)

    monkeypatch.setattr(repeats, "compare_excerpts", spy_compare)
    index = SuffixIndex(folder / "index", LENGTH, shards=2)
    rows = []
    assert VerifiedRepeats(folder / "repeats", index).spans().isEmpty()
    for batch_id, batch in enumerate(batches):
        rows += batch
        index.add(str(batch_id), make_documents_df(spark, batch))
        # Simulate the partial output of an interrupted update.
        ((folder / "repeats").next_version() / "spans").created()
        verified = VerifiedRepeats(folder / "repeats", index)
        corpus_df = make_documents_df(spark, rows)
        verified.update(corpus_df)
        verified.update(corpus_df)
        result_df = repeats.remove_spans(corpus_df, verified.spans())
        assert collect_results(result_df) == sort_rows(brute_force(rows, LENGTH))
    assert len(compared_ids) == len(batches) and {50, 52, 60} <= compared_ids[-1] <= {
        50,
        51,
        52,
        60,
    }
    with pytest.raises(ValueError, match="another index"):
        VerifiedRepeats(folder / "repeats", SuffixIndex(folder / "other", LENGTH))
