from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchframe.llm import quality, queries
from matchframe.llm.crf import LinearChainCRF, add_neighbour_features
from matchframe.llm.documents import read_table
from matchframe.llm.line_features import FEATURES, LineBatch
from tests.llm.corpus import make_documents_df, sort_rows, make_edge_case_rows, prose

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed, words):
    """Generate deliberately corrupted prose to use as low-quality test data."""
    return prose(seed, words).replace(" ", "### ")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, (prose if i % 2 else junk)(i, 150)) for i in range(60)]
    labels = [
        *[(i, i % 2) for i in range(60)],
        (0, 1),
        (101, None),
        (None, 0),
        (999, 0),
    ]
    corpus_df = make_documents_df(spark, [*rows, *make_edge_case_rows()])
    return quality.fit_quality_model(
        corpus_df, make_documents_df(spark, labels, LABELS_SCHEMA)
    )


def enumerate_label_chains(model, features):
    """Return all possible label sequences and their probabilities."""
    chains = np.array(list(product([0, 1], repeat=len(features))))
    agreements = np.array([sum(a == b for a, b in pairwise(chain)) for chain in chains])
    weights = np.exp(chains @ features @ model.weights + agreements * model.stickiness)
    return chains, weights / weights.sum()


def test_marginals_match_sum_over_all_label_chains():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 1, 7, 2])
    features = rng.normal(size=(13, 2))
    model = LinearChainCRF(rng.normal(size=2), 0.8)
    distributions = [
        enumerate_label_chains(model, seq)
        for seq in np.split(features, np.cumsum(lengths)[:-1])
    ]
    expected = np.concatenate([probs @ chains for chains, probs in distributions])
    np.testing.assert_allclose(model.marginals(features, lengths), expected)


def test_fit_reaches_local_maximum_of_penalised_likelihood():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(120, 2))
    labels = (features[:, 0] + rng.normal(size=30).repeat(4) > 0).astype(int)
    fitted = LinearChainCRF.fit(features, labels, np.full(30, 4), penalty=0.5)

    def objective(params):
        total = -0.25 * params @ params
        for seq, true_labels in zip(np.split(features, 30), np.split(labels, 30)):
            chains, probs = enumerate_label_chains(
                LinearChainCRF(params[:2], params[2]), seq
            )
            total += np.log(probs[(chains == true_labels).all(axis=1)][0])
        return total

    optimum = np.append(fitted.weights, fitted.stickiness)
    assert fitted.stickiness > 0
    assert all(
        objective(optimum + d / 100) < objective(optimum)
        for d in [*np.eye(3), *-np.eye(3)]
    )


def test_extracts_line_and_neighbour_features():
    lines = LineBatch.of(["Go go go on.\nGo go go on.\n", "#1"])
    first_line = dict(zip(FEATURES, lines.features[0]))
    assert lines.per_text.tolist() == [3, 1] and lines.lengths.tolist() == [
        13,
        13,
        1,
        3,
    ]
    assert (first_line["repeated_word_share"], first_line["distinct_word_share"]) == (
        0.25,
        0.75,
    )
    assert first_line["starts_upper"] == first_line["ends_with_stop"] == 1
    assert lines.features[:, FEATURES.index("repeats_previous_line")].tolist() == [
        0,
        1,
        0,
        0,
    ]
    augmented = add_neighbour_features(np.arange(4.0)[:, None], lines.per_text)
    assert augmented.tolist() == [
        [0, 0, 1, 1],
        [1, 0, 2, 1],
        [2, 1, 2, 1],
        [3, 3, 3, 1],
    ]


def test_score_is_length_weighted_average_of_line_scores(spark, model):
    text = "\n".join([prose("a", 700), junk("b", 300)])
    (row,) = quality.score_documents(
        make_documents_df(spark, [(1, text)]), model
    ).collect()
    lengths = [len(line) + 1 for line in text.split("\n")]
    assert row.line_scores[0] > 0.9 and row.line_scores[-1] < 0.1
    assert row.score == pytest.approx(np.average(row.line_scores, weights=lengths))
    assert row.score == pytest.approx(len(prose("a", 700)) / len(text), abs=0.1)


def test_edge_case_row_scores_depend_only_on_text(spark, model):
    rows = [(1, junk(1, 90)), *make_edge_case_rows()]
    corpus_df = make_documents_df(spark, rows)
    scored = quality.score_documents(corpus_df, model).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert (
        scores[101] == pytest.approx(scores[102])
        and scores[1] < 0.1 < 0.9 < scores[104]
    )
    filtered_df = quality.drop_low_quality_documents(corpus_df, model)
    assert filtered_df.dtypes == corpus_df.dtypes
    assert sort_rows(filtered_df.select("doc_id")) == sort_rows(
        row[:1] for row in scored if row.predicted
    )


def test_model_without_negative_examples_accepts_all_documents(spark):
    empty_df = make_documents_df(spark, [])
    model = quality.fit_quality_model(
        empty_df, make_documents_df(spark, [], LABELS_SCHEMA)
    )
    assert quality.score_documents(empty_df, model).isEmpty()
    assert (
        quality.drop_low_quality_documents(
            make_documents_df(spark, [(1, junk(1, 9))]), model
        ).count()
        == 1
    )


def test_classifies_held_out_documents_accurately(spark, small_dir):
    scores_df = queries.quality_scores(spark, small_dir).where("held_out")
    labelled_df = scores_df.join(read_table(spark, small_dir, "labels"), "doc_id")
    acceptance_rates = dict(labelled_df.groupBy("quality").avg("predicted").collect())
    assert acceptance_rates[1] > 0.97 and acceptance_rates[0] < 0.1


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    flipped_col = F.when(queries.held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = read_table(spark, tiny_dir, "labels").withColumn("quality", flipped_col)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, tiny_dir).write.parquet(f"{tmp_path}/documents.parquet")
    baseline_model, flipped_model = (
        queries.quality_model(spark, str(path)) for path in (tiny_dir, tmp_path)
    )
    assert baseline_model.weights.tolist() == flipped_model.weights.tolist()
