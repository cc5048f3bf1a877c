import math
import random
from collections import Counter, defaultdict

import pytest

from matchframe.llm import mixing, queries
from matchframe.llm.documents import read_table
from tests.llm.corpus import make_documents_df, sort_rows, make_edge_case_rows

SCHEMA = "doc_id long, text string, source string"


def make_corpus_rows(source_counts):
    rng = random.Random(1)
    sources = [source for source, count in source_counts.items() for _ in range(count)]
    return [
        (doc_id, "word " * rng.randint(1, 90), source)
        for doc_id, source in enumerate(sources)
    ]


def reference_targets(sizes, weights):
    """Compute per-source targets: allocate by weight, apply caps and redistribute the excess."""
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        shares = {
            s: remaining_budget * weights[s] / sum(map(weights.get, uncapped))
            for s in uncapped
        }
        if not (
            newly_capped := {
                s: 2 * sizes[s] for s in shares if shares[s] > 2 * sizes[s]
            }
        ):
            return capped | shares
        capped |= newly_capped
    return capped


def group_by_source(plan_df):
    groups = defaultdict(list)
    for row in plan_df.collect():
        groups[row.source].append(row)
    return groups


def assert_targets_met(groups):
    sources = sorted(groups, key=lambda source: (source is None, source))
    sizes = {source: sum(row.size for row in groups[source]) for source in sources}
    targets = reference_targets(
        sizes, {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    )
    for source, rows in groups.items():
        assert rows[0].source_size == sizes[source]
        assert rows[0].target == pytest.approx(targets[source])
        abs_error = abs(sum(row.copies * row.size for row in rows) - targets[source])
        assert abs_error <= max(row.size for row in rows) / 2 + 1e-6
        assert all(0 <= row.copies <= 2 for row in rows)


def test_rates_are_exponential_tilts_that_meet_the_targets(spark):
    rows = make_corpus_rows(
        {"B": 150, "a": 900, "é": 310, "z": 200, None: 60, "zz": 420}
    )
    groups = group_by_source(
        mixing.plan_mix(make_documents_df(spark, rows, SCHEMA), queries.SOURCE_WEIGHTS)
    )
    assert_targets_met(groups)
    for rows in groups.values():
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=1e-5
        )
        tilts = [math.log(row.rate) / row.size for row in rows if row.rate < 2]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) for row in rows
        )


def test_copy_counts_match_rates_when_downsampling(spark):
    corpus_df = make_documents_df(
        spark, make_corpus_rows({"big": 3_000, "unwanted": 20}), SCHEMA
    )
    groups = group_by_source(
        mixing.plan_mix(corpus_df, mixing.named_weights({"big": 1}), budget=0.3)
    )
    assert not any(row.copies for row in groups["unwanted"])
    for is_short in (True, False):
        rows = [row for row in groups["big"] if (row.size < 40) == is_short]
        assert sum(r.copies for r in rows) == pytest.approx(
            sum(r.rate for r in rows), rel=0.08
        )


def test_mixing_edge_case_rows_is_independent_of_partitioning(spark):
    edge_case_rows = [
        (doc_id, text, ["a", None, "b"][(doc_id or 0) % 3])
        for doc_id, text in make_edge_case_rows()
    ]
    corpus_df = make_documents_df(
        spark,
        [*make_corpus_rows({"a": 50, "b": 40}), *edge_case_rows, (200, None, "c")],
        SCHEMA,
    )
    plan_df = mixing.plan_mix(corpus_df, queries.SOURCE_WEIGHTS)
    groups = group_by_source(plan_df)
    expected_counts = Counter()
    assert_targets_met(groups)
    assert [(row.size, row.copies) for row in groups["c"]] == [(0, 1)]
    for row in sum(groups.values(), []):
        expected_counts[row.doc_id] += row.copies
    mixed_df = mixing.mix(corpus_df.repartition(5), queries.SOURCE_WEIGHTS)
    assert mixed_df.dtypes == corpus_df.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts


def test_empty_input_returns_no_rows(spark):
    assert (
        sort_rows(
            mixing.mix(make_documents_df(spark, [], SCHEMA), queries.SOURCE_WEIGHTS)
        )
        == []
    )


def test_report_meets_every_target(spark, small_dir):
    report_df = queries.source_mix(spark, small_dir).join(
        read_table(spark, small_dir), "doc_id"
    )
    groups = group_by_source(report_df)
    assert_targets_met(groups)
    for row in sum(groups.values(), []):
        assert (
            row.size == len(row.text.encode().split())
            and row.taken == row.size * row.copies
        )


def test_sampling_buckets_are_not_skewed_at_any_rate(spark):
    rates_expr = (
        "explode(array(0D, 1e-12D, 0.5D, 0.999999D, 1D, 1.000001D, 2D)) AS rate"
    )
    draws_df = mixing.with_pareto_draws(
        spark.range(20_000).selectExpr("id AS key", "5 AS size", rates_expr)
    )
    bucket_counts = draws_df.groupBy("rate", "bucket").count().toPandas()
    assert bucket_counts["bucket"].notna().all() and bucket_counts["count"].max() < 30


def test_negative_draw_probability_matches_fractional_part_of_rate(spark):
    rates_expr = "explode(array(0.1D, 0.5D, 1.8D)) AS rate"
    draws_df = mixing.with_pareto_draws(
        spark.range(20_000).selectExpr("id AS key", "5 AS size", rates_expr)
    )
    negative_counts = dict(draws_df.where("draw < 0").groupBy("rate").count().collect())
    assert negative_counts == pytest.approx(
        {0.1: 2_000, 0.5: 10_000, 1.8: 16_000}, abs=250
    )
