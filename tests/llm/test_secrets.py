"""All credentials in this file are fake test values."""

import base64
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from matchframe.llm import queries, secrets
from matchframe.llm.documents import read_table
from matchframe.llm.markov import RandomnessModel
from matchframe.session import create_local_dataframe
from tests.llm.corpus import make_documents_df, sort_rows, make_edge_case_rows

SAMPLES_SCHEMA = "token string, is_secret boolean"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, rows, model):
    result = secrets.find_secrets(make_documents_df(spark, rows), model).collect()
    return sort_rows((doc_id, list(map(tuple, spans))) for doc_id, spans in result)


@pytest.fixture(scope="module")
def model(spark, tiny_dir):
    return RandomnessModel.fit(
        secrets.generate_labelled_samples(read_table(spark, tiny_dir))
    )


def test_rules_match_reference_regexes(spark):
    fragments = "token|ToKen|api_key|APIKEY|ſecret|=|:| |'|\"|AKIA|Q7ZZ4X1W|0a1b2c3d4e5f|abc|🙂é|\n"
    rng = random.Random(1)
    rows = [
        (doc_id, "".join(rng.choices(fragments.split("|"), k=400)))
        for doc_id in range(60)
    ]
    rows += [
        (70, "token=token: abcdefgh"),
        (71, "é secret=abcdef " * 5_000),
        *make_edge_case_rows(),
    ]
    expected = sort_rows((doc_id, brute_force(text)) for doc_id, text in rows)
    assert {span[0] for _, spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert collect_secret_spans(spark, rows, RandomnessModel({})) == expected


def test_model_flags_random_strings_but_not_identifiers(spark, model):
    key = "q8Zr2LmX0vTb7KpW4nYd9sHc"
    rows = [
        (1, f"é 🙂 {key}, see"),
        (2, "getUserAccountSettings MAX_RETRY_ATTEMPTS_PER_HOST internationalisations"),
        (3, f"secret: {key}"),
    ]
    expected = [(1, [("random", 4, 28)]), (2, []), (3, [("assign", 0, 32)])]
    assert collect_secret_spans(spark, rows, model) == expected


def test_model_flags_short_standalone_keys_but_not_short_identifiers(spark, model):
    rng = random.Random(3)
    keys = [
        base64.b64encode(rng.randbytes(15)).decode()[: 12 + n % 8] for n in range(400)
    ]
    rows = [(n, f"use {key} here") for n, key in enumerate(keys)]
    rows += [
        (-1, "q8Zr2LmX"),
        (-2, "getUserName max_retry_count international 3D 4K B2B x86"),
    ]
    spans = dict(collect_secret_spans(spark, rows, model))
    hits = [spans[n] == [("random", 4, 4 + len(key))] for n, key in enumerate(keys)]
    assert sum(hits) > 0.9 * len(keys)
    assert spans[-1] == [("random", 0, 8)] and spans[-2] == []


def test_model_classifies_held_out_strings(spark, small_dir, model):
    rng = random.Random(2)
    keys = [base64.b64encode(rng.randbytes(18)).decode() for _ in range(300)]
    keys += [rng.randbytes(11).hex() for _ in range(100)]
    texts = (
        read_table(spark, small_dir).orderBy(F.desc("doc_id")).select("text").take(100)
    )
    words = re.findall(r"\b[a-z]{7,}\b", " ".join(text for (text,) in texts))
    identifiers = [
        rng.choice(["", "_", "-"]).join(rng.choices(words, k=3)) for _ in range(400)
    ]
    samples_df = create_local_dataframe(
        spark, [(token, token in keys) for token in keys + identifiers], SAMPLES_SCHEMA
    )
    flagged_rate = F.avg(
        (model.score(F.col("token")) > secrets.RANDOMNESS_THRESHOLD).cast("int")
    )
    rates = dict(samples_df.groupBy("is_secret").agg(flagged_rate).collect())
    assert rates[True] > 0.97 and rates[False] < 0.01


def test_training_labels_determine_randomness_scores(spark):
    rows = [
        ("abab" * 50, True),
        ("cdcd" * 50, False),
        (None, True),
        ("é", False),
        ("xy", None),
    ]
    model = RandomnessModel.fit(make_documents_df(spark, rows, SAMPLES_SCHEMA))
    scores = (
        spark.range(1)
        .select(*(model.score(F.lit(t)) for t in ("aba", "cdc", "a")))
        .first()
    )
    assert scores[0] == pytest.approx(
        (model.ratios["ab"] + model.ratios["ba"]) / 2, abs=1e-3
    )
    assert scores[0] > 1 and scores[1] < -1 and scores[2] is None


def test_fit_handles_edge_cases_and_empty_input(spark):
    assert RandomnessModel.fit(
        secrets.generate_labelled_samples(
            make_documents_df(spark, make_edge_case_rows())
        )
    ).ratios
    model = RandomnessModel.fit(
        secrets.generate_labelled_samples(make_documents_df(spark, []))
    )
    assert not model.ratios and collect_secret_spans(spark, [], model) == []


def test_report_matches_brute_force_without_python_udfs_or_shuffles(
    spark, small_dir, capsys
):
    expected = []
    for doc_id, text in read_table(spark, small_dir).select("doc_id", "text").collect():
        spans = brute_force(text)
        spans_text = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in secrets.RULES]
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans_text.encode()).hexdigest())
        )
    report_df = queries.leaked_secrets(spark, small_dir)
    rows = report_df.collect()
    assert sort_rows(row[:-1] for row in rows) == sort_rows(expected)
    assert sum("random" in row.spans for row in rows) <= len(rows) // 200
    report_df.explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)
