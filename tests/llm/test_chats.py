"""All messages in this file are synthetic test data."""

import random
import re
from collections import Counter
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from matchframe.llm import quotes
from matchframe.llm.chats import MIN_QUOTE_SHARE, build_chats, with_buckets
from tests.llm.corpus import make_documents_df, sort_rows, prose

SCHEMA = "conv_id long, turn long, role string, text string"
QUESTION = "Where does the ferry leave from?\nI could not find the pier on the map."
ANSWER = "It leaves from the north pier."
THREAD = [
    (1, 0, "ann", QUESTION),
    (
        1,
        1,
        "bob",
        f"Ann wrote:\r\n> WHERE does the\r\n>   ferry leave from?\r\n\r\n{ANSWER}",
    ),
    (1, 2, "cy", "> I could not find the pier on the map.\nThe map is out of date."),
    (1, 3, "ann", f"Thanks!\n> > {QUESTION.replace('\n', '\n>> ')}\n> {ANSWER}"),
    (
        1,
        4,
        "dee",
        "> Words that nobody here ever wrote.\n>> The map is out of date.\nAgreed.",
    ),
    (1, 5, "eve", "Something else entirely."),
    (2, 9, "fay", f"> {ANSWER}\nWrong thread."),
]


def collect_chat_texts(chats_df):
    return sorted([turn.text for turn in chat.turns] for chat in chats_df.collect())


def test_parses_nested_quotes_attributions_and_code_blocks(spark):
    text = "Bo wrote:\n> Al wrote:\n> > a\n>>b\n > c\nmine > yours\n```\n>>> 1 + 1\n```"
    parsed = spark.range(1).select(quotes.parse_passages(F.lit(text))).first()[0]
    assert parsed == [(2, "a\nb"), (1, "c"), (0, "mine > yours\n```\n>>> 1 + 1\n```")]


def test_strips_only_real_attributions_and_preserves_code_blocks(spark):
    warning = "No. Do not deploy on Friday, whatever the vendor wrote:"
    code = "```\nAnn wrote:\n> make\n```"
    nested = "````md\n```\n> shown\n```\n````"
    expected = {
        f"{warning}\n> Is it safe?\nBye": f"{warning}\nBye",
        "On Friday, mind what the vendor wrote:\n> Safe?": "On Friday, mind what the vendor wrote:",
        "On Tue, 3 Jan 2023 at 10:15, Ann B. Lee <ann@example.org> wrote:\n\n> Hi\nBye": "Bye",
        f"{code}\nOn Monday, Ann wrote:\n> Hi": code,
        f"{nested}\n> Hi": nested,
        "```ls```\n> Hi\nBye": "```ls```\nBye",
        "~~~\n> never closed": "~~~\n> never closed",
    }
    texts_df = spark.createDataFrame([(text,) for text in expected], "text string")
    unquoted_col = quotes.extract_unquoted_text(quotes.parse_passages(texts_df.text))
    assert dict(texts_df.select("text", unquoted_col).collect()) == expected


def test_common_phrase_in_external_quote_does_not_link_messages(spark):
    external = prose(1, 40).replace("\n", "\n> ")
    rows = [
        (1, 0, "ann", f"{ANSWER}\nThanks."),
        (1, 1, "bob", f"> {external}\n> Thanks.\nSee?"),
    ]
    chats_df = build_chats(
        make_documents_df(spark, rows, SCHEMA), follow_unquoted=False
    )
    assert [len(texts) for texts in collect_chat_texts(chats_df)] == [1, 1]


def reference_units(text):
    """Yield (quote level, text, votes, share) for each quotable unit in a message."""
    for level, lines in groupby(text.split("\n"), lambda line: line.count(">")):
        lines = [" ".join(line.replace(">", "").lower().split()) for line in lines]
        passage = " ".join(lines)
        sentences = {
            s for span in (passage, *lines) for s in re.split(r"(?<=[.!?]) ", span)
        }
        parts = {*lines, *sentences} - {passage}
        yield level, passage, max(len(passage), 1 + sum(map(len, parts))), 1
        yield from (
            (level, part, len(part), len(part) / len(passage)) for part in parts
        )


def reference_parents(texts):
    source_turns = {}
    for turn, text in enumerate(texts):
        units, votes, shares = list(reference_units(text)), Counter(), Counter()
        for level, unit, chars, share in units:
            if level and unit in source_turns:
                votes[level, source_turns[unit]] += chars
                shares[level, source_turns[unit]] += share
        matches = [
            (-key[0], votes[key], key[1])
            for key in votes
            if shares[key] >= MIN_QUOTE_SHARE
        ]
        source_turns.update({unit: turn for level, unit, *_ in units if not level})
        if turn:
            yield turn, max(matches)[2] if matches else turn - 1, bool(matches)


def test_reply_links_match_brute_force_on_random_threads(spark):
    rng, threads = random.Random(3), {}
    words = "pier ferry map north ticket late rain harbour".split()
    phrases = [
        " ".join(rng.choices(words, k=n % 7 + 1)) + rng.choice(".?,") for n in range(40)
    ]
    for conv_id in range(30):
        bodies = [
            [" ".join(rng.choices(phrases, k=rng.randint(1, 2))) for _ in range(3)]
        ]
        threads[conv_id] = ["\n".join(bodies[0])]
        for _ in range(11):
            sources = [
                rng.choice([*bodies, phrases[:5]]) for _ in range(rng.randint(0, 2))
            ]
            quoted = [
                f"{'> ' * level}{line.upper()}"
                for level, source in enumerate(sources, 1)
                for line in source[rng.randint(0, 1) :]
            ]
            bodies.append(rng.choices(phrases, k=rng.randint(2, 3)))
            threads[conv_id].append("\n".join(quoted + bodies[-1]))
    rows = [
        (n, turn, "user", text) for n in threads for turn, text in enumerate(threads[n])
    ]
    chats = build_chats(make_documents_df(spark, rows, SCHEMA), max_turns=2).collect()
    links = [
        (chat.conv_id, reply.turn, parent.turn, reply.quoted)
        for chat in chats
        for parent, reply in pairwise(chat.turns)
    ]
    assert sorted(links) == [
        (n, *link) for n in threads for link in reference_parents(threads[n])
    ]


def test_quotes_determine_reply_order_and_are_stripped(spark):
    chats_df = build_chats(
        make_documents_df(spark, THREAD, SCHEMA), follow_unquoted=False
    )
    assert collect_chat_texts(chats_df) == [
        ["Something else entirely."],
        [QUESTION, ANSWER, "Thanks!"],
        [QUESTION, "The map is out of date.", "Agreed."],
        ["Wrong thread."],
    ]


def test_quoted_short_sentence_or_unpunctuated_line_links_to_source(spark):
    original = (
        "Hello all\nWhy not? We could sail.\n things to  bring \n\nboots and a map"
    )
    quoted = ["Why not?", "We could sail.", "Things to bring", "boots and\n> a map"]
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, quote in enumerate(quoted)
        for turn, text in enumerate(
            [original, "Something else.", f"> {quote}\nAgreed."]
        )
    ]
    expected = [[original, "Agreed."], [original, "Something else."]] * len(quoted)
    assert collect_chat_texts(
        build_chats(make_documents_df(spark, rows, SCHEMA))
    ) == sorted(expected)


def test_full_passage_outweighs_its_overlapping_parts(spark):
    texts = ["Hi all\nWhy not? We could\nsail. Or row.", "Why not?", " \n "]
    units_df = spark.range(1).select(
        *(quotes.hash_passage_units(F.lit(text)) for text in texts)
    )
    (passage, *parts), (sentence,), blank_units = units_df.first()
    assert passage.chars > sum(part.chars for part in parts) > len(texts[0])
    assert (
        sentence.chars == len(texts[1])
        and sentence[:2] in [part[:2] for part in parts]
        and blank_units == []
    )


def test_repeated_passage_links_to_latest_preceding_source(spark):
    rows = [
        (1, 0, "a", f"{ANSWER} First."),
        (1, 5_000, "b", f"{ANSWER} Second."),
        (1, 90_000, "c", f"> {ANSWER}\nGood."),
        (1, 90_001, "d", f"{ANSWER} Third."),
    ]
    chats_df = build_chats(
        make_documents_df(spark, rows, SCHEMA), "%s: %s|", follow_unquoted=False
    )
    assert sorted(chat.text for chat in chats_df.collect()) == [
        f"a: {ANSWER} First.|",
        f"b: {ANSWER} Second.|c: Good.|",
        f"d: {ANSWER} Third.|",
    ]


def test_long_chat_without_quotes_is_split_into_parts(spark):
    rows = [(1, turn * 1_000, "user", f"Message {turn}") for turn in range(23)]
    parts = (
        build_chats(make_documents_df(spark, rows, SCHEMA), max_turns=10)
        .orderBy("part")
        .collect()
    )
    assert [len(part.turns) for part in parts] == [10, 10, 5]
    assert len({part.chat_id for part in parts}) == 1
    replies = [
        pair for part in parts for pair in pairwise(turn[:3] for turn in part.turns)
    ]
    assert replies == list(pairwise(row[1:] for row in rows))
    assert parts[0].text.startswith(
        "<|im_start|>user\nMessage 0<|im_end|>\n<|im_start|>"
    )


@pytest.mark.usefixtures("long_groups")
def test_messages_with_tied_turns_are_split_into_small_ordered_buckets(spark):
    id_expr = "struct(bigint(NULL) AS conv_id, id % 3 - 1 AS position, xxhash64(id) AS digest)"
    messages_df = spark.range(1_000).select(F.expr(id_expr).alias("id"))
    buckets = [
        bucket for _, bucket in sorted(with_buckets(messages_df, messages_df).collect())
    ]
    assert len(buckets) == 1_000 and buckets == sorted(buckets)
    assert max(map(buckets.count, buckets)) < 25


@pytest.mark.usefixtures("long_groups")
def test_quotes_are_resolved_across_buckets_of_skewed_turns(spark):
    questions = [f"What is the way to pier {number}?" for number in range(20)]
    rows = [(None, 0, "ann", question) for question in questions]
    rows += [
        (None, None, "bob", f"> {text}\nGate {number}.")
        for number, text in enumerate(questions)
    ]
    chats_df = build_chats(
        make_documents_df(spark, rows, SCHEMA), follow_unquoted=False
    )
    assert collect_chat_texts(chats_df) == sorted(
        [text, f"Gate {n}."] for n, text in enumerate(questions)
    )


def test_edge_case_messages_are_kept_exactly_once(spark):
    long_text = prose(1, 20_000)
    rows = [
        *[(1, 0, "user", "Twice.")] * 2,
        (1, None, None, None),
        (1, 1, "user", long_text),
        (None, 0, "user", ""),
        (None, 1, "user", "> > >"),
        (3, 0, "user", "A tie."),
        (3, 0, "user", "Its rival."),
    ]
    chats = build_chats(make_documents_df(spark, rows, SCHEMA)).collect()
    turns = {chat.conv_id: [turn[:3] for turn in chat.turns] for chat in chats}
    assert len(chats) == 3
    assert turns[1] == [
        (0, "user", "Twice."),
        (1, "user", long_text),
        (None, "unknown", ""),
    ]
    assert turns[None] == [(0, "user", ""), (1, "user", "")]
    assert sort_rows(turns[3]) == [(0, "user", "A tie."), (0, "user", "Its rival.")]


def test_empty_input_returns_no_chats(spark):
    assert build_chats(make_documents_df(spark, [], SCHEMA)).isEmpty()
