"""Test chat formatting with hand-written examples and round trips. All turns are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from isohyet.llm.chat import format_conversations, extract_loss_texts, parse_turns
from isohyet.llm.reports import chat_digests
from tests.llm.corpora import get_physical_plan

FRAGMENTS = [
    *"<s> </s> [INST] [/INST] [ANSWER] [NEXT] [ROLE] [SAYS] [/ROLE] [SYSTEM]".split(),
    *"&lt; &amp; &#91; & amp; lt; < [ s> INST] é 🙂 $1 \\".split(),
    *"\n ",
]


def make_conversations_df(spark, rows):
    turns = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return turns.withColumns(
        {name: F.lit(0) for name in ("turns", "part", "formatted")}
    )


def parse_examples(examples):
    formatted = F.col("formatted")
    loss_texts = extract_loss_texts(formatted, F.col("loss_spans"))
    parsed = examples.select("conv_id", parse_turns(formatted), loss_texts)
    return {
        conv_id: (turns, loss_texts) for conv_id, turns, loss_texts in parsed.collect()
    }


def test_turns_are_sorted_merged_and_masked(spark):
    rows = [
        (1, 3, "assistant", "b</s>"),
        (1, 0, "system", "Be brief & [kind]."),
        (1, 2, "assistant", "ä"),
        (1, 1, "user", "Hi"),
        (1, 4, "tool", "42"),
    ]
    examples = format_conversations(make_conversations_df(spark, rows))
    (example,) = examples.collect()
    assert example.formatted == (
        "<s>[SYSTEM]Be brief & [kind].[/SYSTEM][INST]Hi[/INST]"
        "[ANSWER]ä[NEXT]b&lt;/s></s>[ROLE]tool[SAYS]42[/ROLE]"
    )
    assert example.n_blocks == 4
    assert [
        example.formatted[start : start + length]
        for start, length in example.loss_spans
    ] == ["ä", "b&lt;/s>"]
    plan = get_physical_plan(examples)
    assert not any(
        operator in plan for operator in ("EvalPython", "InArrow", "InPandas")
    )


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = random.Random(0)

    def generate_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))

    def generate_turn():
        return (
            rng.choice(["user", "assistant", "assistant", "system", generate_text()]),
            generate_text(),
        )

    conversations = {
        conv_id: [generate_turn() for _ in range(1 + conv_id % 9)]
        for conv_id in range(300)
    }
    conversations[300] = [generate_turn() for _ in range(1000)] + [
        ("assistant", "long é " * 100_000)
    ]
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    assert parse_examples(format_conversations(make_conversations_df(spark, rows))) == {
        conv_id: (turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in conversations.items()
    }


def test_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, "assistant", None),
        (None, 0, None, "no role"),
    ]
    user_turns = [("user", text) for text in "aab"]
    assert parse_examples(format_conversations(make_conversations_df(spark, rows))) == {
        1: ([*user_turns, ("assistant", ""), ("user", "last")], [""]),
        None: ([("", "no role")], []),
    }


def test_splits_long_conversation_into_multiple_examples(spark):
    rows = [(1, n, "user", str(n)) for n in range(25)]
    examples = format_conversations(
        make_conversations_df(spark, rows), turns_per_example=10
    )
    parts = (
        examples.sort("part").select(parse_turns(F.col("formatted"))["text"]).collect()
    )
    assert [len(texts) for (texts,) in parts] == [10, 10, 5]
    assert [text for (texts,) in parts for text in texts] == [str(n) for n in range(25)]


def test_parts_preserve_order_with_sparse_duplicate_or_null_turn_numbers(
    spark, settings
):
    turn_numbers = {
        1: [n * 10**12 for n in range(-3, 7)],
        2: [n * 10**12 for n in range(35)],
        3: [5] * 120,
        4: [*range(15), *[None] * 15],
        None: [None] * 21,
    }
    texts_by_conv = {
        conv_id: [f"{n // 4:02}" for n in range(len(numbers))]
        for conv_id, numbers in turn_numbers.items()
    }
    rows = [
        (conv_id, n, "user", text)
        for conv_id in texts_by_conv
        for n, text in zip(turn_numbers[conv_id], texts_by_conv[conv_id])
    ]
    random.Random(0).shuffle(rows)
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        examples = format_conversations(
            make_conversations_df(spark, rows), turns_per_example=10
        )
    parsed_texts = parse_turns(F.col("formatted"))["text"]
    actual = examples.select(
        F.struct("conv_id", "part", "n_parts"), parsed_texts
    ).collect()
    assert dict(actual) == {
        (conv_id, start // 10, -(-len(texts) // 10)): texts[start : start + 10]
        for conv_id, texts in texts_by_conv.items()
        for start in range(0, len(texts), 10)
    }


def test_turns_per_example_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        format_conversations(make_conversations_df(spark, []), turns_per_example=0)


def test_digest_covers_all_conversation_parts(spark):
    rows = [(1, n, "assistant" if n % 3 else "user", f"é{n}") for n in range(-2, 3000)]
    transcript = "".join(f"{role}\n{text}\n" for *_, role, text in rows)
    loss_text = "".join(text for *_, role, text in rows if role == "assistant")
    digests = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
    (actual,) = chat_digests(make_conversations_df(spark, rows)).collect()
    assert actual[:5] == (1, len(rows), digests[0], len(loss_text), digests[1])


def test_empty_input_returns_no_examples(spark):
    assert format_conversations(make_conversations_df(spark, [])).collect() == []
