"""Test chat formatting. All conversations and attachments are synthetic."""

import random

from pyspark.sql import functions as F

from shelfcast.llm import chat
from shelfcast.llm.chat import (
    FlattenedPart,
    PartVisitor,
    content_part,
    format_conversations,
)
from tests.helpers import NAN, assert_rows, make_df, get_physical_plan
from tests.llm.corpus import prose, with_clashing_columns

PART_SCHEMA = ", ".join(f"{name}: {dtype}" for name, dtype in chat.PART_FIELDS.items())


def format_typed_turns(spark, rows, **options):
    turns = make_df(
        spark,
        f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>",
        rows,
    )
    return format_conversations(with_clashing_columns(turns.repartition(3)), **options)


def format_plain_turns(spark, rows, **options):
    turns = make_df(
        spark, "conv_id long, turn long, role string, text string", rows
    ).repartition(3)
    parts = F.array(content_part("text", text=F.col("text")))
    return format_conversations(with_clashing_columns(turns), parts=parts, **options)


def parse_examples(examples):
    parsed = chat.with_loss_text(examples).withColumn(
        "turns", chat.parse_turns("formatted")
    )
    return parsed.select("conv_id", "turns.role", "turns.text", "learned_text")


def test_attachments_become_ordered_placeholders_with_metadata(spark):
    image = {"type": "image", "uri": "shelf.png", "width": 56, "height": 57}
    audio = {"type": "audio", "uri": "ask.wav", "seconds": 2.01}
    report = {"type": "document", "uri": "plan.pdf", "pages": 2}
    rows = [
        (
            1,
            1,
            "assistant",
            [{"text": "See "}, report, {"type": "text", "text": "<part:image:0>"}],
        ),
        (1, 0, "user", [image, {"type": "text", "text": "Why?"}, audio]),
    ]
    example = chat.with_loss_text(format_typed_turns(spark, rows)).first()
    assert example.formatted == (
        "<turn>user<says><part:image:0>Why?<part:audio:1></turn>\n"
        "<turn>assistant<says>See <part:document:2>\\pimage:0></turn>\n"
    )
    assert [
        (
            example.formatted[part.start :][: part.length],
            part.uri,
            part.tokens,
            part.turn_index,
        )
        for part in example.attachments
    ] == [
        ("<part:image:0>", "shelf.png", 6, 0),
        ("<part:audio:1>", "ask.wav", 51, 0),
        ("<part:document:2>", "plan.pdf", 1536, 1),
    ]
    assert example.n_tokens == 6 + 1 + 51 + 1 + 1536 + 4
    assert example.learned_text == "See <part:image:0>"


def test_random_control_strings_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        *"\\bstep<>/\n\r😀é",
        "<turn>",
        "</turn>",
        "</turn>\n",
        "<says>",
        "<part:",
        "turn>",
    ]
    rows, expected = [], []
    for conv_id in range(150):
        roles = [
            rng.choice(["assistant", "".join(rng.choices(fragments, k=3))])
            for _ in range(5)
        ]
        texts = [
            "".join(rng.choices(fragments, k=rng.choice([0, 3, 400]))) for _ in roles
        ]
        rows += [
            (conv_id, turn, *message) for turn, message in enumerate(zip(roles, texts))
        ]
        loss_text = "".join(
            text for role, text in zip(roles, texts) if role == "assistant"
        )
        expected.append((conv_id, roles, texts, loss_text))
    assert_rows(parse_examples(format_plain_turns(spark, rows)), expected)


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = prose(300_000, 1)
    rows = [(1, None, "user", "last"), (1, 0, "user", "b"), *[(1, 0, "user", "a")] * 2]
    rows += [
        (None, 0, None, None),
        (2, 0, "assistant", long_text),
        (2, 1, "assistant", "!"),
    ]
    assert_rows(
        parse_examples(format_plain_turns(spark, rows)),
        [
            (1, ["user"] * 4, ["a", "a", "b", "last"], ""),
            (None, [""], [""], ""),
            (2, ["assistant"] * 2, [long_text, "!"], long_text + "!"),
        ],
    )


def test_conversation_with_50k_turns_round_trips(spark):
    texts = [f"é{n} " * 20 for n in range(50_000)]
    examples = format_plain_turns(
        spark, [(1, n, "assistant", text) for n, text in enumerate(texts)]
    )
    assert_rows(parse_examples(examples).drop("role"), [(1, texts, "".join(texts))])


def test_missing_parts_are_empty_and_missing_sizes_default_to_one_token(spark):
    incomplete_parts = [
        None,
        {"type": "image"},
        {"type": "audio", "seconds": NAN},
        {"type": "</turn>"},
    ]
    rows = [(1, 0, "a", None), (1, 1, "b", []), (1, 2, "c", incomplete_parts)]
    expected = (
        "<turn>a<says></turn>\n<turn>b<says></turn>\n"
        "<turn>c<says><part:image:0><part:audio:1><part:unknown:2></turn>\n"
    )
    assert_rows(
        format_typed_turns(spark, rows).select("formatted", "n_tokens"), [(expected, 3)]
    )


def test_visitor_subclass_can_add_part_type(spark):
    class VideoPartVisitor(PartVisitor):
        def visit_video(self, part):
            return FlattenedPart(part["seconds"] * 10)

    examples = format_typed_turns(
        spark,
        [(1, 0, "a", [{"type": "video", "seconds": 3.0}])],
        visitor=VideoPartVisitor(),
    )
    assert_rows(examples.select("attachments.kind", "n_tokens"), [(["video"], 30)])


def test_splits_long_conversation_into_segments(spark):
    examples = format_plain_turns(
        spark, [(1, n, "assistant", str(n)) for n in range(5)], segment_turns=2
    )
    loss_texts = chat.with_loss_text(examples).select("segment", "learned_text")
    assert_rows(loss_texts, [(0, "01"), (1, "23"), (2, "4")])


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, sample_dir):
    turns = spark.read.parquet(f"{sample_dir}/conversations.parquet")
    examples = format_conversations(
        turns, parts=F.array(content_part("text", text=F.col("text")))
    )
    plan = get_physical_plan(parse_examples(examples))
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_empty_input_returns_no_rows(spark):
    assert_rows(parse_examples(format_plain_turns(spark, [])), [])
