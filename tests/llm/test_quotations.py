"""Tests for quote parsing, reply linking and reply ordering. All messages are synthetic."""

import random
import textwrap

from pyspark.sql import functions as F

from shopstrata.llm.quotations import link_replies, format_transcripts
from shopstrata.session import create_local_df
from tests.llm.corpora import generate_text
from tests.support import assert_rows


def make_messages_df(spark, rows):
    df = create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).coalesce(2)
    return df.withColumns(
        {name: F.lit(name) for name in ("place", "position", "lines", "parent")}
    )


def test_strips_quotes_and_links_replies_to_quoted_messages(spark):
    code = "Try this:\n```\n>>> 1 + 1\n2\n```"
    rows = [
        (1, 0, "user", "Is the shop open on Sunday? And do you ship abroad?"),
        (
            1,
            1,
            "assistant",
            "On Monday, A wrote:\n\n> is the SHOP open\n> on sunday?\nOnly until noon.",
        ),
        (1, 2, "assistant", "We ship anywhere.\r\n> And do you ship abroad?\r\n"),
        (1, 3, "user", " > > Is the shop open on Sunday?\n> Only until noon.\nThanks!"),
        (1, 4, "user", f"> Nobody here said this.\n{code}"),
        (2, 0, "user", "> Only until noon.\nAnother conversation."),
    ]
    expected = [
        (1, 0, 0, "user", rows[0][3], None, 0, 0, 0),
        (1, 1, 1, "assistant", "Only until noon.", 0, 1, 1, 1),
        (1, 2, 3, "user", "Thanks!", 1, 2, 2, 2),
        (1, 3, 4, "user", code, 3, 1, 0, 1),
        (1, 4, 2, "assistant", "We ship anywhere.", 0, 1, 1, 1),
        (2, 0, 0, "user", "Another conversation.", None, 1, 0, 1),
    ]
    assert_rows(link_replies(make_messages_df(spark, rows)), expected)


def test_large_thread_is_ordered_depth_first_with_quotes_stripped(spark):
    rng = random.Random(0)
    texts = [f"Hello. {generate_text(turn, 12)}. Regards." for turn in range(500)]
    parents = [
        None,
        *(
            rng.choice([0, turn - 1, turn - 1, rng.randrange(turn)])
            for turn in range(1, 500)
        ),
    ]
    quotes = [
        "",
        *(
            textwrap.indent(textwrap.fill(texts[parent], 30), "> ")
            for parent in parents[1:]
        ),
    ]
    rows = [
        (7, turn, "user", f"{quotes[turn]}\n{texts[turn]}")
        for turn in rng.sample(range(500), 500)
    ]
    expected_order, stack = [], [0]
    while stack:
        expected_order.append(stack.pop())
        stack += [
            turn for turn in reversed(range(500)) if parents[turn] == expected_order[-1]
        ]

    parts = sorted(
        format_transcripts(
            link_replies(make_messages_df(spark, rows)),
            "%s: %s\n",
            messages_per_part=200,
        ).collect()
    )
    assert [turn for part in parts for turn in part.turns] == expected_order and len(
        parts
    ) == 3
    assert [turn for part in parts for turn in part.reply_to] == [
        parents[turn] for turn in expected_order
    ]
    assert "".join(part.transcript for part in parts) == "".join(
        f"user: {texts[turn]}\n" for turn in expected_order
    )


def test_ordering_is_deterministic_with_nulls_ties_and_duplicates(spark):
    long_text = generate_text(1, 30_000)
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
        (None, 0, "user", long_text),
        (None, 1, "user", ">" * 5000 + long_text),
        (None, 2, "user", ">"),
    ]
    transcripts_df = format_transcripts(
        link_replies(make_messages_df(spark, rows)), "%s=%s;"
    ).select("conv_id", "transcript", "n_linked")
    assert_rows(
        transcripts_df,
        [
            (1, "user=a;user=b;unknown=;user=last;", 0),
            (None, f"user={long_text};user=;user=;", 1),
        ],
    )


def test_empty_input_returns_no_transcripts(spark):
    assert_rows(format_transcripts(link_replies(make_messages_df(spark, []))), [])
