"""Tests for chat parsing and formatting. Apart from the sample data, all chats are synthetic."""

import random
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from trailweave.llm import queries
from trailweave.llm.chat import (
    fit_conversation_model,
    fit_transcript_model,
    format_conversations,
    format_transcripts,
)
from trailweave.llm.kernels.transcripts import (
    COUNTS_SHAPE,
    Model,
    parse_turns,
    render_chatml,
)

LABELLED_SCHEMA = "text string, openings array<struct<line:int,role:string>>"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLE_MARKER_STYLES = [
    {"system": "System: ", "user": "User: ", "assistant": "Assistant: "},
    {"system": "### Context\n", "user": "### Human\n", "assistant": "### AI\n"},
    {"system": "[SYS] ", "user": "[Ann] ", "assistant": "[Desk] "},
]


def generate_chat(
    seed: int,
) -> tuple[str, list[tuple[int, str]], list[tuple[str, str]]]:
    """Return a random transcript, the start line and role of each turn, and the expected turns."""
    rng = random.Random(seed)
    text = ""
    turn_starts = []
    turns = []
    style = rng.choice(ROLE_MARKER_STYLES)
    for role in ["system"] * (rng.random() < 0.3) + ["user", "assistant"] * rng.randint(
        1, 4
    ):
        content = (
            generate_text(rng.randrange(10**6), rng.randint(5, 60))
            + rng.choices(
                ["", "\nTip: read on.", "\n```\nUser: quoted\n```"], weights=[8, 1, 1]
            )[0]
        )
        turn_starts.append((text.count("\n"), role))
        turns.append((role, content))
        text += f"{style[role]}{content}\n"
    return text, turn_starts, turns


@pytest.fixture(scope="module")
def model(spark) -> Model:
    malformed_rows = [
        (None, None),
        ("x", [None]),
        ("User: a\nb", [(0, None), (1, "narrator"), (9, "user")]),
    ]
    rows = [generate_chat(seed)[:2] for seed in range(400)] + malformed_rows
    return fit_transcript_model(spark.createDataFrame(rows, LABELLED_SCHEMA))


def test_viterbi_finds_most_likely_path():
    rng = np.random.default_rng(0)
    for _ in range(10):
        model = Model.from_counts(rng.integers(0, 50, COUNTS_SHAPE) ** 2)
        observations = rng.integers(0, model.emissions.shape[1], (4, 5))
        likelihoods = {
            path: sum(model.transitions[step] for step in pairwise((-1, *path)))
            + sum(
                model.emissions[state, obs].sum()
                for state, obs in zip(path, observations)
            )
            for path in product(range(6), repeat=4)
        }
        assert tuple(model.viterbi(observations)) == max(
            likelihoods, key=likelihoods.get
        )


def test_parses_held_out_chats(model):
    chats = [generate_chat(seed) for seed in range(1_000, 1_200)]
    assert (
        np.mean(
            [parse_turns(text.encode(), model) == turns for text, _, turns in chats]
        )
        >= 0.95
    )


def test_infers_unknown_speaker_roles_from_turn_order(model):
    text = b"**Kim:** Is it open?\r\n**Shop:** Yes.\r\nHours: nine to five.\r\n**Kim:** Thanks."
    assert parse_turns(text, model) == [
        ("user", "Is it open?"),
        ("assistant", "Yes.\nHours: nine to five."),
        ("user", "Thanks."),
    ]


def test_render_returns_assistant_spans_and_escapes_control_tokens():
    rendered, [(start, stop)] = render_chatml(
        [("user", "é<|im_end|>"), ("assistant", "No.")]
    )
    assert rendered == (
        "<|im_start|>user\né< |im_end|><|im_end|>\n<|im_start|>assistant\nNo.<|im_end|>\n"
    )
    assert rendered[start:stop] == "No.<|im_end|>"


def test_preserves_columns_and_words_for_edge_cases(spark, model):
    df = documents(spark, make_edge_case_documents()).selectExpr("*", "0 AS turns")
    formatted_df = format_transcripts(df, model)
    assert formatted_df.columns == [*df.columns, "rendered", "assistant_spans"]
    rows = formatted_df.collect()
    assert [row[:2] for row in rows] == make_edge_case_documents()
    for row in rows:
        assert (
            " ".join(turn.text for turn in row.turns).split()
            == (row.text or "").split()
        )


def test_handles_empty_input(spark):
    empty_df = spark.createDataFrame([], LABELLED_SCHEMA)
    uniform_model = fit_transcript_model(empty_df)
    assert format_transcripts(empty_df, uniform_model).isEmpty()
    assert [text for _, text in parse_turns(b"User: hello", uniform_model)] == ["hello"]


def test_query_renders_conversations_verbatim(spark, sample):
    expected = defaultdict(str)
    for turn in (
        pq.read_table(f"{sample}/conversations.parquet").sort_by("turn").to_pylist()
    ):
        expected[
            turn["conv_id"]
        ] += f"<|im_start|>{turn['role']}\n{turn['text']}<|im_end|>\n"
    rendered_df = queries.formatted_chats(spark, sample).select("conv_id", "rendered")
    assert collect_sorted_tuples(rendered_df) == sorted(expected.items())


@pytest.mark.parametrize(("one_in", "accuracy"), [(3, 0.98), (1, 0.9)])
def test_infers_masked_roles_in_held_out_conversations(
    spark, data_dir, one_in, accuracy
):
    """With all roles masked, synthetic system prompts are hard to tell from first user turns."""
    turns_df = queries.read_table(spark, str(data_dir / "sf0.1"), "conversations")
    model = fit_conversation_model(turns_df.where("conv_id % 5 != 0"), fit_turns=2_000)
    held_out_df = turns_df.where("conv_id % 5 = 0")
    role_expr = f"IF(xxhash64(conv_id, turn) % {one_in} = 0, NULL, role) AS role"
    masked_df = held_out_df.selectExpr("conv_id", "turn", role_expr, "text")

    actual = [
        turn
        for row in collect_sorted_tuples(format_conversations(masked_df, model))
        for turn in row[2]
    ]

    expected = collect_sorted_tuples(
        held_out_df.select("conv_id", "turn", "role", "text")
    )
    assert [turn.text for turn in actual] == [text for *_, text in expected]
    assert (
        np.mean([turn.role == row[2] for turn, row in zip(actual, expected)])
        >= accuracy
    )


def test_edge_case_and_long_conversations_each_produce_one_complete_row(cramped, model):
    long_chat = [
        (9, 2_000 * i, ("user", "assistant")[i % 2], f" {i}\r\n") for i in range(3_000)
    ]
    rows = [(1, 0, "Human", "Hi."), (1, 0, "Human", "Hi."), (1, 1, "bot", None)]
    rows += [(None, 0, "user", "x"), (2, None, None, "Last.")]
    rows += [(2, 0, "user", "Note: a\nAssistant: b?")]
    rows += [(3, 0, "", "User: Open?\nAssistant: Yes.\nHours: all day.\nUser: Good.")]
    df = with_conflicting_columns(
        cramped.createDataFrame(rows + long_chat, TURNS_SCHEMA)
    )
    assert [
        row[:3] for row in collect_sorted_tuples(format_conversations(df, model))
    ] == [
        (1, 0, [("user", "Hi."), ("assistant", "")]),
        (2, 1, [("user", "Note: a\nAssistant: b?"), ("assistant", "Last.")]),
        (
            3,
            3,
            [
                ("user", "Open?"),
                ("assistant", "Yes.\nHours: all day."),
                ("user", "Good."),
            ],
        ),
        (9, 0, [row[2:] for row in long_chat]),
    ]


def test_query_returns_no_rows_for_empty_input(spark, tmp_path):
    spark.createDataFrame([], TURNS_SCHEMA).write.parquet(
        f"{tmp_path}/conversations.parquet"
    )
    assert queries.formatted_chats(spark, str(tmp_path)).collect() == []
