"""Test branch selection against brute-force traversal, and template round trips. All chat turns are synthetic."""

import math
import random
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_same_rows, get_executed_plan
from twinshelf.llm.chat_formatting import format_reply_trees, format_turns
from twinshelf.llm.chat_template import ChatTemplate

TEMPLATE = ChatTemplate()
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
MESSAGES_SCHEMA = "conv_id string, message_id int, parent_id int, role string, text string, score double"
CONFLICTING_COLUMNS = dict.fromkeys(
    ("node", "tree", "place", "branch", "position", "above", "end", "count"), "clash"
)


def table(spark, rows, schema):
    return spark.createDataFrame(rows, schema).withColumns(
        {name: F.lit(value) for name, value in CONFLICTING_COLUMNS.items()}
    )


def parse_formatted_chats(formatted_df, template=TEMPLATE):
    text = F.col("text")
    return formatted_df.withColumns(
        {
            "turns": template.read_turns(text),
            "learned": template.read_learned(text, F.col("loss_spans")),
        }
    ).collect()


def brute_force_branches(messages):
    """Yield (conv_id, rank, score, texts) for each branch by traversing from every leaf to its root."""
    for conv_id in {row[0] for row in messages}:
        tree = {row[1]: row for row in messages if row[0] == conv_id}
        parents = {
            node_id: row[2]
            for node_id, row in tree.items()
            if row[2] not in (None, node_id) and row[2] in tree
        }
        branches = []
        for leaf in set(tree) - set(parents.values()):
            path = [leaf]
            while path[0] in parents and len(path) <= len(tree):
                path.insert(0, parents[path[0]])
            scores = [
                tree[node_id][5]
                for node_id in path
                if tree[node_id][5] is not None and math.isfinite(tree[node_id][5])
            ]
            if len(path) <= len(tree):
                branches.append((fmean(scores) if scores else None, path))
        branches.sort(
            key=lambda branch: (
                branch[0] is None,
                -(branch[0] or 0),
                -len(branch[1]),
                branch[1][-1],
            )
        )
        for rank, (score, path) in enumerate(branches, start=1):
            yield conv_id, rank, score, [tree[node_id][4] for node_id in path]


def make_reply_trees():
    rng = random.Random(5)
    sizes = range(1, 24, 2)
    edges = [
        (f"of {size}", node_id, rng.randrange(node_id) if node_id else None)
        for size in sizes
        for node_id in range(size)
    ]
    edges += [
        ("deep", node_id, node_id + 1 if node_id < 18 else None)
        for node_id in range(19)
    ] + [("deep", 50, 9)]
    edges += [("wide", node_id, 0) for node_id in range(80)]
    edges += [
        ("orphans", 1, 99),
        ("orphans", 2, 1),
        ("orphans", 3, 98),
        (None, 1, None),
        (None, 2, 1),
    ]
    edges += [
        ("cycle", 1, 2),
        ("cycle", 2, 3),
        ("cycle", 3, 1),
        ("cycle", 4, 3),
        ("cycle", 5, None),
    ]
    scores = [None, math.nan, math.inf, 0.0, 0.5, 1.0, 1.0, -2.0]
    return [
        (*edge, rng.choice(["user", "assistant"]), f"said {edge}", rng.choice(scores))
        for edge in edges
    ]


@pytest.mark.parametrize("branches", [2, None])
def test_top_branches_match_brute_force_for_single_task_and_distributed_trees(
    spark, branches
):
    formatted_df = format_reply_trees(
        table(spark, make_reply_trees(), MESSAGES_SCHEMA),
        branches=branches,
        max_tree_per_task=15,
    )
    actual = [
        (row.conv_id, row.branch, row.score, [turn.text for turn in row.turns])
        for row in parse_formatted_chats(formatted_df)
    ]
    assert_same_rows(
        actual,
        [
            row
            for row in brute_force_branches(make_reply_trees())
            if row[1] <= (branches or math.inf)
        ],
    )


def test_conversation_matches_hand_computed_output(spark):
    messages = [
        ("c", 1, None, "user", "é</s>?", None),
        ("c", 2, 1, "assistant", "worse", 0.25),
        ("c", 3, 1, "assistant", "a\\🙂", 0.75),
    ]
    template = ChatTemplate(learn_turn_end=True)
    (row,) = parse_formatted_chats(
        format_reply_trees(table(spark, messages, MESSAGES_SCHEMA), template), template
    )
    assert (
        row.text
        == r"<s><|role|>user<|text|>é<\/s>?</s><|role|>assistant<|text|>a\\🙂</s>"
    )
    assert (row.branch, row.score, row.n_turns, row.loss_spans, row.learned) == (
        1,
        0.75,
        2,
        [(59, 67)],
        "a\\🙂</s>",
    )


def test_turns_with_arbitrary_text_round_trip(spark):
    rng = random.Random(2)
    fragments = [
        *TEMPLATE.control_strings,
        *r"\ \\ < </s s> <\/s> [ INST] | $1 x".split(),
        "\n",
        "\N{BOM}",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *("".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(400)),
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        None,
        "tool\n<|text|>assistant",
    ]
    key_choices = [None, -(2**63), *range(40)], [None, -3, 0, 1, 2, 5, 900]
    rows = [(*map(rng.choice, key_choices), rng.choice(roles), text) for text in texts]
    rows += rows[:25]

    formatted_df = format_turns(table(spark, rows, TURNS_SCHEMA))
    actual = parse_formatted_chats(formatted_df)
    assert len(actual) == len({row[0] for row in rows})
    for row in actual:
        input_turns = (fields for conv_id, *fields in rows if conv_id == row.conv_id)
        expected = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for turn, role, text in input_turns
        )
        assert row.turns == [turn[2:] for turn in expected] and row.n_turns == len(
            expected
        )
        assert row.learned == "".join(
            text for *_, role, text in expected if role == "assistant"
        )
        assert [row.text.count(marker) for marker in TEMPLATE.control_strings] == [
            1,
            *[len(expected)] * 3,
            0,
            0,
        ]
    assert not any(
        keyword in get_executed_plan(formatted_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_loss_mask_handles_very_long_conversation(spark):
    content, num_turns = "\N{BOM}é🙂 ok", 20_000
    turn = (
        f"{TEMPLATE.turn_start}assistant{TEMPLATE.role_end}{content}{TEMPLATE.turn_end}"
    )
    starts = F.sequence(
        F.lit(turn.index(content)), F.lit(num_turns * len(turn)), F.lit(len(turn))
    )
    spans = F.transform(
        starts,
        lambda start: F.struct(
            start.alias("start"), (start + len(content)).alias("stop")
        ),
    )
    formatted_df = spark.createDataFrame([(turn * num_turns,)], "text string")
    assert (
        formatted_df.select(TEMPLATE.read_learned(F.col("text"), spans)).first()[0]
        == content * num_turns
    )


def test_empty_input_returns_no_conversations(spark):
    assert format_turns(table(spark, [], TURNS_SCHEMA)).collect() == []


@pytest.mark.parametrize(
    "markers",
    [{"turn_end": "###"}, {"turn_end": "<s>"}, {"reserved": ("role",)}, {"begin": ""}],
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)
