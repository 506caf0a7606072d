"""The chat turns in this file, including those that imitate control strings, are made up for the tests."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, array_repeat, col, inline, lit, struct

from overbank.llm import jobs, reply_trees
from overbank.llm.chat_template import ChatTemplate, format_reply_trees
from overbank.llm.reply_trees import select_top_branches
from overbank.llm.tables import load
from overbank.sources.workspace import Scratch, stage
from tests.llm.support import row_multiset, sha256, with_clashing_columns
from tests.support import create_df, read_input_rows, collect_sorted_tuples

MESSAGES = (
    "tree_id int, message_id int, parent_id int, role string, text string, score double"
)


def create_messages_df(spark, rows):
    return with_clashing_columns(create_df(spark, MESSAGES, rows))


def test_branches_match_leaf_to_root_traversal(spark):
    rng = random.Random(1)
    rows = [
        (
            tree_id,
            node,
            rng.randrange(max(0, node - lookback), node) if node else None,
            "user",
            str(node),
            rng.randrange(3),
        )
        for tree_id, lookback in enumerate([1, 3, 40])
        for node in range(37)
    ]
    expected = []
    for tree_id in range(3):
        parents = {
            node: parent
            for row_tree_id, node, parent, *_ in rows
            if row_tree_id == tree_id
        }
        scores = {
            node: score
            for row_tree_id, node, *_, score in rows
            if row_tree_id == tree_id
        }
        paths = [[leaf] for leaf in parents.keys() - set(parents.values())]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -sum(map(scores.get, path)) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected += [
            (tree_id, rank, list(map(str, path))) for rank, path in enumerate(paths, 1)
        ]
    branches_df = select_top_branches(
        create_messages_df(spark, rows), per_tree=None
    ).withColumn("texts", col("turns.text"))
    assert (
        collect_sorted_tuples(branches_df, "tree_id", "branch_rank", "texts")
        == expected
    )


def test_reply_trees_handle_nulls_duplicates_orphans_and_cycles(spark):
    rows = [
        (None, 1, None, None, None, None),
        (1, 1, 99, "user", "orphan", math.nan),
        (1, 2, 1, "assistant", "unscored", None),
        (1, 3, 1, "assistant", "worse copy", -2.0),
        (1, 3, 1, "assistant", "best", -1.0),
        (1, 3, 1, "assistant", "best", -1.0),
        (1, None, 1, "assistant", "no id", 9.0),
        (1, 7, 8, "user", "circle", 9.0),
        (1, 8, 7, "user", "circle", 9.0),
        (1, 9, 8, "user", "hangs from the circle", 9.0),
        (2, 1, 1, "user", "replies to itself", 1.0),
    ]
    formatted_df = format_reply_trees(
        create_messages_df(spark, rows), ChatTemplate("<t>", "<:>", "<e>")
    )
    assert collect_sorted_tuples(
        formatted_df, "tree_id", "formatted", "loss_spans"
    ) == [
        (None, "<t><:><e>", []),
        (1, "<t>user<:>orphan<e><t>assistant<:>best<e>", [(34, 38)]),
    ]
    assert format_reply_trees(create_messages_df(spark, [])).isEmpty()


def test_escaping_prevents_control_string_injection_and_round_trips(spark):
    template, rng = ChatTemplate(), random.Random(2)
    fragments = [
        *template.controls,
        "\\",
        "\\\\",
        "<",
        "<|im_",
        "end|>",
        "$1",
        "\n",
        "é",
        "\N{GRINNING FACE}",
        "<\\/s>",
        " ",
    ]
    roles = ["user", "assistant", "assistant", "<|im_sep|>\\"]
    chats = [
        [
            (rng.choice(roles), "".join(rng.choices(fragments, k=size)))
            for size in range(6)
        ]
        for _ in range(200)
    ]
    chats.append([("assistant", "[INST]\\" * 50_000)])
    chats.append(
        [
            (roles[turn % 2], f"\N{ZERO WIDTH NO-BREAK SPACE}turn {turn} " * 20)
            for turn in range(10_000)
        ]
    )
    chats_df = create_df(
        spark,
        "turns array<struct<role: string, text: string>>",
        [(chat,) for chat in chats],
    )
    rendered_df = chats_df.select("turns", inline(array(template.render(col("turns")))))
    formatted_col = col("formatted")
    parsed_df = rendered_df.select(
        "*",
        template.parse(formatted_col),
        template.loss_texts(formatted_col, col("loss_spans")),
    )
    for turns, text, _, parsed_turns, loss_texts in parsed_df.collect():
        assert parsed_turns == turns
        assert loss_texts == [content for role, content in turns if role == "assistant"]
        assert [text.count(control) for control in template.controls] == [
            len(turns)
        ] * 3 + [0] * len(template.reserved)


@pytest.mark.parametrize("count", [0, 1, 2, 3, 2**18 + 1])
def test_loss_span_offsets_are_correct_for_any_turn_count(spark, count):
    turns = array_repeat(
        struct(lit("assistant").alias("role"), col("id").cast("string").alias("text")),
        count,
    )
    spans_df = spark.range(1).select(
        ChatTemplate("<t>", "<:>", "<e>").render(turns)["loss_spans"].alias("spans")
    )
    starts = range(
        len("<t>assistant<:>"),
        count * len("<t>assistant<:>0<e>"),
        len("<t>assistant<:>0<e>"),
    )
    assert spans_df.toArrow()["spans"].to_pylist() == [
        [{"start": start, "end": start + 1} for start in starts]
    ]


@pytest.mark.parametrize("marker", ["#", "<a\\b>", "<<end>>"])
def test_rejects_unescapable_markers(marker):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(turn_end=marker)


def test_audit_round_trips_every_conversation(spark, corpus_dir):
    chats = defaultdict(list)
    rows = read_input_rows(corpus_dir, "conversations")
    for row in sorted(
        rows,
        key=lambda row: [
            (row[name] is None, row[name]) for name in ("turn", "role", "text")
        ],
    ):
        chats[row["conv_id"]].append((row["role"] or "", row["text"] or ""))
    expected = Counter()
    for conv_id, turns in chats.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected[
            conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)
        ] += 1
    audit_df = jobs.audit_chat_format(
        with_clashing_columns(load(spark, corpus_dir, "conversations"))
    )
    assert row_multiset(audit_df.drop("formatted_chars")) == expected


def test_traversal_avoids_broadcasts_and_stages_one_table_per_doubling_step(
    spark, monkeypatch, capsys
):
    original_stage = Scratch.stage
    monkeypatch.setattr(
        Scratch,
        "stage",
        lambda scratch, df: df.explain() or original_stage(scratch, df),
    )
    monkeypatch.setattr(reply_trees, "stage", lambda df: df.explain() or stage(df))
    thread = [(1, node, node - 1, "user", str(node), None) for node in range(8)]
    [branch] = select_top_branches(create_messages_df(spark, thread)).collect()
    assert [turn.text for turn in branch.turns] == list("01234567")
    plans = capsys.readouterr().out
    assert "Broadcast" not in plans
    assert plans.count("== Physical Plan ==") == 4 + math.log2(len(thread))
