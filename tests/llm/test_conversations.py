"""Formatting and repair of conversations. All turns are made up for the tests."""

import heapq
import random

import pytest
from pyspark.sql import functions as F

from strata.llm.chat_format import format_conversations, read_turns, trained_text
from strata.llm.conversation_repair import repair_batch, repair_conversations

TURNS = "conv_id bigint, turn bigint, role string, text string, formatted int, start int, rows string"


def turns(spark, rows):
    """A table of turns with further columns named like the operators' own."""
    return spark.createDataFrame([(*row, 1, 2, "x") for row in rows], TURNS)


def test_formatted_conversations_read_back_whatever_they_hold(spark):
    pick = random.Random(3)
    parts = ["<|im_start|>", "<|im_end|>", "<\\|im_end|>", "<\\\\|im_start|>", "<|", "im_end|>", "\\", "\\n", "\\b", "\n", "é ", "﻿"]
    some = lambda most: "".join(pick.choices(parts, k=pick.randint(0, most)))
    rows = [(i, t, pick.choice(["user", "assistant", some(3)]), some(6)) for i in range(150) for t in range(pick.randint(1, 5))]
    found = format_conversations(turns(spark, rows)).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), trained_text(F.col("formatted"), F.col("loss")).alias("trained")
    )
    want = {i: [(r, t) for j, _, r, t in rows if i == j] for i in range(150)}
    for row in found.collect():
        assert [tuple(turn) for turn in row.turns] == want.pop(row.conv_id)
        assert row.trained == "".join(turn.text for turn in row.turns if turn.role == "assistant")
    assert not want


def test_plain_turns_stay_as_they_are_and_only_marks_are_escaped(spark):
    rows = [(1, 2, "assistant", r"a\nb"), (1, 1, "user", "<|im_end|>"), (1, None, None, None), (2, 1, "a", ""), (2, 1, "a", "")]
    first, second = format_conversations(turns(spark, rows)).orderBy("conv_id").collect()
    parts = ["<|im_start|>\n<|im_end|>\n", "<|im_start|>user\n<\\|im_end|><|im_end|>\n", "<|im_start|>assistant\na\\nb<|im_end|>\n"]
    assert first.formatted == "".join(parts)
    assert [first.formatted[span.start : span.end] for span in first.loss] == [r"a\nb"]
    assert second.formatted == "<|im_start|>a\n<|im_end|>\n" * 2 and second.loss == []
    assert format_conversations(turns(spark, [])).count() == 0


@pytest.mark.parametrize("text", ["", "x", "<|im_start|>user\nno end", "<|im_start|>user<|im_end|>\n", "<|im_start|>u\na<|im_end|>b"])
def test_text_that_is_no_turn_reads_as_null(spark, text):
    (row,) = spark.createDataFrame([(text,)], "text string").select(read_turns(F.col("text")).alias("turns")).collect()
    assert row.turns == ([] if text == "" else [None])


def cheapest(rows):
    """Cost, audit and turns by trying all edits, cheapest and then alphabetically first."""
    blank = lambda text: not text.strip(" \t\n\v\f\r")
    waiting, done = [(0, "", 0, ())], set()
    while True:
        cost, audit, at, made = heapq.heappop(waiting)
        speakers = "".join(role[:1] for role, _ in made)
        body = speakers[1:] if speakers[:1] == "s" else speakers
        if body != ("ua" * len(body))[: len(body)] or (at, speakers[-1:]) in done:
            continue
        done.add((at, speakers[-1:]))
        if at == len(rows) and (not made or (body and len(body) % 2 == 0)):
            return cost, audit, list(made)
        for role in ("user", "assistant"):
            heapq.heappush(waiting, (cost + 2, audit + "I", at, (*made, (role, ""))))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(waiting, (cost + 3, audit + "D", at + 1, made))
            if not blank(text) and rows[at] not in rows[:at]:
                cut = text.strip()[-1] not in ".!?"
                heapq.heappush(waiting, (cost + cut, audit + "K", at + 1, (*made, rows[at])))
                for name in ("user", "assistant"):
                    heapq.heappush(waiting, (cost + cut + 2, audit + "R", at + 1, (*made, (name, text))))


def test_repairs_are_the_cheapest_and_among_these_the_first():
    pick = random.Random(5)
    roles, texts = ["user", "assistant", "assistant", "system", " ", "tool"], ["Yes.", "No!", "but", "  ", "", "é?\n", "one.", "two."]
    batch = [[(pick.choice(roles), pick.choice(texts)) for _ in range(pick.randint(0, 9))] for _ in range(500)]
    found = repair_batch([[{"role": role, "text": text} for role, text in rows] for rows in batch])
    for rows, (*_, cost, audit, made) in zip(batch, found):
        assert (cost, audit, made) == cheapest(rows)


def test_faults_of_odd_rows_and_very_long_conversations(spark):
    rows = [(1, 5, "user", "Hi."), (1, 2, "user", "Hi."), (1, None, None, None), (2, None, "user", "so")]
    rows += [(None, t, "user" if t % 2 else "assistant", f"{t}.") for t in range(1, 3001)]
    frame = turns(spark, rows)
    none, first, second = repair_conversations(frame).orderBy("conv_id").collect()
    assert (none.cost, none.audit, none.gaps, len(none.turns)) == (0, "K" * 3000, 0, 3000)
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal) == (2, 1, 1, 0, 2)
    assert (first.audit, [tuple(turn) for turn in first.turns]) == ("DKDI", [("user", "Hi."), ("assistant", "")])
    assert (second.gaps, second.cost, second.audit) == (0, 3, "D")
    assert repair_conversations(turns(spark, [])).count() == 0
