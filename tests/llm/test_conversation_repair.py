"""Conversation repair against trying all edits. All turns here are made up for the test."""

import random
import re

import pytest

from flowlens.llm.conversation_repair import examine, repair_conversations
from flowlens.llm.turn_search import cheapest_edits

ORDERED, SO_FAR = re.compile(r"(s?(ua)+)?\Z"), re.compile(r"s?(ua)*u?\Z")


def every_repair(turns, place=0, roles="", audit="", cost=0):
    """(cost, audit) of all ways to put the turns in order that cost no more than deleting them all."""
    if cost > 4 * len(turns):
        return
    if place == len(turns) and ORDERED.match(roles):
        yield cost, audit
    options = [(role, "I", 3, 0) for role in "ua"]
    if place < len(turns):
        initial, must_go, truncated = turns[place]
        options.append(("", "D", 4, 1))
        if not must_go:
            options += [(role, edit, price + 3 * truncated, 1) for role, edit, price in ((initial, "K", 0), ("u", "R", 3), ("a", "R", 3))]
    for role, edit, price, step in options:
        if SO_FAR.match(roles + role):
            yield from every_repair(turns, place + step, roles + role, audit + edit, cost + price)


def test_search_finds_the_least_of_all_repairs():
    draw = random.Random(3)
    for _ in range(400):
        turns = [(draw.choice(["u", "u", "a", "a", "s", "x", " "]), draw.random() < 0.2, draw.random() < 0.3) for _ in range(draw.randint(0, 5))]
        assert cheapest_edits(turns) == min(every_repair(turns)), turns


@pytest.mark.parametrize("roles", ["u", "ua", "uas", "aau"])
def test_long_conversations(roles):
    turns = [(roles[k * k % len(roles)], k % 7 == 0, k % 5 == 0) for k in range(20_000)]
    cost, audit = cheapest_edits(turns)
    assert len(audit) - audit.count("I") == len(turns)
    assert cost == 4 * audit.count("D") + 3 * (audit.count("I") + audit.count("R")) + 3 * sum(
        truncated and not must_go and edit != "D" for (_, must_go, truncated), edit in zip(turns, audit.replace("I", "")))


def test_faults_and_repaired_turns(spark):
    turns = [(1, 3, "assistant", "Yes."), (1, 0, "system", "Be brief."), (1, 1, "user", "Is it so?"), (1, 1, "user", "Is it so?"),
             (1, 7, "user", "Thanks"), (2, None, None, None), (2, 5, "assistant", " \t"), (None, 1, "user", "Hello!"), (3, 2, "user", "A. "), (3, 1, "user", "B.")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in repair_conversations(table.withColumn("audit", table.role)).collect()}
    first = found[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal) == (4, 0, 1, 1, 1)
    assert (first.cost, first.audit) == (8, "KKDKD")
    assert [tuple(t) for t in first.turns] == [("system", "Be brief."), ("user", "Is it so?"), ("assistant", "Yes.")]
    assert (found[2].blank, found[2].illegal, found[2].cost, found[2].audit, found[2].turns) == (2, 1, 8, "DD", [])
    assert (found[None].cost, [tuple(t) for t in found[None].turns]) == (3, [("user", "Hello!"), ("assistant", "")])
    assert (found[3].audit, [tuple(t) for t in found[3].turns]) == ("KR", [("user", "B."), ("assistant", "A. ")])
    assert repair_conversations(table.limit(0)).count() == 0


def test_very_long_text():
    assert examine([1, 2], [("user", "word " * 200_000 + "."), ("assistant", "word " * 200_000)])["truncated"] == 1
