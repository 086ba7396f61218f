import random

import pytest

from quayside.llm import conversation_repair
from quayside.llm.conversation_repair import repair

FULL = {"u": "user", "a": "assistant"}
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}


def _least(ways, state, way):
    if state not in ways or way[:2] < ways[state][:2]:
        ways[state] = way


def _with_inserts(ways):
    for _ in range(4):
        for state, (cost, audit, out) in list(ways.items()):
            after = FOLLOWS[state]
            _least(ways, after, (cost + 2, audit + "I", (*out, (FULL[after], ""))))
    return ways


def _expected(messages):
    """Faults and repair of one conversation, by keeping the best way to each role for every prefix."""
    seen, faults, ways = set(), [], _with_inserts({"": (0, "", ())})
    for role, text in messages:
        said = text.strip(" \t\n\v\f\r")
        fault = "b" if not said else "d" if (role, text) in seen else "t" if said[-1] not in ".!?" else "-"
        seen.add((role, text))
        faults.append(fault)
        longer = {}
        for state, (cost, audit, out) in ways.items():
            _least(longer, state, (cost + 3, audit + "D", out))
            if fault in "bd":
                continue
            more, after, initial = fault == "t", FOLLOWS[state], role[:1]
            _least(longer, after, (cost + 2 + more, audit + "R", (*out, (FULL[after], text))))
            if initial == after or (initial == "s" and state == ""):
                _least(longer, initial, (cost + more, audit + "K", (*out, (role, text))))
        ways = _with_inserts(longer)
    cost, audit, out = min(ways[state] for state in ("", "a") if state in ways)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(messages, messages[1:]))
    return (*[faults.count(kind) for kind in "bdt"], illegal, cost, audit), list(out)


def _made_up_conversations():
    """Made-up chats: random roles, many faults, one long conversation."""
    random.seed(3)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", "Well ", "So it is. "]
    roles = ["user", "assistant", "user", "assistant", "system", "tool"]
    return {i: [(random.choice(roles), random.choice(texts) * random.randint(1, 3)) for _ in range(n)]
            for i, n in enumerate([1, 2, 3, 4, 5, 6, 7, 8, 9, 10] * 4 + [90])}


@pytest.mark.parametrize("piece", [3, 512])
def test_repairs_equal_a_plain_search(spark, monkeypatch, piece):
    monkeypatch.setattr(conversation_repair, "PIECE", piece)
    made_up = _made_up_conversations()
    rows = [(i, turn, role, text, "x") for i, chat in made_up.items() for turn, (role, text) in enumerate(chat)]
    report, repaired = repair(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, fault string"))
    found = {r.conv_id: (r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in report.collect()}
    lines = {i: [] for i in made_up}
    for r in repaired.orderBy("conv_id", "position").collect():
        lines[r.conv_id].append((r.role, r.text))
    for i, chat in made_up.items():
        assert (found[i], lines[i]) == _expected(chat), i


def test_nulls_ties_and_empty_tables(spark):
    """Made-up messages with NULLs in every column and a repeated turn."""
    rows = [(None, 1, "user", "Hi."), (None, 2, "assistant", "Yes."), (1, None, "user", "A."), (1, 4, None, None),
            (1, 7, "assistant", "B."), (1, 7, "assistant", "B."), (2, None, "user", None)]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    report, _ = repair(messages.where("conv_id IS NOT NULL"))
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert found == {1: (2, 1, 1, 0, 3, 6, "KDKD"), 2: (0, 1, 0, 0, 0, 3, "D")}
    report, repaired = repair(messages.limit(0))
    assert report.count() == repaired.count() == 0
