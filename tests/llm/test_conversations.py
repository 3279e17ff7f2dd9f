"""Repairing conversations, against trying every edit. All turns are made up, their faults on purpose."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from framewise.llm import conversation_repair
from framewise.llm.conversation_repair import cheapest_edits, repair, summaries

ENDS = {0: "", 3: "s?(ua)+"}


def every_repair(turns, roles="", cost=0, edits="", inserts=2):
    """All ways to edit ``turns`` ((role initial, fault) pairs) with at most two insertions."""
    if inserts:
        for new in "ua":
            yield from every_repair(turns, roles + new, cost + 5, edits + "I", inserts - 1)
    if not turns:
        yield cost, edits, roles
        return
    (role, fault), rest = turns[0], turns[1:]
    yield from every_repair(rest, roles, cost + 2, edits + "D", inserts)
    if fault not in "bd":
        more = 5 * (fault == "t")
        yield from every_repair(rest, roles + role, cost + more, edits + "K", inserts)
        for new in "ua":
            yield from every_repair(rest, roles + new, cost + more + 1, edits + "R", inserts)


def test_cheapest_edits_equal_trying_all():
    rng = random.Random(1)
    for _ in range(150):
        turns = [(rng.choice("suuaat "), rng.choice("---tbd")) for _ in range(rng.randint(0, 4))]
        tried = list(every_repair(turns))
        for end, pattern in ENDS.items():
            found = [x[:2] for x in tried if re.fullmatch(pattern, x[2])]
            assert cheapest_edits("".join(r + f for r, f in turns), 0, end) == (min(found) if found else None), turns


def test_stretches_give_the_same_edits(monkeypatch):
    rng = random.Random(2)
    for _ in range(60):
        turns = [(i, rng.choice(["system", "user", "user", "assistant", "assistant", "tool"]), "x", rng.choice("-----tbd")) for i in range(rng.randint(1, 40))]
        whole, parts = [], []
        for stretch, out in ((1000, whole), (3, parts)):
            monkeypatch.setattr(conversation_repair, "_STRETCH", stretch)
            conversation = conversation_repair._Open()
            for turn in turns:
                out += conversation.add(turn)
            held = len(conversation.turns)
            out += conversation.close()
        assert whole == parts and held < 40


def test_a_long_conversation_is_settled_as_it_comes():
    conversation = conversation_repair._Open()
    most = 0
    for i in range(5000):
        list(conversation.add((i, ("user", "assistant")[i % 2] if i % 97 else "user", "x", "-" if i % 31 else "t")))
        most = max(most, len(conversation.turns))
    assert most <= 3 * conversation_repair._STRETCH


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because."),
            (2, 5, "assistant", "Hello."), (2, 7, "assistant", "Hello."), (2, 8, "user", " \n"), (2, None, "user", "Hi there!"),
            (3, 0, None, None), (4, 1, "user", "no end"), (None, 1, "user", "Yes."), (None, 1, "user", "Yes."), (None, 2, "assistant", "So."), (5, 0, "", "é.")]
    return spark.createDataFrame([(*r, "extra") for r in rows], "conv_id int, turn int, role string, text string, fault string")


def test_edits_and_summaries(spark, turns):
    edits = repair(turns)
    got = {r["conv_id"]: tuple(r)[1:] for r in summaries(edits).collect()}
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be brief.", "user:Why?", "assistant:Because.")),
        2: (1, 1, 1, 0, 1, 4, "KKDD", sha("user:Hi there!", "assistant:Hello.")),
        3: (0, 1, 0, 0, 0, 2, "D", sha("")), 4: (0, 0, 0, 1, 0, 2, "D", sha("")), 5: (0, 0, 0, 0, 0, 2, "D", sha("")),
        None: (0, 0, 1, 0, 1, 2, "KDK", sha("user:Yes.", "assistant:So."))}
    rows = sorted((r["place"], r["edit"], r["fault"], r["turn"], r["role"], r["new_role"], r["text"]) for r in edits.where("conv_id = 2").collect())
    assert rows == [(0, "K", None, None, "user", "user", "Hi there!"), (1, "K", None, 5, "assistant", "assistant", "Hello."),
                    (2, "D", "d", 7, "assistant", None, "Hello."), (3, "D", "b", 8, "user", None, " \n")]
    assert summaries(repair(turns.limit(0))).count() == 0
