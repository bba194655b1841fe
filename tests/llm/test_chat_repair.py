"""Repair of conversations, against plain dynamic programming over whole edit strings.  All turns are made up."""

import hashlib
import random
import re
from functools import cache

import pytest

from chainlens.llm import chat_repair
from chainlens.llm.chat_repair import FAULTS, edits, repair

SOUND = re.compile("(s?(ua)+)?")


def _best(turns):
    """Cost, audit and roles of the repair of [(role initial, fault)], by trying every edit of every turn."""
    @cache
    def rest(place, last, inserted):
        ways = []
        following = {"": "u", "s": "u", "u": "a", "a": "u"}[last]
        if place == len(turns) and last in ("", "a"):
            ways.append((0, "", ""))
        if place < len(turns):
            role, fault = turns[place]
            cost, audit, roles = rest(place + 1, last, 0)
            ways.append((4 + cost, "D" + audit, roles))
            if fault not in ("blank", "duplicate"):
                cut = 3 * (fault == "truncated")
                cost, audit, roles = rest(place + 1, following, 0)
                ways.append((3 + cut + cost, "R" + audit, following + roles))
                if role == following or (role, last) == ("s", ""):
                    cost, audit, roles = rest(place + 1, role, 0)
                    ways.append((cut + cost, "K" + audit, role + roles))
        if inserted < 3:
            cost, audit, roles = rest(place, following, inserted + 1)
            ways.append((3 + cost, "I" + audit, following + roles))
        return min(ways, default=(10**6, "", ""))

    return rest(0, "", 0)


def test_cheapest_repair_with_ties():
    rng = random.Random(11)
    for n in [0, 1, 2, 3, 4, 5] * 200 + [8, 9, 30] * 20:
        turns = [(rng.choice("suauauat"), rng.choice(FAULTS + ("",) * 6)) for _ in range(n)]
        cost, audit, roles = _best(tuple(turns))
        got = list(repair((role, "x", FAULTS.index(fault)) for role, fault in turns))
        assert ("".join(t.edit for t in got), sum(t.cost for t in got)) == (audit, cost), turns
        kept = "".join(t.role[0] for t in got if t.role is not None)
        assert kept == roles and SOUND.fullmatch(kept)


def test_long_conversations_need_few_vectors(monkeypatch):
    assert len(chat_repair.tables().steps) < 200
    kinds = bytes(random.Random(2).choices(range(chat_repair.KINDS), k=100_001))
    assert len(list(edits(kinds))) == len(kinds) + 1
    monkeypatch.setattr(chat_repair, "SPOOL_BYTES", 50)
    turns = [("user", f"question {i}?", 0) if i % 2 == 0 else ("assistant", f"answer {i}.", 0) for i in range(1000)]
    assert [(t.edit, t.role, t.text) for t in repair(iter(turns))] == [("K", role, text) for role, text, _ in turns]


def test_reports_and_turns(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 1, "assistant", "Hello."), (1, 4, "user", "And now"),
            (1, 5, "assistant", "\t "), (2, None, None, "What?"), (2, 3, "assistant", "That!\n"), (3, None, "user", None),
            (None, 7, "system", "Be kind.")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "1 as cost")
    got = {r.conv_id: r for r in chat_repair.repair_reports(frame).collect()}
    first = got[1]
    # Turns 2 and 3 are missing; the repeated answer and the empty one go, and so does the question that breaks off.
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal) == (2, 1, 1, 1, 1)
    assert (first.audit, first.cost) == ("KKDDD", 12)
    assert first.repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:Hello.").hexdigest()
    assert (got[2].audit, got[2].cost, got[2].illegal, got[2].gaps) == ("RK", 3, 1, 0)
    assert (got[3].audit, got[3].cost, got[3].blank, got[3].gaps) == ("D", 4, 1, 0)
    assert (got[None].audit, got[None].cost) == ("D", 4) and got[None].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    turns = sorted((r.place, r.edit, r.role, r.text) for r in chat_repair.repaired_turns(frame).where("conv_id = 2").collect())
    assert turns == [(0, "R", "user", "What?"), (1, "K", "assistant", "That!\n")]
    assert chat_repair.repair_reports(frame.limit(0)).count() == chat_repair.repaired_turns(frame.limit(0)).count() == 0


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_given_conversations(spark, data_root, table):
    frame = spark.read.parquet(f"{data_root}/{table}/conversations.parquet")
    reports = {r.conv_id: r for r in chat_repair.repair_reports(frame).collect()}
    edits_of = {}
    for r in chat_repair.repaired_turns(frame).orderBy("conv_id", "place").collect():
        edits_of.setdefault(r.conv_id, []).append(r)
    assert reports.keys() == edits_of.keys() == {r[0] for r in frame.select("conv_id").distinct().collect()}
    for conv_id, turns in edits_of.items():
        lines = [f"{t.role}:{t.text}" for t in turns if t.role is not None]
        assert reports[conv_id].audit == "".join(t.edit for t in turns)
        assert reports[conv_id].repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert SOUND.fullmatch("".join(line[0] for line in lines))
