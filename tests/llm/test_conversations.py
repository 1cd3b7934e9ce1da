"""Conversation repair against an exhaustive search. All turns are made up for the tests."""

import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import conversations
from strata.llm.conversations import cheapest_repair, first_faults, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?\Z")
SCHEMA = "conv_id bigint, turn bigint, role string, text string, id string, turns string, cost string"


def exhaustive(turns):
    """The best repair by trying every combination of edits with up to three insertions at each place."""
    best = None
    inserts = ["", "u", "a", "ua", "au", "uau", "aua"]

    def ways(initial, fault):
        yield "D", "", 2
        if fault not in ("blank", "duplicate"):
            more = 5 if fault else 0
            yield "K", initial or "?", more
            yield "R", "u", 1 + more
            yield "R", "a", 1 + more

    for edits in itertools.product(*(list(ways(*t)) for t in turns)):
        for new in itertools.product(inserts, repeat=len(turns) + 1):
            roles = new[0] + "".join(e[1] + n for e, n in zip(edits, new[1:]))
            cost = sum(e[2] for e in edits) + 5 * sum(map(len, new))
            if SOUND.match(roles) and (best is None or cost <= best[0]):
                audit = "I" * len(new[0]) + "".join(e[0] + "I" * len(n) for e, n in zip(edits, new[1:]))
                best = min(best or (cost, audit), (cost, audit))
    return best


def some_turns(random, n):
    return tuple((str(random.choice(list("suax") + [""], p=[0.15, 0.4, 0.35, 0.05, 0.05])), str(random.choice(["", "blank", "duplicate", "truncated"], p=[0.7, 0.1, 0.1, 0.1]))) for _ in range(n))


def test_repairs_are_the_cheapest_of_all():
    random = np.random.default_rng(3)
    for turns in [some_turns(random, n) for n in (0, 1, 2, 3) for _ in range(25)]:
        assert cheapest_repair(turns) == exhaustive(turns), turns


def by_tables(turns):
    """The same optimum by dynamic programming over places and last roles."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    now = {"": (0, "")}
    for i in range(len(turns) + 1):
        for _ in range(3):
            for last, (cost, edits) in list(now.items()):
                for role in follow[last].replace("s", ""):
                    now[role] = min(now.get(role, (10**9, "")), (cost + 5, edits + "I"))
        if i == len(turns):
            return min(now[r] for r in ("", "a") if r in now)
        (initial, fault), after = turns[i], {}
        for last, (cost, edits) in now.items():
            options = [(last, 2, "D")]
            if fault not in ("blank", "duplicate"):
                more = 5 if fault else 0
                options += [(r, more + (0 if e == "K" else 1), e) for r in follow[last] for e in "KR" if (e == "K" and r == initial) or (e == "R" and r != "s")]
            for role, more, edit in options:
                after[role] = min(after.get(role, (10**9, "")), (cost + more, edits + edit))
        now = after


@pytest.mark.parametrize("stretch", [2, 7, 24])
def test_long_conversations_are_repaired_in_stretches(monkeypatch, stretch):
    monkeypatch.setattr(conversations, "STRETCH", stretch)
    conversations._short_repair.cache_clear()
    random = np.random.default_rng(stretch)
    for n in [5, 9, 23, 24, 25, 60, 300] * 6:
        turns = some_turns(random, n)
        assert cheapest_repair(turns) == by_tables(turns), turns


def test_faults_by_a_plain_reading():
    turns = [("user", "Hi."), ("user", "Hi."), ("assistant", "Hi."), ("user", " \n"), ("user", " \n"), ("user", "and then "), ("user", "Done!\n"), ("user", "\x1f"), ("user", "a.\nb")]
    assert first_faults(turns) == ["", "duplicate", "", "blank", "blank", "truncated", "", "truncated", "truncated"]


def test_result_rows(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"), (1, 4, "user", "Tell me"), (1, 5, "assistant", "No."),
        (2, None, "user", "Only."), (2, None, None, None),
        (3, 7, "assistant", "a." * 100_000), (3, 7, "assistant", "a." * 100_000),
        (None, 1, "system", "s."), (None, 2, "user", "u."),
    ]
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA).repartition(4)
    got = {r.conv_id: r for r in repair_conversations(docs).collect()}
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 0, 0, 1, 0, 4, "KDDK")
    assert [tuple(m) for m in one.messages] == [("user", "Hi."), ("assistant", "No.")]
    assert (got[2].gaps, got[2].blank, got[2].audit, got[2].cost) == (0, 1, "DD", 4)
    assert (got[3].duplicate, got[3].illegal, got[3].audit, got[3].cost) == (1, 1, "DD", 4)
    assert (got[None].audit, got[None].cost, [tuple(m) for m in got[None].messages]) == ("RR", 2, [("user", "s."), ("assistant", "u.")])
    assert repair_conversations(docs.where(F.lit(False))).count() == 0
