"""Repair the structure of conversations at the least cost.

A sound conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant. Turns can be kept, given another
role, deleted, or inserted without text. The cheapest edits are found by
depth-first branch and bound: a stack of partial repairs, a lower bound on what
the turns still to come must cost, the best repair so far, and for each place
and last role a table of the best way to get there, which ends all worse ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of the edits, and of keeping a turn that breaks off.
RENAME, DELETE, INSERT, KEEP_TRUNCATED = 1, 2, 5, 5
#: Turns searched at once; of each such stretch only the best repairs for each last role go on.
STRETCH = 24

_INK = re.compile(r"[^\x20\x09-\x0D]")
_BROKEN_OFF = re.compile(r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*\Z")
_SOUND_PAIRS = {"su", "ua", "au"}
#: For each last role ("" before the first turn), the roles that may follow.
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
_NAMES = {"u": "user", "a": "assistant"}

FAULTS = ("blank", "duplicate", "truncated")
_MESSAGE = pa.struct([("role", pa.string()), ("text", pa.string())])
_RESULT = pa.schema(
    [("id", pa.int64()), *((n, pa.int64()) for n in ("gaps", *FAULTS, "illegal", "cost")), ("audit", pa.string()), ("messages", pa.list_(_MESSAGE))]
)


def first_faults(turns: list[tuple[str, str]]) -> list[str]:
    """Each turn's first fault, or ``""``: blank, a duplicate of an earlier turn, or truncated (no sentence end)."""
    seen, out = set(), []
    for turn in turns:
        if not _INK.search(turn[1]):
            out.append("blank")
        elif turn in seen:
            out.append("duplicate")
        else:
            out.append("truncated" if _BROKEN_OFF.search(turn[1]) else "")
        seen.add(turn)
    return out


Repairs = dict[str, tuple[int, str]]


def _search(turns: tuple[tuple[str, str], ...], begun: Repairs) -> Repairs:
    """The cheapest repair of ``turns`` (initial of the role, fault) for each last role, ties by edits in ASCII order.

    ``begun`` holds the cost and edits with which each last role was reached before.
    """
    ahead = [0] * (len(turns) + 1)
    for i in range(len(turns) - 1, -1, -1):  # a turn with a fault costs a deletion at least
        ahead[i] = ahead[i + 1] + (DELETE if turns[i][1] else 0)
    table: list[Repairs] = [{} for _ in ahead]
    best = table[-1]
    stack = [(0, last, cost, edits) for last, (cost, edits) in begun.items()]
    while stack:
        i, last, cost, edits = stack.pop()
        if last in table[i] and table[i][last] <= (cost, edits):
            continue
        # Two insertions lead from any last role to any other that can still follow.
        if best and cost + ahead[i] > min(best.values())[0] + 2 * INSERT + KEEP_TRUNCATED:
            continue
        table[i][last] = cost, edits
        stack += [(i, role, cost + INSERT, edits + "I") for role in _NEXT[last] if role in _NAMES]
        if i == len(turns):
            continue
        initial, fault = turns[i]
        stack.append((i + 1, last, cost + DELETE, edits + "D"))
        if fault in ("blank", "duplicate"):
            continue
        broken = KEEP_TRUNCATED if fault else 0
        stack += [(i + 1, role, cost + RENAME + broken, edits + "R") for role in _NEXT[last] if role in _NAMES and role != initial]
        if initial and initial in _NEXT[last]:
            stack.append((i + 1, initial, cost + broken, edits + "K"))
    return best


@lru_cache(1 << 14)
def _short_repair(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    return _finished(_search(turns, {"": (0, "")}))


def _finished(ways: Repairs) -> tuple[int, str]:
    return min(ways[last] for last in ("", "a") if last in ways)


def cheapest_repair(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """Cost and edits (K, R, D or I for each step) of the best repair of ``(initial, fault)`` turns."""
    if len(turns) <= STRETCH:
        return _short_repair(turns)
    ways: Repairs = {"": (0, "")}
    for i in range(0, len(turns), STRETCH):
        ways = _search(turns[i : i + STRETCH], ways)
    return _finished(ways)


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The repaired turns. New and renamed turns get the role that must follow."""
    out, last, rest = [], "", iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit != "K":
            role = _NAMES["a" if last == "u" else "u"]
        out.append((role, text))
        last = role[:1]
    return out


def repair_conversations(
    turns: DataFrame, *, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: what is wrong with it, its cheapest repair, and the repaired ``messages`` (role, text).

    ``gaps`` counts turn numbers missing between the least and the greatest.
    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault,
    ``illegal`` the neighbours whose roles may not follow each other. ``cost``
    and ``audit`` are the cheapest edits: K(eep), R(ename), D(elete) and I(nsert)
    in order; of equally cheap ones the first in ASCII order.

    Turns are ordered by number, NULL first, then by role and text. A NULL role
    or text is empty, an empty text is blank, and rows without an id make up one
    conversation. Repeated rows are duplicates. A text counts as a whole,
    however long. Other columns are not read, and an empty table gives no rows.
    Ids are integers. A conversation is one row of the result, so one task holds it.
    """
    ordered = F.sort_array(F.collect_list(F.struct(F.col(turn_col).cast("bigint").alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))))
    whole = turns.groupBy(turns[id_col].cast("bigint").alias("id")).agg(ordered.alias("turns"))

    def repair(conversation: list[dict]) -> tuple:
        messages = [(t["role"], t["text"]) for t in conversation]
        numbers = {t["turn"] for t in conversation} - {None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        faults = first_faults(messages)
        initials = [role[:1] for role, _ in messages]
        illegal = sum(a + b not in _SOUND_PAIRS for a, b in zip(initials, initials[1:], strict=False))
        cost, audit = cheapest_repair(tuple(zip(initials, faults, strict=True)))
        return gaps, *(faults.count(f) for f in FAULTS), illegal, cost, audit, [{"role": r, "text": t} for r, t in apply_edits(messages, audit)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                found = zip(*map(repair, some.column(1).to_pylist()), strict=True)
                yield pa.RecordBatch.from_arrays([some.column(0), *(pa.array(c, f.type) for c, f in zip(found, list(_RESULT)[1:], strict=True))], schema=_RESULT)

    kinds = ", ".join(f"{n} bigint" for n in ("gaps", *FAULTS, "illegal", "cost"))
    return whole.mapInArrow(run, f"id bigint, {kinds}, audit string, messages array<struct<role:string,text:string>>").withColumnRenamed("id", id_col)
