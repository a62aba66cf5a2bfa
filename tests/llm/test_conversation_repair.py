"""Repaired conversations against a search over all edits, on made-up turns."""

import hashlib
import heapq
import random
import re

import pytest

from ledgerwash.llm import conversation_repair

TURNS = "conv_id long, turn long, role string, text string, place string, fault int"
SPACE = " \t\n\x0b\x0c\r"


def _cheapest(rows):
    """Cost, edits and mended turns of the cheapest way, by a search ordered by cost, then edits."""
    forced, seen = [], set()
    for role, text in rows:
        forced.append(not text.strip(SPACE) or (role, text) in seen)
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, at, roles, out = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, out
        state = (at, roles if len(roles) < 2 else roles[-1] + "+")
        if state in done:
            continue
        done.add(state)
        steps = [(3, "I", at, x, "") for x in ("user", "assistant")]
        if at < len(rows):
            role, text = rows[at]
            steps.append((4, "D", at + 1, None, None))
            if not forced[at]:
                more = 3 * (text.rstrip(SPACE)[-1] not in ".!?")
                steps += [(more, "K", at + 1, role, text), *[(3 + more, "R", at + 1, x, text) for x in ("user", "assistant")]]
        for price, edit, to, role, text in steps:
            new = roles if role is None else roles + role[:1]
            if role is None or re.fullmatch("s?(ua)*u?", new) and role:
                heapq.heappush(heap, (cost + price, edits + edit, to, new, out if role is None else (*out, f"{role}:{text}")))
    raise AssertionError


def _expected(turns):
    rows = sorted(((t is not None, t or 0, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns))
    pairs = [(r, x) for _, _, r, x in rows]
    faults = [0, 0, 0]
    for i, (role, text) in enumerate(pairs):
        fault = 0 if not text.strip(SPACE) else 1 if (role, text) in pairs[:i] else 2 if text.rstrip(SPACE)[-1] not in ".!?" else None
        if fault is not None:
            faults[fault] += 1
    known = {t for t, _, _ in turns if t is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(pairs, pairs[1:]))
    cost, edits, out = _cheapest(pairs)
    return (gaps, *faults, illegal, cost, edits, hashlib.sha256("\n".join(out).encode()).hexdigest())


def _made_up():
    draw = random.Random(5)
    made = {}
    for conv in range(300):
        roles = draw.choice([["user", "assistant"], ["user"], ["user", "assistant", "system", "tool", None, "", "User"]])
        n = draw.randrange(1, 12)
        made[conv] = [(draw.choice([t, t, t, t + 1, None]), roles[t % len(roles)] if draw.random() < 0.8 else draw.choice(roles), draw.choice(["a.", "b!", f"x{t}.", f"y{t}?\n", f"z{t}", "", " \t", " ", None, ". x"])) for t in range(n)]
    return made


def _found(spark, made, **other):
    rows = [(conv, *turn, "clash", 1) for conv, turns in made.items() for turn in turns]
    return {r[0]: tuple(r[1:]) for r in conversation_repair.audit(spark.createDataFrame(rows, TURNS), **other).collect()}


def test_edits_equal_an_exhaustive_search(spark):
    made = _made_up()
    got = _found(spark, made, ids=spark.createDataFrame([(1,), (999,), (999,)], "conv_id long"))
    assert got.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert set(got) == set(made)
    for conv, turns in made.items():
        assert got[conv] == _expected(turns), turns


@pytest.mark.parametrize("roles", [["user"], ["tool"], ["user", "assistant"], ["assistant", "user", "user"]])
def test_parts_agree_with_whole_conversations(spark, monkeypatch, roles):
    """Also where guesses stay wrong from one part to the next, as among turns of one speaker only."""
    made = {conv: [(t, roles[t % len(roles)], f"{t}{'.' * (t % 5 > 0)}") for t in range(60 + conv)] for conv in range(3)}
    made[7] = [(1, "user", "Well."), (2, "assistant", "Yes.")]
    monkeypatch.setattr(conversation_repair, "PART", 4)
    assert _found(spark, made) == {conv: _expected(turns) for conv, turns in made.items()}


def test_no_turns_at_all(spark):
    assert conversation_repair.audit(spark.createDataFrame([], TURNS)).count() == 0
