"""Conversations mended with the fewest and cheapest edits, by Viterbi passes over parts of conversations in parallel.

A sound conversation has at most one system turn, then user and assistant turns in alternation, ending with the
assistant.  Each turn is kept, given the other speaker or deleted, and empty turns may be inserted; blank and repeated turns
are always deleted.  The cheapest edits follow from each place's costs to the end: one cost for each state in
which a conversation can be there.

A conversation is cut into parts, so that its length doesn't matter.  All parts are gone through at once, each from
a guess of the costs behind it.  Costs that differ only by a constant lead to the same edits, and a few turns usually
make them so whatever the guess (the rank of the passes converges).  Where a part's guess still differs from what its neighbour
found, it is gone through again, until no part's does.  The edits are then traced forwards along the
joined costs, in the same way: each part starts from a guess of the state before it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwash.llm.tables import stored

#: Turns of one part at most.
PART = 4096
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3

#: The states: nothing yet, after the system's turn, after a user's, after an assistant's.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the next user or assistant turn, of which each state allows one.
_TALK = (USER, USER, ASSISTANT, USER)
_ROLES = "sua"
#: Costs from each state to a sound end when no turns are left.
_END = (0, 2 * INSERT, INSERT, 0)

_WORDS = r"[^\x20\x09-\x0D]"
_LAST_TURN = (1 << 63) - 1


def _kept(state: int, role: str) -> int | None:
    """The state after a turn of this role, if it may follow."""
    after = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(role)
    return after if after == _TALK[state] or (after == SYSTEM and state == EMPTY) else None


def _choices(after: tuple, turn: str, state: int) -> list[tuple[int, str, int]]:
    """What can be done with a turn: cost to the end, edit and next state.  A truncated turn is in upper case."""
    role, more = turn.lower(), TRUNCATED * turn.isupper()
    talk, kept = _TALK[state], _kept(state, role)
    out = [(DELETE + after[state], "D", state), (REROLE + more + after[talk], "R", talk)]
    return out if kept is None else [*out, (KEEP + more + after[kept], "K", kept)]


@lru_cache(None)
def _before(after: tuple, turn: str) -> tuple:
    """The costs before a turn from those after it."""
    costs = [min(_choices(after, turn, state))[0] for state in range(4)]
    for _ in range(2):
        costs = [min(cost, INSERT + costs[_TALK[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


@lru_cache(None)
def _level(costs: tuple) -> tuple:
    """The costs less their smallest: equal for costs that differ by a constant."""
    return tuple(x - min(costs) for x in costs)


@lru_cache(None)
def _edit(after: tuple, turn: str, state: int) -> tuple[str, int]:
    """The cheapest edits up to and with this turn, the first in ASCII order of equal ones, and the state after it."""
    costs, edits = _before(after, turn), ""
    while True:
        options = [*_choices(after, turn, state), (INSERT + costs[_TALK[state]], "I", _TALK[state])]
        _, edit, state = min(options, key=lambda x: x[:2])
        edits += _coded(edit, state)
        if edit != "I":
            return edits, state


def _coded(edit: str, state: int) -> str:
    """An edit as one character that also tells the new speaker: + and - insert a user's and an assistant's turn, u and a give it to them."""
    return {"I": "+-", "R": "ua"}[edit][state == ASSISTANT] if edit in "IR" else edit


def _costs(enter: list[int], part: dict) -> list[int]:
    """The costs before a part from those behind it."""
    costs = tuple(enter)
    for turn in reversed(part["turns"]):
        costs = _level(_before(costs, turn))
    return list(costs)


def _trace(state: int, part: dict) -> tuple[list[str], int]:
    """Each turn's edits, and the state after the part."""
    behind = [tuple(part["costs"])]
    for turn in part["turns"][:0:-1]:
        behind.append(_level(_before(behind[-1], turn)))
    edits = []
    for turn, after in zip(part["turns"], reversed(behind)):
        own, state = _edit(after, turn, state)
        edits.append(own)
    return edits, state


def _state(enter: list[int], part: dict) -> list[int]:
    return [_trace(enter[0], part)[1]]


def _passes(step: Callable):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Go through each stretch of parts, in order, from what its first part is given."""
        last = leave = None
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                if (row["conv_id"], row["stretch"]) == last:
                    row["enter"] = leave
                leave = row["leave"] = step(row["enter"], row)
                last = (row["conv_id"], row["stretch"])
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    return run


def _settled(parts: DataFrame, step: Callable, start: tuple, forwards: bool) -> DataFrame:
    """The parts with ``enter``: what the neighbour before them (or behind, if not ``forwards``) leaves, at the edge ``start``.

    Every pass also doubles the number of parts that are gone through in one stretch, so that even a
    conversation in which no guess ever comes true needs few passes.
    """
    guess = F.array(*map(F.lit, start))
    number = "row_number() over (partition by conv_id order by {0})".format("part" if forwards else "-part")
    columns = [*parts.columns, "enter"]
    now = parts.select("*", F.col("part").alias("stretch"), guess.alias("enter"), F.array().cast("array<int>").alias("leave"))
    schema, run = now.schema, _passes(step)
    now = stored(now.mapInArrow(run, schema), "turn-parts")
    alone = now.where("n_parts = 1").select(columns)
    now, reach = now.where("n_parts > 1"), 1
    while True:
        given = F.expr(number.replace("row_number()", "lag(leave)"))
        now = now.withColumn("given", F.coalesce(given, guess)).withColumn("stretch", F.expr(f"({number} - 1) div {reach}"))
        if now.where("enter <> given").isEmpty():
            return alone.union(now.select(columns))
        again = now.withColumn("enter", F.col("given")).drop("given").select(schema.names)
        again = again.repartition("conv_id", "stretch").sortWithinPartitions("conv_id", "stretch", F.col("part") if forwards else -F.col("part"))
        now, reach = stored(again.mapInArrow(run, schema), "turn-parts"), 2 * reach


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits at each turn of each part, and those after a conversation's last turn."""
    for batch in batches:
        for row in batch.to_pylist():
            edits, state = _trace(row["enter"][0], row)
            places = row["places"]
            if row["part"] == row["last_part"] and _END[state]:
                places, edits = [*places, _LAST_TURN], [*edits, "+-" if state == SYSTEM else "-"]
            yield pa.record_batch([pa.array([row["conv_id"]] * len(places), pa.int64()), pa.array(places, pa.int64()), pa.array(edits, pa.string())], names=["conv_id", "place", "edits"])


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """The turns with ``place``, which ascends with each conversation's order, and their ``fault``: blank, truncated or none.

    The order is by turn, nulls first, then role and text.  A null role or text is one space.  A
    blank turn has white space only; a truncated one's last other character is none of ``.!?``.
    """
    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    order = ("conv_id", "turn", "role", "text")
    turns = turns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    fault = rf"case when not text rlike r'{_WORDS}' then 'blank' when not text rlike r'[.!?][\x20\x09-\x0D]*\z' then 'truncated' end"
    return stored(turns.withColumn("fault", F.expr(fault)), "turns")


def repair(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make the conversations of ``ordered_turns`` sound.

    The result has a row for each edit: conv_id, place and step (their order), edit (Keep, Rerole, Delete or
    Insert), fault (also ``duplicate``: role and text occurred earlier), and the role and text after
    it (of a deleted turn: before it).  Of equally cheap edits, those whose initials come first in ASCII order are taken.
    """
    distinct = turns.where("not fault <=> 'blank'").groupBy("conv_id", "role", F.sha2("text", 256).alias("digest"), "fault").agg(F.min("place").alias("place"))
    role = "if(left(role, 1) in ('s', 'u', 'a'), left(role, 1), 'o')"
    coded = distinct.selectExpr("conv_id", "place", f"if(fault is null, {role}, upper({role})) as turn")
    parts = coded.groupBy("conv_id", F.expr(f"place div {PART}").alias("part")).agg(F.array_sort(F.collect_list(F.struct("place", "turn"))).alias("own"))
    parts = parts.selectExpr("conv_id", "part", "own.place as places", "array_join(own.turn, '') as turns", "count(1) over (partition by conv_id) as n_parts", "max(part) over (partition by conv_id) as last_part")
    costs = _settled(parts, _costs, _END, forwards=False).withColumnRenamed("enter", "costs")
    traced = stored(_settled(costs, _state, (EMPTY,), forwards=True).mapInArrow(_edits, "conv_id long, place long, edits string"), "turn-edits")

    edited = turns.join(traced.select("place", "edits"), "place", "left").selectExpr("conv_id", "place", "coalesce(edits, 'D') as edits", "if(edits is null, coalesce(nullif(fault, 'truncated'), 'duplicate'), fault) as fault", "role", "text")
    ends = traced.where(F.col("place") == _LAST_TURN).selectExpr("conv_id", "place", "edits", "cast(null as string) as fault", "'' as role", "'' as text")
    each = edited.union(ends).selectExpr("*", "posexplode(split(edits, '')) as (step, code)")
    inserted = "code in ('+', '-')"
    role = "case when code in ('+', 'u') then 'user' when code in ('-', 'a') then 'assistant' else role end"
    return each.selectExpr("conv_id", "place", "step", "translate(code, '+-ua', 'IIRR') as edit", f"if({inserted}, null, fault) as fault", f"{role} as role", f"if({inserted}, '', text) as text")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of the ordered edits; texts pass through one at a time."""
    names = ["conv_id", "audit", "repaired_sha256"]
    last, edits, digest, begun = None, [], hashlib.sha256(), False
    out: list[tuple] = []
    for batch in batches:
        for conv, edit, role, text in zip(*(x.to_pylist() for x in batch.columns)):
            if conv != last and edits:
                out.append((last, "".join(edits), digest.hexdigest()))
                edits, digest, begun = [], hashlib.sha256(), False
            last = conv
            edits.append(edit)
            if edit != "D":
                digest.update(f"{chr(10) * begun}{role}:{text}".encode())
                begun = True
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], names=names)
            out = []
    if edits:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (last, "".join(edits), digest.hexdigest())], names=names)


def _faults_of_order(turns: DataFrame) -> DataFrame:
    """For each conversation its missing turn numbers (gaps) and its neighbours whose roles may not follow each other (illegal)."""
    own = turns.selectExpr("conv_id", f"place div {PART} as part", "place", "struct(left(role, 1) as role, turn) as now")
    within = own.selectExpr("*", "lag(now) over (partition by conv_id, part order by place) as old")
    changes = ("count_if(old is not null and old.role || now.role not in ('su', 'ua', 'au')) as illegal", "count_if(now.turn is not null and old is not null and not old.turn <=> now.turn) as turns")
    parts = within.groupBy("conv_id", "part").agg(*map(F.expr, changes), F.expr("min_by(now, place) as now"), F.expr("max_by(now, place) as last"))
    parts = parts.selectExpr("*", "lag(last) over (partition by conv_id order by part) as old")
    first = "old is not null and old.role || now.role not in ('su', 'ua', 'au')"
    whole = parts.groupBy("conv_id").agg(F.expr(f"sum(illegal) + count_if({first}) as illegal"), F.expr("sum(turns) + count_if(now.turn is not null and not old.turn <=> now.turn) as turns"))
    span = turns.groupBy("conv_id").agg(F.expr("max(turn) - min(turn) + 1 as span"))
    return whole.join(span, "conv_id").selectExpr("conv_id", "coalesce(span - turns, 0) as gaps", "illegal")


def audit(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation and what mends it.

    ``conversations`` needs conv_id, turn, role and text; other columns are ignored.  ``ids`` may name further
    conversations (conv_id) that are to be reported even if they have no turns.  The result has a row for
    each conversation: conv_id, gaps (turn numbers missing between the smallest and the largest), the numbers of blank, duplicate and
    truncated turns (each turn's first fault counts), illegal (neighbours whose roles may not follow each
    other), cost, audit (the edits' initials) and repaired_sha256 (of the mended ``role:text``, joined by line ends).
    Conversations without turns have zeros, an empty audit and the digest of an empty text.
    """
    turns = ordered_turns(conversations)
    edits = stored(repair(turns), "turn-repairs")
    costs = f"case edit when 'D' then {DELETE} when 'I' then {INSERT} when 'R' then {REROLE} else {KEEP} end + if(edit <> 'D' and fault <=> 'truncated', {TRUNCATED}, 0)"
    counts = edits.groupBy("conv_id").agg(*[F.expr(f"count_if(fault = '{x}') as {x}") for x in ("blank", "duplicate", "truncated")], F.expr(f"sum({costs}) as cost"))
    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    digests = ordered.select("conv_id", "edit", "role", "text").mapInArrow(_digests, "conv_id long, audit string, repaired_sha256 string")
    known = turns.select("conv_id")
    if ids is not None:
        known = known.union(ids.select(F.col("conv_id").cast("long")))
    found = known.distinct().join(_faults_of_order(turns), "conv_id", "left").join(counts, "conv_id", "left").join(digests, "conv_id", "left")
    numbers = [f"coalesce({x}, 0L) as {x}" for x in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.selectExpr("conv_id", *numbers, "coalesce(audit, '') as audit", "coalesce(repaired_sha256, sha2('', 256)) as repaired_sha256")
