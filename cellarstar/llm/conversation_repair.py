"""Repair of conversations whose turns do not alternate as they should.

A well-formed conversation may open with a system turn and then has pairs of a user's
and an assistant's turn.  A generalised LR parser reads the turns by that grammar::

    conversation -> nothing | pairs | s pairs
    pairs        -> pair | pairs pair
    pair         -> u a

Where a turn does not fit, it goes on with every repair at once: the turn is
deleted or gets another role, or a missing turn is inserted.  All these readings
share one stack, a graph whose tops are merged when they are equal; a merged top
keeps the cheapest repair.  That loses nothing, as what may follow in this grammar
depends on the top alone.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, LEFT_TRUNCATED = 2, 3, 2, 1
ROLES = {"u": "user", "a": "assistant"}
# The parser's states: what a role leads to, and what a completed part of the grammar does.
START, SYSTEM, USER, PAIRS, SYSTEM_PAIRS, ANSWERED, FIRST_PAIR, NEXT_PAIR = range(8)
SHIFT = {
    (START, "s"): SYSTEM,
    **{(state, "u"): USER for state in (START, SYSTEM, PAIRS, SYSTEM_PAIRS)},
    (USER, "a"): ANSWERED,
}
REDUCE = {ANSWERED: (2, "pair"), FIRST_PAIR: (1, "pairs"), NEXT_PAIR: (2, "pairs")}
GOTO = {
    (START, "pair"): FIRST_PAIR,
    (SYSTEM, "pair"): FIRST_PAIR,
    (PAIRS, "pair"): NEXT_PAIR,
    (SYSTEM_PAIRS, "pair"): NEXT_PAIR,
    (START, "pairs"): PAIRS,
    (SYSTEM, "pairs"): SYSTEM_PAIRS,
}
COMPLETE = (START, PAIRS, SYSTEM_PAIRS)
LONG_AUDIT = 256
EDITS = "conv_id long, cost long, audit string, edits array<struct<place:long,role:string>>"


class Top(NamedTuple):
    """A top of the stack: its state, the tops it stands on, and the cheapest repair that leads to it."""

    state: int
    below: tuple[Top, ...]
    cost: int
    audit: str


def push(tops: dict[int, Top], new: Top) -> bool:
    """Add a top after all reductions it completes; equal tops merge.  True if any got cheaper."""
    if new.state in REDUCE:
        parts, symbol = REDUCE[new.state]
        bases = new.below
        for _ in range(parts - 1):
            bases = tuple(base for top in bases for base in top.below)
        return any([push(tops, Top(GOTO[base.state, symbol], (base,), new.cost, new.audit)) for base in bases])
    old = tops.get(new.state)
    if old is None:
        tops[new.state] = new
        return True
    below = {top.state: top for top in (*old.below, *new.below)}
    best = min(old, new, key=lambda top: (top.cost, top.audit))
    tops[new.state] = best._replace(below=tuple(below.values()))
    return best is new and (new.cost, new.audit) != (old.cost, old.audit)


def shift(tops: dict[int, Top], top: Top, role: str, cost: int, edit: str) -> bool:
    state = SHIFT.get((top.state, role))
    return state is not None and push(tops, Top(state, (top,), top.cost + cost, top.audit + edit))


def insert_turns(tops: dict[int, Top]) -> None:
    while any([shift(tops, top, role, INSERT, "I") for top in list(tops.values()) for role in ROLES]):
        pass


def parse(turns: str) -> tuple[int, str]:
    """The cost and the audit of the cheapest repair of ``turns``, a letter for each: see :func:`turn_letter`."""
    tops, settled = {START: Top(START, (), 0, "")}, []
    insert_turns(tops)
    for turn in turns:
        after: dict[int, Top] = {}
        for top in tops.values():
            push(after, top._replace(cost=top.cost + DELETE, audit=top.audit + "D"))
            if turn != "d":
                left = LEFT_TRUNCATED * turn.isupper()
                shift(after, top, turn.lower(), left, "K")
                for role in ROLES:
                    shift(after, top, role, left + RELABEL, "R")
        insert_turns(after)
        tops = after
        if len(next(iter(tops.values())).audit) > LONG_AUDIT:
            agreed = os.path.commonprefix([top.audit for top in tops.values()])
            settled.append(agreed)
            tops = {state: top._replace(audit=top.audit[len(agreed) :]) for state, top in tops.items()}
    cost, audit = min((tops[state].cost, tops[state].audit) for state in COMPLETE if state in tops)
    return cost, "".join(settled) + audit


def repaired_turns(turns: str, audit: str) -> list[tuple[int | None, str | None]]:
    """Each turn that is left: its place (null if inserted) and its new role (null if kept)."""
    out, place, last = [], 0, ""
    for edit in audit:
        if edit != "D":
            last = turns[place].lower() if edit == "K" else "a" if last == "u" else "u"
            out.append((None if edit == "I" else place, None if edit == "K" else ROLES[last]))
        place += edit != "I"
    return out


short_repair = lru_cache(1 << 14)(parse)


def repair_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [
            ("conv_id", pa.int64()),
            ("cost", pa.int64()),
            ("audit", pa.string()),
            ("edits", pa.list_(pa.struct([("place", pa.int64()), ("role", pa.string())]))),
        ]
    )
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            rows = []
            for row in batch.slice(start, 1000).to_pylist():
                turns = row["letters"]
                cost, audit = (short_repair if len(turns) < 32 else parse)(turns)
                edits = [{"place": place, "role": role} for place, role in repaired_turns(turns, audit)]
                rows.append({"conv_id": row["conv_id"], "cost": cost, "audit": audit, "edits": edits})
            yield pa.RecordBatch.from_pylist(rows, schema)


def turn_letter(initial: Column, fault: Column) -> Column:
    """What the parser reads of a turn: its role's initial, upper case if truncated, or ``d`` if it must go.

    Roles other than system, user and assistant are ``x``.
    """
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return F.when(fault.isin("blank", "duplicate"), "d").when(fault == "truncated", F.upper(known)).otherwise(known)


class Repairs(NamedTuple):
    """What was found and done in each conversation, and the turns it has now."""

    conversations: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> Repairs:
    """Find faults in the ``turns`` of conversations (``conv_id``, ``turn``, ``role``, ``text``) and repair their order of roles.

    A turn is ``blank`` if it has no characters but white space, a ``duplicate`` if its
    role and text came before in the conversation, and ``truncated`` if it does not end
    in ``.``, ``!`` or ``?``; the first that holds counts.  Keeping a turn costs nothing,
    giving it another role 2, deleting it 3 and inserting an empty one 2; a truncated turn
    that stays costs 1 more.  Blank and duplicate turns are deleted.  Of equally cheap
    repairs the one whose ``audit`` comes first in ASCII order is taken; it has a letter for
    each edit: ``K``, ``R``, ``D`` or ``I``.

    ``conversations`` has one row for each: counts of ``gaps`` in the turn numbers, of the
    three faults and of ``illegal`` neighbours, then ``cost`` and ``audit``.  ``turns`` has the
    repaired turns: ``conv_id``, ``place``, ``role`` and ``text``.

    Turns are ordered by number, nulls first, then by role and text.  A null role or
    text counts as empty.  Rows with a null ``conv_id`` form one conversation.  Other columns
    are ignored; empty tables give empty results.  Texts are only sorted and joined; the
    parser holds a few bytes for each turn of one conversation.
    """
    texts = turns.select("conv_id", "turn", *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")])
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    initial = F.substring("role", 1, 1)
    placed = texts.withColumn("place", (F.row_number().over(in_order) - 1).cast("long")).withColumn(
        "pair", F.concat(F.lag(initial).over(in_order), initial)
    )
    same = Window.partitionBy("conv_id", F.md5(F.concat(F.md5("role"), "text"))).orderBy("place")
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (
        F.when(last == "", "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~last.isin(".", "!", "?"), "truncated")
    )
    checked = placed.withColumn("fault", fault).withColumn("letter", turn_letter(initial, F.col("fault")))

    letters = F.sort_array(F.collect_list(F.struct("place", "letter")))["letter"]
    count = lambda condition: F.count_if(condition).cast("long")
    found = checked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"),
        *[count(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        count(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
        F.array_join(letters, "").alias("letters"),
    )
    repairs = found.select("conv_id", "letters").mapInArrow(repair_batches, EDITS)
    same_id = lambda left, right: left["conv_id"].eqNullSafe(right["conv_id"])
    parsed = repairs.select(F.col("conv_id"), "cost", "audit")
    conversations = found.join(parsed, same_id(found, parsed)).select(found["*"], "cost", "audit").drop("letters")

    edits = repairs.select(F.col("conv_id").alias("of"), F.posexplode("edits").alias("nth", "edit")).select(
        "of", "nth", F.col("edit.place").alias("from"), F.col("edit.role").alias("new_role")
    )
    left = edits.join(checked, F.col("of").eqNullSafe(F.col("conv_id")) & (F.col("from") == F.col("place")), "left")
    repaired = left.select(
        F.col("of").alias("conv_id"),
        F.col("nth").cast("long").alias("place"),
        F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return Repairs(conversations, repaired)
