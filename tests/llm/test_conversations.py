"""Prefix trie, repair and digests of conversations against brute force; all turns are made up."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from cellarstar.llm import conversation_repair
from cellarstar.llm import prefix_trie as trie_module
from cellarstar.llm.conversation_repair import parse, repair_conversations
from cellarstar.llm.ordered_digests import ordered_digests
from cellarstar.llm.prefix_trie import first_rows, last_rows, lowest, prefix_trie, sparse_minima

TURNS = "conv_id long, turn long, role string, text string, edge string, place string"


def turn_rows(conversations: dict[int | None, list[tuple[str | None, str | None]]]) -> list[tuple]:
    return [(c, n, role, text, "x", "y") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]


def plain_trie(conversations: dict[int, tuple]) -> dict[tuple, list[int]]:
    """For each distinct beginning the conversations that have it."""
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    return members


@pytest.mark.parametrize("slice_bits", [1, 13])
def test_trie_equals_plain_sets_of_beginnings(spark, monkeypatch, slice_bits):
    monkeypatch.setattr(trie_module, "SLICE_BITS", slice_bits)
    hello, reply, other = ("user", "hello"), ("assistant", "hé 日本"), ("user", "bye")
    conversations = {c: [hello, reply, other][: c % 4] for c in range(12)}
    conversations |= {20: [other, reply] * 30, 21: [other, reply] * 29 + [hello], 22: [(None, None), hello], 23: [("", ""), hello]}
    rows = turn_rows(conversations) + [(None, 0, "user", "nobody's", "x", "y")]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, TURNS).repartition(3), ids)

    plain = {c: tuple((role or "", text or "") for role, text in turns) for c, turns in conversations.items()}
    members = plain_trie(plain)
    below = lambda start: [node for node in members if node[: len(start)] == start]
    children = lambda start: [node for node in below(start) if len(node) == len(start) + 1]
    expected = {
        (
            min(convs), len(start), min(members[start[:-1]]) if start else None, len(convs), len(children(start)),
            sum(not children(node) for node in below(start)),
            sum((len(members[node]) - 1) * len(node[-1][1]) for node in below(start) if node),
        )
        for start, convs in members.items()
    }
    nodes = [tuple(row) for row in found.nodes.collect()]
    assert len(nodes) == len(expected) and set(nodes) == expected
    ends = defaultdict(list)
    for row in sorted(found.ends.collect(), key=lambda row: row.part):
        ends[row.conv_id, row.depth] += row.members
    assert dict(ends) == {
        (min(convs), len(start)): [c for c in convs if plain[c] == start] for start, convs in members.items() if start in plain.values()
    }


def test_trie_of_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).nodes.isEmpty()


def test_searches_over_sparse_minima():
    shared = np.array([2, 1, 3, 3, 0, 2])
    levels = sparse_minima(shared)
    row, depth = (np.array(x) for x in zip(*itertools.product(range(7), range(4))))
    first, last = first_rows(levels, row, depth), last_rows(levels, row, depth)
    for r, d, low, high in zip(row, depth, first, last):
        same = [j for j in range(7) if min(shared[min(r, j) : max(r, j)], default=9) >= d]
        assert (low, high) == (same[0], same[-1])
    values = np.array([5, 3, 8, 1, 9, 2, 7])
    assert all(lowest(sparse_minima(values), first, last) == [values[a : b + 1].min() for a, b in zip(first, last)])


def scripts(turns: str, budget: int):
    """Every way to edit ``turns`` for at most ``budget``: cost, audit and the roles that come out."""
    if budget >= 2:
        for role in "ua":
            yield from ((cost + 2, "I" + audit, role + roles) for cost, audit, roles in scripts(turns, budget - 2))
    if not turns:
        yield 0, "", ""
        return
    turn, rest = turns[0], turns[1:]
    options = [(3, "D", "")]
    if turn != "d":
        cut = turn.isupper()
        options += [(cut, "K", turn.lower()), (cut + 2, "R", "u"), (cut + 2, "R", "a")]
    for price, edit, role in options:
        if price <= budget:
            yield from ((cost + price, edit + audit, role + roles) for cost, audit, roles in scripts(rest, budget - price))


def test_repairs_are_the_cheapest_of_all():
    for size in range(5):
        for turns in itertools.product("suaxUAd" if size < 4 else "suAd", repeat=size):
            cost, audit = parse("".join(turns))
            good = [script[:2] for script in scripts("".join(turns), cost) if re.fullmatch("(s?(ua)+)?", script[2])]
            assert (cost, audit) == min(good)


def test_long_repairs_do_not_depend_on_what_is_settled(monkeypatch):
    rng = random.Random(2)
    long = ["".join(rng.choices("suaxUAd", (1, 9, 9, 1, 1, 1, 1), k=400)) for _ in range(20)] + ["u" * 2000]
    found = [parse(turns) for turns in long]
    assert found[-1][0] == 2000
    monkeypatch.setattr(conversation_repair, "LONG_AUDIT", 0)
    assert [parse(turns) for turns in long] == found


def test_faults_and_repaired_turns(spark):
    conversations = {
        1: [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello."), ("assistant", "Hello."), ("user", " \n")],
        2: [("user", "One."), ("user", "Two."), (None, "and then")],
        3: [(None, None)],
    }
    rows = turn_rows(conversations) + [(None, None, "user", "Who am I?", "x", "y"), (None, 4, "assistant", "Nobody.", "x", "y"), (4, None, "user", "x", "", "")]
    found = repair_conversations(spark.createDataFrame(rows, TURNS).repartition(3))
    counts = {row.conv_id: tuple(row)[1:] for row in found.conversations.collect()}
    assert counts == {
        1: (0, 1, 1, 0, 1, 6, "KKKDD"),
        2: (0, 0, 0, 1, 2, 5, "KIKR"),
        3: (0, 1, 0, 0, 0, 3, "D"),
        4: (0, 0, 0, 1, 0, 3, "D"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    turns = sorted((row.conv_id or 0, row.place, row.role, row.text) for row in found.turns.collect())
    assert turns == [
        (0, 0, "user", "Who am I?"), (0, 1, "assistant", "Nobody."),
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One."), (2, 1, "assistant", ""), (2, 2, "user", "Two."), (2, 3, "assistant", "and then"),
    ]
    assert repair_conversations(spark.createDataFrame([], TURNS)).conversations.isEmpty()


def test_digests_of_ordered_pieces(spark):
    rows = [(key, n, f"{n}é" if n % 7 else None) for key in (1, 2, None) for n in range(300)]
    pieces = spark.createDataFrame(rows, "key long, n long, piece string").repartition(5)
    whole = "|".join(f"{n}é" if n % 7 else "" for n in range(300)).encode()
    found = ordered_digests(pieces, ["key"], "n", "piece", "|").collect()
    assert {tuple(row) for row in found} == {(key, hashlib.sha256(whole).hexdigest()) for key in (1, 2, None)}
