"""The conversation trie and list ranking against brute force."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from hubpulse.llm.conversation_trie import shared_starts
from hubpulse.llm.list_ranking import sums_before

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int, parent string"


def _brute(rows, step, borrowed):
    """Nodes as (conv_id, depth, parent, members, children, leaves, saved, digest), by plain dictionaries."""
    turns = {}
    for conv, turn, role, text in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(v)] for c, v in turns.items()}
    built = {c: tuple(turns.get(c - c % step, [])[:borrowed(c)] + v[borrowed(c):]) for c, v in turns.items()}
    members = {}
    for conv, line in built.items():
        for depth in range(len(line) + 1):
            members.setdefault(line[:depth], []).append(conv)
    below = {n: [m for m in members if m[:len(n)] == n] for n in members}
    children = {n: [m for m in below[n] if len(m) == len(n) + 1] for n in members}
    return sorted((
        min(convs), len(n), min(members[n[:-1]]) if n else -1, len(convs), len(children[n]),
        sum(not children[m] for m in below[n]),
        sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below[n] if m),
        sha256(",".join(str(c) for c in sorted(convs) if built[c] == n).encode()).hexdigest(),
    ) for n, convs in members.items())


def _rows(seed):
    """Made-up chat turns: few distinct texts, so beginnings repeat; some NULLs, repeats and one long conversation."""
    draw = random.Random(seed)
    rows = [(c, t, draw.choice(["user", None]), draw.choice(["hi", "hi", "où?", "", None]))
            for c in range(40) for t in range(draw.randint(1, 6)) if c % 10 != 5]
    return rows + rows[:7] + [(3, None, "user", "first")] + [(77, t, "user", str(t % 3)) for t in range(150)] + [(None, 1, "user", "x")]


@pytest.mark.parametrize("seed,short", [(1, 50_000), (2, 40)])
def test_trie_equals_brute_force(spark, seed, short):
    rows = _rows(seed)
    table = spark.createDataFrame([(*r, "n", 1, "p") for r in rows], SCHEMA).repartition(4)
    conv = F.col("conv_id")
    found = shared_starts(table, conv - conv % 5, conv % 4, 3, short)
    got = sorted(tuple(-1 if x is None else x for x in r) for r in found.collect())
    assert got == _brute(rows, 5, lambda c: c % 4)


def test_empty_conversations(spark):
    conv = F.col("conv_id")
    table = spark.createDataFrame([], SCHEMA)
    assert shared_starts(table, conv, conv % 2, 1).isEmpty()
    # Conversation 6 takes over the start of 5, which does not exist, and has no turn left.
    one = spark.createDataFrame([(6, 0, "user", "made up", None, None, None)], SCHEMA)
    found = shared_starts(one, conv - 1, F.lit(1), 1).collect()
    assert [tuple(r) for r in found] == [(6, 0, None, 1, 0, 1, 0, sha256(b"6").hexdigest())]


@pytest.mark.parametrize("short", [20, 1000])
def test_sums_along_lists(spark, short):
    draw = random.Random(short)
    ids = draw.sample(range(10**6), 200)
    lists = [ids[:150], ids[150:199], ids[199:]]
    rows, want = [], {}
    for line in lists:
        total = 0
        for now, after in zip(line, [*line[1:], None]):
            want[now] = total
            rows.append((now, after, now % 7))
            total += now % 7
    found = sums_before(spark.createDataFrame(rows, "id long, next long, value long"), ["value"], short)
    assert {r.id: r.value for r in found.collect()} == want
