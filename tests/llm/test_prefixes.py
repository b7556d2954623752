"""The trie of conversations against a dictionary of all prefixes."""

import hashlib
import random
from collections import defaultdict

import pytest

from txnflow.llm import prefixes
from txnflow.llm.ztrie import ZTrie, two_fattest


@pytest.mark.parametrize("seed", range(50))
def test_trie_counts_every_prefix(seed):
    rng, trie, wanted = random.Random(seed), ZTrie(), {}
    for owner in range(rng.randint(1, 40)):
        path = "".join(rng.choice("aab") for _ in range(rng.choice([0, 3, 12, 70])))
        path = rng.choice(list(wanted) or [""]) + path if rng.random() < 0.3 else path
        trie.insert([path[:n + 1] for n in range(len(path))], owner)
        for n in range(len(path)):
            wanted.setdefault(path[:n + 1], [0, owner])[0] += 1
    assert {path[depth - 1]: [n, lowest] for path, depth, n, lowest in trie.expanded()} == wanted


def test_two_fattest_number():
    for low in range(30):
        for high in range(low + 1, 70):
            assert two_fattest(low, high) == max(range(low + 1, high + 1), key=lambda x: x & -x)


def brute_force(rows, more):
    convs = defaultdict(list, {c: [] for c in more if c is not None})
    for conv_id, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if conv_id is not None:
            convs[conv_id].append((role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id in sorted(convs):
        turns = tuple(convs[conv_id])
        ends[turns].append(str(conv_id))
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    out = set()
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        out.add((ids[0], len(path), members[path[:-1]][0] if path else None, len(ids), sum(len(p) == len(path) + 1 for p in below),
                 sum(not any(len(q) > len(p) and q[:len(p)] == p for q in below) for p in below),
                 sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(",".join(ends[path]).encode()).hexdigest()))
    return out


def made_up_conversations(seed):
    """Conversations, invented for the test, that share openings; with missing, repeated and tied turns."""
    rng, rows, seen = random.Random(seed), [], [[]]
    for conv_id in rng.sample(range(-5, 200), 45):
        turns = [*rng.choice(seen), *((rng.choice(["user", "assistant", None]), rng.choice(["hi", "é€𝄞", "", None, "well"])) for _ in range(rng.choice([0, 1, 3, 12])))]
        seen.append(turns)
        rows += [(conv_id, n if n or rng.random() < 0.8 else None, *turn) for n, turn in enumerate(turns)]
    return rows + rows[:3] + [(7, 1, "user", "tied"), (7, 1, "assistant", "tied"), (None, 1, "user", "nobody")]


@pytest.mark.parametrize(("seed", "piece", "held"), [(1, 1024, 200_000), (2, 3, 20)])
def test_prefixes_match_brute_force(spark, seed, piece, held, monkeypatch):
    monkeypatch.setattr(prefixes, "PIECE", piece)
    monkeypatch.setattr(prefixes, "TRIE_TURNS", held)
    rows, more = made_up_conversations(seed), [3, 500, 501, 500, None]
    turns = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], "conv_id long, turn long, role string, text string, a int, depth int, place int")
    got = prefixes.conversation_prefixes(turns.repartition(4), spark.createDataFrame([(c,) for c in more], "conv_id long"))
    got = [tuple(r) for r in got.collect()]
    assert set(got) == brute_force(rows, more) and len(got) == len(set(got))


def test_conversations_without_turns_and_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefixes.conversation_prefixes(turns).count() == 0
    got = prefixes.conversation_prefixes(turns, spark.createDataFrame([(4,), (9,)], "conv_id long")).collect()
    assert [tuple(r) for r in got] == [(4, 0, None, 2, 0, 1, 0, hashlib.sha256(b"4,9").hexdigest())]
