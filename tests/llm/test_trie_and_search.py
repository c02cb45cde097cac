"""The trie of conversations, the centroid search and fingerprint components against brute force.

All texts, dialogues and vectors here are made up for the tests.
"""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from scorewatch.llm import centroids, prefix_trie, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


# Centroids

def brute_clusters(vectors, count, rounds):
    """{key: (cluster, distance)} and the centroids, from all distances."""
    whole = {k: [int(np.floor(256 * x)) for x in v] for k, v in vectors.items()}
    first = sorted(whole, key=lambda k: hashlib.sha256(f"2:{k}".encode()).hexdigest())[:count]
    places = [whole[k] for k in first]
    for turn in range(rounds + 1):
        found = {}
        for k, v in whole.items():
            near = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in places]
            found[k] = near.index(min(near)), min(near)
        for c in range(len(places)) if turn < rounds else ():
            members = [whole[k] for k, (own, _) in found.items() if own == c]
            if members:
                places[c] = [sum(x) // len(members) for x in zip(*members)]
    return found, places


@pytest.mark.parametrize("size", [8, 64])
def test_clusters_match_brute_force(spark, size):
    r = random.Random(size)
    middles = [[r.gauss(0, .3) for _ in range(size)] for _ in range(6)]
    vectors = {i: [m + r.gauss(0, .1) for m in middles[i % 6]] for i in range(150)}
    vectors |= {200: vectors[3], 201: [0.0] * size, 202: [0.5] * size}
    odd = [(300, None, "x"), (301, [1.0] * (size - 1), "x"), (302, [None] + [1.0] * (size - 1), "x"),
           (303, [float("nan")] + [1.0] * (size - 1), "x"), (304, [float("inf")] * size, "x"), (305, [], "x")]
    df = spark.createDataFrame([(k, v, "x") for k, v in vectors.items()] + odd,
                               "vec_id long, embedding array<double>, cluster string").repartition(5)
    got = {x["vec_id"]: x for x in centroids.cluster_vectors(df, size=size, clusters=9, rounds=3).collect()}
    found, places = brute_clusters(vectors, 9, 3)
    assert {k: (x["cluster"], x["distance"]) for k, x in got.items()} == found
    for k, x in got.items():
        same = [d for c, d in found.values() if c == x["cluster"]]
        assert (x["cluster_inertia"], x["inertia"]) == (sum(same), sum(d for _, d in found.values()))
        assert x["centroid_sha256"] == hashlib.sha256(",".join(map(str, places[x["cluster"]])).encode()).hexdigest()


def test_clusters_of_few_vectors_none_and_ties(spark):
    schema = "vec_id long, embedding array<double>"
    assert centroids.cluster_vectors(spark.createDataFrame([], schema), size=8).count() == 0
    rows = [(1, [1.0] * 8), (1, [1.0] * 8), (None, [1.0] * 8), (2, [1e9] * 8)]
    got = centroids.cluster_vectors(spark.createDataFrame(rows, schema), size=8).collect()
    assert len(got) == 4 and {x["distance"] for x in got} == {0}
    assert len({x["cluster"] for x in got if x["vec_id"] != 2}) == 1


def test_transform_keeps_distances_and_starts_coarse():
    r = np.random.default_rng(1)
    a, b = r.integers(-99, 99, (2, 5, 64))
    ta, tb = centroids.transform(a), centroids.transform(b)
    assert (((ta - tb) ** 2).sum(1) == 64 * ((a - b) ** 2).sum(1)).all()
    assert (ta[:, 0] == a.sum(1)).all() and (ta[:, 1] == a[:, :32].sum(1) - a[:, 32:].sum(1)).all()


# Fingerprints

def brute_fingerprint(text):
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")]
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints):
    label = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 3:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return label


def test_fingerprint_components_match_brute_force(spark):
    r, texts = random.Random(4), [None, "", " \n", "one", "One", "two words", "Äpfel UND Birnen", "x " * 3000]
    for i in range(40):
        words = [f"W{r.randrange(500)}" for _ in range(r.randint(3, 400))]
        for _ in range(i % 5):
            words[r.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
        texts.append(" ".join(words))
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(3, "one", 7), (None, texts[20], 7)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int").repartition(3)
    got = simhash.fingerprint_components(df).collect()
    assert len(got) == len(rows)
    prints = [brute_fingerprint(t) for t in texts]
    label = brute_components(prints)
    for x in got:
        i = 20 if x["doc_id"] is None else x["doc_id"]
        assert (x["fingerprint"], x["component_id"]) == (f"{prints[i]:016x}", label.index(label[i])), i
    assert simhash.fingerprint_components(df.limit(0)).count() == 0


@pytest.mark.parametrize("block", [2048, 8])
def test_all_near_fingerprints_are_connected(spark, monkeypatch, block):
    """A crowd around one point, chains, and pairs at every distance up to four bits."""
    monkeypatch.setattr(simhash, "BLOCK", block)
    r, prints = random.Random(9), {0, 2 ** 64 - 1}
    for _ in range(150):
        a = r.getrandbits(64)
        flips = r.sample(range(64), 4)
        prints |= {a, a ^ sum(1 << f for f in flips[:r.randint(1, 4)])}
    for _ in range(60):
        prints.add(sum(1 << f for f in r.sample(range(64), 2)))
    prints = sorted(prints)
    signed = [p - 2 ** 64 if p >= 2 ** 63 else p for p in prints]
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    label, place = list(range(len(prints))), {p: i for i, p in enumerate(signed)}
    for x in simhash.near_fingerprints(df).collect():
        i, j = place[x["a"]], place[x["b"]]
        old, new = label[i], label[j]
        label = [new if y == old else y for y in label]
    expected = brute_components(prints)
    assert len(set(zip(label, expected))) == len(set(label)) == len(set(expected))


# Trie

def brute_trie(paths):
    """Nodes from {conversation: [(role, text), ...]}, by looking at all prefixes."""
    members = {}
    for c, turns in paths.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:len(n)] == n and len(m) == len(n) + 1 for m in below)]
        saved = sum((len(members[n]) - 1) * len(WORD.findall(n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children),
                    len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def talk(r, n):
    return [(r.choice(["user", "assistant", None]), r.choice(["hello there", "yes", "no no no", None, ""])) for _ in range(n)]


@pytest.fixture(scope="module")
def dialogues():
    r = random.Random(2)
    found = {i: talk(r, r.randint(1, 7)) for i in range(1, 120)}
    same = talk(r, 19)  # more turns than one look ahead
    return found | {i: same + talk(r, i % 3) for i in range(200, 230)} | {i: same[:2] for i in range(300, 312)}


@pytest.mark.parametrize("container", [1000, 5, 1])
def test_trie_matches_brute_force(spark, dialogues, container):
    rows = [(c, i if i else None, role, text, "x") for c, turns in dialogues.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "of no conversation", "x"))
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string").repartition(4)
    got = prefix_trie.conversation_trie(df, container=container).collect()
    clean = {c: [(a or "", b or "") for a, b in turns] for c, turns in dialogues.items()}
    assert sorted(map(tuple, got), key=repr) == brute_trie(clean)
    assert prefix_trie.conversation_trie(df.limit(0)).count() == 0


def test_shared_beginnings_match_brute_force(spark):
    r = random.Random(5)
    own = {c: [("user", f"{c} {i}") for i in range(r.randint(1, 5))] for c in range(20, 90) if c != 60}
    built = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 4
        built[c] = own.get(c - c % 20, [])[:h] + turns[h:]
    assert any(not t for t in built.values())
    df = spark.createDataFrame([(c, i, a, b) for c, turns in own.items() for i, (a, b) in enumerate(turns)],
                               "conv_id long, turn int, role string, text string")
    turns = prefix_trie.with_shared_beginnings(prefix_trie.numbered_turns(df))
    got = prefix_trie.trie_nodes(turns, container=10).collect()
    assert sorted(map(tuple, got), key=repr) == brute_trie(built)


def test_equal_places_go_by_content(spark):
    rows = [(c, 1, "user", t) for c in (1, 2) for t in (("a", "b") if c == 1 else ("b", "a"))]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert prefix_trie.conversation_trie(df).where(F.col("n_convs") == 2).count() == 3
