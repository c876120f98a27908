"""Near-duplicates, repeated bytes and repeated phrases against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
from fleetrisk.llm.components import connected_components
from fleetrisk.llm.phrases import remove_repeated_phrases
from fleetrisk.llm.repeats import _anchors, remove_repeats, without_repeats
from fleetrisk.llm.simhash import keep_one_per_group, near_duplicates, near_groups, simhash
from fleetrisk.llm.store import work_folder
from fleetrisk.llm.suffixes import ByteQueues, suffix_order


def groups(pairs):
    """Sets of nodes joined by pairs."""
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        parent[root(a)] = root(b)
    found = {}
    for x in list(parent):
        found.setdefault(root(x), set()).add(x)
    return {frozenset(g) for g in found.values()}


def words(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefg") for _ in range(rng.randint(2, 7))) for _ in range(n))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), work_folder(spark, "test")).collect()
    assert {(r.node, r.root) for r in found} == {(i, 0) for i in range(1, 41)} | {(100 + i, 100) for i in range(1, 60)}


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_near_groups_equal_all_pairs(spark, max_bits):
    rng = random.Random(5)
    prints = {0, (1 << 64) - 1}
    for _ in range(25):
        own = rng.getrandbits(64)
        for _ in range(12):
            prints.add(own)
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                own ^= 1 << bit
    prints = np.array(sorted(prints), np.uint64)
    signed = prints.view(np.int64).tolist()
    close = np.bitwise_count(prints[:, None] ^ prints) <= max_bits
    found = near_groups(spark.createDataFrame([(p,) for p in signed], "p long"), work_folder(spark, "test"), max_bits).collect()
    assert groups((r.print, r.root) for r in found) == groups((signed[i], signed[j]) for i, j in zip(*np.nonzero(close)))


def test_near_duplicates_of_odd_documents(documents):
    long = words(3000, 1)
    rows = [(5, long), (3, long.upper()), (3, long), (9, words(60, 2)), (8, None), (7, ""), (6, " \n"), (None, "two words"), (4, "x")]
    found = {(r.doc_id, r.fingerprint): r.component_id for r in near_duplicates(documents(rows)).collect()}
    print_of = {i: f"{simhash((t or '').encode(), 3):016x}" for i, t in rows}
    assert {k: found[k, print_of[k]] for k in (5, 3, 9, 8, 7, 6, None, 4)} == {5: 3, 3: 3, 9: 9, 8: 6, 7: 6, 6: 6, None: None, 4: 4}
    kept = keep_one_per_group(documents(rows))
    assert kept.columns == documents(rows).columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 3, 4, 6, 9]
    assert near_duplicates(documents(rows).limit(0)).count() == 0 == keep_one_per_group(documents(rows).limit(0)).count()


def test_suffix_order_equals_sorting(tmp_path):
    rng = random.Random(4)
    for _ in range(150):
        text = bytes(rng.choice(b"aab\0"[: rng.randint(1, 4)]) for _ in range(rng.randint(1, 200)))
        order = suffix_order(np.frombuffer(text, np.uint8), 1000).tolist()
        assert [text[i:] for i in order] == sorted(text[i:] for i in range(len(text)))


def test_queues_keep_their_order_on_disk(tmp_path):
    queues = ByteQueues(str(tmp_path), held=64)
    first = np.array([3, 1, 3, 3, 1] * 20, np.uint8)
    for at in range(0, 100, 10):
        queues.push(np.arange(at, at + 10), first[at:at + 10])
    assert any(tmp_path.iterdir())
    assert queues.pop(3).tolist() == np.flatnonzero(first == 3).tolist() and queues.pop(1).tolist() == np.flatnonzero(first == 1).tolist()
    assert not any(tmp_path.iterdir())


def repeated_bytes(rows, width):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[k:k + width] for _, t in texts for k in range(len(t) - width + 1))
    for i, text in texts:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - width + 1):
            if seen[text[k:k + width]] > 1:
                gone[k:k + width] = True
        spans = int((np.diff(np.r_[0, gone.astype(int)]) > 0).sum())
        yield i, len(text), int(gone.sum()), spans, bytes(b for b, g in zip(text, gone) if not g)


def test_repeated_bytes_equal_brute_force(documents):
    shared, other = words(60, 11), words(45, 12)
    rows = [(k, f"{words(30, k)} {shared} {words(9, k + 99)}") for k in range(30)]
    rows += [(40, shared + other), (41, other), (41, other), (42, "a" * 201), (43, "ab" * 300), (44, "b" * 200), (45, None), (None, "é" * 150 + "ü"), (46, "é" * 150), (47, words(4000, 13) + other[:199])]
    found = [(r.id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(documents(rows)).collect()]
    assert Counter(found) == Counter(repeated_bytes(rows, 200))
    assert remove_repeats(documents(rows).limit(0)).count() == 0
    texts = without_repeats(documents(rows))
    assert texts.columns == documents(rows).columns
    assert Counter((r.doc_id, r.text) for r in texts.collect()) == Counter((i, t.decode("utf-8", "ignore")) for i, *_, t in repeated_bytes(rows, 200))


def test_anchors_fill_all_buckets():
    anchors, found, _ = _anchors([words(4000, k).encode() for k in range(20)], 200)
    sizes = np.bincount((found >> np.uint64(59)).astype(int), minlength=32)
    assert sizes.min() > 0 and sizes.max() < 2 * sizes.mean()
    assert set(anchors[anchors > 0].tolist()) == set(found.tolist())


def repeated_phrases(rows, width):
    texts = [(i, (t or "").encode().split()) for i, t in rows]
    least = {}
    order = lambda i: -1 if i is None else i
    for i, text in texts:
        for k in range(len(text) - width + 1):
            phrase = tuple(text[k:k + width])
            least[phrase] = min(least.get(phrase, 1 << 60), order(i))
    for i, text in texts:
        gone = [False] * len(text)
        for k in range(len(text) - width + 1):
            if least[tuple(text[k:k + width])] < order(i):
                gone[k:k + width] = [True] * width
        yield i, len(text), sum(gone), b" ".join(w for w, g in zip(text, gone) if not g)


def test_repeated_phrases_equal_brute_force(documents):
    shared = words(40, 21)
    rows = [(k, f"{words(k, k)} {' '.join(shared.split()[k % 9:k % 9 + 20])}\n{words(5, k + 50)}") for k in range(30)]
    rows += [(31, shared), (31, shared), (32, None), (33, ""), (None, shared + " end"), (34, "same " * 40), (35, "same " * 14), (36, words(9000, 22))]
    found = [(r.id, r.n_words, r.n_removed, bytes(r.kept)) for r in remove_repeated_phrases(documents(rows)).collect()]
    assert Counter(found) == Counter(repeated_phrases(rows, 13))
    assert remove_repeated_phrases(documents(rows).limit(0)).count() == 0
