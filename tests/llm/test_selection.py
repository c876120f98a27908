"""Quality rules, source mixing, neighbour search and archive conversion on small tables."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from fleetrisk.llm.archives import convert_archives, parse_arc, read_archives, warc_date
from fleetrisk.llm.mixture import leaf_budgets, mix_sources
from fleetrisk.llm.neighbours import PartitionRules, nearest_neighbours
from fleetrisk.llm.quality import QualityRules, distance, judge_quality, repeated_words
from fleetrisk.llm.store import work_folder
from pyspark.sql import functions as F


def prose(n, seed, common="the of and to in is that it was for"):
    rng, common = random.Random(seed), common.split()
    return " ".join(rng.choice(common) if rng.random() < 0.5 else "".join(rng.choice("aeinorst") for _ in range(6)) for _ in range(n))


def test_quality_keeps_prose_and_drops_junk(documents):
    good = [(k, prose(80 + 9 * k, k)) for k in range(40)]
    rng = random.Random(9)
    junk = [(100, prose(200, 1).upper().replace(" ", "!! ")), (101, " ".join("".join(rng.choices("xyzqk", k=9)) for _ in range(300))), (102, "same words here " * 60), (103, prose(49, 2)), (104, None), (105, "")]
    found = {r.doc_id: r.quality for r in judge_quality(documents(good + junk)).collect()}
    assert {i for i, q in found.items() if q.kept} == {i for i, _ in good}
    assert {i for i, q in found.items() if q.base_failed} == {102, 103, 104, 105}
    assert judge_quality(documents(good).limit(0)).count() == 0


def test_copies_do_not_change_the_quality_of_others(documents):
    good = [(k, prose(80 + 9 * k, k)) for k in range(40)]
    copies = [(100, " ".join(f"own{k}" for k in range(90)))] * 300
    alone = {r.doc_id: r.quality for r in judge_quality(documents(good + copies[:1])).collect()}
    among = {r.doc_id: r.quality for r in judge_quality(documents(good + copies)).collect()}
    assert among == alone and all(among[i].kept for i, _ in good)


def test_documents_without_a_language_are_judged_by_the_nearest(spark):
    german = "der die und in den von zu das mit sich"
    rows = [(k, prose(150, k), "en") for k in range(30)] + [(100 + k, prose(150, k, german), "de") for k in range(20)]
    rows += [(200 + k, prose(150, 50 + k), None) for k in range(30)] + [(300 + k, prose(150, 50 + k, german), [None, ""][k % 2]) for k in range(4)]
    junk = [(400, prose(200, 1).upper().replace(" ", "!! "), None), (401, " ".join("".join(random.Random(k).choices("xyzqk", k=9)) for k in range(300)), None)]
    for table in (rows + junk, rows[:50] + rows[-4:] + junk):
        found = judge_quality(spark.createDataFrame(table, "doc_id long, text string, lang string")).where("quality.kept").collect()
        assert {r.doc_id for r in found} == {i for i, *_ in table} - {400, 401}
    unnamed = [(i, text, None) for i, text, _ in rows[:30] + junk]
    found = judge_quality(spark.createDataFrame(unnamed, "doc_id long, text string, lang string")).where("quality.kept").collect()
    assert {r.doc_id for r in found} == set(range(30))


def test_quality_features(documents):
    text = "# a b c\na b c\n\n# a b c\n é|\n"
    q = judge_quality(documents([(1, text)]), rules=QualityRules(min_words=1)).first().quality
    assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines) == (12, 13, 3, 1)
    assert q.n_repeat_words == repeated_words(text.encode().split()) == 11


def test_distance_of_histograms():
    assert distance(np.array([1, 1]), np.array([5, 5])) == 0 and distance(np.array([1, 0]), np.array([0, 3])) == pytest.approx(1)
    assert distance(np.array([0, 0]), np.array([1, 2])) == 0


def test_budgets_go_to_siblings_before_other_families(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "x", 1000), ("b", "y", 1000)], "top string, sub string, tokens long")
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("a/x", 1.0), ("a/y", 1.0), ("b/x", 3.0), ("b/y", 1.0)], "path string, weight double")
    given = {(r.top, r.sub): r.given for r in leaf_budgets(leaves, ["top", "sub"], 800, weights, max_epochs=2).collect()}
    assert given == pytest.approx({("a", "x"): 20, ("a", "y"): 380, ("b", "x"): 300, ("b", "y"): 100})
    given = {(r.top, r.sub): r.given for r in leaf_budgets(leaves, ["top", "sub"], 3000, weights, max_epochs=1).collect()}
    assert given == pytest.approx({("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 1000, ("b", "y"): 990})


def test_mixture_spends_each_budget_in_whole_epochs_and_a_prefix(spark):
    rows = [(k, "w " * 10, "big") for k in range(300)] + [(1000 + k, "w " * 10, "small") for k in range(20)] + [(2000, None, "small"), (2001, "one two", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), ("?", 1.0)], "path string, weight double")
    drawn = mix_sources(docs, {"source": F.col("source")}, budget=1000, weights=weights, max_epochs=3).collect()
    uses = Counter(r.doc_id for r in drawn)
    small = [uses[1000 + k] for k in range(20)]
    # The source without a name can spend 6 tokens; the others share the remaining 994.
    assert uses[2000] == 0 and uses[2001] == 3 and sum(small) == 50 and set(small) == {2, 3}
    assert sum(uses[k] for k in range(300)) == 50 and {r.epoch for r in drawn} == {0, 1, 2}
    again = mix_sources(docs.repartition(7), {"source": F.col("source")}, budget=1000, weights=weights, max_epochs=3).collect()
    assert Counter(again) == Counter(drawn)
    assert mix_sources(docs.limit(0), {"source": F.col("source")}).count() == 0


def shares(given, children):
    """Split an amount by weight; what full children leave goes to the others."""
    got, open_ = {}, dict(children)
    while open_:
        rate = given / sum(w for w, _ in open_.values())
        full = {k: room for k, (w, room) in open_.items() if room <= rate * w}
        if not full:
            return got | {k: rate * w for k, (w, _) in open_.items()}
        got, given = got | full, given - sum(full.values())
        open_ = {k: v for k, v in open_.items() if k not in full}
    return got


def leaf_shares(tokens, budget, epochs, smoothing):
    """Budget per leaf of a tree given as {path: tokens}."""
    given = {(): min(budget, epochs * sum(tokens.values()))}
    for depth in range(3):
        nodes = Counter()
        for path, n in tokens.items():
            nodes[path[: depth + 1]] += n
        given = {node: got for parent, amount in given.items()
                 for node, got in shares(amount, {k: (n ** smoothing, n * epochs) for k, n in nodes.items() if k[:-1] == parent}).items()}
    return given


@pytest.mark.parametrize("part", [0.1, 1, 2.5, 9])
def test_mixture_spends_what_a_plain_split_gives(spark, part):
    pick = random.Random(4)
    rows = [(i, "\t".join([" é,"] * pick.choice([0, 1, 7, 400])), pick.choice("aab"), pick.choice(["x", None, "?", "x/y"]), pick.choice("pppppppqr"), 1, 2, 3, 4) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, a string, b string, c string, epochs int, cut int, mix_times int, left int")
    tokens = Counter()
    for _, text, *path in rows:
        tokens[tuple(path[:3])] += len(text.split())
    budget = part * sum(tokens.values())
    drawn = mix_sources(docs, {k: F.col(k) for k in "abc"}, budget=budget, max_epochs=3)
    assert drawn.columns == [*docs.columns, "epoch"]
    spent, texts = Counter(), {r[0]: r[1] for r in rows}
    for r in drawn.collect():
        spent[r.a, r.b, r.c] += len(r.text.split())
        assert texts[r.doc_id].startswith(r.text) and (r.epochs, r.cut, r.mix_times, r.left) == (1, 2, 3, 4)
    want = leaf_shares({k: n for k, n in tokens.items() if n}, budget, 3, 0.7)
    assert {k: round(v) for k, v in spent.items()} == pytest.approx(want, abs=1)


def test_neighbours_of_clustered_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 16)) * 3
    vectors = (centres[rng.integers(0, 12, 1500)] + rng.standard_normal((1500, 16))).astype(np.float32)
    vectors[700:760] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (5200, [1.0]), (None, rows[0][1]), rows[50]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, table.where("vec_id % 50 = 0"), rules=PartitionRules(sample=900, part_rows=200, held_out=100, block_rows=150)).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        scores = unit @ unit[query]
        best = sorted((i for i in range(1500) if i != query), key=lambda i: (-round(scores[i], 12), i))[:5]
        assert [r.rank for r in own] == [1, 2, 3, 4, 5] and [r.score for r in own] == pytest.approx(scores[[r.vec_id for r in own]].tolist())
        hits += len(set(best) & {r.vec_id for r in own})
    assert len(found) == 150 and hits >= 0.9 * 150
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 0] == [700, 701, 702, 703, 704]
    assert nearest_neighbours(table.limit(0), table).count() == 0


def arc(version, records):
    """An ARC file made up for the test."""
    fields = "URL IP-address Archive-date Content-type Archive-length" if version == 1 else "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"
    about = f"{version} 0 test\n{fields}\n".encode()
    data = b"filedesc://test.arc 0.0.0.0 20240131 text/plain %d\n%s\n" % (len(about), about)
    for url, body in records:
        rest = "" if version == 1 else "200 - - 0 test.arc "
        data += f"{url} 1.2.3.4 20240131120102 text/html {rest}{len(body)}\n".encode() + body + b"\n"
    return data


def test_archives_of_both_versions_convert(spark):
    http, big = b"HTTP/1.0 200 OK\r\nA: b\r\n\r\n", b"<p>\r\n\r\n" + b"x" * 1000
    files = {
        1: arc(1, [("http://a/ b", http + big), ("http://c/", http + b"small")]), 2: arc(2, [("http://d/", http + big), ("dns:e", b"1.2.3.4")]),
        3: arc(2, [("http://f/", http + big), ("http://g/", http + b"small"), ("ftp://h/", b"plain"), ("http://i/", http)]), 4: arc(1, []), 5: None, 6: b"",
    }
    folder = work_folder(spark, "test")
    table = spark.createDataFrame([(k, None if v is None else bytearray(v), "x") for k, v in files.items()], "archive long, content binary, record string").repartition(2)
    found = {(r.archive, r.record): r for r in read_archives(convert_archives(table, folder), folder).collect()}
    kinds = {k: (r.record_type, r.refers_to) for k, r in found.items()}
    assert kinds == {(1, 0): ("revisit", 3), (1, 1): ("response", None), (2, 0): ("revisit", 3), (2, 1): ("response", None), (3, 0): ("response", None), (3, 1): ("response", None), (3, 2): ("resource", None), (3, 3): ("response", None)}
    assert bytes(found[3, 0].payload) == big and found[1, 0].payload is None and found[1, 0].url == "http://a/ b"
    assert {found[k, 0].payload_digest for k in (1, 2, 3)} == {hashlib.sha1(big).hexdigest()} and found[1, 0].payload_bytes == len(big)
    assert found[1, 0].date == "2024-01-31T12:01:02Z" and len({r.record_id for r in found.values()}) == 8


def test_wrong_archives_are_refused():
    good = arc(1, [("http://a/", b"body")])
    for wrong in (good[:-3], good.replace(b"text/html 4", b"text/html x"), b"no header"):
        with pytest.raises(ValueError):
            list(parse_arc(wrong))
    assert warc_date("2024") == "2024-01-01T00:00:00Z" and warc_date("20240131") == "2024-01-31T00:00:00Z"
