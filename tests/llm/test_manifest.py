"""The dataset manifest against a plain hash tree. All rows are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from fleetrisk.llm.manifest import build_manifest, folded, leaf_digest

SCHEMA = "id long, lang string, text string, leaf string, tree string, about int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes):
    """The root over a list of nodes, and the digests before and after each node on its way up."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, proof in enumerate(proofs):
            run = at[i] // 8 * 8
            proof.append(("".join(nodes[run : at[i]]), "".join(nodes[at[i] + 1 : run + 8])))
            at[i] //= 8
        nodes = [sha(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, sha(*map(field, row[:3])), row))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf for *_, leaf, _ in sorted(groups[g], key=lambda r: r[:3])]) for g in names}
    root, above = tree([trees[g][0] for g in names])
    return sorted((str(row[0]), leaf, trees[g][0], root, trees[g][1][i] + above[k])
                  for k, g in enumerate(names) for i, (*_, leaf, row) in enumerate(sorted(groups[g], key=lambda r: r[:3])))


def manifest(spark, scratch, rows, **kept):
    docs = spark.createDataFrame([(*r, "x", "y", 1) for r in rows], SCHEMA).repartition(5)
    return build_manifest(docs, scratch, "id", "lang", leaf_digest(F.col("id"), F.col("lang"), F.col("text")), kept)


CASES = {
    "one": [(5, "en", "a")],
    "odd": [(None, "en", "x"), (3, None, None), (3, None, "é"), (3, None, None), (-1, "", ""), (0, "de", "1:x-"), (7, "en", None)],
    "many groups": [(i, f"l{i % 70}", "t") for i in range(75)],
    "exact runs": [(i, "a" if i < 64 else "b", str(i)) for i in range(64 + 512)],
    "several rounds": [(i * 7 % 1300, "en" if i % 50 else None, "x" * (i % 9)) for i in range(1300)],
}


@pytest.mark.parametrize("name", CASES)
def test_manifest_equals_a_plain_tree(spark, scratch, name):
    rows = CASES[name]
    made = manifest(spark, scratch, rows, changed=F.md5("text"))
    found = made.withColumn("again", folded(F.col("leaf"), F.col("proof"))).withColumn("other", folded(F.coalesce("changed", F.lit("")), F.col("proof"))).collect()
    got = sorted((str(r.id), r.leaf, r.subroot, r.root, [tuple(level) for level in r.proof]) for r in found)
    assert got == expected(rows)
    assert all(r.again == r.root != r.other for r in found)


def test_empty_dataset(spark, scratch):
    assert manifest(spark, scratch, []).collect() == []
