"""A manifest that shows whether any document of a dataset has changed.

Every document is a leaf of a hash tree. The tree's root stands for the whole
dataset, and each document gets the hashes next to its way up to the root, so
one document can be checked against the root without reading the others.

Nodes are built in aligned blocks of ``BLOCK`` nodes. A block keeps each of
its levels as one string of concatenated hex digests: substrings of fixed
width hash to the next level, and the substrings beside a node are its
siblings. The tops of all blocks are the nodes of the next, much smaller round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrisk.llm.ordering import numbered
from fleetrisk.llm.store import saved

DIGEST = 64
FANOUT = 8
LEVELS = 3
BLOCK = FANOUT**LEVELS


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the concatenated parts."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in UTF-8 bytes, a colon and its text; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, level: digest(level["before"], node, level["after"]))


def _piece(text: Column, start: Column, length: int | Column) -> Column:
    return F.substring(text, start + 1, length if isinstance(length, Column) else F.lit(length))


def _parents(level: Column) -> Column:
    """The next level's string: one digest per run of nodes."""
    run = DIGEST * FANOUT
    starts = F.sequence(F.lit(0), F.octet_length(level) - 1, F.lit(run))
    return F.array_join(F.transform(starts, lambda s: F.sha2(_piece(level, s, run), 256)), "").cast("binary")


def _beside(level: Column, at: Column) -> Column:
    """What lies before and after a node in its run."""
    run = _piece(level, F.floor(at / FANOUT).cast("int") * DIGEST * FANOUT, DIGEST * FANOUT)
    own = (at % FANOUT).cast("int") * DIGEST
    return F.struct(_piece(run, F.lit(0), own).cast("string").alias("before"), _piece(run, own + DIGEST, DIGEST * FANOUT).cast("string").alias("after"))


def _rounds(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """The blocks of every round, from ``tree``, ``at``, ``size``, ``node`` and ``about``; the last has one block per tree."""
    rounds, count = [], F.col("size")
    used = F.when(count == 1, 0).when(count <= FANOUT, 1).when(count <= FANOUT**2, 2).otherwise(LEVELS)
    while True:
        members = F.array_sort(F.collect_list(F.struct("at", "node", "about")))
        block = nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block"), "size").agg(members.alias("members"))
        block = block.withColumn("used", used).withColumn("level0", F.array_join("members.node", "").cast("binary"))
        for k in range(LEVELS):
            block = block.withColumn(f"level{k + 1}", F.when(F.col("used") > k, _parents(F.col(f"level{k}"))))
        top = F.coalesce(*[F.col(f"level{k}") for k in range(LEVELS, -1, -1)]).cast("string")
        rounds.append(saved(block.withColumn("top", top), f"{folder}/round-{len(rounds)}"))
        if not rounds[-1].where(count > BLOCK).limit(1).count():
            return rounds
        nodes = rounds[-1].select("tree", F.col("block").alias("at"), F.ceil(count / BLOCK).alias("size"), F.col("top").alias("node"), F.lit(0).alias("about"))


def _proofs(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """``tree``, ``node``, ``about``, ``proof`` and ``tops`` of all nodes; ``above`` has the last two for every tree's own root."""
    above = above.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        known = blocks.join(above, ["tree", "block"]).withColumn("member", F.explode("members"))
        within, levels = F.col("member.at") % BLOCK, []
        for k in range(LEVELS):
            levels.append(_beside(F.col(f"level{k}"), F.floor(within / FANOUT**k).cast("int")))
        proof = F.concat(F.slice(F.array(*levels), F.lit(1), F.col("used")), "proof")
        nodes = known.select("tree", "member.at", "member.node", "member.about", proof.alias("proof"), "tops")
        above = nodes.select("tree", F.col("at").alias("block"), "proof", "tops")
    return nodes


def build_manifest(docs: DataFrame, folder: str, id_col: str, group_col: str, leaf: Column, keep: dict[str, Column] | None = None) -> DataFrame:
    """One row per document: ``id``, ``leaf``, ``subroot``, ``root``, ``proof`` and the columns of ``keep``.

    Each value of ``group_col`` has a tree of its own over its leaves in
    ascending order of ``id_col``; the roots of these, in ascending order of
    the value, are the leaves of the dataset's tree. Eight neighbours share a
    parent (the last may be fewer), and a single node is its own root.
    ``proof`` lists, from the leaf up, the digests before and after each node
    on the way; `folded` turns it and a leaf into a root.

    Null groups form one tree, which comes first; null ids come first in
    theirs. Repeated rows are leaves of their own, and rows with equal ids are
    ordered by their leaves. An empty table gives no rows. Ids are returned as
    longs. Groups may be of any size; there should be no more of them than
    one task can sort.
    """
    kept = {"id_": F.col(id_col).cast("long")} | (keep or {})
    about = F.struct(*[c.alias(n) for n, c in kept.items()])
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = saved(docs.select(tree.alias("tree"), F.col(id_col).cast("long").alias("id_"), leaf.alias("node"), about.alias("about")), f"{folder}/leaves")
    trees = _rounds(numbered(leaves, ["tree"], ["id_", "node"], folder), f"{folder}/trees")
    roots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("about"), F.col("top").alias("node"))
    dataset = _rounds(numbered(roots, ["tree"], ["about"], f"{folder}/roots"), f"{folder}/dataset")
    start = dataset[-1].select("tree", F.slice(F.array(F.struct(F.lit("").alias("before"), F.lit("").alias("after"))), 1, 0).alias("proof"), F.col("top").alias("tops"))
    above = _proofs(dataset, start).select(F.col("about").alias("tree"), "proof", F.struct(F.col("node").alias("subroot"), F.col("tops").alias("root")).alias("tops"))
    found = _proofs(trees, above)
    return found.select(F.col("about.id_").alias("id"), F.col("node").alias("leaf"), "tops.subroot", "tops.root", "proof", *[F.col("about")[n].alias(n) for n in keep or {}])
