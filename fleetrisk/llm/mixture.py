"""Mixing sources to target weights by hierarchical budgeting.

The token budget flows down a tree of document attributes, such as domain,
language and source. At every node it is split by the children's weights; a
child that cannot use its share, even after repeating its documents as often
as allowed, leaves the rest to its siblings, and only what a whole family
cannot use goes back to the level above. Each leaf then takes documents in a
seeded order, epoch by epoch, until its budget is spent; the last one is cut to
the tokens that are left.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.llm.store import saved, work_folder

DOCS_PER_BUCKET = 4096


def word_tokens(text: Column) -> Column:
    """Number of white-space separated words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def first_words(text: Column, number: Column) -> Column:
    """The beginning of a text that holds a number of its words."""
    words = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    return F.array_join(F.slice(words, F.lit(1), number), "")


def _share(children: DataFrame, parent: list[str]) -> DataFrame:
    """Split each parent's ``given`` among its children by weight, none getting more than its ``room``.

    Children that fill up first are those with the least room per weight. Going
    through them in that order, a child is full if its room is within its share
    of what the ones before it left.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("room") / F.col("weight"), "node")
    before, family = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(*parent)
    left = F.col("given") - F.coalesce(F.sum("room").over(before), F.lit(0))
    weights = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rated = children.withColumn("rate", left / weights)
    full = F.col("room") <= F.col("rate") * F.col("weight")
    rated = rated.withColumn("open_rate", F.max(F.when(~full, F.col("rate"))).over(family))
    return rated.withColumn("given", F.when(full, F.col("room")).otherwise(F.col("open_rate") * F.col("weight"))).drop("rate", "open_rate")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], budget: float | None = None, weights: DataFrame | None = None, smoothing: float = 0.7, max_epochs: int = 4,
                 shown: Callable[[str], Column] = F.col) -> DataFrame:
    """Token budget per leaf: ``levels``, ``tokens``, ``given``.

    ``leaves`` has the columns ``levels`` and ``tokens``. ``weights`` may give
    ``(path, weight)`` for nodes, the path being the level values joined by
    ``/``; other nodes weigh their tokens to the power ``smoothing``, which
    lifts small sources. Without ``budget`` all tokens are to be spent once.
    ``shown`` turns a level's column into its text in a path.
    """
    levels = list(levels)
    totals = leaves.withColumn("room", F.col("tokens") * max_epochs)
    whole = totals.agg(F.sum("tokens").cast("double").alias("tokens"), F.sum("room").alias("room"))
    wanted = F.col("tokens") if budget is None else F.lit(float(budget))
    given = whole.select(F.lit(1).alias("root"), F.least(wanted, F.col("room")).alias("given"))
    for depth in range(len(levels)):
        parent, own = levels[:depth] or ["root"], levels[:depth + 1]
        nodes = totals.groupBy(*own).agg(F.sum("tokens").alias("tokens"), F.sum("room").cast("double").alias("room")).where("tokens > 0")
        nodes = nodes.withColumn("node", F.concat_ws("/", *map(shown, own))).withColumn("root", F.lit(1))
        nodes = nodes.withColumn("weight", F.pow("tokens", F.lit(smoothing)))
        if weights is not None:
            wished = weights.select(F.col("path").alias("node"), F.col("weight").cast("double").alias("wished"))
            nodes = nodes.join(wished, "node", "left").withColumn("weight", F.coalesce("wished", "weight")).drop("wished").where("weight > 0")
        given = _share(nodes.join(given, parent), parent).select(*own, "tokens", "given") if depth == len(levels) - 1 else \
            _share(nodes.join(given, parent), parent).select(*own, "given")
    return given


def mix_sources(docs: DataFrame, levels: dict[str, Column], id_col: str = "doc_id", text_col: str = "text", tokens: Column | None = None, budget: float | None = None,
                weights: DataFrame | None = None, smoothing: float = 0.7, max_epochs: int = 4, seed: int = 17, into: str = "epoch") -> DataFrame:
    """Documents drawn to the target weights, one row per use, with its ``into`` number from 0.

    ``levels`` names the tree's levels from the top and says what each is
    computed from; null attributes form a node of their own, written ``?`` in
    the paths of ``weights``. A leaf whose
    budget is q times its tokens and a rest uses every document q times, and
    in the last epoch those before the point in the seeded order where the rest
    is spent; the text of the document at that point is cut to what is left.
    ``tokens`` measures a document in other units than words; that document is
    then taken whole. Documents without tokens are not drawn. All columns stay,
    a column named ``into`` is replaced. Equal ids are placed next to each
    other; repeated rows count and are drawn as often as they occur.
    """
    folder = work_folder(docs.sparkSession, "mixture")
    tail = "_" * (1 + max(map(len, [*docs.columns, into])))  # makes the columns added here longer than, and so unlike, all others
    names = [f"level{k}{tail}" for k in range(len(levels))]
    size = word_tokens(F.col(text_col)) if tokens is None else tokens.cast("long")
    keyed = dict(zip(names, (F.coalesce(F.concat(F.lit("="), c.cast("string")), F.lit("")) for c in levels.values())))
    sizes = docs.select(F.col(id_col).alias("mix_id"), *(c.alias(n) for n, c in keyed.items()), size.alias("tokens"))
    sizes = saved(sizes.where("tokens > 0"), f"{folder}/sizes")
    leaves = sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("docs"))
    shares = leaf_budgets(leaves, names, budget, weights, smoothing, max_epochs, _plain_level).join(leaves.select(*names, "docs"), names)
    epochs = F.floor(F.col("given") / F.col("tokens") + 1e-9)
    shares = saved(shares.select(*names, "docs", epochs.alias("epochs"), (F.col("given") - epochs * F.col("tokens")).alias("rest")), f"{folder}/shares")
    cuts = F.struct("epochs", "place", "left").alias(f"cut{tail}")
    cuts = saved(shares.join(_last_places(sizes, shares, names, seed), names, "left").select(*names, cuts), f"{folder}/cuts")

    counted = F.col(text_col).rlike(r"[^\x20\x09-\x0D]") if tokens is None else size > 0
    drawn, cut = docs.where(counted).withColumns(keyed).join(cuts, names), F.col(f"cut{tail}")
    place, use = _place(seed, F.col(id_col), cut["epochs"]), F.col(f"use{tail}")
    times = (cut["epochs"] + F.when(place <= cut["place"], 1).otherwise(0)).cast("int")
    used = drawn.withColumn(f"times{tail}", times).where(F.col(f"times{tail}") > 0)
    used = used.select("*", F.explode(F.sequence(F.lit(0), F.col(f"times{tail}") - 1)).alias(f"use{tail}"))
    text = F.when((use == cut["epochs"]) & (place == cut["place"]), first_words(F.col(text_col), cut["left"])).otherwise(F.col(text_col))
    return used.select(*[(text if tokens is None and c == text_col else F.col(c)).alias(c) for c in docs.columns if c != into], use.alias(into))


def _plain_level(name: str) -> Column:
    """A level's own text; levels are kept with a sign before it, so that null is unlike any text."""
    return F.when(F.col(name) == "", "?").otherwise(F.substring(name, 2, 1 << 30))


def _place(seed: int, ident: Column, epochs: Column) -> Column:
    """A document's place in its leaf's order for the last epoch: a hash from 0 to 2^63."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epochs, ident), 1)


def _last_places(sizes: DataFrame, shares: DataFrame, names: list[str], seed: int) -> DataFrame:
    """Per leaf, the place of the document at which the rest of its budget is spent, and the tokens ``left`` for it.

    The places are cut into buckets, whose number grows with the leaf. Running
    sums over the buckets find the one holding that document, and only its
    documents are ordered.
    """
    bucket = F.floor(F.col("place") / F.lit(float(1 << 63)) * F.ceil(F.col("docs") / DOCS_PER_BUCKET))
    placed = sizes.join(shares.where("rest >= 0.5"), names).withColumn("place", _place(seed, F.col("mix_id"), F.col("epochs"))).withColumn("bucket", bucket)
    before = Window.partitionBy(*names).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    heads = placed.groupBy(*names, "bucket").agg(F.sum("tokens").alias("held"), F.first("rest").alias("rest"))
    heads = heads.withColumn("start", F.coalesce(F.sum("held").over(before), F.lit(0)))
    edge = heads.where("start < rest and start + held >= rest").select(*names, "bucket", "start")
    within = Window.partitionBy(*names).orderBy("place", "mix_id").rowsBetween(Window.unboundedPreceding, -1)
    ordered = placed.join(edge, [*names, "bucket"]).withColumn("before", F.col("start") + F.coalesce(F.sum("tokens").over(within), F.lit(0)))
    left = F.greatest(F.round(F.col("rest") - F.col("before")), F.lit(1)).cast("int")
    return ordered.where("before < rest").groupBy(*names).agg(F.max(F.struct("place", left.alias("left"))).alias("last")).select(*names, "last.*")
