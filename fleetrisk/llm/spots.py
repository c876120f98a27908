"""Fingerprints of documents from what follows their most common words.

Articles, prepositions and the like occur all through natural prose but hardly
in menus, link lists and other boilerplate. The next few content words after
each of them form a chain, and the set of chains is the fingerprint. An edit
changes only the chains around it, so the share of common chains tells how much
text two documents share. Everything here is made of Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Common words of English, German, French and Spanish that start a chain and are never part of one.
ANCHORS = """
a an and are as at be but by for from had has have he her his in is it its not of on or she that the their they this to was were which will with you
als am an auf aus bei das dem den der des die ein eine einen einer es für im in ist mit nicht oder sich sie sind und von war wie zu zum zur
au aux avec ce ces dans de des du elle en est et il ils la le les leur mais ne ou par pas plus pour que qui sa se ses son sont sur un une
al como con de del el en es esta este la las lo los más no o para pero por que se son su sus un una y
""".split()
CHAIN = 3
MARK = "\x01"


def spot_signatures(text: Column, chain: int = CHAIN) -> Column:
    """The hashes of a text's chains, ascending and without repeats; at least one for every text.

    Case and punctuation don't count. Chains at the end of a text may be
    shorter. In a text without common words every word starts a chain, and a
    text without any word (null counts as empty) is one chain.
    """
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    written = F.transform(words, lambda w: F.when(w.isin(*set(ANCHORS)), MARK).when(w == "", "").otherwise(F.concat(w, F.lit(" "))))
    marked = _let(F.array_join(written, ""), lambda m: F.when(F.contains(m, F.lit(MARK)), m).otherwise(F.regexp_replace(m, "([^ ]+ )", MARK + "$1")))
    found = F.regexp_extract_all(marked, F.lit(f"{MARK}(?=((?:[^ ]+ ){{1,{chain}}}))"), F.lit(1))
    chains = _let(found, lambda c: F.when(F.size(c) > 0, c).otherwise(F.array(F.coalesce(text, F.lit("")))))
    return F.array_sort(F.array_distinct(F.transform(chains, lambda c: F.xxhash64(F.replace(c, F.lit(MARK), F.lit(""))))))


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), then)[0]


def fingerprint(signatures: Column) -> Column:
    """Signatures as text, sixteen hex digits for each."""
    return F.array_join(F.transform(signatures, lambda s: F.lpad(F.hex(s), 16, "0")), "")


def likeness(a: Column, b: Column, at_least: float = 0.8) -> Column:
    """The share of their signatures that two documents have in common (Jaccard), from 0 to 1.

    Documents are partitioned by the number of their signatures, each partition
    reaching up to ``1 / at_least`` times the last. Only those in the same
    or neighbouring partitions can be ``at_least`` as alike. Others, and
    pairs whose numbers rule it out, get 0 without a comparison.
    """
    few, many = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    apart = _partition(many, at_least) - _partition(few, at_least) > 1
    shared = F.size(F.array_intersect(a, b))
    return F.when(apart | (few < at_least * many), 0.0).otherwise(shared / (few + many - shared))


def _partition(size: Column, at_least: float) -> Column:
    return F.floor(F.log(1 / at_least, size))
