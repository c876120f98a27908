"""Spelling variants against a comparison of all words. All rows are made up for the tests."""

import random

import pytest

from fleetrisk.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    a, b = sorted((a, b), key=len)
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[start + 1 :] == b[start + 1 :] if len(a) == len(b) else a[start:] == b[start + 1 :])


def expected(words, times=10):
    known = {w: n for w, n in words.items() if len(w) > 1}
    close = {w: [x for x in known if w in known and near(w, x)] for w in words}
    best = {w: min(c, key=lambda x: (-words[x], x)) for w, c in close.items() if c}
    form = {w: f for w, f in best.items() if words[f] >= times * words[w]}
    rows = []
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n, len(close[w]), words.get(form.get(w))))
    return sorted(rows)


def found(spark, scratch, words):
    table = spark.createDataFrame([(w, n, "x", 1) for w, n in words], "word string, n long, form string, near int")
    return sorted(tuple(r) for r in spelling.spelling_variants(table, scratch).collect())


def typed(letters, lengths, count, seed):
    """Random words with copies that differ in a letter or two."""
    pick = random.Random(seed)
    words = {"".join(pick.choices(letters, k=pick.choice(lengths))): pick.choice([1, 5, 900]) for _ in range(count)}
    for w in list(words):
        at = pick.randrange(len(w))
        changed = pick.choice([w[:at] + w[at + 1 :], w[:at] + pick.choice(letters) + w[at:], w[:at] + pick.choice(letters) + w[at + 1 :]])
        words.setdefault(changed, pick.choice([1, 5, 50]))
    words.pop("", None)
    return words


CASES = {
    "few letters": typed("ab", range(1, 9), 150, 1),
    "accents": typed("aéß水𝄞", range(3, 12), 150, 2),
    "long": {"x" * 3000: 100, "x" * 3001: 5, "x" * 2999 + "y": 1, "y" + "x" * 2999: 1},
    "chain": {"letters": 10**6, "lettters": 10**4, "letttters": 10**2, "lettttters": 1, "leters": 10**5},
    "ties": {"aaaaaaa": 100, "aaaaaab": 1, "aaaaaac": 100, "aaaaaad": 10},
}


@pytest.mark.parametrize("name", CASES)
def test_variants_equal_a_comparison_of_all_words(spark, scratch, name):
    assert found(spark, scratch, CASES[name].items()) == expected(CASES[name])


def test_crowded_words_are_split_and_compared_in_blocks(spark, scratch, monkeypatch):
    words = typed("abc", range(5, 9), 600, 3)
    monkeypatch.setattr(spelling, "MOST_TOGETHER", 20)
    monkeypatch.setattr(spelling, "WORDS_PER_BLOCK", 16)
    assert found(spark, scratch, words.items()) == expected(words)


def test_nulls_repeats_and_no_words(spark, scratch):
    words = [(None, 3), ("color", 4), ("color", 6), ("colour", 1)]
    assert found(spark, f"{scratch}/a", words) == [("color", None, "color", 10, 1, None), ("colour", "color", "color", 1, 1, 10)]
    assert found(spark, f"{scratch}/b", []) == []
