"""Spelling variants against all pairs of words, made up here."""

from __future__ import annotations

import random

from shoplens.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words):
    found = {}
    for w, n in words.items():
        others = [(-words[o], o) for o in words if near(w, o)]
        form = min(others)[1] if others and -min(others)[0] >= 2 * n else None
        found[w] = [form, w, n, len(others), words.get(form)]
    for w, row in found.items():
        while found[row[1]][0]:
            row[1] = found[row[1]][0]
    return {w: tuple(row) for w, row in found.items()}


def test_variants_equal_all_pairs(spark):
    choose = random.Random(4)
    words = {"".join(choose.choices("abé", k=choose.randint(5, 7))): choose.randint(3, 40) for _ in range(300)}
    words |= {"".join(choose.choices("ab日", k=choose.randint(10, 11))): choose.randint(3, 40) for _ in range(300)}
    stem = "weatherforecast"
    words |= {stem: 64, stem + "s": 32, stem + "ss": 16, stem + "sss": 8, "x" + stem + "sss": 4, "a" * 5000: 9, "a" * 4999: 3}
    table = spark.createDataFrame([(w, n, 1) for w, n in words.items()], "word string, n int, met int")
    found = {r.word: tuple(r)[1:] for r in spelling.variant_groups(table).collect()}
    want = expected(words)
    assert found == want and max(row[3] for row in want.values()) > 5
    assert found["x" + stem + "sss"][1] == stem
    assert spelling.variant_groups(table.limit(0)).count() == 0


def test_words_are_counted_in_whole_texts(spark):
    rows = [(1, "Größe größe-GRÖßE, ÉCOLE école École"), (2, "größe " * 20_000), (2, "größe"), (None, "tiny tiny tiny"), (3, None), (4, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in spelling.count_words(table).collect()} == {("größe", 20_003)}
    assert {tuple(r) for r in spelling.count_words(table, 4, 1).collect()} == {
        ("größe", 20_003), ("grÖße", 1), ("École", 2), ("école", 1), ("tiny", 3)}
