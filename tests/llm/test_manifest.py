"""The manifest against a plain Merkle tree over small rows made up here."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from shoplens.llm import manifest, queries


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root, and for each node the digests beside its way up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            pair = nodes[at[i] & ~1 : (at[i] | 1) + 1]
            path.append((pair[0] if at[i] & 1 else "", "" if at[i] & 1 or len(pair) == 1 else pair[1]))
            at[i] >>= 1
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def expected(rows):
    """(id, leaf) -> (path, subroot, root)"""
    groups = {}
    for i, lang, leaf in rows:
        groups.setdefault(lang, []).append((i is not None, i or 0, leaf))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    below = [tree([leaf for *_, leaf in sorted(groups[g])]) for g in order]
    root, above = tree([subroot for subroot, _ in below])
    return sorted(((i if there else -1, leaf, path + above[g], below[g][0], root)
                   for g, lang in enumerate(order) for (there, i, leaf), path in zip(sorted(groups[lang]), below[g][1])),
                  key=repr)


@pytest.mark.parametrize("block, meet", [(12, 4), (1, 1), (2, 1), (1, 2)])
def test_paths_and_roots_equal_a_plain_tree(spark, monkeypatch, block, meet):
    for name, value in {"BLOCK_LEVELS": block, "ROUND_LEVELS": meet, "_BLOCK": 1 << block, "_MEET": 1 << meet}.items():
        monkeypatch.setattr(manifest, name, value)
    sizes = {"en": 53, "de": 1, "é": 2, None: 7, "": 16, "zz": 33}
    rows = [(i * 7 % 101, lang, digest(str(lang), str(i))) for lang, n in sizes.items() for i in range(n)]
    rows += [rows[0], rows[0], (None, "de", digest("x"))]
    # columns called like the ones that the operator works with
    table = spark.createDataFrame([(*r, "kept") for r in rows], "id long, lang string, leaf string, place string").withColumn("root", F.lit(1))
    found = manifest.build_manifest(table, "lang", "id").collect()
    assert {r.place for r in found} == {"kept"}
    assert sorted(((-1 if r.id is None else r.id, r.leaf, [tuple(s) for s in r.path], r.subroot, r.root) for r in found),
                  key=repr) == expected(rows)


def test_no_rows_and_one_row(spark):
    table = spark.createDataFrame([(1, None, digest("a"))], "id long, lang string, leaf string")
    assert manifest.build_manifest(table.where("id = 2"), "lang", "id").count() == 0
    only = manifest.build_manifest(table, "lang", "id").first()
    assert (only.path, only.subroot, only.root) == ([], digest("a"), digest("a"))


def test_row_digests_and_changed_rows(spark):
    long = "ü" * 300_000
    docs = spark.createDataFrame([(1, "s", None, 3, "a:b"), (2, None, "en", None, ""), (3, "s", "en", 9, long), (4, "s", "en", 9, None)],
                                 "doc_id long, source string, lang string, n_chars long, text string")
    found = {r.doc_id: r for r in manifest.build_manifest(queries.document_leaves(docs), "lang", "doc_id").select(
        "*", manifest.folded(F.col("leaf"), F.col("path")).alias("same"),
        manifest.folded(F.lit(digest("forged")), F.col("path")).alias("forged"), manifest.path_digest(F.col("path")).alias("proof")).collect()}
    assert found[1].leaf == digest("1:1", "1:s", "-", "1:3", "3:a:b")
    assert found[2].leaf == digest("1:2", "-", "2:en", "-", "0:")
    assert found[3].leaf == digest("1:3", "1:s", "2:en", "1:9", f"600000:{long}")
    assert all(r.same == r.root != r.forged for r in found.values())
    assert all(r.proof == digest(*(part for step in r.path for part in step)) for r in found.values())
