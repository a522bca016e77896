"""Each operator against a plain version of itself on small rows made up here:
nulls, empty and very long texts, repeated rows, ties and clashing columns."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm import (decontamination, embedding_duplicates, jaccard_join, language, licenses,
                          packing, personal_data, sharding, token_counts, toxicity, words)
from shoplens.operators import groups

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "sta") for b in ("den", "fo", "gar", "hil", "jo", "pek", "vu")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def edited(text: str, at: int) -> str:
    words = text.split()
    words[at] = "changed"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Ids and texts with copies, near copies, repeated rows and odd values."""
    base = prose(1, 200)
    rows = [(7, base), (3, base), (9, edited(base, 50)), (12, edited(edited(base, 50), 120)), (5, prose(2, 90)),
            (6, None), (8, ""), (10, " \n\t "), (11, "two words"), (13, "Two WORDS"), (None, base), (5, prose(2, 90)),
            (14, prose(3, 20_000)), (15, "x" * 100_000), (16, edited(prose(3, 20_000), 7))]
    return rows + [(100 + i, edited(base, i)) for i in range(0, 200, 5)]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", i, 1) for i, t in rows],
                                 "doc_id long, text string, lang string, id long, n long")


def smallest_reachable(ids, links):
    parent = {i: i for i in ids}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {i: top(i) for i in ids}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 3), (200, 199)]
    found = groups.components(spark.createDataFrame(links, "a long, b long")).collect()
    want = smallest_reachable({x for a, b in links for x in (a, b) if x and a != b} | {0}, [(a, b) for a, b in links if a is not None])
    assert dict(found) == {k: v for k, v in want.items()}
    assert groups.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_similar_texts_equal_all_pairs(spark, texts):
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 3]) for k in range(len(words) - 2)} or ({tuple(words)} if words else set())
    named = [i for i in sets if i is not None]
    links = [(a, b) for a in named for b in named if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    want = smallest_reachable(named, links)
    found = jaccard_join.similar_texts(frame(spark, texts)).collect()
    assert sorted((r.doc_id or -1, r.n_shingles, r.component_id or -1) for r in found) == sorted(
        (i or -1, len(sets[i]), want.get(i, -1)) for i, _ in texts)


def test_one_of_each_keeps_all_columns_and_the_smallest_id(spark, texts):
    docs = frame(spark, texts)
    kept = jaccard_join.one_of_each(docs)
    ids = sorted(r.doc_id for r in kept.collect() if r.doc_id is not None)
    assert kept.columns == docs.columns
    assert ids == [3, 5, 6, 8, 10, 11, 14, 15]
    assert kept.where("doc_id is null").count() == 1


def test_token_counts_equal_the_tokenizer(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = [(1, "a<|endoftext|>b don't 123"), (2, "É é́ İ ſ  x"), (None, None)]
    count = lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)
    found = token_counts.token_counts(frame(spark, texts + odd), path).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.n_tokens, r.n_bytes) for r in found), key=key) == sorted(
        ((i, count(t), len((t or "").encode())) for i, t in texts + odd), key=key)
    assert all(r.over_limit == (r.n_tokens > 2048) for r in found)


@pytest.mark.parametrize("chunk", [1, 7, 64, 1000])
def test_chunk_maps_compose_to_the_whole_count(chunk):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    mixed = "".join(random.Random(chunk).choices("ab é\n", k=900))
    column = pa.array(["", None, "  lead", prose(4, 300), "y" * 500, "", "trail  ", mixed, "a b", " ", ""])
    whole = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in column.to_pylist()]
    assert token_counts.count_tokens(column, token_counts.Transducer(tokenizer), chunk).tolist() == whole


def test_packing_places_every_token_once(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = texts + [(1, "a<|endoftext|>\n\n  b"), (2, "wide" + " " * 2_000_000 + "gap"), (4, "\n" * 1_500_000)]
    found = packing.pack(frame(spark, rows), path, group=50).collect()
    places = defaultdict(list)
    for r in found:
        places[r.sequence_id].append((r.offset, r.length))
    want = []
    for i, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        cuts = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        want += [(i or -1, nth, a, b - a, zlib.crc32(ids[a:b].tobytes())) for nth, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted((r.doc_id or -1, r.piece, r.start, r.length, r.ids_crc32) for r in found) == sorted(want)
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024


def test_sum_of_squares_wastes_little():
    sizes = np.random.default_rng(0).integers(1, 1024, 5000)
    sequence, _ = packing.sum_of_squares(sizes, 1024)
    assert np.bincount(sequence, sizes).max() <= 1024
    assert sequence.max() + 1 <= 1.02 * sizes.sum() / 1024


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.lookup_table(names, 5003), sharding.lookup_table(names[:-1], 5003)
    assert {before.count(i) for i in range(10)} <= {500, 501}
    assert sum(a != b for a, b in zip(before, after) if a != 9) < 0.15 * 5003
    docs = frame(spark, [(i, "t") for i in range(50)] + [(None, None), (3, "t")]).withColumnRenamed("lang", "shard")
    placed = sharding.assign_shards(docs, names, ["doc_id"], 5003).collect()
    assert len(placed) == 52 and len({r.shard for r in placed if r.doc_id == 3}) == 1
    with pytest.raises(ValueError):
        sharding.lookup_table(["a", "a"])


def test_benchmark_items_are_found_inside_long_texts(spark):
    items = [(i, prose(50 + i, n)) for i, n in enumerate((3, 5, 8, 20, 47, 130))] + [(90, None), (91, ""), (None, prose(80, 30))]
    docs = [(i, f"{prose(200 + at, 3000)} {text} {prose(300 + at, 500)}") for at, (i, text) in enumerate(items) if text]
    docs += [(500, prose(400, 4000)), (501, None), (502, ""), (None, docs[3][1]), (3, docs[3][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_items(frame(spark, docs), benchmark).collect()}
    # an item below five words matches only as a whole text
    assert found == {(i, i) for i in range(1, 6)} | {(None, 3), (None, None)}
    left = decontamination.without_items(frame(spark, docs), benchmark)
    assert sorted(r.doc_id for r in left.collect()) == [0, 500, 501, 502]


def test_license_notices(spark):
    docs = [(1, f"{prose(1, 500)}\nLicensed under the  APACHE License, version 2.0. {prose(2, 300)}"),
            (2, "Released under the MIT License."), (3, prose(3, 900)), (4, None), (5, ""), (6, "GNU General"),
            (None, "Licensed under CC BY-NC 4.0"), (2, "Released under the MIT License.")]
    found = licenses.find_licenses(frame(spark, docs), licenses.notices(spark))
    assert {(r.doc_id, r.license) for r in found.collect()} == {(1, "Apache-2.0"), (2, "MIT"), (None, "CC-BY-NC-4.0")}
    assert "Python" not in found._jdf.queryExecution().toString() and found.count() == 3


def test_short_notices_and_families_of_licenses(spark):
    inside = {1: ("All rights reserved.", {"All rights reserved"}), 2: ("SPDX-License-Identifier: MIT", {"MIT"}),
              3: ("SPDX-License-Identifier: LGPL-2.1-only", {"LGPL-2.1"}), 4: ("CC0 1.0 Universal", {"CC0-1.0"}),
              5: ("GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007", {"LGPL-3.0"}),
              6: ("GNU AFFERO GENERAL PUBLIC LICENSE\n Version 3, 19 November 2007", {"AGPL-3.0"}),
              7: ("This is free and unencumbered software released into the public domain.", {"Unlicense"}),
              8: ("all reserved rights", set()),
              9: ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                  "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
                  {"ISC"})}
    docs = [(i, f"{prose(i, 400)} {text} {prose(i + 50, 200)}") for i, (text, _) in inside.items()]
    found = licenses.find_licenses(frame(spark, docs), licenses.notices(spark)).collect()
    assert {(r.doc_id, r.license) for r in found} == {(i, name) for i, (_, names) in inside.items() for name in names}
    assert {r.position for r in found if r.doc_id in (1, 2, 4)} == {400}


def test_license_notices_equal_a_search_through_all_windows(spark, monkeypatch):
    choose = random.Random(8)
    templates = [(f"L{n}", prose(700 + n, n)) for n in (1, 3, 5, 6, 9, 17, 40, 120)]
    docs = []
    for i in range(60):
        words = prose(900 + i, choose.randint(0, 150)).split()
        for _, text in choose.sample(templates, 2):
            part = text.split()
            if i % 3:  # a changed word may leave four fifths of the shingles
                part[choose.randrange(len(part))] = "changed"
            at = choose.randint(0, len(words))
            words[at:at] = part
        docs.append((i, " ".join(words)))
    docs.append((99, f"{prose(5, 300_000)} {templates[6][1]} {prose(6, 100)}"))
    runs = lambda words, k: {tuple(words[i : i + k]) for i in range(len(words) - k + 1)}
    want = set()
    for i, text in docs[:-1]:
        words = text.split()
        for name, template in templates:
            k = min(5, len(template.split()))
            wanted = runs(template.split(), k)
            width = len(template.split())
            if max((len(wanted & runs(words[at : at + width], k)) for at in range(len(words))), default=0) >= 0.8 * len(wanted):
                want.add((i, name))
    table = spark.createDataFrame(templates, "license string, text string")
    for limit in (licenses.KNOWN_SHINGLES, 0):  # with and without the search for known shingles
        monkeypatch.setattr(licenses, "KNOWN_SHINGLES", limit)
        some = docs if limit else docs[:-1]
        found = {(r.doc_id, r.license) for r in licenses.find_licenses(frame(spark, some), table).collect()}
        assert {f for f in found if f[0] != 99} == want and (not limit or (99, "L40") in found)


def test_near_duplicate_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    vectors = np.concatenate([c + rng.normal(size=(12, 16)) * s for c, s in zip(centres, np.linspace(0, 0.4, 30))])
    vectors = vectors.astype(np.float32).tolist()
    rows = [(i, v, i % 3) for i, v in enumerate(vectors)]
    rows += [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [None] * 16, 1), (1003, [float("nan")] * 16, 1),
             (1004, vectors[0], None), (1005, [], 1), (1006, [1.0, 2.0], 1), (1007, [2.0, 4.0], 1), rows[4]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    unit = {i: np.array(v, dtype=float) / np.linalg.norm(v) for i, v, label in rows
            if v and label is not None and None not in v and np.isfinite(v).all() and np.any(v)}
    label = {i: c for i, _, c in rows}
    links = [(a, b) for a in unit for b in unit if a < b and label[a] == label[b]
             and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.98]
    count = defaultdict(int)
    for a, b in links:
        count[a] += 1
        count[b] += 1
    want = smallest_reachable(label, links)
    found = embedding_duplicates.near_duplicates(table).collect()
    assert len(links) > 100 and len(found) == len(rows)
    for r in found:
        assert (r.n_links, r.component_id, r.kept) == (count[r.vec_id], want[r.vec_id], want[r.vec_id] == r.vec_id)


def test_personal_data_patterns_equal_the_plain_expressions():
    def plain(text):
        digits = lambda s: re.sub("[^0-9]", "", s)

        def luhn(s):
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(s))]
            return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

        found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                  if all(int(p) <= 255 for p in m[0].split("."))]
        found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
                  if 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
        found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                  if 10 <= len(digits(m[0])) <= 15]
        return sorted(found)

    choose = random.Random(5)
    for _ in range(20_000):
        text = "".join(choose.choice("ab@@..1123 +-()_é") for _ in range(choose.randint(1, 45)))
        assert personal_data.protected_spans(text) == plain(text), text


def test_terms_that_reveal_a_value_are_masked(spark):
    # the addresses and the nickname are made up for this test
    rows = [(i, f"{prose(i, 30)} zorbax writes from zb@mail.example.com {prose(i + 50, 30)}") for i in range(6)]
    rows += [(100 + i, prose(i, 60)) for i in range(60)] + [(200, None), (201, ""), (None, "card 4111 1111 1111 1111")]
    docs = frame(spark, rows)
    masked = {r.doc_id: r.text for r in personal_data.masked(docs).collect()}
    assert all("zorbax" not in masked[i] and "[email]" in masked[i] and "[term]" in masked[i] for i in range(6))
    assert all(masked[i] == text for i, text in rows if i and i >= 100)
    assert masked[None] == "card [card]"
    assert personal_data.masked(docs).schema == docs.schema


def test_revealing_terms_are_masked_far_from_the_value_too(spark):
    # the address and the nickname are made up for this test
    rows = [(i, f"{prose(i, 30)} zorbax writes from zb@mail.example.com {prose(i + 50, 30)}") for i in range(8)]
    rows[0] = (0, f"Zorbax, é {rows[0][1]} zorbax")
    rows += [(50, f"ü {prose(9, 40)} zorbax {prose(10, 40)}")] + [(100 + i, prose(i, 60)) for i in range(300)]
    masked = {r.doc_id: r.text for r in personal_data.masked(frame(spark, rows)).collect()}
    assert masked[50] == rows[8][1].replace("zorbax", "[term]")
    assert masked[0].startswith("[term], é ") and masked[0].endswith(" [term]") and masked[0].count("[term]") >= 3


def labelled(spark, rows):
    texts = frame(spark, [(i, text) for i, (text, _) in enumerate(rows)])
    return texts, spark.createDataFrame([(i, label) for i, (_, label) in enumerate(rows)], "doc_id long, toxic int")


def test_toxicity_on_held_out_texts(spark):
    # invented insults stand for toxic wording
    bad = ["blorkhead", "snuzzle", "grimptard", "wuffler"]
    choose = random.Random(2)

    def toxic(seed):
        words = prose(seed, 80).split()
        for _ in range(4):
            words.insert(choose.randrange(80), choose.choice(bad))
        return " ".join(words)

    rows = [(i, toxic(i) if i % 4 == 0 else prose(i, 80), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.learn_toxicity(*labelled(spark, [(text, label) for i, text, label in rows if i < 300]))
    docs = frame(spark, [(i, text) for i, text, _ in rows[300:]] + [(900, None), (901, ""), (902, prose(9, 20_000))])
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all(found[i].predicted == label for i, _, label in rows[300:])
    assert found[900].predicted == found[901].predicted == found[902].predicted == 0
    assert toxicity.without_toxic(docs, model).count() == 78


def test_toxicity_of_rarer_languages_and_endings(spark):
    # invented insults: a whole word in half of the toxic texts, a stem with changing endings in the others
    choose = random.Random(4)

    def text(seed, toxic):
        words = prose(seed, 80).split()
        for _ in range(5 * toxic):
            insult = "blorkhead" if seed % 2 else "wuffzig" + "".join(choose.choices(WORDS, k=2))
            words.insert(choose.randrange(80), insult)
        return " ".join(words)

    rows = [(text(i, i % 3 == 0), int(i % 3 == 0)) for i in range(900)]
    # thousands of copies, exact and near, of one toxic text leave the others their say
    copies = [(rows[0][0], 1)] * 3000 + [(f"{rows[3][0]} {i}", 1) for i in range(1000)]
    for extra in ([], copies):
        model = toxicity.learn_toxicity(*labelled(spark, rows[:600] + extra))
        found = toxicity.score_toxicity(frame(spark, [(i, text) for i, (text, _) in enumerate(rows[600:])]), model)
        assert {r.doc_id: r.predicted for r in found.collect()} == {i: label for i, (_, label) in enumerate(rows[600:])}


def test_toxicity_without_any_labels(spark):
    docs, labels = labelled(spark, [(prose(1, 50), None), (None, 1), ("", 0)])
    for known in (labels, labels.limit(0)):
        found = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, known)).collect()
        assert len(found) == 3 and all(0 <= r.score <= 1 and r.predicted == 0 for r in found)


def test_languages_of_mixed_words(spark):
    stems = {"xx": ["ka", "lo", "mi"], "yy": ["zu", "wöb", "tzi"]}
    line = lambda lang, seed: " ".join("".join(random.Random(seed * 99 + i).choices(stems[lang], k=3)) for i in range(40))
    model = language.train([(lang, line(lang, seed)) for seed in range(40) for lang in stems])
    rows = [(1, line("xx", 77)), (2, line("yy", 78)), (3, None), (4, "12 !!"), (5, "…"), (6, line("xx", 79) + " " + line("yy", 5)[:40]),
            (7, line("yy", 80) * 100), (8, "… … … … …"), (9, "😀 😀 — 😀 « 😀 » 12")]
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.label_languages(frame(spark, rows), model).collect()}
    assert [found[i][0] for i in range(1, 10)] == ["xx", "yy", "und", "und", "und", "xx", "yy", "und", "und"]
    assert found[1][1] > 0.95 and found[6][1] < found[1][1]


def test_stretches_of_languages_within_texts(spark):
    # made-up words of two languages; texts switch between them
    stems = {"xx": ["ka", "lo", "mi"], "yy": ["zu", "wöb", "tzi"]}
    def line(lang, seed, n=40):
        return " ".join("".join(random.Random(seed * 99 + i).choices(stems[lang], k=3)) for i in range(n))
    model = language.train([(lang, line(lang, seed)) for seed in range(40) for lang in stems])
    # changing is rarer than staying, but was seen
    assert all(model.transitions[i, i] > model.transitions[i, 1 - i] > -10 for i in (0, 1))
    parts = [("xx", line("xx", 90, 12)), ("yy", line("yy", 91, 9)), ("xx", line("xx", 92, 2000)), ("yy", line("yy", 93, 5))]
    text, want = "😀 1. ", []
    for lang, part in parts:
        want.append((1, len(text), len(text) + len(part), lang))
        text += part + " — 7! "
    long = "ka" * 200
    rows = [(1, text), (2, None), (3, ""), (4, "… 12"), (5, line("yy", 94)), (5, line("yy", 94)), (6, long)]
    found = language.label_words(frame(spark, rows), model).collect()
    got = sorted((r.doc_id, r.start, r.end, r.lang) for r in found)
    assert got == want + [(5, 0, len(rows[4][1]), "yy")] * 2 + [(6, 0, 400, "xx")]
    assert all(0.5 <= r.score <= 1 for r in found)
    assert language.label_words(frame(spark, rows), language.train([])).count() == 0


def test_languages_without_spaces_count_the_whole_text(spark):
    # made-up lines in two scripts
    line = lambda signs, seed, n: "".join(random.Random(seed).choices(signs, k=n))
    model = language.train([(lang, line(signs, seed, 60)) for seed in range(40) for lang, signs in (("xx", "山川日月"), ("yy", "กขคง"))])
    rows = [(1, line("山川日月", 77, 30) + line("กขคง", 78, 3000)), (2, "山川。日月、山川\u3000日月")]
    found = {r.doc_id: r.lang_pred for r in language.label_languages(frame(spark, rows), model).collect()}
    assert found == {1: "yy", 2: "xx"}
    assert len(language._words(pa.array([rows[1][1]]))[1].hash) == 4


def test_forward_backward_equals_all_paths():
    rng = np.random.default_rng(3)
    scores, move = rng.normal(size=(1, 4, 3)), rng.normal(size=(3, 3))
    weight = np.zeros((4, 3))
    for path in np.ndindex(3, 3, 3, 3):
        total = np.exp(sum(scores[0, t, k] for t, k in enumerate(path)) + sum(move[a, b] for a, b in zip(path, path[1:])))
        weight[range(4), path] += total
    found, _ = language.forward_backward(scores, move, np.array([4]))
    assert np.allclose(found[0], weight / weight.sum(1, keepdims=True))


def test_words_of_a_large_batch_take_little_memory():
    batch = pa.array([prose(seed, 1000) for seed in range(50)] * 40)
    assert batch.nbytes > 8_000_000
    words.words(*words.text_bytes(batch[:1]), words.SPACED)  # fills the tables that all batches share
    tracemalloc.start()
    for a, b in words.pieces(batch):
        words.distinct(*words.shingles(words.words(*words.text_bytes(batch[a:b]), words.SPACED), 3, b - a))
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 60_000_000


def test_large_sets_that_share_little_are_not_compared_whole(spark):
    # made-up shingle numbers: two sets with ten in common, two that differ in ten
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 20_000, dtype=np.uint64) << np.uint64(1)
    other = np.concatenate([base[:10], rng.integers(0, 1 << 63, 18_000, dtype=np.uint64) << np.uint64(1)])
    near = np.concatenate([base[10:], other[-10:]])
    sets = [np.unique(x) for x in (base, other, near, base[:900])]
    bitmaps = jaccard_join._bitmaps(np.repeat(np.arange(4), [len(x) for x in sets]), np.concatenate(sets), 4).to_pylist()
    pairs = [(bitmaps[0], bitmaps[b]) for b in (1, 2, 3)]
    found = spark.createDataFrame(pairs, "a array<long>, b array<long>").select(jaccard_join._slots_apart("a", "b")).collect()
    assert found[0][0] > 38_000 * 0.2  # too far apart for a similarity of 80 %
    assert found[1][0] <= 20
    assert found[2][0] <= 19_100


def test_empty_tables(spark):
    none = frame(spark, [])
    path = os.environ["TOKENIZER_DIR"]
    assert jaccard_join.similar_texts(none).count() == 0
    assert token_counts.token_counts(none, f"{path}/word_bpe_49k.json").count() == 0
    assert packing.pack(none, f"{path}/byte_bpe_50k.json").count() == 0
    assert decontamination.find_items(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert licenses.find_licenses(none, licenses.notices(spark)).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert language.label_languages(none, language.learn_languages(none)).count() == 0
    assert language.label_words(none, language.learn_languages(none)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_duplicates.near_duplicates(vectors).count() == 0
    model = toxicity.learn_toxicity(none, none.select("doc_id", F.col("n").alias("toxic")))
    assert toxicity.score_toxicity(none, model).count() == 0
