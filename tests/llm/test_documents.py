"""Operators on documents, vectors and archives against brute force and planted cases."""

import os
import random
import re
import threading
from collections import Counter, defaultdict
from contextlib import contextmanager, suppress
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import xxhash

from quarry.llm import components, embeddings, fixity, language_model, licences, quality_rules, simhash
from quarry.workspace import checkpoint_root

WORDS = "the of and to in is that for it as was with be by on not he his but at are this have from".split()


def prose(draw, words):
    """An invented text of common words in short sentences."""
    lines = []
    while words > 0:
        size = min(words, draw.randint(6, 14))
        lines.append(" ".join(draw.choices(WORDS, k=size)).capitalize() + ".")
        words -= size
    return "\n".join(lines)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 2), (200, 201), (201, 200)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)} | {200: 200, 201: 200}


def test_fingerprints_and_links_match_brute_force(spark):
    draw = random.Random(3)
    texts = [prose(draw, 60) for _ in range(40)]
    texts += [t.replace(".", " .", 1) for t in texts[:15]] + texts[:5] + [None, "", " \n", "One", "one two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS fp", "2 AS node")
    got = {r.id: r for r in simhash.near_duplicates(docs).collect()}
    prints = []
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
        assert got[i].fp % 2**64 == prints[i]
    component = list(range(len(texts)))
    for _ in texts:
        component = [min(c for c, q in zip(component, prints) if (p ^ q).bit_count() <= 3) for p in prints]
    assert [got[i].component for i in range(len(texts))] == component
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("rows", [10, 10**6, 10**10])
def test_probe_thresholds_cover_the_distance(rows):
    sample = np.random.default_rng(1).integers(0, 2**63, 500).astype(np.uint64)
    plan = simhash.probe_plan(sample, rows, 3)
    assert sum(t + 1 for _, t in plan) == 4
    bits = [b for group, _ in plan for b in group]
    assert len(bits) == len(set(bits))


def test_vector_links_match_brute_force(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 16))
    vectors = (centres[draw.integers(0, 12, 150)] + draw.normal(size=(150, 16)) * 0.35).tolist()
    vectors += [vectors[0], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, None, [1.0], []]
    rows = [(i, v, None if i % 29 == 28 else i % 3) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.id: (r.n_links, r.component) for r in embeddings.near_duplicate_vectors(frame, 0.93).collect()}

    def linked(a, b):
        if a[0] == b[0] or a[2] is None or a[2] != b[2] or not a[1] or not b[1] or len(a[1]) != len(b[1]):
            return False
        x, y = np.array(a[1], float), np.array(b[1], float)
        return bool(np.isfinite(x).all() and np.isfinite(y).all() and x.any() and y.any()) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93

    near = [[b[0] for b in rows if linked(a, b)] for a in rows]
    component = list(range(len(rows)))
    for _ in rows:
        component = [min([component[i], *(component[j] for j in near[i])]) for i in range(len(rows))]
    assert got == {i: (len(near[i]), component[i]) for i in range(len(rows))}


def test_vectors_at_the_threshold_are_computed_in_full(spark, monkeypatch):
    """Links whose cosine lies closer to the threshold than int8 values can tell, over many tiles."""
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 16)
    draw = np.random.default_rng(4)
    base = draw.standard_normal(32)
    base /= np.linalg.norm(base)
    side = draw.standard_normal((60, 32))
    side -= np.outer(side @ base, base)
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    cosine = 0.93 + draw.uniform(-1e-3, 1e-3, 60)
    vectors = np.vstack([base, cosine[:, None] * base + np.sqrt(1 - cosine**2)[:, None] * side, side[:5]])
    frame = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label string")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.93
    np.fill_diagonal(linked, False)
    _, values, scale, rest = embeddings.quantised(vectors)
    sure, unsure = embeddings.decided_pairs(values, scale, rest, 0.93)
    assert unsure[0].sum() > 50 and not (sure & ~linked & ~np.eye(len(vectors), dtype=bool)).any() and not (linked & ~sure & ~unsure).any()
    got = {r.id: (r.n_links, r.component) for r in embeddings.near_duplicate_vectors(frame, 0.93).collect()}
    component = np.arange(len(vectors))
    for _ in vectors:
        component = np.array([min(component[i], *component[linked[i]], len(vectors)) for i in range(len(vectors))])
    assert got == {i: (int(linked[i].sum()), int(component[i])) for i in range(len(vectors))}


def test_text_statistics_and_line_labels(spark):
    draw = random.Random(5)
    # Made-up boilerplate: lines of menu entries and marked words.
    junk = lambda: "\n".join(" | ".join(draw.choices(WORDS, k=8)) + " $$$" for _ in range(9))
    rows = [(i, prose(draw, 120) if i % 3 else junk(), int(i % 3 > 0)) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    field = quality_rules.train_line_field(docs.select("doc_id", "text"), docs.select("doc_id", "quality"), "doc_id", "text", "quality")
    fresh = [(1000 + i, prose(draw, 200)) for i in range(20)] + [(2000 + i, junk()) for i in range(20)]
    odd = [(1, None), (2, ""), (3, "a b c\na b c\n\na b c\n# é&"), (4, "word " * 60)]
    got = {r.id: r for r in quality_rules.assess(spark.createDataFrame(fresh + odd, "doc_id long, text string"), field).collect()}
    assert all(got[i].kept == (i < 2000) for i, _ in fresh)
    assert (got[3].n_words, got[3].word_chars, got[3].n_symbols, got[3].n_dup_lines, got[3].n_repeat_words) == (11, 12, 2, 2, 9)
    assert got[1].base_failed and got[2].base_failed and got[4].base_failed and got[4].n_repeat_words == 60


def test_perplexity_tells_prose_from_noise(spark):
    draw = random.Random(6)
    noise = lambda: "".join(draw.choices("qxzjkvw%$#", k=300))
    rows = [(i, prose(draw, 80), "en", 1) for i in range(200)] + [(500 + i, noise(), "en", 0) for i in range(20)]
    rows += [(900, None, "en", None), (901, "", None, None), (902, prose(draw, 80), None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    got = {r.id: r.kept for r in language_model.classify(docs.drop("quality"), docs.select("doc_id", "quality")).collect()}
    assert sum(got[i] for i in range(200)) >= 196 and not any(got[500 + i] for i in range(20))
    assert (got[900], got[901], got[902]) == (False, False, True)


def test_threshold_is_reached_by_a_trusted_text(spark):
    draw = random.Random(7)
    docs = spark.createDataFrame([(i, prose(draw, 80), "en", 1) for i in range(200)], "doc_id long, text string, lang string, quality int")
    got = language_model.classify(docs.drop("quality"), docs.select("doc_id", "quality")).collect()
    assert got[0].threshold in {r.perplexity for r in got}


def test_perplexity_tells_word_order(spark):
    draw = random.Random(8)
    # Made-up sentences, and the same words in any order.
    sentences = [draw.choices(WORDS, k=12) for _ in range(30)]
    text = lambda: [w for s in draw.choices(sentences, k=12) for w in s]
    mixed = lambda words: draw.sample(words, len(words))
    rows = [(i, " ".join(text()), "en", 1) for i in range(200)] + [(500 + i, " ".join(mixed(text())), "en", 0) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    got = {r.id: r.kept for r in language_model.classify(docs.drop("quality"), docs.select("doc_id", "quality")).collect()}
    assert sum(got[i] for i in range(200)) >= 196 and not any(got[500 + i] for i in range(20))


def test_model_takes_little_disk_while_it_is_made(spark, monkeypatch):
    draw = random.Random(10)
    # Made-up words, so that nearly every trigram is new.
    words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(20_000)]
    rows = [(i, " ".join(draw.choices(words, k=1000)), "en", int(i % 3 == 0)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int").repartition(4).localCheckpoint()
    monkeypatch.setattr(language_model, "PART_BYTES", 2_000_000)
    folders = list(spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString())
    used = lambda: sum(f.stat().st_size for folder in folders for f in Path(folder).rglob("shuffle_*.data") if f.exists())
    before, most = used(), [0]
    write = language_model.shuffles_removed

    @contextmanager
    def measured(session):
        with write(session):
            done = threading.Event()

            def watch():
                while not done.wait(0.02):
                    with suppress(OSError):
                        most[0] = max(most[0], used() - before)

            watcher = threading.Thread(target=watch)
            watcher.start()
            try:
                yield
            finally:
                done.set()
                watcher.join()

    monkeypatch.setattr(language_model, "shuffles_removed", measured)
    assert language_model.classify(docs.drop("quality"), docs.select("doc_id", "quality")).count() == 900
    assert most[0] < sum(len(r[1]) for r in rows)


def test_perplexities_in_rounds_leave_only_results_on_disk(spark, monkeypatch):
    draw = random.Random(9)
    docs = spark.createDataFrame([(i, prose(draw, 400), "en", 1) for i in range(200)], "doc_id long, text string, lang string, quality int")
    classified = lambda: {r.id: r for r in language_model.classify(docs.drop("quality"), docs.select("doc_id", "quality")).collect()}
    root = checkpoint_root(spark)
    used = lambda: sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(root) for f in files)
    whole, before = classified(), used()
    monkeypatch.setattr(language_model, "PART_BYTES", 150_000)
    in_rounds = classified()
    assert used() - before < sum(len(r.text) for r in docs.collect()) / 4
    assert all(np.isclose(in_rounds[i].perplexity, r.perplexity) and in_rounds[i].kept == r.kept for i, r in whole.items())


def test_model_counted_in_parts_holds_each_gram_once(spark, monkeypatch):
    draw = random.Random(14)
    texts = [(bytearray(prose(draw, 300).encode()),) for _ in range(60)]
    monkeypatch.setattr(language_model, "PART_BYTES", 20_000)
    model = language_model.fit_model(spark.createDataFrame(texts, "text binary"))
    grams = spark.table(model.table).toArrow()
    for words in (1, 2, 3):
        rows = grams.filter(pc.equal(grams["words"], words)).to_pylist()
        keys = np.concatenate([language_model._unpacked_keys(r["keys"], r["size"]) for r in rows])
        assert len(keys) and len(np.unique(keys)) == len(keys)


def test_answers_are_much_smaller_than_questions(spark):
    draw = random.Random(12)
    words = [f"w{i}" for i in range(5000)]
    texts = [" ".join(draw.choices(words, [1 / (i + 1) for i in range(5000)], k=300)).encode() for _ in range(400)]
    model = language_model.fit_model(spark.createDataFrame([(bytearray(t),) for t in texts[:200]], "text binary"))
    grams = spark.table(model.table).toArrow()
    asked = language_model._ask(model.shards)(pa.table({"slice": pa.array([0] * 200, pa.int64()), "text": pa.array(texts[200:], pa.binary())}))
    shards = [[t.filter(pc.equal(t["shard"], s)) for t in (asked, grams)] for s in range(model.shards)]
    answered = pa.concat_tables([language_model._answer(*tables) for tables in shards])
    size = lambda column: sum(map(len, column.to_pylist()))
    assert answered["size"].to_pylist() == asked["size"].to_pylist() and size(answered["found"]) < 0.3 * size(asked["keys"])


def test_word_probabilities_sum_to_one(spark):
    trusted = ["the cat sat on the mat, the end", "a hat", "猫 the cat"]
    model = language_model.fit_model(spark.createDataFrame([(bytearray(t.encode()),) for t in trusted], "text binary"))
    words = sorted({w for t in trusted for w in re.findall(r"\w+|,", t)}) + ["unseen"]
    starts = ["", "the ", "the cat ", "unseen the "]
    rows = [(i, bytearray((s + w).encode())) for i, (s, w) in enumerate((s, w) for s in starts for w in ["", *words])]
    found = {r.id: r.perplexity for r in language_model.perplexities(spark.createDataFrame(rows, "id long, text binary"), model).collect()}
    for k, start in enumerate(starts):
        first, *rest = (found[k * (len(words) + 1) + i] for i in range(len(words) + 1))
        size = len(start.split())
        assert np.isclose(sum(p ** -(size + 1) for p in rest), first**-size if size else 1)


def test_perplexity_matches_a_plain_model(spark):
    """Interpolated modified Kneser-Ney over word trigrams, counted and evaluated word by word."""
    draw = random.Random(9)
    words = [f"w{i}" for i in range(1500)]
    text = lambda: draw.choices(words, [(i + 1) ** -1.5 for i in range(1500)], k=draw.randint(1, 60))
    trusted, others = [text() for _ in range(150)], [text() for _ in range(20)] + [["w0", "unseen", "w1", "w2"], ["unseen"]]
    grams = lambda ws: list(zip(["", "", *ws], ["", *ws], ws))
    three = Counter(g for t in trusted for g in grams(t))
    two = Counter(g[1:] for g in three)
    counts = [Counter(g[1:] for g in two), two, three]

    of_count = [Counter(found.values()) for found in counts]

    def discount(count, order):
        n, k = of_count[order], min(count, 3)
        return k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]

    after = [defaultdict(list) for _ in counts]
    for order, found in enumerate(counts):
        for gram, count in found.items():
            after[order][gram[:-1]].append((count, discount(count, order)))

    def probability(gram):
        if not gram:
            return 1 / (len(counts[0]) + 1)
        lower, order = probability(gram[1:]), len(gram) - 1
        following = after[order].get(gram[:-1])
        if not following:
            return lower
        count = counts[order][gram]
        own = count - discount(count, order) if count else 0
        return (own + sum(d for _, d in following) * lower) / sum(c for c, _ in following)

    model = language_model.fit_model(spark.createDataFrame([(bytearray(" ".join(t).encode()),) for t in trusted], "text binary"))
    rows = spark.createDataFrame([(i, bytearray(" ".join(t).encode())) for i, t in enumerate(others)], "id long, text binary")
    found = {r.id: r.perplexity for r in language_model.perplexities(rows, model).collect()}
    for i, ws in enumerate(others):
        assert np.isclose(found[i], np.exp(-np.mean([np.log(probability(g)) for g in grams(ws)])), rtol=1e-4)


def test_line_labels_are_the_best_of_all_labelings():
    draw = np.random.default_rng(2)
    for lines in [0, *range(1, 9)] * 4:
        field = quality_rules.LineField(draw.standard_normal(len(quality_rules.FEATURES)), 2 * draw.standard_normal((2, 2)))
        features = draw.integers(0, 1 << len(quality_rules.FEATURES), lines)
        scores = quality_rules.unpacked(features) @ field.weights
        total = lambda labels: sum(s for s, l in zip(scores, labels) if l) + sum(field.change[a, b] for a, b in pairwise(labels))
        best = max(product([0, 1], repeat=lines), key=total)
        assert field.content(features).astype(int).tolist() == list(best)


def test_licences_are_found_and_inherited(spark):
    rows = [
        (1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c/x.txt", "some words"), (3, "a/b/LICENSE", "Licensed under CC BY-NC 4.0"),
        (4, "a/y.txt", "words\nLicensed under the Apache License, Version 2.0.\nmore"), (5, "z.txt", None), (6, None, "the licence of this license"),
        (7, "ab/x.txt", ""),
    ]
    got = {r.id: (r.licence, r.found_in) for r in licences.scan(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert got == {
        1: ("MIT", "a/LICENSE"), 2: ("CC-BY-NC-4.0", "a/b/LICENSE"), 3: ("CC-BY-NC-4.0", "a/b/LICENSE"), 4: ("Apache-2.0", "a/y.txt"),
        5: (None, None), 6: (None, None), 7: (None, None),
    }


def test_notices_are_found_inside_lines_and_across_them(spark):
    texts = [
        "We wrote this library last year. Released under the MIT License. Patches are welcome at any time.",
        "# Licensed under the Apache\n# License, Version\n# 2.0\nimport os",
        "license " * 3000,
    ]
    files = spark.createDataFrame([(i, f"{i}.txt", t) for i, t in enumerate(texts)], "doc_id long, path string, text string")
    assert {r.id: r.licence for r in licences.scan(files).collect()} == {0: "MIT", 1: "Apache-2.0", 2: None}


def test_full_licences_are_told_apart_and_unknown_ones_stop_inheritance(spark):
    texts = licences.full_texts()
    rows = [(i, f"{name}/LICENSE", "Copyright (c) 2020 Some Author\n\n" + text) for i, (name, text) in enumerate(sorted(texts.items()))]
    rows += [(100 + i, f"h{i}.c", "/* " + text.replace(" the ", "\n * the ") + " */\nint x;") for i, text in enumerate(licences.HEADERS.values())]
    # Made up: a licence of the same wording but another name.
    rows += [(99, "AGPL/COPYING", texts["GPL-3.0"].replace("GNU General", "GNU Affero General"))]
    rows += [(200, "MIT/sub/LICENSE", "You may read this on Sundays only."), (201, "MIT/sub/x.c", "int x;"), (202, "MIT/x.c", "int x;")]
    got = {r.id: r.licence for r in licences.scan(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert got == dict(enumerate(sorted(texts))) | {100 + i: n for i, n in enumerate(licences.HEADERS)} | {99: "AGPL-3.0", 200: "unknown", 201: "unknown", 202: "MIT"}


def test_licence_files_of_any_name_and_pasted_licences(spark):
    texts = licences.full_texts()
    rows = [
        (1, "a/LICENSE-MIT", texts["MIT"]), (2, "a/LICENSE-APACHE", texts["Apache-2.0"]), (3, "a/x.rs", "fn"), (4, "b/COPYING.LESSER", texts["LGPL-3.0"]),
        (5, "b/x.c", ""), (6, "c/README.md", "words of our own " * 200 + texts["LGPL-3.0"] + " more words" * 300), (7, "d/licence.py", "import os"),
        (8, "d/x.py", None), (9, "e/LICENCE.rst", "Released under the MIT License"), (9, "e/LICENCE.rst", "Released under the MIT License"), (10, "e/x", "x"),
    ]
    files = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, path string, text string, licence string, id int")
    found = licences.scan(files).collect()
    assert len(found) == len(rows) and {r.id: r.licence for r in found} == {
        1: "MIT", 2: "Apache-2.0", 3: "Apache-2.0 OR MIT", 4: "LGPL-3.0", 5: "LGPL-3.0", 6: "LGPL-3.0", 7: None, 8: None, 9: "MIT", 10: "MIT",
    }
    assert licences.scan(files.limit(0)).count() == 0


def test_cosines_match_a_direct_calculation(spark):
    draw = random.Random(9)
    notice = licences.terms_of(licences.NOTICES["MPL-2.0"].encode())
    texts = [" ".join(t.decode() for t in (draw.sample(notice, 14) + [b"zyx"] * draw.randint(0, 3))) for _ in range(20)] + [licences.NOTICES["MPL-2.0"]]
    files = spark.createDataFrame([(i, f"{i}.txt", t) for i, t in enumerate(texts)], "doc_id long, path string, text string")
    split = [licences.terms_of(t.encode()) for t in texts]
    # A term that no licence has counts as the rarest.
    rarity = lambda term: 1 + np.log((1 + len(texts)) / (1 + sum(term in t for t in split) * (term != b"zyx")))

    def cosine(a, b):
        weights = [{t: x.count(t) * rarity(t) for t in x} for x in (a, b)]
        return sum(weights[0][t] * weights[1].get(t, 0) for t in weights[0]) / np.prod([np.sqrt(sum(v * v for v in w.values())) for w in weights])

    for row in licences.scan(files).collect():
        passages = [split[row.id][i : i + len(notice)] for i in range(max(1, len(split[row.id]) - len(notice) + 1))]
        best = max(cosine(notice, p) for p in passages)
        assert row.licence == ("MPL-2.0" if best >= 0.8 else None) and (row.cosine is None or np.isclose(row.cosine, best))


def test_audit_finds_exactly_the_damaged_records(spark):
    rows = [(f"f{i % 3}", 40_000 * i, i, bytearray(b"record %d" % i)) for i in range(300)] + [(None, None, 999, None)]
    # The second copy is damaged on purpose: one record changed, one lost and one added.
    copy = [r for r in rows if r[2] != 50]
    copy[120] = (*copy[120][:3], bytearray(b"bad"))
    copy.append(("new", 0, 1000, bytearray(b"x")))
    schema = "file string, offset long, record_id long, record binary"
    primary, replica = spark.createDataFrame(rows + rows[:2], schema), spark.createDataFrame(copy, schema)
    assert {(r.record_id, r.fault) for r in fixity.audit(primary, replica).collect()} == {(50, "missing"), (copy[120][2], "changed"), (1000, "added")}
    assert fixity.audit(primary, primary).count() == 0 and fixity.audit(primary.limit(0), primary.limit(0)).count() == 0
