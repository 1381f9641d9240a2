"""Corpus operators against brute force on small rows, odd ones included."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from fxmart.llm import mixing, near_documents, near_vectors, packing, personal_data, quality_rules, repeated_lines, repeated_passages, toxicity, url_rules
from fxmart.llm.components import connected_components

DOCS = "doc_id long, text string, n_words string, kept string, words string"


def docs(spark, texts):
    """Documents with the given texts and with extra columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts)], DOCS)


def prose(seed, n, vocabulary=5000):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))


ODD = [None, "", " \n\t ", "one", "same same", "same same", "é ü 😀", "x" * 50_000, "a\u00a0b c"]


def test_components_of_chains_stars_and_nothing(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 9)] + [(7, 7)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 109)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_personal_data_patterns_and_consistent_labels(spark):
    # Made-up addresses and numbers.
    text = "mail a.b@mail.example.com or x@y@z.org from 10.0.0.256 and 10.0.0.25, card 4539 1488 0343 6467, call +44 20 7946 0958 x"
    spans = personal_data.strict_spans(text)
    assert [(personal_data.KINDS[k], text[a:b]) for k, a, b in spans] == [
        ("email", "a.b@mail.example.com"), ("email", "y@z.org"), ("ip", "10.0.0.25"),
        ("card", "4539 1488 0343 6467"), ("phone", "+44 20 7946 0958"),
    ]
    twice = "call +44 20 7946 0958 today. Later call 020 7946 0958 again. Unrelated 555 000 111 222"
    many = [f"call +44 20 7946 {i:04d} now, or +44 20 7946 {i:04d}" for i in range(200)]
    rows = {r["doc_id"]: r for r in personal_data.personal_spans(docs(spark, [twice, *many, *ODD])).collect()}
    assert len(rows[0]["strict"]) == 1
    assert [twice[s["start"] : s["end"]] for s in rows[0]["spans"]] == ["+44 20 7946 0958", "020 7946 0958"]
    assert all(not rows[len(many) + 1 + i]["spans"] for i in range(len(ODD)))


def test_near_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    base = draw.standard_normal((300, 16))
    close = np.repeat(base[:1], 60, axis=0) + 0.05 * draw.standard_normal((60, 16))
    rows = np.concatenate([base, close, base[5:8], 2 * base[9:10]]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8, [float("inf")] + [1.0] * 15]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate([*rows.tolist(), *odd])], "vec_id long, embedding array<float>, n_links int")
    got = {r["vec_id"]: r for r in near_vectors.near_duplicate_vectors(table).collect()}
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    assert [got[i]["n_links"] for i in range(len(rows))] == (linked.sum(axis=1) - 1).tolist()
    assert all(got[len(rows) + i]["n_links"] == 0 and got[len(rows) + i]["kept"] for i in range(len(odd)))
    assert near_vectors.near_duplicate_vectors(table.limit(0)).count() == 0


def test_dense_cell_in_slices_counts_every_pair_once(spark):
    draw = np.random.default_rng(4)
    rows = (draw.standard_normal((1, 8)) + 0.02 * draw.standard_normal((90, 8))).astype(np.float32)
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows.tolist())], "id long, vector array<float>, copies long")
    found = near_vectors.linked(table, near_vectors.Projections.calibrated(90), slice_rows=20)
    assert {r["id"]: r["n"] for r in found.groupBy("id").agg({"n_links": "sum"}).toDF("id", "n").collect()} == dict.fromkeys(range(90), 89)


def test_text_statistics_equal_brute_force(spark):
    run = "a b c d e f g h"
    texts = [*ODD, f"{run} x {run}", f"{run} {run} {run}", "k " * 30, "x\n\nx\n y\n y\r\n#$ $", prose(1, 200)]
    got = {r["doc_id"]: r for r in quality_rules.text_statistics(docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        seen = Counter(runs)
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len({j for k, r in enumerate(runs) if seen[r] > 1 for j in range(k, k + 8)}),
        )
        assert tuple(got[i][1:6]) == expected


def test_decision_list_finds_the_planted_rule(spark):
    rows = [(float(i), *[0.1 * (i % 7)] * 7, i > 80 and i % 7 > 2, i % 3 > 0) for i in range(400)]
    table = spark.createDataFrame(rows, ", ".join(f"{n} double" for n in quality_rules.TESTED) + ", bad boolean, grow boolean")
    rules = quality_rules.learn_rules(table)
    caught = quality_rules.judged(table.withColumn("n_repeat_words", quality_rules.F.lit(0)), rules).where("rule is not null")
    assert caught.where("bad").count() >= 0.9 * table.where("bad").count()
    assert caught.where("not bad").count() <= 0.05 * table.count()


def test_decision_list_covers_every_kind_of_bad_text(spark):
    names = quality_rules.TESTED
    kinds = [(name, value) for value in (1.0, 0.0) for name in names][:12]
    usual = lambda i: {name: (0.4, 0.5, 0.6)[(i // 3 + k) % 3] for k, name in enumerate(names)}
    rows = [(*usual(i).values(), False, i % 3 > 0) for i in range(360)]
    rows += [(*(usual(i) | {name: value}).values(), True, i % 3 > 0) for name, value in kinds for i in range(30)]
    table = spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names) + ", bad boolean, grow boolean")
    rules = quality_rules.learn_rules(table)
    caught = quality_rules.judged(table.withColumn("n_repeat_words", quality_rules.F.lit(0)), rules).where("rule is not null")
    assert len(rules) > 8
    assert caught.where("bad").count() >= 0.95 * 360 and caught.where("not bad").count() <= 0.05 * 360


def test_repeated_passages_equal_brute_force(spark):
    shared = prose(2, 50)
    texts = [*ODD, prose(3, 100), prose(3, 100), f"{prose(4, 30)} {shared} {prose(5, 20)}", f"{shared}\n{prose(6, 40)}", "again " * 90, prose(7, 34), prose(7, 34)]
    got = {r["doc_id"]: r for r in repeated_passages.without_repeated_passages(docs(spark, texts)).collect()}
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[k : k + 35]) for w in words for k in range(len(w) - 34))
    for i, w in enumerate(words):
        gone = {j for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for j in range(k, k + 35)}
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept"]) == (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))


def test_repeated_lines_equal_brute_force(spark):
    line = "a line of more than twenty characters"
    near = [line, line[:9] + line[10:], line[:5] + "#" + line[6:], line + "!", line + "!?", "short", "shirt", "short", "", " ", ""]
    long = prose(8, 80)
    texts = [*ODD, "\n".join(near), f"{line}\n{long}\nnew", f"{long[:200]}{long[201:]}\nnew"]
    rows = repeated_lines.without_repeated_lines(docs(spark, texts)).collect()
    assert set(rows[0].asDict()) == {"doc_id", "text", "n_words", "kept", "words", "removed_lines"}
    got = {r["doc_id"]: r["text"] for r in rows}

    def one_edit(a, b):
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) < 2 and any(a[:k] == b[:k] and a[k + (len(a) == len(b)) :] == b[k + 1 :] for k in range(len(b)))

    earlier = []
    for i, text in enumerate(texts):
        kept = []
        for x in (text or "").split("\n"):
            if re.search(r"[^\x20\x09-\x0D]", x):
                again = any(x == y or min(len(x), len(y)) >= 20 and abs(len(x) - len(y)) < 2 and one_edit(x, y) for y in earlier)
                earlier.append(x)
                if again:
                    continue
            kept.append(x)
        assert got[i] == (None if text is None else "\n".join(kept))


def test_near_documents_group_copies_and_leave_others(spark):
    base = prose(9, 300).split()
    changed = [" ".join(["new" if j in (40 + i, 200 - i) else w for j, w in enumerate(base)]) for i in range(12)]
    texts = [*ODD, " ".join(base), *changed, "\n".join(base), prose(10, 300), " ".join(base[:150]) + " " + prose(11, 150)]
    got = {r["doc_id"]: r["class_id"] for r in near_documents.near_duplicate_documents(docs(spark, texts)).collect()}
    first = len(ODD)
    expected = {i: i for i in range(len(texts))} | {5: 4} | {i: first for i in range(first, first + 14)}
    assert got == expected


def test_near_documents_are_found_among_pages_of_one_template(spark):
    draw = random.Random(1)
    template = [f"w{draw.randrange(5000)}" for _ in range(400)][:320]
    pages = [template + [f"p{i}x{j}" for j in range(80)] for i in range(400)]
    copies = [[f"z{i}y{j}" if j in (50, 150, 330, 350, 370) else w for j, w in enumerate(page)] for i, page in enumerate(pages[:40])]
    got = {r["doc_id"]: r["class_id"] for r in near_documents.near_duplicate_documents(docs(spark, map(" ".join, pages + copies))).collect()}
    assert got == {i: i % 400 for i in range(440)}


def test_mixture_meets_targets_and_limits(spark):
    texts = [prose(i, 5 + i % 90) for i in range(3000)]
    rows = [(i, t, None if i % 7 == 0 else "big" if i % 3 else f"s{i % 5}") for i, t in enumerate(texts)] + [(9000, None, "big"), (9001, "", None)]
    sizes = mixing.sized(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    targets = mixing.source_targets(sizes, (5, 2, 1), 3)
    goal = {r["source_key"]: r for r in targets.collect()}
    size = {r["doc_id"]: r["size"] for r in sizes.collect()}
    assert sum(r["target"] for r in goal.values()) == pytest.approx(sum(size.values()))
    taken = Counter()
    by_source = Counter()
    for r in mixing.mixed_pieces(sizes, targets).collect():
        taken[r["doc_id"]] += r["words"]
        by_source[r["source_key"]] += r["words"]
    assert all(n <= 3 * size[i] for i, n in taken.items())
    assert all(by_source[k] == pytest.approx(r["target"], abs=200) and r["target"] <= 3 * r["source_size"] for k, r in goal.items())


def test_packing_places_every_word_once(spark):
    texts = [*ODD, *(prose(i, 1 + 37 * i % 900) for i in range(200)), "long " * 20_000]
    rows = packing.packed_documents(docs(spark, texts)).collect()
    placed = Counter()
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence"], 0)
        ends[r["sequence"]] = r["offset"] + r["words"]
        assert ends[r["sequence"]] <= r["length"] and r["length"] in packing.LENGTHS
        placed[r["doc_id"]] += r["words"]
    assert placed == {i: n for i, t in enumerate(texts) if (n := len(re.findall(r"[^\x20\x09-\x0D]+", t or "")))}
    assert sum(placed.values()) >= 0.9 * sum({r["sequence"]: r["length"] for r in rows}.values())


def test_url_rules_prefer_the_longest_and_learn_the_rest(spark):
    urls = ["http://A.Example.com/en/1", "x://www.example.com/en/", "http://foo.net/es/x?y", "http://foo.net", "no url", None, "", "a://com"]
    urls += [f"http://{'casino' if i % 4 == 0 else 'garden'}.{'example.com/en' if i % 4 == 0 else 'shop.com/de'}/{i}" for i in range(400)]
    urls += ["http://casino.example.org/en/7", "http://garden.shop.org/de/7"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judged_urls(pages).collect()}
    assert got[0] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert got[1] == ("www.example.com", "/en/", "www.example.com/en/", "allow")
    assert got[2] == ("foo.net", "/es/x", "net/es/", "block")
    assert [got[i] for i in (4, 5, 6, 7)] == [("", "", None, "allow")] * 3 + [("com", "", None, "allow")]
    assert [got[len(urls) - 2][3], got[len(urls) - 1][3]] == ["block", "allow"]


def test_url_rules_are_learned_when_most_urls_are_blocked(spark):
    urls = [f"http://casino{i % 9}.poker.example.com/en/{i}" for i in range(300)] + [f"http://garden.shop.com/de/{i}" for i in range(100)]
    urls += [f"http://tulip.net/fr/{i}" for i in range(100)]
    urls += ["http://poker.org/de/1", "http://tulip.net/de/1", "http://rose.net/en/1", "http://garden.org/fr/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in url_rules.judged_urls(pages).collect()}
    assert [got[i] for i in range(500, 504)] == ["block", "allow", "allow", "allow"]


def test_toxicity_is_right_on_held_out_texts(spark):
    draw = random.Random(5)
    labelled = [(i, f"{prose(i, 60)} {'vile' + draw.choice(['ness', 'ly', 'st', 'r']) if i % 8 == 0 else 'calm'}", int(i % 8 == 0)) for i in range(1600)]
    table = spark.createDataFrame(labelled, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(table.where("doc_id < 1200"))
    right = [(model.score(text) >= 0.3) == bool(toxic) for _, text, toxic in labelled[1200:]]
    assert sum(right) >= 0.97 * len(right)
    scores = [r["score"] for r in toxicity.toxicity_scores(docs(spark, ODD), model).collect()]
    assert len(scores) == len(ODD) and all(0 <= s < 0.3 for s in scores)
    assert toxicity.train_toxicity(table.where("toxic = 0")).score("anything") < 0.3


def test_pipeline_drops_what_counts_as_toxic(spark, tiny, monkeypatch):
    scores = spark.createDataFrame([(0, 0.29), (1, 0.3), (2, 0.4), (3, 0.6)], "doc_id long, score double")
    monkeypatch.setattr(corpus_pipeline, "model_of", lambda *_: None)
    monkeypatch.setattr(corpus_pipeline, "toxicity_scores", lambda *_: scores)
    assert [r["doc_id"] for r in corpus_pipeline.drop_toxic(spark, docs(spark, ["a", "b", "c", "d"]), tiny).collect()] == [0]


def test_packing_costs_no_more_than_any_single_length():
    draw = random.Random(3)
    for low, high in ((520, 700), (1, 400), (900, 5000), (2000, 2100), (1, 8192)):
        sizes = np.array([draw.randint(low, high) for _ in range(800)])
        bins, _, length = packing.pack(sizes)
        total = sum(map(packing.training_cost, length.tolist()))
        assert (np.bincount(bins, sizes) <= length).all()
        for single in (n for n in packing.LENGTHS if n >= high):
            alone = packing.pack(sizes, (single,))[2]
            assert total <= len(alone) * packing.training_cost(single)


def test_blocks_are_drawn_in_a_random_order_of_their_own(spark):
    sizes = [1, 2, 3, 56, 62, 90, 1000]
    targets = spark.createDataFrame([(f"={n}{twin}", n * 10, n * 20.0) for n in sizes for twin in "ab"], "source_key string, source_size long, target double")
    drawn = {}
    for r in mixing.drawn_slots(targets, block_words=10, shard_slots=100, seed=3).orderBy("slot").collect():
        drawn.setdefault(r["source_key"], []).append(r["block"])
    for n in sizes:
        a, b = drawn[f"={n}a"], drawn[f"={n}b"]
        # Every block comes once before any comes again.
        assert sorted(a[:n]) == sorted(a[n:]) == sorted(b[:n]) == list(range(n))
        if n > 50:
            steps = Counter((y - x) % n for x, y in itertools.pairwise(a[:n]))
            assert a != b and max(steps.values()) < 8


def test_mixed_and_packed_texts_can_be_traced(spark):
    texts = [f"d{i} " + prose(i, 30 + 700 * (i % 6)) for i in range(40)]
    rows = [(i, t, f"s{i % 3}", 1, 2) for i, t in enumerate(texts)] + [(90, None, None, 1, 2), (91, "", "s1", 1, 2)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, _words int, piece int")
    mix = near_documents.written(mixing.mixed_documents(table), "mix")
    assert mix.columns == table.columns
    pieces = [(r["doc_id"], r["text"]) for r in mix.collect()]
    assert all(" ".join(t.split()) in " ".join(texts[i].split()) for i, t in pieces)
    packed = corpus_pipeline.pack_sequences(spark, mix, "").collect()
    sequences = {}
    for r in sorted(packed, key=lambda r: (r["sequence"], r["offset"])):
        words = sequences.setdefault(r["sequence"], [])
        assert len(words) == r["offset"] and len(r["text"].split()) == r["words"]
        words += r["text"].split()
        assert len(words) <= r["length"]
    assert Counter(w for words in sequences.values() for w in words) == Counter(w for _, t in pieces for w in t.split())
