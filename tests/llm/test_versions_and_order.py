"""Fill-in-the-middle texts, the dataset manifest and fingerprints against plain Python, on small and odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fxmart.llm import fill_in_middle, fingerprints, manifest
from fxmart.llm.common import written

ODD = [None, "", " \n\t ", "one", "same same", "same same", "é ü 😀 ", "x" * 50_000, "a b c", "holds <S> itself", "wo rd " * 9000]
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def rearranged(doc_id, text, seed=42):
    """Units, form, output and lengths of one text, in plain Python."""
    text = text or ""
    units = UNIT.findall(text)
    h = sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[k : k + 8], 16) for k in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return len(units), "plain", text, None, None
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    if h4 % 100 < 80:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_fill_in_middle_equals_plain_python(spark):
    rows = [(i, t, "x", 7) for i, t in enumerate(ODD * 6)] + [(3, "one", "x", 7)] * 2 + [(5, "again again", None, None)] * 2
    table = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    pieces = fill_in_middle.output_pieces(table)
    sha = lambda t: sha256((t or "").encode()).hexdigest()
    expected = Counter()
    for doc_id, text, *_ in rows:
        n, form, out, prefix, middle = rearranged(doc_id, text)
        expected[doc_id, n, form, prefix, middle, sha(out), sha(text)] += 1
    assert Counter(map(tuple, fill_in_middle.assembled_digests(pieces).collect())) == expected
    assert {form for _, _, form, *_ in expected} == {"plain", "spm", "psm"}
    texts = Counter(map(tuple, fill_in_middle.rearranged_documents(table).collect()))
    assert texts == Counter((i, rearranged(i, t)[1], rearranged(i, t)[2]) for i, t, *_ in rows)
    assert fill_in_middle.assembled_digests(fill_in_middle.output_pieces(table.limit(0))).count() == 0


def test_fill_in_middle_without_an_id(spark):
    table = spark.createDataFrame([(None, "some words"), (2**60 + 1, "more words")], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in fill_in_middle.assembled_digests(fill_in_middle.output_pieces(table)).collect()}
    assert set(rows) == {None, 2**60 + 1}
    assert rows[2**60 + 1]["output_sha256"] == sha256(rearranged(2**60 + 1, "more words")[2].encode()).hexdigest()


def joined_hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return joined_hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([joined_hash(*found[-1][k : k + 3]) for k in range(0, len(found[-1]), 3)])
    return found


def way_up(tree, at, node):
    """Siblings from a node to the root of its tree, and the root that follows from it."""
    siblings = []
    for level in tree[:-1]:
        first, place = at // 3 * 3, at % 3
        run = level[first : first + 3]
        siblings += run[:place] + run[place + 1 :]
        node, at = joined_hash(*run[:place], node, *run[place + 1 :]), at // 3
    return siblings, node


@pytest.mark.parametrize("sources", [[None, "", "big", "big", "big", "ä", "z"], ["only"], [f"s{i}" for i in range(11)], [f"s{i}" for i in range(30)]])
def test_manifest_equals_plain_python(spark, sources):
    rows = [(i * 7, t, sources[i % len(sources)], None if i % 5 else "en", i, "other") for i, t in enumerate(ODD * 5)]
    rows.append(rows[4])
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long, root string")
    changed = {i: "changed" for i in range(0, 400, 21)}
    altered = F.when(F.col("doc_id") % 21 == 0, F.lit("changed"))
    trees, expected = {}, Counter()
    values = lambda r, text: leaf((r[0], r[2], r[3], r[4], text))
    for r in rows:
        trees.setdefault(r[2], []).append((r[0], values(r, r[1]), values(r, changed.get(r[0], r[1]))))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: levels([h for _, h, _ in sorted(trees[s])]) for s in order}
    top = levels([built[s][-1][0] for s in order])
    for k, source in enumerate(order):
        for at, (doc_id, stored, checked) in enumerate(sorted(trees[source])):
            below, subroot = way_up(built[source], at, checked)
            above, root = way_up(top, k, subroot)
            expected[doc_id, stored, built[source][-1][0], top[-1][0], "".join(below + above), root, root == top[-1][0]] += 1
    assert Counter(map(tuple, manifest.checked_manifest(table, altered).collect())) == expected
    assert manifest.checked_manifest(table.limit(0), altered).count() == 0


def test_manifest_climbs_from_groups_of_leaves(spark, monkeypatch):
    """Trees over more leaves and more sources than one group holds; only groups climb."""
    sizes = {}

    def counted(rows, label):
        found = written(rows, label)
        sizes[label] = found.count()
        return found

    monkeypatch.setattr(manifest, "written", counted)
    rows = [(i, f"text {i}", "large" if i < 800 else f"small {i:04}", None, i) for i in range(1100)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    altered = F.when(F.col("doc_id") % 10 == 0, F.lit("changed"))
    hashes = [leaf((i, source, lang, n, text)) for i, text, source, lang, n in rows]
    large = levels(hashes[:800])
    top = levels([large[-1][0], *hashes[800:]])
    expected = {}
    for i, text, source, lang, n in rows:
        checked = leaf((i, source, lang, n, "changed")) if i % 10 == 0 else hashes[i]
        below, subroot = way_up(large, i, checked) if i < 800 else ([], checked)
        above, root = way_up(top, max(0, i - 799), subroot)
        expected[i] = (hashes[i], large[-1][0] if i < 800 else hashes[i], top[-1][0], "".join(below + above), root, i % 10 != 0)
    assert {r[0]: tuple(r)[1:] for r in manifest.checked_manifest(table, altered).collect()} == expected
    assert sizes["climb"] == 4 + 300


def test_manifest_of_one_row(spark):
    table = spark.createDataFrame([(1, None, None, None, None)], "doc_id long, text string, source string, lang string, n_chars long")
    row = manifest.checked_manifest(table, F.lit(None).cast("string")).first()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] == leaf((1, None, None, None, None))
    assert row["proof"] == "" and row["verified"]


def test_sketches_recover_every_difference(spark):
    draw = random.Random(2)
    pairs = []
    for i, (shared, only_a, only_b) in enumerate([(0, 0, 0), (500, 3, 4), (0, 700, 900), (10, 1, 0), (40, 30, 30), (3, 0, 5000)] * 5):
        both = [draw.getrandbits(63) for _ in range(shared)]
        a, b = ([draw.getrandbits(63) for _ in range(n)] for n in (only_a, only_b))
        pairs.append((i, both + a, b + both, only_a, only_b, 9))
    pairs.append((99, None, [5], 0, 1, 9))
    table = spark.createDataFrame(pairs, "pair long, a array<long>, b array<long>, n_a long, n_b long, clean int")
    found = {r["pair"]: (r["only_a"], r["only_b"]) for r in fingerprints.differing_paragraphs(table, ["pair"]).collect()}
    assert found == {i: (n_a, n_b) for i, _, _, n_a, n_b, _ in pairs}
    assert fingerprints.differing_paragraphs(table.limit(0), ["pair"]).count() == 0


def test_fingerprints_are_equal_for_equal_texts_only(spark):
    texts = [*ODD, "One. Two.\nThree", "Two. One.\nThree", "One. Two.\nThree"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    digests = fingerprints.paragraph_digests(F.col("text"))
    made = written(table.select("doc_id", fingerprints.fingerprint(fingerprints.whole_hash(F.col("text")), fingerprints.sketch_of(digests)).alias("f"), F.size(digests).alias("n")), "fingerprints")
    got = {r["doc_id"]: r for r in made.collect()}
    for i, x in enumerate(texts):
        assert got[i]["n"] == len({p for p in re.split(r"\n|(?<=[.!?])[ \t]", x or "") if p})
        assert all((got[i]["f"] == got[j]["f"]) == ((x or "") == (y or "")) for j, y in enumerate(texts))
