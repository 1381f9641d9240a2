"""Document fingerprints that tell which paragraphs differ between two versions.

A fingerprint is an invertible Bloom lookup sketch: every paragraph's digest
is added to three of its cells.  Subtracting two sketches cancels what the
versions share; a cell that then holds a single digest gives it away, and
taking that digest out of its other cells frees more.  A few cells thus
recover the differing paragraphs, however many are equal.  Where the
differences are too many, the failed sketch tells roughly how many there are,
and the digests are dealt to as many sketches as that takes, and so on until
all are recovered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxmart.llm.common import written
from fxmart.llm.repeated_lines import let

#: Cells in each of the three parts of a sketch; about 20 differing digests can be recovered from these.
PART_CELLS = 12
#: Passes of peeling; a sketch that needs more is retried larger.
PASSES = 10
#: Paragraphs end at a line feed, or at a blank after a sentence.
PARAGRAPH_END = r"[ \t\n](?<=\n|[.!?][ \t])"
#: Differing digests that each sketch of a retry should get; few sketches then fail again.
LOAD = 13
#: Most sketches that replace a failed one; those that still hold too much are retried in their turn.
MOST_PARTS = 64


def paragraph_digests(text: Column) -> Column:
    """Distinct digests of a text's paragraphs, which end at a line feed or after a sentence; none for null."""
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END), lambda p: p != "")
    return F.array_distinct(F.transform(parts, lambda p: F.xxhash64(p)))


def entries(cells: Column, level: int) -> Column:
    """Cell contents (``n``, ``key``, ``check``) with the places of their key in the three parts of a sketch of this level."""

    def placed(c: Column) -> Column:
        at = lambda h, part: F.pmod(F.shiftrightunsigned(h, 20 * part), F.lit(PART_CELLS)).cast("int")
        return let(F.xxhash64(c["key"], F.lit(level)), lambda h: F.struct(
            c["n"].alias("n"), c["key"].alias("key"), c["check"].alias("check"), *(at(h, part).alias(f"at{part}") for part in range(3))
        ))

    return F.transform(cells, placed)


def cell(n: Column, key: Column, check: Column) -> Column:
    return F.struct(n.cast("int").alias("n"), key.alias("key"), check.alias("check"))


def with_added(sketch: Column, contents: Column) -> Column:
    """A sketch with all ``contents`` added to their cells."""

    def part(k: int) -> Column:
        merged = lambda a, e: cell(a["n"] + e["n"], a["key"].bitwiseXOR(e["key"]), a["check"].bitwiseXOR(e["check"]))
        filled = lambda c, i: F.aggregate(F.filter(contents, lambda e: e[f"at{k}"] == i), c, merged)
        return F.transform(F.slice(sketch, k * PART_CELLS + 1, PART_CELLS), filled)

    return F.concat(*map(part, range(3)))


def sketch_of(digests: Column, level: int = 0) -> Column:
    """The sketch of an array of distinct digests."""
    empty = F.array_repeat(cell(F.lit(0), F.lit(0).cast("long"), F.lit(0)), 3 * PART_CELLS)
    contents = F.transform(digests, lambda d: cell(F.lit(1), d, F.hash(d)))
    return let(entries(contents, level), lambda e: with_added(empty, e))


def whole_hash(text: Column) -> Column:
    """Hash of a whole text; null is the empty text."""
    return F.hex(F.xxhash64(F.coalesce(text, F.lit(""))))


def fingerprint(whole: Column, sketch: Column) -> Column:
    """The sketch as text, after the hash of the whole text; so fingerprints are equal for equal texts only."""
    cells = F.transform(sketch, lambda c: F.concat_ws(".", c["n"].cast("string"), F.hex(c["key"]), F.right(F.hex(c["check"]), F.lit(8))))
    return F.concat_ws(":", whole, F.array_join(cells, ","))


def peeled(difference: Column, level: int) -> Column:
    """What a difference of two sketches gives away: digests ``only_a`` and ``only_b``, and the ``cells`` left."""
    none = F.array().cast("array<bigint>")
    alone = lambda c: (F.abs(c["n"]) == 1) & (c["check"] == F.hash(c["key"]))
    keys = lambda found, n: F.transform(F.filter(found, lambda c: c["n"] == n), lambda c: c["key"])

    def one_pass(state: Column, _: Column) -> Column:
        found = F.array_distinct(F.filter(state["cells"], alone))
        taken_out = lambda f: entries(F.transform(f, lambda c: cell(-c["n"], c["key"], c["check"])), level)
        return let(found, lambda f: F.when(F.size(f) == 0, state).otherwise(F.struct(
            let(taken_out(f), lambda e: with_added(state["cells"], e)).alias("cells"),
            F.concat(state["only_a"], keys(f, 1)).alias("only_a"),
            F.concat(state["only_b"], keys(f, -1)).alias("only_b"),
        )))

    start = F.struct(difference.alias("cells"), none.alias("only_a"), none.alias("only_b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(PASSES)), start, one_pass)


def differences(difference: Column) -> Column:
    """Estimated number of differing digests in a difference of two sketches, from the scatter of its counts."""
    total = lambda value: F.aggregate(difference, F.lit(0.0), lambda s, c: s + value(c["n"].cast("double"))) / 3
    return (total(lambda n: n * n) - F.pow(total(lambda n: n), F.lit(2)) / PART_CELLS) * PART_CELLS / (PART_CELLS - 1)


def compared(a: Column, b: Column, level: int = 0) -> Column:
    """How many digests each of two sketches alone has, ``only_a`` and ``only_b``.

    ``parts`` is null if all were recovered, else the number of sketches to retry with.
    """
    minus = lambda x, y: cell(x["n"] - y["n"], x["key"].bitwiseXOR(y["key"]), x["check"].bitwiseXOR(y["check"]))
    filled = lambda c: (c["n"] != 0) | (c["key"] != 0) | (c["check"] != 0)
    parts = lambda d: F.greatest(F.lit(2), F.least(F.lit(MOST_PARTS), F.ceil(differences(d) / LOAD).cast("int")))
    return let(F.zip_with(a, b, minus), lambda d: let(peeled(d, level), lambda found: F.struct(
        F.when(F.exists(found["cells"], filled), parts(d)).alias("parts"), F.size(found["only_a"]).alias("only_a"), F.size(found["only_b"]).alias("only_b")
    )))


def recovered_larger(failed: DataFrame, keys: list[str]) -> DataFrame:
    """Differing paragraphs of pairs whose single sketches could not be peeled.

    ``failed`` has ``keys``, the digests ``a`` and ``b``, and ``parts``, the
    number of sketches that they are dealt to, each as large as the first;
    those that fail are dealt on.  Returns ``keys``, ``only_a`` and ``only_b``.
    """
    done, rest, level = [], failed, 0
    while True:
        level += 1
        part = lambda c: F.filter(c, lambda d: F.pmod(F.xxhash64(F.lit(level), d), F.col("parts")) == F.col("part"))
        dealt = rest.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(*keys, part("a").alias("a"), part("b").alias("b"))
        found = compared(sketch_of(F.col("a"), level), sketch_of(F.col("b"), level), level)
        left = lambda c: F.when(F.col("found.parts").isNotNull(), F.col(c)).alias(c)
        tried = written(dealt.withColumn("found", found).select(*keys, "found.*", left("a"), left("b")), "peeled-sketches")
        done.append(tried.where("parts is null").select(*keys, "only_a", "only_b"))
        rest = tried.where("parts is not null").select(*keys, "a", "b", "parts")
        if rest.isEmpty():
            return reduce(DataFrame.union, done).groupBy(*keys).agg(F.sum("only_a").alias("only_a"), F.sum("only_b").alias("only_b"))


def differing_paragraphs(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """How many paragraphs differ between two versions, recovered from the difference of their sketches.

    ``pairs`` has the columns ``keys``, which name a pair, and the distinct
    digests ``a`` and ``b`` of its versions; null is no digest.  Pairs that
    differ too much for one sketch are retried with more.  Every digest takes
    part once at each level, so long texts take no more than their share.
    Returns ``keys``, ``only_a`` and ``only_b``, the numbers of digests that
    one version alone has; no pairs give no rows.
    """
    digests = pairs.select(*keys, *(F.coalesce(c, F.array().cast("array<bigint>")).alias(c) for c in ("a", "b")))
    tried = written(digests.withColumn("found", compared(sketch_of(F.col("a")), sketch_of(F.col("b")))), "compared-sketches")
    clean = tried.where("found.parts is null").select(*keys, *(F.col(f"found.{c}").cast("long").alias(c) for c in ("only_a", "only_b")))
    return clean.union(recovered_larger(tried.where("found.parts is not null").select(*keys, "a", "b", "found.parts"), keys))


def likeness(size_a: Column, size_b: Column, differing: Column) -> Column:
    """Share of the paragraphs of two versions that both have; 1 if neither has any."""
    return F.coalesce(F.try_divide((size_a + size_b - differing).cast("double"), size_a + size_b + differing), F.lit(1.0))
