"""Repeated lines of a corpus, exact or within one character edit, by deletion neighbourhoods.

A line of n characters is a neighbour of each text that it becomes by
deleting one character, and of itself with a gap at any place.  Two lines are
within one edit exactly if they share such a variant with its place, so an
equi-join on hashed variants finds them.  Only lines that agree with another
one outside half of their length, then outside one short piece, emit the
variants of that piece; by the pigeonhole principle no pair is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart.llm.common import repeated, table, written

#: Shorter lines match exactly only: one edit makes another word of them.
LEAST_CHARS = 20
#: Length of a piece, and the most pieces that a very long line is cut into.
PIECE_CHARS, MOST_PIECES = 32, 1024


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def frames(line: Column, pieces) -> Column:
    """Hashes of a line without each of its pieces, for the variant lengths that it can have.

    A variant is as long as the line (a gap) or one shorter (a deletion).
    Its pieces, ``pieces(size)`` of them, are measured on the variant's
    length, so that lines of neighbouring lengths meet.  Returns structs of
    ``key``, ``size`` (of the variant), ``low`` and ``high`` (the piece).
    """

    def frame(size: Column, j: Column) -> Column:
        low, high = F.floor(size * j / pieces(size)).cast("int"), F.floor(size * (j + 1) / pieces(size)).cast("int")
        outside = F.xxhash64(size, j, F.left(line, low), F.right(line, size - high))
        return F.struct(outside.alias("key"), size.alias("size"), low.alias("low"), high.alias("high"))

    sizes = F.array(F.char_length(line), F.char_length(line) - 1)
    return F.flatten(F.transform(sizes, lambda size: F.transform(F.sequence(F.lit(0), pieces(size) - 1), lambda j: frame(size, j))))


def variants(line: Column, frame: Column) -> Column:
    """Hashed variants of one piece: a gap at each place, or the character after it deleted."""
    middle = F.substring(line, frame["low"] + 1, F.char_length(line) - frame["size"] + frame["high"] - frame["low"])
    gone = F.char_length(line) - frame["size"]
    places = F.sequence(F.lit(0), frame["high"] - frame["low"])
    return let(middle, lambda m: F.transform(places, lambda i: F.xxhash64(frame["key"], i, F.left(m, i), F.substring(m, i + gone + 1, F.char_length(m)))))


def repeated_line_places(texts: DataFrame) -> DataFrame:
    """``doc_id`` and ``lines``: positions of the lines that repeat an earlier line."""
    line = F.col("line")
    lines = texts.select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line")).where(line.rlike(r"[^\x20\x09-\x0D]"))
    halves = F.when(F.char_length(line) >= LEAST_CHARS, F.transform(frames(line, lambda size: F.lit(2)), lambda f: f["key"]))
    keyed = lines.select("doc_id", "at", F.xxhash64(line).alias("k1"), F.xxhash64(F.lit(1), line).alias("k2"), halves.alias("halves"))
    distinct = written(
        keyed.groupBy("k1", "k2").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.first("halves").alias("halves"), F.count("*").alias("n")),
        "distinct-lines",
    )
    again = distinct.where("n > 1").select("k1", "k2", "first")
    exact = keyed.join(again, ["k1", "k2"]).where(F.struct("doc_id", "at") != F.col("first")).select("doc_id", "at")

    half = repeated(distinct.select("first.*", F.explode("halves").alias("half")), "half")
    open_lines = half.groupBy("doc_id").agg(F.collect_set("at").alias("found"))
    found = (
        texts.join(open_lines, "doc_id", "left").where("found is not null")
        .select("doc_id", let(F.split("text", "\n"), lambda parts: F.transform("found", lambda at: F.struct(at.alias("at"), parts[at].alias("line")))).alias("found"))
        .select("doc_id", F.explode("found").alias("place"))
    )
    candidates = written(found.select(F.struct("doc_id", F.col("place.at").alias("at")).alias("place"), F.col("place.line").alias("line")), "candidate-lines")
    short_pieces = lambda size: F.least(F.lit(MOST_PIECES), F.ceil(size / PIECE_CHARS)).cast("int")
    framed = candidates.select("place", "line", F.explode(frames(line, short_pieces)).alias("frame")).withColumn("key", F.col("frame.key"))
    emitted = repeated(framed, "key").select("place", F.explode(variants(line, F.col("frame"))).alias("variant"))
    earliest = emitted.groupBy("variant").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").select("variant", "first")
    pairs = emitted.join(earliest, "variant").where("place <> first").select("place", "first").distinct()
    firsts = candidates.select(F.col("place").alias("first"), F.col("line").alias("first_line"))
    near = pairs.join(candidates, "place").join(firsts, "first").where(F.levenshtein("line", "first_line", 1) >= 0).select("place.*")
    return exact.union(near).groupBy("doc_id").agg(F.collect_set("at").alias("lines"))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """Remove every line that repeats an earlier one, exactly or but for one character.

    ``documents`` has ``doc_id`` (unique) and ``text``.  Lines end at a line
    feed and come in the order of ``doc_id``, then position.  A line goes if
    any earlier line equals it or, from ``LEAST_CHARS`` characters on, is
    within one edit of it, whether or not that line goes too.  Lines without
    a word stay.  A null text stays null.  Returns all columns and rows of
    ``documents`` with the shortened ``text``, and ``removed_lines``, the
    sorted positions of the lines that went (an older column of that name is
    replaced).
    """
    places = repeated_line_places(documents.select("doc_id", "text"))
    rows = documents.drop("removed_lines").join(places.withColumnRenamed("lines", "removed_lines"), "doc_id", "left")
    stays = F.array_except(F.sequence(F.lit(0), F.size(F.split("text", "\n")) - 1), "removed_lines")
    shorter = let(F.split("text", "\n"), lambda parts: F.array_join(F.transform(stays, lambda at: parts[at]), "\n"))
    return rows.select(
        *(F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(shorter).alias("text") if c == "text" else F.col(f"`{c}`") for c in documents.columns if c != "removed_lines"),
        F.coalesce(F.sort_array("removed_lines"), F.array().cast("array<int>")).alias("removed_lines"),
    )


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` without their repeated lines: ``doc_id``, ``n_removed`` and the remaining ``text``."""
    rows = without_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return rows.select("doc_id", F.size("removed_lines").cast("long").alias("n_removed"), "text")
