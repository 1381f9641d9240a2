"""Near-duplicate documents by order min-hashing, verified by banded alignment.

A sketch of a document holds the two five-word shingles with the smallest
hashes, in the order of the text; a repeated shingle is labelled with its
occurrence, so that each counts.  Documents that share a sketch are
candidates.  Their shingles are then aligned in order within a band that no
sufficiently similar pair can leave.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart.llm.common import table, written
from fxmart.llm.components import connected_components
from fxmart.llm.shingles import MIX_A, MIX_B, blocks, mixed, run_hashes, word_hashes

#: With ten sketches of two shingles, 1 pair in 25,000 of similarity 0.8 shares none.
SKETCHES = 10
TOP = np.uint64(2**64 - 1)
#: Another round of heads is worth its comparisons if the last one linked at least this share of them.
WORTHWHILE = 0.1


def labelled_shingles(words: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of all texts with their occurrence mixed in, and how many each text has."""
    counts = np.maximum(sizes - length + 1, 0)
    begin = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sizes)), counts)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + begin[owner]
    runs = run_hashes(words, length)[at]
    own = mixed(runs + owner.astype(np.uint64) * MIX_B)  # equal only for equal shingles of one text
    order = np.argsort(own, kind="stable")
    fresh = np.ones(len(own), dtype=bool)
    fresh[1:] = own[order][1:] != own[order][:-1]
    place = np.arange(len(own))
    nth = np.empty(len(own), dtype=np.uint64)
    nth[order] = place - np.maximum.accumulate(np.where(fresh, place, 0))
    return mixed(runs + nth * MIX_A), counts


def sketches(shingles: np.ndarray, counts: np.ndarray, number: int = SKETCHES) -> np.ndarray:
    """One row of sketches for each text that has a shingle."""
    counts = counts[counts > 0]
    starts = np.cumsum(counts) - counts
    result = np.empty((len(counts), number), dtype=np.int64)
    for k in range(number):
        drawn = mixed(shingles ^ np.uint64((k + 1) * int(MIX_B) % 2**64))
        picked = []
        for _ in range(2):
            least = np.minimum.reduceat(drawn, starts)
            hits = np.flatnonzero(drawn == np.repeat(least, counts))
            owner = np.searchsorted(starts, hits, side="right") - 1
            hits = hits[np.unique(owner, return_index=True)[1]]
            picked.append(hits)
            drawn[hits] = TOP
        first, second = np.minimum(*picked), np.maximum(*picked)
        result[:, k] = mixed(shingles[first] * MIX_B + shingles[second] + np.uint64(k)).view(np.int64)
    return result


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Share of the shingles that two texts have in the same order, of all their shingles.

    A shingle of a pair that reaches ``least`` can be shifted by no more
    places than shingles are left over, so other matches lie off the band.
    """
    band = (1 - least) / (1 + least) * (len(a) + len(b))
    if abs(len(a) - len(b)) > band:
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= band
    i, j = i[near], j[near]
    j = j[np.argsort(i)]
    longest = len(j)
    if (np.diff(j) < 0).any():
        ends: list[int] = []
        for x in j.tolist():
            k = bisect_left(ends, x)
            ends[k : k + 1] = [x]
        longest = len(ends)
    return longest / max(1, len(a) + len(b) - longest)


def similar(pairs: DataFrame, texts: DataFrame, least: float, length: int) -> DataFrame:
    """The pairs (``a``, ``b``) of documents whose aligned similarity is ``least`` or more.

    Each end fetches its texts by itself, so that few pairs do not move the
    whole corpus, and the texts of a pair meet under the pair as their key.
    Texts grow with the corpus, so they are never broadcast.
    """

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in blocks(iter([batch]), "text_a"):
                sides = []
                for name in ("text_a", "text_b"):
                    shingles, counts = labelled_shingles(*word_hashes(part[name]), length)
                    sides.append(np.split(shingles, np.cumsum(counts)[:-1]))
                good = [aligned_similarity(x, y, least) >= least for x, y in zip(*sides, strict=True)]
                yield part.loc[good, ["a", "b"]]

    side = lambda end: pairs.join(texts.select(F.col("doc_id").alias(end), F.col("text").alias(f"text_{end}")).hint("merge"), end)
    return side("a").join(side("b").hint("merge"), ["a", "b"]).select("a", "b", "text_a", "text_b").mapInPandas(verify, "a long, b long")


def leading_shingles(texts: DataFrame, least: float, length: int) -> DataFrame:
    """The shingles by which texts (``id``, ``text``) can meet: ``id``, ``size``, ``shingle`` and its place ``at``.

    With the shingles of each text in one common order, the rarest first, a
    pair of similarity ``least`` shares one before either text has passed over
    more than it can lack.  So texts that have only a frequent template in
    common do not meet, and no pair is lost.
    """

    def list_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in blocks(batches):
            shingles, counts = labelled_shingles(*word_hashes(part["text"]), length)
            yield pd.DataFrame({"id": np.repeat(part["id"].to_numpy(), counts), "size": np.repeat(counts, counts), "shingle": shingles.view(np.int64)})

    listed = texts.select("id", "text").mapInPandas(list_shingles, "id long, size long, shingle long")
    counts = listed.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    ranked = listed.join(counts, "shingle").groupBy("id").agg(F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("found"))
    # Shingles of one text only come first; they match nothing and are counted, not listed.
    placed = F.transform("found", lambda s, i: F.struct(s["shingle"].alias("shingle"), (F.col("size") - F.size("found") + i).alias("at")))
    leading = F.filter(placed, lambda s: s["at"] <= (1 - least) * F.col("size") + 1e-6)
    return ranked.select("id", "size", F.explode(leading).alias("key")).select("id", "size", "key.*")


def pairs_between_groups(keys: DataFrame, least: float, every: bool) -> DataFrame:
    """Pairs (``a``, ``b``) from different groups that share a leading shingle and can reach ``least``.

    ``keys`` are leading shingles with the ``group`` of their text.  Without
    ``every``, each shingle gives one pair for each group but the largest: so
    large groups that belong together are linked by a few comparisons.
    """
    shares = keys.groupBy("shingle", "group").agg(F.count("*").alias("n"), F.min(F.struct("at", "id", "size")).alias("first"))
    tops = shares.groupBy("shingle").agg(F.max(F.struct("n", "group", "first")).alias("top"), F.count("*").alias("groups")).where("groups > 1")
    second = lambda rows, *more: rows.select("shingle", *more, *(F.col(c).alias(f"{c}_2") for c in ("id", "size", "group", "at")))
    if every:
        marked = written(keys.join(tops, "shingle").select(*keys.columns, (F.col("group") != F.col("top.group")).alias("other")), "leading-shingles")
        # The shorter text of a pair lacks less; of two groups, one is not the main group of the shingle.
        short = marked.where(F.col("at") <= (1 - least) / (1 + least) * F.col("size") + 1e-6)
        met = short.where("other").join(second(marked), "shingle").union(short.where("not other").join(second(marked.where("other")), "shingle")).where("size <= size_2")
    else:
        heads = tops.select("shingle", F.col("top.group").alias("group_2"), F.col("top.first.id").alias("id_2"), F.col("top.first.size").alias("size_2"), F.col("top.first.at").alias("at_2"))
        met = shares.select("shingle", "group", "first.*").join(heads, "shingle")
    enough = F.least(F.col("size") - F.col("at"), F.col("size_2") - F.col("at_2")) >= least / (1 + least) * (F.col("size") + F.col("size_2")) - 1e-6
    return met.where("group <> group_2").where(enough).select(F.least("id", "id_2").alias("a"), F.greatest("id", "id_2").alias("b")).distinct()


def near_duplicate_documents(documents: DataFrame, least: float = 0.8, length: int = 5) -> DataFrame:
    """Group documents whose word shingles agree, in order, to ``least`` or more.

    ``documents`` has ``doc_id`` (unique) and ``text``; other columns are
    ignored.  Documents of the same words are one text and compared once.
    Texts shorter than a shingle match equal ones only, and texts without a
    word match nothing.  Groups follow links: a and c are together if both
    are similar to b.  Returns ``doc_id``, ``class_id`` (the smallest id of
    the group) and ``kept`` (whether they are equal).

    In each bucket of a shared sketch, the documents are compared with one of
    them, the one whose sketches are the most common: an original rather than
    a copy with changes of its own.  Documents without a link by then elect
    the next one among themselves, as long as a fair share of the comparisons
    finds a link.  So a group of any size takes linear work, not all its pairs.
    Buckets of three or more documents that then still hold different groups
    are finished by the rarest shingles of their texts, first with few pairs
    between each two groups, then with all that are left.
    """
    texts = documents.select("doc_id", "text")

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in blocks(batches):
            words, sizes = word_hashes(part["text"])
            whole = np.zeros(len(part), dtype=np.uint64)
            places = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            some = sizes > 0
            if some.any():
                whole[some] = np.add.reduceat(mixed(words + places.astype(np.uint64) * MIX_A), (np.cumsum(sizes) - sizes)[some])
            shingles, counts = labelled_shingles(words, sizes, length)
            found: list = [None] * len(part)
            for row, values in zip(np.flatnonzero(counts), sketches(shingles, counts), strict=True):
                found[row] = values
            yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "whole": whole.view(np.int64), "n_words": sizes, "sketches": found})

    summary = written(texts.mapInPandas(summarise, "doc_id long, whole long, n_words long, sketches array<long>"), "sketches")
    content = ["whole", "n_words"]
    distinct = summary.where("n_words > 0").groupBy(*content).agg(F.min("doc_id").alias("id"), F.first("sketches").alias("sketches"))
    members = written(distinct.select("id", F.explode("sketches").alias("sketch")), "sketch-members")
    sizes = members.groupBy("sketch").agg(F.count("*").alias("n")).where("n > 1")
    shared = members.join(sizes, "sketch")
    common = shared.groupBy("id").agg(F.sum("n").alias("common"))
    rest = written(shared.join(common, "id").select("sketch", "id", "common"), "sketch-buckets")
    links, first_met, open_texts = None, None, texts
    while True:
        heads = rest.groupBy("sketch").agg(F.max(F.struct("common", "id"))["id"].alias("head"))
        met = written(rest.join(heads, "sketch").where("id <> head"), "sketch-heads")
        first_met = met if first_met is None else first_met
        pairs = written(met.select(F.least("head", "id").alias("a"), F.greatest("head", "id").alias("b")).distinct(), "near-pairs")
        fresh = written(similar(pairs, open_texts, least, length), "near-links")
        links = fresh if links is None else links.union(fresh)
        if fresh.count() <= WORTHWHILE * pairs.count():
            break
        tied = fresh.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        rest = written(met.join(tied, "id", "left_anti").select("sketch", "id", "common"), "sketch-buckets")
        left = written(rest.select(F.col("id").alias("doc_id")).distinct(), "open-ids")
        open_texts = written(open_texts.join(left, "doc_id", "left_semi"), "open-texts")
    groups = connected_components(links)
    labelled = first_met.select("sketch", "id").join(groups, "id", "left").select("sketch", "id", F.coalesce("component", "id").alias("group"))
    unfinished = labelled.groupBy("sketch").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("sketch")
    mixed_ids = written(labelled.join(unfinished, "sketch").select("id", "group").distinct(), "unfinished-ids")
    if not mixed_ids.isEmpty():
        mixed_texts = written(texts.withColumnRenamed("doc_id", "id").join(mixed_ids, "id"), "unfinished-texts")
        found_texts = mixed_texts.select(F.col("id").alias("doc_id"), "text")
        keys = written(leading_shingles(mixed_texts, least, length), "leading-shingles")
        every = False
        while True:
            current = mixed_ids.select("id").join(groups, "id", "left").select("id", F.coalesce("component", "id").alias("group"))
            pairs = written(pairs_between_groups(keys.join(current, "id"), least, every), "near-pairs")
            fresh = written(similar(pairs, found_texts, least, length), "near-links")
            links = links.union(fresh)
            groups = connected_components(links)
            if every:
                break
            every = fresh.count() <= WORTHWHILE * pairs.count()
    classes = distinct.select(*content, "id").join(groups, "id", "left").select(*content, F.coalesce("component", "id").alias("class_id"))
    with_words = summary.where("n_words > 0").join(classes, content).select("doc_id", "class_id")
    wordless = summary.where("n_words = 0").select("doc_id", F.col("doc_id").alias("class_id"))
    return with_words.union(wordless).withColumn("kept", F.col("doc_id") == F.col("class_id"))


def near_document_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``documents`` at a similarity of 0.8 over five-word shingles."""
    return near_duplicate_documents(table(spark, folder, "documents"))
