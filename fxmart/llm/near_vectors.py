"""Near-duplicate embeddings by collision counting on one-dimensional projections.

Every vector is projected on many random lines.  Two vectors collide on a
line when one lies in a window around the other; close vectors collide on
almost every line, so only pairs with enough collisions are verified by
their exact cosine.  For each line the vectors are sorted within cells, the
signs of a few more projections, whose number follows the table's size;
so the windows stay short as the table grows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart.llm.common import table, written
from fxmart.llm.components import connected_components


@dataclass(frozen=True)
class Projections:
    """Lines, cells and the collision count, calibrated for pairs exactly at the threshold."""

    threshold: float
    lines: int
    bits: int
    window: float
    collisions: int
    seed: int = 7

    @classmethod
    def calibrated(cls, rows: int, threshold: float = 0.95, recall: float = 0.999, cell_rows: int = 256) -> Projections:
        """Choose the number of lines and the count so that ``recall`` of the hardest pairs is found."""
        bits = max(0, math.ceil(math.log2(max(rows, 1) / cell_rows)))
        width = 2.3  # standard deviations of a pair's distance on a line
        inside = math.erf(width / math.sqrt(2))
        meet = inside * (1 - math.acos(threshold) / math.pi) ** bits
        lost = (1 - recall) / 2
        lines = max(8, math.ceil(math.log(lost) / math.log(1 - meet))) if meet < 1 else 8
        missed, collisions = 0.0, 0
        while collisions < lines:
            missed += math.comb(lines, collisions) * inside**collisions * (1 - inside) ** (lines - collisions)
            if missed > lost:
                break
            collisions += 1
        return cls(threshold, lines, bits, width * math.sqrt(2 - 2 * threshold), collisions)

    def of(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions on every line, and the cell of every vector for every line."""
        size = units.shape[1]
        draw = np.random.default_rng([self.seed, size])
        places = units @ draw.standard_normal((size, self.lines))
        signs = (units @ draw.standard_normal((size, self.lines * self.bits)) > 0).reshape(len(units), self.lines, self.bits)
        return places.astype(np.float32), signs @ (1 << np.arange(self.bits, dtype=np.int64))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of norm 1, in double precision."""
    rows = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vector: F.Column) -> F.Column:
    """Whether a vector has a direction: not null or empty, all components finite, one of them not zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def close_pairs(own: pd.DataFrame, other: pd.DataFrame | None, line: int, by: Projections) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of the linked pairs of two slices of a cell that no earlier line has found.

    With ``other`` as None the pairs are those within ``own``, each once.
    """
    a = unit_rows(own["vector"])
    place_a, cell_a = by.of(a)
    b, place_b, cell_b = (a, place_a, cell_a) if other is None else ((u := unit_rows(other["vector"])), *by.of(u))
    order_a, order_b = np.argsort(place_a[:, line], kind="stable"), np.argsort(place_b[:, line], kind="stable")
    sorted_b, found = place_b[order_b, line], []
    for at in range(0, len(order_a), 256):
        rows = order_a[at : at + 256]
        low, high = np.searchsorted(sorted_b, [place_a[rows[0], line] - by.window, place_a[rows[-1], line] + by.window], side="left")
        columns = order_b[low : high + 1]
        count = np.zeros((len(rows), len(columns)), dtype=np.int16)
        for k in range(by.lines):
            count += np.abs(place_a[rows, k, None] - place_b[None, columns, k]) <= by.window
        i, j = np.nonzero(count >= by.collisions)
        i, j = rows[i], columns[j]
        if other is None:
            i, j = i[i < j], j[i < j]
        near = np.concatenate([np.einsum("ij,ij->i", a[i[k : k + 65536]], b[j[k : k + 65536]]) for k in range(0, len(i), 65536)] or [np.zeros(0)])
        i, j = i[near >= by.threshold], j[near >= by.threshold]
        met = (cell_a[i, : line + 1] == cell_b[j, : line + 1]) & (np.abs(place_a[i, : line + 1] - place_b[j, : line + 1]) <= by.window)
        first = met[:, line] & ~met[:, :line].any(axis=1)
        found.append((i[first], j[first]))
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def linked(vectors: DataFrame, by: Projections, slice_rows: int = 4096) -> DataFrame:
    """Links of distinct vectors: ``id``, ``low`` (the smallest id it is tied to) and ``n_links``.

    ``vectors`` has ``id``, ``vector`` and ``copies``.  A cell of more than
    ``slice_rows`` vectors, as a large group of near copies makes, is cut
    into slices, and each pair of slices is a task of its own.  A pair is
    counted on the first line where it meets; only counts and one tie for
    each vector leave a task, never the pairs.
    """
    schema = "line int, size int, cell long, id long, vector array<float>, copies long"

    def spread(batches):
        for batch in batches:
            for size, part in batch.groupby(batch["vector"].map(len)):
                _, cells = by.of(unit_rows(part["vector"]))
                for line in range(by.lines):
                    yield part.assign(line=line, size=size, cell=cells[:, line])[["line", "size", "cell", "id", "vector", "copies"]]

    cell = ["line", "size", "cell"]
    spread_rows = vectors.select("id", "vector", "copies").mapInPandas(spread, schema)
    slices = (
        spread_rows.groupBy(*cell).count().where(F.col("count") > slice_rows)
        .select(*cell, F.ceil(F.col("count") / slice_rows).cast("int").alias("slices"))
    )
    own = F.pmod(F.xxhash64("id"), F.col("slices")).cast("int")
    pairs = (
        spread_rows.join(slices, cell, "left").withColumn("slices", F.coalesce("slices", F.lit(1))).withColumn("own", own)
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .withColumn("first", F.least("own", "with")).withColumn("second", F.greatest("own", "with"))
    )

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        line, first, second = int(key[0]), int(key[3]), int(key[4])
        a = rows if first == second else rows[rows["own"] == first]
        b = None if first == second else rows[rows["own"] == second]
        if not len(a) or b is not None and not len(b):
            return pd.DataFrame({"id": [], "low": [], "n_links": []})
        i, j = close_pairs(a, b, line, by)
        both = a if b is None else pd.concat([a, b])
        j = j if b is None else j + len(a)
        ids, copies = both["id"].to_numpy(), both["copies"].to_numpy()
        n = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        low = ids.copy()
        while True:
            before = low.copy()
            np.minimum.at(low, i, before[j])
            np.minimum.at(low, j, before[i])
            if (low == before).all():
                break
        return pd.DataFrame({"id": ids, "low": low, "n_links": n.astype(np.int64)})[n > 0]

    return pairs.groupBy(*cell, "first", "second").applyInPandas(compare, "id long, low long, n_links long")


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link all vectors whose cosine is ``threshold`` or more, and group them.

    ``embeddings`` has ``vec_id`` and ``embedding``; other columns are
    ignored.  A vector that is null, empty or zero, or holds a null or
    non-finite component, links with nothing, and so do vectors of different
    lengths.  Equal vectors are compared once and counted as often as they
    occur.  Returns one row for each input row: ``vec_id``, ``n_links``,
    ``component_id`` (the smallest id that links reach) and ``kept``.
    """
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<float>").alias("vector"))
    good = rows.where(usable(F.col("vector")))
    distinct = written(good.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    found = written(linked(distinct, Projections.calibrated(distinct.count(), threshold)), "vector-links")
    counts = found.groupBy("id").agg(F.sum("n_links").alias("others"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    labelled = distinct.join(counts, "id", "left").join(groups, "id", "left").select(
        "vector",
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    known = good.join(labelled, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable(F.col("vector"))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return known.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_vector_report(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all ``embeddings`` at a cosine of 0.95."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))
