"""Best-fit packing of documents into sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart.llm.common import table, word_count, written
from fxmart.llm.mixing import piece_text

LENGTHS = (512, 1024, 2048, 4096, 8192)


def training_cost(length: int) -> float:
    """Relative cost of a sequence: a fixed part, one for each word, and attention between words."""
    return 32 + length + length**2 / 65_536


def pack(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS, cost=training_cost) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack pieces into bins; returns the bin and the offset of each piece, and the length of each bin.

    Which length a new bin should have depends on all the pieces: two of 700
    words waste less in one of 2,048 than in two of 1,024.  So the pieces are
    packed once for each least length of a new bin, and once with the length
    that costs least per word, and the packing of the least total cost stays.
    """
    tries = [best_fit(sizes, lengths, cost, opened) for opened in (None, *lengths)]
    return min(tries, key=lambda t: sum(map(cost, t[2].tolist())))


def best_fit(sizes: np.ndarray, lengths: tuple[int, ...], cost, least: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack pieces from the largest to the smallest, each into the open bin that it fills best.

    If none has room, a bin is opened, of the shortest permitted length from
    ``least`` on that holds the piece, or without ``least`` of the length with
    the least cost per word, counting only what is still to be packed as its
    contents.  At the end each bin shrinks to the smallest permitted length
    that holds its contents.
    """
    bins, offsets = np.empty(len(sizes), dtype=np.int64), np.empty(len(sizes), dtype=np.int64)
    opened, used = [], []
    rooms: list[int] = []  # distinct free lengths, sorted
    having: dict[int, list[int]] = {}
    left = int(sizes.sum())
    for k in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[k])
        at = bisect_left(rooms, size)
        if at < len(rooms):
            room = rooms[at]
            chosen = having[room].pop()
            if not having[room]:
                del having[room], rooms[at]
        else:
            room = min((c for c in lengths if c >= max(size, least or 0)), key=lambda c: (0 if least else cost(c) / min(c, left), c))
            chosen = len(opened)
            opened.append(room)
            used.append(0)
        bins[k], offsets[k] = chosen, used[chosen]
        used[chosen] += size
        left -= size
        room -= size
        if room:
            if room not in having:
                insort(rooms, room)
                having[room] = []
            having[room].append(chosen)
    ordered = np.sort(np.array(lengths))
    return bins, offsets, ordered[np.searchsorted(ordered, np.array(used, dtype=np.int64))]


def packed_documents(documents: DataFrame, lengths: tuple[int, ...] = LENGTHS, shard_rows: int = 50_000, key: str = "doc_id") -> DataFrame:
    """Pack all documents into sequences, none cut unless it is longer than the longest one.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored, and
    a repeated row is packed as often as it occurs.  A text's length is its
    number of words; texts without a word take no place and give no row.
    Longer texts are cut into pieces of the longest length and a rest.
    Pieces are packed in shards of about ``shard_rows``, one task each.  Another
    column can name the documents as ``key``.  Returns ``doc_id`` (or ``key``), ``start`` and ``words`` of each piece, and its
    ``sequence``, the sequence's ``length`` and the piece's ``offset`` there.
    """
    longest = max(lengths)
    sizes = documents.select(key, word_count(F.col("text")).alias("size")).where("size > 0")
    starts = F.transform(F.sequence(F.lit(0), F.floor((F.col("size") - 1) / longest)), lambda k: k * longest)
    pieces = written(
        sizes.select(key, "size", F.explode(starts).alias("start"))
        .select(key, "start", F.least(F.lit(longest), F.col("size") - F.col("start")).alias("words")),
        "pieces",
    )
    shards = max(1, -(-pieces.count() // shard_rows))

    def place(shard: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values([key, "start", "words"], kind="stable")
        bins, offsets, size = pack(rows["words"].to_numpy(), lengths)
        return pd.DataFrame({
            key: rows[key], "start": rows["start"], "words": rows["words"],
            "sequence": shard[0] * 2**32 + bins, "length": size[bins], "offset": offsets,
        })

    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64(key, "start"), F.lit(shards)))
    return dealt.groupBy("shard").applyInPandas(place, f"{key} {documents.schema[key].dataType.simpleString()}, start long, words long, sequence long, length long, offset long")


def packed_texts(documents: DataFrame, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Training sequences with their texts: the result of ``packed_documents`` and the ``text`` of each piece.

    Several rows may have one ``doc_id``, as parts of a document do.  Only
    sizes are packed; the texts join their places afterwards, by a hash of
    the whole row.  The texts of a sequence in the order of ``offset`` are its
    contents.
    """
    row = F.sha2(F.concat_ws(":", F.col("doc_id").cast("string"), "text"), 256)
    named = documents.select(row.alias("row"), "doc_id", "text")
    places = written(packed_documents(named, lengths, key="row"), "places")
    return places.join(named.dropDuplicates(["row"]), "row").select(
        "doc_id", "start", "words", "sequence", "length", "offset", piece_text(F.col("text"), F.col("start"), F.col("words")).alias("text")
    )


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all ``documents`` in sequences of 512 to 8,192 words."""
    return packed_documents(table(spark, folder, "documents"))
