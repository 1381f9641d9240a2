"""Passages that occur more than once, found level by level with doubled windows.

Windows of half the final length are compared first, and only those found
twice are extended to the full length.  At the first level a document
contributes its local minima only: the window with the smallest hash among
all short windows of each full one.  Equal passages have equal minima, so
none is lost, and one short window in about ten is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart.llm.common import repeated, table
from fxmart.llm.shingles import blocks, joined, run_hashes, split_words, word_hashes


def local_minima(texts: pd.Series, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Local minima of texts: index of the text, word position, and hash of the short window."""
    short = -(-window // 2)
    words, sizes = word_hashes(texts)
    ends = np.cumsum(sizes)
    runs = run_hashes(words, short)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.flatnonzero(np.arange(len(words)) + window <= ends[owner])
    if not len(starts):
        return owner[:0], starts, starts
    views = np.lib.stride_tricks.sliding_window_view(runs, window - short + 1)
    picks = np.unique(np.concatenate([s + views[s].argmin(axis=1) for s in np.array_split(starts, len(starts) // 100_000 + 1)]))
    return owner[picks], picks - (ends - sizes)[owner[picks]], runs[picks].view(np.int64)


def repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """``doc_id`` and what occurs elsewhere too: ``starts`` of windows, or ``whole`` for the copy of another text.

    Equal texts are represented by one of them among the full windows.
    """
    short = -(-window // 2)

    def minima(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in blocks(batches):
            text, at, run = local_minima(part["text"], window)
            yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy()[text], "at": at, "run": run})

    def extended(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reach = np.arange(window - short + 1)
        for batch in batches:
            for part in blocks(iter([batch[batch["found"].notna() & batch["first"].ne(False)]])):
                words, sizes = word_hashes(part["text"])
                full, begins = run_hashes(words, window), np.cumsum(sizes) - sizes
                # Every window that holds a short one found twice.
                starts = [np.unique(np.asarray(found)[:, None] - reach) for found in part["found"]]
                starts = [s[(s >= 0) & (s + window <= size)] for s, size in zip(starts, sizes, strict=True)]
                counts = [len(s) for s in starts]
                at = np.concatenate(starts)
                yield pd.DataFrame({
                    "doc_id": np.repeat(part["doc_id"].to_numpy(), counts), "start": at,
                    "run": full[np.repeat(begins, counts) + at].view(np.int64), "whole": np.repeat(part["first"].notna().to_numpy(), counts),
                })

    content = [F.xxhash64("text").alias("k1"), F.xxhash64(F.lit(1), "text").alias("k2")]
    keyed = texts.where("text is not null").select("doc_id", *content)
    copied = keyed.groupBy("k1", "k2").agg(F.min("doc_id").alias("one"), F.count("*").alias("n")).where("n > 1")
    copies = keyed.join(copied, ["k1", "k2"]).select("doc_id", (F.col("doc_id") == F.col("one")).alias("first"))
    found = repeated(texts.mapInPandas(minima, "doc_id long, at int, run long"), "run").groupBy("doc_id").agg(F.collect_list("at").alias("found"))
    candidates = found.join(copies, "doc_id", "left")
    full = texts.join(candidates, "doc_id", "left").mapInPandas(extended, "doc_id long, start int, run long, whole boolean")
    # Copies of a whole text count for the others, and need no look-up of their own.
    counts = full.groupBy("run").agg(F.count("*").alias("n"), F.max("whole").alias("whole")).where("n > 1 or whole").select("run")
    starts = full.where("not whole").join(counts, "run").groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    return starts.join(copies.select("doc_id", F.lit(True).alias("whole")), "doc_id", "full").select("doc_id", "starts", "whole")


def without_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by a window whose words also start anywhere else.

    ``documents`` has ``doc_id`` (unique) and ``text``; other columns are
    ignored.  A window is ``window`` consecutive words of one document, and
    all windows are judged on the input, so every copy of a passage goes.  A
    null text has no words.  Returns one row for each document: ``doc_id``,
    ``n_words``, ``n_removed`` and ``kept``, the other words joined by one
    space.
    """
    texts = documents.select("doc_id", "text")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in blocks(batches):
            rows = []
            for doc_id, text, starts, whole in zip(part["doc_id"], part["text"], part["starts"], part["whole"], strict=True):
                words = split_words(text)
                removed = 0
                if whole and len(words) >= window:
                    removed, words = len(words), []
                elif starts is not None:
                    change = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(change, starts, 1)
                    np.add.at(change, np.asarray(starts) + window, -1)
                    stay = np.cumsum(change)[:-1] == 0
                    removed = len(words) - int(stay.sum())
                    words = [words[i] for i in np.flatnonzero(stay)]
                rows.append((doc_id, len(words) + removed, removed, b" ".join(words).decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept"])

    found = repeated_windows(texts, window)
    return texts.join(found, "doc_id", "left").mapInPandas(cut, "doc_id long, n_words long, n_removed long, kept string")


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words kept and removed of all ``documents``, with a digest of the kept text."""
    rows = without_repeated_passages(table(spark, folder, "documents"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
