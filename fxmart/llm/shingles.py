"""Hashes of words and of runs of words, for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

#: Odd 64-bit multipliers (from the fractional parts of the golden ratio and of the square root of 3).
MIX_A, MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBB67AE8584CAA73B)
#: Texts are handled in blocks of about so many characters, to bound a worker's memory.
BLOCK_CHARS = 4_000_000


def blocks(batches: Iterator[pd.DataFrame], text: str = "text") -> Iterator[pd.DataFrame]:
    """Cut batches of rows into blocks of bounded text length (a single longer text is a block of its own)."""
    for batch in batches:
        if len(batch):
            ends = batch[text].str.len().fillna(0).cumsum()
            yield from (part for _, part in batch.groupby((ends // BLOCK_CHARS).to_numpy(), sort=True))


def split_words(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8: ``bytes.split`` parts at the ASCII white space only."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * MIX_A
    return x ^ (x >> np.uint64(29))


def word_hashes(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in one array, and the number of words of each text."""
    words: list[bytes] = []
    sizes = np.empty(len(texts), dtype=np.int64)
    for i, text in enumerate(texts):
        before = len(words)
        words += split_words(text)
        sizes[i] = len(words) - before
    if not words:
        return np.zeros(0, dtype=np.uint64), sizes
    column = np.empty(len(words), dtype=object)
    column[:] = words
    return pd.util.hash_array(column, categorize=False), sizes


def joined(runs: np.ndarray, shift: int) -> np.ndarray:
    """Hash of each run together with the one that starts ``shift`` words later."""
    return mixed(runs[:-shift] * MIX_B + (runs[shift:] ^ MIX_A)) if len(runs) > shift else runs[:0]


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on, by doubling shorter runs."""
    runs, size = words, 1
    while size < length:
        shift = min(size, length - size)
        runs, size = joined(runs, shift), size + shift
    return runs
