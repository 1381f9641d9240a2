"""Fill-in-the-middle training texts, assembled by a secondary sort.

Each text is cut at two places into prefix, middle and suffix, and its parts
change places behind markers.  No task ever holds a whole rearranged text:
the parts travel as pieces of bounded length, keyed by their document and
their position in the output.  Partitioned by document and sorted by
position, the pieces stream past in output order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart.llm.common import table
from fxmart.llm.shingles import blocks

#: A unit is a word with the white space before it, or the white space at the end.
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Place of the part behind each marker in the original text.
PART_OF = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
#: A piece has so many units at most, and rows leave Python in batches of about so many characters.
PIECE_UNITS, BATCH_CHARS = 1024, 4_000_000

#: What every piece tells of its text.
FACTS = "doc_id string, n long, form string, prefix_chars long, middle_chars long"


def split_text(doc_id: str | None, text: str, seed: int, changed: int, suffix_first: int) -> tuple[int, str, list[tuple[int, str]]]:
    """Number of units, form, and parts of a text, each with its place in the original.

    The cuts and the form follow from a hash of ``seed`` and ``doc_id``.
    ``changed`` percent of the texts are rearranged, of these
    ``suffix_first`` percent with the suffix first.
    """
    drawn = sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(drawn[k : k + 8], 16) for k in range(0, 32, 8))
    ends = [0, *(m.end() for m in UNIT.finditer(text))]
    n = len(ends) - 1
    if not text or h3 % 100 >= changed or any(marker in text for marker in PART_OF):
        return n, "plain", pieces_of(ends, text, 0, n)
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = (pieces_of(ends, text, *cut) for cut in ((0, low), (low, high), (high, n)))
    if h4 % 100 < suffix_first:
        return n, "spm", [SUFFIX, *suffix, PREFIX, *prefix, MIDDLE, *middle]
    return n, "psm", [PREFIX, *prefix, SUFFIX, *suffix, MIDDLE, *middle]


def pieces_of(ends: list[int], text: str, first: int, last: int) -> list[str]:
    """The units ``first`` to ``last`` (exclusive) of a text as pieces of bounded length."""
    return [text[ends[k] : ends[min(last, k + PIECE_UNITS)]] for k in range(first, last, PIECE_UNITS)]


def names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def framed(rows: Iterator[tuple], schema: str) -> Iterator[pd.DataFrame]:
    """Rows, whose last value is a text, as data frames of bounded text length."""
    columns = names(schema)
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[-1]) + 64
        if chars > BATCH_CHARS:
            yield pd.DataFrame(held, columns=columns)
            held, chars = [], 0
    if held:
        yield pd.DataFrame(held, columns=columns)


def output_pieces(documents: DataFrame, seed: int = 42, changed: int = 50, suffix_first: int = 80) -> DataFrame:
    """The rearranged texts as pieces, those of a text together and in output order.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  A
    null text is an empty one, which has a single empty piece, and a repeated
    row is a text of its own.  Texts that hold a marker stay plain.  An empty
    table gives no rows.  Returns ``row`` (one number for each text), ``at``
    (place of the piece), what is known of the text (``doc_id``, ``n`` units,
    ``form``, ``prefix_chars`` and ``middle_chars``, 0 if plain), and ``piece``.
    """
    schema = f"row long, at int, {FACTS}, piece string"

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            row = TaskContext.get().partitionId() << 40
            for part in blocks(batches):
                for doc_id, text in zip(part["doc_id"], part["text"], strict=True):
                    n, form, pieces = split_text(doc_id, text or "", seed, changed, suffix_first)
                    sizes, mark = dict.fromkeys(PART_OF, 0), ""
                    for piece in pieces if form != "plain" else []:
                        if piece in PART_OF:
                            mark = piece
                        else:
                            sizes[mark] += len(piece)
                    for at, piece in enumerate(pieces or [""]):
                        yield row, at, doc_id, n, form, sizes[PREFIX], sizes[MIDDLE], piece
                    row += 1

        yield from framed(rows(), schema)

    pieces = documents.select(F.col("doc_id").cast("string"), "text").mapInPandas(cut, schema)
    return pieces.repartition("row").sortWithinPartitions("row", "at")


def assembled_digests(pieces: DataFrame) -> DataFrame:
    """Digests of every output text, and of the original restored from it.

    ``pieces`` are those of ``output_pieces``, in that order.  A first pass
    streams them into one digest for each output, and finds by the markers
    where each piece belongs in the original.  The pieces of a text are in one
    partition already, so they are only sorted anew there, and a second pass
    streams them into the digest of the restored text.  Returns ``doc_id``,
    ``n``, ``form``, ``prefix_chars`` and ``middle_chars`` (null if plain),
    ``output_sha256`` and ``restored_sha256``.
    """
    facts = names(FACTS)
    restoring = f"row long, part int, at int, {FACTS}, piece string"
    result = f"{FACTS}, output_sha256 string, restored_sha256 string"

    def put_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            last, known, digest, part = None, (), sha256(), 0
            for batch in batches:
                for row, at, piece, *about in batch[["row", "at", "piece", *facts]].itertuples(index=False, name=None):
                    if row != last:
                        if last is not None:
                            yield last, len(PART_OF), 0, *known, digest.hexdigest()
                        last, known, digest, part = row, about, sha256(), 0
                    digest.update(piece.encode("utf-8", "surrogatepass"))
                    if about[2] != "plain" and piece in PART_OF:
                        part = PART_OF[piece]
                    else:
                        yield row, part, at, None, 0, "", 0, 0, piece
            if last is not None:
                yield last, len(PART_OF), 0, *known, digest.hexdigest()

        yield from framed(rows(), restoring)

    def restore(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = sha256()
        for batch in batches:
            done = []
            for part, piece, *about in batch[["part", "piece", *facts]].itertuples(index=False, name=None):
                if part < len(PART_OF):
                    digest.update(piece.encode("utf-8", "surrogatepass"))
                else:
                    done.append((*about, piece, digest.hexdigest()))
                    digest = sha256()
            yield pd.DataFrame(done, columns=names(result))

    found = pieces.mapInPandas(put_out, restoring).sortWithinPartitions("row", "part", "at").mapInPandas(restore, result)
    chars = (F.when(F.col("form") != "plain", F.col(c)).alias(c) for c in ("prefix_chars", "middle_chars"))
    return found.select(F.col("doc_id").cast("long"), "n", "form", *chars, "output_sha256", "restored_sha256")


def rearranged_documents(documents: DataFrame, seed: int = 42, changed: int = 50, suffix_first: int = 80) -> DataFrame:
    """The training texts themselves: ``doc_id``, ``form`` and ``text``, one row for each document."""
    pieces = output_pieces(documents, seed, changed, suffix_first)
    texts = pieces.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("form").alias("form"), F.sort_array(F.collect_list(F.struct("at", "piece"))).alias("pieces")
    )
    return texts.select(F.col("doc_id").cast("long"), "form", F.array_join(F.col("pieces.piece"), "").alias("text"))


def fill_in_middle_report(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and digests of all ``documents``: half are rearranged, four fifths of these with the suffix first."""
    return assembled_digests(output_pieces(table(spark, folder, "documents")))
