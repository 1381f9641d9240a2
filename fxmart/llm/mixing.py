"""Mix the sources of a corpus to target weights, in fixed-length blocks of words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxmart.llm.common import WORD, table, word_count, written

#: Rounds of the index permutations.
ROUNDS = 48
#: Documents of a source are laid end to end in chunks of about so many, so that no task orders a whole source.
CHUNK_ROWS = 10_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: float) -> DataFrame:
    """``source_key``, ``source_size`` and ``target`` of each source.

    Sources in code-point order, null last, take the weights in turn.  All
    sizes together are shared by weight; a target stops at ``most`` times its
    source's size, and the others share the excess by weight.  So each target
    is the smaller of that limit and ``level * weight`` for one level, found
    by running sums over the sources in the order in which they fill up.
    """
    sources = sizes.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (nth % len(weights) + 1).cast("int")).cast("double")
    limit = F.col("source_size") * float(most)
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "source_key")
    before, rest = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    levels = sources.withColumn("weight", weight).withColumn("limit", limit).withColumn("level", level)
    fits = F.when(F.col("level") <= F.col("limit") / F.col("weight") * (1 + 1e-12), F.col("level"))
    common = F.first(fits, ignorenulls=True).over(filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.withColumn("common", common).select("source_key", "source_size", F.least("limit", F.col("common") * F.col("weight")).alias("target"))


def block_pieces(sizes: DataFrame, block_words: int) -> DataFrame:
    """Cut each source, its documents laid end to end, into blocks: the part of each document in each block."""
    chunks = max(1, sizes.count() // CHUNK_ROWS)
    parts = sizes.where("size > 0").withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)))
    earlier = Window.partitionBy("source_key").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.groupBy("source_key", "chunk").agg(F.sum("size").alias("total")).select(
        "source_key", "chunk", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base")
    )
    running = Window.partitionBy("source_key", "chunk").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = parts.withColumn("end", F.sum("size").over(running)).join(bases, ["source_key", "chunk"]).select(
        "source_key", "doc_id", (F.col("base") + F.col("end") - F.col("size")).alias("begin"), (F.col("base") + F.col("end")).alias("end")
    )
    first, last = F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words)
    return placed.withColumn("block", F.explode(F.sequence(first, last))).select(
        "source_key", "block", "doc_id",
        (F.greatest("begin", F.col("block") * block_words) - F.col("begin")).alias("start"),
        (F.least("end", (F.col("block") + 1) * block_words) - F.greatest("begin", F.col("block") * block_words)).alias("words"),
    )


def permuted(index: Column, keys: Column, size: Column) -> Column:
    """A pseudorandom permutation of the numbers from 0 to ``size`` - 1, told by an array of random ``keys``.

    Each key pairs the numbers up, those of a pair adding up to it modulo
    ``size``, and one random bit a pair says whether its two swap places.  So
    every round is a permutation for any size, and each index is mapped by
    itself, without a sort of all.
    """

    def swap_or_not(at: Column, key: Column) -> Column:
        partner = F.pmod(F.pmod(key, size) - at, size)
        return F.when(F.xxhash64(key, F.greatest(at, partner)) % 2 == 0, at).otherwise(partner)

    return F.aggregate(keys, index, swap_or_not)


def drawn_slots(targets: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """Slots of the mix: ``source_key``, ``shard`` and the ``block`` that fills the slot.

    A source gets as many slots as its target has blocks.  Each slot falls on
    an output shard at random, so the counts of a source over the shards are
    one multinomial draw.  Slots walk through a pseudorandom permutation of
    the source's blocks; a block comes again only after all others.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    slots = F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long")
    counts = targets.where("source_size > 0").withColumn("blocks", blocks).withColumn("slots", slots)
    shards = F.greatest(F.lit(1), F.ceil(F.sum("slots").over(Window.partitionBy()) / shard_slots))
    keys = F.transform(F.sequence(F.lit(1), F.lit(ROUNDS)), lambda r: F.xxhash64(F.lit(seed), F.col("source_key"), r))
    drawing = counts.withColumn("shards", shards).withColumn("keys", keys).where("slots > 0")
    runs = drawing.withColumn("run", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / 10_000))))
    # Few rows that become many: with a number of partitions of their own, they are not put into one task.
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    each = runs.repartition(tasks, "source_key", "run").withColumn(
        "slot", F.explode(F.sequence(F.col("run") * 10_000, F.least(F.col("slots"), (F.col("run") + 1) * 10_000) - 1))
    )
    return each.select(
        "source_key",
        F.pmod(F.xxhash64(F.lit(seed), "source_key", "slot"), F.col("shards")).alias("shard"),
        "slot",
        permuted(F.col("slot") % F.col("blocks"), F.col("keys"), F.col("blocks")).alias("block"),
    )


def sized(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, a source key that is never null, and the size in words."""
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    return documents.select("doc_id", "source", key.alias("source_key"), word_count(F.col("text")).alias("size"))


def mixed_pieces(sizes: DataFrame, targets: DataFrame, block_words: int = 128, shard_slots: int = 8192, seed: int = 1) -> DataFrame:
    """The mix as pieces of documents: ``shard``, ``slot``, ``doc_id``, ``start`` (word) and ``words``.

    Slots come from the few rows of ``targets`` but grow with the corpus, which
    the planner cannot know; hence the hint against broadcasting them.
    """
    slots = drawn_slots(targets, block_words, shard_slots, seed)
    return slots.join(block_pieces(sizes, block_words).hint("merge"), ["source_key", "block"]).select("shard", "source_key", "slot", "doc_id", "start", "words")


def mixture_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each of the ``documents`` the mix takes, with sources weighing 5, 2, 1 in turn.

    Null texts have size 0 and are never taken; no document is taken more than three times.
    """
    sizes = written(sized(table(spark, folder, "documents")), "sizes")
    targets = written(source_targets(sizes, (5, 2, 1), 3), "targets")
    taken = mixed_pieces(sizes, targets).groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return sizes.join(taken, "doc_id", "left").join(targets, "source_key").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def piece_text(text: Column, start: Column, words: Column) -> Column:
    """The words of a text from ``start`` on, with the white space between them as it was."""
    parts = F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    return F.array_join(F.slice(parts, (start + 1).cast("int"), words.cast("int")), "")


def mixed_documents(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: float = 3, block_words: int = 2048) -> DataFrame:
    """The mix as documents, one row for each piece taken, with all columns of ``documents``.

    Blocks are long here, so that most documents come whole.  A source below
    its weight in the corpus repeats documents, up to ``most`` times; one
    above it leaves some out.  Documents without words are never taken.
    """
    sizes = written(sized(documents), "sizes")
    targets = written(source_targets(sizes, weights, most), "targets")
    pieces = mixed_pieces(sizes, targets, block_words).select("doc_id", F.struct("start", "words").alias("piece"))
    whole = documents.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"))
    size = word_count(F.col("text"))
    text = F.when(F.col("piece.words") == size, F.col("text")).otherwise(piece_text(F.col("text"), F.col("piece.start"), F.col("piece.words")))
    rows = whole.join(pieces, "doc_id")
    return rows.select(*(text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in documents.columns))
