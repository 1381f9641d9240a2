"""Quality filter of whole texts: fixed limits, and a decision list learned from labels."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart.llm.common import WORD, table, written

#: Words in a window of the repetition count.
RUN = 8
#: Statistics that the learned rules may test.
TESTED = ("n_words", "word_length", "symbols", "dup_lines", "repeats", "capitals", "marks", "distinct")
Condition = tuple[str, str, float]


def repeated_run_words(words: Column) -> Column:
    """Number of words in ``RUN``-word windows that occur twice or more in an array of word hashes."""
    let = lambda value, body: F.transform(F.array(value), body)[0]
    runs = let(words, lambda w: F.transform(F.sequence(F.lit(1), F.size(w) - (RUN - 1)), lambda i: F.xxhash64(F.slice(w, i, RUN))))

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        pairs = let(placed, lambda p: F.zip_with(p, F.slice(p, 2, F.size(p)), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))))
        places = F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
        start = F.struct(F.lit(-RUN).alias("last"), F.lit(0).cast("long").alias("n"))
        step = lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(F.lit(RUN), i - s["last"])).alias("n"))
        return F.aggregate(places, start, step, lambda s: s["n"])

    repeated = let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0).cast("long")).otherwise(covered(r)))
    return F.when(F.size(words) < RUN, F.lit(0).cast("long")).otherwise(repeated)


def text_statistics(documents: DataFrame) -> DataFrame:
    """Counts over every whole text, and the ratios that rules may test.  A null text has no words."""
    left = lambda pattern: F.char_length(F.regexp_replace("text", pattern, "")).cast("long")
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    hashed = texts.select(
        "doc_id",
        F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)).alias("words"),
        F.transform(F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD)), lambda x: F.xxhash64(x)).alias("lines"),
        left(r"[\x20\x09-\x0D]+").alias("word_chars"),
        left(r"[^#*$%&|<>]+").alias("n_symbols"),
        left(r"\P{Lu}+").alias("n_capitals"),
        left(r"[^!?]+").alias("n_marks"),
    )
    counts = hashed.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_run_words(F.col("words")).alias("n_repeat_words"),
        "n_capitals", "n_marks", F.size("lines").alias("n_lines"), F.size(F.array_distinct("words")).alias("n_distinct"),
    )
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)).cast("double")
    return counts.select(
        *counts.columns[:6],
        share("word_chars", "n_words").alias("word_length"), share("n_symbols", "n_words").alias("symbols"),
        share("n_dup_lines", "n_lines").alias("dup_lines"), share("n_repeat_words", "n_words").alias("repeats"),
        share("n_capitals", "word_chars").alias("capitals"), share("n_marks", "n_words").alias("marks"),
        share("n_distinct", "n_words").alias("distinct"),
    )


def holds(rule: list[Condition]) -> Column:
    """All conditions of a rule as one expression."""
    result = F.lit(True)
    for name, side, limit in rule:
        result = result & (F.col(name) > limit if side == ">" else F.col(name) <= limit)
    return result


def learn_rules(rows: DataFrame, most_conditions: int = 3, sure: float = 0.95, least_rows: int = 5) -> list[list[Condition]]:
    """Learn rules that find bad texts, by sequential covering.

    ``rows`` has the tested statistics, ``bad`` (boolean) and ``grow``
    (boolean: two thirds of the rows grow the rules, the others prune them).
    A rule gains the condition with the best information gain until it is
    pure, then loses its last ones while that does not hurt on the other
    rows.  It is kept if it is right for a share ``sure`` of them.  Rows that
    it covers are left out for the next one, until a rule fails.  Each step is one aggregate over
    all rows; only histograms of a few hundred counts come to the driver.
    """
    levels = [k / 40 for k in range(1, 40)]
    marks = rows.groupBy("bad").agg(*(F.percentile_approx(name, levels, 1000).alias(name) for name in TESTED)).collect()
    limits = {name: sorted({float(v) for row in marks for v in row[name] or []}) for name in TESTED}
    rules: list[list[Condition]] = []
    left = rows
    while True:
        rule: list[Condition] = []
        while len(rule) < most_conditions:
            best = _best_condition(left.where("grow").where(holds(rule)), limits)
            if best is None:
                break
            rule.append(best[0])
            if best[1]:
                break
        if not rule:
            break
        counts = left.where("not grow").agg(
            *(F.count_if(holds(rule[: k + 1]) & (F.col("bad") == bad)).alias(f"{'bad' if bad else 'good'}{k}") for k in range(len(rule)) for bad in (True, False))
        ).first()
        value = lambda k: (counts[f"bad{k}"] - counts[f"good{k}"]) / max(1, counts[f"bad{k}"] + counts[f"good{k}"])
        keep = max(range(len(rule)), key=lambda k: (value(k), -k))
        right, wrong = counts[f"bad{keep}"], counts[f"good{keep}"]
        if right < least_rows or right < sure * (right + wrong):
            break
        rules.append(rule[: keep + 1])
        left = left.where(~holds(rules[-1]))
    return rules


def _best_condition(rows: DataFrame, limits: dict[str, list[float]]) -> tuple[Condition, bool] | None:
    """The condition with the best gain, and whether it leaves bad rows only; None if none gains."""
    below = lambda name, values: F.size(F.filter(F.array(*map(F.lit, values)), lambda t: t < F.col(name)))
    bins = [F.struct(F.lit(name).alias("name"), below(name, values).alias("bin")) for name, values in limits.items() if values]
    if not bins:
        return None
    counted = rows.select("bad", F.explode(F.array(*bins)).alias("at")).groupBy("at.name", "at.bin").agg(
        F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")
    ).collect()
    found = {(r["name"], r["bin"]): (r["bad"], r["good"]) for r in counted}
    best, best_gain, pure = None, 1e-6, False
    for name, values in limits.items():
        cells = [found.get((name, k), (0, 0)) for k in range(len(values) + 1)]
        bad, good = sum(c[0] for c in cells), sum(c[1] for c in cells)
        if not bad or not good:
            continue
        low_bad = low_good = 0
        for k, limit in enumerate(values):
            low_bad, low_good = low_bad + cells[k][0], low_good + cells[k][1]
            for side, p, n in (("<=", low_bad, low_good), (">", bad - low_bad, good - low_good)):
                gain = p * (math.log(p / (p + n)) - math.log(bad / (bad + good))) if p else 0.0
                if gain > best_gain:
                    best, best_gain, pure = (name, side, limit), gain, n == 0
    return (best, pure) if best else None


def judged(statistics: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """Add ``base_failed``, ``rule`` (number of the first learned rule that holds, else null) and ``kept``."""
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    verdict = F.lit(None).cast("int")
    for k in reversed(range(len(rules))):
        verdict = F.when(holds(rules[k]), F.lit(k + 1)).otherwise(verdict)
    return statistics.withColumn("base_failed", failed).withColumn("rule", verdict).withColumn("kept", ~failed & F.col("rule").isNull())


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for all ``documents``; rules are learned from ``labels.quality`` (0 is bad)."""
    statistics = written(text_statistics(table(spark, folder, "documents")), "text-statistics")
    labels = table(spark, folder, "labels").where("quality is not null").select("doc_id", (F.col("quality") == 0).alias("bad"))
    labelled = written(statistics.join(labels, "doc_id").withColumn("grow", F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0), "labelled-statistics")
    rows = judged(statistics, learn_rules(labelled))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
