"""Personal data in texts: strict patterns, completed by a skip-chain random field.

Four strict patterns give the base spans.  Looser mentions (a phone number
without its country code, a card number with a typing error) are nodes of a
conditional random field over each document.  Neighbouring mentions and, by
skip edges, distant mentions that look alike share potentials; loopy belief
propagation then labels them consistently.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart.llm.common import table

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)

#: The strict patterns, with possessive repeats so that no text takes more than linear time.
EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
EMAIL_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Any number, with up to two separators between digits.
NUMBER = re.compile(r"[0-9](?:[\x20().-]{0,2}[0-9])*+")
NOT_DIGIT = re.compile(r"[^0-9]+")
LUHN_DOUBLE = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

#: A number with fewer digits identifies nobody and is no mention.
LEAST_DIGITS = 8
#: Two numbers look alike when their last digits agree.
SHARED_DIGITS = 8

Span = tuple[int, int, int]


def luhn_valid(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[-1::-2])) + sum(LUHN_DOUBLE[int(d)] for d in digits[-2::-2])
    return total % 10 == 0


def strict_spans(text: str) -> list[Span]:
    """(kind, start, end) of the strict patterns, by kind, then start.

    Matches are leftmost and do not overlap within a kind; a match that
    fails its check is dropped without another try inside it.
    """
    spans: list[Span] = []
    at, floor = text.find("@"), 0
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in EMAIL_LOCAL:
            start -= 1
        host = EMAIL_HOST.match(text, at) if start < at else None
        if host:
            floor = host.end()
            spans.append((0, start, floor))
        else:
            floor = at + 1
        at = text.find("@", floor)
    for m in IP.finditer(text):
        if all(len(part := p.lstrip("0")) < 4 and int(part or 0) <= 255 for p in m.groups()):
            spans.append((1, m.start(), m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = NOT_DIGIT.sub("", m[0])
            if 16 <= len(digits) <= 19 and luhn_valid(digits):
                spans.append((2, m.start(), m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 8 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
                spans.append((3, m.start(), m.end()))
    return spans


class Mention:
    """A node of the field: a strict span, or a looser number whose kind is open."""

    __slots__ = ("kind", "start", "end", "shape", "key")

    def __init__(self, text: str, kind: int, start: int, end: int):
        self.kind, self.start, self.end = kind, start, end
        digits = NOT_DIGIT.sub("", text[start:end])
        marks = "".join(sorted(set(text[start:end]) & set(" ().-")))
        self.shape = "@" if kind == 0 else f"{min(len(digits), 20)}{marks}"
        self.key = text[start:end].lower() if kind == 0 else digits[-SHARED_DIGITS:]


def mentions(text: str, spans: list[Span]) -> list[Mention]:
    """All nodes of a document in text order: strict spans, and other long numbers."""
    nodes = [Mention(text, *span) for span in spans]
    taken = sorted((start, end) for _, start, end in spans)
    i = 0
    for m in NUMBER.finditer(text):
        if m.end() - m.start() < LEAST_DIGITS:
            continue
        while i < len(taken) and taken[i][1] <= m.start():
            i += 1
        if i < len(taken) and taken[i][0] < m.end():
            continue
        if len(NOT_DIGIT.sub("", m[0])) >= LEAST_DIGITS:
            nodes.append(Mention(text, NONE, m.start(), m.end()))
    return sorted(nodes, key=lambda n: (n.start, n.kind))


def links(nodes: list[Mention]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Chain edges between neighbours, and skip edges to the previous mention that looks alike."""
    chain = [(i - 1, i) for i in range(1, len(nodes))]
    skip, last = [], {}
    for i, node in enumerate(nodes):
        if node.key in last:
            skip.append((last[node.key], i))
        last[node.key] = i
    return chain, skip


def field_counts(texts: pd.Series) -> Counter:
    """Counts that the potentials are estimated from: shapes by kind, agreement of linked strict spans."""
    counts: Counter = Counter()
    for text in texts:
        nodes = mentions(text, strict_spans(text)) if text else []
        for node in nodes:
            counts["shape", node.shape, node.kind] += 1
        for name, edges in zip(("chain", "skip"), links(nodes), strict=True):
            for a, b in edges:
                if nodes[a].kind != NONE and nodes[b].kind != NONE:
                    counts[name, "", int(nodes[a].kind == nodes[b].kind)] += 1
    return counts


class Field:
    """Log potentials of the random field, trained piecewise from corpus counts."""

    def __init__(self, counts: dict[tuple[str, str, int], int]):
        self.shapes: dict[str, np.ndarray] = {}
        for (what, shape, kind), n in counts.items():
            if what == "shape":
                self.shapes.setdefault(shape, np.full(NONE + 1, 0.1))[kind] += n
        self.shapes = {k: np.log(v / v.sum()) for k, v in self.shapes.items()}
        self.unseen = np.log(np.array([0.01] * NONE + [1 - 0.01 * NONE]))
        self.bonus = {
            name: math.log((counts.get((name, "", 1), 0) + 1) / (counts.get((name, "", 0), 0) + 1) * (1 if name == "chain" else NONE))
            for name in ("chain", "skip")
        }
        # Neighbours of one kind are a hint at most; only mentions that look alike may settle a label.
        self.bonus["chain"] = max(-0.5, min(0.5, self.bonus["chain"]))
        self.bonus["skip"] = max(0.0, self.bonus["skip"])

    def added(self, text: str, spans: list[Span], sure: float = 0.9, passes: int = 20) -> list[Span]:
        """Spans whose kind follows from the other mentions of the document.

        Loopy belief propagation runs until the messages settle.  A strict
        span keeps its kind.  A looser mention gets one if its marginal
        probability reaches ``sure``.
        """
        nodes = mentions(text, spans)
        chain, skip = links(nodes)
        alike = {i for edge in skip for i in edge}
        if not any(nodes[i].kind == NONE for i in alike):
            return []
        own = np.array([self.shapes.get(n.shape, self.unseen) for n in nodes])
        for i, node in enumerate(nodes):
            if node.kind != NONE:
                own[i] = -50.0
                own[i, node.kind] = 0.0
        edges = np.array(chain + skip)
        bonus = np.array([self.bonus["chain"]] * len(chain) + [self.bonus["skip"]] * len(skip))
        source, target = np.concatenate([edges[:, 0], edges[:, 1]]), np.concatenate([edges[:, 1], edges[:, 0]])
        back = np.concatenate([np.arange(len(edges)) + len(edges), np.arange(len(edges))])
        gain = np.expm1(np.concatenate([bonus, bonus]))[:, None]
        sent = np.zeros((len(source), NONE + 1))
        for _ in range(passes):
            belief = own.copy()
            np.add.at(belief, target, sent)
            given = belief[source] - sent[back]
            given = np.exp(given - given.max(axis=1, keepdims=True))
            given /= given.sum(axis=1, keepdims=True)
            fresh = np.log1p(gain * given)
            moved = np.abs(fresh - sent).max()
            sent = 0.5 * sent + 0.5 * fresh
            if moved < 1e-3:
                break
        belief = own.copy()
        np.add.at(belief, target, sent)
        belief = np.exp(belief - belief.max(axis=1, keepdims=True))
        belief /= belief.sum(axis=1, keepdims=True)
        kinds = belief[:, :NONE].argmax(axis=1)
        return [
            (int(kinds[i]), node.start, node.end)
            for i, node in enumerate(nodes)
            if node.kind == NONE and i in alike and belief[i, kinds[i]] >= sure
        ]


def train_field(documents: DataFrame) -> Field:
    """Estimate the potentials from the strict spans of all documents.

    Only counts leave the executors: one row for each shape and kind.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            counts.update(field_counts(batch["text"]))
        yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["what", "shape", "kind", "n"])

    rows = documents.select("text").where("text RLIKE '[0-9@]'").mapInPandas(count, "what string, shape string, kind int, n long")
    total = rows.groupBy("what", "shape", "kind").agg(F.sum("n").alias("n")).collect()
    return Field({(r["what"], r["shape"], r["kind"]): r["n"] for r in total})


def personal_spans(documents: DataFrame, field: Field | None = None) -> DataFrame:
    """Find personal data in every whole text.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  A
    null or empty text has no spans; repeated rows are each answered.
    Returns ``doc_id``, ``strict`` and ``spans``: arrays of (kind, start,
    end) in code points, end exclusive, sorted by kind as in ``KINDS``, then
    start.  ``spans`` holds the strict ones and those that the field adds.
    """
    field = field or train_field(documents)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        named = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans]
        for batch in batches:
            strict, full = [], []
            for text in batch["text"]:
                spans = strict_spans(text) if text else []
                strict.append(named(spans))
                full.append(named(sorted(spans + field.added(text, spans))) if text else [])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "strict": strict, "spans": full})

    spans = "array<struct<kind: string, start: int, end: int>>"
    return documents.select("doc_id", "text").mapInPandas(find, f"doc_id long, strict {spans}, spans {spans}")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of all ``documents``: counts by kind, a digest of the strict spans, all spans as text."""
    found = personal_spans(table(spark, folder, "documents"))
    joined = lambda name: F.array_join(F.transform(name, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(joined("strict"), 256).alias("base_sha256"), joined("spans").alias("spans"))
