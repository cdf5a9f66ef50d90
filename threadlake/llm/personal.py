"""Personal data in texts: fixed patterns first, then contexts learned from what they found.

The fixed patterns find well-formed e-mail addresses, IP addresses, card and phone
numbers. They are the seeds of a bootstrap: the words before a seed form a lexical pattern;
patterns and the identifiers they introduce make a graph, which Spark scores in rounds;
patterns that almost only introduce known identifiers then reveal those that no fixed
pattern knows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlake.llm.storage import sized, stored

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# No match can begin inside a run of digits: its beginning would have matched.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# An identifier-like word: it has an @ or at least four digits.
_CANDIDATE = re.compile(r"(?<!\S)(?:[^\s@]*+@|[^\s0-9]*+[0-9](?:[^\s0-9]*+[0-9]){3})\S*")
_WORD = re.compile(r"\S+")
_EDGES = "()[]{}<>\"'.,;:!?*#%&$"

SPANS = "array<struct<kind:string,start:int,end:int>>"
CANDIDATES = "array<struct<pattern:string,instance:string,kind:string,start:int,end:int>>"


def _luhn(digits: str) -> bool:
    double = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return (sum(map(int, digits[-1::-2])) + sum(double[int(d)] for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of the address pattern, found from each @ outwards so that long words stay cheap."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        else:
            free = at + 1
        at = text.find("@", max(free, at + 1))


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all well-formed identifiers, by kind and position."""
    out = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(int(part[-4:]) <= 255 and len(part.lstrip("0")) <= 3 for part in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            out.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            out.append(("phone", *m.span()))
    return out


def _context(text: str, start: int) -> str:
    """The two words before ``start`` in lower case, digits masked: a lexical pattern."""
    width = 80
    words = _WORD.findall(text[max(0, start - width) : start])
    while len(words) < 3 and width < start:  # the first word may be cut
        width *= 2
        words = _WORD.findall(text[max(0, start - width) : start])
    words = words[-2:]
    return re.sub("[0-9]", "0", " ".join(words).lower())


def _candidates(text: str, spans: list[tuple[str, int, int]]) -> list[tuple]:
    """Seeds and other identifier-like words with the words before them; ``kind`` is null for non-seeds."""
    digest = lambda value: hashlib.blake2b(value.lower().encode("utf-8", "replace"), digest_size=12).hexdigest()
    found = [(_context(text, s), digest(text[s:e]), kind, s, e) for kind, s, e in spans]
    taken = sorted((s, e) for _, s, e in spans)
    at = 0
    for m in _CANDIDATE.finditer(text):
        start = m.start() + len(m[0]) - len(m[0].lstrip(_EDGES))
        end = m.end() - (len(m[0]) - len(m[0].rstrip(_EDGES)))
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if start < end and (at == len(taken) or taken[at][0] >= end):
            found.append((_context(text, start), digest(text[start:end]), None, start, end))
    return [c for c in found if c[0]]


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        spans = [fixed_spans(text) for text in batch["text"]]
        found = [_candidates(t, s) if s or "@" in t or _CANDIDATE.search(t) else [] for t, s in zip(batch["text"], spans, strict=True)]
        yield pd.DataFrame({"row": batch["row"], "doc_id": batch["doc_id"], "spans": spans, "candidates": found})


def confident_patterns(
    candidates: DataFrame, rounds: int = 3, min_score: float = 0.8, min_seeds: int = 5
) -> DataFrame:
    """(pattern, kind) of the contexts that introduce identifiers of one kind almost without exception.

    ``candidates`` has pattern, instance and kind (null when no fixed pattern knows the
    instance). Seeds score 1. Each round scores a pattern by the mean score of its distinct
    instances, and an instance that is no seed by the mean of its patterns. A
    pattern needs ``min_seeds`` distinct seeds and ``min_score``.
    """
    edges = stored(candidates.groupBy("pattern", "instance").agg(F.max("kind").alias("kind")), "pattern-edges")
    kinds = (
        edges.where(F.col("kind").isNotNull())
        .groupBy("pattern", "kind")
        .count()
        .groupBy("pattern")
        .agg(F.max_by("kind", F.struct("count", "kind")).alias("of"), F.max("count").alias("seeds"))
        .where(F.col("seeds") >= min_seeds)
    )
    graph = stored(edges.join(kinds, "pattern"), "pattern-graph")
    seed = F.when(F.col("kind") == F.col("of"), 1.0).when(F.col("kind").isNotNull(), 0.0)
    scored = graph.withColumn("score", F.coalesce(seed, F.lit(0.0)))
    for number in range(rounds):
        patterns = stored(scored.groupBy("pattern", "of").agg(F.avg("score").alias("trust")), f"patterns-{number}")
        if number == rounds - 1:
            return patterns.where(F.col("trust") >= min_score).select("pattern", F.col("of").alias("kind"))
        linked = graph.join(sized(patterns), ["pattern", "of"])
        instances = stored(linked.groupBy("instance", "of").agg(F.avg("trust").alias("belief")), f"instances-{number}")
        scored = linked.join(sized(instances), ["instance", "of"]).withColumn("score", F.coalesce(seed, F.col("belief")))
    raise ValueError("rounds must be at least 1")


def personal_data(docs: DataFrame, rounds: int = 3, min_score: float = 0.8, min_seeds: int = 5) -> DataFrame:
    """(doc_id, fixed, learned) for every row: spans of well-formed identifiers, and those found by context.

    Spans are (kind, start, end) in code points, ends excluded, by kind and position.
    ``learned`` spans overlap no fixed ones. Null texts are empty; repeated rows stay repeated.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = stored(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("string"), text.alias("text"))
        .mapInPandas(_scan, f"row long, doc_id string, spans {SPANS}, candidates {CANDIDATES}"),
        "identifiers",
    )
    candidates = found.select("row", F.inline("candidates"))
    patterns = confident_patterns(candidates.select("pattern", "instance", "kind"), rounds, min_score, min_seeds)
    learned = (
        candidates.where(F.col("kind").isNull())
        .drop("kind")
        .join(sized(patterns), "pattern")
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("kind", "start", "end"))).alias("learned"))
    )
    return found.join(learned, "row", "left").select(
        F.col("doc_id").cast(kind).alias("doc_id"),
        F.col("spans").alias("fixed"),
        F.coalesce("learned", F.array().cast(SPANS)).alias("learned"),
    )
