"""Plain Python statements of what the corpus operators return, for comparison on small tables."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def copies(docs: dict[int, str | None]) -> dict[int, tuple]:
    groups = defaultdict(list)
    for doc, text in docs.items():
        groups[(text or "").translate({ord(c): None for c in SPACE})].append(doc)
    out = {}
    for bare, members in groups.items():
        keep = min(members, key=lambda d: (-len(docs[d] or ""), d))
        for doc in members:
            out[doc] = (keep, len(members), doc == keep, sha256(bare))
    return out


def line_dedup(docs: dict[int, str | None], min_docs: int = 3, min_chars: int = 20) -> dict[int, tuple]:
    holders = defaultdict(set)
    key = lambda line: line.strip(SPACE).translate(LOWER)
    for doc, text in docs.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = {}
    for doc, text in docs.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(k := key(x)) < min_chars or len(holders[k]) < min_docs or max(holders[k]) == doc]
        out[doc] = (len(lines), len(lines) - len(kept), sha256("\n".join(kept)))
    return out


def url_rule(url: str | None, rules: list[tuple[str, str]]) -> tuple[str, str, str | None, str | None]:
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    host = host.translate(LOWER)
    fits = []
    for verdict, rule in rules:
        name, _, tail = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + tail):
            fits.append((len(rule), rule, verdict))
    best = max(fits, default=(0, None, None))
    return host, path, best[1], best[2]
