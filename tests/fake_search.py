"""A made-up search service for tests: canned pages chained by cursor tokens."""

from __future__ import annotations

import json
from urllib.parse import parse_qs, urlparse


def _page(n: int, token: str | None) -> str:
    meta = {"result_count": 1}
    if token:
        meta["next_token"] = token
    post = {"id": f"p{n}", "author_id": "u1", "conversation_id": "c1", "created_at": "2024-03-01T10:00:00.000Z",
            "text": "café 東京", "public_metrics": {"like_count": n, "quote_count": 0, "reply_count": 0, "retweet_count": 0}}
    return json.dumps({"data": [post], "meta": meta}, ensure_ascii=False)


_busy: set[str] = set()


def fetch(url: str, headers: dict) -> tuple[int, str]:
    params = parse_qs(urlparse(url).query)
    query = params["query"][0]
    token = params.get("next_token", [None])[0]
    if query == "seven pages":
        n = 1 if token is None else int(token[1:]) + 1
        return 200, _page(n, f"t{n}" if n < 7 else None)
    if query == "loop":
        return 200, _page(1, "same")
    if query == "busy once" and url not in _busy:
        _busy.add(url)
        return 429, "{}"
    if query == "error":
        return (200, _page(1, "t1")) if token is None else (503, "<html>unavailable</html>")
    return 200, _page(1, "")
