"""Mixture-controlled packing of documents into fixed-length token sequences.

Every source is a queue of packets, pieces of documents of at most one sequence. Deficit
round-robin serves the queues: each window grants a source credit in proportion to its
share, the source sends packets as far as its credit reaches, and what is left over or
overdrawn carries to the next window. Because a queue sends in order, the window of a
packet follows from its position in the queue, so all windows fill in parallel and the
deficits carry across partitions as well.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from functools import cache
from itertools import islice
from unicodedata import normalize

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from threadlake.llm.storage import sized, stored

SEQUENCE_TOKENS = 2048

# Tokens of one window: the unit in which sources keep their shares and one task packs.
WINDOW_TOKENS = 1 << 20

# Sequence numbers of one window; far more than its tokens need.
_SEQUENCES = 1 << 24


class WordEncoder:
    """A tokenizer that ignores case and white space, with the ids of words seen before kept at hand.

    Text is cut at spaces and line feeds, and a full stop or comma is cut off plain words:
    places where such a tokenizer always cuts, so the ids equal those of the whole text.
    """

    def __init__(self, path: str, max_words: int = 1_000_000, max_word: int = 100):
        # One Spark task runs per core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        # Words of lower-case ASCII letters need no normalising: cut at spaces, they go straight to the merges.
        self._plain = Tokenizer.from_file(path)
        self._plain.normalizer = normalizers.Sequence([])
        self._plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        size = self._tokenizer.get_vocab_size()
        self.kind = np.uint16 if size <= 1 << 16 else np.uint32
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        names = map(self._tokenizer.id_to_token, range(size)) if suffix else ()
        self._ends_word = np.array([(name or "").endswith(suffix) for name in names])
        self._known: dict[str, bytes] = {}
        self._max_words, self._max_word = max_words, max_word

    def _learn(self, words: set[str]) -> None:
        """Put the ids of ``words`` into the known ones."""
        core_of = {}
        for word in words:
            core = word[:-1] if word[-1:] in (".", ",") else word
            # Some letters become a letter and a mark, which goes with the full stop behind it.
            plain = core if core.isascii() else normalize("NFC", core).lower()
            if core.isalpha() and plain.isalpha() and len(self._ends_word):
                core_of[word] = core.lower() if core.isascii() else core
        cores = set(core_of.values()).difference(self._known)
        # Plain words are encoded many to a text; the last token of each says where it ends.
        plain = [core for core in cores if core.isascii()]
        texts = [" ".join(plain[i : i + 1000]) for i in range(0, len(plain), 1000)]
        for i, found in enumerate(self._plain.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, self.kind)
            ends = (np.flatnonzero(self._ends_word[ids]) + 1) * ids.itemsize
            data = ids.tobytes()
            starts = [0, *ends.tolist()]
            self._known.update(zip(plain[i * 1000 : i * 1000 + 1000], map(data.__getitem__, map(slice, starts, starts[1:])), strict=True))
        # Normalising can split other words, so each is a text of its own.
        others = [w for w in words if w not in core_of] + list(cores.difference(plain))
        for word, found in zip(others, self._tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            self._known[word] = np.array(found.ids, self.kind).tobytes()
        for word, core in core_of.items():
            tail = word[-1:] if word[-1:] in (".", ",") else ""
            if tail and tail not in self._known:
                self._learn({tail})
            self._known[word] = self._known[core] + (self._known[tail] if tail else b"")

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text, as bytes of ``kind``."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        new = set().union(*split).difference(self._known)
        self._learn(new)
        ids = [b"".join(map(self._known.__getitem__, text)) for text in split]
        for word in [w for w in new if len(w) > self._max_word]:
            del self._known[word]
        if len(self._known) > self._max_words:  # frequent words came early and stay
            self._known = dict(islice(self._known.items(), self._max_words // 2))
        return ids


@cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this process: later tasks of a worker go on with the words it knows."""
    return WordEncoder(path)


def _parts(texts: Iterator[str], size: int = 1_000_000) -> Iterator[tuple[list[int], list[str]]]:
    """Texts in groups of about ``size`` characters, long ones cut at spaces: (text numbers, parts)."""
    numbers, parts, held = [], [], 0
    for number, text in enumerate(texts):
        start = 0
        while start < len(text) or start == 0:
            cut = text.find(" ", start + size)
            end = max(len(text), 1) if cut < 0 else cut
            numbers.append(number)
            parts.append(text[start:end])
            held += end - start
            start = end
            if held >= size:
                yield numbers, parts
                numbers, parts, held = [], [], 0
    if parts:
        yield numbers, parts


def token_packets(docs: DataFrame, tokenizer_path: str, end_id: int = 1, packet: int = SEQUENCE_TOKENS) -> DataFrame:
    """The packets of every document: its token ids followed by ``end_id``, cut every ``packet`` tokens.

    ``at`` counts the tokens of the same source before the packet in its partition ``part``.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer_path)
        end_mark = np.array([end_id], encoder.kind).tobytes()
        part = TaskContext.get().partitionId()
        queued: dict[str, int] = {}
        rows: list[tuple] = []
        held = 0
        columns = ["doc_id", "source", "part", "at", "start", "doc_tokens", "ids"]
        for batch in batches:
            docs_of, sources = batch["doc_id"].tolist(), batch["source"].tolist()
            begun: list[bytes] = []  # ids of a document whose text came in several parts
            last = -1

            def close(number: int) -> None:
                nonlocal held
                ids = np.frombuffer(b"".join(begun) + end_mark, encoder.kind)
                source = sources[number]
                for start in range(0, len(ids), packet):
                    piece = ids[start : start + packet]
                    at = queued.get(source, 0)
                    queued[source] = at + len(piece)
                    rows.append((docs_of[number], source, part, at, start, len(ids), piece.tobytes()))
                held += len(ids)
                begun.clear()

            for numbers, parts in _parts(batch["text"]):
                for number, ids in zip(numbers, encoder.encode(parts), strict=True):
                    if last not in (-1, number):
                        close(last)
                    begun.append(ids)
                    last = number
                if held > 2_000_000:
                    yield pd.DataFrame(rows, columns=columns)
                    rows.clear()
                    held = 0
            if last >= 0:
                close(last)
        yield pd.DataFrame(rows, columns=columns)

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Ids travel as text so that null and any type pass through the batches unchanged.
    source = F.coalesce(F.col("source").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("string").alias("doc_id"), source.alias("source"), text.alias("text")
    ).mapInPandas(
        encode, "doc_id string, source string, part int, at long, start long, doc_tokens long, ids binary"
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    shares: Mapping[str, float] | None = None,
    end_id: int = 1,
    sequence_tokens: int = SEQUENCE_TOKENS,
    window_tokens: int = WINDOW_TOKENS,
) -> DataFrame:
    """Every token of ``docs`` (doc_id, source, text) placed in sequences, one row per piece of a document.

    Returns doc_id, start (tokens of the document before the piece), length, ids (token
    ids as little-endian unsigned 32-bit integers), doc_tokens, sequence_id, offset (in the sequence) and
    window. Only the last sequence of a window can be shorter than ``sequence_tokens``.

    ``shares`` sets the part of each window's tokens that a source fills; sources without
    one, and all by default, get their part of the corpus. When a source runs dry, the others
    go on in their proportions. Null and empty texts hold ``end_id`` alone; a null
    source shares the queue of the empty name. Repeated rows are packed each.
    """
    packets = stored(token_packets(docs, tokenizer_path, end_id, sequence_tokens), "token-packets")
    kind = docs.schema["doc_id"].dataType.simpleString()
    queue = W.partitionBy("source")
    end = F.max(F.col("at") + F.least(F.col("doc_tokens") - F.col("start"), F.lit(sequence_tokens)))
    in_parts = packets.groupBy("part", "source").agg(end.alias("tokens"))
    totals = in_parts.groupBy("source").agg(F.sum("tokens").alias("total"))
    corpus = totals.agg(F.sum("total")).first()[0] or 0
    part_of_corpus = F.col("total") / F.lit(max(corpus, 1))
    if shares:
        wanted = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
        part_of_corpus = F.coalesce(F.try_element_at(wanted, F.col("source")).cast("double"), part_of_corpus)
    queues = stored(
        in_parts.withColumn("before", F.sum("tokens").over(queue.orderBy("part")) - F.col("tokens"))
        .withColumn("total", F.sum("tokens").over(queue))
        .select("part", "source", "before", (part_of_corpus * window_tokens).alias("quantum")),
        "source-queues",
    )
    # A queue opens with credit between nothing and one packet, different for each source, so
    # that many small sources do not all reach their first packet in the same window.
    opening = F.pmod(F.xxhash64("source"), F.lit(1024)) / 1024
    length = F.least(F.col("doc_tokens") - F.col("start"), F.lit(sequence_tokens))
    turn = (F.col("before") + F.col("at") + opening * length) / F.col("quantum")

    def fill(window: pd.DataFrame) -> pd.DataFrame:
        window = window.sort_values(["turn", "source", "part", "at"])
        rows, position = [], 0
        number = int(window["window"].iloc[0])
        width = 2 if window["narrow"].iloc[0] else 4
        for doc, start, whole, ids in zip(
            window["doc_id"], window["start"], window["doc_tokens"], window["ids"], strict=True
        ):
            tokens = np.frombuffer(ids, np.uint16 if width == 2 else np.uint32)
            done = 0
            while done < len(tokens):
                offset = position % sequence_tokens
                piece = tokens[done : done + sequence_tokens - offset]
                sequence = number * _SEQUENCES + position // sequence_tokens
                rows.append(
                    (doc, start + done, len(piece), piece.astype("<u4").tobytes(), whole, sequence, offset, number)
                )
                done += len(piece)
                position += len(piece)
        return pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "window"])

    return (
        packets.join(sized(queues), ["part", "source"])
        .withColumn("turn", turn)
        .withColumn("window", F.floor("turn").cast("long"))
        .withColumn("narrow", F.length("ids") == length * 2)
        .groupBy("window")
        .applyInPandas(
            fill,
            "doc_id string, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, window long",
        )
        .withColumn("doc_id", F.col("doc_id").cast(kind))
    )
