"""How two tokenizers cut the same texts: aligned groups of tokens, and how often two tokens go together.

Documents are shuffled by their full text, so each distinct text is tokenised and aligned
once, and counts once for every document that holds it. The measures of a text then
go back to its documents.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlake.llm.storage import sized, stored

MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

# All characters that the byte-level tokenizer takes for white space.
_WHITE = "\t-\r \x85\xa0  -     　"

# Both tokenizers cut where white space that begins with a space or a line feed follows another character.
_UNIT = re.compile(f"[{_WHITE}]*[^{_WHITE}]+(?:(?![ \n])[{_WHITE}]+[^{_WHITE}]*)*|[{_WHITE}]+")


def _byte_values() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from U+0100 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class PairAligner:
    """A byte-level tokenizer (A) and a SentencePiece one (B), with the units of text aligned before kept at hand.

    A unit is a word with the white space before it. No token reaches over its edges, so a text is
    the sequence of its units.
    """

    def __init__(self, byte_level_path: str, piece_path: str, max_units: int = 200_000):
        # One Spark task runs per core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(byte_level_path)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=piece_path)
        self._white = frozenset(filter(re.compile(f"[{_WHITE}]").match, map(chr, range(0x3001))))
        value = _byte_values()
        names = [self._a.id_to_token(i) or "" for i in range(self._a.get_vocab_size())]
        self._bytes_a = [bytes(value[c] for c in name) if set(name) <= value.keys() else name.encode() for name in names]
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        if any(re.search(f"[^▁{_WHITE}][▁ \n]|\n", piece) for piece in pieces):
            raise ValueError("the pieces of this model reach over the edges of words")
        self._bytes_b = [
            bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.size_b = len(pieces)
        self._lengths = [np.array(list(map(len, table))) for table in (self._bytes_a, self._bytes_b)]
        # How each token is written in the list of groups: A's within a group and at its end, and B's within, at the end, and at the end of a unit.
        ids = [list(map(str, range(len(table)))) for table in (self._bytes_a, self._bytes_b)]
        self._written = [i + mark for own, marks in zip(ids, (",|", ",;\n"), strict=True) for mark in marks for i in own]
        self._known: dict[str, tuple[int, int, int, bytes, str] | None] = {}
        self._max_units = max_units

    def _encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of both for ``text``. B puts a space before a text: the one it has, or else a token to leave out."""
        a = self._a.encode_batch_fast([text], add_special_tokens=False)[0].ids
        # One space alone is no text to B, which gives no token for it.
        b = self._b.encode(text[1:]) or [self._b.piece_to_id("▁")] if text[0] == " " else self._b.encode(text)[1:]
        return np.array(a, np.int64), np.array(b, np.int64)

    def _learn(self, units: list[str]) -> None:
        """Align ``units``, which keep their edges when they stand side by side."""
        a, b = self._encode("".join(units))
        spelled = "".join(units).encode()
        if any(b"".join(map(table.__getitem__, ids.tolist())) != spelled for table, ids in ((self._bytes_a, a), (self._bytes_b, b))):
            if len(units) == 1:
                self._known[units[0]] = None
                return
            for half in (units[: len(units) // 2], units[len(units) // 2 :]):
                self._learn(half)
            return
        ends_a, ends_b = (np.cumsum(length[ids]) for length, ids in zip(self._lengths, (a, b), strict=True))
        both = np.intersect1d(ends_a, ends_b, assume_unique=True)
        last_a, last_b = np.searchsorted(ends_a, both), np.searchsorted(ends_b, both)
        pairs = (a[last_a] * self.size_b + b[last_b]).tobytes()
        units_end = np.cumsum([len(unit.encode()) for unit in units])

        mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        mark_a[last_a] = 1
        mark_b[last_b] = 1
        mark_b[np.searchsorted(ends_b, units_end)] = 2
        size_a = len(self._bytes_a)
        written = np.concatenate([a + mark_a * size_a, b + mark_b * self.size_b + 2 * size_a])
        group = np.concatenate([np.searchsorted(both, ends_a) * 2, np.searchsorted(both, ends_b) * 2 + 1])
        order = written[np.argsort(group, kind="stable")].tolist()
        groups = "".join(map(self._written.__getitem__, order)).split("\n")
        upto = [np.concatenate([[0], np.searchsorted(ends, units_end, "right")]) for ends in (ends_a, ends_b, both)]
        sizes = [np.diff(n).tolist() for n in upto]
        cuts = (upto[2] * 8).tolist()
        self._known.update(zip(units, zip(*sizes, map(pairs.__getitem__, map(slice, cuts, cuts[1:])), groups), strict=False))

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, bytes, str] | None]:
        """(A tokens, B tokens, groups, linked pairs, groups as text) of a space and each text, None where tokens do not spell it."""
        split = [_UNIT.findall(" " + text) for text in texts]
        new = list(set().union(*split).difference(self._known))
        # White space at the end of a unit would join that of the next.
        loose = [unit for unit in new if unit[-1] in self._white]
        firm = [unit for unit in new if unit[-1] not in self._white]
        for at in range(0, len(firm), 5000):
            self._learn(firm[at : at + 5000])
        for unit in loose:
            self._learn([unit])
        for units in split:
            found = list(map(self._known.__getitem__, units))
            if None in found:
                yield None
            else:
                n_a, n_b, n_groups, pairs, groups = zip(*found, strict=True)
                yield sum(n_a), sum(n_b), sum(n_groups), b"".join(pairs), ";".join(groups)
        if len(self._known) > self._max_units:  # frequent units came early and stay
            self._known = dict(islice(self._known.items(), self._max_units // 2))


@cache
def pair_aligner(byte_level_path: str, piece_path: str) -> PairAligner:
    """The aligner of this process: later tasks of a worker go on with the units it knows."""
    return PairAligner(byte_level_path, piece_path)


def _portions(batch: pa.RecordBatch, size: int = 2_000_000) -> Iterator[tuple[list[str], list[int]]]:
    """The texts of a batch and their numbers of copies, texts of about ``size`` characters at a time."""
    texts, copies, held = [], [], 0
    for text, n in zip(batch.column(0), batch.column(1), strict=True):
        texts.append(text.as_py())
        copies.append(n.as_py())
        held += len(texts[-1])
        if held >= size:
            yield texts, copies
            texts, copies, held = [], [], 0
    yield texts, copies


def aligned_texts(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Each distinct text of ``docs`` that both tokenizers spell exactly, aligned once.

    Returns text_sha256 (binary), copies (rows with the text), n_a, n_b (tokens), n_groups, groups_sha256 of the
    groups ``a1,a2|b1;a3|b2,b3``, and pairs: for each link, A's id times B's vocabulary size plus B's id, as 64-bit integers.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = pair_aligner(byte_level_path, piece_path)
        names = ["text_sha256", "copies", "n_a", "n_b", "n_groups", "groups_sha256", "pairs"]
        for batch in batches:
            for texts, copies in _portions(batch):
                found = zip(texts, copies, aligner.align(texts), strict=True)
                rows = [
                    (hashlib.sha256(text.encode()).digest(), n, *sizes[:3], hashlib.sha256(sizes[4].encode()).hexdigest(), sizes[3])
                    for text, n, sizes in found
                    if sizes
                ]
                if rows:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True))), names=names)

    texts = docs.select(F.col("text").cast("string").alias("text")).where(F.col("text") != "")
    return (
        texts.groupBy("text")
        .agg(F.count(F.lit(1)).alias("copies"))
        .mapInArrow(align, "text_sha256 binary, copies long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs binary")
    )


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n): how often each two tokens end together, all copies of a text included.

    The bytes of one of the two tokens end those of the other, so however large the corpus,
    there are at most as many pairs as the vocabularies have bytes, ids of equal bytes aside.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            lists = [np.frombuffer(p.as_py(), np.int64) for p in batch.column(0)]
            weights = np.repeat(batch.column(1).to_numpy(), list(map(len, lists)))
            pairs, place = np.unique(np.concatenate([pairs, *lists]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, weights])).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"pair": pairs, "n": counts})

    return aligned.select("pairs", "copies").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def align_tokenizers(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """How the two tokenizers agree on each row of ``docs`` (doc_id, text); both get a space and the text.

    Returns doc_id, n_a and n_b (tokens), n_groups (stretches between places where both cut),
    n_links (pairs of tokens that end together), n_best (links that are the most frequent ones of their B token in
    the whole corpus), count_sum (how often the pairs behind the links occur there) and groups_sha256. Null and empty
    texts and those that a tokenizer does not spell exactly have zeros and an empty
    groups_sha256. Repeated rows stay repeated and count each.
    """
    spark = docs.sparkSession
    aligned = stored(aligned_texts(docs, byte_level_path, piece_path), "aligned-texts")
    counts = pair_counts(aligned).toPandas().sort_values("pair")
    pairs, n = counts["pair"].to_numpy(), counts["n"].to_numpy()
    size_b = pair_aligner(byte_level_path, piece_path).size_b
    highest = np.zeros(size_b, np.int64)
    np.maximum.at(highest, pairs % size_b, n)
    shared = spark.sparkContext.broadcast((pairs, n, n == highest[pairs % size_b]))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = shared.value
        for batch in batches:
            rows = []
            for links in batch.column(0):
                at = np.searchsorted(pairs, np.frombuffer(links.as_py(), np.int64))
                rows.append((len(at), int(best[at].sum()), int(n[at].sum())))
            found = [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *found], names=[*names[1:], "n_links", "n_best", "count_sum"])

    names = ["pairs", "text_sha256", "n_a", "n_b", "n_groups", "groups_sha256"]
    measured = stored(
        aligned.select(*names).mapInArrow(
            measure,
            "text_sha256 binary, n_a long, n_b long, n_groups long, groups_sha256 string, n_links long, n_best long, count_sum long",
        ),
        "text-measures",
    )
    keyed = docs.select("doc_id", F.unhex(F.sha2(F.col("text").cast("string"), 256)).alias("text_sha256"))
    return keyed.join(sized(measured), "text_sha256", "left").select(
        "doc_id",
        *[F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in MEASURES],
        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"),
    )
