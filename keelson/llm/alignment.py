"""Alignment of two tokenizers: which tokens of one cover the same text as tokens of the other.

Both sides cut the same bytes. An as-of merge finds for each token start the token of the other
side that covers it; both directions together give every overlap. Where both sides have a token
start at the same byte, the tokens before it ended together and a new group begins. Tokens of a
group are linked, and Spark counts for each pair of ids how many documents link it.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.shared import stored

#: Bytes of text that are aligned at once; a longer text is aligned alone.
BATCH_BYTES = 1 << 20
#: A group with more links than this merges equal ids before they are paired.
FOLD = 1024
LINK = "struct<a:int,b:int,n:int>"
#: The words that byte-level vocabularies split texts into before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The quick encoder runs out of stack on longer runs of white space.
LONG_BLANK = re.compile(r"\s{5000}")
SIZES = ("n_a", "n_b", "n_groups", "n_links")


def byte_alphabet() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable Latin-1 characters
    stand for themselves, and the other bytes follow in order from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteLevelTokens:
    """Token ids of a byte-level vocabulary file, and the bytes of every id."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        # Spelled-out special tokens in a text are plain text.
        self.model.encode_special_tokens = True
        alphabet = byte_alphabet()
        pieces = [b""] * self.model.get_vocab_size()
        for piece, number in self.model.get_vocab().items():
            pieces[number] = bytes(alphabet[c] for c in piece)
        self.pieces = pieces
        self.quick = self._quick()

    def _quick(self):
        """An encoder that gives the same ids in a fraction of the time, if ids rise with the order of merges."""
        import tiktoken

        spec = json.loads(self.model.to_str())
        vocabulary = spec["model"]["vocab"]
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        if spec["pre_tokenizer"].get("type") != "ByteLevel" or not spec["pre_tokenizer"].get("use_regex", True) or merged != sorted(merged):
            return None
        special = {t["id"] for t in spec["added_tokens"]}
        ranks = {piece: k for k, piece in enumerate(self.pieces) if k not in special}
        return tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [
            self.quick.encode_ordinary(f" {t}") if self.quick and not LONG_BLANK.search(t)
            else self.model.encode(f" {t}", add_special_tokens=False).ids
            for t in texts
        ]


class PieceTokens:
    """The same for a sentence-piece model, which puts a space in front of a text by itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        numbers = range(self.model.get_piece_size())
        self.pieces = [
            bytes([int(piece[1:-1], 16)]) if self.model.is_byte(k) else piece.replace("▁", " ").encode()
            for k, piece in zip(numbers, map(self.model.id_to_piece, numbers), strict=True)
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@lru_cache(4)
def tokens_of(path: str) -> ByteLevelTokens | PieceTokens:
    """The tokenizer in a file, loaded once for each Python worker."""
    return ByteLevelTokens(path) if path.endswith(".json") else PieceTokens(path)


class Side:
    """Tokens of one tokenizer over a batch of texts, laid end to end."""

    def __init__(self, tokens, texts: list[str]):
        found = tokens.encode(texts)
        self.counts = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.fromiter(chain.from_iterable(found), np.int64, self.counts.sum())
        self.pieces = pa.array(tokens.pieces, pa.binary())

    def joined(self) -> list[bytes]:
        """The bytes of each text's tokens."""
        taken = self.pieces.take(pa.array(self.ids))
        places = np.frombuffer(taken.buffers()[1], np.int32)[taken.offset :][: len(taken) + 1]
        data = memoryview(taken.buffers()[2] or b"")
        ends = places[np.append(0, self.counts.cumsum())]
        return [bytes(data[a:b]) for a, b in zip(ends, ends[1:])]

    def keep(self, texts: np.ndarray) -> None:
        """Leave out the tokens of texts that are not marked."""
        self.ids = self.ids[np.repeat(texts, self.counts)]
        self.counts = np.where(texts, self.counts, 0)

    def places(self) -> pd.DataFrame:
        """``doc``, ``at`` (first byte, counted over all texts) and ``token`` of every token."""
        sizes = pc.binary_length(self.pieces).to_numpy()[self.ids]
        return pd.DataFrame({
            "doc": np.repeat(np.arange(len(self.counts)), self.counts), "at": sizes.cumsum() - sizes, "token": np.arange(len(self.ids))
        })


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """For each token of ``a`` the token of ``b`` that covers its start (``other``, starting at
    ``other_at``), and the same for ``b``. Every overlap of two tokens is in one of them or both."""
    def covering(one: pd.DataFrame, two: pd.DataFrame) -> pd.DataFrame:
        two = two.rename(columns={"token": "other"}).assign(other_at=two["at"])
        return pd.merge_asof(one, two, on="at", by="doc")

    return covering(a, b), covering(b, a)


def group_links(a_group: np.ndarray, a_ids: np.ndarray, b_group: np.ndarray, b_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group, both ids and weight of all pairs of tokens that share a group (groups ascending)."""
    n = int(a_group[-1]) + 1 if len(a_group) else 0
    large = np.bincount(a_group, minlength=n) * np.bincount(b_group, minlength=n) > FOLD

    def folded(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        fold = large[group]
        if not fold.any():
            return group, ids, np.ones(len(ids), np.int64)
        base = int(ids.max()) + 1
        keys, times = np.unique(group[fold] * base + ids[fold], return_counts=True)
        group, ids = np.append(group[~fold], keys // base), np.append(ids[~fold], keys % base)
        order = group.argsort(kind="stable")
        return group[order], ids[order], np.append(np.ones((~fold).sum(), np.int64), times)[order]

    a_group, a_ids, a_times = folded(a_group, a_ids)
    b_group, b_ids, b_times = folded(b_group, b_ids)
    width = np.bincount(b_group, minlength=n)
    first = width.cumsum() - width
    repeat = width[a_group]
    left = np.repeat(np.arange(len(a_ids)), repeat)
    right = np.arange(len(left)) - np.repeat(repeat.cumsum() - repeat, repeat) + np.repeat(first[a_group], repeat)
    return a_group[left], a_ids[left], b_ids[right], a_times[left] * b_times[right]


def _labels(n: int, ends: str) -> list[str]:
    return [f"{k}{end}" for k in range(n) for end in ends]


class Aligner:
    """Aligns batches of texts; ``a`` and ``b`` are tokenizer files that every executor has."""

    def __init__(self, a: str, b: str):
        self.a, self.b = a, b

    def _listing(self, a: Side, b: Side, a_group: np.ndarray, b_group: np.ndarray, docs: np.ndarray) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``, with the ids of both sides in order."""
        if not len(docs):
            return [""] * len(a.counts)
        a_last, b_last = (np.append(g[1:] != g[:-1], True) for g in (a_group, b_group))
        n = len(docs)
        n_a, n_b = np.bincount(a_group, minlength=n), np.bincount(b_group, minlength=n)
        merged = np.empty(len(a.ids) + len(b.ids), np.int64)
        merged[np.arange(len(a.ids)) + (n_b.cumsum() - n_b)[a_group]] = 2 * a.ids + a_last
        merged[np.arange(len(b.ids)) + n_a.cumsum()[b_group]] = 2 * len(a.pieces) + 2 * b.ids + b_last
        text = self._names(len(a.pieces), len(b.pieces)).take(pa.array(merged))
        places = np.frombuffer(text.buffers()[1], np.int32)[text.offset :][: len(text) + 1]
        data = memoryview(text.buffers()[2])
        ends = places[np.append(0, (a.counts + b.counts).cumsum())]
        # The last group's closing mark is left out.
        return [str(data[s : max(s, e - 1)], "ascii") for s, e in zip(ends, ends[1:])]

    @staticmethod
    @lru_cache(4)
    def _names(n_a: int, n_b: int) -> pa.Array:
        return pa.array(_labels(n_a, ",|") + _labels(n_b, ",;"))

    def align(self, texts: list[bytes | None]) -> dict[str, pa.Array]:
        """Sizes, group listing and links (distinct pairs of ids with their number) of each text."""
        plain = [(t or b"").decode("utf-8", "replace") for t in texts]
        a, b = Side(tokens_of(self.a), plain), Side(tokens_of(self.b), plain)
        whole = [bool(t) and x == y == b" " + t for t, x, y in zip(texts, a.joined(), b.joined(), strict=True)]
        a.keep(np.array(whole, bool))
        b.keep(np.array(whole, bool))
        from_a, from_b = overlaps(a.places(), b.places())
        a_group = (from_a["at"] == from_a["other_at"]).to_numpy().cumsum() - 1
        begins = (from_b["at"] == from_b["other_at"]).to_numpy()
        b_group = begins.cumsum() - 1
        docs = from_b["doc"].to_numpy()[begins]
        group, ids_a, ids_b, times = group_links(a_group, a.ids, b_group, b.ids)
        base = len(b.pieces)
        keys = (docs[group] * len(a.pieces) + ids_a) * base + ids_b
        order = keys.argsort()
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        times = np.add.reduceat(times[order], first) if len(first) else times
        pair, doc = keys[first] % (len(a.pieces) * base), keys[first] // (len(a.pieces) * base)
        ends = np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32)
        links = [pa.array(x.astype(np.int32)) for x in (pair // base, pair % base, times)]
        n_links = np.bincount(doc, times, len(texts)).astype(np.int64)
        sizes = [a.counts, b.counts, np.bincount(docs, minlength=len(texts)), n_links]
        return dict(zip(SIZES, map(pa.array, sizes), strict=True)) | {
            "groups": pa.array(self._listing(a, b, a_group, b_group, docs), pa.string()),
            "links": pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(links, ["a", "b", "n"])),
        }

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
            part = sizes.cumsum() // BATCH_BYTES
            for start, stop in zip(cuts := np.flatnonzero(np.diff(part, prepend=-1, append=-1)), cuts[1:]):
                some = batch.slice(start, stop - start)
                found = self.align(some["text"].cast(pa.large_binary()).to_pylist())
                kept = {name: some[name] for name in some.schema.names if name != "text"}
                yield pa.RecordBatch.from_pydict(kept | found)


def align_texts(docs: DataFrame, a: str, b: str) -> DataFrame:
    """``row_id``, ``doc_id``, the sizes, ``groups`` and ``links`` of every document."""
    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "text")
    schema = "row_id bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint"
    return rows.mapInArrow(Aligner(a, b), f"{schema}, groups string, links array<{LINK}>")


def pair_counts(links: DataFrame) -> DataFrame:
    """``a``, ``b``, ``docs`` (documents that link the pair) and ``best`` (1 if no other partner of
    ``a`` has more)."""
    counts = links.select(F.inline("links")).groupBy("a", "b").agg(F.count("*").alias("docs"))
    counts = stored(counts, "token-pairs")
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))
    return counts.join(most, "a").select("a", "b", "docs", (F.col("docs") == F.col("most")).cast("int").alias("best"))


def frequent_pairs(counts: DataFrame, most: int) -> pa.Table:
    """The most frequent pairs, at most ``most``: all that occur more often than some number."""
    level = F.floor(F.log2("docs") * 8)
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("n")).orderBy(F.desc("level")).collect()
    least, held = float("inf"), 0
    for row in levels:
        held += row["n"]
        if held > most:
            break
        least = row["level"]
    return counts.where(level >= F.lit(least)).orderBy("a", "b").toArrow()


class LinkScores:
    """Sums the counts of each document's links to frequent pairs and lists the other links."""

    def __init__(self, pairs: pa.Table):
        a, b, self.docs, self.best = (pairs[c].to_numpy() for c in ("a", "b", "docs", "best"))
        self.keys = self._key(a, b)

    @staticmethod
    def _key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a.astype(np.int64) << 32 | b

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch["links"]
            a, b, n = (x.to_numpy() for x in links.flatten().flatten())
            doc = np.repeat(np.arange(len(links)), pc.list_value_length(links).to_numpy())
            keys = self._key(a, b)
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)
            sums = [
                np.bincount(doc[known], (n * values[at])[known], len(links)).astype(np.int64) if len(self.keys) else np.zeros(len(links), np.int64)
                for values in (self.best, self.docs)
            ]
            ends = np.searchsorted(doc[~known], np.arange(len(links) + 1)).astype(np.int32)
            rest = pa.StructArray.from_arrays([pa.array(x[~known]) for x in (a, b, n)], ["a", "b", "n"])
            kept = {name: batch[name] for name in batch.schema.names if name != "links"}
            more = {"n_best": pa.array(sums[0]), "count_sum": pa.array(sums[1]), "rest": pa.ListArray.from_arrays(pa.array(ends), rest)}
            yield pa.RecordBatch.from_pydict(kept | more)


def align_corpus(
    docs: DataFrame,
    a: str | None = None,
    b: str | None = None,
    keep: Callable[[Column], Column] = lambda groups: groups,
    frequent: int = 1 << 20,
) -> DataFrame:
    """Token alignment of every document (``doc_id``, ``text``) between two tokenizer files.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links``: tokens of both sides, groups, and pairs of
    tokens within a group; ``n_best``: links to the partner that most documents of the corpus
    link to the same token of ``a``; ``count_sum``: those documents summed over all links;
    ``groups``: ``keep`` of the listing ``a1,a2|b1;a3|b2``. The ``frequent`` pairs that occur most
    are sent to every task; the links of all others are joined.

    Null and empty texts, and texts that a tokenizer changes, have no tokens: their numbers are 0
    and their listing is empty. Repeated rows each count as a document. The files default to
    those in the folder that ``TOKENIZER_DIR`` names.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    a, b = a or f"{folder}/byte_bpe_50k.json", b or f"{folder}/piece_bpe_32k.model"
    found = align_texts(docs, a, b).withColumn("groups", keep(F.col("groups")))
    found = stored(found, "token-links")
    counts = stored(pair_counts(found), "token-pair-counts")
    scores = LinkScores(frequent_pairs(counts, frequent))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema if f.name != "links")
    scored = stored(found.mapInArrow(scores, f"{schema}, n_best bigint, count_sum bigint, rest array<{LINK}>"), "token-scores")
    rare = scored.select("row_id", F.inline("rest")).join(counts, ["a", "b"]).groupBy("row_id").agg(
        F.sum(F.col("n") * F.col("best")).alias("more_best"), F.sum(F.col("n") * F.col("docs")).alias("more_docs")
    )
    return scored.join(rare, "row_id", "left").select(
        "doc_id", *SIZES, (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_docs", F.lit(0))).alias("count_sum"), "groups",
    )
