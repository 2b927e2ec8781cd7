"""Benchmark passages in training texts, found by winnowing.

Every run of ``width`` consecutive words of a benchmark item that also stands in a document
is an occurrence. Both sides hash their runs of ``gram`` words and keep, in every stretch of
``width`` words, only the smallest hash. A shared run of ``width`` words has the same smallest
hash on both sides, so no occurrence can be missed; each meeting is then extended word by
word in both directions, which also removes chance meetings.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.shared import WORD_PATTERN, ascii_lower, per_text, words

SPANS = "array<struct<start:bigint,stop:bigint>>"


def run_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` word numbers."""
    n = len(ids) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, length, np.uint64)
    for k in range(length):
        total = (total ^ ids[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def winnowed(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions that hold the smallest hash of at least one window; ties all count."""
    n = len(hashes) - window + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    least = hashes[:n].copy()
    for k in range(1, window):
        np.minimum(least, hashes[k : k + n], out=least)
    best = np.zeros(len(hashes), np.uint64)
    for k in range(window):
        np.maximum(best[k : k + n], least, out=best[k : k + n])
    return np.flatnonzero(best == hashes)


class ItemIndex:
    """Winnowed fingerprints of benchmark items, with the items' words to extend meetings."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], width: int = 10, gram: int = 5):
        self.width, self.gram = width, gram
        self.numbers: dict[bytes, int] = {}
        self.names: list[str | None] = []
        self.texts: list[np.ndarray] = []
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for name, text in items:
            ids = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words((text or "").encode())], np.uint64)
            if not len(ids):
                continue
            item = len(self.names)
            self.names.append(name)
            self.texts.append(ids)
            if len(ids) < width:
                self.short[len(ids)][int(run_hashes(ids, len(ids))[0])].append(item)
                continue
            hashes = run_hashes(ids, gram)
            for at in winnowed(hashes, width - gram + 1):
                self.places[int(hashes[at])].append((item, int(at)))
        self.short = {n: dict(found) for n, found in self.short.items()}
        self.hashes = np.array(sorted(self.places), np.uint64)

    def find(self, text: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged spans of hit words, and the names of the items found."""
        ids = np.array([self.numbers.get(w, 0) for w in text], np.uint64)
        spans: set[tuple[int, int]] = set()
        found: set[int] = set()
        hashes = run_hashes(ids, self.gram)
        chosen = winnowed(hashes, self.width - self.gram + 1)
        reached: dict[tuple[int, int], int] = {}
        for at in chosen[_member(hashes[chosen], self.hashes)].tolist():
            for item, place in self.places[int(hashes[at])]:
                if reached.get((item, at - place), -1) > at:
                    continue
                start, stop = _extended(ids, self.texts[item], at, place)
                reached[item, at - place] = stop
                if stop - start >= self.width:
                    spans.add((start, stop))
                    found.add(item)
        for length, known in self.short.items():
            hashes = run_hashes(ids, length)
            for at in np.flatnonzero(_member(hashes, np.array(sorted(known), np.uint64))).tolist():
                for item in known[int(hashes[at])]:
                    if np.array_equal(ids[at : at + length], self.texts[item]):
                        spans.add((at, at + length))
                        found.add(item)
        merged: list[tuple[int, int]] = []
        for start, stop in sorted(spans):
            if merged and start <= merged[-1][1]:
                merged[-1] = merged[-1][0], max(merged[-1][1], stop)
            else:
                merged.append((start, stop))
        return merged, {self.names[i] for i in found} - {None}


def _member(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _extended(text: np.ndarray, item: np.ndarray, at: int, place: int) -> tuple[int, int]:
    """The longest run around ``text[at]`` and ``item[place]`` that both share."""
    back, ahead = min(at, place), min(len(text) - at, len(item) - place)
    before = text[at - back : at][::-1] != item[place - back : place][::-1]
    after = text[at : at + ahead] != item[place : place + ahead]
    left = int(before.argmax()) if before.any() else back
    right = int(after.argmax()) if after.any() else ahead
    return at - left, at + right


def item_blocks(
    benchmark: DataFrame, max_words: int = 5_000_000, min_item_words: int = 1, **options
) -> list[Callable[[Column], Column]]:
    """One column function per block of benchmark items.

    The items are the queries of this search: they are read in blocks of about ``max_words``
    words, and each block's index is broadcast. A usual benchmark fits one block. Items of
    fewer than ``min_item_words`` words are not searched for. Each function gives a struct of
    ``n_words``, ``hits`` (spans of hit words) and ``items``.
    """
    spark = benchmark.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("name"), "text")
    n_words = F.regexp_count(ascii_lower(F.col("text")), F.lit(WORD_PATTERN))
    items = items.where(n_words >= min_item_words)
    total = items.agg(F.sum(n_words)).first()[0] or 0
    blocks = -(-total // max_words) or 1
    made = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        index = spark.sparkContext.broadcast(ItemIndex(part.distinct().collect(), **options))

        def search(raw: bytes | None, index=index) -> tuple:
            text = words(raw or b"")
            hits, found = index.value.find(text)
            return len(text), [{"start": a, "stop": b} for a, b in hits], sorted(found)

        made.append(per_text(search, {"n_words": "bigint", "hits": SPANS, "items": "array<string>"}))
    return made


def find_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``doc_id``, ``n_words``, ``hits`` (spans of hit words), ``items`` (sorted ids) and ``n_hit``
    for every document.

    An item shorter than ``width`` words counts as a whole; one without words never occurs. An
    item without an id still marks words but is not listed. A null text has no words. Repeated
    rows all get their result.
    """
    searches = item_blocks(benchmark, **options)
    parts = [
        docs.select("doc_id", F.xxhash64("text").alias("content"), search(F.col("text")).alias("found"))
        for search in searches
    ]
    if len(parts) == 1:
        found = parts[0].select("doc_id", "found.*")
    else:
        every = parts[0]
        for part in parts[1:]:
            every = every.union(part)
        merged = every.groupBy("doc_id", "content", "found.n_words").agg(
            F.array_distinct(F.flatten(F.collect_set("found.hits"))).alias("hits"),
            F.array_distinct(F.flatten(F.collect_set("found.items"))).alias("items"),
            (F.count("*") / len(parts)).cast("int").alias("copies"),
        )
        merged = merged.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        found = merged.select("doc_id", "n_words", "hits", F.array_sort("items").alias("items"))
    return found.withColumn("n_hit", span_length(F.col("hits")))


def span_length(spans: Column) -> Column:
    """Number of words covered by an array of spans, which may overlap."""
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("reach"))

    def add(state: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span["stop"] - F.greatest(span["start"], state["reach"])).cast("bigint")
        return F.struct((state["n"] + new).alias("n"), F.greatest(state["reach"], span["stop"]).alias("reach"))

    return F.aggregate(F.array_sort(spans), start, add, lambda state: state["n"])
