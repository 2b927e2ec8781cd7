"""Near-duplicate texts by SimHash fingerprints, found with Golay-code keys.

A fingerprint of 64 bits is cut into three segments of at most 23 bits. The binary Golay code
assigns every 23-bit word to exactly one codeword within three bits. Two fingerprints that
differ in at most three bits have two segments that differ in at most one bit each. For such
a segment, the codeword of one side is also a codeword within reach of a one-bit change of
the other side. A fingerprint therefore files itself, for each pair of segments, under its
own codeword in one segment and all reachable codewords in the other, and every pair to be
linked meets under a key. All meetings are verified by their real distance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.components import connected
from keelson.llm.shared import byte_values, stored

MAX_DISTANCE = 3
#: First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
PAIRS = ((0, 1), (0, 2), (1, 2))
#: Generator polynomial of the binary Golay code of length 23.
GENERATOR = 0b110001110101


def simhash(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """Fingerprint of the text's word shingles: a bit is set if most of their hashes set it."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    starts = [0, *(ends[:-1]).tolist()]
    width = min(shingle, len(tokens))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts, (ends[width - 1 :] - 1).tolist(), strict=False)
    hashes = np.array([digest(joined[a:b], seed) for a, b in spans], "<u8")
    set_bits = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[k : k + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    most = np.packbits(2 * set_bits > len(hashes), bitorder="little")
    return int(most.view("<i8")[0])


def fingerprint(shingle: int = 3) -> Callable[[Column], Column]:
    """Column function: the fingerprint as a signed long; zero for null and empty texts."""

    @F.arrow_udf("bigint")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t or b"", shingle) for t in byte_values(texts)], pa.int64())

    return run


def golay_corrections() -> np.ndarray:
    """For each of the 2,048 remainders, the one error of up to three bits that leaves it."""
    single = []
    for bit in range(23):
        rest = 1 << bit
        for top in range(22, 10, -1):
            if rest >> top & 1:
                rest ^= GENERATOR << (top - 11)
        single.append(rest)
    errors = np.zeros(2048, np.int64)
    for a in range(23):
        errors[single[a]] = 1 << a
        for b in range(a):
            errors[single[a] ^ single[b]] = 1 << a | 1 << b
            for c in range(b):
                errors[single[a] ^ single[b] ^ single[c]] = 1 << a | 1 << b | 1 << c
    return errors


class GolayDecoder:
    """Number of the codeword within three bits of each 23-bit word."""

    def __init__(self) -> None:
        self.errors = golay_corrections()

    def __call__(self, word: np.ndarray) -> np.ndarray:
        rest = word.copy()
        for top in range(22, 10, -1):
            rest ^= (rest >> top & 1) * (GENERATOR << (top - 11))
        return (word ^ self.errors[rest]) >> 11


def golay_keys(prints: np.ndarray, decode: GolayDecoder) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys under which each fingerprint (unsigned) is filed."""
    near = []
    for first, width in SEGMENTS:
        segment = (prints >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64)
        near.append(decode(segment[:, None] ^ np.array([0, *(1 << b for b in range(width))])))
    rows, keys = [], []
    for number, (i, j) in enumerate(PAIRS):
        a, b = near[i], near[j]
        filed = np.sort(np.hstack([a << 12 | b[:, :1], a[:, :1] << 12 | b[:, 1:]]), axis=1)
        new = np.hstack([np.ones((len(filed), 1), bool), filed[:, 1:] != filed[:, :-1]])
        rows.append(np.nonzero(new)[0])
        keys.append(filed[new] | number << 24)
    return np.concatenate(rows), np.concatenate(keys)


def _filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decode = GolayDecoder()
    for batch in batches:
        prints = batch.column(0).to_numpy()
        rows, keys = golay_keys(prints.view(np.uint64), decode)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[rows])], ["key", "print"])


def linked(prints: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of positions that connect all fingerprints within reach of each other.

    Each reached fingerprint is compared with those not reached yet only, so a dense group
    costs little more than its size, and the pairs form trees.
    """
    left, pairs = np.arange(len(prints)), []
    while len(left):
        todo, left = [left[0]], left[1:]
        while todo and len(left):
            at = todo.pop()
            close = np.bitwise_count(prints[left] ^ prints[at]) <= MAX_DISTANCE
            reached = left[close]
            pairs += [(at, x) for x in reached]
            todo += list(reached)
            left = left[~close]
    return pairs


def link_sorted(keys: np.ndarray, prints: np.ndarray, near: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Links among the fingerprints (unsigned) of each run of equal keys. Runs of up to
    ``near`` members are compared all at once, longer ones by :func:`linked`."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    sizes = np.diff(np.r_[starts, len(keys)])
    short = np.repeat(sizes <= near, sizes)
    one, two = [], []
    for apart in range(1, near):
        same = short[apart:] & (keys[apart:] == keys[:-apart])
        at = np.flatnonzero(same)
        at = at[np.bitwise_count(prints[at] ^ prints[at + apart]) <= MAX_DISTANCE]
        one.append(prints[at])
        two.append(prints[at + apart])
    for start, size in zip(starts[sizes > near], sizes[sizes > near], strict=True):
        pairs = np.array(linked(prints[start : start + size]), np.int64).reshape(-1, 2) + start
        one.append(prints[pairs[:, 0]])
        two.append(prints[pairs[:, 1]])
    return np.concatenate([*one, np.zeros(0, np.uint64)]), np.concatenate([*two, np.zeros(0, np.uint64)])


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

    def found(until: int) -> pa.RecordBatch:
        one, two = link_sorted(keys[:until], prints[:until])
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (one, two)], ["a", "b"])

    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy()])
        prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
        if len(keys) and (until := int(np.searchsorted(keys, keys[-1]))):
            yield found(until)
            keys, prints = keys[until:], prints[until:]
    yield found(len(keys))


def fingerprint_links(prints: DataFrame, block: int = 50_000, sampled: int = 64) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints (column ``print``, distinct longs) that
    are at most three bits apart, directly or through others.

    A key under which far more than ``block`` fingerprints are filed is split: they fall into
    blocks, and each pair of blocks is compared in its own task. Which keys need that is
    estimated from every ``sampled``-th fingerprint; it decides only how the work is divided.
    """
    filed = prints.select("print").mapInArrow(_filed, "key bigint, print bigint")
    some = prints.where(F.pmod(F.xxhash64("print"), F.lit(sampled)) == 0).select("print")
    crowded = some.mapInArrow(_filed, "key bigint, print bigint").groupBy("key").count()
    crowded = stored(crowded.where(F.col("count") * sampled > block), "crowded-keys")
    parts = F.coalesce(F.ceil(F.col("count") * sampled / block), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("print"), parts).cast("int")
    split = filed.join(crowded, "key", "left").select("key", "print", parts.alias("parts"), own.alias("own"))
    pair = F.least("own", "other") * F.col("parts") + F.greatest("own", "other")
    split = split.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = split.select((pair.cast("bigint") * (1 << 26) + F.col("key")).alias("key"), "print")
    met = rows.repartition("key").sortWithinPartitions("key")
    return met.mapInArrow(_links, "a bigint, b bigint").distinct()


def group_members(ids: Column, text: Column, docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``id``, ``print`` and ``group_id`` (the group's smallest id) for every row of ``docs``.

    Equal fingerprints are reduced to one row before the search, so groups of copies cost
    nothing more.
    """
    marked = stored(docs.select(ids.alias("id"), fingerprint(shingle)(text).alias("print")), "fingerprints")
    prints = stored(marked.groupBy("print").agg(F.min("id").alias("least")), "distinct-fingerprints")
    groups = connected(fingerprint_links(prints), "a", "b").withColumnRenamed("node", "print")
    rooted = prints.join(groups, "print", "left").select("print", "least", F.coalesce("root", "print").alias("root"))
    rooted = stored(rooted, "rooted-fingerprints")
    named = rooted.groupBy("root").agg(F.min("least").alias("group_id"))
    named = stored(rooted.join(named, "root").select("print", "group_id"), "fingerprint-groups")
    return marked.join(named, "print").select("id", "print", "group_id")


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every document.

    Documents are linked if their fingerprints differ in at most three bits, and a component
    holds all that links connect; ``component_id`` is its smallest id. Texts without a word,
    null included, have fingerprint zero and are linked like any other. Rows with a null id
    get their component's smallest id, or null if it has none.
    """
    members = group_members(F.col("doc_id"), F.col("text"), docs, shingle)
    digits = F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint")
    return members.select(F.col("id").alias("doc_id"), digits, F.col("group_id").alias("component_id"))


def one_per_group(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` with one row of every near-duplicate group: the one with the smallest ``doc_id``.

    A row without an id stays only if no row of its group has one. Of rows that are equal in
    id and text, one stays. Only the ids of removed rows meet the texts.
    """
    identity = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.xxhash64("text").alias("content"))
    members = group_members(identity, F.col("text"), docs, shingle)
    counted = members.groupBy("id").agg(F.count("*").alias("n"), F.first("group_id").alias("group_id"))
    other = counted.where((F.col("n") > 1) | (F.col("id") != F.col("group_id")))
    other = stored(other.select("id.*", (F.col("id") == F.col("group_id")).alias("stays")), "surplus-documents")
    packed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own"))
    same = F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own") == F.col("content"))
    single = packed.join(other, same, "left_anti").select("row.*")
    repeated = other.where("stays")
    if repeated.isEmpty():
        return single
    kept = packed.join(repeated, same).groupBy("own_id", "own").agg(F.first("row").alias("row"))
    return single.unionByName(kept.select("row.*"))
