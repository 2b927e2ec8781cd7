"""Fill-in-the-middle training texts: a text is cut at two places and its middle moves to the end.

Cuts fall between units, which are runs of ASCII letters and single other characters. To find
a cut in a long text without listing its units, the text is divided into fixed blocks, and a
Fenwick tree keeps how many units and characters begin in them. A descent over the tree finds
the block of a cut, and only that block is searched.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.shared import byte_values

#: Bytes of a block.
BLOCK = 4096
LETTER = np.zeros(256, bool)
LETTER[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = True

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CUT = "units bigint, first bigint, second bigint"


class UnitIndex:
    """Counts of units and characters of one UTF-8 text, for finding the place of any unit."""

    def __init__(self, text: bytes, block: int = BLOCK):
        self.text, self.block = np.frombuffer(text, np.uint8), block
        self.blocks = -(-len(text) // block)
        counts = np.zeros((self.blocks + 1, 2), np.int64)
        for k in range(self.blocks):
            units, chars = self._begins(k)
            counts[k + 1] = units.sum(), chars.sum()
        upto = counts.cumsum(0)
        ends = np.arange(self.blocks + 1)
        #: ``tree[i]`` sums the blocks from ``i`` without its lowest set bit up to ``i``.
        self.tree = upto - upto[ends & (ends - 1)]
        self.units, self.chars = map(int, upto[-1])

    def _begins(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Which bytes of a block begin a unit, and which begin a character."""
        part = self.text[k * self.block : (k + 1) * self.block]
        letter = LETTER[part]
        follows = np.empty_like(letter)
        follows[1:] = letter[:-1]
        follows[0] = k > 0 and LETTER[self.text[k * self.block - 1]]
        chars = (part & 0xC0) != 0x80
        return chars & ~(letter & follows), chars

    def chars_before(self, unit: int) -> int:
        """Characters in front of a unit, counted from 0; those of the whole text for its end."""
        if unit >= self.units:
            return self.chars
        block = chars = 0
        for bit in reversed(range(self.blocks.bit_length())):
            after = block + (1 << bit)
            if after <= self.blocks and self.tree[after, 0] <= unit:
                block = after
                unit -= int(self.tree[after, 0])
                chars += int(self.tree[after, 1])
        units, begins = self._begins(block)
        return chars + int(begins[: np.flatnonzero(units)[unit]].sum())


def _cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Units of each text and the characters in front of two cuts, drawn by two random numbers."""
    found = []
    for text, *draws in zip(byte_values(texts), one.to_pylist(), other.to_pylist(), strict=True):
        index = UnitIndex(text)
        places = sorted(draw % (index.units + 1) for draw in draws)
        found.append((index.units, *map(index.chars_before, places)))
    columns = list(zip(*found, strict=True)) or [()] * 3
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["units", "first", "second"])


def draws(key: Column, seed: int) -> list[Column]:
    """Four random numbers below 2^32 that depend only on the key's text and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every document.

    ``plain`` percent of the texts stay as they are, and so do empty ones and those that hold a
    marker; ``suffix_first`` percent of the others start with the suffix (``spm``), the rest with
    the prefix (``psm``). Null texts count as empty and a null id as an empty one. The draws
    depend on the id alone, so repeated rows and reruns give the same output.
    """
    text = F.coalesce("text", F.lit(""))
    one, other, keep, order = draws(F.col("doc_id"), seed)
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    rows = docs.select("doc_id", text.alias("text"), one.alias("one"), other.alias("other"), keep.alias("keep"), order.alias("order"))
    whole = (F.col("text") == "") | marked | (F.col("keep") % 100 >= 100 - plain)
    form = F.when(whole, "plain").when(F.col("order") % 100 < suffix_first, "spm").otherwise("psm")
    cut = rows.select("doc_id", "text", form.alias("form"), F.arrow_udf(_cuts, CUT)("text", "one", "other").alias("cut"))
    first, second = F.col("cut.first"), F.col("cut.second")
    prefix = F.concat(F.lit(PREFIX), _part("text", F.lit(0), first))
    suffix = F.concat(F.lit(SUFFIX), _part("text", second, F.length("text")))
    middle = F.concat(F.lit(MIDDLE), _part("text", first, second))
    output = (
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .otherwise(F.concat(suffix, prefix, middle))
    )
    moved = F.col("form") != "plain"
    return cut.select(
        "doc_id", F.col("cut.units").alias("n"), "form", F.when(moved, first).alias("prefix_chars"),
        F.when(moved, second - first).alias("middle_chars"), output.alias("output"),
    )


def _part(text: str, start: Column, stop: Column) -> Column:
    """Characters of a text from ``start`` up to ``stop``, both counted from 0."""
    return F.substring(text, (start + 1).cast("int"), (stop - start).cast("int"))


def restored(output: str, form: str) -> Column:
    """The original text of an output column. The text itself holds no marker, so the first
    occurrence of each one is the marker that was put there."""
    size = len(PREFIX)
    p, s, m = (F.instr(output, marker) - 1 for marker in (PREFIX, SUFFIX, MIDDLE))
    middle = _part(output, m + size, F.length(output))
    psm = F.concat(_part(output, p + size, s), middle, _part(output, s + size, m))
    spm = F.concat(_part(output, p + size, m), middle, _part(output, s + size, p))
    return F.when(F.col(form) == "plain", F.col(output)).when(F.col(form) == "psm", psm).otherwise(spm)
