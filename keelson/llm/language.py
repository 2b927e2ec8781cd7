"""Language identification by compression.

Each language gets a zstandard dictionary of plain text in that language. A text belongs to
the language whose dictionary makes it smallest, since shared letter sequences compress away.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache

import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.shared import per_text, share_of_ids, stored

UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")
#: zstandard levels for texts below and from ``SHORT`` bytes. The slow one also finds matches
#: of three bytes, which is most of what a short text offers.
SHORT, SHORT_LEVEL, LEVEL = 256, 19, 3


def plain_letters(text: str) -> bytes:
    """Lower-case words of letters only, so that case, numbers and symbols say nothing."""
    found = LETTERS.findall(text.lower())
    # Numerals such as fractions also count as word characters.
    return " ".join(w for x in found for w in ([x] if x.isalpha() else "".join(c if c.isalpha() else " " for c in x).split())).encode()


def pieces(text: Column, order: Column, max_bytes: Column, parts: int = 8) -> Column:
    """The whole text, or about ``max_bytes`` bytes of a longer one: a piece of each of its
    ``parts`` equal parts, from a place given by ``order``."""
    length, size = F.length(text), F.octet_length(text)
    part = F.floor(length / parts)
    width = F.floor(length * (max_bytes / size) / parts)
    starts = [1 + k * part + F.pmod(order, part - width + 1) for k in range(parts)]
    cut = F.concat_ws(" ", *(F.substring(text, start.cast("int"), width.cast("int")) for start in starts))
    return F.when(size <= max_bytes, text).otherwise(cut)


def sample_per_language(
    labelled: DataFrame, per_language: int, text_bytes: int = 1 << 13, language_bytes: int = 1 << 17
) -> DataFrame:
    """At most ``per_language`` different texts of each language, chosen by a hash of the text.

    Copies count once everywhere. A first, hashed cut by each language's number of different
    texts leaves few for the exact ranking, so one very common language does not meet in a task.
    Texts of more than ``text_bytes`` bytes give pieces of that size, or larger ones if the
    language has too few texts to reach ``language_bytes``.
    """
    rows = labelled.select("lang", F.xxhash64("text").alias("order"), "text")
    kinds = rows.select("lang", "order").distinct().groupBy("lang").agg(F.count("*").alias("n"))
    share = F.pmod(F.col("order"), F.lit(1 << 20)) / float(1 << 20)
    near = rows.join(stored(kinds, "language-counts"), "lang").where(share * F.col("n") <= 3.0 * per_language)
    max_bytes = F.greatest(F.lit(float(text_bytes)), language_bytes / F.col("n"))
    near = near.select("lang", "order", pieces(F.col("text"), F.col("order"), max_bytes).alias("text"))
    near = near.groupBy("lang", "order").agg(F.min("text").alias("text"))
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("order")))
    return ranked.where(F.col("rank") <= per_language).select("lang", "order", "text")


def language_dictionaries(
    labelled: DataFrame, per_language: int = 100, dictionary_bytes: int = 1 << 17, text_bytes: int = 1 << 13
) -> dict[str, bytes]:
    """Raw dictionary content per language from rows with ``text`` and ``lang``.

    The model is fitted on a bounded sample: up to ``per_language`` texts per language, long
    ones in pieces of ``text_bytes`` bytes, of which the first ``dictionary_bytes`` bytes are kept.
    """
    usable = labelled.where(F.col("lang").isNotNull() & (F.octet_length("text") > 0))
    content: dict[str, bytes] = {}
    sample = sample_per_language(usable, per_language, text_bytes, dictionary_bytes)
    for row in sorted(sample.collect(), key=lambda r: (r.lang, r.order, r.text)):
        if len(content.get(row.lang, b"")) < dictionary_bytes:
            content[row.lang] = content.get(row.lang, b"") + plain_letters(row.text) + b"\n"
    return {lang: text[:dictionary_bytes] for lang, text in content.items()}


@lru_cache(maxsize=4)
def _compressors(content: tuple[tuple[str, bytes], ...], level: int) -> list[tuple[str, zstandard.ZstdCompressor]]:
    made = []
    for lang, text in content:
        dictionary = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=level)
        made.append((lang, zstandard.ZstdCompressor(level=level, dict_data=dictionary, write_content_size=False)))
    return made


def predict_language(
    text: Column, dictionaries: dict[str, bytes], piece_bytes: int = 4096, margin: float = 0.02
) -> Column:
    """Struct of ``lang_pred``, ``score`` (0 to 1) and ``reliable`` for each text.

    The whole text is compressed in pieces, so that a long text cannot become its own
    dictionary; the smallest sum wins, equal sums go to the first language by name. ``score``
    is the winner's share of the evidence. The answer is not ``reliable`` if the runner-up is
    less than ``margin`` larger. Null texts, texts without a letter and an empty model give
    ``und`` with a score of zero.
    """
    content = tuple(sorted(dictionaries.items()))

    def predict(raw: bytes | None) -> tuple:
        letters = plain_letters((raw or b"").decode())
        if not content or not letters:
            return UNKNOWN, 0.0, False
        level = LEVEL
        if len(letters) < SHORT:
            # Blocks that gain too little are stored as they are; blanks make every block gain.
            level, letters = SHORT_LEVEL, letters.ljust(2 * SHORT)
        pieces = [letters[k : k + piece_bytes] for k in range(0, len(letters), piece_bytes)]
        sizes = sorted((sum(len(c.compress(p)) for p in pieces), lang) for lang, c in _compressors(content, level))
        best = sizes[0][0]
        weights = [math.exp(-50.0 * (size - best) / best) for size, _ in sizes]
        apart = len(sizes) == 1 or sizes[1][0] - best >= margin * best
        return sizes[0][1], 1.0 / sum(weights), apart

    return per_text(predict, {"lang_pred": "string", "score": "double", "reliable": "boolean"})(text)


def identify_languages(docs: DataFrame, folds: int = 4, held_out: int = 2, **options) -> DataFrame:
    """Language of every document, learned from the labelled documents outside one fold.

    ``doc_id``, ``held_out``, ``lang_pred``, ``score``, ``reliable``. The fold of a document is
    ``crc32`` of its id modulo ``folds``; documents in fold ``held_out``, without an id or
    without a ``lang`` teach nothing. Rows with a null id count as not held out.
    """
    fold = share_of_ids(F.col("doc_id"), folds)
    dictionaries = language_dictionaries(docs.where(fold != held_out).select("text", "lang"))
    guess = predict_language(F.col("text"), dictionaries, **options)
    held = F.coalesce(fold == held_out, F.lit(False)).alias("held_out")
    return docs.select("doc_id", held, guess.alias("_guess")).select("doc_id", "held_out", "_guess.*")
