"""Line-first cleaning: judge each line, drop the failing ones, reject texts that lose too much."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame

from keelson.llm.shared import per_text

SYMBOLS = b"#*$%&|<>"
#: Wording of page furniture in English, German, French and Spanish. A short line that holds one
#: of these is no prose, and neither is a longer one that holds two different ones.
BOILERPLATE = re.compile(
    "cookie policy|privacy policy|terms of (?:use|service)|all rights reserved|enable javascript|lorem ipsum|sign (?:in|up)|log ?in"
    "|subscribe|newsletter|read more|click here|share (?:this|on)|by continuing|(?:this|our) (?:web ?)?site|(?:uses?|accept) cookies|you agree"
    "|datenschutz|alle rechte vorbehalten|nutzungsbedingungen|cookies verwende|verwende[tn]? cookies|weiterlesen|impressum"
    "|politique de confidentialité|tous droits réservés|conditions d.utilisation|utilise des cookies|lire la suite|en poursuivant"
    "|política de (?:privacidad|cookies)|todos los derechos reservados|condiciones de uso|(?:usa|utiliza) cookies|leer más|al continuar"
    .encode(), re.IGNORECASE,
)
#: Scripts that write words without blanks, and how many of their characters count as a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")
WORD_LENGTH = 4
SEPARATORS = {b"|", b">", b"\xc2\xbb", b"\xe2\x80\xba", b"/", b"\xe2\x80\xa2", b"\xc2\xb7"}
CLOSING = tuple(x.encode() for x in (".", "!", "?", ":", ";", "…", '"', "'", "”", "»", ")", "。", "！", "？"))


def line_fails(words: list[bytes], max_symbols: float = 0.1, max_separators: float = 0.2, short: int = 8, notice: int = 60) -> bool:
    """Whether a line with these words is navigation, boilerplate, symbol noise or a fragment.

    Separators between words mark menus, symbols inside them mark noise. A line of fewer than
    ``short`` words fails without closing punctuation, or if it holds boilerplate wording; a line
    of up to ``notice`` words fails if it holds two kinds of such wording. Scripts without blanks
    count a few characters as a word.
    """
    if sum(w in SEPARATORS for w in words) > max_separators * len(words):
        return True
    line = b" ".join(words)
    if len(line) - len(line.translate(None, SYMBOLS)) > max_symbols * len(line):
        return True
    if len(words) > notice:
        return False
    wording = {x.lower() for x in BOILERPLATE.findall(line)}
    if len(words) >= short:
        return len(wording) > 1
    if wording:
        return True
    if not line.endswith(CLOSING):
        return line.isascii() or len(UNSPACED.findall(line.decode("utf-8", "replace"))) < short * WORD_LENGTH
    return False


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words that lie in a window of ``width`` words found twice or more in the text."""
    windows = list(zip(*(words[k:] for k in range(width)), strict=False))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    inside = np.zeros(len(words), bool)
    starts = np.fromiter((k for k, w in enumerate(windows) if counts[w] > 1), np.int64)
    for k in range(width):
        inside[starts + k] = True
    return int(np.count_nonzero(inside))


def line_quality(text: Column, min_words: int = 50, max_repeated: float = 0.5, max_lost: float = 0.5) -> Column:
    """Counts and verdict of each text as a struct.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines
    equal to an earlier one) and ``n_repeat_words`` describe the whole text. ``base_failed``
    marks texts of fewer than ``min_words`` words or with more than ``max_repeated`` of them
    in repeated windows. ``kept`` is false for those and for texts of which failing lines and
    repeated lines hold more than ``max_lost`` of the words. ``clean_text`` is the text without
    failing and repeated lines. A null text counts as empty.
    """

    def judge(raw: bytes | None) -> tuple:
        raw = raw or b""
        words = raw.split()
        n = len(words)
        chars = sum(map(len, words))
        if not raw.isascii():
            chars -= int(np.count_nonzero((np.frombuffer(raw, np.uint8) & 0xC0) == 0x80))
        symbols = len(raw) - len(raw.translate(None, SYMBOLS))
        seen: set[bytes] = set()
        copies = lost = 0
        left = []
        for line in raw.split(b"\n"):
            before = lost
            if tokens := line.split():
                if line in seen:
                    copies += 1
                    lost += len(tokens)
                elif line_fails(tokens):
                    lost += len(tokens)
                seen.add(line)
            if lost == before:
                left.append(line)
        repeated = repeated_words(words)
        failed = n < min_words or repeated > max_repeated * n
        kept = not failed and lost <= max_lost * n
        return n, chars, symbols, copies, repeated, failed, kept, b"\n".join(left).decode()

    fields = {
        "n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint",
        "n_repeat_words": "bigint", "base_failed": "boolean", "kept": "boolean", "clean_text": "string",
    }
    return per_text(judge, fields)(text)


def judge_lines(docs: DataFrame, text_col: str = "text", keep=("doc_id",)) -> DataFrame:
    """``keep`` columns of every document with the fields of :func:`line_quality`."""
    return docs.select(*keep, line_quality(docs[text_col]).alias("_judged")).select(*keep, "_judged.*")
