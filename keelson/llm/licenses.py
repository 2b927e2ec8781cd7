"""Licence wording found by template matching.

A template is licence text with two kinds of markup. ``<<beginOptional>> ... <<endOptional>>``
encloses wording that may be missing, and ``<<var;words=a-b>>`` stands for ``a`` to ``b``
words of any kind (names, years, changed wording). Each template becomes a small automaton
over words, so punctuation, case and line breaks never matter, while every mandatory word
has to stand in its place.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame

from keelson.llm.shared import per_text, words

#: Wording that names a licence wherever its words stand next to each other.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_NO_WARRANTY = """
<<var;words=0-3>> software is provided <<beginOptional>>by <<var;words=1-12>><<endOptional>> "as is"
"""

#: Licence label and template text, in the markup described above.
TEMPLATES = [
    ("mit", """<<beginOptional>>Copyright <<var;words=1-16>><<endOptional>>
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice
        <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or
        substantial portions of the Software."""),
    ("isc", """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for
        any purpose with or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies."""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: <<beginOptional>>1<<endOptional>> Redistributions of source
        code must retain the above copyright notice, this list of conditions and the following disclaimer.
        <<beginOptional>>2<<endOptional>> Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other materials provided
        with the distribution. <<beginOptional>><<beginOptional>>3<<endOptional>> Neither the name of
        <<var;words=1-16>> may be used to endorse or promote products derived from this software without specific
        prior written permission.<<endOptional>>""" + _NO_WARRANTY),
    ("apache-2", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License."""),
    ("apache-2", "licensed under <<beginOptional>>the<<endOptional>> apache <<beginOptional>>license<<endOptional>> "
        "<<beginOptional>>version<<endOptional>> 2 0"),
    ("mit", "under the <<beginOptional>>terms of the<<endOptional>> MIT license"),
    ("gpl-2", "<<beginOptional>>under the terms of<<endOptional>> the GNU General Public License "
        "<<beginOptional>>as published by the Free Software Foundation either<<endOptional>> version 2"),
    ("gpl-3", "<<beginOptional>>under the terms of<<endOptional>> the GNU General Public License "
        "<<beginOptional>>as published by the Free Software Foundation either<<endOptional>> version 3"),
    ("lgpl", "the GNU Lesser General Public License"),
    ("mpl-2", "subject to the terms of the Mozilla Public License <<beginOptional>>v<<endOptional>> "
        "<<beginOptional>>version<<endOptional>> 2 0"),
    ("cc-by-nc", "licensed under <<beginOptional>>a<<endOptional>> Creative Commons Attribution NonCommercial"),
    ("cc-by-sa", "licensed under <<beginOptional>>a<<endOptional>> Creative Commons Attribution ShareAlike"),
    ("cc-by-sa", "licensed under cc by sa"),
]

_MARKUP = re.compile(r"<<(beginOptional|endOptional|var;words=(\d+)-(\d+))>>")


class Automaton:
    """States ``0..n``; from a state, a word or any word leads on, and free steps skip regions."""

    def __init__(self, template: str):
        self.by_word: list[dict[bytes, int]] = [{}]
        self.by_any: list[int | None] = [None]
        self.free: dict[int, set[int]] = defaultdict(set)
        self.mandatory: list[bytes] = []
        opened: list[int] = []
        at = 0
        for markup, low, high, text in self._parts(template):
            if markup == "beginOptional":
                opened.append(self._last())
            elif markup == "endOptional":
                self.free[opened.pop()].add(self._last())
            elif markup:
                for k in range(int(high)):
                    at = self._last()
                    self.by_any[at] = self._new()
                    if k >= int(low):
                        opened.append(at)
                for _ in range(int(high) - int(low)):
                    self.free[opened.pop()].add(self._last())
            else:
                for word in words(text.encode()):
                    at = self._last()
                    self.by_word[at][word] = self._new()
                    if not opened:
                        self.mandatory.append(word)
        if opened:
            raise ValueError("an optional region is not closed")
        self.end = self._last()
        self.closure = [self._reach(s) for s in range(self.end + 1)]
        self.first = {w for s in self.closure[0] for w in self.by_word[s]}
        self.any_first = any(self.by_any[s] is not None for s in self.closure[0])

    @staticmethod
    def _parts(template: str):
        at = 0
        for m in _MARKUP.finditer(template):
            yield "", None, None, template[at : m.start()]
            yield m[1], m[2], m[3], ""
            at = m.end()
        yield "", None, None, template[at:]

    def _last(self) -> int:
        return len(self.by_word) - 1

    def _new(self) -> int:
        self.by_word.append({})
        self.by_any.append(None)
        return self._last()

    def _reach(self, state: int) -> frozenset[int]:
        found, todo = {state}, [state]
        while todo:
            for s in self.free[todo.pop()] - found:
                found.add(s)
                todo.append(s)
        return frozenset(found)

    def match(self, text: list[bytes], start: int) -> int | None:
        """End (exclusive) of the longest accepted run of words from ``start``, or None."""
        states, best = self.closure[0], None
        for k in range(start, len(text)):
            after: set[int] = set()
            for s in states:
                if (to := self.by_word[s].get(text[k])) is not None:
                    after |= self.closure[to]
                if (to := self.by_any[s]) is not None:
                    after |= self.closure[to]
            if not after:
                break
            if self.end in after:
                best = k + 1
            states = after
        return best


@lru_cache
def compiled(templates: tuple[tuple[str, str], ...]) -> list[tuple[str, Automaton, bytes]]:
    """Label, automaton and the longest mandatory word of each template."""
    made = [(label, Automaton(text)) for label, text in templates]
    return [(label, a, max(a.mandatory, key=len)) for label, a in made]


def count_words(text: bytes) -> int:
    """Number of words, counted on the bytes without building them."""
    in_word = np.zeros(256, bool)
    in_word[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
    inside = in_word[np.frombuffer(text, np.uint8)]
    return int(np.count_nonzero(inside[1:] & ~inside[:-1]) + inside[:1].sum())


def license_matches(text: Column, phrases=None, templates=None) -> Column:
    """Licence wording of each text as a struct: ``n_words``; ``n_base``, ``first_word`` and
    ``last_word``, the places of the plain phrases; ``base_labels`` and ``labels``; ``score``.

    ``labels`` joins the labels of phrases and templates; ``score`` is the share of the
    text's words that belong to licence wording. A null or empty text has no words, no
    places, empty labels and a score of zero.
    """
    phrases = [(words(p.encode()), label) for p, label in (phrases or PHRASES).items()]
    templates = tuple(templates or TEMPLATES)

    def find(raw: bytes | None) -> tuple:
        lower = (raw or b"").lower()
        near = [(p, label) for p, label in phrases if all(w in lower for w in p)]
        likely = [(label, a) for label, a, rare in compiled(templates) if rare in lower]
        if not near and not likely:
            return count_words(lower), 0, None, None, "", "", 0.0
        text = words(lower)
        starts, base, found, covered = [], set(), set(), np.zeros(len(text) + 1, np.int64)
        where = defaultdict(list)
        for k, w in enumerate(text):
            where[w].append(k)
        for phrase, label in near:
            for k in where[phrase[0]]:
                if text[k : k + len(phrase)] == phrase:
                    starts.append(k)
                    base.add(label)
                    covered[k] += 1
                    covered[k + len(phrase)] -= 1
        for label, automaton in likely:
            begins = range(len(text)) if automaton.any_first else sorted({k for w in automaton.first for k in where[w]})
            done = 0
            for k in begins:
                if k >= done and (end := automaton.match(text, k)):
                    found.add(label)
                    covered[k] += 1
                    covered[end] -= 1
                    done = end
        share = np.count_nonzero(np.cumsum(covered)[:-1]) / max(len(text), 1)
        return (
            len(text), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | found)), float(share),
        )

    fields = {
        "n_words": "bigint", "n_base": "bigint", "first_word": "bigint", "last_word": "bigint",
        "base_labels": "string", "labels": "string", "score": "double",
    }
    return per_text(find, fields)(text)


def scan_licenses(docs: DataFrame, text_col: str = "text", keep=("doc_id",), phrases=None, templates=None) -> DataFrame:
    """``keep`` columns of every document with the fields of :func:`license_matches`."""
    found = docs.select(*keep, license_matches(docs[text_col], phrases, templates).alias("_found"))
    return found.select(*keep, "_found.*")
