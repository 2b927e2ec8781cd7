"""Toxic passages as maximum-scoring runs of words.

Every word carries the log-odds of standing in a toxic rather than a clean text. A passage
is a run of words whose scores add up to a maximum; how high a clean text of the same length
would score by chance follows an extreme-value law, which turns the best passages into a
probability for the whole text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.shared import WORD_PATTERN, ascii_lower, per_text, share_of_ids, stored, words

SPANS = "array<struct<start:bigint,stop:bigint,score:double>>"


@dataclass(frozen=True)
class ToxicWords:
    """Word scores, the cost of every other word, and the constants of the extreme-value law."""

    scores: dict[bytes, float] = field(default_factory=dict)
    gap: float = 0.1
    scale: float = 1.0
    rate: float = 0.1
    level: float = 0.02


def passages(text: list[bytes], model: ToxicWords) -> list[tuple[int, int, float]]:
    """All maximal scoring runs as (first word, end, score), in linear time.

    Runs under construction wait on a stack with the running total before and after them. A
    new scoring word joins the latest earlier run that started from a lower total, unless
    that run already reached as high; runs in between become part of the joined one. Each run
    remembers its latest lower-starting predecessor, which keeps the search linear overall.
    """
    runs: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, 0
    for k, word in enumerate(text):
        score = model.scores.get(word)
        if score is None:
            continue
        low = total - model.gap * (k - last)
        total, last, start, keep = low + score, k + 1, k, len(runs)
        while True:
            lower = keep - 1
            while lower >= 0 and runs[lower][2] >= low:
                lower = runs[lower][4]
            if lower < 0 or runs[lower][3] >= total:
                break
            start, _, low, _, _ = runs[lower]
            keep = lower
        del runs[keep:]
        runs.append((start, last, low, total, lower))
    return [(start, end, high - low) for start, end, low, high, _ in runs]


def chance(score: float, n_words: int, model: ToxicWords) -> float:
    """Expected number of runs this high in a clean text of ``n_words`` words."""
    return model.rate * n_words * math.exp(-model.scale * score)


def _place(words: str, k: Column) -> Column:
    return F.xxhash64(F.try_element_at(words, F.when(k > 0, k)), F.try_element_at(words, k + 1), F.try_element_at(words, k + 2))


def fit_toxic_words(labelled: DataFrame, prior_share: float = 0.1, z: float = 3.0, gap: float = 0.1) -> ToxicWords:
    """Learn word scores from a bounded set of rows with ``text`` and ``toxic`` (0 or 1).

    Log-odds get a Dirichlet prior proportional to each word's overall frequency and worth
    ``prior_share`` of the texts, so rare words stay near zero. Words with log-odds more than
    ``z`` standard errors above zero keep their score; every other word costs ``gap``. Without
    both kinds of text nothing scores.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("toxic").isin(0, 1)).select("text", "toxic")
    # A word counts once between the same neighbours, so copied texts do not multiply rare words.
    each = rows.select("toxic", F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(WORD_PATTERN), F.lit(0)).alias("words"))
    placed = F.transform("words", lambda w, k: F.struct(w.alias("word"), _place("words", k).alias("place")))
    each = each.select("toxic", F.explode(placed).alias("found"))
    each = each.select("toxic", "found.*").distinct()
    counts = each.groupBy("word").agg(
        F.sum(F.col("toxic").cast("double")).alias("t"), F.sum(1.0 - F.col("toxic")).alias("c")
    )
    counts = stored(counts, "toxic-word-counts")
    totals = counts.agg(F.sum("t"), F.sum("c")).first()
    toxic_words, clean_words = (totals[0] or 0.0), (totals[1] or 0.0)
    if not toxic_words or not clean_words:
        return ToxicWords(gap=gap)
    prior = (F.col("t") + F.col("c")) * prior_share
    weight = (toxic_words + clean_words) * prior_share
    t, c = F.col("t") + prior, F.col("c") + prior
    odds = F.log(t / (toxic_words + weight - t)) - F.log(c / (clean_words + weight - c))
    scored = counts.select("word", "c", odds.alias("odds"), F.sqrt(1 / t + 1 / c).alias("error"))
    found = scored.where(F.col("odds") > F.greatest(F.lit(2 * gap), z * F.col("error"))).collect()
    scores = {r.word.encode(): r.odds - gap for r in found}
    background = [((r.c + 0.5) / clean_words, r.odds - gap) for r in found]
    return ToxicWords(scores, gap, *_extreme_value(background, gap))


def _extreme_value(background: list[tuple[float, float]], gap: float) -> tuple[float, float]:
    """Scale and rate of the extreme-value law for clean text, from each scoring word's clean
    frequency and score: the scale makes the expected exponential score one, and runs begin
    at the rate of scoring words."""
    share = sum(p for p, _ in background)

    def excess(scale: float) -> float:
        return sum(p * math.expm1(scale * s) for p, s in background) + (1 - share) * math.expm1(-scale * gap)

    low, high = 1e-3, 1.0
    if not background or excess(low) >= 0:
        return 1.0, max(share, 1e-9)
    while excess(high) < 0:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    start = sum(p * math.exp(low * s) for p, s in background)
    return low, max(start, 1e-9)


def toxicity(text: Column, model: ToxicWords) -> Column:
    """Struct of ``score`` (0 to 1), ``n_passages``, ``first_word``/``end_word`` of the worst
    significant passage, and ``passages`` for each text: spans of words of all significant
    passages in text order, each with the score it would give the text alone.

    ``score`` weighs the chance that a clean text of this length holds passages as high as
    the observed ones against the model's significance level; it passes 0.5 where they are
    significant. Null and empty texts, and texts without scoring words, score zero.
    """

    def judge(raw: bytes | None) -> tuple:
        text = words(raw or b"")
        found = [(chance(s, len(text), model), a, b) for a, b, s in passages(text, model)]
        real = [x for x in found if x[0] <= model.level]
        if not found:
            return 0.0, 0, None, None, []
        worst = min(found)
        expected = worst[0] if not real else math.prod(x[0] / model.level for x in real) * model.level
        where = worst[1:] if real else (None, None)
        spans = [{"start": a, "stop": b, "score": model.level / (model.level + x)} for x, a, b in sorted(real, key=lambda r: r[1])]
        return model.level / (model.level + expected), len(real), *where, spans

    fields = {"score": "double", "n_passages": "bigint", "first_word": "bigint", "end_word": "bigint", "passages": SPANS}
    return per_text(judge, fields)(text)


def toxic_model(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, max_labels=10_000) -> ToxicWords:
    """Model of the labelled documents outside one fold (``crc32`` of the id modulo ``folds``).

    The fit uses a bounded sample: about ``max_labels`` labels, chosen by a hash of the id,
    which is also why that side of the join may be broadcast.
    """
    marks = labels.where(share_of_ids(F.col("doc_id"), folds) != held_out).select("doc_id", "toxic").distinct()
    share = max_labels / max(marks.count(), 1)
    marks = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    return fit_toxic_words(docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id"))


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """Toxicity of every document: ``doc_id``, ``held_out``, ``score``, ``predicted`` and the
    fields of the passages. Rows with a null id teach nothing and count as not held out."""
    model = toxic_model(docs, labels, folds, held_out)
    held = F.coalesce(share_of_ids(F.col("doc_id"), folds) == held_out, F.lit(False)).alias("held_out")
    scored = docs.select("doc_id", held, toxicity(F.col("text"), model).alias("_toxic"))
    return scored.select(
        "doc_id", "held_out", "_toxic.score", (F.col("_toxic.score") >= 0.5).cast("int").alias("predicted"),
        "_toxic.n_passages", "_toxic.first_word", "_toxic.end_word", "_toxic.passages",
    )
