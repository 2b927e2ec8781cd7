"""Mix text sources to target weights by Pareto order sampling.

A source's target is a number of words. Every document first gets as many whole copies as
the target holds of the entire source. The rest is drawn: each document's random odds are
divided by its inclusion odds, and documents are taken in that order until the words of the
rest are filled. The order depends only on the document's content, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.shared import stored

#: Buckets of each histogram over the sampling order, and documents that may close a source.
BUCKETS = 256
CLOSING = 3


def text_size(text: Column) -> Column:
    """Words of a text, separated by ASCII white space; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_key(source: Column) -> Column:
    """A key that is never null and keeps null apart from every real name."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit("null"))


def source_targets(sizes: DataFrame, weights=(1, 2, 3), total: float = 1.0, cap: float = 3.0) -> DataFrame:
    """Target words of each source, given one row per source with ``source`` and ``source_size``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share ``total`` times
    all words. No target exceeds ``cap`` times its source; what is cut off goes to the others
    by weight. All of it is window arithmetic over the list of sources.
    """
    everything = Window.partitionBy(F.lit(0))
    turn = F.pmod(F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
    limited = weighed.withColumn("limit", cap * F.col("source_size"))
    filled = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    after = filled.rowsBetween(0, Window.unboundedFollowing)
    words = total * F.sum("source_size").over(everything)
    # Once the sources before a row are full, the others would get this much per unit of weight.
    level = (words - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    shared = limited.withColumn("level", level)
    target = F.least("limit", F.col("weight") * F.max("level").over(everything))
    return shared.select("source", "source_size", target.cast("double").alias("target"))


def sampling_rank(identity: list[Column], size: Column, share: Column, seed: int) -> Column:
    """Rank of a document between 0 and 1: its random odds divided by its inclusion odds.

    Inclusion odds are the source's remaining share times a mild preference for longer texts,
    which carry more context per document.
    """
    uniform = (F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = F.greatest(share, F.lit(1e-12)) / F.greatest(1 - share, F.lit(1e-12)) * F.log(size + F.lit(2.0))
    ranked = uniform / (1 - uniform) / odds
    return ranked / (1 + ranked)


class SourceMix:
    """Copies of each document for one corpus: plan once, then apply to the same rows."""

    def __init__(self, docs: DataFrame, seed: int = 42, **targets):
        """Measure the sources of ``docs`` (``doc_id``, ``text``, ``source``) and find how far down
        the sampling order each source is taken."""
        self.seed = seed
        sized = stored(docs.select(*self._facts(docs)), "document-sizes")
        sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        plan = source_targets(sizes, **targets)
        ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
        # A ratio that is whole but for rounding leaves no rest to draw.
        plan = plan.withColumn("whole", F.floor(ratio + 1e-9)).withColumn("share", F.greatest(ratio - F.col("whole"), F.lit(0.0)))
        plan = stored(plan.withColumn("key", source_key(F.col("source"))).drop("source"), "source-targets")
        self.sized = sized.withColumn("key", source_key(F.col("source")))
        self.plan = self._with_cuts(plan)

    def _facts(self, docs: DataFrame) -> list[Column]:
        size = text_size(F.col("text")).alias("size")
        return [F.col("doc_id"), F.col("source"), size, F.xxhash64("text").alias("content")]

    def _ranked(self, rows: DataFrame, plan: DataFrame) -> DataFrame:
        rank = sampling_rank([F.col("doc_id"), F.col("content")], F.col("size"), F.col("share"), self.seed)
        return rows.join(plan, "key").withColumn("rank", rank)

    def _with_cuts(self, plan: DataFrame) -> DataFrame:
        """Add ``low``, ``cut`` and ``closing``: a source's documents ranked below the first, up to
        the second or among the third get one copy more.

        Two passes of histograms narrow each source to a sliver of its order, so only few
        documents are ever sorted, however large the source is.
        """
        rest = F.col("share") * F.col("source_size")
        found = plan.withColumns({"low": F.lit(0.0), "width": F.lit(1.0), "below": F.lit(0.0)})
        for _ in range(2):
            part = F.floor((F.col("rank") - F.col("low")) / F.col("width") * BUCKETS)
            ranked = self._ranked(self.sized, found).withColumn("part", part)
            inside = ranked.where(F.col("part").between(0, BUCKETS - 1))
            sums = inside.groupBy("key", "part").agg(F.sum("size").alias("words"))
            upto = F.sum("words").over(Window.partitionBy("key").orderBy("part"))
            crossed = sums.withColumn("upto", upto).join(found, "key").where(F.col("below") + F.col("upto") >= rest)
            first = crossed.groupBy("key").agg(F.min(F.struct("part", "upto", "words")).alias("at"))
            narrowed = found.join(first, "key", "left").withColumns({
                "low": F.col("low") + F.coalesce("at.part", F.lit(BUCKETS)) * F.col("width") / BUCKETS,
                "width": F.col("width") / BUCKETS,
                "below": F.col("below") + F.coalesce(F.col("at.upto") - F.col("at.words"), F.lit(0)),
            })
            found = stored(narrowed.drop("at"), "source-cuts")
        near = self._ranked(self.sized, found).where(
            (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("low") + F.col("width"))
        )
        upto = F.col("below") + F.sum("size").over(Window.partitionBy("key").orderBy("rank"))
        fitting = near.withColumn("upto", upto).where(F.col("upto") <= rest)
        cuts = fitting.groupBy("key").agg(F.max("rank").alias("cut"), F.max("upto").alias("filled"))
        found = found.join(cuts, "key", "left").withColumns({
            "cut": F.coalesce("cut", F.lit(-1.0)),
            "gap": rest - F.coalesce("filled", "below"),
            "closing": F.array().cast("array<double>"),
        })
        found = stored(found.drop("filled", "width", "below"), "source-cuts")
        # The next document is too long for the gap that is left; documents that fit it close the source.
        miss = F.abs(F.col("size") - F.col("gap"))
        for _ in range(CLOSING):
            later = self._ranked(self.sized, found).where(~self._drawn() & (miss < F.col("gap")))
            best = later.groupBy("key").agg(F.min(F.struct(miss.alias("miss"), "rank", "size")).alias("best"))
            closed = found.join(best, "key", "left").withColumns({
                "gap": F.col("gap") - F.coalesce("best.size", F.lit(0)),
                "closing": F.concat("closing", F.array_compact(F.array("best.rank"))),
            })
            found = stored(closed.drop("best"), "source-cuts")
        return found

    @staticmethod
    def _drawn() -> Column:
        early = (F.col("rank") < F.col("low")) | (F.col("rank") <= F.col("cut"))
        return early | F.array_contains("closing", F.col("rank"))

    def copies(self) -> DataFrame:
        """``doc_id``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (words) of every document."""
        return self._counted(self.sized).select(
            "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
        )

    def _counted(self, rows: DataFrame) -> DataFrame:
        extra = (self._drawn() & (F.col("share") > 0)).cast("bigint")
        return self._ranked(rows, self.plan).withColumn("copies", F.col("whole") + extra)

    def apply(self, docs: DataFrame) -> DataFrame:
        """The rows of ``docs`` that the mix takes, with all their columns and ``mix_copies``, which
        replaces a column of that name."""
        packed = docs.select(F.struct("*").alias("row"), *self._facts(docs))
        packed = packed.withColumn("key", source_key(F.col("source")))
        chosen = self._counted(packed).where(F.col("copies") > 0)
        kept = [F.col("row")[c].alias(c) for c in docs.columns if c != "mix_copies"]
        return chosen.select(*kept, F.col("copies").alias("mix_copies"))


def mix_sources(docs: DataFrame, seed: int = 42, **targets) -> DataFrame:
    """Words that the mix takes of every document; see :meth:`SourceMix.copies`.

    Null texts have size zero, null sources form the last source, and rows that are equal in id
    and text are all taken or all left. An empty corpus gives an empty result.
    """
    return SourceMix(docs, seed, **targets).copies()
