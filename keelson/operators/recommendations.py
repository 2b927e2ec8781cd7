"""Items to recommend to each loyalty card, from what all cards have bought."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.invoices import first_per_invoice
from keelson.runtime import checkpoint_root

#: Cards and candidate items that one task scores against each other: a matrix of 64 MB.
CARDS, ITEMS = 16_384, 512

#: A card's row comes before the rows of similar items that its block is scored with.
BUYS, SIMILAR = 0, 1


def card_items(invoices: DataFrame) -> DataFrame:
    """The distinct items (``item_code``) of every card; each invoice number counts once."""
    codes = F.filter(F.transform("line_items", lambda x: x["item_code"]), lambda code: code.isNotNull())
    slim = invoices.select("invoice_number", "offset", "partition", "customer_card_no", codes.alias("items"))
    first = first_per_invoice(slim, ["customer_card_no", "items"]).where(F.col("customer_card_no").isNotNull())
    return first.select("customer_card_no", F.explode("items").alias("item_code")).distinct()


def pairs_bought(bought: DataFrame) -> DataFrame:
    """Every two items (``item`` < ``other``) that some card bought, and by how many cards (``both``).

    Cards and items are both cut into parts, and a task counts the pairs that begin with one part
    of the items in the baskets of one part of the cards. Were only the cards dealt out, every task
    would send on its own count of nearly every pair."""
    spark = bought.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    card_parts = math.isqrt(tasks)
    item_parts = -(-tasks // card_parts)
    baskets = bought.groupBy("customer_card_no").agg(F.sort_array(F.collect_list("item")).alias("basket"))
    card_part = F.pmod(F.xxhash64("customer_card_no"), F.lit(card_parts))
    own_parts = F.array_distinct(F.transform("basket", lambda item: item % item_parts))
    dealt = baskets.select("basket", card_part.alias("card_part"), F.explode(own_parts).alias("item_part"))
    task = F.col("card_part") * item_parts + F.col("item_part")
    dealt = dealt.repartitionById(card_parts * item_parts, task.cast("int"))
    begun = dealt.select("basket", "item_part", F.posexplode("basket").alias("at", "item")).where(F.col("item") % item_parts == F.col("item_part"))
    later = F.slice("basket", F.col("at") + 2, F.size("basket"))
    return begun.select("item", F.explode(later).alias("other")).groupBy("item", "other").agg(F.count("*").alias("both"))


def similar_items(bought: DataFrame, items: DataFrame) -> DataFrame:
    """Every two items (``item``, ``other``) that some card bought, both ways round. Their similarity
    is the number of cards with both over the geometric mean of the cards with either."""
    pairs = pairs_bought(bought)
    pairs = pairs.join(items.select("item", "cards"), "item")
    pairs = pairs.join(items.select(F.col("item").alias("other"), F.col("cards").alias("other_cards")), "other")
    ways = F.array(F.struct("item", "other"), F.struct(F.col("other").alias("item"), F.col("item").alias("other")))
    alike = F.col("both") / F.sqrt(F.col("cards") * F.col("other_cards"))
    return pairs.select(F.explode(ways).alias("way"), alike.alias("similarity")).select("way.*", "similarity")


def _each(blocks: int) -> Column:
    """One row for every block."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))


class BlockScores:
    """Scores of one block of cards for one block of candidate items, summed row by row."""

    SCHEMA = "customer_card_no string, item bigint, score double"

    def __init__(self, item_block: int, item_blocks: int, width: int):
        self.item_block, self.item_blocks, self.width = item_block, item_blocks, width
        self.cards: list[str] = []
        self.buyers: dict[int, list[int]] = {}
        self.scores: np.ndarray | None = None

    def add_card(self, card: str, items: np.ndarray) -> None:
        for item in items.tolist():
            self.buyers.setdefault(item, []).append(len(self.cards))
        self.cards.append(card)

    def add_similar(self, item: int, others: np.ndarray, similarities: np.ndarray) -> None:
        if self.scores is None:
            self.scores = np.zeros((len(self.cards), self.width))
        if item in self.buyers:
            row = np.zeros(self.width)
            row[others // self.item_blocks] = similarities
            self.scores[self.buyers[item]] += row

    def best(self, most: int) -> pd.DataFrame:
        """Each card's ``most`` best items of this block that it has not bought."""
        scores = np.zeros((len(self.cards), self.width)) if self.scores is None else np.round(self.scores, 9)
        for item, cards in self.buyers.items():
            if item % self.item_blocks == self.item_block:
                scores[cards, item // self.item_blocks] = 0.0
        # Items are numbered in the order of their codes, which a stable sort keeps among ties.
        at = np.argsort(-scores, axis=1, kind="stable")[:, :most]
        card = np.repeat(np.arange(len(self.cards)), at.shape[1])
        at = at.ravel()
        good = scores[card, at] > 0
        card, at = card[good], at[good]
        found = {"customer_card_no": np.array(self.cards, object)[card], "item": at * self.item_blocks + self.item_block}
        return pd.DataFrame({**found, "score": scores[card, at]})


def card_recommendations(invoices: DataFrame, most: int = 10, cards_a_block: int = CARDS, items_a_block: int = ITEMS) -> DataFrame:
    """For every card the ``most`` items it has not bought that go best with those it has.

    An item's score is the sum of its similarities to the card's items; equal scores go by item
    code. Cards and candidate items are dealt into blocks, and a task sums the scores of one
    block of cards for one block of items as a matrix. So neither a row for each card, item and
    similar item is made, nor does any task hold all similarities."""
    checkpoint_root(invoices.sparkSession)
    named = card_items(invoices).checkpoint(eager=True)
    counted = named.groupBy("item_code").agg(F.count("*").alias("cards")).checkpoint(eager=True)
    item_blocks = max(-(-counted.count() // items_a_block), 1)
    card_blocks = max(-(-named.select("customer_card_no").distinct().count() // cards_a_block), 1)

    block = F.pmod(F.xxhash64("item_code"), F.lit(item_blocks))
    place = F.row_number().over(Window.partitionBy("block").orderBy("item_code")) - 1
    items = counted.withColumn("block", block).withColumn("item", place * item_blocks + F.col("block"))
    items = items.checkpoint(eager=True)
    width = (items.agg(F.max("item")).first()[0] or 0) // item_blocks + 1

    bought = named.join(items.select("item_code", "item"), "item_code").select("customer_card_no", "item")
    buys = bought.groupBy("customer_card_no").agg(F.collect_list("item").alias("items")).select(
        F.pmod(F.xxhash64("customer_card_no"), F.lit(card_blocks)).alias("card_block"),
        _each(item_blocks).alias("item_block"),
        F.lit(BUYS).alias("kind"), "customer_card_no", "items",
    )
    alike = similar_items(bought, items).withColumn("item_block", F.col("other") % item_blocks)
    alike = alike.groupBy("item", "item_block").agg(F.collect_list(F.struct("other", "similarity")).alias("s")).select(
        _each(card_blocks).alias("card_block"),
        "item_block", F.lit(SIMILAR).alias("kind"), "item", F.col("s.other").alias("items"), F.col("s.similarity").alias("similarities"),
    )

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, scores = None, None
        for frame in frames:
            for r in frame.itertuples(index=False):
                if now != (r.card_block, r.item_block):
                    if scores:
                        yield scores.best(most)
                    now, scores = (r.card_block, r.item_block), BlockScores(r.item_block, item_blocks, width)
                if r.kind == BUYS:
                    scores.add_card(r.customer_card_no, r.items)
                else:
                    scores.add_similar(int(r.item), r.items, r.similarities)
        if scores:
            yield scores.best(most)

    rows = buys.unionByName(alike, allowMissingColumns=True)
    tasks = max(invoices.sparkSession.sparkContext.defaultParallelism, card_blocks * item_blocks)
    rows = rows.repartition(tasks, "card_block", "item_block").sortWithinPartitions("card_block", "item_block", "kind")
    found = rows.mapInPandas(score, BlockScores.SCHEMA).join(items.select("item", "item_code"), "item")
    position = F.row_number().over(Window.partitionBy("customer_card_no").orderBy(F.desc("score"), "item_code"))
    ranked = found.withColumn("position", position).where(F.col("position") <= most)
    return ranked.select("customer_card_no", "position", "item_code", "score")
