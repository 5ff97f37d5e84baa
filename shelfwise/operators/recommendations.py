"""Products to suggest to each customer, from what buyers of the same products also bought."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.customers import buyer_lines
from shelfwise.operators.ranking import global_row_number
from shelfwise.session import materialize

# Buyers scored at once, each against one block of the catalogue.
TOGETHER = 500
# Similarities of one block: 8 bytes each, 128 MB.
CELLS = 1 << 24
# Buyers that meet a block in one task.
SHARE = 250_000


def product_similarity(baskets: DataFrame) -> DataFrame:
    """Rows (a, b, similarity) for products a < b with common buyers, from rows (customer_id, owned: sorted product numbers).

    Similarity is the number of common buyers over the geometric mean of both
    products' buyers.
    """
    each = baskets.select(F.explode("owned").alias("a"), "owned")
    buyers = each.groupBy("a").count()
    common = each.select("a", F.explode("owned").alias("b")).where("a < b").groupBy("a", "b").agg(F.count("*").alias("both"))
    # One row per product: bounded by the catalogue.
    return (common.join(F.broadcast(buyers.withColumnRenamed("count", "buyers_a")), "a")
            .join(F.broadcast(buyers.select(F.col("a").alias("b"), F.col("count").alias("buyers_b"))), "b")
            .select("a", "b", (F.col("both") / F.sqrt(F.col("buyers_a").cast("double") * F.col("buyers_b"))).alias("similarity")))


def similarity_blocks(pairs: DataFrame, blocks: int) -> DataFrame:
    """The similarities dealt into blocks by product number: rows (block, a, b: products of the block, similarity: one for each b).

    Two products of the same block are listed once, under the smaller.
    """
    def towards(a: str, b: str) -> DataFrame:
        return pairs.select((F.col(b) % blocks).alias("block"), F.col(a).alias("a"), F.struct(F.col(b).alias("b"), "similarity").alias("s"))

    both = towards("a", "b")
    if blocks > 1:
        both = both.union(towards("b", "a").where(F.col("a") % blocks != F.col("block")))
    return both.groupBy("block", "a").agg(F.collect_list("s").alias("s")).select("block", "a", "s.b", "s.similarity")


def recommend(lines: DataFrame, products: DataFrame, n: int = 5, cells: int = CELLS) -> DataFrame:
    """The ``n`` products with the highest scores above 0 for each buyer, out of those they don't own.

    A product's score is the sum of its similarities to all products that the
    buyer owns, rounded to 9 places; ties go to the smaller product_id.  Returns
    customer_id, rank (from 1), product_id and score.

    The catalogue is dealt into blocks of products whose similarities to all
    products are at most ``cells`` numbers.  A task scores a share of the buyers
    against one block, and the best of all blocks are compared at the end.
    """
    numbers = materialize(global_row_number(products.select("product_id").distinct(), ["product_id"], "product")
                          .withColumn("product", F.col("product").cast("int")))
    owned = buyer_lines(lines).select("customer_id", "product_id").distinct().join(F.broadcast(numbers), "product_id")
    baskets = materialize(owned.groupBy("customer_id").agg(F.sort_array(F.collect_list("product")).alias("owned")))
    size = numbers.count()
    blocks = max(1, -(-size * size // cells))
    width = -(-size // blocks)
    shares = max(1, -(-baskets.count() // SHARE), lines.sparkSession.sparkContext.defaultParallelism // blocks)

    def suggest(key: tuple[int, int], buyers: pd.DataFrame, alike: pd.DataFrame) -> pd.DataFrame:
        block, found = key[0], [pd.DataFrame({"customer_id": [], "product": [], "score": []})]
        if not len(alike):
            return found[0]
        matrix = np.zeros((size, width))
        for a, b, similarity in zip(alike["a"], alike["b"], alike["similarity"]):
            matrix[a, b // blocks] = similarity
            if a % blocks == block:
                matrix[b, a // blocks] = similarity
        for start in range(0, len(buyers), TOGETHER):
            part = buyers.iloc[start:start + TOGETHER]
            scores = np.stack([matrix[own].sum(0).round(9) for own in part["owned"]])
            for row, own in enumerate(part["owned"]):
                scores[row, own[own % blocks == block] // blocks] = 0
            most = min(n, width)
            least = np.partition(scores, width - most, axis=1)[:, width - most]
            row, place = np.nonzero((scores >= least[:, None]) & (scores > 0))
            order = np.lexsort((place, -scores[row, place], row))
            row, place = row[order], place[order]
            first = np.arange(len(row)) - np.searchsorted(row, row) < n
            row, place = row[first], place[first]
            found.append(pd.DataFrame({"customer_id": part["customer_id"].to_numpy()[row], "product": place * blocks + block,
                                       "score": scores[row, place]}))
        return pd.concat(found[1:] or found)

    dealt = baskets.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                           F.pmod(F.xxhash64("customer_id"), F.lit(shares)).cast("int").alias("share"), "customer_id", "owned")
    alike = similarity_blocks(product_similarity(baskets), blocks).withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    best = (dealt.groupBy("block", "share").cogroup(alike.groupBy("block", "share"))
            .applyInPandas(suggest, "customer_id string, product int, score double"))
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "product"))
    return (best.withColumn("rank", rank).where(F.col("rank") <= n).join(F.broadcast(numbers), "product")
            .select("customer_id", "rank", "product_id", "score"))
