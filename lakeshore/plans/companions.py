"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.session import materialize

GUEST = "9000001"
TOP = 10
#: Products of one buyer that are paired in one go.
BLOCK_PRODUCTS = 500


def companion_products(fact: DataFrame, guest: str = GUEST, top: int = TOP,
                       block: int = BLOCK_PRODUCTS) -> DataFrame:
    """For each product, the ``top`` others that most of its buyers also bought.

    Only products that one buyer has are paired.  The products of a buyer with very
    many are dealt into blocks, and each two blocks are paired on their own, so that
    no task holds all pairs of one buyer.  Pairs are by far the most rows, so they hold
    numbers instead of ids.  The guest account is many people and left out.
    """
    bought = materialize(
        fact.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
                   & (F.col("customer_id") != guest))
        .select("customer_id", "product_id").distinct(), "bought")
    # Numbers follow the order of the ids.
    products = materialize(
        bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
        .repartitionByRange("product_id").sortWithinPartitions("product_id")
        .withColumn("number", F.monotonically_increasing_id()), "products")
    blocks = bought.groupBy("customer_id").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(block)).cast("int").alias("blocks"))
    dealt = (bought.join(products, "product_id").join(blocks, "customer_id").select(
        "customer_id", F.col("number").alias("a"), F.pmod(F.xxhash64("number"), "blocks").alias("mine"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")))
    first = dealt.select("customer_id", F.col("mine").alias("i"), F.col("other").alias("j"), "a")
    second = dealt.select("customer_id", F.col("other").alias("i"), F.col("mine").alias("j"),
                          F.col("a").alias("b"))
    # Each pair is counted once, by its lesser product, and then seen from both.
    pairs = (first.join(second, ["customer_id", "i", "j"]).where("a < b")
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_buyers")))
    both = pairs.select(F.inline(F.array(F.struct(F.col("a").alias("number"), F.col("b").alias("other")),
                                         F.struct(F.col("b").alias("number"), F.col("a").alias("other")))),
                        "shared_buyers")
    ranked = both.withColumn("rank", F.row_number().over(Window.partitionBy("number").orderBy(
        F.desc("shared_buyers"), "other")).cast("int")).where(F.col("rank") <= top)
    companions = products.select(F.col("number").alias("other"), F.col("product_id").alias("companion_id"))
    return ranked.join(products, "number").join(companions, "other").select(
        "product_id", "rank", "companion_id", "shared_buyers",
        (F.col("shared_buyers") / F.col("buyers")).alias("buyer_share"))
