"""Items in stock that customers would accept for those that run short."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.session import cut_lineage


def _words(items: DataFrame) -> DataFrame:
    """The words of three letters and more in each item's name; a word of many items weighs less."""
    words = items.select("StockItemID", F.explode(F.array_distinct(F.split(F.lower("StockItemName"), r"[^\p{L}]+"))).alias("word")) \
        .where("length(word) >= 3")
    return words.join(words.groupBy("word").agg((1 / F.log1p(F.count(F.lit(1)))).alias("rare")), "word")


def _first(rows: DataFrame, group: str, value: Column, best: int) -> DataFrame:
    """The ``best`` substitutes of each group by ``value``; equal ones by item number."""
    order = Window.partitionBy(group).orderBy(F.round(value, 12).desc(), "SubstituteID")
    return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= best).drop("place")


def item_substitutes(short: DataFrame, holdings: DataFrame, items: DataFrame, so_lines: DataFrame, so_headers: DataFrame,
                     best: int = 5, crowd: int = 200) -> DataFrame:
    """The ``best`` substitutes in stock for each item of ``short``, from what the same customers buy.

    An item is described by the pairs of customer and name word it was sold with, such as this
    customer and "mug".  Two items are alike (``score``, 0 to 1, a cosine) as far as they share such pairs, so
    a substitute is the same kind of thing and goes to the same customers.  A pair counts less
    the more items it has, so popular items and large buyers do not win by size alone.  Items
    without any such pair in common are not suggested; ties go to the smaller item number.

    A customer who buys nearly everything would link nearly all items with each other.  So a pair
    of more than ``crowd`` items is not matched item by item.  Items with the same set of such pairs
    form one kind, and kinds are matched instead: what two items share through them depends on
    their kinds alone, and so does the order of all substitutes that share nothing else.  The result is the same.
    """
    bought = so_lines.join(so_headers.select("OrderID", "CustomerID"), "OrderID").select("CustomerID", "StockItemID") \
        .where("CustomerID is not null").distinct()
    traits = bought.join(_words(items), "StockItemID")
    sizes = traits.groupBy("CustomerID", "word").agg(F.count(F.lit(1)).alias("items"))
    traits = traits.join(sizes, ["CustomerID", "word"]).select(
        "CustomerID", "word", "StockItemID", (F.col("rare") / F.log1p("items")).alias("weight"), (F.col("items") > crowd).alias("crowded"))
    length = traits.groupBy("StockItemID").agg(F.sum("weight").alias("length"))
    wanted = cut_lineage(short.select("StockItemID").distinct())  # used twice, and often costly to find
    offered = holdings.where("QuantityOnHand > 0").join(wanted, "StockItemID", "left_anti") \
        .select(F.col("StockItemID").alias("SubstituteID"), "QuantityOnHand")
    stock = offered.groupBy("SubstituteID").agg(F.count(F.lit(1)).alias("times")) \
        .join(length.select(F.col("StockItemID").alias("SubstituteID"), F.col("length").alias("other")), "SubstituteID")

    crowded = cut_lineage(traits.where("crowded").drop("crowded"))
    kinds = crowded.groupBy("StockItemID").agg(F.xxhash64(F.sort_array(F.collect_list(F.struct("CustomerID", "word")))).alias("kind"))
    other_kinds = kinds.select(F.col("StockItemID").alias("SubstituteID"), F.col("kind").alias("other_kind"))
    members = crowded.join(kinds.groupBy("kind").agg(F.min("StockItemID").alias("StockItemID")), "StockItemID").drop("StockItemID")
    alike_kinds = cut_lineage(members.join(members.select("CustomerID", "word", F.col("kind").alias("other_kind")), ["CustomerID", "word"])
                              .groupBy("kind", "other_kind").agg(F.sum("weight").alias("by_kind")))

    apart = traits.where("not crowded")
    others = apart.select("CustomerID", "word", F.col("StockItemID").alias("SubstituteID")).join(stock.select("SubstituteID"), "SubstituteID")
    one_by_one = apart.join(wanted, "StockItemID").join(others, ["CustomerID", "word"]) \
        .groupBy("StockItemID", "SubstituteID").agg(F.sum("weight").alias("common")) \
        .join(kinds, "StockItemID", "left").join(other_kinds, "SubstituteID", "left").join(alike_kinds, ["kind", "other_kind"], "left") \
        .select("StockItemID", "SubstituteID", (F.col("common") + F.coalesce("by_kind", F.lit(0.0))).alias("common"))
    reach = F.col("times") / F.sqrt("other")
    shelf = _first(stock.join(other_kinds, "SubstituteID"), "other_kind", reach, best)
    by_kind = _first(alike_kinds.join(shelf, "other_kind"), "kind", F.col("by_kind") * reach, best)
    alike = wanted.join(kinds, "StockItemID").join(by_kind, "kind").select("StockItemID", "SubstituteID", F.col("by_kind").alias("common")) \
        .unionByName(one_by_one).groupBy("StockItemID", "SubstituteID").agg(F.max("common").alias("common"))

    scored = alike.join(length, "StockItemID").join(stock, "SubstituteID") \
        .withColumn("score", F.round(F.col("common") * F.col("times") / F.sqrt(F.col("length") * F.col("other")), 9))
    first = Window.partitionBy("StockItemID").orderBy(F.desc("score"), "SubstituteID")
    return scored.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= best) \
        .join(bought, "StockItemID").join(bought.withColumnRenamed("StockItemID", "SubstituteID"), ["SubstituteID", "CustomerID"]) \
        .groupBy("StockItemID", "rank", "SubstituteID", "score").agg(F.count(F.lit(1)).alias("shared_customers")) \
        .join(offered, "SubstituteID").select("StockItemID", "rank", "SubstituteID", "score", "shared_customers", "QuantityOnHand")
