"""Market basket analysis. A basket is the set of known products that share an order number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, expr

from tallyhouse.operators.lookup import among, lookup, lookup_by_keys
from tallyhouse.plans.dimensions import PRODUCTS
from tallyhouse.plans.star import Star
from tallyhouse.runtime import materialize


def find_frequent_product_pairs(star: Star) -> DataFrame:
    """Return confidence and lift, in both directions, for product pairs in at least two baskets.

    Products in only one basket cannot qualify and are pruned. The self-join also skips the largest
    basket: its pairs qualify only if another basket has them, so it is counted later by lookup.
    """
    order_items_df = star.lines().select("order_number", "product_number").dropna()
    known_items_df = among(
        order_items_df, star.dimension(PRODUCTS, "product_number"), "product_number"
    )
    basket_items_df = materialize(known_items_df.distinct(), "basket-items")
    basket_sizes_df = basket_items_df.groupBy("order_number").count()
    basket_count, largest_order_number = basket_sizes_df.selectExpr(
        "count(*)", "max_by(order_number, count)"
    ).first()
    in_largest_basket = col("order_number").eqNullSafe(largest_order_number)
    product_stats_df = basket_items_df.groupBy("product_number").agg(
        count("*").alias("product_orders"),
        bool_or(in_largest_basket).alias("in_largest"),
    )
    product_stats_df = materialize(
        product_stats_df.filter("product_orders > 1"), "basket-products"
    )

    candidates_df = among(
        basket_items_df.filter(~in_largest_basket), product_stats_df, "product_number"
    )
    pair_counts_df = (
        lookup(
            candidates_df,
            "order_number",
            candidates_df.withColumnRenamed("product_number", "other_number"),
        )
        .filter("product_number < other_number")
        .groupBy("product_number", "other_number")
        .count()
        .selectExpr(
            "stack(2, product_number, other_number, other_number, product_number)"
            " AS (product_number, other_number)",
            "count",
        )
    )
    other_stats_df = product_stats_df.toDF(
        "other_number", "other_orders", "other_in_largest"
    )
    lookups_by_key = {
        "product_number": [product_stats_df],
        "other_number": [other_stats_df],
    }
    representative_keys_df = candidates_df.selectExpr(
        "product_number", "product_number AS other_number"
    )
    return (
        lookup_by_keys(pair_counts_df, lookups_by_key, representative_keys_df)
        .withColumn(
            "pair_orders", expr("count + if(in_largest AND other_in_largest, 1, 0)")
        )
        .filter("pair_orders > 1")
        .select(
            "product_number",
            "other_number",
            "pair_orders",
            "product_orders",
            "other_orders",
        )
        .withColumn("confidence", col("pair_orders") / col("product_orders"))
        .withColumn("lift", col("confidence") * basket_count / col("other_orders"))
    )
