"""What customers buy: products bought together, recommendations, and customers who come back.

Inputs are accepted transactions. A customer's products are counted once each, and ids
compare exactly; rows without a customer or product take no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.dates import utc_date
from kassa.operators.latest import latest_transactions
from kassa.session import materialize

#: Products of one customer that are paired in one task.
BLOCK_PRODUCTS = 1_000
#: Added to a product's customers, so that one with only a few of them says little about others.
DOUBTED_CUSTOMERS = 100
#: Purchases whose candidates one task scores; each brings as many as its product has neighbours.
PURCHASES_PER_TASK = 50_000
#: Up to so many neighbours of all products together are sent to every task (about 50 bytes each).
BROADCAST_NEIGHBOURS = 1_000_000
#: Shares are added up as whole numbers of this fraction, so their order doesn't matter.
UNIT = 1_000_000_000_000


def purchases(tx: DataFrame) -> DataFrame:
    """``(customer_id, product_id)``: each product that a customer has bought, returns left out, in its latest version."""
    bought = latest_transactions(tx).where("product_quantity > 0 and customer_id is not null and product_id is not null")
    return bought.select("customer_id", "product_id").distinct()


def shared_customers(bought: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """``(product_id, also_bought_id, shared_customers)`` of every two products with a common customer, both ways round.

    A customer's products are dealt into blocks and every two blocks are paired by themselves, so a
    customer who buys everything is spread over many tasks. Pairs are counted where they
    arise; one row per pair and task is shuffled.
    """
    sizes = bought.groupBy("customer_id").agg(F.ceil(F.count(F.lit(1)) / block_products).cast("int").alias("blocks")).where("blocks > 1")
    dealt = (
        bought.join(sizes, "customer_id", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    one = dealt.select("customer_id", "product_id", F.col("own").alias("left_block"), F.col("other").cast("bigint").alias("right_block"))
    two = dealt.select("customer_id", F.col("product_id").alias("also_bought_id"), F.col("other").cast("bigint").alias("left_block"), F.col("own").alias("right_block"))
    pairs = one.join(two, ["customer_id", "left_block", "right_block"]).where("product_id < also_bought_id")
    counted = pairs.groupBy("product_id", "also_bought_id").agg(F.count(F.lit(1)).alias("shared_customers"))
    both = F.array(F.struct("product_id", "also_bought_id"), F.struct(F.col("also_bought_id").alias("product_id"), F.col("product_id").alias("also_bought_id")))
    return counted.select(F.explode(both).alias("pair"), "shared_customers").select("pair.*", "shared_customers")


def customers_also_bought(tx: DataFrame, most: int = 10) -> DataFrame:
    """For every product the ``most`` others that the largest numbers of its customers bought too, ties by id."""
    bought = materialize(purchases(tx))
    by_customers = Window.partitionBy("product_id").orderBy(F.desc("shared_customers"), "also_bought_id")
    ranked = shared_customers(bought).withColumn("rank", F.row_number().over(by_customers)).where(F.col("rank") <= most)
    customers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("customers"))
    return ranked.join(customers, "product_id").select(
        "product_id", "rank", "also_bought_id", "shared_customers", "customers", (F.col("shared_customers") / F.col("customers")).alias("share")
    )


def _units(share: str) -> Column:
    return (F.col(share).cast("decimal(20,12)") * UNIT).cast("bigint")


def recommend_products(bought: DataFrame, most: int = 10, neighbours: int = 50) -> DataFrame:
    """``(customer_id, rank, product_id, score)``: the ``most`` promising products that each customer has not bought.

    ``bought`` has the purchases, as ``purchases`` gives them. A product speaks for another by the share of its customers who
    bought the other too. The fewer customers it has, the more this share is drawn towards that of all customers, so popularity
    decides where nothing more particular is known. A score is the sum of these shares over the customer's products, each
    of which speaks for its ``neighbours`` strongest others. A customer whose products have no neighbours gets no row.
    """
    doubted = F.lit(DOUBTED_CUSTOMERS)
    everyone = bought.agg(F.approx_count_distinct("customer_id")).scalar()
    counted = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    # Numbers in the order of the ids, so ties fall as by id; counting and sorting them is much cheaper.
    products = materialize(
        counted.repartitionByRange("product_id")
        .sortWithinPartitions("product_id")
        .select("product_id", F.monotonically_increasing_id().alias("number"), "n", (doubted / (F.col("n") + doubted)).alias("doubt"), (F.col("n") / everyone).alias("popularity"))
    )
    known = products.select(F.col("number").alias("product_id"), "n", "doubt")
    popular = products.select(F.col("number").alias("also_bought_id"), "popularity")
    numbered = materialize(bought.join(products, "product_id").select("customer_id", F.col("number").alias("product_id")))
    similar = (
        shared_customers(numbered)
        .join(known, "product_id")
        .join(popular, "also_bought_id")
        .select("product_id", "also_bought_id", "popularity", (F.col("shared_customers") / (F.col("n") + doubted)).alias("share"), "doubt")
    )
    nearest = Window.partitionBy("product_id").orderBy(F.desc(F.col("share") + F.col("doubt") * F.col("popularity")), "also_bought_id")
    similar = similar.withColumn("at", F.row_number().over(nearest)).where(F.col("at") <= neighbours)
    # Every product also names itself, which takes it off the list of those who have it.
    other = F.struct("also_bought_id", _units("share").alias("share"), "popularity", F.lit(False).alias("owned"))
    itself = F.struct(F.col("product_id").alias("also_bought_id"), F.lit(0).cast("bigint").alias("share"), F.lit(0.0).alias("popularity"), F.lit(True).alias("owned"))
    speaks_for = similar.groupBy("product_id").agg(F.collect_list(other).alias("others")).select("product_id", F.array_append("others", itself).alias("others"))
    if products.count() * neighbours <= BROADCAST_NEIGHBOURS:
        speaks_for = F.broadcast(speaks_for)
    # A customer's products stay together from here on, and so do the many more candidates that they speak for.
    parts = 2 + numbered.count() // PURCHASES_PER_TASK
    # What all of a customer's products leave to popularity, those that don't speak for a candidate too.
    doubt = F.sum(_units("doubt")).over(Window.partitionBy("customer_id")) / UNIT
    scored = (
        numbered.join(known, "product_id")
        .repartition(parts, "customer_id")
        .select("customer_id", "product_id", doubt.alias("doubt"))
        .join(speaks_for, "product_id")
        .select("customer_id", "doubt", F.inline("others"))
        .groupBy("customer_id", "doubt", "also_bought_id")
        .agg(F.sum("share").alias("shares"), F.max("popularity").alias("popularity"), F.bool_or("owned").alias("owned"))
        .where("not owned")
        .select("customer_id", F.col("also_bought_id").alias("number"), (F.col("shares") / UNIT + F.col("doubt") * F.col("popularity")).alias("score"))
    )
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "number")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.join(products, "number").select("customer_id", "rank", "product_id", "score")


def customer_retention(tx: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: how many of its customers bought again, and their share."""
    month = F.trunc(utc_date("transaction_date"), "month")
    active = tx.where("customer_id is not null").select("customer_id", month.alias("month")).distinct()
    # One row per customer and month from here on.
    first = F.min("month").over(Window.partitionBy("customer_id"))
    counted = active.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    return counted.select(
        "cohort_month", since.cast("int").alias("months_since"), size.alias("cohort_size"), "active_customers", (F.col("active_customers") / size).alias("retention")
    )
