"""How customers buy: items bought together, value scores, retention by cohort.

All start from de-duplicated sales lines, of which one customer and one item may each hold a
tenth. Lines are reduced to one row per basket item or per customer before anything else, and
what is read more than once is stored below the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.operators.ranking import with_lower_count
from feedforge.plans import feeds as fd
from feedforge.plans.reports import sales_lines
from feedforge.session import stored

BLOCK_ITEMS = 100


def item_pairs(lines: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Items that share documents: ``item_a, item_b, documents, documents_a, documents_b, lift``.

    A basket is the set of a document's items. Its items are dealt to blocks of about
    ``block_items``, and blocks of a basket are paired instead of items, so a basket of any size
    is worked on in even pieces. An item paired with itself counts its documents, so pairs and
    items are counted in one aggregation, and a frequent item is only ever a counter.
    """
    spark = lines.sparkSession
    baskets = lines.where(F.col("item").isNotNull()).select("document", "item").distinct()
    size = F.count("*").over(Window.partitionBy("document"))
    block = F.pmod(F.xxhash64("item"), F.ceil(size / block_items)).alias("block")
    blocks = baskets.select("document", "item", block).groupBy("document", "block").agg(F.collect_list("item").alias("items"))
    blocks = stored(spark, blocks, "baskets")
    others = blocks.select("document", F.col("block").alias("other_block"), F.col("items").alias("other_items"))
    met = blocks.join(others, "document").where("block <= other_block")
    pairs = met.select("block", "other_block", F.explode("items").alias("one"), "other_items").select(
        "block", "other_block", "one", F.explode("other_items").alias("other")
    )
    # Within one block each pair comes up twice, between two blocks once.
    pairs = pairs.where("block < other_block OR one <= other")
    counts = pairs.groupBy(F.least("one", "other").alias("item_a"), F.greatest("one", "other").alias("item_b")).agg(F.count("*").alias("documents"))
    counts = stored(spark, counts, "pairs")
    single = counts.where("item_a = item_b")
    baskets_in_all = blocks.select("document").distinct().count()
    lift = F.col("documents") * F.lit(float(baskets_in_all)) / (F.col("documents_a").cast("double") * F.col("documents_b"))
    return (
        counts.where("item_a <> item_b")
        .join(single.select("item_a", F.col("documents").alias("documents_a")), "item_a")
        .join(single.select("item_b", F.col("documents").alias("documents_b")), "item_b")
        .select("item_a", "item_b", "documents", "documents_a", "documents_b", lift.alias("lift"))
    )


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market baskets of all sales: how often two items are on one document, and against chance."""
    return item_pairs(sales_lines(fd.Relay(spark, data_dir)))


def value_scores(lines: DataFrame, scores: int = 5) -> DataFrame:
    """Each customer's last sale, documents and amount, each scored from 1 to ``scores``.

    A score tells which part of the customers has lower values; equal values score alike.
    """
    spark = lines.sparkSession
    lines = lines.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
    per_document = lines.groupBy("customer_id", "document").agg(F.max("sale_date").alias("last_sale"), F.sum("amount").alias("amount"))
    customers = per_document.groupBy("customer_id").agg(
        F.max("last_sale").alias("last_sale"),
        F.count("*").alias("documents"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,3)").alias("amount"),
    )
    customers = stored(spark, customers, "customers")
    n = customers.count()
    for column, name in (("last_sale", "recency_score"), ("documents", "frequency_score"), ("amount", "amount_score")):
        customers = with_lower_count(customers, column, "lower")
        customers = customers.withColumn(name, (F.lit(1) + F.floor(F.lit(scores) * F.col("lower") / F.lit(max(n, 1)))).cast("int")).drop("lower")
    return customers


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buying customer scored by how recently, how often and for how much they bought."""
    return value_scores(sales_lines(fd.Relay(spark, data_dir)))


def cohorts(lines: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: customers who bought, and their share.

    A customer is one row with the set of months in which they bought.
    """
    lines = lines.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
    month = F.year("sale_date") * 12 + F.month("sale_date") - 1
    customers = lines.groupBy("customer_id").agg(F.collect_set(month).alias("months")).withColumn("first", F.array_min("months"))
    bought = customers.select("first", F.explode("months").alias("month"))
    counts = bought.groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(F.count("*").alias("customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("first"))
    name = F.date_format(F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)), "yyyy-MM")
    return counts.withColumn("cohort_size", size).select(
        name.alias("cohort_month"), "months_since", "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("retention")
    )


def customer_purchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of customers by the month in which they first bought."""
    return cohorts(sales_lines(fd.Relay(spark, data_dir)))
