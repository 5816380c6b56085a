"""Overviews across feeds: customers, months, reported history, and money between accounts.

Each source is reduced to one row per customer or month before the sources meet, and they meet
in one aggregation instead of joins, so no figure of one source depends on the rows of another.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.functions.money import round_money
from feedforge.plans import feeds as fd
from feedforge.plans import reports
from feedforge.plans.monitoring import latest_matrix_per_subsidiary
from feedforge.plans.reports import month_of, weighted_amount
from feedforge.session import stored

BLOCK_ACCOUNTS = 100
TOTAL_CATEGORY = 3  # the weekly report's total line


def side_by_side(key: str, *sources: DataFrame) -> DataFrame:
    """One row per ``key`` with the columns of all sources, each having at most one row per key."""
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources).where(F.col(key).isNotNull())
    return rows.groupBy(key).agg(*[F.max(c).alias(c) for c in rows.columns if c != key])


def _count(name: str) -> Column:
    return F.coalesce(name, F.lit(0)).cast("bigint").alias(name)


# -- customers and months --------------------------------------------------------------

def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """What all feeds know of each customer: master data, sales, open orders and opportunities."""
    relay = fd.Relay(spark, data_dir)
    master = reports.customer_master(relay).select(F.col("internal_id").alias("customer_id"), "name", "region", "balance", "credit_limit")
    sales = reports.sales_lines(relay).groupBy("customer_id").agg(F.sum("amount").alias("sales_amount"), F.max("sale_date").alias("last_sale"))
    orders = reports.open_sales_orders(relay).groupBy("customer_id").agg(F.count("*").alias("open_orders"))
    expected = reports.open_opportunities(relay).groupBy("customer_id").agg(F.count("*").alias("open_opportunities"), weighted_amount().alias("expected_sales"))
    return side_by_side("customer_id", master, sales, orders, expected).select(
        "customer_id", "name", "region", "balance", "credit_limit",
        F.col("sales_amount").cast("decimal(22,3)").alias("sales_amount"),
        "last_sale", _count("open_orders"), _count("open_opportunities"), "expected_sales",
    )


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Per month: amount, buying customers, and those who bought for the first time.

    Lines are first summed per customer and month, which leaves a customer at most one row a
    month to find the first one among.
    """
    dated = lines.where(F.col("sale_date").isNotNull()).withColumn("month", month_of(F.col("sale_date")))
    bought = dated.groupBy("customer_id", "month").agg(F.sum("amount").alias("amount"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    return bought.withColumn("first", first).groupBy("month").agg(
        F.sum("amount").cast("decimal(22,3)").alias("sales_amount"),
        F.count("customer_id").alias("buying_customers"),
        F.count_if(F.col("customer_id").isNotNull() & (F.col("month") == F.col("first"))).alias("new_customers"),
    )


def monthly_cash(matrix: DataFrame) -> DataFrame:
    """Per month: the total line of a week matrix, over the weeks named by a date in that month."""
    week = F.col("week")
    day = F.when(week.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(week, "yyyy-MM-dd"))
    total = matrix.where(F.col("category_order") == TOTAL_CATEGORY)
    return total.groupBy(month_of(day).alias("month")).agg(F.sum(F.col("amount").cast("decimal(20,2)")).cast("decimal(22,2)").alias("expected_cash"))


def monthly_business_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, customers, orders, purchasing, pipeline and expected cash of each month."""
    relay = fd.Relay(spark, data_dir)
    ordered = lambda orders, name: orders.groupBy(month_of(F.col("order_date")).alias("month")).agg(F.count("*").alias(name))
    return side_by_side(
        "month",
        monthly_sales(reports.sales_lines(relay)),
        ordered(reports.sales_orders(relay), "sales_orders"),
        ordered(reports.purchase_orders(relay), "purchase_orders"),
        reports.open_opportunities(relay).groupBy(month_of(F.col("close_date")).alias("month")).agg(weighted_amount().alias("expected_sales")),
        monthly_cash(latest_matrix_per_subsidiary(relay)),
    ).select(
        "month", "sales_amount", _count("buying_customers"), _count("new_customers"), _count("sales_orders"), _count("purchase_orders"),
        "expected_sales", "expected_cash",
    )


# -- history as it was reported --------------------------------------------------------

def _month_name(number: Column) -> Column:
    return F.date_format(F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1)), "yyyy-MM")


def reported_sales(candidates: DataFrame) -> DataFrame:
    """Each sale month's lines and amount as they stood at the end of every month.

    A line's winning record can only change in a month in which an extract sent it. Such a change
    takes the old record out of its sale month and puts the new one into its own. These movements,
    summed per month, give the standings as running totals, so lines are never repeated for the
    months in which they stay as they are.
    """
    known = F.year("requested_at") * 12 + F.month("requested_at") - 1
    order = F.struct("requested_at", "extract_id", "page", "pos")
    record = F.struct(month_of(F.col("sale_date")).alias("sale_month"), F.coalesce("amount", F.lit(0).cast("decimal(20,3)")).alias("amount"))
    versions = candidates.groupBy("document", "line", known.alias("known")).agg(F.max_by(record, order).alias("new"))
    old = F.lag("new").over(Window.partitionBy("document", "line").orderBy("known"))
    moved = lambda version, sign: F.struct(
        F.col(version)["sale_month"].alias("sale_month"), F.lit(sign).alias("lines"), (F.col(version)["amount"] * F.lit(sign)).alias("amount")
    )
    moves = versions.withColumn("old", old).select(
        "known", F.inline(F.when(F.col("old").isNull(), F.array(moved("new", 1))).otherwise(F.array(moved("new", 1), moved("old", -1))))
    )
    totals = moves.groupBy("known", "sale_month").agg(F.sum("lines").alias("lines"), F.sum("amount").cast("decimal(23,3)").alias("change"))
    totals = stored(candidates.sparkSession, totals, "reported-sales")  # a row per pair of months
    last = totals.agg(F.max("known")).first()[0]
    by_month = Window.partitionBy("sale_month").orderBy("known")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.lead("known").over(by_month) - 1, F.lit(last))
    standing = totals.select(
        "sale_month", "change", F.col("known").alias("since"), F.sum("lines").over(so_far).alias("lines"),
        F.sum("change").over(so_far).cast("decimal(22,3)").alias("amount"), until.alias("until"),
    )
    months = standing.where("lines > 0").withColumn("known", F.explode(F.sequence("since", "until")))
    change = F.when(F.col("known") == F.col("since"), F.col("change")).otherwise(F.lit(0)).cast("decimal(23,3)")
    return months.select(_month_name(F.col("known")).alias("known_month"), "sale_month", "lines", "amount", change.alias("change"))


def sales_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's sales stood at every month-end, with the change since the month before."""
    return reported_sales(reports.sales_line_candidates(fd.Relay(spark, data_dir)))


def projection_changes(matrix: DataFrame, requests: DataFrame) -> DataFrame:
    """Per subsidiary, category and week: its amount in the first and the latest extract that has it."""
    asked = requests.select("extract_id", "requested_at", fd.effective_subsidiary(F.col("subsidiary")).alias("subsidiary"))
    order = F.struct("requested_at", "extract_id")
    found = matrix.where(F.col("week").isNotNull()).join(asked, "extract_id").groupBy("subsidiary", "category_order", "week").agg(
        F.count("*").alias("extracts"), F.min_by("amount", order).alias("first_amount"), F.max_by("amount", order).alias("last_amount")
    )
    return found.withColumn("change", round_money(F.col("last_amount") - F.col("first_amount")))


def cash_inflow_projection_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the projected cash inflow of each week moved from its first to its latest projection."""
    relay = fd.Relay(spark, data_dir)
    return projection_changes(fd.weekly_matrix(relay, ["cash_inflow"]), relay.requests_for(["cash_inflow"]))


# -- money between accounts ------------------------------------------------------------

def account_flows(lines: DataFrame, block_accounts: int = BLOCK_ACCOUNTS) -> DataFrame:
    """What each ledger account gave to each other one: ``from_account, to_account, amount, entries``.

    Within a balanced entry, accounts with more credits than debits give, and what they give is
    shared among the others in proportion to what those receive. Receivers are dealt to blocks of
    about ``block_accounts``, and givers meet them block by block, so an entry with very many
    accounts is worked on in even pieces.
    """
    spark = lines.sparkSession
    none = F.lit(0).cast("decimal(20,3)")
    net = F.sum(F.coalesce("debit", none) - F.coalesce("credit", none))
    # Both tables are stored, so that Spark can split the joins at an entry with very many accounts.
    nets = stored(spark, lines.groupBy("entry", "account").agg(net.alias("net")).where("net <> 0"), "account-nets")
    received = F.when(F.col("net") > 0, F.col("net"))
    entries = nets.groupBy("entry").agg(F.sum("net").alias("rest"), F.sum(received).alias("received"), F.count(received).alias("receivers"))
    blocks = F.ceil(F.col("receivers") / block_accounts).cast("int").alias("blocks")
    entries = stored(spark, entries.where("rest = 0").select("entry", F.col("received").cast("double").alias("received"), blocks), "balanced-entries")
    sides = nets.join(entries, "entry")
    amount = F.abs("net").cast("double")
    givers = sides.where("net < 0").select("entry", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("account").alias("from_account"), amount.alias("given"))
    block = F.pmod(F.xxhash64("account"), F.col("blocks")).cast("int")
    receivers = sides.where("net > 0").select("entry", block.alias("block"), F.col("account").alias("to_account"), amount.alias("taken"), "received")
    flow = F.col("given") * F.col("taken") / F.col("received")
    return givers.join(receivers, ["entry", "block"]).groupBy("from_account", "to_account").agg(F.sum(flow).alias("amount"), F.count("*").alias("entries"))


def ledger_account_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How money moves between ledger accounts through balanced journal entries."""
    return account_flows(reports.ledger_lines(fd.Relay(spark, data_dir)))
