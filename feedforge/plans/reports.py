"""Business reports built from feed records: sales lines, customers, orders, ledger.

The remote reports only relay records; these jobs type them, keep the latest copy of
each business key (the newest extract wins) and aggregate. Aggregations combine
partially before their shuffle, so hot keys (one customer or one item holding a tenth
of all lines) are summed map-side, and joins to the customer table happen after the
lines are aggregated per customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.functions.json import as_array, as_members, canonical_json, json_int, json_string, member, text_or_json, with_json
from feedforge.functions.money import decimal_3, half_up, js_trim
from feedforge.plans import feeds as fd

SALES_PLAIN_FEEDS = ["sales_regions", "sales_regions_items"]
SALES_LINE_MEMBERS = ["Documento", "Línea", "Fecha", "Región", "Cliente", "Artículo", "Cantidad", "Importe"]
SALES_PAGED_FEEDS = ["sales_regions_cumulative", "sales_regions_items_cumulative"]
# Sales order states that no longer count as open.
CLOSED_ORDER_STATES = ["Cerrado", "Cancelado", "Facturado"]
# Opportunity stages that are closed.
CLOSED_OPPORTUNITY_STAGES = ["Cerrada ganada", "Cerrada perdida"]


def normalize_label(s: Column) -> Column:
    """Trimmed, first letter upper case and the rest lower case; NULL when blank."""
    t = js_trim(s)
    # Most labels come as they should be, and changing case is slow.
    return F.when(s.rlike(r"^[A-Z][a-z]*\z"), s).when(t.isNull() | (t == ""), F.lit(None).cast("string")).otherwise(
        F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))
    )


def string_field(v: Column, name: str) -> Column:
    """A record's text; ``v`` is the struct of its members, here and below."""
    return json_string(v[name])


def date_field(v: Column, name: str) -> Column:
    """A ``yyyy-MM-dd`` text as DATE, else NULL."""
    s = string_field(v, name)
    return F.try_to_date(F.regexp_extract(s, r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", 0), "yyyy-MM-dd")


def digits_field(v: Column, name: str) -> Column:
    """A value whose text is all digits, as BIGINT; else NULL."""
    return F.regexp_extract(text_or_json(v[name]), r"^[0-9]+\z", 0).try_cast("bigint")


def int_field(v: Column, name: str) -> Column:
    return json_int(v[name]).try_cast("int")


def region_field(v: Column, name: str = "Región") -> Column:
    return normalize_label(string_field(v, name))


def latest_first(*tie: str) -> Window:
    """Winner order: latest requested_at, then greatest extract_id, then ``tie`` desc."""
    return [F.col("requested_at").desc(), F.col("extract_id").desc()] + [F.col(c).desc() for c in tie]


def keep_latest(df: DataFrame, key: list[str], *tie: str) -> DataFrame:
    """One row per ``key``: the newest copy (NULL keys form their own group)."""
    w = Window.partitionBy(*key).orderBy(*latest_first(*tie))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


# -- sales lines -----------------------------------------------------------------------

def sales_line_candidates(relay: fd.Relay) -> DataFrame:
    """Every typed sales record of the four regional sales feeds, before de-duplication."""
    parts = [fd.payload_values(relay, SALES_PLAIN_FEEDS, SALES_LINE_MEMBERS).select(
        "extract_id", "feed", "requested_at", F.lit(1).alias("page"), "pos", "value")]
    parts.append(fd.paged_values(relay, SALES_PAGED_FEEDS, SALES_LINE_MEMBERS).select(
        "extract_id", "feed", "requested_at", "page", "pos", "value"))
    recs = parts[0]
    for p in parts[1:]:
        recs = recs.unionByName(p)
    v = F.col("value")
    recs = recs.withColumn("document", string_field(v, "Documento")).where(F.col("document").isNotNull())
    recs = with_json(recs, "_imp", v["Importe"])
    return recs.select(
        "document",
        int_field(v, "Línea").alias("line"),
        date_field(v, "Fecha").alias("sale_date"),
        region_field(v).alias("region"),
        string_field(v, "Región").alias("raw_region"),
        digits_field(v, "Cliente").alias("customer_id"),
        string_field(v, "Artículo").alias("item"),
        int_field(v, "Cantidad").alias("quantity"),
        decimal_3(F.col("_imp"), F.col("_imp_type")).alias("amount"),
        "feed",
        "extract_id",
        "requested_at",
        "page",
        "pos",
    )


SALES_LINE_COLUMNS = ["document", "line", "sale_date", "region", "customer_id", "item", "quantity", "amount", "feed",
                      "extract_id"]


def sales_lines(relay: fd.Relay) -> DataFrame:
    """One typed line per (document, line): the newest extract's copy wins."""
    return keep_latest(sales_line_candidates(relay), ["document", "line"], "page", "pos").select(*SALES_LINE_COLUMNS)


def sales_lines_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, de-duplicated sales lines of all four regional sales feeds."""
    return sales_lines(fd.Relay(spark, data_dir))


def reconcile_sides(candidates: DataFrame) -> DataFrame:
    """Per month, the lines that the periodic and the cumulative sales feeds sent, and where they differ.

    The winning record of either side, and of both, comes from one aggregation per line.
    """
    order = F.struct("requested_at", "extract_id", "page", "pos")
    cumulative = F.col("feed").isin(*SALES_PAGED_FEEDS)
    amount = F.struct("amount")  # so that a line without an amount differs from none
    lines = candidates.groupBy("document", "line").agg(
        F.max_by("sale_date", order).alias("sale_date"),
        F.max_by(amount, F.when(~cumulative, order)).alias("periodic"),
        F.max_by(amount, F.when(cumulative, order)).alias("cumulative"),
    )
    periodic, both = F.col("cumulative").isNull(), F.col("periodic").isNotNull() & F.col("cumulative").isNotNull()
    only_cumulative = F.col("periodic").isNull()
    total = lambda side, name: F.coalesce(F.sum(F.when(side, F.col(name)["amount"])), F.lit(0)).cast("decimal(22,3)")
    return lines.groupBy(month_of(F.col("sale_date")).alias("month")).agg(
        F.count_if(both).alias("both_sides"),
        F.count_if(both & ~F.col("periodic.amount").eqNullSafe(F.col("cumulative.amount"))).alias("differing"),
        F.count_if(periodic).alias("periodic_only"),
        F.count_if(only_cumulative).alias("cumulative_only"),
        total(periodic, "periodic").alias("periodic_only_amount"),
        total(only_cumulative, "cumulative").alias("cumulative_only_amount"),
    )


def sales_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that only the periodic or only the cumulative sales feeds sent, and differing amounts."""
    return reconcile_sides(sales_line_candidates(fd.Relay(spark, data_dir)))


def month_of(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM")


def sales_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by region and month: lines, exact amount and distinct customers."""
    lines = sales_lines(fd.Relay(spark, data_dir)).withColumn("month", month_of(F.col("sale_date")))
    return lines.groupBy("region", "month").agg(
        F.count("*").alias("lines"),
        F.sum("amount").cast("decimal(20,3)").alias("amount"),
        F.countDistinct("customer_id").alias("customers"),
    )


def sales_by_region_item_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by region, item and month: lines, quantity and amount."""
    lines = sales_lines(fd.Relay(spark, data_dir)).where(F.col("item").isNotNull())
    lines = lines.withColumn("month", month_of(F.col("sale_date")))
    return lines.groupBy("region", "item", "month").agg(
        F.count("*").alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("amount").cast("decimal(20,3)").alias("amount"),
    )


def sales_region_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per region with the running total since the region's first month."""
    lines = sales_lines(fd.Relay(spark, data_dir)).where(
        F.col("region").isNotNull() & F.col("sale_date").isNotNull() & F.col("amount").isNotNull()
    )
    monthly = lines.groupBy("region", month_of(F.col("sale_date")).alias("month")).agg(
        F.sum("amount").cast("decimal(20,3)").alias("amount")
    )
    w = Window.partitionBy("region").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative", F.sum("amount").over(w).cast("decimal(22,3)"))


def sales_region_item_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly amount and quantity per region and item, with running totals."""
    lines = sales_lines(fd.Relay(spark, data_dir)).where(
        F.col("region").isNotNull() & F.col("item").isNotNull() & F.col("sale_date").isNotNull()
        & F.col("amount").isNotNull()
    )
    monthly = lines.groupBy("region", "item", month_of(F.col("sale_date")).alias("month")).agg(
        F.sum("amount").cast("decimal(20,3)").alias("amount"),
        F.sum(F.coalesce(F.col("quantity"), F.lit(0))).cast("bigint").alias("quantity"),
    )
    w = Window.partitionBy("region", "item").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative_amount", F.sum("amount").over(w).cast("decimal(22,3)")).withColumn(
        "cumulative_quantity", F.sum("quantity").over(w).cast("bigint")
    )


def top_items_by_region(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` items by sales amount in each region."""
    lines = sales_lines(fd.Relay(spark, data_dir)).where(
        F.col("region").isNotNull() & F.col("item").isNotNull() & F.col("amount").isNotNull()
    )
    totals = lines.groupBy("region", "item").agg(F.sum("amount").cast("decimal(22,3)").alias("amount"))
    w = Window.partitionBy("region").orderBy(F.col("amount").desc(), F.col("item").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("region", F.col("rank").cast("int").alias("rank"), "item", "amount")
    )


def top_customers_by_sales(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` customers by sales amount across all regional sales lines."""
    lines = sales_lines(fd.Relay(spark, data_dir)).where(
        F.col("customer_id").isNotNull() & F.col("amount").isNotNull()
    )
    totals = lines.groupBy("customer_id").agg(
        F.sum("amount").cast("decimal(22,3)").alias("amount"), F.count("*").alias("lines")
    )
    # Distributed top-k (TakeOrderedAndProject), then ranks over the k survivors only.
    best = totals.orderBy(F.col("amount").desc(), F.col("customer_id").asc()).limit(top)
    w = Window.orderBy(F.col("amount").desc(), F.col("customer_id").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "amount", "lines")


def distinct_customers_per_region_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buying customers per region (HyperLogLog++, 1% target error)."""
    lines = sales_lines(fd.Relay(spark, data_dir)).where(
        F.col("region").isNotNull() & F.col("customer_id").isNotNull()
    )
    return lines.groupBy("region").agg(
        F.count("*").alias("lines"),
        F.approx_count_distinct("customer_id", 0.01).cast("double").alias("customers"),
    )


def sales_amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of line amounts per region."""
    lines = sales_lines(fd.Relay(spark, data_dir)).where(
        F.col("region").isNotNull() & F.col("amount").isNotNull()
    )
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.95], 10000)
    return lines.groupBy("region").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "region", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    )


def sales_line_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines sent with different amounts by different extracts: first and final."""
    cand = sales_line_candidates(fd.Relay(spark, data_dir))
    order_first = F.struct(F.col("requested_at"), F.col("extract_id"), F.col("page"), F.col("pos"))
    agg = cand.groupBy("document", "line").agg(
        F.countDistinct("amount").alias("versions"),
        F.min_by("amount", F.when(F.col("amount").isNotNull(), order_first)).alias("first_amount"),
        F.max_by("amount", order_first).alias("final_amount"),
        F.countDistinct("extract_id").alias("extracts"),
    )
    return agg.where(F.col("versions") >= 2).select(
        "document", "line", "versions", "first_amount", "final_amount", "extracts"
    )


def region_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw region spellings across sales records and the label they normalise to."""
    cand = sales_line_candidates(fd.Relay(spark, data_dir)).where(F.col("raw_region").isNotNull())
    return cand.groupBy(F.col("raw_region").alias("raw")).agg(F.count("*").alias("records")).select(
        "raw", normalize_label(F.col("raw")).alias("region"), "records"
    )


# -- customers -------------------------------------------------------------------------

def customer_candidates(relay: fd.Relay) -> DataFrame:
    """Customer records of successful customers extracts with a numeric internal id."""
    v = F.col("members")
    recs = fd.paged_values(relay, ["customers"]).withColumn("members", as_members(F.col("value"), [
        "ID interno", "ID", "Nombre", "Región", "Saldo", "Límite de crédito", "Fecha de creación"]))
    iid = string_field(v, "ID interno")
    recs = recs.withColumn("_iid", iid).where(F.col("_iid").rlike(r"^[0-9]+\z"))
    recs = with_json(recs, "_bal", v["Saldo"])
    recs = with_json(recs, "_lim", v["Límite de crédito"])
    return recs.select(
        F.col("_iid").try_cast("bigint").alias("internal_id"),
        string_field(v, "ID").alias("code"),
        string_field(v, "Nombre").alias("name"),
        region_field(v).alias("region"),
        decimal_3(F.col("_bal"), F.col("_bal_type")).alias("balance"),
        decimal_3(F.col("_lim"), F.col("_lim_type")).alias("credit_limit"),
        date_field(v, "Fecha de creación").alias("created"),
        "extract_id",
        "requested_at",
        "page",
        "pos",
        canonical_json(F.col("value")).alias("record"),
    ).where(F.col("internal_id").isNotNull())


CUSTOMER_COLUMNS = ["internal_id", "code", "name", "region", "balance", "credit_limit", "created", "extract_id"]


def customer_master(relay: fd.Relay) -> DataFrame:
    """Current customer table: one row per internal id, newest extract's record."""
    return keep_latest(customer_candidates(relay), ["internal_id"], "page", "pos").select(*CUSTOMER_COLUMNS)


def customer_master_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current customer table built from every successful customers extract."""
    return customer_master(fd.Relay(spark, data_dir))


def customer_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers sent more than once within one extract, and how many variants."""
    cand = customer_candidates(fd.Relay(spark, data_dir))
    agg = cand.groupBy("extract_id", "internal_id").agg(
        F.count("*").alias("copies"), F.countDistinct(F.sha2("record", 256)).alias("variants")
    )
    return agg.where(F.col("copies") >= 2)


def sales_by_customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per customer with name and home region from the customer table."""
    relay = fd.Relay(spark, data_dir)
    lines = sales_lines(relay).where(F.col("customer_id").isNotNull())
    # Aggregate first: one row per customer reaches the join, so a hot customer is not skew.
    per_customer = lines.groupBy("customer_id").agg(
        F.count("*").alias("lines"),
        F.sum("amount").cast("decimal(22,3)").alias("amount"),
        F.countDistinct("region").alias("regions"),
    )
    master = customer_master(relay).select(
        F.col("internal_id").alias("customer_id"), "name", F.col("region").alias("home_region")
    )
    return per_customer.join(master, "customer_id", "left").select(
        "customer_id", "name", "home_region", "lines", "amount", "regions"
    )


def customer_balance_top(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` customers by open balance, flagging those over their credit limit."""
    m = customer_master(fd.Relay(spark, data_dir)).where(F.col("balance").isNotNull())
    best = m.orderBy(F.col("balance").desc(), F.col("internal_id").asc()).limit(top)
    w = Window.orderBy(F.col("balance").desc(), F.col("internal_id").asc())
    over = F.coalesce(
        F.col("credit_limit").isNotNull() & (F.col("credit_limit") > 0) & (F.col("credit_limit") < F.col("balance")),
        F.lit(False),
    )
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"), "internal_id", "name", "balance", "credit_limit",
        over.alias("over_limit"),
    )


def inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers in the current table with no regional sales line."""
    relay = fd.Relay(spark, data_dir)
    buyers = sales_lines(relay).where(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").alias("internal_id")
    ).distinct()
    return customer_master(relay).join(buyers, "internal_id", "left_anti").select(
        "internal_id", "code", "name", "region", "balance", "created"
    )


# -- opportunities and orders ----------------------------------------------------------

def _amount(v: Column, name: str, df: DataFrame, alias: str) -> DataFrame:
    df = with_json(df, "_a", v[name])
    return df.withColumn(alias, decimal_3(F.col("_a"), F.col("_a_type"))).drop("_a", "_a_type")


def opportunities(relay: fd.Relay) -> DataFrame:
    """De-duplicated sales opportunities, newest extract winning."""
    v = F.col("value")
    recs = fd.payload_values(relay, "sales_opportunities", [
        "Oportunidad", "Importe proyectado", "Probabilidad", "Etapa", "Región", "Cierre previsto", "Cliente"])
    recs = recs.withColumn("opportunity", string_field(v, "Oportunidad")).where(F.col("opportunity").isNotNull())
    recs = _amount(v, "Importe proyectado", recs, "projected")
    prob = v["Probabilidad"]
    recs = recs.select(
        "opportunity", "extract_id", "requested_at", "pos", "projected",
        string_field(v, "Etapa").alias("stage"),
        region_field(v).alias("region"),
        F.when(F.schema_of_variant(prob).rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"),
               F.try_variant_get(prob, "$", "decimal(38,18)")).alias("probability"),
        date_field(v, "Cierre previsto").alias("close_date"),
        digits_field(v, "Cliente").alias("customer_id"),
    )
    return keep_latest(recs, ["opportunity"], "pos")


def open_opportunities(relay: fd.Relay) -> DataFrame:
    """De-duplicated opportunities that are neither won nor lost."""
    return opportunities(relay).where(F.col("stage").isNull() | ~F.col("stage").isin(*CLOSED_OPPORTUNITY_STAGES))


def weighted_amount() -> Column:
    """Sum of projected x probability / 100, exact, then half away from zero to 5 places.

    A product can need more than a decimal's 38 digits, so the probability's whole part, its
    first nine decimal places and the rest are multiplied and summed apart. What the rest adds
    below the 12th place can't reach the rounded digits; half a unit stands for it, so that a sum
    is taken for a tie only if it is one.
    """
    whole = F.floor("probability")
    fraction = F.col("probability") - whole
    first = fraction.cast("decimal(10,9)")
    rest = ((fraction - first) * F.lit(10**9)).cast("decimal(9,9)")
    coarse = F.sum(F.col("projected") * first).cast("decimal(35,12)") + F.sum(F.col("projected") * whole).cast("decimal(35,12)")
    fine = F.sum(F.col("projected") * rest).cast("decimal(30,12)") * F.lit(1000)  # in units of the 12th place
    units = F.floor(fine)
    below = F.when(fine > units, F.lit("0.0000000000005")).otherwise(F.lit("0")).cast("decimal(13,13)")
    total = coarse.cast("decimal(35,12)") + units.cast("decimal(22,0)") * F.lit("0.000000000001").cast("decimal(12,12)") + below
    return half_up(F.round(total, 7) * F.lit("0.01").cast("decimal(2,2)"), 5, 24)


def opportunities_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opportunities by stage and region: count, projected and probability-weighted amount."""
    o = opportunities(fd.Relay(spark, data_dir))
    return o.groupBy("stage", "region").agg(
        F.count("*").alias("opportunities"),
        F.sum("projected").cast("decimal(22,3)").alias("projected"),
        weighted_amount().alias("weighted"),
    )


def opportunities_by_close_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open opportunities by forecast close month: projected and weighted amounts."""
    open_ = open_opportunities(fd.Relay(spark, data_dir))
    return open_.groupBy(month_of(F.col("close_date")).alias("close_month")).agg(
        F.count("*").alias("opportunities"),
        F.sum("projected").cast("decimal(22,3)").alias("projected"),
        weighted_amount().alias("weighted"),
    )


def sales_orders(relay: fd.Relay) -> DataFrame:
    """De-duplicated sales orders, newest extract winning."""
    v = F.col("value")
    recs = fd.payload_values(relay, "sales_orders", ["Documento", "Importe", "Estado", "Moneda", "Cliente", "Fecha"])
    recs = recs.withColumn("document", string_field(v, "Documento")).where(F.col("document").isNotNull())
    recs = _amount(v, "Importe", recs, "amount")
    recs = recs.select(
        "document", "extract_id", "requested_at", "pos", "amount",
        string_field(v, "Estado").alias("status"),
        string_field(v, "Moneda").alias("currency"),
        digits_field(v, "Cliente").alias("customer_id"),
        date_field(v, "Fecha").alias("order_date"),
    )
    return keep_latest(recs, ["document"], "pos")


def open_sales_orders(relay: fd.Relay) -> DataFrame:
    """De-duplicated sales orders that are not closed, cancelled or invoiced."""
    return sales_orders(relay).where(F.col("status").isNull() | ~F.col("status").isin(*CLOSED_ORDER_STATES))


def sales_orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales orders by status and currency: count and total amount."""
    o = sales_orders(fd.Relay(spark, data_dir))
    return o.groupBy("status", "currency").agg(
        F.count("*").alias("orders"), F.sum("amount").cast("decimal(22,3)").alias("amount")
    )


def open_orders_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open sales order exposure per customer and currency."""
    open_ = open_sales_orders(fd.Relay(spark, data_dir))
    return open_.groupBy("customer_id", "currency").agg(
        F.count("*").alias("orders"),
        F.sum("amount").cast("decimal(22,3)").alias("amount"),
        F.min("order_date").alias("oldest"),
    )


def purchase_orders(relay: fd.Relay) -> DataFrame:
    """De-duplicated purchase orders with the subsidiary each was fetched for."""
    wrapped = fd.payload_values(relay, "purchase_orders")
    wrapped = with_json(wrapped, "_rec", F.col("value"))
    members = ["Documento", "Importe", "Proveedor", "Estado", "Moneda", "Fecha"]
    elems = F.when(F.col("_rec_type") == "array", as_array(F.col("_rec"), members)).when(
        F.col("_rec_type") == "object", F.array(as_members(F.col("_rec"), members))
    )
    recs = wrapped.select(
        "extract_id", "requested_at", fd.effective_subsidiary(F.col("subsidiary")).alias("subsidiary"),
        F.posexplode(elems).alias("pos", "value"),
    )
    v = F.col("value")
    recs = recs.withColumn("document", string_field(v, "Documento")).where(F.col("document").isNotNull())
    recs = _amount(v, "Importe", recs, "amount")
    recs = recs.select(
        "document", "extract_id", "requested_at", "pos", "amount", "subsidiary",
        string_field(v, "Proveedor").alias("supplier"),
        string_field(v, "Estado").alias("status"),
        string_field(v, "Moneda").alias("currency"),
        date_field(v, "Fecha").alias("order_date"),
    )
    return keep_latest(recs, ["document"], "pos")


def purchase_orders_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase orders per supplier, status and currency."""
    o = purchase_orders(fd.Relay(spark, data_dir))
    return o.groupBy("supplier", "status", "currency").agg(
        F.count("*").alias("orders"), F.sum("amount").cast("decimal(22,3)").alias("amount")
    )


def purchase_orders_by_subsidiary_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase orders per subsidiary, order month and currency."""
    o = purchase_orders(fd.Relay(spark, data_dir))
    return o.groupBy("subsidiary", month_of(F.col("order_date")).alias("month"), "currency").agg(
        F.count("*").alias("orders"),
        F.sum("amount").cast("decimal(22,3)").alias("amount"),
        F.countDistinct("supplier").alias("suppliers"),
    )


# -- ledger ----------------------------------------------------------------------------

def ledger_lines(relay: fd.Relay) -> DataFrame:
    """Typed journal lines of general ledger documents, newest extract winning."""
    # Ledger lines sit under the data member of the (re-decoded) document.
    ok = fd.ok_answers(relay, ["general_ledger"])
    data = F.when(F.col("doc2_type") == "object", member(F.col("doc2"), "data"))
    ok = with_json(ok, "_data", data)
    members = ["Número", "Débito", "Crédito", "Línea", "Fecha", "Cuenta", "Memo"]
    lines = ok.select(
        "extract_id", "requested_at",
        F.posexplode(F.when(F.col("_data_type") == "array", as_array(F.col("_data"), members)))
        .alias("pos", "value"),
    )
    v = F.col("value")
    lines = lines.withColumn("entry", string_field(v, "Número")).where(F.col("entry").isNotNull())
    lines = _amount(v, "Débito", lines, "debit")
    lines = _amount(v, "Crédito", lines, "credit")
    lines = lines.select(
        "entry", int_field(v, "Línea").alias("line"), date_field(v, "Fecha").alias("entry_date"),
        text_or_json(v["Cuenta"]).alias("account"), "debit", "credit",
        text_or_json(v["Memo"]).alias("memo"), "extract_id", "requested_at", "pos",
    )
    return keep_latest(lines, ["entry", "line"], "pos").drop("requested_at", "pos")


def ledger_lines_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per journal line, de-duplicated across extracts."""
    return ledger_lines(fd.Relay(spark, data_dir))


def ledger_trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debits, credits and net balance per ledger account."""
    lines = ledger_lines(fd.Relay(spark, data_dir))
    debit = F.coalesce(F.sum("debit"), F.lit(0)).cast("decimal(22,3)")
    credit = F.coalesce(F.sum("credit"), F.lit(0)).cast("decimal(22,3)")
    return lines.groupBy("account").agg(debit.alias("debit"), credit.alias("credit"), F.count("*").alias("lines")).select(
        "account", "debit", "credit", (F.col("debit") - F.col("credit")).cast("decimal(23,3)").alias("balance"), "lines"
    )


def ledger_unbalanced_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journal entries whose debits and credits differ."""
    lines = ledger_lines(fd.Relay(spark, data_dir))
    agg = lines.groupBy("entry").agg(
        F.min("entry_date").alias("entry_date"),
        F.count("*").alias("lines"),
        F.coalesce(F.sum("debit"), F.lit(0)).cast("decimal(22,3)").alias("debit"),
        F.coalesce(F.sum("credit"), F.lit(0)).cast("decimal(22,3)").alias("credit"),
    ).withColumn("difference", (F.col("debit") - F.col("credit")).cast("decimal(23,3)"))
    return agg.where(F.col("difference") != 0)


def ledger_account_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily net movement and running balance per ledger account."""
    lines = ledger_lines(fd.Relay(spark, data_dir)).where(
        F.col("account").isNotNull() & F.col("entry_date").isNotNull()
    )
    daily = lines.groupBy("account", "entry_date").agg(
        (F.coalesce(F.sum("debit"), F.lit(0)) - F.coalesce(F.sum("credit"), F.lit(0))).cast("decimal(23,3)").alias("net")
    )
    w = Window.partitionBy("account").orderBy("entry_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("balance", F.sum("net").over(w).cast("decimal(24,3)"))


# -- persistent tables -----------------------------------------------------------------

def merge_customer_table(spark: SparkSession, data_dir: str, path: str) -> int:
    """Merge every successful customers extract into the persistent customer table."""
    from feedforge.sinks.tables import merge_latest

    updates = customer_candidates(fd.Relay(spark, data_dir)).drop("record")
    return merge_latest(spark, path, updates, ["internal_id"], latest_first("page", "pos"))


def write_sales_lines(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the typed sales lines as the table's next version, partitioned by sale month."""
    from feedforge.sinks.tables import write_by_month

    write_by_month(spark, sales_lines(fd.Relay(spark, data_dir)), path, "sale_date")
