"""Business analyses over the fact table.

The fact table has one row per order x item x review, so order-level
amounts such as ``total_payment_value`` repeat on every row of an order.
Unless an analysis says otherwise, sums and means are over fact rows
("row-weighted"), which is how the dashboards have always reported them;
``monthly_trend(grain="order")`` shows the order-weighted correction.

Results here are small (months, categories, payment types, bins), so final
orderings and ranks run on already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import clip, round_half_even
from marketlens.functions.timestamps import month_start, whole_days_between
from marketlens.operators.aggregates import row_order_key
from marketlens.operators.features import bin_by_edges, bin_by_quantiles, late_flag
from marketlens.operators.histogram import equal_width_histogram
from marketlens.operators.quantiles import exact_percentiles_row

FACT_ROW_KEY = ("order_purchase_timestamp", "order_id", "order_item_id", "review_id")

# Delivery-delay bands in days: right-closed (lower, upper] with their labels.
DELAY_BAND_EDGES = (-50.0, -10.0, -5.0, 0.0, 5.0, 10.0, 50.0)
DELAY_BAND_LABELS = ("Very Early", "Early", "On Time", "Slight Delay", "Moderate Delay", "Severe Delay")


def _revenue(c: str = "total_payment_value") -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def monthly_trend(fact: DataFrame, grain: str = "row") -> DataFrame:
    """Distinct orders and revenue per purchase month.

    ``grain="row"`` sums ``total_payment_value`` over fact rows (an order
    counts once per item/review row); ``grain="order"`` counts each order's
    payment total once.
    """
    rows = fact.where(F.col("order_purchase_timestamp").isNotNull()).withColumn(
        "month", month_start("order_purchase_timestamp")
    )
    if grain == "order":
        rows = rows.groupBy("order_id").agg(
            F.min("month").alias("month"), F.max("total_payment_value").alias("total_payment_value")
        )
        return rows.groupBy("month").agg(
            F.count(F.lit(1)).cast("bigint").alias("orders"), _revenue().alias("revenue")
        )
    return rows.groupBy("month").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"), _revenue().alias("revenue")
    )


def peak_month(trend: DataFrame) -> DataFrame:
    """The month with most orders (earliest on ties), with an English label."""
    top = trend.orderBy(F.desc("orders"), F.asc("month")).limit(1)
    return top.select("month", F.date_format("month", "MMMM yyyy").alias("month_label"), "orders", "revenue")


def buyer_orders(fact: DataFrame) -> DataFrame:
    """Distinct orders per buyer (NULL buyers ignored)."""
    return (
        fact.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(F.count_distinct("order_id").cast("bigint").alias("num_orders"))
    )


def repeat_buyer_split(fact: DataFrame) -> DataFrame:
    """One-time and repeat buyers as counts and percentages (both rows always)."""
    totals = buyer_orders(fact).agg(
        F.count_if(F.col("num_orders") == 1).alias("one"),
        F.count_if(F.col("num_orders") > 1).alias("rep"),
        F.count(F.lit(1)).alias("all"),
    )
    rows = F.array(
        F.struct(F.lit("One-Time").alias("buyer_type"), F.col("one").cast("bigint").alias("customers")),
        F.struct(F.lit("Repeat").alias("buyer_type"), F.col("rep").cast("bigint").alias("customers")),
    )
    return totals.select(F.inline(rows), "all").select(
        "buyer_type", "customers", F.try_divide(100.0 * F.col("customers"), F.col("all")).alias("pct")
    )


def order_frequency(fact: DataFrame, n: int = 8) -> DataFrame:
    """Buyers per number of orders, for the ``n`` smallest order counts."""
    return (
        buyer_orders(fact)
        .groupBy("num_orders")
        .agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
        .orderBy("num_orders")
        .limit(n)
    )


def customer_value_segments(fact: DataFrame) -> DataFrame:
    """Per buyer: orders, spend, review, delivery; repeat/one-time and value tier.

    ``High-Value`` means spend strictly above the median spend of all
    buyers, both rounded to cents before comparing.
    """
    per = (
        fact.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(
            F.count_distinct("order_id").cast("bigint").alias("total_orders"),
            _revenue().alias("total_spent"),
            F.avg("review_score").alias("avg_review"),
            F.avg("delivery_time").alias("avg_delivery_time"),
        )
    )
    med = exact_percentiles_row(per, {"__median": ("total_spent", 0.5)})
    out = per.crossJoin(F.broadcast(med))
    high = round_half_even("total_spent", 2) > round_half_even("__median", 2)
    return out.select(
        "customer_unique_id",
        "total_orders",
        "total_spent",
        "avg_review",
        "avg_delivery_time",
        F.when(F.col("total_orders") > 1, F.lit("Repeat (2+)")).otherwise(F.lit("One-Time")).alias("segment"),
        F.when(high, F.lit("High-Value")).otherwise(F.lit("Low-Value")).alias("value_tier"),
    )


def segment_summary(segments: DataFrame) -> DataFrame:
    return segments.groupBy("segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.avg("total_spent").alias("mean_spent"),
        F.avg("avg_review").alias("mean_review"),
        F.avg("avg_delivery_time").alias("mean_delivery_time"),
    )


def value_tier_review(segments: DataFrame) -> DataFrame:
    return segments.groupBy("value_tier").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"), F.avg("avg_review").alias("mean_review")
    )


def order_value_stats(fact: DataFrame) -> DataFrame:
    v = F.col("total_payment_value")
    moments = fact.agg(F.count(v).cast("bigint").alias("rows"), F.avg(v).alias("mean_payment"))
    median = exact_percentiles_row(fact, {"median_payment": ("total_payment_value", 0.5)})
    return moments.crossJoin(median)


def histogram_of(fact: DataFrame, column: str, bins: int, lower: float | None = None, upper: float | None = None) -> DataFrame:
    """Equal-width histogram of a fact column restricted to ``[lower, upper]``."""
    x = F.col(column)
    sel = fact.where(x.isNotNull())
    if lower is not None:
        sel = sel.where(x >= F.lit(float(lower)))
    if upper is not None:
        sel = sel.where(x <= F.lit(float(upper)))
    return equal_width_histogram(sel, column, bins)


def _magnitude_bucket(v: Column, per_e: int = 64) -> Column:
    """A key that never decreases as ``v`` grows: ``sign(v) * floor(ln(1 + |v|) * per_e)``.

    Each key covers about 1/per_e of an e-fold range of values, so a range of
    values from cents to billions maps to a few thousand keys at most.
    """
    return (F.signum(v) * F.floor(F.log1p(F.abs(v)) * F.lit(float(per_e)))).cast("bigint")


def revenue_concentration(fact: DataFrame, share: float = 0.1) -> DataFrame:
    """Revenue share of the top ``floor(share * N)`` fact rows by payment value.

    N counts every fact row; NULL values rank last and count as 0. Equal
    values are interchangeable, so the boundary value contributes pro rata
    and the result is exact. Rows are reduced to (value, count) pairs and
    grouped into magnitude buckets; a running count over the few bucket
    totals finds the bucket holding the boundary, and only that bucket's
    distinct values are ordered one by one. No step orders all rows or all
    distinct values in one task.
    """
    totals = fact.agg(
        F.count(F.lit(1)).alias("rows"),
        _revenue().alias("total_revenue"),
    ).withColumn("top_rows", F.floor(F.col("rows") * F.lit(float(share))).cast("bigint"))
    values = (
        fact.where(F.col("total_payment_value").isNotNull())
        .groupBy(F.col("total_payment_value").alias("v"))
        .agg(F.count(F.lit(1)).alias("c"))
        .withColumn("b", _magnitude_bucket(F.col("v")))
    )
    buckets = values.groupBy("b").agg(F.sum("c").alias("bc"), F.sum(F.col("v") * F.col("c")).alias("brev"))
    higher_first = Window.orderBy(F.desc("b"))
    buckets = buckets.withColumn(
        "before", F.coalesce(F.sum("bc").over(higher_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).crossJoin(F.broadcast(totals.select("top_rows")))
    full = buckets.where(F.col("before") + F.col("bc") <= F.col("top_rows")).agg(
        F.coalesce(F.sum("brev"), F.lit(0.0)).alias("full_revenue")
    )
    boundary = buckets.where(
        (F.col("before") < F.col("top_rows")) & (F.col("before") + F.col("bc") > F.col("top_rows"))
    ).select("b", (F.col("top_rows") - F.col("before")).alias("need"))
    edge_values = values.join(F.broadcast(boundary), "b", "inner")
    w = Window.orderBy(F.desc("v")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    partial = (
        edge_values.withColumn("upto", F.sum("c").over(w))
        .select(
            (
                F.col("v")
                * F.greatest(F.lit(0), F.least(F.col("c"), F.col("need") - (F.col("upto") - F.col("c"))))
            ).alias("part")
        )
        .agg(F.coalesce(F.sum("part"), F.lit(0.0)).alias("edge_revenue"))
    )
    top = full.crossJoin(partial).select((F.col("full_revenue") + F.col("edge_revenue")).alias("top_revenue"))
    return totals.crossJoin(top).select(
        F.col("rows").cast("bigint"),
        "top_rows",
        "top_revenue",
        "total_revenue",
        F.when(F.col("total_revenue") != 0, F.col("top_revenue") / F.col("total_revenue")).alias("top_share"),
    )


def delivery_kpis(fact: DataFrame) -> DataFrame:
    d = F.col("delay")
    out = fact.agg(
        F.avg("delivery_time").alias("mean_delivery_time"),
        F.count(d).cast("bigint").alias("delay_rows"),
        F.count_if(d > 0).cast("bigint").alias("late_rows"),
        F.avg(F.when(d > 0, d)).alias("mean_delay_when_late"),
    ).crossJoin(exact_percentiles_row(fact, {"median_delivery_time": ("delivery_time", 0.5)}))
    late_pct = F.try_divide(100.0 * F.col("late_rows"), F.col("delay_rows"))
    return out.select(
        "mean_delivery_time",
        "median_delivery_time",
        "delay_rows",
        "late_rows",
        late_pct.alias("late_pct"),
        (F.lit(100.0) - late_pct).alias("on_time_pct"),
        "mean_delay_when_late",
    )


def review_by_delivery_day(fact: DataFrame, cap: float = 30) -> DataFrame:
    day = F.rint(clip("delivery_time", upper=F.lit(float(cap)))).cast("bigint")
    return (
        fact.where(F.col("delivery_time").isNotNull())
        .groupBy(day.alias("delivery_day"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.avg("review_score").alias("mean_review"))
    )


def review_score_distribution(fact: DataFrame) -> DataFrame:
    total = fact.agg(F.count(F.lit(1)).alias("__all"))
    per = fact.where(F.col("review_score").isNotNull()).groupBy("review_score").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )
    return per.crossJoin(F.broadcast(total)).select(
        "review_score", "rows", (100.0 * F.col("rows") / F.col("__all")).alias("pct")
    )


def category_revenue(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("product_category_name_english").isNotNull())
        .groupBy(F.col("product_category_name_english").alias("category"))
        .agg(_revenue().alias("revenue"))
    )


def top_categories(fact: DataFrame, n: int = 10) -> DataFrame:
    total = fact.agg(_revenue().alias("__total"))
    order = [F.desc("revenue"), F.asc("category")]
    top = category_revenue(fact).orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    ranked = ranked.crossJoin(F.broadcast(total)).withColumn(
        "share_pct", F.try_divide(100.0 * F.col("revenue"), F.col("__total"))
    )
    return ranked.select(
        "rank", "category", "revenue", "share_pct",
        F.sum("share_pct").over(Window.partitionBy(F.lit(1))).alias("combined_share_pct"),
    )


def bottom_categories(fact: DataFrame, n: int = 5) -> DataFrame:
    order = [F.asc("revenue"), F.asc("category")]
    low = category_revenue(fact).orderBy(*order).limit(n)
    return low.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "category", "revenue"
    )


def worst_rated_categories(fact: DataFrame, n: int = 5, min_orders: int = 50) -> DataFrame:
    per = (
        fact.where(F.col("product_category_name_english").isNotNull())
        .groupBy(F.col("product_category_name_english").alias("category"))
        .agg(F.avg("review_score").alias("avg_review"), F.count_distinct("order_id").cast("bigint").alias("order_count"))
        .where(F.col("order_count") >= min_orders)
    )
    order = [F.asc_nulls_last("avg_review"), F.asc("category")]
    low = per.orderBy(*order).limit(n)
    return low.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "category", "avg_review", "order_count"
    )


def payment_mix(fact: DataFrame) -> DataFrame:
    total = fact.agg(F.count(F.lit(1)).alias("__all"))
    per = (
        fact.where(F.col("dominant_payment_type").isNotNull())
        .groupBy(F.col("dominant_payment_type").alias("payment_type"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), _revenue().alias("revenue"))
    )
    order = [F.desc("rows"), F.asc("payment_type")]
    return per.crossJoin(F.broadcast(total)).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "payment_type",
        "rows",
        (100.0 * F.col("rows") / F.col("__all")).alias("pct_rows"),
        "revenue",
    )


def mean_installments(fact: DataFrame, payment_type: str = "credit_card") -> DataFrame:
    sel = fact.where(F.col("dominant_payment_type") == F.lit(payment_type))
    return sel.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg("payment_installments_total").alias("mean_installments"),
    ).select(F.lit(payment_type).alias("payment_type"), "rows", "mean_installments")


def review_by_delay_band(fact: DataFrame) -> DataFrame:
    idx = bin_by_edges(F.col("delay"), DELAY_BAND_EDGES)
    labels = F.array(*[F.lit(x) for x in DELAY_BAND_LABELS])
    lowers = F.array(*[F.lit(x) for x in DELAY_BAND_EDGES[:-1]])
    uppers = F.array(*[F.lit(x) for x in DELAY_BAND_EDGES[1:]])
    per = (
        fact.withColumn("band_index", idx)
        .where(F.col("band_index").isNotNull())
        .groupBy("band_index")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.avg("review_score").alias("mean_review"))
    )
    return per.select(
        F.col("band_index").cast("int"),
        F.element_at(labels, F.col("band_index") + 1).alias("band"),
        F.element_at(lowers, F.col("band_index") + 1).alias("lower"),
        F.element_at(uppers, F.col("band_index") + 1).alias("upper"),
        "rows",
        "mean_review",
    )


def review_by_freight_bracket(fact: DataFrame, q: int = 5) -> DataFrame:
    binned = bin_by_quantiles(fact, "freight_value", q, index_col="bracket_index").where(F.col("upper").isNotNull())
    return binned.groupBy("bracket_index", "lower", "upper").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.avg("review_score").alias("mean_review")
    ).select(F.col("bracket_index").cast("int"), "lower", "upper", "rows", "mean_review")


def churn_comparison(fact: DataFrame, days: float = 180) -> DataFrame:
    """Churned vs active buyers, from each buyer's first fact row.

    The first row is picked with ``min_by`` over the row key inside a
    ``groupBy`` (partial aggregation keeps a buyer with many rows cheap).
    """
    first = (
        fact.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(
            F.min_by(
                F.struct("recency", "review_score", "delivery_time", "total_order_value"),
                row_order_key(*FACT_ROW_KEY),
            ).alias("r")
        )
    )
    flag = F.when(F.col("r.recency") > F.lit(float(days)), F.lit("Churned")).otherwise(F.lit("Active"))
    return first.groupBy(flag.alias("churn_flag")).agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.avg("r.review_score").alias("avg_review_score"),
        F.avg("r.delivery_time").alias("avg_delivery_time"),
        F.avg("r.total_order_value").alias("avg_order_value"),
    )


def category_impact(fact: DataFrame, n: int = 10) -> DataFrame:
    per = (
        fact.where(F.col("product_category_name_english").isNotNull())
        .groupBy(F.col("product_category_name_english").alias("category"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.avg("review_score").alias("avg_review_score"),
            F.avg("delivery_time").alias("avg_delivery_time"),
            F.count_distinct("order_id").cast("bigint").alias("order_count"),
        )
    )
    busiest = per.orderBy(F.desc("rows"), F.asc("category")).limit(n)
    order = [F.desc_nulls_last("avg_review_score"), F.asc("category")]
    return busiest.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "category", "rows", "avg_review_score", "avg_delivery_time", "order_count",
    )


def payment_impact(fact: DataFrame) -> DataFrame:
    per = (
        fact.where(F.col("dominant_payment_type").isNotNull())
        .groupBy(F.col("dominant_payment_type").alias("payment_type"))
        .agg(
            F.avg("review_score").alias("avg_review_score"),
            F.avg("total_payment_value").alias("avg_order_value"),
            F.count_distinct("order_id").cast("bigint").alias("order_count"),
        )
    )
    order = [F.desc_nulls_last("avg_review_score"), F.asc("payment_type")]
    return per.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "payment_type", "avg_review_score", "avg_order_value", "order_count",
    )


def late_rate_by_state(fact: DataFrame) -> DataFrame:
    d = F.col("delay")
    per = (
        fact.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(
            F.count(d).cast("bigint").alias("delay_rows"),
            F.count_if(d > 0).cast("bigint").alias("late_rows"),
            F.avg(d).alias("mean_delay"),
        )
    )
    return per.select(
        "customer_state", "delay_rows", "late_rows",
        F.try_divide(100.0 * F.col("late_rows"), F.col("delay_rows")).alias("late_pct"),
        "mean_delay",
    )


def timeliness_group() -> Column:
    """'on_time' when delivered <= estimate, 'late' when after; NULL dates neither."""
    delivered, estimate = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    return F.when(delivered <= estimate, F.lit("on_time")).when(delivered > estimate, F.lit("late"))


def review_histogram_by_timeliness(fact: DataFrame, bins: int = 5) -> DataFrame:
    rows = fact.where(F.col("review_score").isNotNull()).withColumn("group", timeliness_group()).where(
        F.col("group").isNotNull()
    )
    return equal_width_histogram(rows, "review_score", bins, by=["group"])


def rfm_features(fact: DataFrame) -> DataFrame:
    """Recency (whole days), Frequency (distinct orders), Monetary per buyer."""
    latest = fact.agg(F.max("order_purchase_timestamp").alias("__latest"))
    per = (
        fact.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(
            F.max("order_purchase_timestamp").alias("__last"),
            F.count_distinct("order_id").cast("bigint").alias("Frequency"),
            _revenue().alias("Monetary"),
        )
    )
    return per.crossJoin(F.broadcast(latest)).select(
        "customer_unique_id",
        whole_days_between("__latest", "__last").alias("Recency"),
        "Frequency",
        "Monetary",
    )


def fact_range_summary(fact: DataFrame) -> DataFrame:
    d = F.col("order_purchase_timestamp").cast("date")
    return fact.agg(
        F.min(d).alias("first_purchase_date"),
        F.max(d).alias("last_purchase_date"),
        F.min("recency").alias("min_recency"),
        F.max("recency").alias("max_recency"),
        F.min("customer_total_orders").alias("min_customer_orders"),
        F.max("customer_total_orders").alias("max_customer_orders"),
        F.min("customer_total_spent").alias("min_customer_spent"),
        F.max("customer_total_spent").alias("max_customer_spent"),
        F.count_distinct("product_category_name_english").cast("bigint").alias("categories"),
    )


def order_mart(fact: DataFrame) -> DataFrame:
    """Dashboard order extract: one row per distinct combination of eight columns."""
    return fact.select(
        "order_id",
        "customer_unique_id",
        "order_purchase_timestamp",
        (F.col("price") + F.col("freight_value")).alias("total_order_value"),
        late_flag().alias("is_late_delivery"),
        "product_category_name_english",
        "review_score",
        "order_status",
    ).distinct()
