"""Reference SQL (DuckDB dialect) for the fact table.

A second, independent statement of what :mod:`marketlens.plans.fact`
computes, written as plain SQL over the raw tables registered as views under
their own names. Tests run it in DuckDB and compare it with the Spark plan.
Other reference statements start from ``WITH fact AS (FACT_TABLE_SQL)``.
"""

from __future__ import annotations


def parsed_ts(column: str) -> str:
    """SQL for the timestamp rule: two accepted layouts, anything else NULL."""
    return (
        f"CASE WHEN regexp_full_match({column}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?') "
        f"THEN try_cast({column} AS TIMESTAMP) END"
    )


def padded_zip(column: str) -> str:
    return f"CASE WHEN length({column}) < 5 THEN lpad({column}, 5, '0') ELSE {column} END"


def days_sql(end: str, start: str) -> str:
    return f"((epoch({end}) - epoch({start})) / 86400.0)"


def parsed_orders_sql(orders: str = "shop_orders") -> str:
    return f"""
SELECT order_id, customer_id, order_status,
       {parsed_ts('order_purchase_timestamp')} AS order_purchase_timestamp,
       {parsed_ts('order_approved_at')} AS order_approved_at,
       {parsed_ts('order_delivered_carrier_date')} AS order_delivered_carrier_date,
       {parsed_ts('order_delivered_customer_date')} AS order_delivered_customer_date,
       {parsed_ts('order_estimated_delivery_date')} AS order_estimated_delivery_date
FROM {orders}
"""

def payment_summary_sql(payments: str = "order_payments") -> str:
    return f"""
SELECT order_id,
       sum(payment_value) AS total_payment_value,
       max(payment_installments) AS payment_installments_total,
       arg_min(payment_type, row(payment_value IS NULL, -payment_value,
                                 payment_sequential IS NULL, payment_sequential, payment_type)) AS dominant_payment_type,
       count(*) AS payments
FROM {payments}
GROUP BY order_id
"""

def zip_centroids_sql(geolocation: str = "geolocation") -> str:
    return f"""
SELECT {padded_zip('geolocation_zip_code_prefix')} AS geolocation_zip_code_prefix,
       avg(geolocation_lat) AS geolocation_lat,
       avg(geolocation_lng) AS geolocation_lng,
       count(*) AS samples
FROM {geolocation}
GROUP BY 1
"""


def joined_sql(orders: str = "o", customers: str = "shop_customers", items: str = "order_items",
               payments: str = "order_payments", reviews: str = "order_reviews", products: str = "products",
               sellers: str = "sellers", geolocation: str = "geolocation") -> str:
    """Joined rows (orders CTE ``o`` must already hold parsed orders)."""
    return f"""
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
       o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
       c.customer_unique_id, {padded_zip('c.customer_zip_code_prefix')} AS customer_zip_code_prefix,
       c.customer_city, c.customer_state,
       i.order_item_id, i.product_id, i.seller_id, {parsed_ts('i.shipping_limit_date')} AS shipping_limit_date,
       i.price, i.freight_value,
       p.product_category_name, p.product_name_lenght, p.product_description_lenght, p.product_photos_qty,
       p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm,
       {padded_zip('s.seller_zip_code_prefix')} AS seller_zip_code_prefix, s.seller_city, s.seller_state,
       pay.total_payment_value, pay.payment_installments_total, pay.dominant_payment_type,
       r.review_id, r.review_score, r.review_comment_title, r.review_comment_message,
       {parsed_ts('r.review_creation_date')} AS review_creation_date,
       {parsed_ts('r.review_answer_timestamp')} AS review_answer_timestamp,
       g.geolocation_zip_code_prefix, g.geolocation_lat, g.geolocation_lng
FROM {orders} o
LEFT JOIN {customers} c ON o.customer_id = c.customer_id
LEFT JOIN ({zip_centroids_sql(geolocation)}) g
       ON {padded_zip('c.customer_zip_code_prefix')} = g.geolocation_zip_code_prefix
LEFT JOIN {items} i ON o.order_id = i.order_id
LEFT JOIN {products} p ON i.product_id = p.product_id
LEFT JOIN {sellers} s ON i.seller_id = s.seller_id
LEFT JOIN ({payment_summary_sql(payments)}) pay ON o.order_id = pay.order_id
LEFT JOIN {reviews} r ON o.order_id = r.order_id
"""


FACT_JOINED_SQL = f"""
WITH o AS ({parsed_orders_sql()})
{joined_sql()}
"""

FACT_BEFORE_CLAMP_SQL = f"""
WITH joined AS ({FACT_JOINED_SQL}),
kept AS (SELECT * FROM joined WHERE order_delivered_customer_date IS NOT NULL AND price IS NOT NULL),
med AS (
  SELECT quantile_cont(product_weight_g, 0.5) AS m_weight, quantile_cont(product_length_cm, 0.5) AS m_length,
         quantile_cont(product_height_cm, 0.5) AS m_height, quantile_cont(product_width_cm, 0.5) AS m_width,
         quantile_cont(product_name_lenght, 0.5) AS m_name, quantile_cont(product_description_lenght, 0.5) AS m_desc
  FROM kept)
SELECT DISTINCT
  order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
  order_delivered_customer_date, order_estimated_delivery_date, customer_unique_id, customer_zip_code_prefix,
  customer_city, customer_state, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
  product_category_name,
  coalesce(CAST(product_name_lenght AS DOUBLE), m_name) AS product_name_lenght,
  coalesce(CAST(product_description_lenght AS DOUBLE), m_desc) AS product_description_lenght,
  coalesce(product_photos_qty, 0) AS product_photos_qty,
  coalesce(product_weight_g, m_weight) AS product_weight_g,
  coalesce(product_length_cm, m_length) AS product_length_cm,
  coalesce(product_height_cm, m_height) AS product_height_cm,
  coalesce(product_width_cm, m_width) AS product_width_cm,
  seller_zip_code_prefix, seller_city, seller_state, total_payment_value, payment_installments_total,
  dominant_payment_type, review_id, review_score,
  coalesce(review_comment_title, 'No Title') AS review_comment_title,
  coalesce(review_comment_message, 'No Message') AS review_comment_message,
  review_creation_date, review_answer_timestamp, geolocation_zip_code_prefix, geolocation_lat, geolocation_lng
FROM kept, med
"""

FACT_TABLE_SQL = f"""
WITH pre AS ({FACT_BEFORE_CLAMP_SQL}),
b AS (SELECT quantile_cont(price, 0.01) AS p_lo, quantile_cont(price, 0.99) AS p_hi,
             quantile_cont(freight_value, 0.01) AS f_lo, quantile_cont(freight_value, 0.99) AS f_hi FROM pre),
cl AS (
  SELECT pre.* REPLACE (
           CASE WHEN price < p_lo THEN p_lo WHEN price > p_hi THEN p_hi ELSE price END AS price,
           CASE WHEN freight_value < f_lo THEN f_lo WHEN freight_value > f_hi THEN f_hi ELSE freight_value END
             AS freight_value)
  FROM pre, b),
f1 AS (
  SELECT *, price + freight_value AS order_value,
         sum(price + freight_value) OVER (PARTITION BY order_id) AS total_order_value,
         {days_sql('order_delivered_customer_date', 'order_purchase_timestamp')} AS delivery_time,
         {days_sql('order_delivered_customer_date', 'order_estimated_delivery_date')} AS delay
  FROM cl),
latest AS (SELECT max(order_purchase_timestamp) AS latest FROM f1),
cust AS (
  SELECT customer_unique_id, count(DISTINCT order_id) AS customer_total_orders,
         sum(total_order_value) AS customer_total_spent, max(order_purchase_timestamp) AS last_purchase_date
  FROM f1 WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id)
SELECT f1.order_id, f1.customer_id, f1.order_status, f1.order_purchase_timestamp, f1.order_approved_at,
  f1.order_delivered_carrier_date, f1.order_delivered_customer_date, f1.order_estimated_delivery_date,
  f1.customer_unique_id, f1.customer_zip_code_prefix, f1.customer_city, f1.customer_state, f1.order_item_id,
  f1.product_id, f1.seller_id, f1.shipping_limit_date, f1.price, f1.freight_value, f1.product_name_lenght,
  f1.product_description_lenght, f1.product_photos_qty, f1.product_weight_g, f1.product_length_cm,
  f1.product_height_cm, f1.product_width_cm, f1.seller_zip_code_prefix, f1.seller_city, f1.seller_state,
  f1.total_payment_value, f1.payment_installments_total, f1.dominant_payment_type, f1.review_id,
  f1.review_score, f1.review_comment_title, f1.review_comment_message, f1.review_creation_date,
  f1.review_answer_timestamp, f1.geolocation_zip_code_prefix, f1.geolocation_lat, f1.geolocation_lng,
  f1.order_value, f1.total_order_value, f1.delivery_time, f1.delay,
  cust.customer_total_orders, cust.customer_total_spent, cust.last_purchase_date,
  cust.customer_total_spent / cust.customer_total_orders AS customer_avg_order_value,
  {days_sql('latest.latest', 'cust.last_purchase_date')} AS recency,
  coalesce(t.product_category_name_english, f1.product_category_name, 'Unknown') AS product_category_name_english
FROM f1
CROSS JOIN latest
LEFT JOIN cust ON f1.customer_unique_id = cust.customer_unique_id
LEFT JOIN category_translation t ON f1.product_category_name = t.product_category_name
"""


def over_fact(select_sql: str) -> str:
    """A reference statement over the fact table: ``WITH fact AS (...) <select>``.

    ``select_sql`` may start with ``, name AS (...)`` to add more common
    table expressions after ``fact``.
    """
    return f"WITH fact AS ({FACT_TABLE_SQL})\n{select_sql.strip()}"
