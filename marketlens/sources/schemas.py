"""Fixed schemas of the raw exports and of the derived tables.

Raw timestamps stay text on input; they are parsed explicitly so that a bad
cell becomes NULL rather than failing or silently guessing a format. The two
misspelt product columns (``product_name_lenght``,
``product_description_lenght``) are the export's own names and are kept.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, D, L, TS, B = StringType(), IntegerType(), DoubleType(), LongType(), TimestampNTZType(), BooleanType()

ORDER_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

RAW_SCHEMAS: dict[str, StructType] = {
    "shop_orders": _schema(
        ("order_id", S),
        ("customer_id", S),
        ("order_status", S),
        ("order_purchase_timestamp", S),
        ("order_approved_at", S),
        ("order_delivered_carrier_date", S),
        ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S),
    ),
    "shop_customers": _schema(
        ("customer_id", S),
        ("customer_unique_id", S),
        ("customer_zip_code_prefix", S),
        ("customer_city", S),
        ("customer_state", S),
    ),
    "order_items": _schema(
        ("order_id", S),
        ("order_item_id", I),
        ("product_id", S),
        ("seller_id", S),
        ("shipping_limit_date", S),
        ("price", D),
        ("freight_value", D),
    ),
    "order_payments": _schema(
        ("order_id", S),
        ("payment_sequential", I),
        ("payment_type", S),
        ("payment_installments", I),
        ("payment_value", D),
    ),
    "order_reviews": _schema(
        ("review_id", S),
        ("order_id", S),
        ("review_score", I),
        ("review_comment_title", S),
        ("review_comment_message", S),
        ("review_creation_date", S),
        ("review_answer_timestamp", S),
    ),
    "products": _schema(
        ("product_id", S),
        ("product_category_name", S),
        ("product_name_lenght", I),
        ("product_description_lenght", I),
        ("product_photos_qty", I),
        ("product_weight_g", D),
        ("product_length_cm", D),
        ("product_height_cm", D),
        ("product_width_cm", D),
    ),
    "sellers": _schema(
        ("seller_id", S),
        ("seller_zip_code_prefix", S),
        ("seller_city", S),
        ("seller_state", S),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", S),
        ("geolocation_lat", D),
        ("geolocation_lng", D),
        ("geolocation_city", S),
        ("geolocation_state", S),
    ),
    "category_translation": _schema(
        ("product_category_name", S),
        ("product_category_name_english", S),
    ),
}

# Natural key of each raw table (geolocation has none).
RAW_KEYS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_id",),
    "shop_customers": ("customer_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id", "order_id"),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "geolocation": (),
    "category_translation": ("product_category_name",),
}

TYPED_ORDERS_SCHEMA = _schema(
    ("order_id", S),
    ("customer_id", S),
    ("order_status", S),
    *[(c, TS) for c in ORDER_TIMESTAMP_COLUMNS],
)

# The order-item-review fact table.
FACT_SCHEMA = _schema(
    ("order_id", S),
    ("customer_id", S),
    ("order_status", S),
    *[(c, TS) for c in ORDER_TIMESTAMP_COLUMNS],
    ("customer_unique_id", S),
    ("customer_zip_code_prefix", S),
    ("customer_city", S),
    ("customer_state", S),
    ("order_item_id", I),
    ("product_id", S),
    ("seller_id", S),
    ("shipping_limit_date", TS),
    ("price", D),
    ("freight_value", D),
    ("product_name_lenght", D),
    ("product_description_lenght", D),
    ("product_photos_qty", I),
    ("product_weight_g", D),
    ("product_length_cm", D),
    ("product_height_cm", D),
    ("product_width_cm", D),
    ("seller_zip_code_prefix", S),
    ("seller_city", S),
    ("seller_state", S),
    ("total_payment_value", D),
    ("payment_installments_total", I),
    ("dominant_payment_type", S),
    ("review_id", S),
    ("review_score", I),
    ("review_comment_title", S),
    ("review_comment_message", S),
    ("review_creation_date", TS),
    ("review_answer_timestamp", TS),
    ("geolocation_zip_code_prefix", S),
    ("geolocation_lat", D),
    ("geolocation_lng", D),
    ("order_value", D),
    ("total_order_value", D),
    ("delivery_time", D),
    ("delay", D),
    ("customer_total_orders", L),
    ("customer_total_spent", D),
    ("last_purchase_date", TS),
    ("customer_avg_order_value", D),
    ("recency", D),
    ("product_category_name_english", S),
)

FACT_COLUMNS: tuple[str, ...] = tuple(f.name for f in FACT_SCHEMA.fields)
