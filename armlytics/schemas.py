"""Declared schemas of the inputs and of the parsed order items."""

from pyspark.sql import types as T

ORDERS = T.StructType([
    T.StructField("cpf", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("delivery_address_city", T.StringType()),
    T.StructField("delivery_address_country", T.StringType()),
    T.StructField("delivery_address_district", T.StringType()),
    T.StructField("delivery_address_external_id", T.StringType()),
    T.StructField("delivery_address_latitude", T.DoubleType()),
    T.StructField("delivery_address_longitude", T.DoubleType()),
    T.StructField("delivery_address_state", T.StringType()),
    T.StructField("delivery_address_zip_code", T.StringType()),
    T.StructField("items", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("merchant_latitude", T.DoubleType()),
    T.StructField("merchant_longitude", T.DoubleType()),
    T.StructField("merchant_timezone", T.StringType()),
    T.StructField("order_created_at", T.TimestampType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("order_scheduled", T.BooleanType()),
    T.StructField("order_total_amount", T.DoubleType()),
    T.StructField("origin_platform", T.StringType()),
    T.StructField("order_scheduled_date", T.TimestampType()),
])

CONSUMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_phone_area", T.StringType()),
    T.StructField("customer_phone_number", T.StringType()),
])

MERCHANTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("enabled", T.BooleanType()),
    T.StructField("price_range", T.IntegerType()),
    T.StructField("average_ticket", T.DoubleType()),
    T.StructField("delivery_time", T.DoubleType()),
    T.StructField("minimum_order_value", T.DoubleType()),
    T.StructField("merchant_zip_code", T.StringType()),
    T.StructField("merchant_city", T.StringType()),
    T.StructField("merchant_state", T.StringType()),
    T.StructField("merchant_country", T.StringType()),
])

ASSIGNMENTS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("is_target", T.StringType()),
])

COUPON_ASSIGNMENTS = T.StructType([
    T.StructField("assignment_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("assigned_at", T.TimestampType()),
    T.StructField("coupon_kind", T.StringType()),
    T.StructField("coupon_value", T.DoubleType()),
    T.StructField("coupon_sent_at", T.TimestampType()),
    T.StructField("coupon_expires_at", T.TimestampType()),
])

COUPON_REDEMPTIONS = T.StructType([
    T.StructField("redemption_id", T.LongType()),
    T.StructField("assignment_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("redeemed_at", T.TimestampType()),
    T.StructField("discount_amount", T.DoubleType()),
])

# Table name -> schema, under the names the order platform exports them with.
INPUTS = {
    "delivery_orders": ORDERS,
    "consumers": CONSUMERS,
    "merchants": MERCHANTS,
    "ab_test_ref": ASSIGNMENTS,
    "coupon_assignments": COUPON_ASSIGNMENTS,
    "coupon_redemptions": COUPON_REDEMPTIONS,
}

# Items arrive as JSON text. Every leaf is read as a string first so that
# quoted numbers ("2") and bare numbers (2.0) both survive; numeric fields are
# cast afterwards.
RAW_GARNISH = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("unit_price", T.StringType()),
])

RAW_ITEM = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("unit_price", T.StringType()),
    T.StructField("discount", T.StringType()),
    T.StructField("external_id", T.StringType()),
    T.StructField("garnish_items", T.ArrayType(RAW_GARNISH)),
    T.StructField("customer_note", T.StringType()),
])

GARNISH = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("unit_price", T.DoubleType()),
])

ITEM = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("external_id", T.StringType()),
    T.StructField("garnish_items", T.ArrayType(GARNISH)),
    T.StructField("customer_note", T.StringType()),
])
