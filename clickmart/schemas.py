"""Fixed schemas of the source tables and of the typed tables built from them."""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RAW_ACTIONS = StructType(
    [
        StructField("action_id", LongType()),
        StructField("date", StringType()),
        StructField("user_id", LongType()),
        StructField("session_id", StringType()),
        StructField("page_id", LongType()),
        StructField("action_time", StringType()),
        StructField("search_keyword", StringType()),
        StructField("click_category_id", LongType()),
        StructField("click_product_id", LongType()),
        StructField("order_category_ids", StringType()),
        StructField("order_product_ids", StringType()),
        StructField("pay_category_ids", StringType()),
        StructField("pay_product_ids", StringType()),
        StructField("city_id", LongType()),
    ]
)

ID_LIST_COLUMNS = (
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)

TYPED_ACTIONS = StructType(
    [
        StructField("action_id", LongType()),
        StructField("date", DateType()),
        StructField("user_id", LongType()),
        StructField("session_id", StringType()),
        StructField("page_id", LongType()),
        StructField("action_time", TimestampType()),
        StructField("search_keyword", StringType()),
        StructField("click_category_id", LongType()),
        StructField("click_product_id", LongType()),
        StructField("order_category_ids", ArrayType(LongType())),
        StructField("order_product_ids", ArrayType(LongType())),
        StructField("pay_category_ids", ArrayType(LongType())),
        StructField("pay_product_ids", ArrayType(LongType())),
        StructField("city_id", LongType()),
    ]
)

USERS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("username", StringType()),
        StructField("name", StringType()),
        StructField("age", IntegerType()),
        StructField("professional", StringType()),
        StructField("gender", StringType()),
    ]
)

PRODUCTS = StructType(
    [
        StructField("product_id", LongType()),
        StructField("product_name", StringType()),
        StructField("extend_info", StringType()),
    ]
)

CITIES = StructType(
    [
        StructField("city_id", LongType()),
        StructField("city_name", StringType()),
        StructField("area", StringType()),
    ]
)

ADS_LOG = StructType(
    [
        StructField("log_seq", LongType()),
        StructField("arrival_time", TimestampType()),
        StructField("value", StringType()),
    ]
)

CLICKS = StructType(
    [
        StructField("log_seq", LongType()),
        StructField("arrival_time", TimestampType()),
        StructField("ts", TimestampType()),
        StructField("area", StringType()),
        StructField("city", StringType()),
        StructField("uid", LongType()),
        StructField("ad_id", LongType()),
    ]
)

SOURCE_SCHEMAS = {
    "user_visit_action": RAW_ACTIONS,
    "user_info": USERS,
    "product_info": PRODUCTS,
    "city_info": CITIES,
    "ads_log": ADS_LOG,
}
