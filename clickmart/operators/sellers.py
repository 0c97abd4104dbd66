"""Sales by who sells: the shop itself or third parties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions import parse_id_list

SELLER_TYPE_SALES_SQL = """
WITH once AS (
  SELECT action_id, any_value(city_id) AS city_id, any_value(click_product_id) AS clicked,
         any_value(order_product_ids) AS ordered, any_value(pay_product_ids) AS paid
  FROM user_visit_action GROUP BY action_id
), listed AS (
  SELECT city_id, 'click' AS kind, CAST(clicked AS VARCHAR) AS item FROM once WHERE clicked > 0
  UNION ALL SELECT city_id, 'order', unnest(string_split(ordered, ',')) FROM once
  UNION ALL SELECT city_id, 'pay', unnest(string_split(paid, ',')) FROM once
), items AS (
  SELECT city_id, kind, TRY_CAST(trim(item) AS BIGINT) AS product_id FROM listed
  WHERE regexp_full_match(trim(item), '[+-]?[0-9]+') AND TRY_CAST(trim(item) AS BIGINT) IS NOT NULL
), types AS (
  SELECT product_id, CASE WHEN json_valid(extend_info) AND json_type(extend_info, '$.product_type') = 'VARCHAR'
                          THEN json_extract_string(extend_info, '$.product_type') END AS product_type
  FROM product_info
)
SELECT c.area, coalesce(t.product_type, 'unknown') AS product_type,
       CAST(count(*) FILTER (WHERE kind = 'click') AS BIGINT) AS click_count,
       CAST(count(*) FILTER (WHERE kind = 'order') AS BIGINT) AS order_count,
       CAST(count(*) FILTER (WHERE kind = 'pay') AS BIGINT) AS pay_count
FROM items i JOIN city_info c ON c.city_id = i.city_id LEFT JOIN types t ON t.product_id = i.product_id
GROUP BY ALL
"""


def json_text(document: Column, path: str) -> Column:
    """The text at ``path`` of a JSON document; null if there is none or it is no text.

    Numbers and other values are not turned into text, and text that is no
    valid JSON gives null.
    """
    member = F.try_variant_get(F.try_parse_json(document), path, "variant")
    return F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get(member, "$", "string"))


def seller_type_sales(actions: DataFrame, products: DataFrame, cities: DataFrame) -> DataFrame:
    """Clicks, ordered items and paid items per sales area and product type.

    The type is the text member ``product_type`` of the product's
    ``extend_info``, else 'unknown'. Repeated list items count each time,
    copies of an action once; actions in unknown cities drop out. Items are
    counted per city and product first, so hot products and cities reach the
    joins as single rows.
    """

    def of_kind(kind: str, ids: Column) -> Column:
        items = F.transform(ids, lambda item: F.struct(F.lit(kind).alias("kind"), item.alias("product_id")))
        return F.coalesce(items, F.array().cast("array<struct<kind:string,product_id:bigint>>"))

    sold = F.concat(
        of_kind("click", F.when(F.col("click_product_id") > 0, F.array("click_product_id"))),
        of_kind("order", parse_id_list(F.col("order_product_ids"))),
        of_kind("pay", parse_id_list(F.col("pay_product_ids"))),
    )
    columns = ["click_product_id", "order_product_ids", "pay_product_ids"]
    items = (
        actions.where("click_product_id > 0 OR order_product_ids IS NOT NULL OR pay_product_ids IS NOT NULL")
        .select("action_id", "city_id", *columns)
        .dropDuplicates(["action_id"])
        .select("city_id", F.inline(sold))
    )
    kinds = {"click_count": "click", "order_count": "order", "pay_count": "pay"}
    counts = items.groupBy("city_id", "product_id").agg(
        *[F.count_if(F.col("kind") == kind).alias(name) for name, kind in kinds.items()])
    types = products.select("product_id", json_text(F.col("extend_info"), "$.product_type").alias("product_type"))
    return (
        counts.join(cities.select("city_id", "area"), "city_id")
        .join(types, "product_id", "left")
        .groupBy("area", F.coalesce("product_type", F.lit("unknown")).alias("product_type"))
        .agg(*[F.sum(name).cast("bigint").alias(name) for name in kinds])
    )
