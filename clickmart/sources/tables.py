"""Scans of the shop tables bound to their fixed schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, TimestampType

from clickmart import schemas
from clickmart.functions import parse_action_time, parse_id_list, utc_text


def _id_list_sql(column: str) -> str:
    return (
        f"CASE WHEN {column} IS NULL THEN NULL ELSE "
        f"list_transform(list_filter(list_transform(string_split({column}, ','), lambda x: trim(x)), "
        f"lambda x: regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL), "
        f"lambda x: CAST(x AS BIGINT)) END AS {column}"
    )


# Test SQL for the typed scan of the raw action table.
READ_ACTIONS_TYPED_SQL = f"""
SELECT action_id, CAST(date AS DATE) AS date, user_id, session_id, page_id,
       CAST(strptime(action_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS action_time,
       search_keyword, click_category_id, click_product_id,
       {_id_list_sql('order_category_ids')}, {_id_list_sql('order_product_ids')},
       {_id_list_sql('pay_category_ids')}, {_id_list_sql('pay_product_ids')},
       city_id
FROM user_visit_action
"""


def _declared(df: DataFrame, wanted: StructField) -> Column:
    """A column in its declared type; typed id lists and times turn into the log's text."""
    column, stored = F.col(wanted.name), df.schema[wanted.name].dataType
    if isinstance(wanted.dataType, StringType):
        if isinstance(stored, ArrayType):
            column = F.when(F.size(column) > 0, F.array_join(column, ","))
        elif isinstance(stored, TimestampType):
            column = utc_text(column)
    return column.cast(wanted.dataType).alias(wanted.name)


def bind_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, in the declared types.

    A plain projection, so later column pruning and filters still reach
    the Parquet scan. The typed action table reads like the raw log.
    """
    return df.select([_declared(df, f) for f in schema.fields])


@dataclass(frozen=True)
class ShopTables:
    """Where the shop's source tables live.

    ``location`` is either a folder holding ``<table>.parquet`` files or
    folders, or a catalog database name (``catalog=True``).
    """

    spark: SparkSession
    location: str
    catalog: bool = False

    def raw(self, name: str) -> DataFrame:
        if self.catalog:
            df = self.spark.table(f"{self.location}.{name}")
        else:
            df = self.spark.read.parquet(os.path.join(self.location, f"{name}.parquet"))
        return bind_schema(df, schemas.SOURCE_SCHEMAS[name])

    def actions(self) -> DataFrame:
        return self.raw("user_visit_action")

    def users(self) -> DataFrame:
        return self.raw("user_info")

    def products(self) -> DataFrame:
        return self.raw("product_info")

    def cities(self) -> DataFrame:
        return self.raw("city_info")

    def ads_log(self) -> DataFrame:
        return self.raw("ads_log")


def typed_actions(actions: DataFrame) -> DataFrame:
    """Raw actions converted to the typed layout.

    ``date`` becomes a date, ``action_time`` a UTC timestamp to the second,
    and each id list an ``array<bigint>`` (see ``parse_id_list``). Every
    other column is copied unchanged; every row is kept.
    """
    converted = {
        "date": F.to_date(F.col("date"), "yyyy-MM-dd"),
        "action_time": parse_action_time(F.col("action_time")),
    }
    for name in schemas.ID_LIST_COLUMNS:
        converted[name] = parse_id_list(F.col(name))
    return actions.select(
        [
            converted.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name)
            for f in schemas.TYPED_ACTIONS.fields
        ]
    )


def read_actions_typed(tables: ShopTables) -> DataFrame:
    """Scan the action log bound to the typed schema, one row per input row."""
    return typed_actions(tables.actions())
