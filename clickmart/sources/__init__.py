"""Readers for the shop tables and the ad-click log."""

from clickmart.sources.tables import (
    ShopTables,
    bind_schema,
    read_actions_typed,
    typed_actions,
)
from clickmart.sources.adlog import read_ads_log_stream

__all__ = [
    "ShopTables",
    "bind_schema",
    "read_actions_typed",
    "read_ads_log_stream",
    "typed_actions",
]
