"""Column expressions shared by the batch and streaming jobs."""

from clickmart.functions.idlists import parse_id_list
from clickmart.functions.percent import half_up_percent
from clickmart.functions.render import (
    city_share_remark,
    hhmm_label,
    ordered_json_object,
)
from clickmart.functions.timeparts import (
    parse_action_time,
    utc_day,
    utc_minute,
    utc_pane,
    utc_text,
)

__all__ = [
    "city_share_remark",
    "half_up_percent",
    "hhmm_label",
    "ordered_json_object",
    "parse_action_time",
    "parse_id_list",
    "utc_day",
    "utc_minute",
    "utc_pane",
    "utc_text",
]
