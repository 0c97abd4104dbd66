"""Rendering of result rows into the text layouts consumers read."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickmart.functions.percent import half_up_percent
from clickmart.functions.timeparts import MICROS_PER_MINUTE

# Remark layout for city shares: '<city>点击数：<n>,占比：<p>%' per part
# (full-width colons), parts joined by ',', the remainder named '其他' (other).
REMARK_CLICKS = "点击数："
REMARK_SHARE = ",占比："
REMARK_OTHER = "其他"


def ordered_json_object(entries: Column, key: str, value: str) -> Column:
    """Compact JSON object from an array of structs, members in array order.

    Keys are rendered as text and values as JSON numbers. Keys must be unique.
    """
    pairs = F.transform(
        entries, lambda e: F.struct(e[key].cast("string"), e[value])
    )
    return F.to_json(F.map_from_entries(pairs))


def hhmm_label(ts: Column) -> Column:
    """``HH:mm`` of a timestamp in UTC."""
    minutes = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_MINUTE))
    hour = F.pmod(F.floor(minutes / 60), F.lit(24))
    minute = F.pmod(minutes, F.lit(60))
    return F.concat(
        F.lpad(hour.cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(minute.cast("string"), 2, "0"),
    )


def _one_decimal(pct: Column) -> Column:
    return F.format_number(pct, 1)


def city_share_remark(leaders: Column, total: Column) -> Column:
    """Remark naming leading cities and the rest, with counts and shares.

    ``leaders`` is an array of ``struct(city_name, clicks)`` already in rank
    order; ``total`` is the group's click count. The '其他' (other) part
    carries ``total`` minus the leaders' clicks and is present even at 0.
    """
    def part(name: Column, n: Column) -> Column:
        return F.concat(
            name,
            F.lit(REMARK_CLICKS),
            n.cast("string"),
            F.lit(REMARK_SHARE),
            _one_decimal(half_up_percent(n, total)),
            F.lit("%"),
        )

    named = F.transform(leaders, lambda e: part(e["city_name"], e["clicks"]))
    rest = total - F.aggregate(
        leaders, F.lit(0).cast("bigint"), lambda acc, e: acc + e["clicks"]
    )
    return F.array_join(
        F.concat(named, F.array(part(F.lit(REMARK_OTHER), rest))), ","
    )
