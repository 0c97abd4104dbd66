"""Comma-separated id lists as stored in the action log."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A list item is a decimal integer with an optional sign, after trimming.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def parse_id_list(text: Column) -> Column:
    """Split an id list into ``array<bigint>``.

    Items are trimmed; empty, non-integer and out-of-range items are dropped;
    order and repeats are kept (``"2,2,"`` gives ``[2, 2]``). A null list
    stays null.
    """
    items = F.transform(F.split(text, ","), lambda item: F.trim(item))
    as_ids = F.transform(
        items,
        lambda item: F.when(item.rlike(INTEGER_TEXT), item.try_cast("bigint")),
    )
    return F.filter(as_ids, lambda item: item.isNotNull())
