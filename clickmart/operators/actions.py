"""The shared first step of the offline reports: condition filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.conditions import RunConditions

FILTER_ACTIONS_SQL = """
SELECT a.*
FROM user_visit_action a
WHERE a.date >= '2026-11-05' AND a.date <= '2026-11-25'
  AND EXISTS (
    SELECT 1 FROM user_info u
    WHERE u.user_id = a.user_id AND u.age >= 20 AND u.age <= 50
  )
"""

# The standard bounds, women who are teachers or engineers, and categories 1 to 10.
FILTER_ACTIONS_DECLARED_SQL = """
SELECT a.*
FROM user_visit_action a
WHERE a.date >= '2026-11-05' AND a.date <= '2026-11-25'
  AND (a.click_category_id BETWEEN 1 AND 10
       OR len(list_filter(string_split(concat_ws(',', a.order_category_ids, a.pay_category_ids), ','),
                          lambda x: regexp_full_match(trim(x), '[+-]?[0-9]+')
                                    AND TRY_CAST(trim(x) AS BIGINT) BETWEEN 1 AND 10)) > 0)
  AND EXISTS (
    SELECT 1 FROM user_info u
    WHERE u.user_id = a.user_id AND u.age >= 20 AND u.age <= 50
      AND u.gender = 'female' AND u.professional IN ('teacher', 'engineer')
  )
"""


def _date_bounds(actions: DataFrame, cond: RunConditions) -> DataFrame:
    if cond.start_date:
        actions = actions.where(F.col("date") >= F.lit(cond.start_date))
    if cond.end_date:
        actions = actions.where(F.col("date") <= F.lit(cond.end_date))
    return actions


def _eligible_users(users: DataFrame, cond: RunConditions) -> DataFrame:
    if cond.age_lo is not None:
        users = users.where(F.col("age") >= F.lit(cond.age_lo))
    if cond.age_hi is not None:
        users = users.where(F.col("age") <= F.lit(cond.age_hi))
    return users


def filter_actions(
    actions: DataFrame, users: DataFrame, cond: RunConditions
) -> DataFrame:
    """Actions of known users inside the optional inclusive date and age bounds.

    The user test is a semi join on ``user_id``: an action is kept once
    however many profile rows of its user match, and an unknown user is
    dropped even with no age bounds. Bounds are plain predicates, so they
    reach the scan (and prune ``date`` partitions of the typed table). The
    join keeps the optimizer free to broadcast the user side when it is
    small at run time and otherwise shuffles both sides on ``user_id``, with
    adaptive skew splitting for hot users.
    """
    kept_users = _eligible_users(users, cond).select("user_id")
    return _date_bounds(actions, cond).join(kept_users, "user_id", "left_semi").select(
        actions.columns
    )


def filter_actions_declared(
    actions: DataFrame, users: DataFrame, cond: RunConditions
) -> DataFrame:
    """``filter_actions`` plus the declared profession, city, gender, keyword
    and category conditions.

    Profession and gender are tested on the user's profile (some matching
    profile row); city on the action's ``city_id``; keywords on the trimmed,
    lower-cased search text; category ids on the clicked category or any id
    of the order or payment category lists.
    """
    from clickmart.functions import parse_id_list

    kept_users = _eligible_users(users, cond)
    if cond.professionals:
        kept_users = kept_users.where(F.col("professional").isin(list(cond.professionals)))
    if cond.gender:
        kept_users = kept_users.where(F.col("gender") == F.lit(cond.gender))
    kept = _date_bounds(actions, cond)
    if cond.city_ids:
        kept = kept.where(F.col("city_id").isin(list(cond.city_ids)))
    if cond.keywords:
        words = [w.strip().lower() for w in cond.keywords]
        kept = kept.where(F.lower(F.trim(F.col("search_keyword"))).isin(words))
    if cond.category_ids:
        wanted = F.array([F.lit(c).cast("bigint") for c in cond.category_ids])
        listed = F.concat(
            F.coalesce(parse_id_list(F.col("order_category_ids")), F.array().cast("array<bigint>")),
            F.coalesce(parse_id_list(F.col("pay_category_ids")), F.array().cast("array<bigint>")),
        )
        kept = kept.where(
            F.col("click_category_id").isin(list(cond.category_ids))
            | F.arrays_overlap(listed, wanted)
        )
    return kept.join(kept_users.select("user_id"), "user_id", "left_semi").select(
        actions.columns
    )
