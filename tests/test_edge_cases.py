"""Small hand-made inputs for the corner cases of each operator."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from clickmart.conditions import RunConditions
from clickmart.functions import half_up_percent, parse_id_list
from clickmart.operators import actions as act
from clickmart.operators import ads
from clickmart.operators import areas
from clickmart.operators import categories as cat
from clickmart.operators import pages
from clickmart.schemas import ADS_LOG, RAW_ACTIONS, USERS
from clickmart.sources.tables import typed_actions

UTC = dt.timezone.utc


def action(action_id, session, page, time, user=1, click_cat=-1, click_prod=-1,
           orders=None, pays=None, city=1, date="2026-11-10"):
    return (action_id, date, user, session, page, f"{date} {time}", None, click_cat, click_prod,
            orders, orders, pays, pays, city)


def actions_df(spark, rows):
    return spark.createDataFrame(rows, RAW_ACTIONS)


def users_df(spark, rows):
    return spark.createDataFrame(rows, USERS)


def test_id_list_parsing(spark):
    df = spark.createDataFrame([(" 2, 3,,x,2,+4, 1.5",), ("7,",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_id_list(F.col("s"))).collect()]
    assert got == [[2, 3, 2, 4], [7], None]


def test_half_up_percent_edges(spark):
    df = spark.createDataFrame([(1, 8), (15, 16), (1, 16), (0, 5), (3, 0), (2, 3)], "n long, d long")
    got = [r[0] for r in df.select(half_up_percent(F.col("n"), F.col("d"))).collect()]
    assert got == [12.5, 93.8, 6.3, 0.0, None, 66.7]


def test_filter_actions_age_bounds_and_unknown_user(spark):
    rows = [action(i, f"s{i}", 1, "10:00:00", user=u) for i, u in enumerate([1, 2, 3, 4, 99])]
    users = users_df(spark, [
        (1, "a", "A", 19, None, None), (2, "b", "B", 20, None, None),
        (3, "c", "C", 50, None, None), (4, "d", "D", 51, None, None),
        (2, "b", "B", 21, None, None),  # a second profile row of user 2
    ])
    kept = act.filter_actions(actions_df(spark, rows), users, RunConditions(age_lo=20, age_hi=50))
    assert sorted(r.user_id for r in kept.collect()) == [2, 3]
    unbounded = act.filter_actions(actions_df(spark, rows), users, RunConditions())
    assert sorted(r.user_id for r in unbounded.collect()) == [1, 2, 3, 4]


def test_unused_conditions_are_refused():
    cond = RunConditions.from_params({"startDate": "2026-11-05", "gender": "female"})
    try:
        cond.require_unused_empty()
    except ValueError as err:
        assert "gender" in str(err)
    else:
        raise AssertionError("expected a refusal")
    RunConditions.from_params({"startDate": "2026-11-05", "gender": ""}).require_unused_empty()


def test_category_counts_precedence_and_lists(spark):
    rows = [
        action(1, "s", 1, "10:00:00", click_cat=1, orders="2"),
        action(2, "s", 1, "10:00:01", orders="2,2,", pays="4"),
        action(3, "s", 1, "10:00:02", pays=" 5, 5 ,x"),
        action(4, "s", 1, "10:00:03"),
    ]
    got = {r.category_id: (r.click_count, r.order_count, r.pay_count)
           for r in cat.category_counts(actions_df(spark, rows)).collect()}
    assert got == {1: (1, 0, 0), 2: (0, 2, 0), 5: (0, 0, 2)}


def test_top_categories_order_follows_clicks_then_orders(spark):
    counts = spark.createDataFrame([(1, 5, 1, 9), (2, 5, 2, 1), (3, 4, 9, 9)],
                                   "category_id long, click_count long, order_count long, pay_count long")
    got = [(r["rank"], r.category_id) for r in cat.rank_categories(counts, 2).collect()]
    assert got == [(1, 2), (2, 1)]


def test_top_sessions_ties_by_session_id(spark):
    rows = [action(i, f"s{i:02d}", 1, "10:00:00", click_cat=7) for i in range(11)]
    df = actions_df(spark, rows)
    got = cat.top_sessions(df, cat.top_categories(df, 10), 10)
    assert sorted(r.session_id for r in got.collect()) == [f"s{i:02d}" for i in range(10)]


def _jumps(spark, sessions, flow):
    rows = []
    n = 0
    for sid, visited in sessions.items():
        for k, page in enumerate(visited):
            n += 1
            rows.append(action(n, sid, page, f"10:{k // 60:02d}:{k % 60:02d}"))
    df = actions_df(spark, rows)
    return {(r.from_page, r.to_page): r.jumps for r in pages.page_transitions(df, flow).collect()}


def test_transitions_pair_before_filtering(spark):
    assert _jumps(spark, {"a": [1, 9, 2]}, [1, 2]) == {}
    assert _jumps(spark, {"a": [1, 2]}, [0, 1, 2]) == {(0, 1): 1, (1, 2): 1}
    long_visit = [1, 2, 3] * 70  # spans several minutes
    assert _jumps(spark, {"a": long_visit, "b": [1, 2]}, [0, 1, 2, 3]) == {(0, 1): 2, (1, 2): 71, (2, 3): 70}


def test_transitions_across_hours_and_copies(spark):
    rows = [
        action(1, "a", 1, "10:59:59"),
        action(2, "a", 2, "11:00:00"),    # first action of the next hour
        action(3, "a", 3, "17:07:00"),    # after hours without actions
        action(3, "a", 3, "17:07:00"),    # a re-loaded copy of action 3
        action(4, "a", 3, "17:07:00"),
        action(5, "b", 3, "17:07:00"),    # another session at the same time
    ]
    got = {(r.from_page, r.to_page): r.jumps
           for r in pages.page_transitions(actions_df(spark, rows), [0, 1, 2, 3, 3]).collect()}
    assert got == {(0, 1): 1, (1, 2): 1, (2, 3): 1, (3, 3): 2}


def test_transitions_ignore_clock_changes_of_the_session_zone(spark):
    # 05:30 to 07:10 UTC: New York repeats the hour from 1 to 2 on this night.
    rows = [action(k + 1, "a", k + 1, time, date="2026-11-01")
            for k, time in enumerate(["05:30:00", "06:10:00", "07:10:00"])]
    typed = typed_actions(actions_df(spark, rows))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {(r.from_page, r.to_page): r.jumps for r in pages.page_transitions(typed, [0, 1, 2, 3]).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {(0, 1): 1, (1, 2): 1, (2, 3): 1}


def test_a_flow_of_one_page_has_no_transitions(spark):
    assert _jumps(spark, {"a": [1, 2]}, [1]) == {}


def test_conversion_both_denominators(spark):
    sessions = {"a": [1, 2, 3], "b": [1, 2, 2], "c": [2, 1], "d": [1, 9, 2]}
    rows = []
    n = 0
    for sid, visited in sessions.items():
        for k, page in enumerate(visited):
            n += 1
            rows.append(action(n, sid, page, f"10:00:{k:02d}"))
    df = actions_df(spark, rows)
    to = {r.page_jump: r.conversion_pct for r in pages.page_conversion(df, [1, 2, 3, 4], "to").collect()}
    src = {r.page_jump: r.conversion_pct for r in pages.page_conversion(df, [1, 2, 3, 4], "from").collect()}
    assert to == {"1-2": 40.0, "2-3": 100.0}
    assert src == {"1-2": 50.0, "2-3": 20.0}


def test_funnel_keeps_steps_without_jumps(spark):
    rows = [action(1, "a", 1, "10:00:00"), action(2, "a", 2, "10:00:01")]
    got = {r.step: (r.jumps, r.from_views, r.to_views, r.pct_of_to, r.pct_of_from)
           for r in pages.page_funnel_report(spark, actions_df(spark, rows), [1, 2, 3]).collect()}
    assert got == {1: (1, 1, 1, 100.0, 100.0), 2: (0, 1, 0, None, 0.0)}


def _remark(spark, counts):
    df = spark.createDataFrame([("X", 1, c, n) for c, n in counts],
                               "area string, product_id long, city_name string, clicks long")
    return areas.city_share_remarks(df).collect()[0].city_remark


def test_city_remark_layouts(spark):
    assert _remark(spark, [("A", 5), ("B", 2), ("C", 1)]) == \
        "A点击数：5,占比：62.5%,B点击数：2,占比：25.0%,其他点击数：1,占比：12.5%"
    assert _remark(spark, [("A", 15), ("B", 1)]) == \
        "A点击数：15,占比：93.8%,B点击数：1,占比：6.3%,其他点击数：0,占比：0.0%"
    assert _remark(spark, [("A", 4)]) == "A点击数：4,占比：100.0%,其他点击数：0,占比：0.0%"
    assert _remark(spark, [("B", 3), ("A", 3), ("Ä", 3)]).startswith("A点击数：3,占比：33.3%,B点击数：3")


def test_top_products_keep_ties_and_rank_before_join(spark):
    cities = spark.createDataFrame([(1, "A", "X")], "city_id long, city_name string, area string")
    rows = []
    n = 0
    for product, clicks in [(10, 5), (11, 4), (12, 3), (13, 3), (14, 2)]:
        for _ in range(clicks):
            n += 1
            rows.append(action(n, "s", 1, "10:00:00", click_prod=product))
    df = actions_df(spark, rows)
    products = spark.createDataFrame([(p, f"p{p}", None) for p in [10, 11, 12, 13, 14]],
                                     "product_id long, product_name string, extend_info string")
    got = areas.top_products_per_area(df, cities, products, 3)
    assert sorted(r.product_id for r in got.collect()) == [10, 11, 12, 13]
    without_leader = products.where("product_id <> 10")
    got = areas.top_products_per_area(df, cities, without_leader, 3)
    assert sorted(r.product_id for r in got.collect()) == [11, 12, 13]


def log_df(spark, values, start=dt.datetime(2026, 11, 21, tzinfo=UTC)):
    rows = [(i, start + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ADS_LOG)


def test_parse_accepts_extra_fields_and_rejects_bad_lines(spark):
    # Made-up log lines for the test.
    values = [
        "1795219417098 Norland Orrton 54 46",
        "1795219417098 Norland Orrton 54 46 mobile",
        "1795219417098 Norland Orrton 54 46 ",
        "1795219417098 Norland Orrton 54",
        "1795219417098 Norland Orrton u54 46",
        "ts=1795219417098 Norland Orrton 54 46",
        "1795219417098  Norland Orrton 54 46",
        "",
        None,
    ]
    log = log_df(spark, values)
    good = sorted(r.log_seq for r in ads.parse_ad_log(log).collect())
    bad = sorted(r.log_seq for r in ads.ad_log_rejects(log).collect())
    assert good == [0, 1, 2]
    assert bad == [3, 4, 5, 6, 7, 8]
    first = ads.parse_ad_log(log).where("log_seq = 0").collect()[0]
    assert first.ts == dt.datetime(2026, 11, 21, 0, 3, 37, 98000)
    assert (first.area, first.city, first.uid, first.ad_id) == ("Norland", "Orrton", 54, 46)


def clicks_df(spark, rows):
    """rows: (ts, area, city, uid, ad_id) with naive UTC datetimes."""
    data = [(i, ts.replace(tzinfo=UTC), ts.replace(tzinfo=UTC), a, c, u, ad)
            for i, (ts, a, c, u, ad) in enumerate(rows)]
    return spark.createDataFrame(
        data, "log_seq long, arrival_time timestamp, ts timestamp, area string, city string, uid long, ad_id long")


def test_blacklist_is_strictly_above_threshold_per_ad_and_day(spark):
    day = dt.datetime(2026, 11, 22, 10)
    rows = []
    rows += [(day, "X", "A", 1, 1)] * 100
    rows += [(day, "X", "A", 2, 1)] * 101
    rows += [(day, "X", "A", 3, 1)] * 60 + [(day, "X", "A", 3, 2)] * 60
    rows += [(day, "X", "A", 4, 1)] * 60 + [(day + dt.timedelta(days=1), "X", "A", 4, 1)] * 60
    got = [r.uid for r in ads.blacklist_users(clicks_df(spark, rows), 100).collect()]
    assert got == [2]


def test_top_ads_cut_ties_and_json(spark):
    day = dt.datetime(2026, 11, 22, 10)
    rows = []
    for ad, n in [(1, 5), (2, 4), (3, 3), (4, 3)]:
        rows += [(day, "X", "A", 9, ad)] * n
    counts = ads.area_ad_daily_counts(ads.area_city_ad_daily_counts(clicks_df(spark, rows)))
    got = ads.top_ads_per_area(counts, 3).collect()
    assert [r.ads_json for r in got] == ['{"1":5,"2":4,"3":3}']


def test_last_hour_window_edges(spark):
    rows = [
        (dt.datetime(2026, 11, 21, 23, 29, 59), "X", "A", 1, 1),
        (dt.datetime(2026, 11, 21, 23, 30, 0), "X", "A", 1, 1),
        (dt.datetime(2026, 11, 22, 0, 5, 10), "X", "A", 1, 1),
        (dt.datetime(2026, 11, 22, 0, 5, 50), "X", "A", 1, 1),
    ]
    clicks = clicks_df(spark, rows)
    end = F.lit(dt.datetime(2026, 11, 22, 0, 30, tzinfo=UTC)).cast("timestamp")
    got = ads.last_hour_ad_clicks(clicks, 60, end).collect()
    assert [r.minutes_json for r in got] == ['{"23:30":1,"00:05":2}']


def test_default_trailing_end_is_next_ten_second_boundary(spark):
    rows = [(dt.datetime(2026, 11, 22, 0, 5, 50), "X", "A", 1, 1),
            (dt.datetime(2026, 11, 21, 23, 5, 50), "X", "A", 1, 2),
            (dt.datetime(2026, 11, 21, 23, 6, 0), "X", "A", 1, 2)]
    got = {r.ad_id: r.minutes_json for r in ads.last_hour_ad_clicks(clicks_df(spark, rows)).collect()}
    # End is 00:06:00, so the window starts at 23:06:00 inclusive.
    assert got == {1: '{"00:05":1}', 2: '{"23:06":1}'}


def test_sliding_windows_brute_force(spark):
    base = dt.datetime(2026, 11, 22, 10, 0, 0)
    offsets = [0, 3, 9, 10, 611, 3599, 3600, 7205]
    rows = [(base + dt.timedelta(seconds=s), "X", "A", 1, 1 + (s % 2)) for s in offsets]
    got = {(r.window_end, r.ad_id): r.clicks
           for r in ads.sliding_hour_ad_clicks(clicks_df(spark, rows)).collect()}
    expected = {}
    for ts, _, _, _, ad in rows:
        epoch = int(ts.replace(tzinfo=UTC).timestamp())
        first_end = epoch - epoch % 10 + 10
        for k in range(360):
            end = dt.datetime.fromtimestamp(first_end + 10 * k, UTC).replace(tzinfo=None)
            expected[(end, ad)] = expected.get((end, ad), 0) + 1
    assert got == expected
    assert sum(1 for _ in rows) * 360 == sum(expected.values())


def test_keyed_layout(spark):
    rows = [(dt.datetime(2026, 11, 22, 10), "X", "A", 7, 3)] * 2
    counts = ads.area_city_ad_daily_counts(clicks_df(spark, rows))
    got = ads.keyed_layout(counts, ["date", "area", "city", "ad_id"], "clicks").collect()
    assert [(r.field, r.clicks) for r in got] == [("2026-11-22:X:A:3", 2)]
