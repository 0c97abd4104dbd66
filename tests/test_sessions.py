"""Session reports against plain Python over made-up sessions that last for hours."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from clickmart.operators import pages, sellers, sessions
from clickmart.schemas import CITIES, PRODUCTS, RAW_ACTIONS
from clickmart.sources import typed_actions


def action(key, session, time, page=1, keyword=None, click=-1, order=None, pay=None, date=None):
    return (key, date or time[:10], 1, session, page, time, keyword, click, -1, order, None, pay, None, 1)


def made_up_actions(seed=4):
    """Sessions with gaps of hours, equal seconds, repeated rows, and all kinds of actions."""
    rng = random.Random(seed)
    rows = []
    for session in range(60):
        time = dt.datetime(2026, 11, 9, 21, 30) + dt.timedelta(minutes=rng.randrange(90))
        for _ in range(rng.randrange(1, 25)):
            time += dt.timedelta(seconds=rng.choice([0, 0, 20, 600, 4_000, 30_000]))
            ids = rng.choice(["1", "2, 1,", "3,3", " 2", "x,"])
            what = rng.choice([{"keyword": rng.choice([" Tea", "tea ", "CUP", "  ", "çay"])}, {"click": rng.randrange(1, 4)},
                               {"click": rng.randrange(1, 4), "keyword": "cup"}, {"order": ids}, {"pay": ids}, {}])
            rows.append(action(len(rows) * 7 % 997, f"s{session}", str(time), rng.randrange(1, 5), **what))
    return rows + rows[::9]


def in_order(rows):
    found = defaultdict(list)
    for row in sorted(set(rows), key=lambda r: (r[5], r[0])):
        found[row[3]].append(row)
    return found.values()


def ids(text):
    return {int(item) for item in text.split(",") if item.strip().isdigit()}


def expected_funnel(rows):
    last = Counter()
    for actions in in_order(rows):
        reached = Counter()
        for row in actions:
            kind, categories = ((1, {row[7]}) if row[7] != -1 else (2, ids(row[9])) if row[9] is not None
                                else (3, ids(row[11])) if row[11] is not None else (0, ()))
            for category in categories:
                if reached[category] == kind - 1:
                    reached[category] = kind
        for category, step in reached.items():
            for k in range(1, step + 1):
                last[category, k] += 1
    return {(c, last[c, 1], last[c, 2], last[c, 3]) for c, k in last if k == 1}


def expected_searches(rows):
    searches, clicked, clicks = Counter(), set(), defaultdict(Counter)
    for actions in in_order(rows):
        search = None
        for row in actions:
            if row[7] != -1:
                if search:
                    clicked.add(search)
                    clicks[search[1]][row[7]] += 1
            elif row[6] and row[6].strip():
                search = (row[0], row[6].strip().lower())
                searches[search[1]] += 1
    leading = lambda found: min(found, key=lambda c: (-found[c], c)) if found else None
    return {(word, n, sum(s[1] == word for s in clicked), clicks[word].total(), leading(clicks[word]))
            for word, n in searches.items()}


@pytest.mark.parametrize("typed", [False, True])
def test_reports_equal_plain_python(spark, typed):
    rows = made_up_actions()
    actions = spark.createDataFrame(rows, RAW_ACTIONS).repartition(4)
    if not typed:
        funnel = {tuple(r)[:4] for r in sessions.purchase_funnel(actions).collect()}
        assert funnel == expected_funnel(rows)
        assert any(row[3] for row in funnel) and any(row[2] > row[3] for row in funnel)
    actions = typed_actions(actions) if typed else actions
    assert {tuple(r) for r in sessions.search_to_click(actions).collect()} == expected_searches(rows)


def test_steps_and_clicks_hours_apart(spark):
    rows = [
        action(1, "a", "2026-11-09 08:59:59", keyword="Tea"), action(2, "a", "2026-11-09 12:00:00", click=5),
        action(3, "a", "2026-11-09 15:00:00", order="5"), action(4, "a", "2026-11-10 01:00:00", pay="5,5"),
        # The order comes before the click, so the payment follows nothing.
        action(5, "b", "2026-11-09 08:00:00", order="5"), action(6, "b", "2026-11-09 09:00:00", click=5),
        action(7, "b", "2026-11-09 10:00:00", pay="5"),
        # In one second, the action id decides.
        action(9, "c", "2026-11-09 08:00:00", order="5"), action(8, "c", "2026-11-09 08:00:00", click=5),
    ]
    actions = spark.createDataFrame(rows, RAW_ACTIONS)
    assert [tuple(r) for r in sessions.purchase_funnel(actions).collect()] == [(5, 3, 2, 1, 66.7, 50.0)]
    assert [tuple(r) for r in sessions.search_to_click(actions).collect()] == [("tea", 1, 1, 1, 5)]
    none = actions.limit(0)
    assert sessions.purchase_funnel(none).collect() == [] == sessions.search_to_click(none).collect()


def test_funnel_by_date_adds_up(spark):
    flow = (1, 2, 2, 3)
    actions = spark.createDataFrame(made_up_actions(8), RAW_ACTIONS)
    found = pages.page_funnel_by_date(actions, flow).collect()
    jumps, views = Counter(), Counter()
    for row in found:
        jumps[row.from_page, row.to_page] += row.jumps
        views[row.step, row.to_page] += row.views
    assert {k: n for k, n in jumps.items() if n} == {
        (r.from_page, r.to_page): r.jumps for r in pages.page_transitions(actions, flow).collect()}
    whole = {r.page_id: r.views for r in pages.page_views(actions, flow).collect()}
    assert all(n == whole[page] for (_, page), n in views.items())


def test_jump_over_midnight_belongs_to_the_later_date(spark):
    rows = [action(1, "a", "2026-11-09 23:59:00", 1), action(2, "a", "2026-11-10 00:01:00", 2)]
    found = pages.page_funnel_by_date(spark.createDataFrame(rows, RAW_ACTIONS), (1, 2)).collect()
    assert {tuple(r) for r in found} == {("2026-11-09", 1, 1, 2, 0, 0, None), ("2026-11-10", 1, 1, 2, 1, 1, 100.0)}


def test_product_types_must_be_text(spark):
    # Made-up product details: broken, of other types, or without the member.
    details = ['{"product_type": "self"}', '{"product_type": 7}', '{"product_type": "self"', "[1]", None, '{"other": "self"}',
               '{"product_type": null}', '{"a": {"product_type": "self"}}', '{"product_type": " Self "}', '"text"', ""]
    products = spark.createDataFrame([(k, "p", text) for k, text in enumerate(details, 1)], PRODUCTS)
    cities = spark.createDataFrame([(1, "c", "North")], CITIES)
    row = lambda key, city, click, order, pay: (key, "2026-11-09", 1, "s", 1, "2026-11-09 08:00:00", None, 1, click, None, order, None, pay, city)
    rows = [row(k, 1, k, None, None) for k in range(1, len(details) + 2)]
    rows += [row(50, 1, -1, "1, 1,x,,99", None), row(50, 1, -1, "1, 1,x,,99", None), row(51, 1, -1, None, "9"), row(52, 2, 1, None, None)]
    found = sellers.seller_type_sales(spark.createDataFrame(rows, RAW_ACTIONS), products, cities).collect()
    assert {tuple(r) for r in found} == {
        ("North", "self", 1, 2, 0), ("North", " Self ", 1, 0, 1), ("North", "unknown", 10, 1, 0)}
