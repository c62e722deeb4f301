"""Jobs on small hand-built topics with known answers, including odd records."""

import datetime as dt

import pytest

from eventide.plans import orders, retail, stocks, text
from tests.topics import T0, at, purchase, trade, write_topic


@pytest.fixture()
def folder(tmp_path):
    return str(tmp_path)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_changelog_latest_value_and_deletes(spark, folder):
    write_topic(spark, folder, "ticker_feed", [
        (0, at(0), "A", '{"price": 1.0, "symbol": "A"}'),
        (1, at(1), "B", '{"price": 2.0, "symbol": "B"}'),
        (2, at(2), "A", '{"price": 3.0, "symbol": "A"}'),
        (3, at(3), "B", None),
        (3, at(3), "B", None),
    ])
    assert rows(stocks.latest_ticker_prices(spark, folder), "symbol", "price", "log_offset") == [("A", 3.0, 2)]
    assert rows(stocks.ticker_price_stream(spark, folder), "log_offset", "symbol") == [(0, "A"), (1, "B"), (2, "A")]


def test_decode_purchases_defaults_rejects_and_copies(spark, folder):
    # Made-up payloads, some deliberately malformed for the test.
    write_topic(spark, folder, "purchase_feed", [
        (0, at(0), None, purchase(quantity=None)),
        (1, at(1), None, "{bad"),
        (2, at(2), None, None),
        (3, at(3), None, ""),
        (4, at(4), None, "[" + purchase() + "]"),
        (5, at(5), None, purchase(item="Tea &amp; cake", extra_field=1)),
        (5, at(5), None, purchase(item="Tea &amp; cake", extra_field=1)),
        (6, at(6), None, '{"quantity": "3"}'),
        (7, at(7), None, '{"purchaseDate": "2026-05-04"}'),
        (8, at(8), None, '{"firstName": {"given": "Ann"}, "price": 1.0}'),
        (9, at(9), None, '{"firstName": "{Ann}", "itemPurchased": "[boxed]"}'),
    ])
    got = rows(retail.decode_purchases(spark, folder), "log_offset", "quantity", "itemPurchased")
    assert got == [(0, 0, "Mug"), (5, 1, "Tea &amp; cake"), (9, 0, "[boxed]")]
    assert [r[0] for r in rows(retail.purchase_rejects(spark, folder), "log_offset")] == [1, 3, 4, 6, 7, 8]
    counts = dict(rows(retail.retail_fanout_counts(spark, folder), "output", "rows"))
    assert counts["rejects"] == 6 and counts["patterns"] == 3 and counts["coffee"] == 2


def test_rewards_truncate_before_summing(spark, folder):
    write_topic(spark, folder, "purchase_feed", [
        (0, T0, None, purchase(price=4.35, quantity=100)),
        (1, T0 + dt.timedelta(hours=1), None, purchase(price=10.9, quantity=1)),
        (2, T0 + dt.timedelta(hours=5), None, purchase(price=5.9, quantity=1)),
        (3, T0 + dt.timedelta(hours=5, minutes=1), None, purchase(price=0.5, quantity=1)),
        (4, T0, None, purchase(customer=None, price=3.0)),
    ])
    single = rows(retail.purchase_rewards(spark, folder), "log_offset", "customerId", "currentRewardPoints")
    assert single[0] == (0, "Lee,Ann", 434)
    want = [(0, 434, 434), (1, 10, 444), (2, 5, 449), (3, 0, 449)]
    assert rows(retail.rewards_running_total(spark, folder), "log_offset", "currentRewardPoints", "totalRewardPoints") == want
    assert rows(retail.rewards_running_total_user_state(spark, folder), "log_offset", "currentRewardPoints", "totalRewardPoints") == want
    assert rows(retail.latest_reward_balances(spark, folder), "customerKey", "points", "purchases", "last_offset") == [("CU1", 449, 4, 3)]


def test_price_filter_routes_and_masks(spark, folder):
    write_topic(spark, folder, "purchase_feed", [
        (0, T0, None, purchase(price=5.00, quantity=3, dept="COFFEE")),
        (1, T0, None, purchase(price=5.01, quantity=1, dept="Electronics", card="1-2-3-4-5")),
        (2, T0, None, purchase(dept="Electronics & Toys", card="1111222233334444")),
        (3, T0, None, purchase(dept=" Coffee", card=None)),
        (4, T0, None, purchase(price=None, employee="000000", dept="Toys")),
    ])
    assert [r[0] for r in rows(retail.purchases_over_five_by_time(spark, folder), "log_offset")] == [1]
    assert rows(retail.route_coffee_electronics(spark, folder), "log_offset", "route", "creditCardNumber") == [
        (0, "coffee", "xxxx-xxxx-xxxx-4444"), (1, "electronics", "xxxx-xxxx-xxxx-4"),
    ]
    assert rows(retail.mask_purchases(spark, folder), "log_offset", "creditCardNumber")[2:4] == [(2, "xxxx"), (3, None)]
    assert [r[0] for r in rows(retail.audit_employee_purchases(spark, folder), "log_offset")] == [4]


def test_coffee_electronics_window_is_inclusive(spark, folder):
    write_topic(spark, folder, "purchase_feed", [
        (0, T0, None, purchase(dept="coffee", item="Latte", price=4.0, date=T0)),
        (1, T0, None, purchase(dept="Electronics", item="Radio", price=100.0, quantity=2, date=T0 - dt.timedelta(minutes=20))),
        (2, T0, None, purchase(dept="Electronics", item="Radio", price=100.0, quantity=2, date=T0 + dt.timedelta(minutes=20))),
        (3, T0, None, purchase(dept="Electronics", item="Radio", price=100.0, quantity=2, date=T0 + dt.timedelta(minutes=20, seconds=1))),
        (4, T0, None, purchase(customer="CU2", dept="Electronics", item="TV", price=100.0)),
    ])
    inner = rows(retail.correlate_coffee_electronics(spark, folder), "coffee_offset", "electronics_offset", "totalAmount", "firstPurchaseTime")
    assert inner == [(0, 1, 104.0, T0), (0, 2, 104.0, T0)]
    outer = rows(retail.correlate_coffee_electronics_outer(spark, folder), "electronics_offset", "itemsPurchased", "totalAmount", "firstPurchaseTime")
    assert (4, ["TV"], 100.0, None) in outer and (3, ["Radio"], 100.0, None) in outer and len(outer) == 4
    left = rows(retail.correlate_coffee_electronics_left(spark, folder), "coffee_offset", "electronics_offset")
    assert left == [(0, 1), (0, 2)]


def test_beer_currency_conversion(spark, folder):
    write_topic(spark, folder, "beer_feed", [
        (0, T0, None, '{"currency": "POUNDS", "totalSale": 129.29, "numberCases": 2, "beerType": "Ale"}'),
        (1, T0, None, '{"currency": "euro", "totalSale": 10.0, "numberCases": 1, "beerType": "Ale"}'),
        (2, T0, None, '{"totalSale": 10.0, "beerType": "Stout"}'),
    ])
    got = rows(retail.convert_beer_to_dollars(spark, folder), "log_offset", "dollars")
    assert got[0] == (0, pytest.approx(100.0)) and got[1] == (1, None) and got[2] == (2, None)
    by_type = rows(retail.beer_sales_by_type(spark, folder), "beerType", "purchases", "cases", "dollars")
    assert by_type[0][:3] == ("Ale", 2, 3) and by_type[0][3] == pytest.approx(100.0) and by_type[1] == ("Stout", 1, 0, None)


def test_orders_as_of_versus_final_address(spark, folder):
    h = dt.timedelta(hours=1)
    write_topic(spark, folder, "order_feed", [
        (0, T0, "CU1", "o1"), (2, T0 + 2 * h, "CU1", "o2"), (4, T0 + 9 * h, "CU1", "o3"), (6, T0 + 13 * h, "CU1", "o4"),
        (7, T0 + 13 * h, None, "o5"), (8, T0 + 13 * h, "CU1", None),
    ])
    write_topic(spark, folder, "address_log", [
        (1, T0 + h, "CU1", "X"), (3, T0 + 5 * h, "CU1", "Y"), (5, T0 + 12 * h, "CU1", None), (9, T0 + 13 * h, "CU2", "Z"),
    ])
    assert rows(orders.enrich_orders_with_address(spark, folder), "joined") == [("o2 send to X",), ("o3 send to Y",)]
    assert rows(orders.latest_addresses(spark, folder), "customer_id", "address") == [("CU2", "Z")]
    write_topic(spark, folder, "address_log", [(1, T0 + h, "CU1", "X"), (3, T0 + 5 * h, "CU1", "Y")])
    assert rows(orders.enrich_orders_global_address(spark, folder), "joined") == [
        ("o1 send to Y",), ("o2 send to Y",), ("o3 send to Y",), ("o4 send to Y",),
    ]


def test_address_at_equal_time_counts_as_earlier(spark, folder):
    write_topic(spark, folder, "order_feed", [(5, T0, "CU1", "o1")])
    write_topic(spark, folder, "address_log", [(9, T0, "CU1", "B"), (7, T0, "CU1", "A")])
    assert rows(orders.enrich_orders_with_address(spark, folder), "address") == [("B",)]


def test_share_volume_first_industry_and_top5_report(spark, folder):
    trades = [("AAAA", 10, "Rail"), ("AAAA", 5, "Coal")]
    trades += [("A", 1500, "Tech"), ("B", 900, "Tech"), ("C", 900, "Tech"), ("D", 3, "Tech"), ("E", 2, "Tech"), ("F", 1, "Tech")]
    write_topic(spark, folder, "trade_feed", [(i, at(i), s, trade(symbol=s, shares=n, industry=ind)) for i, (s, n, ind) in enumerate(trades)])
    vol = rows(stocks.share_volume_by_symbol(spark, folder), "symbol", "shares", "industry")
    assert ("AAAA", 15, "Rail") in vol
    report = dict(rows(stocks.top5_report(spark, folder), "industry", "report"))
    assert report["Tech"] == "1)A:1,500 2)B:900 3)C:900 4)D:3 5)E:2 "
    top = rows(stocks.top5_by_industry(spark, folder), "industry", "rank", "symbol")
    assert [x for x in top if x[0] == "Tech"] == [("Tech", 1, "A"), ("Tech", 2, "B"), ("Tech", 3, "C"), ("Tech", 4, "D"), ("Tech", 5, "E")]


def test_sessions_merge_on_exact_gap_and_late_bridge(spark, folder):
    base = [(0, 0), (1, 20), (2, 41)]
    write_topic(spark, folder, "trade_feed", [(o, at(s + 60), "AAAA", trade(ts=at(s))) for o, s in base])
    got = rows(stocks.session_trade_counts(spark, folder), "session_start", "session_end", "trade_count")
    assert got == [(at(0), at(20), 2), (at(41), at(41), 1)]
    write_topic(spark, folder, "trade_feed", [(o, at(s + 60), "AAAA", trade(ts=at(s))) for o, s in base + [(3, 30)]])
    assert rows(stocks.session_trade_counts(spark, folder), "session_start", "session_end", "trade_count") == [(at(0), at(41), 4)]
    write_topic(spark, folder, "news_log", [(0, at(0), "Coal", "coal news"), (1, at(90), "Rail", "too late")])
    news = rows(stocks.session_counts_with_news(spark, folder), "message")
    assert news == [("4 shares purchased AAAA related news [null]",)]


def test_session_totals_and_windows(spark, folder):
    write_topic(spark, folder, "trade_feed", [
        (0, at(0), "AAAA", trade(shares=10, price=2.0, ts=at(0))),
        (1, at(19), "AAAA", trade(shares=30, price=4.0, ts=at(19))),
        (2, at(20), "AAAA", trade(shares=0, price=4.0, ts=at(20))),
    ])
    totals = rows(stocks.customer_trade_session_totals(spark, folder), "totalShares", "totalPrice", "averagePrice")
    assert totals == [(40, 140.0, 3.5)]
    tumbling = rows(stocks.tumbling_trade_counts(spark, folder), "window_start", "trade_count")
    assert tumbling == [(at(0), 2), (at(20), 1)]


def test_hopping_windows_hold_each_trade_four_times(spark, folder):
    write_topic(spark, folder, "trade_feed", [(0, at(100), "AAAA", trade(ts=at(100)))])
    starts = [r[0] for r in rows(stocks.hopping_trade_counts(spark, folder), "window_start")]
    assert starts == [at(85), at(90), at(95), at(100)]


def test_stock_performance_warm_up(spark, folder):
    write_topic(spark, folder, "trade_feed", [
        (i, T0 + dt.timedelta(minutes=20 * i), "AAAA", trade(price=float(i + 1), shares=100)) for i in range(22)
    ])
    got = rows(stocks.stock_performance(spark, folder), "log_offset", "currentAveragePrice", "priceDifferential")
    assert got[18] == (18, None, 0.0)
    assert got[19] == (19, 10.5, 0.0)
    assert got[20][1] == 11.5 and got[20][2] == pytest.approx(100.0)
    assert got[21][1] == 12.5 and got[21][2] == pytest.approx(91.304348, abs=1e-6)


def test_text_jobs(spark, folder):
    write_topic(spark, folder, "text_lines", [
        (0, T0, None, "abcde"), (1, T0, "k", "abcdef"), (2, T0, None, None), (3, T0, None, "a:b:c"),
        (4, T0, None, "nokey"), (5, T0, None, " a b!"), (6, T0, None, "İ straße"), (6, T0, None, "İ straße"), (7, T0, None, ""),
    ])
    assert [r[0] for r in rows(text.filter_long_lines(spark, folder), "log_offset")] == [1, 6]
    assert [r[0] for r in rows(text.filter_long_lines_user_code(spark, folder), "log_offset")] == [1, 6]
    assert rows(text.ingest_keyed_lines(spark, folder), "topic", "out_key", "out_value") == [("t1", "a", "b"), ("t2", "a", "b")]
    assert len(rows(text.ingest_rejects(spark, folder), "log_offset")) == 7
    assert ("", 2) in rows(text.count_words(spark, folder), "word", "count")
    # Lower-cased 'İ' is 'i' plus a combining dot, which is a delimiter; 'ß' is one too.
    words = rows(text.count_words(spark, folder), "word", "count")
    assert ("i", 1) in words and ("stra", 1) in words and ("e", 1) in words
    assert rows(text.split_text_lines(spark, folder), "log_offset", "token_pos", "word")[:3] == [(0, 0, "abcde"), (1, 0, "abcdef"), (3, 0, "a")]
    assert (6, "İ STRASSE") in rows(text.upper_text_lines(spark, folder), "log_offset", "value_upper")
    assert (2, "[lines]: null, null") in rows(text.print_tagged_lines(spark, folder), "log_offset", "line")


def test_chunk_width_does_not_change_results(spark, sf0001):
    from eventide.plans.feeds import CHUNK_SECONDS_CONF

    jobs = [stocks.stock_performance, stocks.session_trade_counts, stocks.trades_with_ticker_price,
            retail.rewards_running_total, orders.enrich_orders_with_address, stocks.session_counts_with_news]
    base = {job.__name__: sorted(map(tuple, job(spark, sf0001).collect()), key=str) for job in jobs}
    spark.conf.set(CHUNK_SECONDS_CONF, "13")
    try:
        for job in jobs:
            assert sorted(map(tuple, job(spark, sf0001).collect()), key=str) == base[job.__name__], job.__name__
    finally:
        spark.conf.unset(CHUNK_SECONDS_CONF)


def test_late_trades_dropped_only_beyond_retention(spark, folder):
    # Trades arrive at 10:00, 11:00, 11:01, then late ones at 10:01 and 10:55 (event times).
    minutes = [600, 660, 661, 601, 655]
    write_topic(spark, folder, "trade_feed", [
        (i, T0 + dt.timedelta(minutes=100 + i), "AAAA", trade(ts=T0.replace(hour=0) + dt.timedelta(minutes=m))) for i, m in enumerate(minutes)
    ])
    got = sorted((r.session_start.strftime("%H:%M"), r.trade_count) for r in stocks.late_trade_session_counts(spark, folder).collect())
    assert got == [("10:00", 1), ("10:55", 1), ("11:00", 1), ("11:01", 1)]
