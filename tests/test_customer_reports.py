"""Reports that bring several topics together, on small hand-built topics with known answers."""

import datetime as dt
import json

from eventide.plans import lateness, orders, retail, stocks
from tests.topics import T0, at, purchase, trade, write_topic


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_positions_net_sales_and_use_the_latest_price_and_names(spark, tmp_path):
    folder = str(tmp_path)
    trades = [trade("A", shares=100, customer="C1"), trade("A", shares=30, customer="C1", purchase=False), trade("B", shares=5, customer="C1", purchase=None),
              trade("A", shares=None, customer="C2"), trade(None, customer="C1"), trade("A", customer=None)]
    log = [(i, at(i), None, value) for i, value in enumerate(trades)]
    write_topic(spark, folder, "trade_feed", log + log[:1])
    write_topic(spark, folder, "ticker_feed", [(0, at(0), "A", '{"price": 9.0}'), (1, at(1), "A", '{"price": 2.5}'), (2, at(2), "B", '{"price": 1.0}'), (3, at(3), "B", None)])
    write_topic(spark, folder, "company_log", [(0, at(0), "A", "Alpha")])
    write_topic(spark, folder, "customer_names", [(0, at(0), "C1", "Ann"), (1, at(1), "C2", "Bob"), (2, at(2), "C2", None)])
    assert rows(stocks.portfolio_positions(spark, folder)) == [
        ("C1", "A", "Ann", "Alpha", 100, 30, 70, 2.5, 175.0),
        ("C1", "B", "Ann", None, 0, 5, -5, None, None),
        ("C2", "A", None, "Alpha", 0, 0, 0, 2.5, 0.0),
    ]


def test_profiles_do_not_multiply_counts(spark, tmp_path):
    folder = str(tmp_path)
    bought = [purchase("U1", price=2.0, quantity=2, date=at(60)), purchase("U1", price=1.0, date=at(5)), purchase("U1", price=None, date=at(6)), purchase(None)]
    log = [(i, at(i), None, value) for i, value in enumerate(bought)]
    write_topic(spark, folder, "purchase_feed", log + log[:1])
    write_topic(spark, folder, "order_feed", [(0, at(0), "U1", "pen"), (1, at(9), "U1", ""), (2, at(10), "U1", None), (3, at(3), "U2", "ink"), (4, at(4), None, "cup")])
    write_topic(spark, folder, "address_log", [(0, at(0), "U1", "Elm St"), (1, at(1), "U2", "Oak St"), (2, at(2), "U2", None), (3, at(3), "U3", "Ash St")])
    assert rows(orders.retail_customer_profiles(spark, folder)) == [
        ("U1", 3, 5.0, at(60), 2, at(9), "Elm St"),
        ("U2", 0, 0.0, None, 1, at(3), None),
        ("U3", 0, 0.0, None, 0, None, "Ash St"),
    ]


def test_coffee_counts_once_at_any_store_up_to_twenty_minutes_away(spark, tmp_path):
    folder = str(tmp_path)
    midnight = dt.datetime(2026, 5, 5)
    minutes = lambda n: midnight + dt.timedelta(minutes=n)
    bought = [
        purchase("U1", dept="ELECTRONICS", store="S1", date=minutes(5)),
        purchase("U1", dept="Coffee", store="S2", date=minutes(-15)),  # exactly 20 minutes, on the day before
        purchase("U1", dept="coffee", store="S1", date=minutes(6)),
        purchase("U2", dept="electronics", store="S1", date=minutes(30)),
        purchase("U2", dept="coffee", store="S1", date=minutes(51)),
        purchase("U2", dept=" Coffee", store="S1", date=minutes(31)),
        purchase(None, dept="electronics", store=None, date=minutes(7)),
        purchase(None, dept="coffee", store=None, date=minutes(7)),
    ]
    write_topic(spark, folder, "purchase_feed", [(i, at(i), None, value) for i, value in enumerate(bought)])
    day = midnight.date()
    assert rows(retail.coffee_share_by_store(spark, folder)) == [("S1", day, 2, 1, 0.5), (None, day, 1, 0, 0.0)]


def test_lateness_by_topic_and_day(spark, tmp_path):
    folder = str(tmp_path)
    write_topic(spark, folder, "purchase_feed", [(0, at(900), None, purchase(date=T0)), (1, at(901), None, purchase(date=T0)), (2, at(0), None, purchase(date=at(60)))])
    write_topic(spark, folder, "trade_feed", [(0, at(86400.5), None, trade(ts=T0)), (1, at(0), None, trade(ts=None))])
    click = {"symbol": "A", "link": "x", "timestamp": {"seconds": int(T0.replace(tzinfo=dt.UTC).timestamp()), "nanos": 0}}
    write_topic(spark, folder, "click_feed", [(0, at(1.5), None, json.dumps(click))] * 2)
    day = T0.date()
    assert rows(lateness.event_lateness_by_topic(spark, folder)) == [
        ("clicks", day, 1, 1, 1, 1.5),
        ("purchases", day, 3, 2, 3, 901.0),
        ("trades", day + dt.timedelta(days=1), 1, 0, 0, 86400.5),
    ]
