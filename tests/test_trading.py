"""Traders' results and volume around headlines: hand-worked cases with time chunks that cut through them."""

import pytest

from eventide.plans import trading
from eventide.plans.feeds import CHUNK_SECONDS_CONF
from tests.topics import at, trade, write_topic


@pytest.fixture(params=["3600", "7"])
def folder(spark, tmp_path, request):
    spark.conf.set(CHUNK_SECONDS_CONF, request.param)
    yield str(tmp_path)
    spark.conf.unset(CHUNK_SECONDS_CONF)


def test_first_bought_is_first_sold(spark, folder):
    deals = [("C1", True, 100, 2.0), ("C1", True, 50, 3.0), ("C1", False, 120, 4.0),  # sold after buying
             ("C2", False, 10, 5.0), ("C2", True, 4, 1.0), ("C2", True, 3, 2.0),  # sold first
             ("C3", True, 10, 1.0), (None, True, 1, 1.0), (None, False, 1, 1.0), ("C4", True, 0, 1.0), ("C4", False, -5, 1.0)]
    rows = [(i, at(5 * i), None, trade(customer=c, purchase=p, shares=n, price=x, ts=at(5 * i))) for i, (c, p, n, x) in enumerate(deals)]
    write_topic(spark, folder, "trade_feed", [*rows, rows[0]])
    got = sorted(map(tuple, trading.trader_closed_positions(spark, folder).collect()))
    assert got == [("C1", "AAAA", 120, 260.0, 480.0, 30), ("C2", "AAAA", 7, 10.0, 35.0, -3)]


def test_volume_in_the_hours_around_a_headline(spark, folder):
    deals = [(-3601, 1), (-3600, 2), (-1, 4), (0, 8), (3599, 16), (3600, 32)]
    rows = [(i, at(9000 + i), None, trade(shares=n, ts=at(s))) for i, (s, n) in enumerate(deals)]
    write_topic(spark, folder, "trade_feed", [*rows, rows[1], (90, at(0), None, trade(industry="Rail ", shares=64, ts=at(0)))])
    write_topic(spark, folder, "news_log", [(0, at(0), "Rail", "up"), (0, at(0), "Rail", "up"), (1, at(0), "Rail", "same time"), (2, at(3600), "Rail", "later"),
                                            (3, at(0), "Air", "no trades"), (4, at(0), None, "nobody"), (5, at(0), "Rail", None)])
    got = sorted((r.news_offset, r.shares_before, r.shares_after, r.ratio) for r in trading.news_volume_impact(spark, folder).collect())
    assert got == [(0, 6, 24, 4.0), (1, 6, 24, 4.0), (2, 24, 32, 32 / 24), (3, 0, 0, None)]
