"""Approximate aggregates against exact answers computed from the same trades."""

import math

from pyspark.sql import functions as F

from eventide.plans import feeds, stocks


def test_distinct_traders_within_five_percent(spark, sf001):
    exact = (
        feeds.trades(spark, sf001).where(F.col("symbol").isNotNull()).groupBy("symbol")
        .agg(F.countDistinct("customerId").alias("n")).collect()
    )
    approx = {r.symbol: r.traders for r in stocks.approx_distinct_traders_per_symbol(spark, sf001).collect()}
    assert set(approx) == {r.symbol for r in exact}
    for r in exact:
        assert abs(approx[r.symbol] - r.n) <= 0.05 * r.n, (r.symbol, approx[r.symbol], r.n)


def test_share_quantiles_within_rank_error(spark, sf001):
    t = feeds.trades(spark, sf001).where(F.col("industry").isNotNull())
    values = {}
    for r in t.select("industry", "shares").collect():
        values.setdefault(r.industry, []).append(r.shares)
    got = {r.industry: r for r in stocks.approx_trade_share_quantiles(spark, sf001).collect()}
    assert set(got) == set(values)
    for industry, shares in values.items():
        shares.sort()
        n = len(shares)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[industry][col]
            assert v in shares
            target = math.ceil(q * n)
            lo = shares.index(v) + 1
            hi = n - shares[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (industry, q, v, lo, hi, target)
