"""Physical plans: work stays in the JVM, lookups are replicated, no pair explosions."""

import re

import pytest

from eventide.plans import lateness, orders, retail, stocks, text

USER_CODE = {"filter_long_lines_user_code", "rewards_running_total_user_state"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = []
for module in (stocks, retail, text, orders, lateness):
    for name in dir(module):
        fn = getattr(module, name)
        if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
            params = list(getattr(fn, "__code__", None).co_varnames[:2]) if hasattr(fn, "__code__") else []
            if params == ["spark", "tables_dir"] and fn.__code__.co_argcount - len(fn.__defaults__ or ()) == 2:
                JOBS.append((name, fn))


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_plan_shape(spark, sf0001, name, job):
    plan = plan_text(job(spark, sf0001))
    assert not any(node in plan for node in PAIR_NODES), name
    if name not in USER_CODE:
        assert not any(node in plan for node in PYTHON_NODES), name


@pytest.mark.parametrize("job", [orders.enrich_orders_global_address, stocks.session_counts_with_names])
def test_small_lookups_are_broadcast_while_running(spark, sf0001, job):
    df = job(spark, sf0001)
    df.collect()
    assert "BroadcastHashJoin" in plan_text(df).split("Initial Plan")[0]


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = plan_text(text.filter_long_lines(spark, sf0001))
    assert "ReadSchema: struct<log_offset:bigint,msg_key:string,msg_value:string>" in plan
    volume = plan_text(stocks.latest_ticker_prices(spark, sf0001))
    assert "PushedFilters: [IsNotNull(msg_key)]" in volume


@pytest.mark.parametrize("job", [retail.correlate_coffee_electronics, retail.correlate_coffee_electronics_left,
                                 retail.correlate_coffee_electronics_outer])
def test_purchases_are_read_once(spark, sf0001, job):
    assert plan_text(job(spark, sf0001)).count("FileScan") == 1


def test_trades_are_shuffled_before_they_meet_their_hopping_windows(spark, sf0001):
    above, exchange, below = plan_text(stocks.hopping_trade_counts(spark, sf0001)).partition("Exchange")
    assert "explode(" in above and exchange and "Expand" not in below


@pytest.mark.parametrize("job,feed", [
    (retail.rewards_running_total, "purchase_feed"), (retail.coffee_share_by_store, "purchase_feed"),
    (stocks.trades_with_ticker_price, "trade_feed"), (stocks.late_trade_session_counts, "trade_feed"),
    (stocks.session_counts_with_news, "trade_feed"), (orders.enrich_orders_with_address, "order_feed"),
])
def test_the_feed_is_read_once_while_running(spark, sf0001, job, feed):
    df = job(spark, sf0001)
    df.collect()
    assert len(re.findall(rf"FileScan.*?/{feed}\.parquet", plan_text(df).split("Initial Plan")[0])) == 1
