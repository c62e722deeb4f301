"""Payloads that must be rejected once with their raw text, and extreme ones that must not stop a job."""

import pytest

from eventide.plans import retail, stocks
from tests.topics import at, purchase, write_topic

# Made up for the test: payloads that a lenient JSON reader would accept.
WRONG = [
    "{'firstName':'Ann'}", '{"firstName":"Ann"} junk}', '{"firstName":"Ann"}{"firstName":"Bob"}', '{"firstName":"Ann"},{"firstName":"Bob"}',
    '{"price":"NaN"}', '{"price":NaN}', '{"firstName":5}', '{"firstName":true}', '{"firstName":{"a":1}}', '{"zipCode":[1]}', '{"price":"4.0"}',
]


def test_wrong_payloads_are_rejected_once(spark, tmp_path):
    good = purchase(item='say \\"firstName\\": 5', loyaltyTier=3, extra={"storeId": 7, "more": [{"price": "x", "zipCode": True}]})
    rows = [(i, at(i), None, v) for i, v in enumerate([good, *WRONG, '{"firstName":null}'])]
    write_topic(spark, str(tmp_path), "purchase_feed", rows + rows[2:4])
    rejects = {r.log_offset: r.msg_value for r in retail.purchase_rejects(spark, str(tmp_path)).collect()}
    assert rejects == {i + 1: v for i, v in enumerate(WRONG)}
    assert retail.purchase_rejects(spark, str(tmp_path)).count() == len(WRONG)
    assert {r.log_offset for r in retail.decode_purchases(spark, str(tmp_path)).collect()} == {0, len(WRONG) + 1}


@pytest.mark.parametrize("job", [retail.purchase_rewards, retail.rewards_running_total, retail.rewards_running_total_user_state])
def test_points_reach_as_far_as_64_bits(spark, tmp_path, job):
    prices = [7.9, 1e16, -2.9, 9.2e18, 9.2e18, 1e300, 2.0]
    write_topic(spark, str(tmp_path), "purchase_feed", [(i, at(i), None, purchase(price=p)) for i, p in enumerate(prices)] + [(9, at(9), None, purchase(customer="CU2", price=4.5))])
    rows = job(spark, str(tmp_path)).orderBy("log_offset").collect()
    assert [r.currentRewardPoints for r in rows] == [7, 10**16, -2, int(9.2e18), int(9.2e18), None, 2, 4]
    if job is not retail.purchase_rewards:
        assert [r.totalRewardPoints for r in rows][:3] + [rows[-1].totalRewardPoints] == [7, 10**16 + 7, 10**16 + 5, 4]
    assert {r.customerKey: r.points for r in retail.latest_reward_balances(spark, str(tmp_path)).collect()}["CU2"] == 4


def test_a_click_beyond_all_times_is_rejected(spark, tmp_path):
    clicks = ['{"symbol":"A","link":"x","timestamp":{"seconds":%d,"nanos":0}}' % s for s in (1_777_900_000, 9_000_000_000_000_000)]
    write_topic(spark, str(tmp_path), "click_feed", [(i, at(i), None, c) for i, c in enumerate(clicks)])
    assert [r.log_offset for r in stocks.decode_clicks(spark, str(tmp_path)).collect()] == [0]
    assert [r.msg_value for r in stocks.click_rejects(spark, str(tmp_path)).collect()] == clicks[1:]


def test_each_customer_is_written_to_one_partition(spark, sf0001, tmp_path):
    published = retail.publish_purchases_by_purchase_key(spark, sf0001)
    retail.write_purchases_by_customer(published.repartition(5), str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.count() == published.count()
    assert back.groupBy("customerId").agg({"out_partition": "approx_count_distinct"}).where("`approx_count_distinct(out_partition)` > 1").count() == 0


def test_purchases_of_the_retail_job_have_their_key(spark, sf0001, tmp_path):
    retail.run_retail_job(spark, sf0001, str(tmp_path))
    written = {r.log_offset: r.purchase_key for r in spark.read.parquet(str(tmp_path / "purchases")).collect()}
    assert written == {r.log_offset: r.purchase_key for r in retail.purchases_over_five_by_time(spark, sf0001).collect()}
