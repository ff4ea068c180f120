"""What jobs read, how often, and what they leave behind."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from podtally.operators import audits, denylist, lookback, pairs
from podtally.plans import table_jobs

from .helpers import catalog, events, utc


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def jobs_run(spark, build) -> int:
    """Spark jobs that ``build`` starts before its result is read."""
    spark.sparkContext.setJobGroup("counted", "counted")
    try:
        build()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup("counted"))
    finally:
        spark.sparkContext.setJobGroup("others", "others")


def test_loading_the_range_list_runs_no_job_and_small_lists_are_broadcast(spark, sf001):
    log, ranges = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("access_log", "ip_ranges"))
    assert jobs_run(spark, lambda: denylist.filter_ip_denylist(log, ranges, "ipAddress")) == 0
    assert "BroadcastHashJoin" in plan_of(denylist.filter_ip_denylist(log, ranges, "ipAddress"))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    usual, expected = spark.conf.get(limit), denylist.filter_ip_denylist(log, ranges, "ipAddress").count()
    try:
        spark.conf.set(limit, "-1")
        shuffled = denylist.filter_ip_denylist(log, ranges, "ipAddress")
        assert "BroadcastHashJoin" not in plan_of(shuffled) and shuffled.count() == expected
    finally:
        spark.conf.set(limit, usual)


def test_agent_pairs_read_the_events_once(spark, sf001):
    assert "prepared_events" not in plan_of(pairs.user_agent_pairs(spark.read.parquet(f"{sf001}/prepared_events.parquet")))


def test_the_funnel_reads_the_log_once_and_bot_shares_only_what_they_count(spark, sf001):
    assert plan_of(table_jobs.filter_funnel(spark, sf001)).count("access_log.parquet") == 1
    plan = plan_of(table_jobs.bot_share_by_day(spark, sf001))
    read = plan[plan.index("ReadSchema") :].splitlines()[0]
    assert "timestamp" in read and "user_agent" in read and "episode_id" not in read and "byte_range" not in read


def test_one_address_with_a_third_of_all_events_is_looked_back_in_many_parts(spark):
    pick = random.Random(3)
    agents = ["Overcast/1", "Podcasts/2", "okhttp/3", "Castro/4", None]
    rows = [
        (None if i % 50 == 0 else "gateway" if i % 3 == 0 else f"home-{i % 40}", pick.choice(agents), "GET", utc(pick.randint(1, 3), pick.randint(0, 3), pick.randint(0, 59)), f"e{i}", None, None)
        for i in range(3_000)
    ]
    own = events(spark, rows)
    few, many = lookback.user_agent_lookback(own, 86_400), lookback.user_agent_lookback(own)
    assert few.exceptAll(many).count() == 0 and many.exceptAll(few).count() == 0
    hot = own.where("encoded_ip = 'gateway'").groupBy(F.floor(F.unix_seconds("timestamp") / lookback.BUCKET_SECONDS)).count()
    assert hot.agg(F.max("count")).first()[0] < 30


def test_the_funnel_judges_the_first_address_that_is_given(spark):
    ranges = spark.createDataFrame([("10.0.0.0", "10.0.0.255", "p", "u")], "range_start string, range_end string, provider string, provider_url string")
    row = ("GET", "2019-07-01T10:00:00Z", "Overcast/1", "e", None, None)
    log = spark.createDataFrame(
        [(None, "10.0.0.7", *row), ("10.0.1.7", "10.0.0.7", *row), (None, None, *row), ("10.0.1.8", None, "GET", "never", "Overcast/1", "e", None, None)],
        "ip string, ipAddress string, method string, timestamp string, userAgent string, episode_id string, byteRangeStart long, byteRangeEnd long",
    )
    got = {r["stage"]: r["rows"] for r in audits.filter_funnel(log, ranges, catalog(spark), "salt").collect()}
    assert got == {"raw": 4, "not_denylisted": 3, "valid": 1, "not_bot": 1, "groups": 1, "downloads": 1}
