"""Alerts at the edges of their rules, on made-up transactions of one card."""

import datetime as dt

from cardsight.plans import pattern_jobs
from cardsight.schemas import RAW_TRANSACTION

START = dt.datetime(2024, 6, 1)


def _rows(spark, payments):
    from pyspark.sql import functions as F
    rows = [(f"t{i}", START + dt.timedelta(seconds=at), 1, category, amount, 1.0, 2.0, "x", country)
            for i, (at, category, amount, country) in enumerate(payments)]
    return spark.createDataFrame(rows, RAW_TRANSACTION).withColumn("is_fraud", F.col("tid") == "t1")


def test_burst_ends_after_two_minutes(spark):
    times = [0, 120, 240, 361, 481, 1000, 1120, 1240, 1360]
    found = pattern_jobs.purchase_bursts(_rows(spark, [(t, "food", 1.0, "US") for t in times])).orderBy("start_time").collect()
    assert [((r.start_time - START).seconds, (r.end_time - START).seconds, r.txn_count, r.amount, r.fraud_count) for r in found] == [
        (0, 240, 3, 3.0, 1), (1000, 1360, 4, 4.0, 0)]


def test_withdrawal_abroad_within_five_hours(spark):
    hour, cash = 3600, "cash_withdrawal"
    rows = [(0, cash, 5.0, " us"), (1, cash, None, "US"), (2, "food", 1.0, "US"), (5 * hour + 1, cash, 7.0, "FR"), (5 * hour + 2, cash, 7.0, "FR")]
    [found] = pattern_jobs.withdrawals_abroad(_rows(spark, rows)).collect()
    assert ((found.start_time - START).seconds, (found.end_time - START).seconds, found.txn_count, found.amount, found.fraud_count) == (1, 5 * hour + 1, 2, 7.0, 1)
