"""Past churn tables and the monthly timeline against snapshots computed alone."""

import datetime as dt

from pyspark.sql import functions as F

from quarry.plans import churn, churn_history as H
from quarry.sources.tables import Tables


def test_latest_past_table_is_the_churn_table(spark, sf0001):
    past = H.churn_snapshot_at(spark, sf0001, churn.AS_OF)
    assert past.columns[0] == "as_of"
    assert sorted(past.drop("as_of").collect()) == sorted(churn.snapshot_from(spark, sf0001).collect())


def test_timeline_equals_monthly_snapshots(spark, sf0001):
    timeline = H.churn_timeline(spark, sf0001).orderBy("month").collect()
    low, high = Tables(spark, sf0001).streams.agg(F.min("date"), F.max("date")).first()
    assert timeline[0].month == low.replace(day=1) and timeline[-1].month == high.replace(day=1)
    before = {}
    for row in timeline:
        end = (row.month + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
        now = {r.customer_id: r.is_subscriber for r in H.churn_snapshot_at(spark, sf0001, str(end)).collect()}
        assert (row.customers, row.churned) == (len(now), sum(s == 0 for s in now.values()))
        assert row.joined == len(now.keys() - before.keys())
        assert row.stopped == sum(before.get(c) == 1 and s == 0 for c, s in now.items())
        assert row.returned == sum(before.get(c) == 0 and s == 1 for c, s in now.items())
        before = now


def test_customers_who_return_and_months_without_plays(spark):
    day = dt.date
    people = spark.createDataFrame([(1,), (1,), (2,), (3,)], "customer_id long")
    items = spark.createDataFrame([(1, "a")], "invoice_item_id long, invoice_item string")
    invoices = spark.createDataFrame([(1, 1, day(2023, 1, 5)), (2, 1, day(2023, 3, 1)), (3, 9, day(2023, 1, 1)),
                                      (4, 1, day(2023, 1, 1))], "customer_id long, invoice_item_id long, invoice_date date")
    plays = [(1, None, day(2023, 1, 1), 1), (1, 5, day(2023, 2, 1), 0), (1, 6, day(2023, 2, 9), 1), (1, None, day(2023, 2, 9), 0),
             (1, 7, day(2023, 6, 1), 0), (2, 8, day(2023, 1, 1), 1), (3, 9, day(2023, 1, 1), 0), (4, 4, day(2023, 1, 1), 0)]
    streams = spark.createDataFrame(plays, "customer_id long, stream_id long, date date, subscription_stopped int")
    got = {(r.customer_id, r.month.month, r.before, r.is_subscriber)
           for r in H.status_changes(people, invoices, items, streams).collect()}
    assert got == {(1, 2, None, 0), (1, 6, 0, 1), (2, 3, None, 0)}
