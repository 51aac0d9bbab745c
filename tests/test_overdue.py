"""Overdue orders are reported once their time is up, across restarts and late
arrivals. All deliveries are made up."""

from orderlens.session import scratch_dir
from orderlens.sources import schemas
from orderlens.streaming.overdue import maintain_deadlines, order_deadlines, overdue_orders
from tests.builders import order, table, ts


def test_reports_follow_the_deliveries(spark):
    root = scratch_dir(spark, "overdue-test")

    def deliver(number, *rows):
        versions = [(*order(i, 1, "2024-05-01 10:00:00", amount, status), ts(f"2024-06-{at}:00"))
                    for i, status, amount, at in rows]
        (spark.createDataFrame(versions, schemas.ORDER_FEED).coalesce(1)
         .write.parquet(f"{root}/landing/{number}"))
        maintain_deadlines(spark, f"{root}/landing", f"{root}/log", f"{root}/checkpoint", days=7, partitions=2)
        return {(r.order_id, r.status, float(r.total_amount), r.due_at.day)
                for r in overdue_orders(spark, f"{root}/log").collect()}

    assert deliver(1, (1, "pending", 5.0, "01 10:00"), (2, "pending", 6.0, "01 10:00"),
                   (3, "Completed", 7.0, "02 10:00"), (3, "Completed", 7.0, "02 10:00")) == set()
    # Order 4 alone moves the time on; 2 is completed at the last moment, 3 isn't due yet.
    assert deliver(2, (4, "pending", 8.0, "08 10:00"), (2, "completed", 6.0, "08 10:00")) == {(1, "pending", 5.0, 8)}
    # A version after the due time changes nothing; order 3 was first delivered earlier than known.
    assert deliver(3, (1, "completed", 9.0, "08 10:01"), (3, None, 7.5, "01 09:00")) == {
        (1, "pending", 5.0, 8), (3, "Completed", 7.0, 8)}
    # Delivered in time but read late: the report is withdrawn.
    assert deliver(4, (1, "cancelled", 5.0, "03 10:00")) == {(3, "Completed", 7.0, 8)}


def test_deadlines_are_worked_out_by_spark_alone(spark):
    versions = [(*order(1, 1, "2024-05-01 10:00:00", amount, status), ts(at)) for amount, status, at in
                [(5.0, "pending", "2024-06-01 10:00:00"), (6.0, None, "2024-06-08 10:00:00"),
                 (7.0, "completed", "2024-06-08 10:00:01")]]
    standing = order_deadlines(table(spark, "order_feed", versions), days=7)
    assert "Python" not in standing._jdf.queryExecution().executedPlan().toString()
    row, = standing.collect()
    assert (row.status, float(row.total_amount), row.closed, row.due_at) == (None, 6.0, False, ts("2024-06-08 10:00:00"))
