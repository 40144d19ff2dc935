"""The ticket stream over several files and a restart."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from lumenstat.streaming.events import run_clean_ingest, run_hourly_counts
from lumenstat.streaming.orders import run_daily_revenue


COLUMNS = ("order_id", "user_id", "created_ts", "show_id", "device", "currency_code", "revenue", "total",
           "tickets_count", "service_name")


def _write(rows, path):
    table = pa.table(dict(zip(COLUMNS, map(list, zip(*rows)))))
    pq.write_table(table.set_column(8, "tickets_count", table["tickets_count"].cast(pa.int32())), path)


def _order(i, day):
    return i, i % 7, dt.datetime(2025, 6, 1) + dt.timedelta(days=day), 1, " Mobile", "rub", 10.0, 11.0, 2, "a"


def test_orders_that_come_late_or_after_a_restart_are_counted(spark, tmp_path):
    out, staged, progress = (f"{tmp_path}/{name}" for name in ("out", "staged", "progress"))
    source = tmp_path / "source"
    source.mkdir()
    batches = [range(60, 90), range(30, 60), range(0, 30)]
    for number, days in enumerate(batches):
        # Each batch repeats an order of its own.
        rows = [_order(day, day) for day in days] + [_order(days[0], days[0])]
        _write(rows, source / f"ticket_orders_{number}.parquet")
        run_daily_revenue(spark, str(source), out, staged, progress)
    days = spark.read.parquet(out).collect()
    assert len(days) == 90
    assert all((d["device"], d["orders"], d["tickets"], d["revenue"]) == ("mobile", 1, 2, 10.0) for d in days)


EVENTS = ("user_id", "event_dt", "event_name", "details", "received_at")


def _events(spark, source, number, hours):
    """One file of made-up events: three users per hour, one purchase, a repeated row and a copy of an event
    of the file before, received later."""
    start = dt.datetime(2026, 3, 1)
    rows = [(user, start + dt.timedelta(hours=h, minutes=user), " Login" if user else "purchase", None if user else 2.5,
             start + dt.timedelta(hours=h + 1)) for h in hours for user in range(3)]
    rows.append(rows[0])
    if number:
        h = hours[0] - 1
        rows.append((1, start + dt.timedelta(hours=h, minutes=1), "login", None, start + dt.timedelta(hours=hours[-1])))
    columns = dict(zip(EVENTS, map(list, zip(*rows))))
    table = pa.table(columns).set_column(3, "details", pa.array(columns["details"], pa.float64()))
    pq.write_table(table, source / f"app_events_{number}.parquet")


def test_event_streams_resume_with_each_new_file(spark, tmp_path):
    source = tmp_path / "source"
    source.mkdir()
    folder = {name: f"{tmp_path}/{name}" for name in ("clean", "clean_progress", "hours", "hours_progress")}
    hours = [range(0, 150), range(150, 300), range(300, 450)]
    for number, span in enumerate(hours):
        _events(spark, source, number, span)
        run_clean_ingest(spark, str(source), folder["clean"], folder["clean_progress"])
        run_hourly_counts(spark, str(source), folder["hours"], folder["hours_progress"])
        # The stream's own table: every event once, with its first receipt.
        clean = spark.read.parquet(folder["clean"]).collect()
        assert len(clean) == len({(r["user_id"], r["event_dt"]) for r in clean}) == 3 * (span[-1] + 1)
        assert all(r["received_at"] - r["event_dt"] <= dt.timedelta(hours=1) for r in clean)
    # Hours are written once the watermark, five days behind the latest event of the files before, has passed them.
    closed = {(r["hour_start"], r["event_name"]): (r["events"], r["users"], r["revenue"])
              for r in spark.read.parquet(folder["hours"]).collect()}
    late = {150, 300}
    passed = range(0, 449 - 5 * 24)
    start = dt.datetime(2026, 3, 1)
    assert {k for k, _ in closed} >= {start + dt.timedelta(hours=h) for h in passed}
    for h in passed:
        at = start + dt.timedelta(hours=h)
        assert closed[at, "purchase"] == (1, 1, 2.5)
        assert closed[at, "login"] == (3 if h + 1 in late else 2, 2, 0.0)
