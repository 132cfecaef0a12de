"""Change-feed analyses against plain-Python versions, with small time buckets so the
cross-bucket steps are exercised."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from graphloom.plans.feed import bill_status_history, late_updates

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 1, 1, tzinfo=UTC)


def _feed(seed: int):
    """Random change messages made up for the test: one hot bill, repeats, bad timestamps."""
    rng = random.Random(seed)
    rows = []
    for uid in range(1, 160):
        bill = "hot" if rng.random() < 0.6 else rng.choice(["b1", "b2", "b3"])
        event = BASE + dt.timedelta(seconds=rng.randrange(0, 4 * 3600))
        received = event + dt.timedelta(seconds=rng.randrange(0, 3 * 3600))
        updated = event.strftime("%Y-%m-%dT%H:%M:%S") + rng.choice(["Z", "+00:00", "-00:00"])
        if rng.random() < 0.08:
            updated = rng.choice(["", None, "not a date", event.strftime("%Y-%m-%d")])
        status = rng.choice(["A", "B", "C", None])
        row = (uid, bill, received.replace(tzinfo=None), updated, "t", "hr", "1", "d", status, "s")
        rows.append(row)
        if rng.random() < 0.1:
            rows.append(row)
    return rows


def _instant(text):
    if not text or len(text) < 20:
        return None
    try:
        return dt.datetime.strptime(text.replace("Z", "+00:00"), "%Y-%m-%dT%H:%M:%S%z")
    except ValueError:
        return None


def _messages(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r[0], r)
    return [r for r in seen.values() if _instant(r[3]) is not None]


SCHEMA = ("update_id bigint, bill_id string, received_at timestamp_ntz, updated_at string, official_title string, "
          "bill_type string, number string, introduced_at string, status string, status_at string")


def _frame(spark, rows):
    from pyspark.sql import functions as F
    return spark.createDataFrame(rows, SCHEMA).withColumn("received_at", F.col("received_at").cast("timestamp"))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_late_updates_brute_force(spark, seed):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = _feed(seed)
    msgs = _messages(rows)
    expected = {}
    for m in msgs:
        newer = [o[2] for o in msgs if o[1] == m[1] and _instant(o[3]) > _instant(m[3]) and o[2] < m[2]]
        if newer:
            expected[m[0]] = int((m[2] - min(newer)).total_seconds())
    for bucket in (60, 900, 3600):
        got = {r["update_id"]: r["lag_seconds"] for r in late_updates(_frame(spark, rows), bucket).collect()}
        assert got == expected


@pytest.mark.parametrize("seed", [4, 5])
def test_status_history_brute_force(spark, seed):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = _feed(seed)
    msgs = [m for m in _messages(rows) if m[8] is not None]
    expected = set()
    for bill in {m[1] for m in msgs}:
        ordered = sorted((m for m in msgs if m[1] == bill), key=lambda m: (_instant(m[3]), m[0]))
        seq, prev = 0, None
        for m in ordered:
            if prev is None or m[8] != prev:
                seq += 1
                expected.add((bill, seq, m[8], m[0]))
            prev = m[8]
    for bucket in (60, 3600):
        got = {(r["bill_id"], r["seq"], r["status"], r["update_id"])
               for r in bill_status_history(_frame(spark, rows), bucket).collect()}
        assert got == expected
