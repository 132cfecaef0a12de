"""Streaming jobs: results after a stop and resume equal the batch definition."""

from __future__ import annotations

import collections
import datetime as dt
import os

from graphloom.sources.bills import BILL_COLUMNS
from graphloom.sources import json_lines
from graphloom.plans.bill_graph import BillGraph
from graphloom.session import new_run_dir
from graphloom.streaming import feed
from graphloom.streaming.graph_stream import LINE_SCHEMA, GraphStream, read_line_stream

UTC = dt.timezone.utc


def _msg(uid, bill, received, updated, status, title="t"):
    return (uid, bill, dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(minutes=received), updated, title,
            "hr", "1", "2023-01-01", status, "2024-01-01")


# Change messages made up for the test: a repeated delivery (id 2), a late older change
# (id 4 arrives after id 3 but happened before it), an invalid timestamp and a null status.
FIRST = [_msg(1, "a", 0, "2024-01-01T10:00:00Z", "REFERRED"),
         _msg(2, "a", 1, "2024-01-02T10:00:00+00:00", "REPORTED"),
         _msg(3, "b", 2, "2024-01-05T10:00:00-04:00", "PASSED")]
SECOND = [_msg(2, "a", 1, "2024-01-02T10:00:00+00:00", "REPORTED"),
          _msg(4, "b", 30, "2024-01-03T23:30:00-04:00", "REFERRED", title="older"),
          _msg(5, "c", 31, "not a date", "ENACTED"),
          _msg(6, "c", 32, "2024-01-04T00:00:00Z", None)]


def _deliver(spark, inbox, rows, name):
    df = spark.createDataFrame(rows, feed.UPDATE_SCHEMA)
    df.coalesce(1).write.parquet(os.path.join(inbox, name))


def _run_twice(spark, tmp_path, start):
    inbox = str(tmp_path / "inbox")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _deliver(spark, inbox + "/p1", FIRST, "a")
    start(feed.read_update_stream(spark, inbox + "/p1/a"), out, ckpt).awaitTermination()
    # The same source folder receives the second delivery; the job resumes from its checkpoint.
    _deliver(spark, inbox + "/p1", SECOND, "b")
    for f in os.listdir(inbox + "/p1/b"):
        if not f.endswith(".parquet") or f.startswith("."):
            continue
        os.replace(os.path.join(inbox, "p1", "b", f), os.path.join(inbox, "p1", "a", "second-" + f))
    start(feed.read_update_stream(spark, inbox + "/p1/a"), out, ckpt).awaitTermination()
    return out


def test_dedup_stream(spark, tmp_path):
    out = _run_twice(spark, tmp_path, lambda s, o, c: feed.dedup_update_feed(s, o, c))
    got = sorted(r["update_id"] for r in feed.read_deduped_feed(spark, out).collect())
    assert got == [1, 2, 3, 4, 5, 6]


def test_bill_state_stream_keeps_newest(spark, tmp_path):
    out = _run_twice(spark, tmp_path, lambda s, o, c: feed.bill_state(s, o, c))
    state = {r["bill_id"]: (r["status"], r["title"]) for r in feed.read_bill_state(spark, out).collect()}
    assert state == {"a": ("REPORTED", "t"), "b": ("PASSED", "t"), "c": (None, "t")}


def test_status_counts_include_late_messages(spark, tmp_path):
    out = _run_twice(spark, tmp_path, lambda s, o, c: feed.status_counts(s, o, c))
    got = {(r["window_start"].replace(tzinfo=None), r["status"]): r["n"]
           for r in feed.read_status_counts(spark, out).collect()}
    assert got == {(dt.datetime(2024, 1, 1), "REFERRED"): 1, (dt.datetime(2024, 1, 2), "REPORTED"): 1,
                   (dt.datetime(2024, 1, 5), "PASSED"): 1, (dt.datetime(2024, 1, 4), "REFERRED"): 1,
                   (dt.datetime(2024, 1, 4), None): 1}


def test_graph_stream_equals_batch_graph(spark, data_root, tmp_path):
    """Five batches with a snapshot after every second, and a stop halfway."""
    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "bill_json_lines.parquet")).cache()
    inbox, stream, first_ids = str(tmp_path / "lines"), GraphStream(new_run_dir(spark, "graph_stream"), snapshot_every=2), None
    for part in (range(3), range(3, 5)):
        for n in part:
            lines.where(f"pmod(line_id, 5) = {n}").coalesce(1).write.mode("append").parquet(inbox)
        stream.start(read_line_stream(spark, inbox), str(tmp_path / "ckpt")).awaitTermination()
        first_ids = first_ids or {(r.name, r.label): r.id for r in stream.vertices(spark).collect()}
    last_ids = {(r.name, r.label): r.id for r in stream.vertices(spark).collect()}
    assert {k: last_ids[k] for k in first_ids} == first_ids and len(set(last_ids.values())) == len(last_ids)
    _equals_batch_graph(spark, lines, stream)


def test_a_batch_reads_a_bounded_number_of_folders(spark, tmp_path):
    """A bill a batch: each batch reads the last snapshot and fewer than two batches."""
    stream = GraphStream(str(tmp_path / "graph"), snapshot_every=2)
    for n in range(5):
        line = '{"bill_id": "hr%d-109", "congress": "109", "subjects": ["s%d"]}' % (n % 4, n)
        stream.process(spark.createDataFrame([(n, "f", line)], LINE_SCHEMA), n)
        for table in stream.TABLES:
            folders = {os.path.dirname(f) for f in stream._read(spark, table, n).inputFiles()}
            assert len(folders) <= 2
    assert stream.edges(spark).where("relationship = 'subject_of'").count() == 5


def _equals_batch_graph(spark, lines, stream):
    got = collections.Counter(tuple(r) for r in stream.edges(spark).collect())
    accepted, _ = json_lines.ingest(lines)
    g = BillGraph(accepted.select(*BILL_COLUMNS), new_run_dir(spark, "graph_stream") + "/s")
    expected = collections.Counter(tuple(r) for r in g.edges.select(
        "src_name", "src_label", "dst_name", "dst_label", "relationship").collect())
    assert got == expected
    ids_by_pair = collections.defaultdict(set)
    for r in stream.dictionary(spark).collect():
        ids_by_pair[(r["key_value"], r["node_type"])].add(r["node_id"])
    assert all(len(v) == 1 for v in ids_by_pair.values())
    props = ["name", "label", "title", "updateDate", "billType", "billNumber", "introducedAt", "status", "statusDate"]
    streamed = collections.Counter(tuple(r) for r in stream.vertices(spark).select(*props).collect())
    assert streamed == collections.Counter(tuple(r) for r in g.vertices.select(*props).collect())


def test_standing_bills_in_any_order(spark, tmp_path):
    """Messages and notices made up for the test: b is withdrawn, a and c change after their notices."""
    notices = [(1, "a", None, "2024-01-02T09:00:00Z"), (2, "b", None, "2024-01-06T00:00:00Z"), (2, "b", None, "2024-01-06T00:00:00Z"),
               (3, "c", None, "someday"), (4, "d", None, "2024-01-06T00:00:00Z")]
    for order in ("updates", "notices"):
        feeds = {"updates": (FIRST + SECOND, feed.UPDATE_SCHEMA), "notices": (notices, feed.WITHDRAWAL_SCHEMA)}
        root = f"{tmp_path}/{order}"
        for name, (rows, schema) in feeds.items():
            spark.createDataFrame(rows if name == order else [], schema).write.parquet(f"{root}/{name}")

        def run():
            feed.standing_bills(feed.read_update_stream(spark, f"{root}/updates"), feed.read_withdrawal_stream(spark, f"{root}/notices"),
                                f"{root}/out", f"{root}/ckpt").awaitTermination()

        run()
        for name, (rows, schema) in feeds.items():
            if name != order:
                spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{root}/{name}")
        run()
        assert {r.bill_id: r.status for r in feed.read_standing_bills(spark, f"{root}/out").collect()} == {"a": "REPORTED", "c": None}
