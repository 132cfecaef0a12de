"""From raw lines to a loaded graph: reruns, stops, ids kept from run to run."""

from __future__ import annotations

import json

import pytest

from graphloom.__main__ import main
from graphloom.plans import feed_job
from graphloom.plans.job import AUDIT_TABLES
from graphloom.sinks.published import PublishedTables
from tests.conftest import rows_of
from tests.test_graph_fixtures import BASE


@pytest.fixture()
def feed(tmp_path):
    """A feed of good and bad lines, and the arguments of a run over it."""
    lines = tmp_path / "feed.txt"
    lines.write_text("\n".join([json.dumps(r) for r in BASE] + ["{not json", "[]"]), encoding="utf-8")
    return lines, ["load", "--input", str(lines), "--output", str(tmp_path / "out"), "--store", str(tmp_path / "store")]


def test_load_and_load_again(spark, tmp_path, feed):
    lines, command = feed
    earlier = tmp_path / "earlier.tsv"
    earlier.write_text("109\t40\tcongress\nretired\t90\tsubject\nbroken\t\tbill\n", encoding="utf-8")
    main([*command, "--earlier", str(earlier), "--earlier-format", "tsv"])
    first = rows_of(feed_job.stored_edges(spark, str(tmp_path / "store")))
    assert sum(first.values()) == 21
    out = PublishedTables(spark, str(tmp_path / "out"))
    assert sorted(r.reason for r in out.read("quarantine").collect()) == ["not_json", "not_object"]
    names = {(r.key_value, r.node_type): (r.node_id, r.origin) for r in out.read("dictionary").collect()}
    assert names["retired", "subject"] == (90, "stale") and min(i for i, o in names.values() if o == "new") == 91
    stored = {r.name: r.id for r in PublishedTables(spark, str(tmp_path / "store")).read("vertices").collect()}
    assert "retired" not in stored and len(stored) <= 12
    assert not (tmp_path / out.current() / "stage").exists()
    assert all((tmp_path / out.current() / "logs" / name).is_dir() for name in AUDIT_TABLES)

    main([*command, "--earlier", str(tmp_path / "out")])
    assert rows_of(feed_job.stored_edges(spark, str(tmp_path / "store"))) == first
    bill = dict(BASE[0], bill_id="new1-109", subjects=["A new subject\twith a tab"])
    lines.write_text(lines.read_text(encoding="utf-8") + "\n" + json.dumps(bill), encoding="utf-8")
    main([*command, "--earlier", str(tmp_path / "out")])
    now = {(r.key_value, r.node_type): r.node_id for r in out.read("dictionary").collect()}
    assert {k: now[k] for k in names} == {k: i for k, (i, _) in names.items()} and len(now) > len(names)
    main([*command, "--earlier", str(tmp_path / "out")])
    assert {(r.key_value, r.node_type): r.node_id for r in out.read("dictionary").collect()} == now


def test_a_stopped_run_leaves_the_loaded_graph(spark, tmp_path, feed, monkeypatch):
    _, command = feed
    main(command)
    before = rows_of(feed_job.stored_edges(spark, str(tmp_path / "store"))), PublishedTables(spark, str(tmp_path / "out")).current()

    def stop(*_):
        raise RuntimeError("stopped before the edges")

    monkeypatch.setattr(feed_job, "counted_edges_of", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        main(command)
    after = rows_of(feed_job.stored_edges(spark, str(tmp_path / "store"))), PublishedTables(spark, str(tmp_path / "out")).current()
    assert after == before
