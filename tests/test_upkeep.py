"""Legislators under many spellings, and a stored graph brought up to date."""

from __future__ import annotations

import collections
import random
import re

from graphloom.plans import identities, sync
from graphloom.sinks.published import PublishedTables
from graphloom.sources.bills import BILL_SCHEMA
from tests.conftest import rows_of

UPDATES = ("update_id bigint, bill_id string, received_at timestamp, updated_at string, official_title string, "
           "bill_type string, number string, introduced_at string, status string, status_at string")


def record(bill_id, congress="109", updated_at="2024-01-01T00:00:00Z", title="t", sponsor=None, subjects=None, cosponsors=None):
    return (bill_id, congress, title, updated_at, None, None, sponsor and (None, sponsor[2], sponsor[0], sponsor[1], None, None),
            subjects, cosponsors and [(*c, None) for c in cosponsors], "hr", "1", None, "REFERRED", None)


def test_identities_equal_brute_force(spark, tmp_path):
    """Made-up spellings that chain by name and by thomas_id, with no-break spaces and blank ids."""
    draw = random.Random(11)
    names = ["Ada, B.", "ada,  b.", "ADA, B.", " Ada, B.", "Éve, C.", "éve, C.", "Eve, C.", "Zoe, D.", "zoe, d."]
    bills = []
    for i in range(120):
        thomas_id = draw.choice([None, "", " ", " ", *"0123"]) if draw.random() < 0.2 else None
        bills.append(record(f"b{draw.randrange(60)}", sponsor=(draw.choice(names) + draw.choice(["", "x", "y", "z"]), "NY", thomas_id),
                            cosponsors=[(draw.choice(names), draw.choice(["NY", "ny", None])) for _ in range(draw.randrange(3))]))
    seen, groups = collections.defaultdict(set), collections.defaultdict(set)
    for b in bills:
        for name, state, thomas_id in [(b[6][2], b[6][3], b[6][1])] + [(c[0], c[1], None) for c in b[8] or []]:
            if state is not None:
                key = f"{name} {state}"
                seen[key].add(b[0])
                groups["name", re.sub(r"\s+", " ", key.lower()).strip()].add(key)
                if thomas_id and thomas_id.strip():
                    groups["id", thomas_id].add(key)
    person = {key: {key} for key in seen}
    for group in groups.values():
        merged = set().union(*[person[key] for key in group])
        for key in merged:
            person[key] = merged
    expected = {key: (min(person[key], key=lambda k: (-len(seen[k]), k)), len(set().union(*[seen[k] for k in person[key]])))
                for key in seen}
    got = identities.legislator_identities(spark.createDataFrame(bills, BILL_SCHEMA), str(tmp_path)).collect()
    assert {r.person_key: (r.legislator, r.n_bills) for r in got} == expected and len(got) == len(expected)
    assert len({id(group) for group in person.values()}) > 2


def random_records(draw, bills):
    people = [("A", "NY", None), ("B", "NY", None), ("", "", None), ("C", None, None), None]
    return [record(draw.choice(bills), draw.choice(["108", "109", None, ""]), f"2024-01-0{draw.randint(1, 9)}T00:00:00Z", draw.choice("tuv"),
                   draw.choice(people), draw.choices(["s1", "s2", "s3", "", None], k=draw.randrange(3)),
                   [p[:2] for p in draw.choices(people[:4], k=draw.randrange(3))]) for _ in range(len(bills))]


def test_sync_turns_the_old_graph_into_the_new_one(spark, tmp_path):
    """Random deliveries, messages and withdrawals, made up for the test, against a full build."""
    draw = random.Random(4)
    for trial in range(2):
        frame = lambda rows: spark.createDataFrame(rows, BILL_SCHEMA)
        old = frame(random_records(draw, [f"b{i}" for i in range(12)] + ["109"]))
        delivered = frame(random_records(draw, ["b1", "b2", "b3", "n1", "n2"]))
        updates = spark.createDataFrame(
            [(i, f"b{draw.randrange(14)}", None, f"2024-01-0{draw.randint(1, 9)}T12:00:00Z", "m", "hr", None, None, "PASSED", None)
             for i in range(5)], UPDATES)
        withdrawals = spark.createDataFrame(
            [(f"b{draw.randrange(12)}", draw.choice(["2024-01-05T00:00:00Z", "2025-01-01T00:00:00Z", "unknown", None])) for _ in range(6)],
            "bill_id string, withdrawn_at string")
        work = f"{tmp_path}/{trial}"
        current = sync.current_records(old, delivered, updates, withdrawals)
        changes = sync.graph_changes(old, current, delivered, updates, work)
        store, rebuilt = PublishedTables(spark, f"{work}/store"), PublishedTables(spark, f"{work}/rebuilt")
        sync.load_graph(store, old)
        messages = updates.join(current.select("bill_id").distinct(), "bill_id", "left_semi")
        sync.load_graph(rebuilt, current)
        properties, _ = sync.bill_updates_merge(current, messages)
        wanted_vertices = rows_of(rebuilt.read("vertices").where("label != 'bill'").select("name", "label", "title", "status")) + rows_of(
            properties.where("bill_id != ''").selectExpr("bill_id", "'bill'", "title", "status"))
        changes = changes.cache()
        kinds = {(r.kind, r.change) for r in changes.collect()}
        assert {("vertex", "update"), ("edge", "add"), ("edge", "remove")} <= kinds
        for _ in range(2):
            sync.apply_changes(store, changes)
            assert rows_of(store.read("vertices").select("name", "label", "title", "status")) == wanted_vertices
            assert rows_of(store.read("edges").select(*sync.EDGE)) == rows_of(rebuilt.read("edges").select(*sync.EDGE))


def test_elements_are_distinct_and_never_shuffled_whole(spark):
    records = spark.createDataFrame(random_records(random.Random(2), [f"b{i}" for i in range(20)]), BILL_SCHEMA)
    elements = sync.graph_elements(records.unionByName(records))
    assert rows_of(elements) == rows_of(sync.graph_elements(records).distinct())
    shuffles = re.findall(r"hashpartitioning\(([^)]*)\)", elements._jdf.queryExecution().executedPlan().toString())
    assert shuffles and not any("dst_name" in keys for keys in shuffles)
