"""The bill graph: congresses, subjects, bills, sponsors and cosponsors as a property graph.

Plan, for any input size:

1. read the records once; unnest subjects (staged) and cosponsors;
2. collect distinct node keys and number them densely (staged dictionary);
3. count each fact per bill (``n``) so repeated deliveries travel as one row;
4. resolve both endpoints of every fact against the dictionary - by key alone by default
   (every node sharing the key), or by key and node type (``resolve="typed"``);
5. keep candidates whose two endpoints are vertices, then expand ``n`` into repeated edges
   (or drop repeats with ``dedupe``).

Small-vocabulary keys (congress, subject, person) use a size-checked broadcast of the
dictionary rows they need, so the hottest key never sits in one join task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.functions.keys import concat_key, is_created_key
from graphloom.operators.flatten import flatten_records, flatten_values
from graphloom.operators.lookup import (
    DEFAULT_BROADCAST_BYTES,
    DEFAULT_BROADCAST_ROWS,
    ROW_BYTES,
    attach_nodes,
    domain_lookup,
    expand_repeats,
    lookup_rows_bound,
)
from graphloom.plans.dictionary import extend_dictionary
from graphloom.operators.nodes import (
    create_nodes,
    node_dictionary,
    node_keys,
    update_node_properties,
    vertices as build_vertices,
)

EDGE_COLUMNS = ("src", "src_name", "src_label", "dst", "dst_name", "dst_label", "relationship")
RELATIONSHIPS = ("subject_of", "sponsor_of", "cosponsor_of", "member_of")

# Endpoint node types when matching on key and type: (source types, target types).
TYPED_ENDPOINTS = {
    "subject_of": (("bill",), ("subject",)),
    "sponsor_of": (("sponsor",), ("bill",)),
    "cosponsor_of": (("MemberOfCongress",), ("bill",)),
    "member_of_sponsor": (("sponsor",), ("congress",)),
    "member_of_cosponsor": (("MemberOfCongress",), ("congress",)),
}


def _types(resolve: str, edge: str, end: int):
    if resolve == "key":
        return None
    if resolve == "typed":
        return TYPED_ENDPOINTS[edge][end]
    raise ValueError(f"resolve must be 'key' or 'typed', not {resolve!r}")


def subject_facts(subjects: DataFrame) -> DataFrame:
    """``bill_id, subject, n``: how often each record set lists each non-null subject."""
    return (subjects.where(F.col("key_value").isNotNull())
            .groupBy("bill_id", F.col("key_value").alias("subject")).agg(F.count(F.lit(1)).alias("n")))


def sponsor_facts(bills: DataFrame, with_district: bool = False) -> DataFrame:
    """``bill_id, person_key[, sponsor_district], n`` over records with a sponsor key."""
    cols = [F.col("bill_id"), concat_key("sponsor.name", "sponsor.state").alias("person_key")]
    if with_district:
        cols.append(F.col("sponsor.district").alias("sponsor_district"))
    facts = bills.select(*cols).where(F.col("person_key").isNotNull())
    keys = [c for c in facts.columns]
    return facts.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def cosponsor_facts(cosponsors: DataFrame) -> DataFrame:
    """``bill_id, person_key, n`` over cosponsor elements with a person key."""
    return (cosponsors.where(F.col("key_value").isNotNull())
            .groupBy("bill_id", F.col("key_value").alias("person_key")).agg(F.count(F.lit(1)).alias("n")))


def congress_facts(bills: DataFrame) -> DataFrame:
    """``bill_id, congress, n`` over records with a congress."""
    return (bills.where(F.col("congress").isNotNull())
            .groupBy("bill_id", "congress").agg(F.count(F.lit(1)).alias("n")))


def bridge_facts(bills: DataFrame, people: DataFrame) -> DataFrame:
    """Relate congress and people through the bill: ``congress, bill_id, person_key..., n``.

    Both sides are counted per bill first, so the join on bill_id multiplies counts
    (k records on each side give k*k) instead of rows.
    """
    congresses = congress_facts(bills).withColumnRenamed("n", "n_congress")
    joined = congresses.join(people.withColumnRenamed("n", "n_person"), "bill_id")
    return joined.withColumn("n", F.col("n_congress") * F.col("n_person")).drop("n_congress", "n_person")


def _candidates(resolved: DataFrame, relationship: str) -> DataFrame:
    """Candidate edges, still keyed by the bill whose facts produced them."""
    return resolved.select("bill_id", "src", "src_name", "src_label", "dst", "dst_name", "dst_label",
                           F.lit(relationship).alias("relationship"), "n")


# Node types whose keys a small-vocabulary fact looks up.
DOMAINS = {
    "congress": ("congress",),
    "subject": ("subject",),
    "person": ("sponsor", "MemberOfCongress"),
}


class Lookups:
    """Dictionary lookups for each fact key, resolved by key alone or by key and type.

    Small-vocabulary lookups (congress, subject, person) are narrowed to the dictionary
    rows their keys can match and broadcast when a bound from the per-type key counts
    and key lengths (one small aggregate over the staged dictionary) is within
    ``broadcast_rows`` and ``broadcast_bytes``.
    """

    def __init__(self, dictionary: DataFrame, resolve: str = "key",
                 broadcast_rows: int = DEFAULT_BROADCAST_ROWS, broadcast_bytes: int = DEFAULT_BROADCAST_BYTES):
        if resolve not in ("key", "typed"):
            raise ValueError(f"resolve must be 'key' or 'typed', not {resolve!r}")
        self.dictionary = dictionary
        self.resolve = resolve
        size = F.coalesce(F.octet_length("key_value"), F.lit(0)) + ROW_BYTES
        counts = dictionary.groupBy("node_type").agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("bytes")).collect()
        self.type_counts = {r["node_type"]: r["n"] for r in counts}
        self.type_bytes = {r["node_type"]: r["bytes"] for r in counts}
        self.broadcast_rows, self.broadcast_bytes = broadcast_rows, broadcast_bytes

    def attach(self, facts: DataFrame, key_col: str, prefix: str, edge: str, end: int,
               domain: str | None = None) -> DataFrame:
        types = _types(self.resolve, edge, end)
        table, small = self.dictionary, False
        if domain is not None:
            domain_types = DOMAINS[domain]
            if types is None:
                table = domain_lookup(self.dictionary, domain_types)
                rows, size = (lookup_rows_bound(x, domain_types) for x in (self.type_counts, self.type_bytes))
            else:
                rows, size = (sum(x.get(t, 0) for t in types) for x in (self.type_counts, self.type_bytes))
            small = rows <= self.broadcast_rows and size <= self.broadcast_bytes
        return attach_nodes(facts, key_col, table, prefix, node_types=types, broadcast=small)


def subject_of_candidates(subjects: DataFrame, lookups: Lookups) -> DataFrame:
    facts = subject_facts(subjects)
    r = lookups.attach(facts, "bill_id", "src", "subject_of", 0)
    r = lookups.attach(r, "subject", "dst", "subject_of", 1, domain="subject")
    return _candidates(r, "subject_of")


def sponsor_of_candidates(bills: DataFrame, lookups: Lookups) -> DataFrame:
    facts = sponsor_facts(bills)
    r = lookups.attach(facts, "bill_id", "dst", "sponsor_of", 1)
    r = lookups.attach(r, "person_key", "src", "sponsor_of", 0, domain="person")
    return _candidates(r, "sponsor_of")


def cosponsor_of_candidates(cosponsors: DataFrame, lookups: Lookups) -> DataFrame:
    facts = cosponsor_facts(cosponsors)
    r = lookups.attach(facts, "bill_id", "dst", "cosponsor_of", 1)
    r = lookups.attach(r, "person_key", "src", "cosponsor_of", 0, domain="person")
    return _candidates(r, "cosponsor_of")


def member_of_candidates(bills: DataFrame, people: DataFrame, lookups: Lookups, edge: str) -> DataFrame:
    facts = bridge_facts(bills, people)
    r = lookups.attach(facts, "person_key", "src", edge, 0, domain="person")
    r = lookups.attach(r, "congress", "dst", edge, 1, domain="congress")
    return _candidates(r, "member_of")


def with_edge_status(candidates: DataFrame) -> DataFrame:
    """Add ``node_created``: 1 when the source id is neither null nor 0 and both ends are
    vertices.  Endpoints come from the dictionary, so an end is a vertex exactly when its
    key creates a node (non-null, non-empty)."""
    ok = (F.col("src").isNotNull() & (F.col("src") != 0)
          & is_created_key("src_name") & is_created_key("dst_name"))
    return candidates.withColumn("node_created", ok.cast("int"))


def candidates_for(bills: DataFrame, subjects: DataFrame, cosponsors: DataFrame, dictionary: DataFrame,
                   resolve: str = "key", lookups: Lookups | None = None) -> DataFrame:
    """All candidate edges of ``bills`` against ``dictionary``: ``bill_id``, endpoints,
    ``relationship``, ``edge_kind`` (the producing fact), repeat count ``n``, ``node_created``."""
    lookups = lookups or Lookups(dictionary, resolve)
    parts = {
        "subject_of": subject_of_candidates(subjects, lookups),
        "sponsor_of": sponsor_of_candidates(bills, lookups),
        "cosponsor_of": cosponsor_of_candidates(cosponsors, lookups),
        "member_of_sponsor": member_of_candidates(bills, sponsor_facts(bills), lookups, "member_of_sponsor"),
        "member_of_cosponsor": member_of_candidates(bills, cosponsor_facts(cosponsors), lookups,
                                                    "member_of_cosponsor"),
    }
    tagged = [c.withColumn("edge_kind", F.lit(kind)) for kind, c in parts.items()]
    return with_edge_status(reduce(DataFrame.unionByName, tagged))


def counted_edges_of(candidates: DataFrame, dedupe: bool = False) -> DataFrame:
    """Created edges with repeat counts ``n`` (1 per distinct edge when ``dedupe``).

    Facts are counted per bill, so only memberships, which leave the bill out, can be in several rows.
    """
    created = candidates.where(F.col("node_created") == 1)
    if dedupe:
        member = F.col("relationship") == "member_of"
        one = F.lit(1).cast("bigint").alias("n")
        return (created.where(~member).select(*EDGE_COLUMNS, one)
                .unionByName(created.where(member).groupBy(*EDGE_COLUMNS).agg(one)))
    return created.select(*EDGE_COLUMNS, "n")


@dataclass
class BillGraph:
    """Lazily built tables of one bill graph.

    ``bills`` are records in the declared schema; ``stage_dir`` is a folder on shared
    storage for the staged subject list and dictionary.  With ``prior_dictionary`` (an
    earlier load's dictionary as scanned tab-separated rows) known keys keep their old
    ids and new keys get ids after the largest old one, so a reload does not shift ids.
    """

    bills: DataFrame
    stage_dir: str
    resolve: str = "key"
    dedupe: bool = False
    prior_dictionary: DataFrame | None = None

    @property
    def run_dir(self) -> str:
        """The folder holding ``stage_dir``, where a job writes its final tables."""
        return self.stage_dir.rstrip("/").rsplit("/", 1)[0]

    @cached_property
    def subjects(self) -> DataFrame:
        path = f"{self.stage_dir}/subjects"
        flatten_values(self.bills).write.mode("overwrite").parquet(path)
        return self.bills.sparkSession.read.parquet(path)

    @cached_property
    def cosponsors(self) -> DataFrame:
        return flatten_records(self.bills)

    @cached_property
    def merged_dictionary(self) -> DataFrame:
        """The earlier dictionary with the current keys added, stale entries included."""
        return extend_dictionary(self.prior_dictionary, node_keys(self.bills, self.subjects),
                                 f"{self.stage_dir}/dictionary_merge")

    @cached_property
    def dictionary(self) -> DataFrame:
        path = f"{self.stage_dir}/dictionary"
        if self.prior_dictionary is not None:
            current = self.merged_dictionary.where(F.col("origin") != "stale")
            numbered = current.select("key_value", "node_id", "node_type")
        else:
            numbered = node_dictionary(node_keys(self.bills, self.subjects), stage_path=f"{self.stage_dir}/dictionary_ranked")
        numbered.write.mode("overwrite").parquet(path)
        return self.bills.sparkSession.read.parquet(path)

    @cached_property
    def nodes(self) -> DataFrame:
        return create_nodes(self.dictionary)

    @cached_property
    def properties(self) -> DataFrame:
        return update_node_properties(self.dictionary, self.bills)

    @cached_property
    def vertices(self) -> DataFrame:
        return build_vertices(self.nodes, self.properties)

    @cached_property
    def lookups(self) -> Lookups:
        return Lookups(self.dictionary, self.resolve)

    @cached_property
    def candidates(self) -> DataFrame:
        """All candidate edges with ``edge_kind`` (which fact produced them), counts and status."""
        return candidates_for(self.bills, self.subjects, self.cosponsors, self.dictionary, self.resolve,
                              self.lookups)

    @cached_property
    def counted_edges(self) -> DataFrame:
        """Created edges with their repeat count ``n`` (1 for every edge when deduplicated)."""
        return counted_edges_of(self.candidates, self.dedupe)

    @cached_property
    def edges(self) -> DataFrame:
        """One row per edge; parallel edges repeat unless ``dedupe``."""
        edges = self.counted_edges.select(*EDGE_COLUMNS, "n")
        return edges.drop("n") if self.dedupe else expand_repeats(edges)
