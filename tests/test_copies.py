"""Copied flows: signatures against trying every way to pair the ids."""

from __future__ import annotations

import json
import random
from itertools import permutations

from meterseries.operators.copies import flow_copies, flow_signature
from meterseries.operators.flows import latest_flows


def ids_of(entries: list[dict]) -> list[str]:
    return sorted({e["node_id"] for e in entries} | {p for e in entries for p in e["pre"] or []})


def plain(entries: list[dict], names: dict[str, str]) -> list:
    return sorted([e["kind"], names[e["node_id"]], str(e["type"]), str(e["entity_id"]), [names[p] for p in e["pre"] or []]]
                  for e in entries)


def are_copies(a: list[dict], b: list[dict]) -> bool:
    own, other = ids_of(a), ids_of(b)
    target = plain(b, {i: i for i in other})
    return len(own) == len(other) and any(plain(a, dict(zip(own, p))) == target for p in permutations(other))


def random_flow(rng: random.Random) -> list[dict]:
    """A small flow with few types and entities, so that equal and nearly equal ones are common."""
    ids = [f"n{i}" for i in range(rng.randint(1, 5))]
    keys = {(rng.choice(["source", "operator", "operator"]), i) for i in ids if rng.random() < 0.9}
    return [{"kind": kind, "node_id": i, "type": rng.choice([None, "add"]), "entity_id": None,
             "pre": [rng.choice(ids) for _ in range(rng.choice([0, 1, 1, 2]))] or rng.choice([None, []])} for kind, i in sorted(keys)]


def test_signatures_are_equal_exactly_for_copies():
    rng = random.Random(11)
    flows = [random_flow(rng) for _ in range(220)]
    signatures = [flow_signature(f) for f in flows]
    equal = 0
    for i, a in enumerate(flows):
        for j, b in enumerate(flows[:i]):
            same = are_copies(a, b)
            equal += same
            assert (signatures[i] == signatures[j]) == same, (a, b)
    assert equal > 100


def ring(sizes: list[int]) -> list[dict]:
    """Rings of equal nodes: refinement alone can't tell one ring of six from two of three."""
    return [{"kind": "operator", "node_id": f"{k}-{i}", "type": "add", "entity_id": None, "pre": [f"{k}-{(i + 1) % n}"]}
            for k, n in enumerate(sizes) for i in range(n)]


def test_equal_nodes_are_told_apart_by_their_rings():
    assert flow_signature(ring([6])) != flow_signature(ring([3, 3]))
    assert flow_signature(ring([3, 5])) == flow_signature(ring([5, 3]))
    many = [{"kind": "source", "node_id": f"s{i}", "type": None, "entity_id": "1", "pre": None} for i in range(200)]
    assert flow_signature(many) == flow_signature(many[::-1]) != flow_signature(many[1:])


def document(names: list[str], entity: str = "0001", title: str = "a") -> str:
    """A flow of one source, one operator and one sink, made up for the test."""
    source, operator, sink = names
    return json.dumps({"context": {"body": {
        "source": {source: {"id": source, "pre": [], "entity": {"id": entity, "name": title}, "outputs": []}},
        "operator": {operator: {"id": operator, "type": "operator/add", "pre": [source, "missing-" + source], "outputs": []}},
        "sink": {sink: {"id": sink, "pre": [operator]}}}}})


def test_groups_of_copied_flows(spark):
    rows = [("c", 1, document(["a", "b", "c"])), ("b", 1, document(["x", "y", "z"], title="other")),
            ("a", 2, document(["a", "b", "c"], entity="0002")), ("a", 1, document(["a", "b", "c"])), ("d", 1, '{"context": '),
            ("e", 1, '{"context": {}}'), ("f", 1, '{"context": {"body": {"sink": {}}}}')]
    docs = spark.createDataFrame(rows, "context_id string, lock long, doc string").selectExpr("*", "timestamp'2025-01-01' AS fetched_at")
    found = sorted(map(tuple, flow_copies(latest_flows(docs)).collect()))
    assert found == [("a", "a", 1), ("b", "b", 2), ("c", "b", 2), ("e", "e", 2), ("f", "e", 2)]
