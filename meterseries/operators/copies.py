"""Find flows that are copies of each other although their node ids were changed.

Two flows are copies if one becomes the other by renaming ids.  Every flow
gets a signature that doesn't depend on its ids, so copies are found by
equality, whatever their number.

The signature comes from colour refinement.  A node's colour starts from what
its entries say, and takes in the colours of its predecessors, by position,
and of the nodes that use it, until no more nodes can be told apart.  Nodes
with a colour of their own are settled.  The others fall into parts that are
linked among themselves, and each part gets a signature by itself: one of its
equal nodes is marked, and the colours are refined again.  The smallest
signature over all choices of that node counts.
"""

from __future__ import annotations

import hashlib
import sys
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterseries.operators.flows import KINDS

ENTRIES = "array<struct<kind:string,node_id:string,type:string,entity_id:string,pre:array<string>>>"


def _digest(*parts) -> str:
    return hashlib.blake2b(repr(parts).encode("utf-8", "surrogatepass"), digest_size=16).hexdigest()


class _Links:
    """Predecessor links of a flow; each has a label: the kind of entry and the position in its list."""

    def __init__(self, entries: list[dict]):
        self.back, self.on, said = defaultdict(list), defaultdict(list), defaultdict(list)
        for e in entries:
            pre = e["pre"] or []
            said[e["node_id"]].append((e["kind"], e["type"], e["entity_id"], len(pre)))
            for place, source in enumerate(pre):
                said[source]  # an id that is no node still is one to match
                self.back[e["node_id"]].append(((e["kind"], place), source))
                self.on[source].append(((e["kind"], place), e["node_id"]))
        self.colours = {node: _digest(sorted(map(repr, what))) for node, what in said.items()}

    def refined(self, colours: dict[str, str]) -> tuple[int, dict[str, str]]:
        """Colours after as many rounds as still tell more nodes apart, and the number of rounds."""
        rounds, classes = 0, 0
        while len(set(colours.values())) > classes:
            rounds, classes = rounds + 1, len(set(colours.values()))
            colours = {node: _digest(colour, *(sorted((label, colours[other]) for label, other in links[node] if other in colours)
                                               for links in (self.back, self.on)))
                       for node, colour in colours.items()}
        return rounds, colours

    def parts(self, nodes: set[str]) -> list[set[str]]:
        """The nodes in groups without links between them."""
        found, left = [], set(nodes)
        while left:
            part, waiting = set(), [left.pop()]
            while waiting:
                node = waiting.pop()
                part.add(node)
                near = {other for links in (self.back, self.on) for _, other in links[node]} & left
                left -= near
                waiting.extend(near)
            found.append(part)
        return found

    def signature(self, colours: dict[str, str]) -> str:
        rounds, colours = self.refined(colours)
        times = Counter(colours.values())
        inner = []
        for part in self.parts({node for node, colour in colours.items() if times[colour] > 1}):
            own = {node: colours[node] for node in part}
            equal = sorted(colour for colour, n in Counter(own.values()).items() if n > 1)
            if equal:
                chosen = [node for node, colour in own.items() if colour == equal[0]]
                inner.append(min(self.signature(own | {node: _digest("marked", equal[0])}) for node in chosen))
            else:
                inner.append(_digest(sorted(self.refined(own)[1].values())))
        return _digest(rounds, sorted(colours.values()), sorted(inner))


def flow_signature(entries: list[dict]) -> str:
    """A text that two flows share exactly if renaming ids makes them equal."""
    links = _Links(entries)
    return links.signature(links.colours)


def _signatures(flows: pa.Array) -> pa.Array:
    return pa.array([flow_signature(entries) for entries in flows.to_pylist()], pa.string())


def flow_copies(latest: DataFrame) -> DataFrame:
    """Groups of copied flows: ``context_id, copy_group, n_flows``.

    Flows match if their ids can be paired so that paired ids are entries of
    the same kinds, with equal type, entity and predecessors in order.
    ``copy_group`` is the smallest context of the group, itself included.
    """
    entries = F.concat(*[F.coalesce(F.transform(F.map_entries(F.col("flow.body")[kind]), lambda e: F.struct(
        F.lit(kind).alias("kind"), e["key"].alias("node_id"), e["value"]["type"].alias("type"),
        e["value"]["entity"]["id"].alias("entity_id"), e["value"]["pre"].alias("pre"))), F.array().cast(ENTRIES)) for kind in KINDS])
    # Ship this module's helpers to executors by value, so they need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    signed = latest.select("context_id", F.arrow_udf(_signatures, "string")(entries).alias("signature"))
    groups = signed.groupBy("signature").agg(F.min("context_id").alias("copy_group"), F.count(F.lit(1)).alias("n_flows"))
    return signed.join(groups, "signature").select("context_id", "copy_group", "n_flows")
