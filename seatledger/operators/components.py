"""Connected components by randomized contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.operators.lookups import lookup
from seatledger.scratch import materialize_with_count, materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` of the undirected edges (`a`, `b`) with a `component`.

    The label is one of the component's nodes. Each iteration maps every node to the lowest-hash
    node among itself and its neighbours, then drops the resulting self-loops. The graph shrinks by
    a constant factor in expectation, so even a long chain takes O(log n) iterations, and fully
    contracted components need no further work.
    """
    edges = materialize(edges.select("a", "b"))
    mappings = []
    for seed in count():
        mappings.append(materialize(_choose_neighbours(edges, seed)))
        contracted, num_edges = materialize_with_count(
            _contract_edges(edges, mappings[-1])
        )
        release(edges)
        edges = contracted
        if not num_edges:
            break

    labels = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        labels = lookup(
            mapping, labels.toDF("component", "final"), ["component"]
        ).select("node", F.coalesce("final", "component").alias("component"))
    labels = materialize(labels)
    release(edges, *mappings)
    return labels


def _choose_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hashes = {name: F.xxhash64(F.lit(seed), name) for name in ("a", "b", "offer")}
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hashes["a"] <= hashes["b"], F.col("a"))
        .otherwise(F.col("b"))
        .alias("offer"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", hashes["offer"]).alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup(
            edges, mapping.toDF(endpoint, f"new_{endpoint}"), [endpoint], "inner"
        )
    return (
        edges.filter(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )
