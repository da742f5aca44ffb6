"""Group near duplicates into connected components and select a representative for each."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.operators.components import connected_components
from seatledger.operators.lookups import lookup
from seatledger.scratch import materialize, release


def find_component_minimum(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """For each `node`, return the smallest `member` in its component, given `edges` (`a`, `b`)."""
    components = connected_components(edges)
    members = components.join(nodes.select("node", "member"), "node")
    min_members = members.groupBy("component").agg(F.min("member").alias("smallest"))
    labelled = lookup(nodes, lookup(components, min_members, ["component"]), ["node"])
    result = materialize(
        labelled.select("node", F.coalesce("smallest", "member").alias("smallest"))
    )
    release(components)
    return result


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on the (`left`, `right`) pairs of one batch and return each row's root."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
