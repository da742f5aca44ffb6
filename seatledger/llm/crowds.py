"""Exact link counts for vector components that are too dense for neighbour lists.

By the triangle inequality, vectors within half the threshold angle of a centre are all linked to
each other, so this core is counted without pairwise comparison. Only non-core vectors are compared
with the rest of their component. Likewise, an outside vector can link to a component only if it is
within the component's radius plus the threshold angle, so only those candidates are compared with
it. Comparisons run in bounded-size tiles that return counts and connecting links, never all pairs.
"""

import math
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.llm.batches import Columns, add_columns, map_groups
from seatledger.llm.neighbour_graph import paired_cosine_similarity, normalize_vectors
from seatledger.operators.lookups import lookup
from seatledger.scratch import materialize, release

STRIPE_ROWS = 2048
# In radians; well above the floating-point error of arccos near 1.
_ROUNDING_MARGIN = 1e-5

_Stripe = dict[str, np.ndarray]


def count_links(
    members: DataFrame, threshold: float, stripe_rows: int = STRIPE_ROWS
) -> DataFrame:
    """For each `node`, sum the `copies` of its linked nodes in the same `component` as `others`.

    `members` must also have a `vector` column. Each component id must be the id of one of its nodes.
    """

    def count_tile_links(left: _Stripe, right: _Stripe, cosines: np.ndarray) -> Columns:
        linked = (cosines >= threshold) & (left["node"][:, None] != right["node"])
        # Non-core pairs appear in both directions. Core nodes are never on the left, so count them here.
        core_counts = (left["copies"] @ linked) * right["in_core"]
        return (
            np.r_[left["node"], right["node"]],
            np.r_[linked @ right["copies"], core_counts],
        )

    in_core = (F.col("angle") <= math.acos(threshold) / 2 - _ROUNDING_MARGIN).alias(
        "in_core"
    )
    flagged = materialize(
        _with_centre_angle(members).select(
            "node", "component", "copies", "vector", in_core
        )
    )
    non_core = flagged.filter("NOT in_core")
    core = flagged.filter("in_core")
    tile_counts = _map_tiles(
        non_core,
        flagged,
        "component",
        stripe_rows,
        count_tile_links,
        "node long, others long",
    )
    core_totals = core.groupBy("component").agg(F.sum("copies").alias("total"))
    within_core = lookup(core, core_totals, ["component"]).selectExpr(
        "node", "total - copies"
    )
    counts = (
        tile_counts.union(within_core)
        .groupBy("node")
        .agg(F.sum("others").alias("others"))
    )
    counts = materialize(counts)
    release(flagged)
    return counts


def count_cross_component_links(
    nodes: DataFrame, threshold: float, stripe_rows: int = STRIPE_ROWS
) -> DataFrame:
    """Count every link between a `crowded` component and another component of its `group`.

    `nodes` needs these two columns in addition to those required by `count_links`. The result may
    have several rows per `node`; sum `others` for the total. Some rows also include a linked
    `neighbour` and its `cosine`, enough to connect every pair of adjacent components.
    """

    def count_tile_links(left: _Stripe, right: _Stripe, cosines: np.ndarray) -> Columns:
        linked = cosines >= threshold
        left_idx = np.flatnonzero(linked.any(axis=1))
        right_idx = np.flatnonzero(linked.any(axis=0))
        nearest = cosines.argmax(axis=1)[left_idx]
        null_padding = [None] * len(right_idx)
        return (
            np.r_[left["node"][left_idx], right["node"][right_idx]],
            np.r_[
                (linked @ right["copies"])[left_idx],
                (left["copies"] @ linked)[right_idx],
            ],
            np.array(right["node"][nearest].tolist() + null_padding, object),
            np.array(cosines[left_idx, nearest].tolist() + null_padding, object),
        )

    members = materialize(_with_centre_angle(nodes.filter("crowded")))
    candidates = materialize(
        _find_candidate_nodes(members, nodes, threshold, stripe_rows)
    )
    candidate_vectors = lookup(
        candidates, nodes.select("node", "copies", "vector"), ["node"], "inner"
    )
    member_vectors = members.select(*candidate_vectors.columns)
    schema = "node long, others long, neighbour long, cosine double"
    cross_links = materialize(
        _map_tiles(
            candidate_vectors,
            member_vectors,
            "component",
            stripe_rows,
            count_tile_links,
            schema,
        )
    )
    release(members, candidates)
    return cross_links


def _with_centre_angle(members: DataFrame) -> DataFrame:
    """Add each member's `angle` to its centre, the node whose id is the component id."""

    def compute_angles(batch: pa.RecordBatch) -> Columns:
        return [
            np.arccos(
                paired_cosine_similarity(batch["vector"], batch["centre"]).clip(-1, 1)
            )
        ]

    centres = members.filter("node = component").select(
        "component", F.col("vector").alias("centre")
    )
    with_centre = lookup(members, centres, ["component"])
    return add_columns(
        with_centre, ["vector", "centre"], compute_angles, "angle double"
    ).drop("centre")


def _find_candidate_nodes(
    members: DataFrame, nodes: DataFrame, threshold: float, stripe_rows: int
) -> DataFrame:
    """Pair each dense `component` with every outside `node` that could link to it."""

    def select_candidates(
        left: _Stripe, right: _Stripe, cosines: np.ndarray
    ) -> Columns:
        max_angle = left["radius"] + math.acos(threshold) + _ROUNDING_MARGIN
        is_candidate = (
            cosines
            >= np.where(max_angle < math.pi, np.cos(max_angle), -np.inf)[:, None]
        )
        # Compare two dense components only from the one with the smaller id, to avoid double counting.
        is_candidate &= ~right["crowded"] | (
            left["component"][:, None] < right["component"]
        )
        centre_idx, candidate_idx = np.nonzero(is_candidate)
        return left["component"][centre_idx], right["node"][candidate_idx]

    radii = members.groupBy("component").agg(F.max("angle").alias("radius"))
    all_nodes = nodes.withColumn("radius", F.lit(0.0))
    centres = lookup(
        members.filter("node = component").drop("angle"), radii, ["component"]
    )
    return _map_tiles(
        centres,
        all_nodes,
        "group",
        stripe_rows,
        select_candidates,
        "component long, node long",
    )


def _map_tiles(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    stripe_rows: int,
    compare: Callable[[_Stripe, _Stripe, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Call `compare` on each pair of left and right stripes sharing a `key`, with their cosine matrix."""

    def compare_tiles(batch: pa.RecordBatch) -> Columns:
        names = [name for name in batch.schema.names if name != "vector"]
        columns = {name: batch[name].to_numpy(zero_copy_only=False) for name in names}
        unit_vectors = normalize_vectors(batch["vector"])
        left_mask = columns["asks"]
        results = []
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(columns["tile"])) + 1, len(batch)]
        ):
            indices = np.arange(start, end)
            left, right = indices[left_mask[indices]], indices[~left_mask[indices]]
            if len(left) and len(right):
                stripes = (
                    {name: columns[name][side] for name in names}
                    for side in (left, right)
                )
                results.append(
                    compare(*stripes, unit_vectors[left] @ unit_vectors[right].T)
                )
        return list(map(np.concatenate, zip(*results))) or [
            [] for _ in schema.split(",")
        ]

    is_left = F.col("asks")
    rows = left_df.withColumn("asks", F.lit(True))
    rows = rows.unionByName(right_df.withColumn("asks", F.lit(False)))
    stripe_counts = rows.groupBy(key).agg(
        F.ceil(F.count_if(is_left) / stripe_rows).alias("down"),
        F.ceil(F.count_if(~is_left) / stripe_rows).alias("across"),
    )
    rows = lookup(rows, stripe_counts.filter("down > 0 AND across > 0"), [key], "inner")
    for axis, is_partitioned in (("down", is_left), ("across", ~is_left)):
        stripe_id = F.pmod(F.xxhash64("node"), F.col(axis))
        all_stripe_ids = F.sequence(F.lit(0), F.col(axis) - 1)
        rows = rows.withColumn(
            axis,
            F.explode(
                F.when(is_partitioned, F.array(stripe_id)).otherwise(all_stripe_ids)
            ),
        )
    tiled = rows.select(
        F.xxhash64(key, "down", "across").alias("tile"), is_left, *left_df.columns
    )
    return map_groups(tiled, "tile", compare_tiles, schema)
