"""NN-descent on Spark (Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction for
generic similarity measures", 2011), adapted to find links: pairs that meet a cosine threshold.

The graph is an edge table of (node, neighbour, cosine). Random projection trees generate the initial
candidates, and each iteration self-joins the graph to evaluate neighbours of neighbours. A neighbour
list doubles in capacity when it fills up with links. Once an iteration finds no new links, the
caller checks its final link counts against brute force and requests more trees if recall is too low.

A node whose links fill a maximum-size list is saturated. It keeps its links but stops searching, so
the graph stays linear in size; `crowds` finds the rest exactly, within and across components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatledger.llm.batches import Batches, Columns, map_batches, map_partitions
from seatledger.llm.groups import union_roots
from seatledger.operators.lookups import lookup
from seatledger.scratch import materialize, materialize_with_metrics, release

_PAIR_SCHEMA = "a long, b long, cosine double"
_CODE_BITS = 64
_ROWS_PER_TASK = 30_000
_AUDIT_BATCH_SIZE = 1024


@dataclass(frozen=True)
class NNDescentConfig:
    """Parameters that trade search cost against recall.

    Each node starts with `neighbours` neighbours, taken from its leaves (at most `leaf_rows` rows
    each) in `trees` trees. Per iteration it reads the lists of `pivots` neighbours, and its own list
    can grow to `longest_list`. Recall is estimated by comparing `probes` hash-sampled nodes with all
    others. The search retries with twice as many new trees, up to `attempts` attempts in total,
    until saturated and unsaturated probes both reach a mean recall of `target_recall`.
    """

    neighbours: int = 8
    longest_list: int = 128
    pivots: int = 3
    trees: int = 6
    leaf_rows: int = 256
    probes: int = 2000
    target_recall: float = 0.99
    attempts: int = 5


def search_links(
    nodes_df: DataFrame, num_nodes: int, threshold: float, config: NNDescentConfig
) -> Iterator[DataFrame]:
    """Yield all links found after each attempt as (`node`, `neighbour`, `cosine`), in both directions.

    `nodes_df` must be materialized, with `num_nodes` rows of `node`, `group` and a finite, non-zero
    `vector`. Only vectors in the same group are compared. Each result is valid only until the next
    one is requested.
    """
    graph_df, iterations = None, count()
    for attempt in range(config.attempts):
        pairs_df = _find_leaf_pairs(nodes_df, num_nodes, threshold, config, attempt)
        prev_num_links = None
        while True:
            graph_df, num_links = _update_neighbour_lists(
                graph_df, pairs_df, threshold, config, next(iterations)
            )
            if num_links == prev_num_links:
                break
            pairs_df = _neighbours_of_neighbours(graph_df, nodes_df)
            prev_num_links = num_links
        yield graph_df.filter("is_link").select("node", "neighbour", "cosine")


def normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize vectors in double precision, zero-padding the shorter ones."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def paired_cosine_similarity(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return the row-wise cosine similarity. Paired vectors must have the same dimension."""
    return np.einsum("ij,ij->i", normalize_vectors(left), normalize_vectors(right))


def _find_leaf_pairs(
    nodes_df: DataFrame,
    num_nodes: int,
    threshold: float,
    config: NNDescentConfig,
    attempt: int,
) -> DataFrame:
    """Build new random projection trees and find links and nearest neighbours within each leaf.

    Sorting by random hyperplane sign bits traverses a tree in leaf order. Leaves are contiguous
    ranges of that order, so their size is unaffected by skew in the vectors or groups.
    """
    num_trees = config.trees << attempt

    def hash_vectors(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            unit_vectors = normalize_vectors(batch["vector"])
            for tree in range(num_trees):
                rng = np.random.default_rng([attempt, tree])
                sign_bits = (
                    unit_vectors
                    @ rng.standard_normal((unit_vectors.shape[1], _CODE_BITS))
                    > 0
                )
                codes = (
                    np.packbits(sign_bits, axis=1).view(">i8").ravel().astype(np.int64)
                )
                yield np.full(len(codes), tree), codes, *batch.columns

    def compare_within_leaves(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            unit_vectors = normalize_vectors(batch["vector"])
            ids = batch["node"].to_numpy()
            boundaries = np.diff(batch["tree"].to_numpy()) | np.diff(
                batch["group"].to_numpy()
            )
            for start, end in pairwise([0, *np.flatnonzero(boundaries) + 1, len(ids)]):
                num_leaves = -(-(end - start) // config.leaf_rows)
                for leaf in np.array_split(np.arange(start, end), num_leaves):
                    a, b, cosine = _find_nearest_pairs(
                        unit_vectors[leaf], threshold, config
                    )
                    yield ids[leaf[a]], ids[leaf[b]], cosine

    vector_type = nodes_df.schema["vector"].dataType.simpleString()
    schema = f"tree int, code long, group long, node long, vector {vector_type}"
    hashed_df = map_partitions(
        nodes_df.select("group", "node", "vector"), hash_vectors, schema
    )
    sort_keys = ["tree", "group", "code", F.xxhash64("node", "tree", F.lit(attempt))]
    partitioned_df = hashed_df.repartitionByRange(
        num_nodes * num_trees // _ROWS_PER_TASK + 1, *sort_keys
    )
    return map_partitions(
        partitioned_df.sortWithinPartitions(*sort_keys),
        compare_within_leaves,
        _PAIR_SCHEMA,
    )


def _find_nearest_pairs(
    unit_vectors: np.ndarray, threshold: float, config: NNDescentConfig
) -> Columns:
    """Return each row's nearest neighbours and links.

    The links of saturated rows are pruned in a way that preserves connected components.
    """
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -np.inf)
    is_link = cosines >= threshold
    kth = max(len(unit_vectors) - config.neighbours, 0)
    selected = is_link & (is_link.sum(axis=1, keepdims=True) < config.longest_list)
    np.put_along_axis(selected, np.argpartition(cosines, kth)[:, kth:], True, axis=1)

    roots = union_roots(np.arange(len(unit_vectors)), *np.nonzero(selected & is_link))
    while (cross_component := is_link & (roots[:, None] != roots)).any():
        rows = np.flatnonzero(cross_component.any(axis=1))
        neighbours = cross_component[rows].argmax(axis=1)
        selected[rows, neighbours] = True
        roots = union_roots(roots, rows, neighbours)
    a, b = np.nonzero(np.triu(selected | selected.T, 1))
    return a, b, cosines[a, b]


def _update_neighbour_lists(
    graph_df: DataFrame | None,
    pairs_df: DataFrame,
    threshold: float,
    config: NNDescentConfig,
    iteration: int,
) -> tuple[DataFrame, int]:
    """Merge candidate pairs into both endpoints' lists and return the new graph and link count."""
    endpoints = F.expr("stack(2, a, b, b, a) AS (node, neighbour)")
    candidates_df = pairs_df.select(endpoints, "cosine", F.lit(True).alias("is_new"))
    if graph_df is not None:
        candidates_df = candidates_df.union(
            graph_df.select("node", "neighbour", "cosine", F.lit(False))
        )
    edges_df = candidates_df.groupBy("node", "neighbour").agg(
        F.max("cosine").alias("cosine"),
        F.min("is_new").alias("is_new"),
        (F.max("cosine") >= threshold).alias("is_link"),
    )

    node_window = Window.partitionBy("node")
    rank_window = node_window.orderBy(F.desc("cosine"), "neighbour")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    num_links = F.col("links")
    doublings = F.ceil(F.log2((num_links + 1) / config.neighbours))
    capacity = config.neighbours * F.pow(2, F.greatest(doublings, F.lit(0)))
    ranked_df = edges_df.withColumns(
        {
            "links": F.count_if("is_link").over(full_window),
            "place": F.row_number().over(rank_window),
        }
    )

    sample_window = node_window.orderBy(
        F.desc("is_link"), F.xxhash64("node", "neighbour", F.lit(iteration))
    )
    top_k_df = ranked_df.filter(F.col("place") <= capacity)
    neighbours_df = top_k_df.withColumn(
        "draw", F.row_number().over(sample_window)
    ).select(
        *edges_df.columns,
        (F.col("draw") <= config.longest_list).alias("is_listed"),
        ((F.col("draw") <= config.pivots) & (num_links < config.longest_list)).alias(
            "is_pivot"
        ),
    )
    updated_df, metrics = materialize_with_metrics(
        neighbours_df, links=F.count_if("is_link")
    )
    if graph_df is not None:
        release(graph_df)
    return updated_df, metrics["links"]


def _neighbours_of_neighbours(graph_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Score two-hop pairs not yet in the graph, where either edge is new or both are links."""
    flags = ["is_new", "is_link"]
    first_hop_df = graph_df.filter("is_pivot").select(
        "node", "neighbour", F.struct(*flags)
    )
    second_hop_df = graph_df.filter("is_listed").select(
        "node", "neighbour", F.struct(*flags)
    )
    paths_df = first_hop_df.toDF("start", "pivot", "there").join(
        second_hop_df.toDF("pivot", "end", "on"), "pivot"
    )
    candidates_df = (
        paths_df.filter(
            "start != end AND (there.is_new OR on.is_new OR there.is_link AND on.is_link)"
        )
        .select(
            F.least("start", "end").alias("a"), F.greatest("start", "end").alias("b")
        )
        .distinct()
        .join(
            graph_df.select("node", "neighbour").toDF("a", "b"), ["a", "b"], "left_anti"
        )
    )
    for key in ("a", "b"):
        candidates_df = lookup(
            candidates_df,
            nodes_df.select("node", "vector").toDF(key, f"at_{key}"),
            [key],
        )

    def score_pairs(batch: pa.RecordBatch) -> Columns:
        return (
            batch["a"],
            batch["b"],
            paired_cosine_similarity(batch["at_a"], batch["at_b"]),
        )

    return map_batches(candidates_df, score_pairs, _PAIR_SCHEMA)


def exact_link_counts(
    nodes_df: DataFrame, threshold: float, num_probes: int
) -> DataFrame:
    """Count links by brute force for a sample of probe nodes, omitting probes without links.

    `partners` is the number of linked nodes, and `expected` is the sum of their `copies`.
    """
    nodes_df = nodes_df.select("node", "group", "copies", "vector")
    probes = nodes_df.orderBy(F.xxhash64("vector"), "node").limit(num_probes).toArrow()
    columns = probes["node"].to_numpy(), probes["group"].to_numpy()
    probes_bc = nodes_df.sparkSession.sparkContext.broadcast(
        (*columns, normalize_vectors(probes["vector"].combine_chunks()))
    )

    def count_links(batches: Batches) -> Iterator[Columns]:
        ids, groups, probe_vectors = probes_bc.value
        degrees, link_counts = np.zeros((2, len(ids)), np.int64)
        for batch in batches:
            for start in range(0, len(batch), _AUDIT_BATCH_SIZE):
                block = batch.slice(start, _AUDIT_BATCH_SIZE)
                block_vectors = normalize_vectors(block["vector"])[
                    :, : probe_vectors.shape[1]
                ]
                is_link = (
                    probe_vectors[:, : block_vectors.shape[1]] @ block_vectors.T
                    >= threshold
                )
                is_link &= groups[:, None] == block["group"].to_numpy()
                is_link &= ids[:, None] != block["node"].to_numpy()
                degrees += is_link.sum(axis=1)
                link_counts += is_link @ block["copies"].to_numpy()
        yield ids[link_counts > 0], degrees[link_counts > 0], link_counts[
            link_counts > 0
        ]

    partial_df = map_partitions(
        nodes_df, count_links, "node long, partners long, expected long"
    )
    sums = [F.sum(name).alias(name) for name in ("partners", "expected")]
    return materialize(partial_df.groupBy("node").agg(*sums))


def estimate_recall(
    degrees_df: DataFrame, expected_df: DataFrame, longest_list: int
) -> float:
    """Return the probes' mean recall: `others` in `degrees_df` over the true link count.

    Saturated and unsaturated probes are averaged separately and the lower mean is returned, so high
    recall in one group cannot mask low recall in the other.
    """
    actual_df = degrees_df.join(F.broadcast(expected_df), "node", "left_semi")
    strata = expected_df.join(actual_df, "node", "left").groupBy(
        F.col("partners") >= longest_list
    )
    recall_df = strata.agg(
        F.avg(F.coalesce("others", F.lit(0)) / F.col("expected")).alias("recall")
    )
    return min((row.recall for row in recall_df.collect()), default=1.0)
