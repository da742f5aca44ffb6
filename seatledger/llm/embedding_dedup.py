"""Near-duplicate detection for embeddings, grouping vectors linked by high cosine similarity."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.llm.crowds import count_cross_component_links, count_links
from seatledger.llm.groups import find_component_minimum
from seatledger.llm.neighbour_graph import (
    NNDescentConfig,
    estimate_recall,
    exact_link_counts,
    search_links,
)
from seatledger.operators.lookups import flag_matches, lookup
from seatledger.run_log import log
from seatledger.scratch import (
    materialize_with_count,
    materialize,
    materialize_with_metrics,
    release,
)

_CONTENT_HASH_COLUMNS = ["first_hash", "second_hash"]


class SimilarVectors(NamedTuple):
    """Per-vector results, links between distinct vectors, and the estimated recall."""

    vectors: DataFrame
    links: DataFrame
    recall: float


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    effort: NNDescentConfig = NNDescentConfig(),
) -> SimilarVectors:
    """Link rows of (`vec_id`, `embedding`, `label`) with equal labels and cosine >= `threshold`.

    `vectors` has one row per input row: `vec_id`, `n_links`, `component_id` (the smallest id in its
    connected component) and `kept` (whether the two ids are equal). Identical vectors are
    deduplicated before the search and appear in `links` (`vec_id`, `other_id`, `cosine`) under their
    smallest id. Every link is verified, but some may be missed, as measured by `recall`. Components
    too dense for the neighbour lists get exact link counts, including links to outside vectors, and
    `links` contains enough of those links to connect them.

    A row has no links if its label is null, or its vector is null, empty, zero, or contains a null
    or non-finite value. Vectors of different dimensions never link. Duplicate rows link to each
    other and get the same result. `component_id` is null only if the component has no non-null id.
    Other columns are ignored, and empty input produces empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be from -1 to 1")
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    rows = embeddings.select(
        F.col("vec_id").cast("long"),
        vector.alias("vector"),
        F.xxhash64("label", F.size(vector)).alias("group"),
        F.xxhash64("label", vector).alias("first_hash"),
        F.xxhash64(vector, "label", is_valid.eqNullSafe(True)).alias("second_hash"),
        is_valid.alias("usable"),
    )
    by_content = rows.filter("usable").groupBy(
        "group", *_CONTENT_HASH_COLUMNS, "vector"
    )
    nodes, num_nodes = materialize_with_count(
        by_content.agg(
            F.min("vec_id").alias("member"), F.count("*").alias("copies")
        ).withColumn("node", F.monotonically_increasing_id())
    )
    expected_counts = exact_link_counts(nodes, threshold, effort.probes)
    materialized = ()
    for links in search_links(nodes, num_nodes, threshold, effort):
        release(*materialized)
        groups, degrees, connecting_links = materialized = _complete_dense_components(
            nodes, links, threshold, effort.longest_list
        )
        recall = estimate_recall(degrees, expected_counts, effort.longest_list)
        if recall >= effort.target_recall:
            break
    else:
        log.warning("the neighbour search ended at a recall of only %.3f", recall)
    release(expected_counts)

    per_node = lookup(lookup(nodes, groups, ["node"]), degrees, ["node"]).select(
        *_CONTENT_HASH_COLUMNS,
        F.col("smallest.id").alias("smallest"),
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"),
    )

    component_id = F.coalesce("smallest", "vec_id")
    vectors = lookup(
        rows.select("vec_id", *_CONTENT_HASH_COLUMNS), per_node, _CONTENT_HASH_COLUMNS
    ).select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
    id_mapping = nodes.select("node", "member")
    all_links = links.union(connecting_links)
    for endpoint_col, id_col in (("node", "vec_id"), ("neighbour", "other_id")):
        all_links = lookup(
            all_links, id_mapping.toDF(endpoint_col, id_col), [endpoint_col]
        )
    return SimilarVectors(
        vectors, all_links.select("vec_id", "other_id", "cosine"), recall
    )


def _complete_dense_components(
    nodes: DataFrame, links: DataFrame, threshold: float, max_neighbours: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Supplement the approximate `links` with every link that has an endpoint in a dense component.

    Returns three materialized DataFrames: the `smallest` member reachable from each `node`, each
    node's degree (`others`), and the added links that connect components.
    """
    member = F.struct(
        F.isnull("member").alias("unnamed"), F.col("member").alias("id"), "node"
    )
    edges = links.filter("node < neighbour").select("node", "neighbour").toDF("a", "b")
    groups = find_component_minimum(nodes.withColumn("member", member), edges)
    weighted_links = lookup(
        links, nodes.selectExpr("node AS neighbour", "copies"), ["neighbour"]
    )
    approx_counts, metrics = materialize_with_metrics(
        weighted_links.groupBy("node").agg(
            F.sum("copies").alias("others"), F.count("*").alias("entries")
        ),
        longest=F.max("entries"),
    )
    if (metrics["longest"] or 0) < max_neighbours:
        return groups, approx_counts, materialize(links.limit(0))

    components = groups.select("node", F.col("smallest.node").alias("component"))
    saturated_nodes = components.join(
        approx_counts.filter(F.col("entries") >= max_neighbours), "node", "left_semi"
    )
    dense_flags = flag_matches(components, saturated_nodes, ["component"], "crowded")
    flagged_nodes = materialize(
        lookup(nodes.select("node", "group", "copies", "vector"), dense_flags, ["node"])
    )
    dense_counts = count_links(flagged_nodes.filter("crowded"), threshold)
    cross_links = count_cross_component_links(flagged_nodes, threshold)
    sparse_counts = approx_counts.join(dense_counts, "node", "left_anti").select(
        "node", "others"
    )
    counts = sparse_counts.union(dense_counts).union(
        cross_links.select("node", "others")
    )
    degrees = materialize(counts.groupBy("node").agg(F.sum("others").alias("others")))
    groups, connecting_links = _merge_connected_groups(
        groups, cross_links.filter("neighbour IS NOT NULL")
    )
    release(approx_counts, flagged_nodes, dense_counts, cross_links)
    return groups, degrees, connecting_links


def _merge_connected_groups(
    groups: DataFrame, cross_links: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge `groups` connected by `cross_links`. Also return one link per pair, in both directions."""
    components = groups.select("node", "smallest.node")
    for endpoint_col, component_col in (("node", "a"), ("neighbour", "b")):
        cross_links = lookup(
            cross_links, components.toDF(endpoint_col, component_col), [endpoint_col]
        )
    best_link = F.max(F.struct("cosine", "node", "neighbour")).alias("link")
    edges, num_edges = materialize_with_count(
        cross_links.groupBy("a", "b").agg(best_link).select("a", "b", "link.*")
    )
    both_directions = F.expr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    connecting_links = materialize(edges.select(both_directions, "cosine"))
    if not num_edges:
        release(edges)
        return groups, connecting_links
    roots = groups.filter("node = smallest.node").toDF("node", "member")
    merged_roots = find_component_minimum(roots, edges)
    merged = lookup(
        components.toDF("node", "root"), merged_roots.toDF("root", "smallest"), ["root"]
    )
    merged = materialize(merged.drop("root"))
    release(groups, edges, merged_roots)
    return merged, connecting_links
