import numpy as np
import pytest

from seatledger.llm import queries
from seatledger.llm.crowds import count_cross_component_links, count_links
from seatledger.llm.embedding_dedup import find_similar_vectors
from seatledger.llm.neighbour_graph import NNDescentConfig, estimate_recall
from tests.building import assert_rows, make_df, collect_tuples
from tests.comparing import data_folder
from tests.llm.corpus import make_documents, sample
from tests.llm.linking import find_component_min_ids


def make_embeddings(rows):
    return make_documents(rows, schema="vec_id long, embedding array<float>, label int")


def brute_force_dedup(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = find_component_min_ids(adjacency, ids)
    return list(
        zip(
            ids.tolist(),
            (adjacency.sum(axis=1) - 1).tolist(),
            components,
            ids == components,
        )
    )


def generate_clusters(sizes, spread):
    """Generate clusters of the given sizes around random centres, alternating two labels."""
    rng = np.random.default_rng(0)
    cluster_ids = np.repeat(np.arange(len(sizes)), sizes)
    vectors = rng.normal(size=(len(sizes), 32))[cluster_ids]
    vectors = (vectors + rng.normal(0, spread, vectors.shape)).astype(np.float32)
    return list(
        zip(range(len(cluster_ids)), vectors.tolist(), (cluster_ids % 2).tolist())
    )


def generate_bridged_clusters(size, labels):
    """For each label, generate two cliques joined by a single link, plus one degree-1 node."""
    rng, rows = np.random.default_rng(0), []
    for label in range(labels):
        offsets = rng.normal(size=(2 * size + 1, 30))
        offsets[size], offsets[-1] = offsets[size - 1], offsets[1]
        offsets *= 0.09 / np.linalg.norm(offsets, axis=1, keepdims=True)
        angles = np.repeat([0, 0.198, -0.198], [size, size, 1])
        rotation = np.linalg.qr(rng.normal(size=(32, 32)))[0]
        vectors = (np.c_[np.cos(angles), np.sin(angles), offsets] @ rotation).astype(
            np.float32
        )
        rows += [
            (len(rows) + i, vector, label) for i, vector in enumerate(vectors.tolist())
        ]
    return rows


def test_sample_embeddings_match_brute_force(spark):
    expected = brute_force_dedup(sample("embeddings", "vec_id", "embedding", "label"))
    result = queries.similar_embeddings(spark, data_folder("sf0.01"))
    assert_rows(result, [(*row, 1.0) for row in expected])


@pytest.mark.side_by_side
@pytest.mark.parametrize("longest_list", [16, 256])
def test_pairs_chains_duplicates_and_oversized_cluster_match_brute_force(longest_list):
    rows = generate_clusters([150] + [2] * 40 + [1] * 500, spread=0.05)
    arc = [
        [float(np.cos(step / 6)), float(np.sin(step / 6))] + [0.0] * 30
        for step in range(25)
    ]
    rows += [(1000 + step, vector, 0) for step, vector in enumerate(arc)]
    rows += [(2000 + i, rows[150][1], i % 2) for i in range(300)]
    config = NNDescentConfig(leaf_rows=32, longest_list=longest_list)
    result = find_similar_vectors(make_embeddings(rows), effort=config)
    assert result.recall == 1
    assert_rows(result.vectors, brute_force_dedup(rows))
    assert min(cosine for (cosine,) in collect_tuples(result.links, "cosine")) >= 0.98


def test_counts_links_in_large_cluster_without_materializing_all_pairs():
    result = find_similar_vectors(
        make_embeddings(generate_clusters([3000], spread=0.02))
    )
    assert_rows(
        result.vectors.select("n_links", "component_id").distinct(), [(2999, 0)]
    )
    assert result.links.count() < 3000 * 2999 / 5


def test_tiled_link_counts_are_exact_for_core_and_peripheral_nodes():
    rows = generate_clusters([80], spread=0.09)
    rows += [
        (100 + step, [value + step / 500 for value in rows[0][1]], 0)
        for step in range(30)
    ]
    members = [(vec_id, 0, 1 + vec_id % 2, vector) for vec_id, vector, _ in rows]
    schema = "node long, component long, copies long, vector array<double>"
    reference = brute_force_dedup(rows + [row for row in rows if row[0] % 2])
    expected = {(vec_id, n_links - vec_id % 2) for vec_id, n_links, _, _ in reference}
    assert_rows(count_links(make_df(schema, members), 0.98, stripe_rows=16), expected)


def test_merges_dense_clusters_connected_by_single_link():
    rows = generate_bridged_clusters(400, labels=4)
    rows += [(5000 + i, *rows[399 + i % 2][1:]) for i in range(3)]
    result = find_similar_vectors(
        make_embeddings(rows), effort=NNDescentConfig(leaf_rows=32, longest_list=16)
    )
    expected = brute_force_dedup(rows)
    assert result.vectors.filter("kept").count() == 4
    assert_rows(result.vectors, expected)
    adjacency = np.zeros((len(rows) - 3,) * 2, bool)
    adjacency[tuple(zip(*result.links.select("vec_id", "other_id").collect()))] = True
    assert (adjacency == adjacency.T).all()
    assert find_component_min_ids(adjacency, range(len(adjacency))) == [
        row[2] for row in expected[:-3]
    ]


def test_cross_component_links_are_counted_once_across_tiles():
    rows = generate_clusters([120], spread=0.14)
    nodes = [
        (vec_id, 0, vec_id % 4, vec_id % 4 > 1, 1 + vec_id % 3, v)
        for vec_id, v, _ in rows
    ]
    ids, _, components, is_dense, copies, vectors = map(np.array, zip(*nodes))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    candidate_mask = (components[:, None] != components) & (
        is_dense[:, None] | is_dense
    )
    link_counts = ((unit_vectors @ unit_vectors.T >= 0.98) & candidate_mask) @ copies
    schema = "node long, group long, component long, crowded boolean, copies long"
    result = count_cross_component_links(
        make_df(f"{schema}, vector array<double>", nodes), 0.98, stripe_rows=8
    )
    expected = zip(ids[link_counts > 0].tolist(), link_counts[link_counts > 0].tolist())
    assert_rows(result.groupBy("node").sum("others"), list(expected))


@pytest.mark.side_by_side
@pytest.mark.parametrize("attempts", [1, 6])
def test_estimates_recall_and_retries_with_more_trees(attempts):
    rows = generate_clusters([2] * 400, spread=0.11)
    config = NNDescentConfig(
        neighbours=1, pivots=1, trees=1, leaf_rows=8, attempts=attempts
    )
    result = find_similar_vectors(make_embeddings(rows), effort=config)
    n_links = sum(count for (count,) in collect_tuples(result.vectors, "n_links"))
    assert result.recall == pytest.approx(
        n_links / sum(row[1] for row in brute_force_dedup(rows))
    )
    assert (result.recall >= 0.99) == (attempts > 1)


def test_dense_cluster_does_not_inflate_recall_estimate():
    rows = generate_clusters([300], spread=0.02)
    rows += [
        (1000 + vec_id, vector, 1)
        for vec_id, vector, _ in generate_clusters([2] * 60, spread=0.11)
    ]
    config = NNDescentConfig(
        neighbours=1, longest_list=2, pivots=1, trees=1, leaf_rows=4, attempts=1
    )
    result = find_similar_vectors(make_embeddings(rows), effort=config)
    n_links = (
        result.vectors.filter("vec_id >= 1000").groupBy().sum("n_links").first()[0]
    )
    assert result.recall == pytest.approx(
        n_links / sum(row[1] for row in brute_force_dedup(rows[300:]))
    )
    assert result.recall < config.target_recall


def test_recall_estimate_counts_missed_links_beyond_neighbour_limit():
    true_counts = [(0, 6000, 6000)] + [(node, 1, 1) for node in range(1, 200)]
    expected = make_df("node long, partners long, expected long", true_counts)
    degrees = make_df(
        "node long, others long", [(node, min(n, 3000)) for node, _, n in true_counts]
    )
    assert estimate_recall(degrees, expected, longest_list=128) == 0.5


def test_edge_case_rows():
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [(30, [1.0, 2.0], None), (31, [1.0, 2.0], None), (32, [1.0, 2.0, 0.0], 1)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(2, [1.0, 2.0], 1)] * 2 + [(None, [1e30, 2e30], 1), (3, [1e-40, 2e-40], 1)]
    rows += [(40, [1.0] * 5000, 1), (41, [2.0] * 5000, 1)]
    assert_rows(
        find_similar_vectors(make_embeddings(rows)).vectors,
        [
            *singletons,
            (2, 3, 2, True),
            (2, 3, 2, True),
            (None, 3, 2, False),
            (3, 3, 2, False),
        ]
        + [(40, 1, 40, True), (41, 1, 40, False)],
    )


def test_empty_input():
    assert find_similar_vectors(make_embeddings([])).vectors.count() == 0
