import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from seatledger.llm import queries
from seatledger.llm.batches import map_groups
from seatledger.llm.golay import fuzzy_keys, nearby_indices
from seatledger.llm.groups import find_component_minimum
from seatledger.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from tests.building import assert_rows, make_df
from tests.llm.corpus import make_documents, make_edge_case_rows, sample
from tests.llm.linking import find_component_min_ids


def plain_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64(" ".join(s).encode(), 42).intdigest() for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def within_hamming_distance(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= max_distance


def test_sample_corpus_with_near_duplicates_matches_brute_force(spark, tmp_path):
    rows = sample("documents", "doc_id", "text")
    rows += [(-doc_id - 1, f"{text} and a postscript") for doc_id, text in rows[:300]]
    make_documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    ids, texts = zip(*rows)
    fingerprints = list(map(plain_fingerprint, texts))
    components = find_component_min_ids(within_hamming_distance(fingerprints, 3), ids)
    assert len(set(components)) < len(set(fingerprints)) - 100
    result = queries.near_copies(spark, str(tmp_path)).drop("kept")
    assert_rows(
        result, zip(ids, [f"{value:016x}" for value in fingerprints], components)
    )


def test_each_segment_maps_to_one_or_six_indices():
    source_rows, indices = nearby_indices(np.arange(0, 1 << 23, 97))
    assert set(np.bincount(source_rows)) == {1, 6} and set(indices) == set(range(4096))


@pytest.mark.parametrize(
    "start", [0, 2**64 - 1, 0x9F3C5A7712E4B6D8, 0x0123456789ABCDEF]
)
def test_fingerprints_within_hamming_distance_three_share_a_key(start):
    flips = [bits for count in range(4) for bits in combinations(range(64), count)]
    variants = np.array(
        [start ^ sum(1 << bit for bit in bits) for bits in flips], np.uint64
    )
    source_rows, keys = fuzzy_keys(variants.view(np.int64))
    assert len(set(source_rows[np.isin(keys, keys[source_rows == 0])])) == len(variants)


@pytest.mark.parametrize("distance", [1, 3])
def test_splits_oversized_buckets_without_losing_links(distance):
    rng = np.random.default_rng(distance)
    fingerprints = np.unique(rng.integers(0, 1 << 5 + 5 * distance, 300)).tolist()
    nodes = make_df("node long, member long", zip(fingerprints, fingerprints))
    links = link_fingerprints(nodes, distance, bucket_rows=4)
    components = find_component_min_ids(
        within_hamming_distance(fingerprints, distance), fingerprints
    )
    assert 1 < len(set(components)) < len(fingerprints)
    assert_rows(find_component_minimum(nodes, links), zip(fingerprints, components))


def test_splits_near_duplicate_cluster_into_bounded_buckets(monkeypatch):
    rng = np.random.default_rng(0)
    bits = rng.normal(size=64) + rng.normal(0, 0.25, (1500, 64)) > 0
    bits[:, 56] = rng.random(1500) < 0.5
    fingerprints = np.unique(np.packbits(bits, axis=1).view(np.int64))
    bucket_sizes = []

    def map_groups_spy(df, key, *args):
        bucket_sizes.append(df.groupBy(key).count().agg(F.max("count")).first()[0])
        return map_groups(df, key, *args)

    monkeypatch.setattr("seatledger.llm.simhash.map_groups", map_groups_spy)
    values = fingerprints.tolist()
    nodes = make_df("node long, member long", zip(values, values))
    links = link_fingerprints(nodes, 3, bucket_rows=64)
    components = find_component_min_ids(
        within_hamming_distance(fingerprints.view(np.uint64), 3), values
    )
    assert min(values) < 0 < max(values) and max(bucket_sizes) <= 64
    assert_rows(find_component_minimum(nodes, links), zip(values, components))


def test_dense_cluster_yields_spanning_forest_instead_of_all_pairs(spark):
    links = link_fingerprints(spark.range(1024).select(F.col("id").alias("node")), 3)
    assert 1023 <= links.count() <= 8 * 1023


def test_edge_case_rows():
    rows = [*make_edge_case_rows(), (10, "One"), (11, "one  TWO")]
    result = find_near_duplicates(make_documents(rows)).withColumn(
        "fingerprint", F.hex("fingerprint")
    )
    expected = [(doc_id, plain_fingerprint(text)) for doc_id, text in rows]
    assert_rows(
        result, [(n, f"{f:X}", n if f else 1, bool(f) or n == 1) for n, f in expected]
    )


def test_drop_duplicates_keeps_all_columns_and_one_row_per_group():
    docs = make_documents(
        [
            *make_edge_case_rows(),
            (20, dict(make_edge_case_rows())[7] + " and one more phrase"),
        ]
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert_rows(deduped.select("doc_id"), [(n,) for n in (1, None, 5, 6, 6, 7, 8, -9)])


def test_empty_input():
    assert find_near_duplicates(make_documents([])).count() == 0
