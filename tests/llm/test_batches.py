import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from seatledger.llm import words
from seatledger.llm.batches import BATCH_BYTES, map_batches, map_groups
from tests.building import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXT


def test_map_batches_limits_batch_size_and_preserves_rows(spark):
    df = spark.range(40, numPartitions=1).select(
        F.repeat(F.lit("x"), 500_000).alias("text")
    )
    sizes = map_batches(
        df, lambda batch: ([len(batch)], [batch.nbytes]), "rows int, size long"
    )
    total_rows, max_bytes = sizes.agg(F.sum("rows"), F.max("size")).first()
    assert total_rows == 40 and max_bytes <= BATCH_BYTES


def test_map_groups_does_not_split_groups_across_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    df = spark.range(400).select(F.floor(F.sqrt("id")).alias("key"))
    sizes = map_groups(
        df, "key", lambda b: b["key"].value_counts().flatten(), "key long, n long"
    )
    assert_rows(sizes, [(key, 2 * key + 1) for key in range(20)])


@settings(deadline=None, database=None)
@given(strategies.lists(EDGE_CASE_TEXT))
def test_split_and_join_words_round_trip(texts):
    encoded = pa.array(["skipped", *texts], pa.string()).cast(pa.binary())[1:]
    assert words.join_words(*words.split_words(encoded)) == encoded


def test_word_cache_is_bounded_and_retains_frequent_words(monkeypatch):
    monkeypatch.setattr(words, "MEMO_WORDS", 8)
    cache_misses = []

    def compute_lengths(uncached_words):
        cache_misses.extend(uncached_words.to_pylist())
        return pc.binary_length(uncached_words)

    cache = words.WordCache(compute_lengths)
    for size in [*range(1, 30), 10]:
        assert cache(pa.array([b"the", b"x" * size, b"the"])).to_pylist() == [
            3,
            size,
            3,
        ]
    assert cache_misses.count(b"the") == 1 and cache_misses.count(b"x" * 10) == 2
