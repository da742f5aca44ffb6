"""Exact edit-distance joins that avoid an all-pairs comparison within each block.

If a text is split into k + 1 segments, k edits must leave one intact and near its original position
(Li, Deng, Wang and Feng, "Pass-Join", 2011). Texts are therefore bucketed by segment and compared
only within a bucket. A frequent segment, such as a first name or the word 'Academy', produces an
oversized bucket. Its texts are split again with the shared segment removed, since the remainders of
a matching pair are still within k edits. This repeats until every bucket is small enough or cannot
be split further, without losing any matches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.operators.fanout import salted_join
from seatledger.operators.lookups import lookup
from seatledger.operators.reshape import union_by_name
from seatledger.operators.selection import filter_not_null
from seatledger.scratch import materialize, materialize_with_metrics, release

# A bucket is compared directly once either side has at most this many texts. The limit doubles
# with each further split, because splitting also multiplies the row count.
MAX_BUCKET_SIZE = 16


def fuzzy_join(
    left: DataFrame,
    right: DataFrame,
    max_edits: int,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Match left and right rows in the same block whose texts are within `max_edits` edits.

    Both inputs have the columns `id`, `block` and `text`, and an id may have several texts. The
    result has one row per `left_id` and `right_id`, with their minimum `distance` in code points.
    """
    pairs = _with_ids(
        _find_similar_texts(left, right, max_edits, -max_edits, max_bucket_size),
        left,
        right,
    )
    return pairs.groupBy("left_id", "right_id").agg(F.min("distance").alias("distance"))


def fuzzy_self_join(
    texts: DataFrame, max_edits: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Like `fuzzy_join`, but as a self-join returning each pair once (`left_id` < `right_id`)."""
    return (
        _with_ids(
            _find_similar_texts(texts, texts, max_edits, 0, max_bucket_size),
            texts,
            texts,
        )
        .filter(F.col("left_id") != F.col("right_id"))
        .groupBy(
            F.least("left_id", "right_id").alias("left_id"),
            F.greatest("left_id", "right_id").alias("right_id"),
        )
        .agg(F.min("distance").alias("distance"))
    )


def _find_similar_texts(
    left: DataFrame,
    right: DataFrame,
    max_edits: int,
    min_length_diff: int,
    max_bucket_size: int,
) -> DataFrame:
    """Find text pairs within `max_edits`, deduplicating first to avoid repeated comparisons."""
    left = _distinct_texts(left)
    right = _distinct_texts(right)
    exact_matches = left.join(right, ["block", "text"]).select(
        "block", "text", "text", F.lit(0)
    )
    pairs = [exact_matches.toDF("block", "left_text", "right_text", "distance")]

    length_diffs = list(range(min_length_diff, max_edits + 1))
    texts = union_by_name(
        _expand_length_differences(left, True, length_diffs),
        _expand_length_differences(right, False, [0]),
    )
    strategy, intermediates = F.col("treatment"), []
    while True:
        segmented = _split_by_segment(texts, max_edits)
        buckets = _find_candidate_buckets(segmented, max_edits, max_bucket_size)
        candidates, metrics = materialize_with_metrics(
            lookup(segmented, buckets, ["bucket"], "inner"),
            treatments=F.collect_set(strategy),
        )
        intermediates.append(candidates)
        pairs.append(
            _compare_candidates(
                candidates.filter(strategy == "compare"), max_edits, spread=False
            )
        )
        if "spread" in metrics["treatments"]:
            pairs.append(
                _compare_candidates(
                    candidates.filter(strategy == "spread"), max_edits, spread=True
                )
            )
        if "cut" not in metrics["treatments"]:
            matches = materialize(union_by_name(*pairs).distinct())
            release(*intermediates)
            return matches
        texts = candidates.filter(strategy == "cut").drop("treatment").distinct()
        max_bucket_size *= 2


def _distinct_texts(df: DataFrame) -> DataFrame:
    return filter_not_null(df.select("block", "text"), "block", "text").distinct()


def _with_ids(pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    def prefix_columns(side: str, df: DataFrame) -> DataFrame:
        return df.select("id", "block", "text").toDF(
            f"{side}_id", "block", f"{side}_text"
        )

    with_left_ids = salted_join(
        pairs, prefix_columns("left", left).distinct(), ["block", "left_text"]
    )
    return salted_join(
        with_left_ids,
        prefix_columns("right", right).distinct(),
        ["block", "right_text"],
    )


def _expand_length_differences(
    texts: DataFrame, is_left: bool, length_diffs: list[int]
) -> DataFrame:
    """Explode each text into one row per `surplus`, its length minus that of a right-side match."""
    return (
        texts.withColumn("surplus", F.explode(F.lit(length_diffs)))
        .filter(F.length("text") >= F.col("surplus"))
        .select(
            F.lit(is_left).alias("is_left"),
            "block",
            "text",
            "surplus",
            F.xxhash64("block", F.length("text") - F.col("surplus")).alias("bucket"),
            F.col("text").alias("rest"),
        )
    )


def _right_length() -> Column:
    return F.length("rest") - F.col("surplus")


def _split_by_segment(texts: DataFrame, max_edits: int) -> DataFrame:
    """Emit a row per candidate segment, removing it from `rest` and hashing it into `bucket`.

    For some i, segment i is intact with at most i edits before it and `max_edits` - i after it.
    This bounds the shifts that need to be checked in a left-side text.
    """
    segment_shifts = [
        F.struct(F.lit(segment).alias("segment"), F.lit(shift).alias("shift"))
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
    ]
    segment = F.col("segment")
    shift = F.col("shift")
    remainder = F.col("rest")

    def get_offset(boundary: Column) -> Column:
        return F.floor(boundary * _right_length() / (max_edits + 1)).cast("int") + shift

    start = get_offset(segment)
    end = get_offset(segment + 1)
    return (
        texts.select("*", F.inline(F.array(*segment_shifts)))
        .filter(F.col("is_left") | (shift == 0))
        .filter(F.abs(F.col("surplus") - shift) <= max_edits - segment)
        .filter((start >= 0) & (end <= F.length(remainder)))
        .withColumns(
            {
                "bucket": F.xxhash64(
                    "bucket", segment, F.substr(remainder, start + 1, end - start)
                ),
                "rest": F.concat(
                    F.left(remainder, start), F.substr(remainder, end + 1)
                ),
            }
        )
        .drop("segment", "shift")
    )


def _find_candidate_buckets(
    texts: DataFrame, max_edits: int, max_bucket_size: int
) -> DataFrame:
    """Return the buckets with differing left and right texts, with a strategy in `treatment`.

    Small buckets are compared directly ('compare') and oversized ones are split again ('cut').
    Oversized buckets that cannot be split are compared across tasks with a salted join ('spread').
    """
    min_side_count = F.least(F.count_if("is_left"), F.count_if(~F.col("is_left")))
    text_hash = F.xxhash64("text")
    # Texts that differ in at most `max_edits` characters match, so splitting cannot prune them.
    can_split = F.max(_right_length()) > max_edits
    strategy = (
        F.when(min_side_count <= max_bucket_size, "compare")
        .when(can_split, "cut")
        .otherwise("spread")
    )
    return (
        texts.groupBy("bucket")
        .agg(
            ((min_side_count > 0) & (F.min(text_hash) != F.max(text_hash))).alias(
                "is_shared"
            ),
            strategy.alias("treatment"),
        )
        .filter("is_shared")
        .drop("is_shared")
    )


def _compare_candidates(texts: DataFrame, max_edits: int, spread: bool) -> DataFrame:
    left = texts.filter("is_left").select(
        "bucket", "block", F.col("text").alias("left_text")
    )
    right = texts.filter("NOT is_left").select(
        "bucket", "block", F.col("text").alias("right_text")
    )
    distance = F.levenshtein("left_text", "right_text", max_edits).cast("bigint")
    join_keys = ["bucket", "block"]
    return (
        (salted_join(left, right, join_keys) if spread else left.join(right, join_keys))
        .filter(F.col("left_text") != F.col("right_text"))
        .select("block", "left_text", "right_text", distance.alias("distance"))
        .filter(F.col("distance") >= 0)
    )
