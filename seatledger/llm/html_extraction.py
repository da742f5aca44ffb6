"""Main-text extraction using site style trees.

Based on Yi, Liu and Li, "Eliminating noisy information in web pages for data mining" (2003). A
host's page trees are merged by giving each branch a node id hashed from the host and its path.
Content that varies across pages is important; repeated content is boilerplate. Merging is done
entirely by aggregating on node id, so even a large host is distributed across all tasks.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from seatledger.llm.batches import Columns, map_batches
from seatledger.llm.page_outline import Branch, parse_outline
from seatledger.operators.lookups import lookup
from seatledger.scratch import materialize, release

# Fraction of a node's importance that comes from its presentation; the rest comes from its content.
PRESENTATION_WEIGHT = 0.1
# Discount applied to anchor text, since it describes the content of other pages.
LINK_DISCOUNT = 0.9

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
_OUTLINE_SCHEMA = (
    "content long, layout long, nodes array<long>, parents array<int>, furniture array<boolean>, "
    "styles array<long>, texts array<struct<node long, text long, chars int, link_chars int>>"
)


def extract_main_text(pages: DataFrame, min_importance: float = 0.5) -> DataFrame:
    """Return `page_id`, `url` and the main `text` for each row of `pages` (`page_id`, `url`, `html`).

    A branch is pruned if its importance is below `min_importance` times that of the page's main
    branch. Branches marked up as boilerplate (menus, ads, comments, etc.) have zero importance; this
    is the only signal for single-page hosts. Blocks keep their order and are joined by newlines,
    with HTML entities decoded and whitespace collapsed to single spaces.

    Pages are never truncated, and null or empty html produces empty text. Pages with a null url are
    treated as one host. Duplicate pages count once in the tree but each get an output row, as do
    pages with null ids. Other columns are ignored, and empty input produces empty output.
    """
    pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), _HOST_PATTERN, 1).alias(
            "host"
        ),
        F.make_valid_utf8(F.coalesce("html", F.lit(""))).alias("html"),
    )
    raw_outlines = map_batches(
        pages.select("host", "html"), _extract_outlines, _OUTLINE_SCHEMA
    )
    outlines = materialize(raw_outlines.dropDuplicates(["content", "layout"]))
    keep_masks = materialize(
        _prune_layouts(outlines, _build_style_tree(outlines), min_importance)
    )
    release(outlines)

    schema = "page_id long, url string, layout long, blocks array<struct<branch int, text string>>"
    pages_with_masks = lookup(
        map_batches(pages, _extract_text_blocks, schema), keep_masks, ["layout"]
    )
    main_blocks = F.filter("blocks", lambda block: F.col("keep")[block.branch])
    return pages_with_masks.select(
        "page_id", "url", F.array_join(main_blocks.text, "\n").alias("text")
    )


def _build_style_tree(outlines: DataFrame) -> DataFrame:
    """Compute `presentation` importance, direct `content` importance and mean `chars` per `node`.

    Both scores are entropies with the node's page count as the log base: 0 if all pages are the same,
    1 if all differ. A style is the sequence of a node's children.
    """
    frequency = F.col("times")
    chars = F.col("chars")
    page_count = F.col("pages")
    style_stats = (
        outlines.select(F.inline(F.arrays_zip("nodes", "styles")))
        .groupBy(F.col("nodes").alias("node"), "styles")
        .agg(F.count("*").alias("times"))
        .groupBy("node")
        .agg(
            F.sum(frequency).alias("pages"),
            _weighted_mean(F.log(frequency), frequency).alias("style_repeats"),
        )
    )
    text_stats = (
        outlines.select(F.inline("texts"))
        .groupBy("node", "text")
        .agg(
            F.count("*").alias("times"),
            F.sum(chars).alias("chars"),
            F.sum("link_chars").alias("links"),
        )
        .groupBy("node")
        .agg(
            F.sum(chars).alias("chars"),
            (F.sum("links") / F.sum(chars)).alias("link_share"),
            _weighted_mean(F.log(frequency), chars).alias("text_repeats"),
        )
    )

    def entropy(mean_log_freq_col: str) -> Column:
        return 1 - F.coalesce(
            F.try_divide(mean_log_freq_col, F.log(page_count)), F.lit(0.0)
        )

    return style_stats.join(text_stats, "node", "left").select(
        "node",
        entropy("style_repeats").alias("presentation"),
        (entropy("text_repeats") * (1 - LINK_DISCOUNT * F.col("link_share"))).alias(
            "content"
        ),
        (chars / page_count).alias("chars"),
    )


def _weighted_mean(value: Column, weight: Column) -> Column:
    return F.sum(value * weight) / F.sum(weight)


def _prune_layouts(
    outlines: DataFrame, tree: DataFrame, min_importance: float
) -> DataFrame:
    """Compute the branch `keep` mask for each `layout` (the part of the site tree used by a page)."""
    branches = (
        outlines.select(
            "layout", F.arrays_zip("nodes", "parents", "furniture").alias("branches")
        )
        .dropDuplicates(["layout"])
        .select("layout", F.posexplode("branches").alias("number", "branch"))
        .select("layout", "number", "branch.*")
        .withColumnRenamed("nodes", "node")
    )
    feature_cols = ["parents", "furniture", "presentation", "content", "chars"]
    layouts = (
        lookup(branches, tree, ["node"])
        .fillna(0)
        .groupBy("layout")
        .agg(
            F.array_sort(F.collect_list(F.struct("number", *feature_cols))).alias(
                "branches"
            )
        )
        .select(
            "layout", *[F.col("branches")[name].alias(name) for name in feature_cols]
        )
    )

    def compute_keep_masks(batch: pa.RecordBatch) -> Columns:
        rows = zip(*(batch[name].to_pylist() for name in feature_cols))
        return batch["layout"], [
            _prune_branches(*map(np.array, row), min_importance) for row in rows
        ]

    return map_batches(layouts, compute_keep_masks, "layout long, keep array<boolean>")


def _prune_branches(
    parents: np.ndarray,
    is_boilerplate: np.ndarray,
    presentation: np.ndarray,
    content: np.ndarray,
    chars: np.ndarray,
    min_importance: float,
) -> list[bool]:
    importance = (
        PRESENTATION_WEIGHT * presentation + (1 - PRESENTATION_WEIGHT) * content
    ) * ~is_boilerplate
    weight = chars * ~is_boilerplate
    weighted_importance = importance * weight
    main_branch = int(weighted_importance.argmax())
    threshold = min_importance * importance[main_branch]

    # Aggregate bottom-up: composite importance is the length-weighted mean over a branch's subtree.
    contains_main = np.arange(len(parents)) == main_branch
    for branch in range(len(parents) - 1, 0, -1):
        for total in (weighted_importance, weight, contains_main):
            total[parents[branch]] += total[branch]
    pruned = (weighted_importance < threshold * weight) & ~contains_main
    for branch in range(1, len(parents)):
        pruned[branch] |= pruned[parents[branch]]
    return (~pruned & ~is_boilerplate & (importance >= threshold)).tolist()


def _hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text, seed) >> 1


def _compute_layout_ids(host: str, branches: list[Branch]) -> tuple[int, list[int]]:
    """Return the layout id and each branch's node id. Matching siblings are distinguished by position."""
    sibling_counts = Counter(
        (branch.parent, branch.tag.look) for branch in branches[1:]
    )
    seen_counts, nodes = Counter(), [_hash(host)]
    for branch in branches[1:]:
        key = branch.parent, branch.tag.look
        seen_counts[key] += 1
        nodes.append(
            _hash(
                f"{branch.tag.look} {seen_counts[key]}/{sibling_counts[key]}",
                nodes[branch.parent],
            )
        )
    return _hash(f"{nodes} {[branch.furniture for branch in branches]}"), nodes


def _extract_outlines(batch: pa.RecordBatch) -> Columns:
    rows = []
    for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
        branches, blocks = parse_outline(html)
        layout, nodes = _compute_layout_ids(host, branches)
        parents = [branch.parent for branch in branches]
        is_boilerplate = [branch.furniture for branch in branches]
        styles = [0] * len(branches)
        texts = {}
        content_hash = 0
        for branch in branches[1:]:
            styles[branch.parent] = _hash(branch.tag.look, styles[branch.parent])
        for branch_idx, text, link_chars, *_ in blocks:
            key = nodes[branch_idx], _hash(text)
            texts[key] = (*key, len(text), link_chars)
            content_hash = (
                content_hash
                if is_boilerplate[branch_idx]
                else _hash(text, content_hash)
            )
        rows.append(
            (
                content_hash,
                layout,
                nodes,
                parents,
                is_boilerplate,
                styles,
                list(texts.values()),
            )
        )
    return list(zip(*rows))


def _extract_text_blocks(batch: pa.RecordBatch) -> Columns:
    layouts, all_blocks = [], []
    for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
        branches, blocks = parse_outline(html)
        layouts.append(_compute_layout_ids(host, branches)[0])
        all_blocks.append([block[:2] for block in blocks])
    return batch["page_id"], batch["url"], layouts, all_blocks
