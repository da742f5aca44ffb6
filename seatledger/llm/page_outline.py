"""Parse a web page into a tree of branches and text blocks, tolerating malformed HTML."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Elements that always start a branch of the tree.
CONTAINER_TAGS = frozenset(
    "article aside details dialog div dl fieldset figure footer form header main menu nav ol "
    "section table td ul".split()
)
# Elements that contain one text block. They start a branch only if they have a class or an id.
TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption center dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary th "
    "tr".split()
)
# Elements that never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Tags, ARIA roles and class name keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer header label menu nav select".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer header masthead menu nav navbar navigation newsletter notice pagination popup "
    "promo related share sidebar social sponsor sponsored subscribe".split()
)
# Class name keywords that refer to the surrounding layout, as in 'has-sidebar'.
LAYOUT_WORDS = frozenset("has no with without".split())
# Class name keywords that mark a header as part of the article, as in 'post-header'.
ARTICLE_WORDS = frozenset("article entry post story".split())
# Containers that are merged with the preceding paragraphs when they have no class.
PROSE_TAGS = frozenset("dl figure ol table td ul".split())

_BLOCK_TAGS = CONTAINER_TAGS | TEXT_BLOCK_TAGS | {"hr"}
_CLOSED_BY = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "tr": ("td", "th", "tr"),
}
_CLOSED_BY |= dict.fromkeys(("td", "th"), ("td", "th"))
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?"
    r"|(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])[^>]*+"
    r"(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    r"|(/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?)*+)>?)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(r"([^\s=/]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|\S*))?")


class Tag(NamedTuple):
    """A parsed start tag.

    `look` is its signature: the element type followed by its class and id words. `declares` and
    `suggests` flag explicit and heuristic boilerplate signals, respectively.
    """

    name: str
    look: str
    declares: bool
    suggests: bool
    is_link: bool
    is_branch: bool


@dataclass(slots=True)
class Branch:
    """A tree node. `parent` is the index of an earlier branch; the root (0) is its own parent."""

    parent: int
    tag: Tag
    has_paragraphs: bool = False
    furniture: bool = False


class TextBlock(NamedTuple):
    """A run of text, with the index of its parent branch and the number of characters in links."""

    branch: int
    text: str
    link_chars: int
    is_headline: bool
    in_header: bool


def parse_outline(html: str) -> tuple[list[Branch], list[TextBlock]]:
    """Parse `html` into branches (parents first) and text blocks (in document order)."""
    builder = _OutlineBuilder()
    parts = _MARKUP_PATTERN.split(html)
    builder.add_text(parts[0])
    for name, attributes, text in zip(parts[2::4], parts[3::4], parts[4::4]):
        if name is not None and name[0] == "/":
            builder.end(name[1:].lower())
        elif name is not None:
            builder.start(_parse_tag(name, attributes))
        if text:
            builder.add_text(text)
    builder.end_block()
    return builder.branches, _mark_boilerplate(builder.branches, builder.blocks)


class _OutlineBuilder:
    def __init__(self) -> None:
        root = _parse_tag("body", "")
        self.branches, self.blocks = [Branch(0, root)], []
        # (name, branch index, in_link) for each open element; in_link is None if it is hidden.
        self._stack = [("", 0, False)]
        self._open = Counter(h1=0, header=0)
        self._texts, self._link_chars = [], 0

    def start(self, tag: Tag) -> None:
        name = tag.name
        if name in _BLOCK_TAGS:
            self.end("p")
            for sibling in _CLOSED_BY.get(name, ()):
                if self._stack[-1][0] == sibling:
                    self.end(sibling)
        elif name == "a":
            self.end("a")
        if name == "br":
            self._texts.append(" ")
        elif name not in VOID_TAGS:
            _, branch_idx, in_link = self._stack[-1]
            in_prose = (
                tag.look in PROSE_TAGS and self.branches[branch_idx].has_paragraphs
            )
            if tag.is_branch and (tag.declares or not in_prose):
                self.branches.append(Branch(branch_idx, tag))
                branch_idx = len(self.branches) - 1
            elif name == "p" and branch_idx:
                self.branches[branch_idx].has_paragraphs = True
            is_hidden = (
                (tag.declares or tag.suggests) and not tag.is_branch or in_link is None
            )
            self._stack.append(
                (name, branch_idx, None if is_hidden else in_link or tag.is_link)
            )
            self._open[name] += 1

    def end(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self.end_block()
        while self._open.get(name):
            closed = self._stack.pop()[0]
            self._open[closed] -= 1
            if closed == name:
                break

    def add_text(self, text: str) -> None:
        """Append text, skipping inline boilerplate (such as a button) without ending the block."""
        in_link = self._stack[-1][2]
        if in_link is not None:
            self._texts.append(unescape(text))
            self._link_chars += in_link * len(text)

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                link_chars = min(self._link_chars, len(text))
                heading_flags = self._open["h1"] > 0, self._open["header"] > 0
                self.blocks.append(
                    TextBlock(self._stack[-1][1], text, link_chars, *heading_flags)
                )
            self._texts, self._link_chars = [], 0


@lru_cache(1 << 14)
def _parse_tag(name: str, attributes: str) -> Tag:
    name = name.lower()
    attrs = {
        key: value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    words = set(re.findall("[a-z]+", f"{attrs.get('class', '')} {attrs.get('id', '')}"))
    if name in ("html", "body", "main", "h1"):
        words = set()
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_boilerplate = (
        is_hidden or name in BOILERPLATE_TAGS or attrs.get("role") in BOILERPLATE_ROLES
    )
    maybe_boilerplate = name == "form" or _has_boilerplate_words(name, words)
    tag_type = "main" if attrs.get("role") == "main" else name
    is_branch = (
        name in CONTAINER_TAGS
        or name in TEXT_BLOCK_TAGS
        and bool(words or is_boilerplate)
    )
    is_link = name == "a" and "href" in attrs
    return Tag(
        name,
        " ".join([tag_type, *sorted(words)]),
        is_boilerplate,
        maybe_boilerplate,
        is_link,
        is_branch,
    )


def _has_boilerplate_words(name: str, words: set[str]) -> bool:
    if name == "article":
        # Ignore the other keywords, since an article's classes are often category names.
        return "comment" in words
    exempt_words = {"header"} if words & ARTICLE_WORDS else set()
    return bool((words & BOILERPLATE_WORDS) - exempt_words) and not words & LAYOUT_WORDS


def _mark_boilerplate(
    branches: list[Branch], blocks: list[TextBlock]
) -> list[TextBlock]:
    """Flag boilerplate branches based on markup, and move article headlines out of their headers."""
    char_counts = [0] * len(branches)
    has_headline = [False] * len(branches)
    tag_types = [branch.tag.look.partition(" ")[0] for branch in branches]
    for block in blocks:
        char_counts[block.branch] += len(block.text) - block.link_chars
        has_headline[block.branch] |= block.is_headline
    half_total = sum(char_counts) / 2
    has_article = [tag_type == "main" for tag_type in tag_types]
    for idx in range(len(branches) - 1, 0, -1):
        parent = branches[idx].parent
        is_dominant = has_headline[idx] and char_counts[idx] > half_total
        char_counts[parent] += char_counts[idx]
        has_headline[parent] |= has_headline[idx]
        has_article[parent] |= (
            has_article[idx] or tag_types[idx] == "article" and is_dominant
        )

    # A form that wraps the whole page, or an unclosed menu, is not boilerplate.
    for idx, branch in enumerate(branches):
        is_dominant = has_headline[idx] and char_counts[idx] > half_total
        matched = branch.tag.declares or branch.tag.suggests and not is_dominant
        branch.furniture = (
            matched and not has_article[idx] or branches[branch.parent].furniture
        )

    # Teasers also use <article>, so one without a headline must contain a large share of the text.
    for tag_type, min_chars in (("article", half_total / 2), ("main", 0)):
        matched = [
            i
            for i, node in enumerate(branches)
            if tag_types[i] == tag_type and not node.furniture
        ]
        content_roots = {i for i in matched if has_headline[i]} or {
            i for i in matched if char_counts[i] > min_chars
        }
        if content_roots:
            root_by_branch = [0] * len(branches)
            for idx, branch in enumerate(branches):
                root_by_branch[idx] = (
                    idx if idx in content_roots else root_by_branch[branch.parent]
                )
                branch.furniture |= not root_by_branch[idx]
            for block_idx, block in enumerate(blocks):
                if block.is_headline and block.in_header:
                    blocks[block_idx] = block._replace(
                        branch=root_by_branch[block.branch]
                    )
            break
    return blocks
