"""Main-text extraction from web pages using tag-path ratios.

An article's blocks share a few root-to-leaf tag paths, and those paths have high text and
punctuation counts (Wu, Li, Hu and Wu, "Web news extraction via path ratios", CIKM 2013).

1. Sum text length and punctuation per path, and average both per block and per parent element.
   An article has one such parent element, while comments have many small ones.
2. Smooth the six features over the path tree, so that headings and short lists are boosted by
   neighbouring paragraphs while other page regions are barely affected.
3. Combine the features into a single score using their geometric mean.
4. Keep the blocks whose path reaches a given fraction of the top score.

The page's markup acts as a prior. Link text and boilerplate (menus, adverts, comments and so on)
get zero weight. Text is down-weighted by its distance from the title, and heavily down-weighted
outside the element marked as the article.
"""

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame

from kegstack.llm.batches import map_texts
from kegstack.llm.html_blocks import HEADINGS, Block, Element, parse_blocks

THRESHOLD = 0.5

# Fraction of a feature that smoothing propagates across a region boundary, outside and inside an
# article. Paragraphs, lists and similar elements propagate the full value.
_CROSS_REGION_WEIGHT = 0.25
_WITHIN_ARTICLE_WEIGHT = 0.9
_OUTSIDE_ARTICLE_WEIGHT = 0.01
_FAR_FROM_TITLE_WEIGHT = 0.1
# An element with the title and this fraction of the text is a page wrapper, regardless of its name.
_WRAPPER_SHARE = 0.75
# An article with less than this fraction of the enclosing text may be a teaser or a comment.
_ITEM_SHARE = 0.4
_MAX_LINK_SHARE = 0.6

_ON_PAGE, _IN_MAIN, _IN_ARTICLE = range(3)
_PROMINENCE = {"main": _IN_MAIN, "article": _IN_ARTICLE}
_PUNCTUATION = re.compile("[.,;:!?،।、。！，：；？]")


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Extract the main text of each page's full ``html`` into ``text``, overwriting it if present.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. Null HTML or a page without an article yields an empty string. Rows are
    processed independently, regardless of their other columns, and no shuffle is needed.
    """

    def extract_chunk(chunk: list[bytes]) -> list[str]:
        return [
            extract_page_text(html.decode("utf-8-sig", "replace"), threshold)
            for html in chunk
        ]

    return pages.withColumn("text", map_texts(extract_chunk, "string", "html"))


def extract_page_text(html: str, threshold: float = THRESHOLD) -> str:
    """Return the text of blocks whose path scores at least ``threshold`` times the top score."""
    elements, blocks = parse_blocks(html)
    paths, path_by_element = _build_tag_paths(elements)
    for block in blocks:
        path_by_element[block.element].add(block)
    scores = _scores(paths)
    cutoff = max(threshold * scores.max(), math.ulp(0))
    return "\n\n".join(
        b.text for b in blocks if scores[path_by_element[b.element].number] >= cutoff
    )


@dataclass(slots=True)
class _Path:
    """A path of tags and their names, with aggregate statistics for the blocks that end at it."""

    number: int
    tag: str = ""
    parent: "_Path | None" = field(default=None, repr=False)
    carry: float = 1.0
    prominence: int = _ON_PAGE
    is_furniture: bool = False
    in_article_header: bool = False
    holders: set[Element | None] = field(default_factory=set, repr=False)
    blocks: int = 0
    length: int = 0
    link_length: int = 0
    punctuation: int = 0

    def extended(self, index: int, element: Element, role: str | None) -> "_Path":
        path = _Path(index, element.tag, self)
        in_article = self.prominence == _IN_ARTICLE
        marks = element.marks
        if element.is_region:
            path.carry = _WITHIN_ARTICLE_WEIGHT if in_article else _CROSS_REGION_WEIGHT
        prominence = (
            _ON_PAGE if role == "item" else _PROMINENCE.get(element.landmark, _ON_PAGE)
        )
        path.prominence = max(self.prominence, prominence)
        is_article_header = self.prominence > _ON_PAGE and marks == {"header"}
        path.in_article_header = self.in_article_header or is_article_header
        is_boilerplate = bool(marks) and not is_article_header and role != "wrapper"
        is_comment = in_article and role == "item"
        path.is_furniture = self.is_furniture or is_boilerplate or is_comment
        return path

    def add(self, block: Block) -> None:
        self.holders.add(block.element.parent)
        self.blocks += 1
        self.length += len(block.text)
        self.link_length += block.link_length
        self.punctuation += len(_PUNCTUATION.findall(block.text))

    @property
    def may_be_content(self) -> bool:
        """Whether this path can be content. In article headers only headings can, linked or not."""
        if self.is_furniture or not self.blocks:
            return False
        if self.tag in HEADINGS and self.prominence > _ON_PAGE:
            return True
        return (
            not self.in_article_header
            and self.link_length <= _MAX_LINK_SHARE * self.length
        )

    @property
    def features(self) -> list[float]:
        totals = self.length - self.link_length, self.punctuation
        return [
            total / max(n, 1)
            for total in totals
            for n in (1, self.blocks, len(self.holders))
        ]


def _build_tag_paths(
    elements: list[Element],
) -> tuple[list[_Path], dict[Element, _Path]]:
    """Return the distinct paths, parents first, and a mapping from each element to its path."""
    root, paths = elements[0], {(): _Path(0)}
    path_by_element = {root: paths[()]}
    article_counts = Counter(
        element.parent for element in elements if element.tag == "article"
    )
    enclosing_article: dict[Element, Element | None] = {root: None}

    def is_teaser_or_comment(article: Element) -> bool:
        outer_article = enclosing_article[article.parent]
        is_small = article.length < _ITEM_SHARE * (outer_article or root).length
        is_secondary = outer_article is not None or article.has_linked_heading
        return article_counts[article.parent] > 1 or (is_small and is_secondary)

    def get_role(element: Element) -> str | None:
        """Return "wrapper" (e.g. a page-wide form), "item" (a teaser or comment) or None."""
        if element.tag == "article" and not element.has_title:
            return "item" if is_teaser_or_comment(element) else None
        is_large = element.length > _WRAPPER_SHARE * root.length
        wraps_page = element.has_title or (
            element.tag == "form" and element.has_furniture
        )
        return (
            "wrapper" if is_large and wraps_page and element.tag != "header" else None
        )

    for element in elements[1:]:
        is_article = element.tag == "article"
        enclosing_article[element] = (
            element if is_article else enclosing_article[element.parent]
        )
        parent = path_by_element[element.parent]
        role = get_role(element)
        # Unnamed regions differ only by position. Those wrapping a single block share a path.
        is_unique = (
            element.tag in ("div", "td") and not element.names and element.blocks > 1
        )
        key = (
            element if is_unique else (parent.number, element.tag, element.names, role)
        )
        if key not in paths:
            paths[key] = parent.extended(len(paths), element, role)
        path_by_element[element] = paths[key]
    return list(paths.values()), path_by_element


def _scores(paths: list[_Path]) -> np.ndarray:
    eligible = np.array([path.may_be_content for path in paths])
    is_title = eligible & np.array([path.tag == "h1" for path in paths])
    proximity = np.clip(
        np.sqrt(_smooth(is_title.astype(float), paths)), _FAR_FROM_TITLE_WEIGHT, 1
    )
    features = (
        np.array([path.features for path in paths]) * (eligible * proximity)[:, None]
    )
    geometric_mean = np.prod(_smooth(features, paths) + 1, axis=1) ** (
        1 / features.shape[1]
    )
    prominence = np.array([path.prominence for path in paths]) * eligible
    scores = (
        eligible
        * _OUTSIDE_ARTICLE_WEIGHT ** (prominence.max() - prominence)
        * geometric_mean
    )
    # Boost titles, which often sit one region above the article body.
    scores[is_title] = np.minimum(scores[is_title] / _CROSS_REGION_WEIGHT, scores.max())
    return scores


def _smooth(features: np.ndarray, paths: list[_Path]) -> np.ndarray:
    """For each path, sum the features of all paths, attenuated by the edge weights between them."""
    subtree_sums = features.copy()
    for path in reversed(paths[1:]):
        subtree_sums[path.parent.number] += path.carry * subtree_sums[path.number]
    smoothed = subtree_sums.copy()
    for path in paths[1:]:
        outside_subtree = (
            smoothed[path.parent.number] - path.carry * subtree_sums[path.number]
        )
        smoothed[path.number] += path.carry * outside_subtree
    return smoothed
