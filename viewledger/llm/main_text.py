"""Extract the main text of web pages using tag-path ratios. Pages are processed independently, with no shuffle.

Based on Wu, Li, Hu and Wu, "Web News Extraction via Path Ratios" (2013): article blocks share a few tag paths that
have more text and punctuation per block than the rest of the page. Headings, lists and short quotations have low
ratios on their own, so ratios are smoothed across the paths that share a container before the threshold is
applied.
"""

import math
import re
from collections import defaultdict
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from viewledger.llm.arrays import struct_array
from viewledger.llm.frames import make_arrow_udf, text_or_empty, with_struct_fields
from viewledger.llm.html_blocks import HEADINGS, TagPath, TextBlock, parse_blocks

_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？؟،।]")
# Elements used for page layout rather than text structure.
LAYOUT_TAGS = frozenset(
    ("", "html", "body", "div", "center", "td", "tr", "main", "article")
)
# Decay applied when a ratio propagates out of a layout element, or into one from the root, <html> or <body>.
SMOOTHING_FACTOR = 0.1
# A path above this link density is treated as a link list, regardless of the surrounding content.
MAX_LINK_DENSITY = 0.8
# Minimum smoothed ratio for a path to be kept, as a fraction of the highest ratio.
THRESHOLD = 0.3
# Minimum non-link characters for a container with a boilerplate name to count as the article's wrapper.
MIN_WRAPPER_CHARS = 200


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add a `text` column containing the main content blocks of `html`, joined by blank lines.

    A block is kept if its path's smoothed ratio is at least `threshold` times the highest ratio. Menus, headers,
    footers, sidebars, notices, ads, forms, scripts, styles and reader comments are excluded. Character references are
    decoded, and whitespace within a block is collapsed.

    Null or empty HTML and pages with no qualifying blocks produce an empty string. Markup may be malformed, truncated
    or absent. Tied paths are treated equally. Rows are processed independently, including duplicates. An existing
    `text` column is replaced, and empty input returns no rows.
    """
    return with_struct_fields(
        pages,
        make_arrow_udf(partial(_extract_batch, threshold), "text string")(
            text_or_empty("html")
        ),
    )


def _extract_batch(threshold: float, pages: pa.Array) -> pa.Array:
    decoded_pages = (
        page.decode(errors="replace")
        for page in pages.cast(pa.large_binary()).to_pylist()
    )
    return struct_array(
        text=pa.array(
            [parse_main_text(html, threshold) for html in decoded_pages], pa.string()
        )
    )


def parse_main_text(html: str, threshold: float = THRESHOLD) -> str:
    root, blocks = parse_blocks(html)
    blocks, blocks_by_path = _remove_boilerplate(blocks), defaultdict(list)
    for block in blocks:
        blocks_by_path[block.path].append(block)
    link_list_paths = {
        path
        for path, path_blocks in blocks_by_path.items()
        if path.tag not in HEADINGS and _is_mostly_links(path_blocks)
    }
    blocks = [
        block
        for block in blocks
        if not (block.path in link_list_paths and _is_mostly_links([block]))
    ]
    ratios = {
        path: _fused_ratio(blocks_by_path[path])
        for path in {block.path for block in blocks}
    }
    # If the markup identifies the article, down-weight the paths outside it.
    if any(path.in_article for path in ratios):
        ratios = {
            path: ratio if path.in_article else ratio * SMOOTHING_FACTOR
            for path, ratio in ratios.items()
        }
    smoothed_ratios = _smooth_ratios(root, ratios)
    min_ratio = threshold * max(ratios.values(), default=0)
    return "\n\n".join(
        block.text for block in blocks if smoothed_ratios[block.path] >= min_ratio
    )


def _remove_boilerplate(blocks: list[TextBlock]) -> list[TextBlock]:
    """Drop boilerplate blocks, keeping headings in article headers and any form or container that wraps the article."""
    blocks = [block for block in blocks if not block.path.is_furniture]
    blocks = [
        block
        for block in blocks
        if block.path.tag in HEADINGS or not block.path.in_header
    ]
    blocks = _remove_boilerplate_containers(blocks)
    form_blocks = [block for block in blocks if block.path.in_form]
    non_form_blocks = [block for block in blocks if not block.path.in_form]
    return blocks if _wraps_article(form_blocks, non_form_blocks) else non_form_blocks


def _remove_boilerplate_containers(blocks: list[TextBlock]) -> list[TextBlock]:
    """Drop containers with boilerplate names, except the largest one with a headline if it wraps the article."""
    blocks_by_container = defaultdict(list)
    for block in blocks:
        blocks_by_container[block.path.named_box].append(block)
    outside_blocks = blocks_by_container.pop(None, [])
    wrapper_blocks = max(
        filter(_has_headline, blocks_by_container.values()),
        key=_count_non_link_chars,
        default=[],
    )
    if _count_non_link_chars(wrapper_blocks) < MIN_WRAPPER_CHARS or not _wraps_article(
        wrapper_blocks, outside_blocks
    ):
        return outside_blocks
    return [
        block
        for block in blocks
        if block.path.named_box in (None, wrapper_blocks[0].path.named_box)
    ]


def _wraps_article(
    inside_blocks: list[TextBlock], outside_blocks: list[TextBlock]
) -> bool:
    """Check that a container holds the headline and most of the text, with no headline or article markup outside it."""
    has_article_outside = _has_headline(outside_blocks) or any(
        block.path.in_article for block in outside_blocks
    )
    return (
        _has_headline(inside_blocks)
        and not has_article_outside
        and _count_non_link_chars(inside_blocks)
        >= _count_non_link_chars(outside_blocks)
    )


def _has_headline(blocks: list[TextBlock]) -> bool:
    return any(block.path.tag == "h1" for block in blocks)


def _count_non_link_chars(blocks: list[TextBlock]) -> int:
    return sum(len(block.text) - block.link_chars for block in blocks)


def _is_mostly_links(blocks: list[TextBlock]) -> bool:
    return sum(block.link_chars for block in blocks) > MAX_LINK_DENSITY * sum(
        len(block.text) for block in blocks
    )


def _fused_ratio(blocks: list[TextBlock]) -> float:
    """Return the geometric mean of a path's per-block text and punctuation ratios, weighted by its block count."""
    text_ratio = _count_non_link_chars(blocks) / len(blocks)
    punctuation_ratio = (
        1 + sum(len(_PUNCTUATION.findall(block.text)) for block in blocks)
    ) / len(blocks)
    return len(blocks) * math.sqrt(text_ratio * punctuation_ratio)


def _smooth_ratios(root: TagPath, ratios: dict[TagPath, float]) -> dict[TagPath, float]:
    """Propagate ratios up to ancestors and then down to descendants, returning the maximum for each path."""
    paths = [root]
    for path in paths:
        paths.extend(path.children.values())
    smoothed = {path: ratios.get(path, 0.0) for path in paths}
    for path in reversed(paths[1:]):
        is_boundary = path.tag in LAYOUT_TAGS and (
            path.tag == "article" or not path.parent.in_article
        )
        smoothed[path.parent] = max(
            smoothed[path.parent],
            smoothed[path] * (SMOOTHING_FACTOR if is_boundary else 1),
        )
    # Undo the decay for headings, which often sit just outside the container that holds their text.
    smoothed |= {
        path: smoothed[path.parent] / SMOOTHING_FACTOR
        for path in paths
        if path.tag in HEADINGS and smoothed[path] < smoothed[path.parent]
    }
    for path in paths[1:]:
        is_boundary = path.tag in LAYOUT_TAGS and path.parent.tag in (
            "",
            "html",
            "body",
        )
        smoothed[path] = max(
            smoothed[path],
            smoothed[path.parent] * (SMOOTHING_FACTOR if is_boundary else 1),
        )
    return smoothed
