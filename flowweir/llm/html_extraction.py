"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Article content has a high text-to-tag ratio, while navigation has a low one. Per-line ratios are smoothed, then
clustered to find the content threshold. The whole region containing the content lines is extracted, which
preserves headings and short paragraphs. Pages are processed independently, so no shuffle is required.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowweir.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    Line,
    parse_lines,
)
from flowweir.llm.texts import counts_to_bounds, apply_text_udf

# Lines above this link density are treated as navigation, except for headings and paragraphs.
MAX_LINK_DENSITY = 0.7
# A titled container above this fraction of the content qualifies as the article, even if the comments are longer.
TITLED_CONTENT_RATIO = 0.1


def extract_main_text(pages: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Add a ``text`` column with the main content of the full page in ``html``.

    ``smoothing`` is the standard deviation of the Gaussian kernel, in lines.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank
    line. Null, empty and boilerplate-only pages produce an empty string. Malformed markup is parsed on a
    best-effort basis. Every row is processed independently, including duplicates.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, smoothing) for html in html_batch.to_pylist()],
            pa.string(),
        )

    return pages.withColumn("text", apply_text_udf(extract_batch, "string", "html"))


def extract_page_text(html: str, smoothing: float = 1.0) -> str:
    """Extract the main text from a single HTML page."""
    lines, blocks = parse_lines(html)
    if not lines:
        return ""
    chars, tags, link_chars = np.array(
        [(len(line.text), line.tags, line.link_chars) for line in lines]
    ).T
    is_title = np.array([line.block.tag == "h1" for line in lines])
    is_text_block = np.array(
        [line.block.tag == "p" or line.block.tag in HEADING_TAGS for line in lines]
    )
    eligible = ~_boilerplate_mask(blocks, chars, is_title) & (
        is_text_block | (link_chars <= MAX_LINK_DENSITY * chars)
    )

    # Exclude link text and boilerplate from the character counts.
    text_chars = (chars - link_chars) * eligible
    smoothed = gaussian_smooth(
        np.log1p(text_chars / np.maximum(tags, 1)), smoothing
    ) * (text_chars > 0)
    if not smoothed.any():
        return ""
    is_content = smoothed >= find_content_threshold(smoothed)

    content_cumsum = counts_to_bounds(text_chars * (is_content & ~is_title))
    is_title = is_title & eligible
    containers = [block for block in blocks if block.tag in CONTAINER_TAGS]
    # An article title is followed by text, whereas a site name is followed by navigation.
    is_article_title = is_title & np.append(eligible[1:], False)
    region = _find_article_element(
        containers, content_cumsum, is_title
    ) or _find_densest_container(containers, lines, content_cumsum, is_article_title)
    if region is None:
        keep_mask = _expand_content(
            is_content,
            eligible & np.array([line.block.tag in PROSE_TAGS for line in lines]),
        )
    else:
        keep_mask = eligible & _region_mask(region, lines, eligible)
    return "\n\n".join(line.text for line, keep in zip(lines, keep_mask) if keep)


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of ``values``."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-np.square(np.arange(-radius, radius + 1) / sigma) / 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def find_content_threshold(ratios: np.ndarray) -> float:
    """Return the boundary between two k-means clusters. One centroid is fixed at 0 so a page can be all content."""
    threshold = ratios[ratios > 0].mean() / 2
    while (next_threshold := ratios[ratios >= threshold].mean() / 2) > threshold:
        threshold = next_threshold
    return threshold


def _sum_in_element(element: Element, prefix_sums: np.ndarray) -> int:
    return prefix_sums[element.stop] - prefix_sums[element.start]


def _element_mask(elements: Sequence[Element], line_count: int) -> np.ndarray:
    """Return a mask of the lines inside any of the given elements."""
    deltas = np.zeros(line_count + 1, np.int64)
    for element in elements:
        deltas[element.start] += 1
        deltas[element.stop] -= 1
    return deltas.cumsum()[:-1] > 0


def _boilerplate_mask(
    blocks: Sequence[Element], chars: np.ndarray, is_title: np.ndarray
) -> np.ndarray:
    """Return a mask of the lines marked up as boilerplate, such as menus, ads and comments.

    A container holding the title and most of the text is treated as a page wrapper, regardless of its name.
    A title inside an article's own header is also preserved.
    """
    text_cumsum = counts_to_bounds(chars * ~is_title)
    title_cumsum = counts_to_bounds(is_title)
    boilerplate = [
        block
        for block in blocks
        if block.is_furniture
        and not (
            block.tag in CONTAINER_TAGS
            and _sum_in_element(block, title_cumsum)
            and 2 * _sum_in_element(block, text_cumsum) > text_cumsum[-1]
        )
    ]
    headers = {
        block
        for block in boilerplate
        if "header" in block.tag + block.names and block.block.tag == "article"
    }
    other_boilerplate = [block for block in boilerplate if block not in headers]
    return _element_mask(other_boilerplate, len(chars)) | (
        _element_mask(list(headers), len(chars)) & ~is_title
    )


def _find_article_element(
    containers: Sequence[Element], content_cumsum: np.ndarray, is_title: np.ndarray
) -> Element | None:
    """Find the best ``article`` element with content and a title, falling back to one with most of the content."""
    title_cumsum = counts_to_bounds(is_title)

    def score(block: Element) -> tuple[bool, int]:
        return _sum_in_element(block, title_cumsum) > 0, _sum_in_element(
            block, content_cumsum
        )

    articles = (
        block
        for block in containers
        if block.tag == "article" and _sum_in_element(block, content_cumsum)
    )
    return max(
        (block for block in articles if score(block) > (False, content_cumsum[-1] / 2)),
        key=score,
        default=None,
    )


def _find_densest_container(
    containers: Sequence[Element],
    lines: Sequence[Line],
    content_cumsum: np.ndarray,
    is_title: np.ndarray,
) -> Element | None:
    """Find the innermost container of the main content, or return None if the content is at the page root."""

    def containers_above(min_ratio: float) -> list[Element]:
        multiline = (
            block for block in reversed(containers) if block.stop - block.start > 1
        )
        return [
            block
            for block in multiline
            if _sum_in_element(block, content_cumsum) > min_ratio * content_cumsum[-1]
        ]

    majority = next(iter(containers_above(0.5)), None)
    titled = (
        block
        for block in containers_above(TITLED_CONTENT_RATIO)
        if is_title[max(block.start - 1, 0) : block.start + 1].any()
    )
    region = next(titled, majority)
    if region is None:
        return None
    if majority and region.start <= majority.start and majority.stop <= region.stop:
        intro = lines[region.start : majority.start]
        has_intro = content_cumsum[majority.start] > content_cumsum[
            region.start
        ] or any(line.block.tag == "p" for line in intro)
        region = region if has_intro else majority
    # If the region is one of several matching sibling sections, use the parent to include them all.
    signature = region.block, region.tag, region.names
    has_matching_siblings = (
        sum((block.block, block.tag, block.names) == signature for block in containers)
        > 1
    )
    return (
        region.block
        if has_matching_siblings and (region.names or region.tag == "section")
        else region
    )


def _region_mask(
    region: Element, lines: Sequence[Line], eligible: np.ndarray
) -> np.ndarray:
    """Return a mask of the region's lines, including the ``h1`` just before it if the region has no title."""
    mask = _element_mask([region], len(lines))
    preceding = np.flatnonzero(eligible[: region.start])
    if len(preceding) and lines[preceding[-1]].block.tag == "h1":
        mask[preceding[-1]] = all(
            line.block.tag != "h1" for line in lines[region.start : region.stop]
        )
    return mask


def _expand_content(is_content: np.ndarray, is_prose: np.ndarray) -> np.ndarray:
    """Expand the content mask to adjacent paragraphs, headings and list items."""
    is_candidate = is_content | is_prose
    run_ids = np.cumsum(~is_candidate)
    return is_candidate & np.isin(run_ids, run_ids[is_content])
