"""Extract the main text of web pages using tag ratios, based on Weninger, Hsu and Han, "CETR" (2010).

1. Compute each line's text-to-tag ratio, excluding link text and text marked as boilerplate.
2. Smooth the ratios with a Gaussian kernel, so short lines among long ones score higher and isolated text scores lower.
3. Find the threshold between content and non-content with k-means clustering (k = 2).
4. Score each region by its content lines and return the best one in full, including headings and short lines.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.html_lines import PROSE_TAGS, Element, Line, parse_lines

_LINK_DENSITY_THRESHOLD = 0.8
_MIN_ARTICLE_CHARS = 200
_LINES_AROUND_TITLE = 3


def smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    radius = max(1, round(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(ratios, kernel / kernel.sum())[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the midpoint of the optimal 2-means centroids. A zero is added so an all-prose page stays in one cluster."""
    sorted_values = np.sort(np.append(values, 0.0))
    n_low = np.arange(1, len(sorted_values))
    prefix_sums = np.cumsum(sorted_values)
    n_high = len(sorted_values) - n_low
    low_means = prefix_sums[:-1] / n_low
    high_means = (prefix_sums[-1] - prefix_sums[:-1]) / n_high
    best_split = np.argmax(n_low * n_high * (high_means - low_means) ** 2)
    return (low_means[best_split] + high_means[best_split]) / 2


def _find_boilerplate_blocks(lines: list[Line], blocks: list[Element]) -> set[Element]:
    """Return the blocks that are marked as boilerplate or are link lists, along with their descendants."""
    line_stats = [
        (len(line.text), line.link_chars, line.block.tag == "h1", line.block.tag == "p")
        for line in lines
    ]
    chars, link_chars, titles, paragraphs = np.cumsum(
        [(0, 0, 0, 0), *line_stats], axis=0
    ).T.tolist()
    boilerplate: set[Element] = set()
    for block in blocks[1:]:
        start, stop = block.first, block.stop
        n_chars = chars[stop] - chars[start]
        # A form or layout block containing the title and most paragraphs is a page wrapper, regardless of its name.
        is_wrapper = (
            titles[stop] > titles[start]
            and 2 * (paragraphs[stop] - paragraphs[start]) > paragraphs[-1]
        )
        is_marked = block.is_furniture and not (is_wrapper and 2 * n_chars > chars[-1])
        is_menu = (
            link_chars[stop] - link_chars[start] > _LINK_DENSITY_THRESHOLD * n_chars
            and paragraphs[stop] == paragraphs[start]
        )
        if (
            block.parent in boilerplate
            or is_marked
            or (is_menu and (stop - start > 1 or block.tag not in PROSE_TAGS))
        ):
            boilerplate.add(block)
    return boilerplate


def _map_blocks_to_regions(blocks: list[Element]) -> dict[Element, Element]:
    """Map each block to its region: the enclosing article if one is marked, otherwise the nearest layout block."""
    regions = {blocks[0]: blocks[0]}
    for block in blocks[1:]:
        parent_region = regions[block.parent]
        is_layout = block.tag == "td" or block.tag not in PROSE_TAGS
        is_region = block.is_article or (
            is_layout and block.stop - block.first > 1 and block.tag != "section"
        )
        regions[block] = (
            block if is_region and parent_region.tag != "article" else parent_region
        )
    return regions


def _select_main_region(lines: list[Line], scores: Counter[Element]) -> Element:
    """Return the region with the most content.

    Regions with a title and more than just a byline take priority, because comments can be longer than the article.
    """
    min_body_chars = min(_MIN_ARTICLE_CHARS, max(scores.values()) / 4)

    def has_title_and_body(region: Element) -> bool:
        first_lines = lines[
            region.first : min(region.first + _LINES_AROUND_TITLE, region.stop)
        ]
        return any(
            line.block.tag == "h1" and scores[region] - len(line.text) >= min_body_chars
            for line in first_lines
        )

    return max(scores, key=lambda region: (has_title_and_body(region), scores[region]))


def _trim_non_prose_lines(lines: list[Line], indices: range, region: Element) -> range:
    """Trim leading and trailing non-prose lines if the range is mostly prose, as they are likely site notices."""
    prose_indices = [
        i
        for i in indices
        if lines[i].block.tag in PROSE_TAGS or lines[i].block is region
    ]
    if 2 * sum(len(lines[i].text) for i in prose_indices) <= sum(
        len(lines[i].text) for i in indices
    ):
        return indices
    return range(prose_indices[0], prose_indices[-1] + 1)


def _select_content_lines(lines: list[Line], scores: Counter[Element]) -> list[int]:
    """Return the line indices of the main region, its siblings with the same tag and class, and the preceding title."""
    main_region = _select_main_region(lines, scores)
    if main_region.tag == "article":
        return list(range(main_region.first, main_region.stop))
    siblings = [
        r
        for r in scores
        if (r.parent, r.tag, r.style)
        == (main_region.parent, main_region.tag, main_region.style)
    ]
    regions = siblings if main_region.style else [main_region]
    indices = _trim_non_prose_lines(
        lines, range(regions[0].first, regions[-1].stop), main_region
    )
    if any(lines[i].block.tag == "h1" for i in indices):
        return list(indices)
    preceding_indices = range((main_region.parent or main_region).first, indices.start)[
        -_LINES_AROUND_TITLE:
    ]
    return [i for i in preceding_indices if lines[i].block.tag == "h1"][-1:] + list(
        indices
    )


def extract_article_text(html: str | None, sigma: float = 1.0) -> str:
    """Extract a page's article as whitespace-normalised blocks separated by blank lines.

    `sigma` is the standard deviation of the smoothing kernel, in lines.
    """
    lines, blocks = parse_lines(html or "")
    boilerplate = _find_boilerplate_blocks(lines, blocks)
    is_prose = [line.block not in boilerplate for line in lines]
    # If the page marks its article, score only those lines so that long text elsewhere can't outweigh a short article.
    has_article = any(
        prose and line.block.in_article
        for prose, line in zip(is_prose, lines, strict=True)
    )
    is_candidate = [
        prose and line.block.in_article == has_article
        for prose, line in zip(is_prose, lines, strict=True)
    ]
    chars = (
        np.array([len(line.text) - line.link_chars for line in lines]) * is_candidate
    )
    if not chars.any():
        return ""

    # Use a log scale so that one very long paragraph doesn't push all the others into the low cluster.
    smoothed = np.log1p(smooth(chars / [line.tags for line in lines], sigma))
    is_content = (
        smoothed >= min(cluster_threshold(smoothed), smoothed[chars > 0].max())
    ) & (chars > 0)
    regions = _map_blocks_to_regions(blocks)
    scores = Counter()
    for i in np.flatnonzero(is_content):
        scores[regions[lines[i].block]] += chars[i]
    return "\n\n".join(
        lines[i].text for i in _select_content_lines(lines, scores) if is_prose[i]
    )


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Replace `html` with the page's main `text` and its length `n_chars` in code points, without a shuffle.

    Null, empty and boilerplate-only pages produce an empty string. Pages are never truncated. Rows are processed
    independently, including duplicates. Other columns are preserved unless their names collide with an output column.
    """

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            html_pages = (
                page.as_py().decode(errors="replace")
                for page in batch.cast(pa.large_binary()).fill_null(b"")
            )
            yield pa.array(
                [extract_article_text(html, sigma) for html in html_pages], pa.string()
            )

    return (
        pages.withColumn("text", extract("html"))
        .withColumn("n_chars", F.length("text").cast("long"))
        .drop("html")
    )
