"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

1. Compute each line's text-to-tag ratio, excluding link text and elements that the page marks as
   boilerplate (menus, adverts, comments and so on).
2. Apply Gaussian smoothing so that a short line between long ones does not split a region.
3. Choose a threshold by k-means clustering (k=2); lines at or above it form content regions.
4. Expand the regions to the boundaries of the element containing most of their text. This recovers
   the headline and any short leading or trailing lines that smoothing pushed below the threshold.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tunefold.llm.corpus import text_or_empty
from tunefold.llm.html_lines import Block, Line, parse_lines
from tunefold.llm.ragged import lengths_to_offsets

# Link density above which a line is treated as navigation. Paragraphs and headlines have higher limits.
_MAX_LINKED = 0.5
_MAX_LINKED_BY_TAG = {"p": 0.8, "h1": 1.0}

# Weight of text outside <article> and <main> on pages that use those elements.
_UNMARKED_WEIGHT = 0.1

# Maximum number of lines to look back from the content for its headline.
_MAX_HEADLINE_DISTANCE = 4


def extract_main_text(column: str = "html", sigma: float = 1.0) -> Column:
    """Extract each page's article text, with blocks in document order and separated by blank lines.

    ``sigma`` is the smoothing standard deviation, in lines. Character references are decoded and
    whitespace within a block is collapsed. The whole page is parsed, even if very long or malformed.
    Null pages and pages with no content return an empty string.
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        articles = (
            select_content_lines(*parse_lines(page.as_py()), sigma) for page in pages
        )
        return pa.array(
            ("\n\n".join(line.text for line in lines) for lines in articles),
            pa.string(),
        )

    return extract(text_or_empty(column))


def select_content_lines(
    lines: list[Line], blocks: list[Block], sigma: float
) -> list[Line]:
    """Return the lines that make up a page's main content."""
    is_prose = _prose_line_mask(lines, blocks)
    weights = is_prose * np.array(
        [len(line.text) - line.n_linked for line in lines], float
    )
    if not weights.any():
        return []
    in_content_tag = _block_coverage_mask(
        [block for block in blocks if block.tag in ("article", "main")], len(lines)
    )
    if weights[in_content_tag].any():
        weights[~in_content_tag] *= _UNMARKED_WEIGHT
    ratios = gaussian_smooth(weights / [max(line.n_tags, 1) for line in lines], sigma)
    in_region = ratios >= min(cluster_threshold(ratios), ratios[weights > 0].max())
    start, stop = _find_article_range(lines, weights * in_region)
    return [lines[index] for index in range(start, stop) if is_prose[index]]


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing with zero padding at both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Split values into two clusters with minimal within-cluster variance and return the upper one's minimum."""
    sorted_values = np.sort(values)
    if len(sorted_values) < 2:
        return sorted_values[0]
    n_below = np.arange(1, len(sorted_values))
    explained_variance = np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2 / (
        n_below * n_below[::-1]
    )
    return sorted_values[explained_variance.argmax() + 1]


def _block_coverage_mask(blocks: list[Block], n_lines: int) -> np.ndarray:
    depth_deltas = np.zeros(n_lines + 1, int)
    for block in blocks:
        depth_deltas[block.first] += 1
        depth_deltas[block.stop] -= 1
    return np.cumsum(depth_deltas[:-1]) > 0


def _prose_line_mask(lines: list[Line], blocks: list[Block]) -> np.ndarray:
    """Return a mask of the lines that are neither navigation nor boilerplate.

    Boilerplate markers are ignored on page wrappers (blocks containing most of the page's text plus
    its headline or all its articles) and for the headline in an article's own header.
    """
    is_headline = np.array([line.block.tag == "h1" for line in lines], bool)
    in_article = _block_coverage_mask(
        [block for block in blocks if block.tag == "article" and not block.is_clutter],
        len(lines),
    )
    prefix_sums = np.column_stack(
        [
            lengths_to_offsets(counts)
            for counts in ([len(line.text) for line in lines], is_headline, in_article)
        ]
    )

    def is_wrapper(block: Block) -> bool:
        n_chars, n_headlines, n_in_article = (
            prefix_sums[block.stop] - prefix_sums[block.first]
        )
        has_main_content = (
            n_headlines
            or 0 < n_in_article == prefix_sums[-1, 2]
            and not prefix_sums[-1, 1]
        )
        return block.tag in ("html", "body") or (
            has_main_content
            and block.tag != "header"
            and 2 * n_chars > prefix_sums[-1, 0]
        )

    is_boilerplate = _block_coverage_mask(
        [block for block in blocks if block.is_clutter and not is_wrapper(block)],
        len(lines),
    )
    link_density_limits = [
        _MAX_LINKED_BY_TAG.get(line.block.tag, _MAX_LINKED) for line in lines
    ]
    has_low_link_density = [
        line.n_linked <= limit * len(line.text)
        for line, limit in zip(lines, link_density_limits)
    ]
    return np.array(has_low_link_density, bool) & (
        ~is_boilerplate | is_headline & in_article
    )


def _find_article_range(
    lines: list[Line], region_weights: np.ndarray
) -> tuple[int, int]:
    """Return the line range of the ``<article>`` enclosing the highest-scoring container.

    If there is none, use the range spanned by that container and others with the same style.
    """
    container_weights: dict[Block, float] = {}
    for line, weight in zip(lines, region_weights.tolist()):
        container_weights[line.block.container] = (
            container_weights.get(line.block.container, 0) + weight
        )
    headline_containers = {
        line.block.container for line in lines if line.block.tag == "h1"
    }
    top_container = article = max(
        container_weights,
        key=lambda block: container_weights[block]
        * (3 if block in headline_containers else 1),
    )
    while article and article.tag != "article":
        article = article.parent
    if article:
        return article.first, article.stop
    if top_container.tag in ("html", "body"):
        line_indices = [
            index
            for index, line in enumerate(lines)
            if line.block.container is top_container
        ]
        return line_indices[0], line_indices[-1] + 1
    similar_containers = [
        block
        for block, weight in container_weights.items()
        if block.style == top_container.style and (weight or block.is_named)
    ]
    start = min(block.first for block in similar_containers)
    stop = max(block.stop for block in similar_containers)
    if headline_containers.isdisjoint(similar_containers):
        lookback = range(max(start - _MAX_HEADLINE_DISTANCE, 0), start)
        start = max(
            (index for index in lookback if lines[index].block.tag == "h1"),
            default=start,
        )
    return start, stop
