"""Select a page's main text using each block's page frequency, the number of the host's pages that contain it.

Frequency is applied first: the body is the region with the most page-specific text, and text repeated across the host
is removed. Markup heuristics then filter only the remaining blocks, for which frequency gives no signal.
"""

from collections import Counter, defaultdict
from typing import NamedTuple

import xxhash

from staplestat.llm.html_blocks import (
    DECLARED,
    HEADLINE,
    HINTED,
    LINKS,
    MAIN,
    NAMED,
    PROSE,
    VAGUE,
    Block,
    Page,
)

# Articles quote each other, so a body paragraph is boilerplate only if it appears on most of the host's pages.
TEMPLATE_SHARE = 0.75
TEMPLATE_MIN_PAGES = 4

# Per-character weights for scoring body candidates: inside an article or main element, and by boilerplate confidence.
_ZONE_WEIGHT = 8
_MARK_WEIGHTS = {VAGUE: 0.5, HINTED: 0.2, NAMED: 0.02, DECLARED: 0.0}
# A NAMED container with less text than this is treated as boilerplate even on an otherwise empty page.
_MIN_NAMED_BODY_CHARS = 200

_WHOLE_PAGE_KEY = ()


class MainText(NamedTuple):
    text: str
    n_repeated_blocks: int
    n_marked_blocks: int


def _block_location(block: Block) -> tuple[int, int, int]:
    return block.zone, block.mark, block.slot


def copy_hashes(page: Page) -> dict[tuple, int]:
    """Hash the full text of each candidate body location, and all unmarked text, to detect duplicate pages."""
    texts = defaultdict(list)
    for block in page.blocks:
        if page.marks[block.mark][1] != DECLARED:
            texts[_block_location(block)].append(block.text)
    texts[_WHOLE_PAGE_KEY] = [block.text for block in page.blocks if not block.mark]
    return {
        location: xxhash.xxh3_64_intdigest(
            "\n".join([str(location[2:]), *lines]).encode()
        )
        for location, lines in texts.items()
    }


def _max_mark_confidences(page: Page, body_mark: int = 0) -> list[int]:
    """Return the highest confidence among each mark and its ancestors.

    Marks enclosing the body are false positives and count as 0.
    """
    ignored_marks, max_confidences = set(), [0]
    while body_mark:
        ignored_marks.add(body_mark)
        body_mark = page.marks[body_mark][0]
    for mark, (parent_mark, confidence) in enumerate(page.marks[1:], 1):
        max_confidences.append(
            0
            if mark in ignored_marks
            else max(max_confidences[parent_mark], confidence)
        )
    return max_confidences


def _locate_body(
    page: Page, page_frequencies: list[int]
) -> tuple[int, int, int] | None:
    """Return the zone and mark scoring highest for page-specific text, and the top-scoring slot within them."""
    weights = [1.0]
    max_confidences = _max_mark_confidences(page)
    for parent_mark, confidence in page.marks[1:]:
        weights.append(weights[parent_mark] * _MARK_WEIGHTS[confidence])
    scores = defaultdict(Counter)
    char_counts = Counter()
    for block, n_pages in zip(page.blocks, page_frequencies):
        if block.kind != LINKS and weights[block.mark]:
            weight = weights[block.mark] * (_ZONE_WEIGHT if block.zone else 1)
            scores[block.zone, block.mark][block.slot] += (
                weight * len(block.text) / n_pages
            )
            char_counts[block.zone, block.mark] += len(block.text)
    regions = [
        (zone, mark)
        for (zone, mark), n in char_counts.items()
        if zone or max_confidences[mark] < NAMED or n >= _MIN_NAMED_BODY_CHARS
    ]
    region = max(regions, key=lambda region: scores[region].total(), default=None)
    return region and (*region, max(scores[region], key=scores[region].get))


def main_text(
    page: Page,
    page_frequencies: list[int],
    copy_counts: dict[tuple, int],
    host_pages: int,
) -> MainText:
    """Return the page's main text and the counts of removed blocks.

    `page_frequencies` gives how many of the `host_pages` contain each block, and `copy_counts` how many share each
    hash from `copy_hashes`.
    """
    body = _locate_body(page, page_frequencies)
    zone, mark, slot = body or (None, 0, None)
    zones = (
        {block.zone for block in page.blocks if block.zone & MAIN}
        if zone == MAIN
        else {zone}
    )
    max_confidences = _max_mark_confidences(page, mark)
    template_threshold = max(TEMPLATE_MIN_PAGES, TEMPLATE_SHARE * host_pages)
    # Text shared only with exact duplicates (pages with an identical body) is still page-specific. Near-duplicates
    # share most of every body block. They also keep the body, plus nearby blocks not found on most of the host's pages.
    n_copies = copy_counts.get(body, 1)
    n_near_copies = min(
        (
            n_pages
            for block, n_pages in zip(page.blocks, page_frequencies)
            if _block_location(block) == body
        ),
        default=1,
    )

    def is_near_body(block: Block) -> bool:
        return block.zone in zones and bool(
            zone or slot in (block.slot, block.outer_slot) or block.kind == HEADLINE
        )

    def is_page_specific(block: Block, n_pages: int) -> bool:
        if not is_near_body(block):
            return n_pages <= min(n_copies, copy_counts[_WHOLE_PAGE_KEY])
        if block.slot == slot or (zone and block.kind == HEADLINE):
            return n_pages < template_threshold or n_pages <= max(
                n_copies, n_near_copies
            )
        return n_pages <= n_copies or (
            n_pages < template_threshold and n_pages <= n_near_copies
        )

    def passes_markup_filter(block: Block) -> bool:
        if max_confidences[block.mark] == VAGUE:
            return block.kind in (PROSE, HEADLINE) and is_near_body(block)
        return (
            not max_confidences[block.mark]
            and block.zone in zones
            and (block.kind != LINKS or block.slot == slot)
        )

    candidates = [
        block
        for block, n_pages in zip(page.blocks, page_frequencies)
        if is_page_specific(block, n_pages)
    ]
    content_lines = [block.text for block in candidates if passes_markup_filter(block)]
    return MainText(
        "\n".join(content_lines),
        len(page.blocks) - len(candidates),
        len(candidates) - len(content_lines),
    )
