"""Apply a wrapper to a page to locate the article's slots and extract their text."""

from collections.abc import Generator

from ledgerloom.llm.page_tokens import LINKS, TEXT, Term
from ledgerloom.llm.regions import DOMINANT_SHARE, HEADINGS, Region
from ledgerloom.llm.wrappers import run_trampolined

PROSE_TAGS = HEADINGS | {TEXT, LINKS, "p", "pre", "blockquote", "figure", "li", "dd"}
LIST_TAGS = frozenset({"ul", "ol", "dl"})


def extract_main_blocks(page: Term, site_region: Region | None) -> list[str]:
    """Return the text blocks of the page's article in document order.

    Falls back to a wrapper built from the page itself if the site's wrapper extracts nothing, for
    example when all of the site's pages are duplicates.
    """

    def extract_with(region: Region) -> list[str]:
        return list(run_trampolined(_extract_article(page, region)))

    return (site_region and extract_with(site_region)) or extract_with(
        Region.alone(page)
    )


def _extract_article(node: Term, region: Region) -> Generator:
    """Recurse while one container holds most of the prose, keeping any title and lead above it."""
    children = region.align(node)
    weights: dict[Region, float] = {}
    for _, subregion in children:
        weights[subregion] = weights.get(subregion, 0) + subregion.weight
    containers = [
        subregion
        for subregion in weights
        if subregion.tag not in PROSE_TAGS | LIST_TAGS
    ]
    best = max(containers, key=weights.get, default=None)
    is_dominant = best is not None and weights[best] > DOMINANT_SHARE * sum(
        weights.values()
    )
    has_paragraphs = any(
        subregion.tag == "p" and subregion.prose for subregion in weights
    )
    if (
        not is_dominant
        or region.tag == "article"
        or (has_paragraphs and not (best.declared or best.titled))
    ):
        yield _extract_content(children, region.prose)
        return
    needs_title = not best.titled
    for child, subregion in children:
        if subregion is best:
            needs_title = False
            yield (
                _extract_all_text(child, subregion)
                if subregion.is_data_table
                else _extract_article(child, subregion)
            )
        elif needs_title and subregion.titled:
            yield _extract_title_and_lead(child, subregion)


def _extract_title_and_lead(node: Term, region: Region) -> Generator:
    """Extract the title and the non-boilerplate paragraphs that follow it in the same container."""
    if region.tag == "h1":
        yield _extract_all_text(node, region)
        return
    seen_title = False
    for child, subregion in region.align(node):
        if subregion.titled:
            seen_title = True
            yield _extract_title_and_lead(child, subregion)
        elif seen_title and subregion.tag == "p" and subregion.long_lines:
            yield _extract_all_text(child, subregion)


def _extract_content(
    children: list[tuple[Term, Region]], article_prose: int
) -> Generator:
    """Extract all text except link containers and template boilerplate.

    Headings are kept even if they are static, as is static text that outweighs the article's prose.
    Data tables are kept or dropped as a whole.
    """
    for child, region in children:
        if region.tag in HEADINGS:
            yield _extract_all_text(child, region)
        elif not region.varies and region.fixed + region.links < article_prose:
            continue
        elif child.text or region.is_data_table:
            yield _extract_all_text(child, region)
        elif region.tag in PROSE_TAGS or region.titled or not region.is_mostly_links:
            yield _extract_content(region.align(child), article_prose)


def _extract_all_text(node: Term, region: Region) -> Generator:
    if node.text:
        yield node.text
    else:
        yield from (
            _extract_all_text(child, subregion)
            for child, subregion in region.align(node)
        )
