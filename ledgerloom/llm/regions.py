"""Content statistics and boilerplate detection for each term of a site's wrapper (template)."""

from collections import Counter
from collections.abc import Iterator

from ledgerloom.llm.page_tokens import DOUBTFUL, FURNITURE, LINKS, TEXT, Term
from ledgerloom.llm.wrappers import find_matching_term, unnamed, build_wrapper

# Text is static if it is identical on at least this many pages, and on at least half of all pages.
MIN_PAGES_FOR_STATIC_TEXT = 3

# Share of the enclosing region's variable text that a child needs to count as the main content.
DOMINANT_SHARE = 0.6

# Lower share that applies to a page's longest <article> element.
DECLARED_SHARE = 0.25

# Weight multiplier for text inside <article> or <main>.
DECLARED_WEIGHT = 20

# Maximum lengths of a byline (name or date) and of a title with its lead paragraph.
BYLINE_CHARS, LEAD_CHARS = 40, 400

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 th dt caption".split())
CHAPTER_HEADINGS = ("h1", "h2", "h3")

# Elements with these tags may wrap the whole article even when they are labelled as boilerplate.
WRAPPING_TAGS = frozenset({"div", "section", "form", "article"})
RECORD_TAGS = frozenset({"div", "section", "article", "li"})
GRID_TAGS = frozenset("table caption colgroup thead tbody tfoot tr td th".split())


class Region:
    """A wrapper term with statistics over all its occurrences, excluding boilerplate.

    ``prose``, ``fixed`` and ``links`` count the characters of variable, static and link text.
    ``furniture`` flags the region as boilerplate. *Records* are repeated containers without a
    heading. They are *signed* if each has a short byline next to its text, as user comments do.
    """

    def __init__(self, term: Term):
        self.term, self.tag = term, term.tag
        self.parts: list[Region] = []
        self.labels = Counter(child.label for child in term.terms)
        self.furniture = False

    @classmethod
    def of(cls, wrapper: Term, pages: int | None = None) -> "Region":
        """Build the region tree for a wrapper of any depth and return its root."""
        regions = [cls(wrapper)]
        for region in regions:
            region.parts = [cls(child) for child in region.term.terms]
            regions.extend(region.parts)
        for mark_boilerplate in (
            _classify_ambiguous_containers,
            _mark_comment_threads,
            None,
        ):
            for region in reversed(regions):
                region._add_up(pages or wrapper.seen)
            if mark_boilerplate:
                mark_boilerplate(regions[0])
        return regions[0]

    @classmethod
    def alone(cls, node: Term) -> "Region":
        """Build a region tree from a single page, where even repeated text is never static."""
        return cls.of(build_wrapper(node), pages=1 << 62)

    @property
    def weight(self) -> float:
        """Average text length per occurrence, boosted for ``article`` and ``main`` content."""
        if self.declared:
            return DECLARED_WEIGHT * (self.prose + self.fixed) / self.term.seen
        return self.prose / self.term.seen

    @property
    def is_story(self) -> bool:
        """Whether the region has a title and paragraphs."""
        return self.titled and "p" in self.tags

    @property
    def is_whole_story(self) -> bool:
        """Whether the region is a full article rather than just a title and lead paragraph."""
        occurrences = self.term.seen
        is_long = (
            self.long_lines >= 2 * occurrences or self.prose > LEAD_CHARS * occurrences
        )
        return "p" in self.tags and (self.tag == "article" or (self.titled and is_long))

    @property
    def is_mostly_links(self) -> bool:
        """Whether the region is mostly link text, like a menu, and contains no data table."""
        return self.links > 2 * self.prose and not self.has_data_table

    def align(self, node: Term) -> list[tuple[Term, "Region"]]:
        """Pair each non-boilerplate child with its region, building a new one if none matches."""

        def find_index(term: Term) -> int | None:
            return (
                find_matching_term(self.term.terms, cursor, term)
                if term.label in self.labels
                else None
            )

        pairs, cursor = [], 0
        for child in node.terms:
            if (index := find_index(child)) is None and (
                index := find_index(unnamed(child))
            ) is None:
                pairs.append((child, Region.alone(child)))
            else:
                pairs.append((child, self.parts[index]))
                cursor = index + 1
        return [(child, region) for child, region in pairs if not region.furniture]

    def records_in(self, child: "Region") -> tuple[int, int]:
        """Count a child's variable characters in records (itself included) and in signed ones."""
        is_repeated = child.term.repeated or self.labels[child.term.label] > 1
        if not (
            is_repeated
            and child.tag in RECORD_TAGS
            and child.tags.isdisjoint(CHAPTER_HEADINGS)
        ):
            return child.in_records, child.in_signed_records
        has_byline = min(child.short_lines, child.long_lines) >= child.term.seen
        return child.prose, child.prose if has_byline else child.in_signed_records

    def _add_up(self, pages: int) -> None:
        term = self.term
        content_children = [child for child in self.parts if not child.furniture]
        is_static = term.literal is not None and term.seen >= max(
            MIN_PAGES_FOR_STATIC_TEXT, pages / 2
        )
        text_chars = term.chars if term.label == TEXT else 0
        self.prose, self.fixed = (0, text_chars) if is_static else (text_chars, 0)
        self.links, self.varies = (
            term.chars - text_chars,
            term.chars > 0 and not is_static,
        )
        self.short_lines = term.seen * (0 < term.chars <= BYLINE_CHARS * term.seen)
        self.long_lines = term.seen * (self.prose > BYLINE_CHARS * term.seen)
        self.in_records = self.in_signed_records = self.longest_article = 0
        self.rows = term.seen * (self.tag == "tr")
        self.tags, self.titled, self.has_data_table = {self.tag}, False, False
        for child in content_children:
            self._include(child)

        self.titled |= self.tag == "h1" and self.varies
        self.declared = "article" in self.tags or "main" in self.tags
        if self.tag == "article":
            self.longest_article = self.prose / term.seen
        # A layout table has block elements in its cells, or a single row of links and long text.
        is_grid = self.tag == "table" and self.tags <= GRID_TAGS | {TEXT, LINKS, "p"}
        is_layout = self.links and self.long_lines and self.rows <= term.seen
        self.is_data_table = is_grid and self.prose + self.fixed > 0 and not is_layout
        self.has_data_table |= self.is_data_table
        if term.label.endswith(FURNITURE) and not (
            self.is_story and self.tag in WRAPPING_TAGS
        ):
            self.furniture = True

    def _include(self, child: "Region") -> None:
        self.prose += child.prose
        self.fixed += child.fixed
        self.links += child.links
        self.rows += child.rows
        self.varies |= child.varies
        self.titled |= child.titled
        self.tags |= child.tags
        self.has_data_table |= child.has_data_table
        self.short_lines = max(self.short_lines, child.short_lines)
        self.long_lines = max(self.long_lines, child.long_lines)
        self.longest_article = max(self.longest_article, child.longest_article)
        record_chars, signed_record_chars = self.records_in(child)
        self.in_records += record_chars
        self.in_signed_records += signed_record_chars


def _classify_ambiguous_containers(root: Region) -> None:
    """Mark containers with names like "sidebar" as boilerplate unless they contain the article.

    A container is kept if it has a title and paragraphs, or the ``main`` element. If there is no
    article content next to it, it is also kept when it has the longest ``article``, or most of the
    variable text of the enclosing page or article.
    """

    def is_ambiguous(container: Region) -> bool:
        return container.term.label.endswith(DOUBTFUL) and not (
            container.is_story or "main" in container.tags
        )

    root.furniture |= is_ambiguous(root)
    stack = [(root, root, False)]
    while stack:
        region, scope, parent_near_content = stack.pop()
        children = [child for child in region.parts if not child.furniture]
        unambiguous = [child for child in children if not is_ambiguous(child)]
        if region.tag in ("article", "main"):
            scope, parent_near_content = region, False
        articles = {
            child for child in unambiguous if child.is_story and scope.tag != "article"
        }
        has_paragraphs = any(
            child.tag == "p" and child.long_lines for child in unambiguous
        )
        for child in children:
            near_content = (
                parent_near_content
                or has_paragraphs
                or len(articles) > (child in articles)
            )
            if is_ambiguous(child):
                has_article = child.longest_article == scope.longest_article and (
                    child.longest_article * scope.term.seen
                    > DECLARED_SHARE * scope.prose
                )
                has_body = "p" in child.tags and (
                    child.prose - child.in_signed_records > DOMINANT_SHARE * scope.prose
                )
                child.furniture = near_content or not (has_article or has_body)
            stack.append((child, scope, near_content))


def _mark_comment_threads(root: Region) -> None:
    """Mark user comment threads as boilerplate when the markup does not identify them."""
    stack = [(root, False)]
    while stack:
        region, in_article = stack.pop()
        in_article |= region.tag == "article"
        for thread in _find_child_comment_threads(region, in_article):
            thread.furniture = True
        stack += ((child, in_article) for child in region.parts if not child.furniture)


def _find_child_comment_threads(region: Region, in_article: bool) -> Iterator[Region]:
    """Yield the children that consist mostly of records and follow a title and the last paragraph.

    After a full article, any records count as comments. After shorter content they must have
    bylines, and after only a lead paragraph they are treated as the article body. Inside an
    ``article``, a child that contains or follows a heading is a section of that article; otherwise
    nested ``article`` elements also count as comments.
    """
    children = [child for child in region.parts if not child.furniture]
    paragraph_indices = (
        i for i, child in enumerate(children) if child.tag == "p" and child.long_lines
    )
    last_paragraph_index = max(paragraph_indices, default=-1)
    long_line_count = 0
    has_title = in_article
    has_article = False
    has_full_article = False
    follows_heading = False
    for i, child in enumerate(children):
        record_chars, signed_record_chars = region.records_in(child)
        if in_article and (follows_heading or not child.tags.isdisjoint(HEADINGS)):
            comment_chars = 0
        elif in_article and "article" in child.tags:
            comment_chars = child.prose
        elif has_full_article and not in_article:
            comment_chars = record_chars
        else:
            is_past_lead = long_line_count >= 2 * region.term.seen or (
                has_article and not in_article
            )
            comment_chars = signed_record_chars if is_past_lead else 0
        follows_body = (
            has_title
            and long_line_count
            and i > last_paragraph_index
            and not child.titled
        )
        if follows_body and comment_chars > DOMINANT_SHARE * child.prose:
            yield child
            continue
        has_title |= child.titled or child.declared
        has_article |= child.is_story
        has_full_article |= child.is_whole_story
        follows_heading = child.tag in HEADINGS
        long_line_count += child.long_lines if "p" in child.tags else 0
