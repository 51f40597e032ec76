"""Parse HTML into a well-nested tree of block elements and text nodes for wrapper inference."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache

import xxhash

TEXT, LINKS, PAGE = "#text", "#links", "#page"

# Label suffixes for definite boilerplate (declared by the markup) and suspected boilerplate (only
# suggested by the element's name).
FURNITURE, DOUBTFUL = "!", "?"

INLINE_TAGS = frozenset("""
    a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr
    picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr
    area base col embed input link meta param track html head body
""".split())
BOILERPLATE_TAGS = frozenset("nav header footer aside menu dialog".split())

# Keywords in a class, id or role that indicate user comments or boilerplate in general.
COMMENT_WORDS = frozenset("comment comments reply replies respond".split())
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset("""
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar
    header masthead banner footer contentinfo copyright legal disclaimer
    sidebar side aside complementary widget related recommended share sharing social
    ad ads advert adverts advertisement advertising sponsor sponsored promo
    cookie cookies consent gdpr notice alert popup modal dialog
    newsletter subscribe signup login search
""".split())

# An element is treated as content if its first class name contains only these words.
CONTENT_WORDS = frozenset("article body content entry main post story text".split())

# Leading headings that mark their container as boilerplate, in English, German, French and Spanish.
_BOILERPLATE_HEADING = re.compile(
    r"""[\W\d]*+(?:
        (?:no\ |reader\ |user\ )?comments? | leave\ a\ (?:reply|comment)
      | (?:related|recommended|popular)\ (?:articles|posts|stories) | most\ read
      | advertisement | sponsored
      | (?:leser)?kommentare | ähnliche\ artikel | meistgelesen | anzeige
      | commentaires | articles\ similaires | à\ lire\ aussi | publicité
      | comentarios | artículos\ relacionados | lo\ más\ leído | publicidad
    )[\W\d]*+""",
    re.IGNORECASE | re.VERBOSE,
)
_SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())

# Maps a start tag to the open elements it implicitly closes. Any block tag closes a paragraph.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | (script|style|title|noscript|template|textarea|select|button|iframe|svg)(?=[\s/>])
        {_ATTRIBUTES} (?:(?<=/)>|.*?(?:</\1\s*>|\Z))
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MODIFIER_CLASS = re.compile(
    r"(?:has|no|with|without|is|tag|category)[-_]|.*[-_](?:enabled|disabled|allowed)$"
)
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Term:
    """A tree node: either an element with child ``terms`` or a text node.

    Represents both pages and wrappers. Wrapper nodes may be ``optional`` or ``repeated``; ``seen``
    counts their occurrences and, for text nodes, ``chars`` counts their characters. ``literal`` is
    the hash of a text that was identical in every occurrence; a text node without it is a slot.
    """

    label: str
    terms: list["Term"] = field(default_factory=list)
    seen: int = 0
    chars: int = 0
    literal: int | None = None
    optional: bool = False
    repeated: bool = False
    text: str = ""

    @property
    def tag(self) -> str:
        """The label without the element's name or boilerplate suffix."""
        return self.label.partition(".")[0].rstrip(FURNITURE + DOUBTFUL)


def read_page(markup: str) -> Term:
    """Parse a page into a block tree, unwrapping inline tags and dropping scripts, styles and comments.

    Character references are decoded and whitespace, including line breaks, is collapsed to single
    spaces. Unclosed elements are closed with their parent, and an unmatched end tag only ends the
    current text node.
    """
    node_stack, tag_stack = [Term(PAGE, seen=1)], [PAGE]
    open_tag_counts: dict[str, int] = defaultdict(int)
    text_buffer: list[str] = []
    cursor = link_chars = 0
    in_link = False

    def flush_text() -> None:
        nonlocal link_chars
        if text := " ".join("".join(text_buffer).split()):
            label = LINKS if 2 * link_chars > len(text) else TEXT
            digest = xxhash.xxh3_64_intdigest(text.encode())
            node_stack[-1].terms.append(
                Term(label, [], 1, len(text), digest, text=text)
            )
            if tag_stack[-1] in _SUBHEADINGS:
                _classify_by_heading(
                    node_stack[-2], text, open_tag_counts["article"] > 0
                )
        text_buffer.clear()
        link_chars = 0

    def close_element() -> str:
        open_tag_counts[tag_stack[-1]] -= 1
        node_stack.pop()
        return tag_stack.pop()

    for match in _MARKUP.finditer(markup):
        if match.start() > cursor:
            text_buffer.append(_unescape_html(markup[cursor : match.start()]))
            link_chars += len(text_buffer[-1].strip()) if in_link else 0
        cursor = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        tag = tag and tag.lower()
        if tag == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        elif tag == "br":
            text_buffer.append(" ")
        elif tag and tag not in INLINE_TAGS:
            if text_buffer:
                flush_text()
            if is_end_tag:
                in_link = False
                while open_tag_counts[tag]:
                    if close_element() == tag:
                        break
                continue
            while tag_stack[-1] == "p" or tag_stack[-1] in _IMPLICITLY_CLOSED_TAGS.get(
                tag, ()
            ):
                close_element()
            if tag != "hr":
                element = Term(
                    _element_label(tag, attributes, open_tag_counts["article"] > 0),
                    seen=1,
                )
                node_stack[-1].terms.append(element)
                node_stack.append(element)
                tag_stack.append(tag)
                open_tag_counts[tag] += 1
    text_buffer.append(_unescape_html(markup[cursor:]))
    flush_text()
    return node_stack[0]


def _classify_by_heading(container: Term, heading: str, in_article: bool) -> None:
    """Update a container's boilerplate suffix based on its leading heading.

    Outside an article, a heading such as "12 comments" marks it as boilerplate. Inside an article,
    an ordinary heading marks it as a content section, even if its id suggests boilerplate.
    """
    if container.tag not in ("div", "section") or len(container.terms) > 1:
        return
    if not _BOILERPLATE_HEADING.fullmatch(heading):
        if in_article and ".#" in container.label:
            container.label = container.label.removesuffix(DOUBTFUL)
    elif not in_article:
        container.label = container.label.rstrip(FURNITURE + DOUBTFUL) + FURNITURE


def _unescape_html(text: str) -> str:
    if "&#" in text:
        # Truncate to eight digits, already an invalid code point; Python rejects very long integers.
        text = _NUMERIC_CHAR_REFERENCE.sub(r"&#\1", text)
    return html.unescape(text)


@lru_cache(maxsize=4096)
def _element_label(tag: str, attributes: str, in_article: bool) -> str:
    """Build a label from the tag and first name, without digits: ``div.post-body`` or ``div.#id``."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    if attrs.get("role") in ("main", "article"):
        tag = attrs["role"]
    # Heading and section ids are usually slugs of the title and do not indicate the element's role.
    element_id = attrs.get("id", "")
    id_words = {word.lower() for word in _NAME_WORD.findall(element_id)}
    is_content_section = (
        tag == "section"
        and id_words - BOILERPLATE_WORDS
        and not id_words & COMMENT_WORDS
    )
    id_is_slug = re.fullmatch("h[1-6]", tag) or is_content_section or len(id_words) > 2
    raw_names = [
        attrs.get("class", ""),
        "" if id_is_slug else element_id,
        attrs.get("role", ""),
    ]
    names = [
        [word.lower() for word in _NAME_WORD.findall(name)]
        for name in " ".join(raw_names).split()
        if not _MODIFIER_CLASS.match(name)
    ]
    if names and names[0] and CONTENT_WORDS.issuperset(names[0]):
        # On a content element, additional names such as "ad-supported" are only modifiers.
        names[1:] = filter(BOILERPLATE_WORDS.issuperset, names[1:])
    boilerplate_hints = BOILERPLATE_WORDS.intersection(
        word for name in names for word in name
    )
    boilerplate_hints |= BOILERPLATE_TAGS & {tag}
    if in_article:
        boilerplate_hints -= {"header"}
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    separator = ".#" if element_id and not attrs.get("class") else "."
    label = tag + separator + "-".join(names[0]) if names and names[0] else tag
    if is_hidden or (
        tag != "main"
        and (tag in boilerplate_hints or boilerplate_hints & COMMENT_WORDS)
    ):
        return label + FURNITURE
    return (
        label + DOUBTFUL
        if tag == "form" or (tag != "main" and boilerplate_hints)
        else label
    )
