"""Wrapper induction: infer a site's page template as a union-free regular expression.

Based on RoadRunner (Crescenzi, Mecca and Merialdo, VLDB 2001). The first page is the initial
wrapper, and each subsequent page is aligned with it level by level. Text mismatches become data
slots. Tag mismatches become a repeated group if they match an earlier term, and optional otherwise.
A wrapper can be aligned like a page, so partial wrappers can be merged. Rare names, such as
generated class names, are replaced with a wildcard to limit the wrapper's size.
"""

import json
from collections import Counter
from collections.abc import Generator, Iterator
from dataclasses import replace
from itertools import chain, groupby, islice
from operator import attrgetter
from types import GeneratorType

from ledgerloom.llm.page_tokens import (
    DOUBTFUL,
    FURNITURE,
    BOILERPLATE_TAGS,
    LINKS,
    PAGE,
    TEXT,
    Term,
)

# Generic layout tags. Two such elements match only if their children are similar.
LAYOUT_TAGS = frozenset("div section table tbody tr td center".split())

# Block tags with semantic meaning. Any other tag is treated as a named generic container.
SEMANTIC_TAGS = BOILERPLATE_TAGS | frozenset("""
    article main form h1 h2 h3 h4 h5 h6 p pre blockquote figure figcaption ul ol li dl dt dd
    caption colgroup thead tfoot th
""".split()) | {TEXT, LINKS}

# Matches within this many terms on either side of the cursor take priority over more distant ones.
SEARCH_WINDOW = 64

# A name is rare if it was seen once, or at most once per RARE_AMONG_PAGES pages. Rare names become
# wildcards when more than FEW_NAMES of them are siblings.
RARE_AMONG_PAGES, FEW_NAMES = 1_000, 8
WILDCARD_NAME = ".*"


def run_trampolined(generator: Generator) -> Iterator:
    """Run a generator that yields subgenerators instead of recursing, avoiding the depth limit."""
    stack = [generator]
    while stack:
        for item in stack[-1]:
            if type(item) is GeneratorType:
                stack.append(item)
                break
            yield item
        else:
            stack.pop()


def build_wrapper(sample: Term) -> Term:
    """Build a wrapper from a single page or page fragment."""
    wrapper = Term(sample.label)
    generalize_wrapper(wrapper, sample)
    return wrapper


def generalize_wrapper(wrapper: Term, sample: Term) -> None:
    """Generalize the wrapper in place so that it also matches the sample, which is not modified."""
    next(run_trampolined(_generalize_wrapper(wrapper, sample)), None)


def _generalize_wrapper(wrapper: Term, sample: Term) -> Generator:
    is_first_sample = wrapper.seen == 0
    wrapper.literal = (
        sample.literal if is_first_sample or wrapper.literal == sample.literal else None
    )
    wrapper.seen += sample.seen
    wrapper.chars += sample.chars
    wrapper.optional |= sample.optional
    wrapper.repeated |= sample.repeated
    terms, cursor = wrapper.terms, 0
    labels = {term.label for term in terms}
    for child in sample.terms:
        # Repetition of layout tags can only be inferred from differences between pages.
        is_new = child.label not in labels or (
            is_first_sample and child.label in LAYOUT_TAGS
        )
        index = None if is_new else find_matching_term(terms, cursor, child)
        if index is None:
            labels.add(child.label)
            index = cursor
            in_group = (
                0 < index < len(terms)
                and terms[index - 1].repeated
                and terms[index].repeated
            )
            terms.insert(
                index,
                Term(child.label, optional=not is_first_sample, repeated=in_group),
            )
        for skipped in terms[cursor:index]:
            skipped.optional = True
        for revisited in terms[index:cursor]:
            revisited.repeated = True
        yield _generalize_wrapper(terms[index], child)
        cursor = index + 1
    for missing in terms[cursor:]:
        missing.optional = True
    if len(labels) < len(terms):
        yield _merge_repeated_terms(terms)


def find_matching_term(terms: list[Term], cursor: int, target: Term) -> int | None:
    """Return the index of the next term matching ``target``, or else the nearest earlier one."""
    ahead = range(cursor, min(len(terms), cursor + SEARCH_WINDOW))
    behind = range(max(0, cursor - SEARCH_WINDOW), cursor)
    far_ahead = range(ahead.stop, len(terms))
    far_behind = range(behind.start)
    for index in chain(ahead, reversed(behind), far_ahead, reversed(far_behind)):
        if terms[index].label == target.label and _has_similar_children(
            terms[index], target
        ):
            return index
    return None


def _has_similar_children(term: Term, other: Term) -> bool:
    """Check that shared child types outnumber required child types found in only one term.

    Only unnamed layout terms and wildcards are compared; other terms always count as similar.
    """
    is_wildcard = WILDCARD_NAME in term.label
    if not (is_wildcard or term.label in LAYOUT_TAGS) or not (
        term.terms or other.terms
    ):
        return True
    get_type = _normalize_tag if is_wildcard else attrgetter("label")
    shared = set(map(get_type, term.terms)) & set(map(get_type, other.terms))
    required = {
        get_type(child)
        for child in chain(term.terms, other.terms)
        if not child.optional
    }
    return len(shared) > len(required - shared)


def _merge_repeated_terms(terms: list[Term]) -> Generator:
    """Merge each optional or repeated term into an earlier match and mark the span as repeated."""
    label_counts = Counter(term.label for term in terms)
    for index in reversed(range(len(terms))):
        term, start = terms[index], max(0, index - SEARCH_WINDOW)
        if label_counts[term.label] > 1 and (term.optional or term.repeated):
            match_offset = find_matching_term(terms[start:index], index - start, term)
            if match_offset is not None:
                term.optional = False
                yield _generalize_wrapper(terms[start + match_offset], terms.pop(index))
                for member in terms[start + match_offset : index]:
                    member.repeated = True


def _normalize_tag(term: Term) -> str:
    tag = term.tag
    return tag if tag in LAYOUT_TAGS or tag in SEMANTIC_TAGS else "div"


def unnamed(term: Term) -> Term:
    """Return a copy of the term with its name replaced by a wildcard."""
    suffix = term.label[-1] if term.label.endswith((FURNITURE, DOUBTFUL)) else ""
    return replace(term, label=_normalize_tag(term) + WILDCARD_NAME + suffix)


def merge_rare_names(wrapper: Term) -> None:
    """Merge optional terms with rare names into wildcards, one per type of content.

    Unnamed layout terms are identified by the names they contain, so rare ones are merged too.
    """
    max_rare_count = max(1, wrapper.seen // RARE_AMONG_PAGES)

    def is_rare(term: Term) -> bool:
        return (
            term.optional
            and term.seen <= max_rare_count
            and term.label not in SEMANTIC_TAGS
        )

    parents = [wrapper]
    for parent in parents:
        if sum(map(is_rare, parent.terms)) > FEW_NAMES:
            terms, parent.terms, wildcards = parent.terms, [], []
            for term in terms:
                if is_rare(term) or WILDCARD_NAME in term.label:
                    term = unnamed(term)
                    if (index := find_matching_term(wildcards, 0, term)) is not None:
                        generalize_wrapper(wildcards[index], term)
                        continue
                    wildcards.append(term)
                parent.terms.append(term)
        parents.extend(parent.terms)


def to_json(wrapper: Term) -> str:
    """Serialize the wrapper as a flat, breadth-first array of terms with their child counts."""
    terms = [wrapper]
    for term in terms:
        terms.extend(term.terms)
    get_fields = attrgetter("seen", "chars", "literal", "optional", "repeated")
    rows = [[term.label, len(term.terms), *get_fields(term)] for term in terms]
    return json.dumps(rows, separators=(",", ":"))


def from_json(text: str) -> Term:
    """Deserialize a wrapper written by ``to_json``."""
    rows = json.loads(text)
    terms = [Term(label, [], *fields) for label, _, *fields in rows]
    children = iter(terms[1:])
    for term, (_, n_children, *_) in zip(terms, rows):
        term.terms.extend(islice(children, n_children))
    return terms[0]


def wrapper_to_regex(wrapper: Term) -> str:
    """Render the wrapper as a regex over tags, ``#PCDATA`` slots and ``#FIXED`` literals."""
    return "".join(run_trampolined(_render_term(wrapper, optional=False)))


def _render_term(term: Term, optional: bool) -> Generator:
    if optional:
        yield from ("(", _render_term(term, optional=False), ")?")
    elif term.label in (TEXT, LINKS):
        yield "#PCDATA" if term.literal is None else "#FIXED"
    else:
        yield "" if term.label == PAGE else f"<{term.label}>"
        for repeated, group in groupby(term.terms, key=attrgetter("repeated")):
            children = list(group)
            if repeated:
                yield from (
                    "(",
                    *(_render_term(child, len(children) > 1) for child in children),
                    ")",
                )
                yield "*" if all(child.optional for child in children) else "+"
            else:
                yield from (_render_term(child, child.optional) for child in children)
        yield "" if term.label == PAGE else f"</{term.tag}>"
