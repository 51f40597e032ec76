"""Tests for wrapper inference and main-text extraction."""

import html
import re
from itertools import batched

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import queries
from ledgerloom.llm.extraction import extract_main_text, infer_wrappers
from ledgerloom.llm.main_text import extract_main_blocks
from ledgerloom.llm.page_tokens import PAGE, Term, read_page
from ledgerloom.llm.regions import Region
from ledgerloom.llm.wrappers import (
    generalize_wrapper,
    wrapper_to_regex,
    merge_rare_names,
    from_json,
    to_json,
)
from tests.builders import rows_of
from tests.llm.corpus import prose, with_conflicting_columns

SCHEMA = "page_id bigint, url string, html string"


def fit_wrapper(pages):
    wrapper = Term(PAGE)
    for page in pages:
        generalize_wrapper(wrapper, read_page(page))
    return wrapper


def extract_blocks(page, wrapper=None):
    return extract_main_blocks(read_page(page), wrapper and Region.of(wrapper))


def make_sentence(seed, num_words):
    return " ".join(prose(seed, num_words).split())


def unmarked_page(seed):
    """Return a page without semantic markup, along with its expected article blocks."""
    title = make_sentence(seed, 5)
    paragraphs = [
        make_sentence(100 * seed + i, 60 if seed else 2) for i in range(1 + seed % 4)
    ]
    links = "".join(
        f"<li><a href='/{i}'>{make_sentence(seed + i, 3)}</a>" for i in range(4)
    )
    promo = f"<div>{make_sentence(seed + 50, 12)}</div>" if seed % 2 == 0 else ""
    page = (
        f"<div><ul>{links}</ul></div>{promo}"
        f"<div><h1>{title}</h1><p>{'</p><p>'.join(paragraphs)}</p>"
        f"<div>Tell your friends about us</div><ul>{links}</ul></div>"
        f"<div><h3>About us</h3><div>{make_sentence(7, 300)}</div></div><div>Page {seed}</div>"
    )
    return page, [title, *paragraphs]


@pytest.mark.parametrize(
    "pages, expected",
    [
        (["<h1>a</h1><p>x</p>", "<h1>b</h1><p>x</p>"], "<h1>#PCDATA</h1><p>#FIXED</p>"),
        (["<p>a</p>", "<h2>x</h2><p>b</p>"], "(<h2>#FIXED</h2>)?<p>#PCDATA</p>"),
        (["<div>a</div><div>b</div>"] * 2, "<div>#FIXED</div><div>#FIXED</div>"),
        (["<div>a</div><div>b</div>", "<div>c</div>" * 3], "(<div>#PCDATA</div>)+"),
        (["<div>c</div>" * 3, "<div>a</div><div>b</div>"], "(<div>#PCDATA</div>)+"),
        (["<ul><li>a<li>b</ul>", "<ul></ul>"], "<ul>(<li>#PCDATA</li>)*</ul>"),
        (
            ["<dl><dt>a<dd>b</dl>", "<dl><dt>c<dd>d<dt>e<dd>f</dl>"],
            "<dl>((<dt>#PCDATA</dt>)?(<dd>#PCDATA</dd>)?)+</dl>",
        ),
    ],
)
def test_generalizes_mismatches_to_fields_optionals_and_repeats(pages, expected):
    assert wrapper_to_regex(fit_wrapper(pages)) == expected


@pytest.mark.parametrize(
    "heading",
    [
        "Comments",
        "{} comments",
        "Kommentare ({})",
        "Comentarios:",
        "Related articles",
        "Publicité",
    ],
)
def test_excludes_boilerplate_identified_only_by_heading(heading):
    def make_page(seed):
        blocks = [make_sentence(seed, 5), make_sentence(100 + seed, 40)]
        thread = "".join(
            f"<div><p>{make_sentence(200 + seed + i, 50)}</p></div>"
            for i in range(seed)
        )
        article = "<div class='a1'><h1>{}</h1><p>{}</p></div>".format(*blocks)
        return (
            f"{article}<div class='b2'><h3>{heading.format(seed)}</h3>{thread}</div>",
            blocks,
        )

    pages, articles = zip(*map(make_page, range(8)))
    for wrapper in (fit_wrapper(pages), None):
        assert [extract_blocks(page, wrapper) for page in pages] == list(articles)


@pytest.mark.parametrize(
    "page, heading",
    [
        (
            "<article><h1>{}</h1><p>{}</p><section><h2>{}</h2><p>{}</section></article>",
            "Comments",
        ),
        ("<div><h1>{}</h1><p>{}</p><h2>{}</h2><p>{}</div>", "Comments"),
        (
            "<div><h1>{}</h1><p>{}</p><section><h2>{}</h2><p>{}</section></div>",
            "Comments in C",
        ),
    ],
)
def test_keeps_article_section_with_comments_heading(page, heading):
    blocks = [make_sentence(1, 5), make_sentence(2, 40), heading, make_sentence(3, 40)]
    assert extract_blocks(page.format(*blocks)) == blocks


def test_wrapper_finds_article_missed_by_single_page_extraction():
    pages, articles = zip(*map(unmarked_page, range(12)))
    merged = fit_wrapper(pages[:5])
    generalize_wrapper(merged, from_json(to_json(fit_wrapper(pages[5:]))))
    for wrapper in (fit_wrapper(pages), fit_wrapper(pages[::-1]), merged):
        assert [extract_blocks(page, wrapper) for page in pages] == list(articles)
    assert extract_blocks(pages[0]) != articles[0]


@pytest.mark.parametrize(
    "page, expected",
    [
        ("plain &amp;amp; &#233;&#x41; 1 < 2", ["plain &amp; éA 1 < 2"]),
        ("<p>a<b>b</b>\n\t c<br>d<p>e</p></p></div>f", ["ab c d", "e", "f"]),
        (
            "<title>t</title><script>'</p>x'</script><!-- <p>y --><p title='>'>a<style>b",
            ["a"],
        ),
        ("<nav>m</nav><form>f</form><footer>c</footer>", []),
        ("<div>" * 5_000 + "deep", ["deep"]),
        ("<p>&#" + "9" * 5_000 + ";", ["�"]),
        (
            "<header><h1>Site</h1></header><div class='cookieBar'>ok?</div><article>"
            "<header><h1>T</h1></header><p>a</p><div class='ad-slot'>buy</div><p><a href=x>b</a>"
            "<table><tr><td>c<td>d</table><p>a</p><section id=comments><article><p>rude words"
            "</article></section></article><aside>more</aside>",
            ["T", "a", "b", "c", "d", "a"],
        ),
        (
            "<form><nav>m</nav><div><h1>T</h1><div><p>a long text</div></div></form>",
            ["T", "a long text"],
        ),
        (
            "<div><h1>T</h1><p>i</p><div><p>much more text</p></div></div>",
            ["T", "i", "much more text"],
        ),
    ],
    ids=range(9),
)
def test_extracts_single_page_without_wrapper(page, expected):
    assert extract_blocks(page) == expected


@pytest.mark.parametrize("depth", [98, 150, 5_000])
@pytest.mark.parametrize(
    "body",
    [
        "<h1>T</h1><p>a</p><nav>m</nav><form>f</form><p>b</p><footer>c</footer>",
        "<h1>T</h1><p>a</p><p>b</p><div><h3>Comments</h3><p>a long thread</p></div>",
        "<h1>T</h1><p>a</p><div class=comments>{down}x{up}<p>a long thread</p></div><p>b</p>",
        "<form>{down}<nav>m</nav><h1>T</h1><p>a</p><p>b</p>{up}</form>",
    ],
    ids=range(4),
)
def test_removes_boilerplate_at_any_nesting_depth(body, depth):
    page = "<div>" * depth + body.format(down="<div>" * depth, up="</div>" * depth)
    for wrapper in (None, from_json(to_json(fit_wrapper([page] * 2)))):
        assert extract_blocks(page, wrapper) == ["T", "a", "b"]


@pytest.mark.parametrize("depth", [40, 150, 3_000])
def test_finds_article_with_deep_outer_and_inner_nesting(depth):
    open_tags = "<div>" * depth
    close_tags = "</div>" * depth
    page = f"{open_tags}<p>blurb</p><article>{open_tags}<h1>T</h1><p>a<p>b{close_tags}</article><p>more blurb{close_tags}"
    assert extract_blocks(page) == ["T", "a", "b"]


ARTICLE_TEMPLATE = "<h1>{0}</h1><p>{1}</p><p>{2}</p>"
COMMENT_TEMPLATE = "<div class=item><b>{3}</b><p>{4}</p></div>"


@pytest.mark.parametrize(
    "template, expected",
    [
        (
            "<section class=layout-sidebar><article>"
            + ARTICLE_TEMPLATE
            + "</article></section>",
            "0 1 2",
        ),
        (
            "<div class=content-sidebar-wrap><main><article><h2>{0}</h2><p>{1}</article></main>"
            "<div class=sidebar><p>{4}</div></div>",
            "0 1",
        ),
        (
            "<div class=layout-sidebar><article><h2>{0}</h2><p>{1}</article></div>",
            "0 1",
        ),
        (
            "<h1>{0}</h1><div class='entry-content share-enabled'><p>{1}<p>{2}</div>",
            "0 1 2",
        ),
        (
            "<article><h1>{0}</h1><div class='text social-embeds'><p>{1}<p>{2}</div>",
            "0 1 2",
        ),
        (
            "<article><h1>{0}</h1><p>{4}</p><section id=social-media><p>{1}</section>",
            "0 4 1",
        ),
        (
            "<article>"
            + ARTICLE_TEMPLATE
            + "<section id=legal-status><h2>{3}</h2><p>{4}",
            "0 1 2 3 4",
        ),
        (
            "<article>" + ARTICLE_TEMPLATE + "<table><tr><td>Price<td>{3}</table>",
            "0 1 2 Price 3",
        ),
        (
            "<article><p>{1}</p><div><table><tr><td><a href=x>{0}</a><td>$5</table>",
            "1 0 $5",
        ),
        (
            "<div class=a>"
            + ARTICLE_TEMPLATE
            + "</div><div class=b>"
            + COMMENT_TEMPLATE * 3
            + "</div>",
            "0 1 2",
        ),
        (
            "<div>"
            + ARTICLE_TEMPLATE
            + "</div><div>"
            + "<div><p>{4}</p></div>" * 3
            + "</div>",
            "0 1 2",
        ),
        (
            "<article>"
            + ARTICLE_TEMPLATE
            + "<div class=b>"
            + COMMENT_TEMPLATE * 3
            + "</div></article>",
            "0 1 2",
        ),
        (
            "<article>"
            + ARTICLE_TEMPLATE
            + "<h2>Steps</h2><div>"
            + COMMENT_TEMPLATE * 2,
            "0 1 2 Steps 3 4 3 4",
        ),
        (
            "<h1>{0}</h1><p>{1}</p><div>" + "<div class=block><p>{4}</p></div>" * 2,
            "0 1 4 4",
        ),
        (
            "<div>"
            + ARTICLE_TEMPLATE
            + "</div><div class=sidebar><p>{4}<p>{4}<p>{4}</div>",
            "0 1 2",
        ),
        (
            "<div>"
            + ARTICLE_TEMPLATE
            + "</div><div class=related><article><p>{4}</article></div>",
            "0 1 2",
        ),
        (
            "<article>"
            + ARTICLE_TEMPLATE
            + "<div class=promo><p>{4}<p>{4}<p>{4}</div></article>",
            "0 1 2",
        ),
        ("<div class=left><p>{1}</div><div class=right><p>{1}</div>", "1 1"),
        ("<div class=a>" + ARTICLE_TEMPLATE + "</div>" + COMMENT_TEMPLATE * 3, "0 1 2"),
        (
            "<article>"
            + ARTICLE_TEMPLATE
            + "<section><article><p>{4}</article></section>",
            "0 1 2",
        ),
        (
            "<article>" + ARTICLE_TEMPLATE + "<div id=legal><h2>Legal</h2><p>{4}</div>",
            "0 1 2 Legal 4",
        ),
        ("<article class='post comments-open'><h2>{0}</h2><p>{1}</article>", "0 1"),
        ("<div><h1>{0}</h1><p>{2}</p></div><div class=b><p>{4}<p>{4}</div>", "0 2 4 4"),
        ("<table><tr><td><a href=a>Home</a><td><p>{1}<p>{2}</table>", "1 2"),
        ("<article><h1>{0}</h1><p>{1}</p><div>" + COMMENT_TEMPLATE * 2, "0 1 3 4 3 4"),
        (
            "<article>"
            + ARTICLE_TEMPLATE
            + "<section><h4>{3}</h4><p>{4}</section>" * 2,
            "0 1 2 3 4 3 4",
        ),
    ],
    ids=range(26),
)
def test_handles_class_names_tables_comment_threads_and_ties(template, expected):
    word_counts = (5, 50, 40, 2, 90)
    texts = [
        [make_sentence(10 * seed + i, n) for i, n in enumerate(word_counts)]
        for seed in range(10)
    ]
    pages = [template.format(*page_texts) for page_texts in texts]
    expected_blocks = [
        [page_texts[int(b)] if b.isdigit() else b for b in expected.split()]
        for page_texts in texts
    ]
    for wrapper in (fit_wrapper(pages), None):
        assert [extract_blocks(page, wrapper) for page in pages] == expected_blocks


def test_preserves_text_of_duplicate_articles_and_rare_elements():
    template = "<nav>m</nav><article><h1>T</h1><p>same</p></article><div>{}</div>"
    wrapper = fit_wrapper(template.format(i) for i in range(9))
    assert extract_blocks(template.format(0), wrapper) == ["T", "same"]
    rare_page = "<article><h1>U</h1><pre>code</pre><ol><li>item</ol></article>"
    wrapper.terms = [Term(term.label, seen=term.seen) for term in wrapper.terms[:2]]
    assert extract_blocks(rare_page, wrapper) == ["U", "code", "item"]


TAGS = (
    "<div> </div> <p> </p> <li> <td> <tr> <h2> <section> <b> <br> <blockquote>".split()
)


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from([*TAGS, "word"] + ["word"] * 5)),
        min_size=1,
        max_size=6,
    )
)
def test_preserves_article_words_in_malformed_html(token_lists):
    pages = [
        "<article>"
        + "".join(
            f" w{page_id}x{i} " if token == "word" else token
            for i, token in enumerate(tokens)
        )
        for page_id, tokens in enumerate(token_lists)
    ]
    wrapper = fit_wrapper(pages)
    for page in pages:
        assert " ".join(extract_blocks(page, wrapper)).split() == re.findall(
            r"w\d+x\d+", page
        )


def test_infers_host_wrappers_across_partitions_and_keeps_edge_case_rows(spark):
    pages, articles = zip(*map(unmarked_page, range(12)))
    rows = [(i, f"https://me@A.example:8{i}/x", page) for i, page in enumerate(pages)]
    long_text = make_sentence(1, 100_000)
    rows += [
        (20, None, "<p>x"),
        (20, None, "<p>x"),
        (21, "b.example", None),
        (22, "::", long_text),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA).repartition(3), "text", "host"
    )
    assert rows_of(extract_main_text(pages_df), "page_id", "text", "host") == [
        *((i, "\n\n".join(blocks), "mine") for i, blocks in enumerate(articles)),
        (20, "x", "mine"),
        (20, "x", "mine"),
        (21, "", "mine"),
        (22, long_text, "mine"),
    ]
    page_counts = {
        host: from_json(wrapper).seen
        for host, wrapper in infer_wrappers(pages_df).collect()
    }
    assert page_counts == {"a.example": 12, "b.example": 1}
    assert extract_main_text(pages_df.limit(0)).collect() == []


def make_class_name(number):
    """Return a unique class name for a number, using letters because labels drop digits."""
    return "x" + "".join("abcdefghij"[int(digit)] for digit in str(number))


def test_large_wrapper_is_not_truncated(spark):
    menu = "".join(
        f"<div class={make_class_name(i)}><a href=/>link</a></div>"
        for i in range(1_100)
    )
    pages, articles = zip(*map(unmarked_page, range(36)))
    pages = [f"<nav>{menu}</nav>{page}" for page in pages]
    wrapper = fit_wrapper(pages)
    assert [extract_blocks(page, wrapper) for page in pages] == list(articles)
    rows = [(i, "a.example", page) for i, page in enumerate(pages)]
    for num_partitions in (1, 3):
        pages_df = spark.createDataFrame(rows, SCHEMA).repartition(num_partitions)
        assert rows_of(extract_main_text(pages_df), "page_id", "text") == [
            (i, "\n\n".join(blocks)) for i, blocks in enumerate(articles)
        ]


def test_aligns_pages_among_hundreds_of_layouts():
    pages = [
        f"<div class={make_class_name(i % 300)}><p>{make_sentence(i, 9)}</div>"
        for i in range(900)
    ]
    root_region = Region.of(fit_wrapper(pages))
    assert [part.term.seen for part in root_region.parts] == [3] * 300
    assert all(
        root_region.align(read_page(page))[0][1] in root_region.parts for page in pages
    )


def test_wrapper_size_is_bounded_with_per_page_class_names(spark):
    def make_page(seed):
        page, blocks = unmarked_page(seed)
        class_names = (make_class_name(100 * seed + i) for i in range(100))
        return re.sub(
            "<div>", lambda _: f"<div class={next(class_names)}>", page
        ), "\n\n".join(blocks)

    pages, articles = zip(*map(make_page, range(1_200)))
    rows = [(i, "a.example", page) for i, page in enumerate(pages)]
    pages_df = spark.createDataFrame(rows, SCHEMA).coalesce(2)
    assert len(infer_wrappers(pages_df).first().wrapper) < 10 * len(
        to_json(fit_wrapper(pages[:1]))
    )
    assert rows_of(extract_main_text(pages_df), "page_id", "text") == list(
        enumerate(articles)
    )


@pytest.mark.parametrize(
    "template",
    [
        "<div><div class={name}>{title}<p>{one}<p>{two}</div></div>",
        "<table><tr><td><div id={name}>{title}<p>{one}<p>{two}</div></table>",
        "<div>{title}<p class={name}>{one}<p class=z{name}>{two}</div>",
        "<x-{name}><y-{name}>{title}<p>{one}<p>{two}</x-{name}>",
        "<div class=story>{title}<p>{one}<p>{two}<{name}></div>",
    ],
)
def test_merges_generated_names_in_plain_containers_and_custom_tags(template):
    def make_page(seed):
        title, first_para, second_para = (
            make_sentence(3 * seed + i, n) for i, n in enumerate((4, 30, 30))
        )
        name = f"q{make_class_name(seed)}z"
        heading = f"<h1>{title}</h1>"
        page = template.format(
            name=name, title=heading, one=first_para, two=second_para
        )
        return f"{page}<div><p>{make_sentence(0, 200)}</div>", [
            title,
            first_para,
            second_para,
        ]

    pages, articles = zip(*map(make_page, range(1, 401)))
    wrapper = Term(PAGE)
    for batch in batched(pages, 50):
        generalize_wrapper(wrapper, fit_wrapper(batch))
        merge_rare_names(wrapper)
    assert len(to_json(wrapper)) < 2 * len(to_json(fit_wrapper(pages[:1])))
    assert [extract_blocks(page, wrapper) for page in pages] == list(articles)


def test_page_articles_matches_article_element_on_sample_data(spark, sample_dir):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.S)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n\n".join(filter(None, blocks))

    pages = rows_of(spark.read.parquet(f"{sample_dir}/pages.parquet"))
    assert rows_of(queries.page_articles(spark, sample_dir)) == [
        (page_id, url, text := extract_article_text(page), len(text))
        for page_id, url, page in pages
    ]
