"""Tests for HTML parsing, wrapper induction and article extraction. All sites are synthetic."""

import html
import re
from functools import reduce

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimwright.llm.extraction import (
    extract_main_text,
    infer_wrapper,
    learn_wrappers,
    get_article_text,
)
from claimwright.llm.markup import parse_page
from claimwright.llm.queries import page_texts
from claimwright.llm.wrappers import Pattern
from tests.llm.support import to_sorted_tuples, prose, table

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def induce_wrapper(*sources):
    return reduce(
        Pattern.generalise, (Pattern.of_page(parse_page(page)) for page in sources)
    )


def extract(source, *site_pages):
    return get_article_text(parse_page(source), induce_wrapper(source, *site_pages))


def article(page_id):
    return [f"Title {page_id}", *prose(page_id, 24 + 12 * (page_id % 4)).split("\n")]


def make_non_semantic_page(page_id, n_comments=0):
    """Build a page with no semantic tags or class names that identify the article."""
    title, *paragraphs = article(page_id)
    links = "".join(
        f"<li><a href='/{i}'>{prose(i, 3)}</a>" for i in range(page_id, page_id + 4)
    )
    comment = "<div class=r><h4>Reader {}</h4><p>{}</p></div>"
    comments = "".join(
        comment.format(i, prose(900 + page_id + i, 12)) for i in range(n_comments)
    )
    return f"""<div class=a><ul>{links}</ul></div><div class=b>{prose(77, 200)}</div>
        <div class=c><h1>{title}</h1><p>{paragraphs[0]}<p>Please support our work.
        <p>{"<p>".join(paragraphs[1:])}<ul>{links}</ul></div>
        <div class=d>{comments}</div><div class=e>Printed on day {page_id}</div>"""


@pytest.mark.parametrize(
    "pages, expected",
    [
        (["<h1>a</h1><p>b", "<h1>c</h1><p>d"], "h1(#text) p(#text)"),
        (
            ["<h1>a</h1><p>b", "<h1>c</h1><h2>d</h2><p>e"],
            "h1(#text) h2(#text)? p(#text)",
        ),
        (["<ul><li>a</ul>", "<ul><li>b<li>c<li>d</ul>"], "ul(li(#text)+)"),
        (
            ["<dl><dt>a<dd>b</dl>", "<dl><dt>c<dd>d<dt>e<dd>f</dl>"],
            "dl((dt(#text) dd(#text))+)",
        ),
        (["<div>a</div><div>b</div>"] * 2, "div(#text) div(#text)"),
        (["<div>a</div><p>b", "<div>c</div><div>d</div><p>e"], "div(#text)+ p(#text)"),
        (["<p>a<h2>b</h2><p>c<p>d", "<p>e"], "(p(#text)? h2(#text)?)+"),
    ],
)
def test_mismatches_generalise_to_slots_optionals_and_repeats(pages, expected):
    assert (
        str(induce_wrapper(*pages))
        == str(induce_wrapper(*reversed(pages)))
        == f"body({expected})"
    )


@pytest.mark.parametrize(
    "source, expected",
    [
        ("", ""),
        ("plain\n text", "plain text"),
        ("<p>a &amp;lt; b&nbsp;&#233;&#x41; <b>c</b>d</p>", "a &lt; b éA cd"),
        ("<p><b>one<br>two<p>three", "one\ntwo\nthree"),
        (
            "<title>no</title><script>x='</p>'</script><!-- <p>no --><p title='a>b'>1 < 2",
            "1 < 2",
        ),
        ("<p>a <button>no</button>b<svg/> c<script>never ended", "a b c"),
        (
            "<nav>no</nav><article><h1>T</h1></article><div>a longer stray text</div>",
            "T",
        ),
        (
            "<article><header><h1>T</h1>by me</header><p>a<article>reply</article></article>",
            "T\na",
        ),
        (
            "<header><h1>Site</h1></header><p>a<div hidden>no</div><form>no</form><p>b",
            "a\nb",
        ),
        (
            "<form><div class=has-sidebar><main><h1>T</h1><p>a</main><aside>no</aside>",
            "T\na",
        ),
        (
            "<main><section>a</section><section>a far longer one</section>",
            "a\na far longer one",
        ),
        (
            "<h1>T</h1><div class=x><p>much more than the title</div>",
            "T\nmuch more than the title",
        ),
        (
            "<article><p>a<div class=ad-top>no</div><p><a href=x>b</a><td>c<td>d",
            "a\nb\nc\nd",
        ),
        ("<article class='post category-social tag-cookies'><h2>T</h2><p>a", "T\na"),
        ("<article><p>a<div class=shareTools>no</div><div CLASS=xAdK>b</div>", "a\nb"),
        (
            "<article><p>a<div><h3>2 comments</h3><p>no</div><h3>2 ways</h3>",
            "a\n2 ways",
        ),
    ],
)
def test_extracts_text_from_single_page(source, expected):
    assert extract(source) == expected


def test_handles_long_deeply_nested_and_malformed_pages():
    lines = prose(0, 120_000).split("\n")
    assert extract("<article><p>" + "<p>".join(lines)) == "\n".join(lines)
    assert extract("<div>" * 20_000 + "deep") == "deep"
    assert extract("a &#" + "9" * 5000 + "; " + "<b " * 50_000) == "a �"


def test_site_wrapper_succeeds_where_single_page_extraction_fails():
    pages = [
        make_non_semantic_page(page_id, n_comments=page_id % 3 * 20)
        for page_id in range(8)
    ]
    for page_id, source in enumerate(pages):
        assert extract(source, *pages) == "\n".join(article(page_id))
    assert extract(pages[1]) != "\n".join(article(1))


@pytest.mark.parametrize(
    "layout",
    [
        "<div id=top><h1>Site</h1>{teaser}</div><div class=post><h2>{title}</h2>{body}</div>",
        "<table><tr><td>Site<tr><td>{links}<td><h1>{title}</h1>{body}<td>{teaser}</table>",
        "<div>{links}</div><div><h1>{title}</h1>{body}</div><div><h3>Talk</h3>{talk}</div>",
        "<div class=x1>{links}</div><div class=x2><p>{title}{body}</div><div class=x3>{talk}</div>",
        "<main><h1>{title}</h1>{body}<section><h2>Talk</h2>{talk}</section></main>",
        "<main><h1>{title}</h1><div class=x1>{body}</div><div class=x2>{talk}</div></main>",
        "<div class=x1><h1>{title}</h1>{body}<div class=x2><h3>{n} replies</h3>{talk}</div></div>",
        "<form><div>{links}</div><div class='post-{n} post'><h1>{title}</h1>{body}</div></form>",
        "<div class=with-sidebar><div><h1>{title}</h1>{body}</div><div class=sidebar>{teaser}",
    ],
)
def test_extracts_articles_from_common_layouts(layout):
    def make_page(n):
        title, *paragraphs = article(n)
        return layout.format(
            n=n,
            title=title,
            body="".join(f"<p>{text}</p>" for text in paragraphs),
            teaser=f"<p>{prose(50 + n, 6)}</p>",
            links=f"<a href=/>{prose(60 + n, 40)}</a>",
            talk="".join(
                f"<div><p>Reader {n}<p>{prose(n + i, 8)}</div>" for i in range(3 * n)
            ),
        )

    pages = [make_page(n) for n in range(6)]
    assert [extract(source, *pages).split("\n") for source in pages] == [
        article(n) for n in range(6)
    ]


@pytest.mark.parametrize("lead, least", [("h2", 0), ("b", 2)])
def test_titled_steps_and_interviews_are_not_classified_as_comments(lead, least):
    def make_turns(n):
        return [(f"Turn {n}.{i}", prose(10 * n + i, 8)) for i in range(least + n)]

    def make_page(n):
        records = "".join(
            f"<div><{lead}>{name}</{lead}><p>{body}</div>"
            for name, body in make_turns(n)
        )
        return f"<main><h1>Title {n}</h1><p>{prose(n, 12)}<div class=x>{records}</div></main>"

    pages = [make_page(n) for n in range(5)]
    expected = [
        "Title 4",
        prose(4, 12),
        *(text for turn in make_turns(4) for text in turn),
    ]
    assert extract(pages[4], *pages).split("\n") == expected


def test_near_duplicate_pages_are_not_treated_as_boilerplate():
    duplicates = [f"<h1>Title</h1><p>The same long text<p>{i}" for i in range(5)]
    assert extract(*duplicates) == "Title\nThe same long text\n0"
    revisions = [
        f"<h1>Title</h1><p>The same<p>The text of revision {i}" for i in range(5)
    ]
    assert extract(*revisions) == "Title\nThe same\nThe text of revision 0"


def test_extracts_elements_missing_from_pruned_wrapper():
    pages = [
        f"<article><h1>{n}</h1><div class={'x' * n}>text {n}</div>"
        for n in range(1, 30)
    ]
    wrapper = induce_wrapper(*pages).prune(max_parts=5)
    assert str(wrapper) == "body(article(h1(#text)))"
    assert get_article_text(parse_page(pages[6]), wrapper) == "7\ntext 7"


def test_wrapper_size_is_bounded_with_per_page_element_ids():
    names = ["".join(prose(n, 4).split()) for n in range(500)]
    wrapper = infer_wrapper(
        parse_page(f"<h1>{name}</h1><div id={name}>text") for name in names
    )
    assert wrapper.pages == 500 and wrapper.size() <= 20


TAG_SOUP = st.lists(
    st.sampled_from(
        "<p> </p> <div> </div> <ul> <li> <h1> <dt> <dd> <td> <nav> <br> a b <".split()
    ),
    max_size=40,
).map("".join)


@settings(deadline=None)
@given(st.lists(TAG_SOUP, min_size=1, max_size=5))
def test_arbitrary_html_yields_serializable_wrapper_and_normalized_text(pages):
    wrapper = induce_wrapper(*pages)
    assert Pattern.from_json(wrapper.to_json()) == wrapper
    for source in pages:
        text = get_article_text(parse_page(source), wrapper)
        assert all(line == " ".join(line.split()) != "" for line in text.splitlines())


def test_learns_wrappers_per_host_and_preserves_edge_case_rows(spark):
    site_rows = [
        (n, f"https://Big.example:8080/{n}", make_non_semantic_page(n))
        for n in range(30)
    ]
    edge_cases = [
        (100, "http://small.example", "<div class=c><p>Please support our work.</div>"),
        (101, None, "<p>no address"),
        (None, "not an address", "<p>no id"),
        (102, "https://big.example/null", None),
        (103, "https://big.example/empty", ""),
    ]
    pages = table(spark, [*site_rows, site_rows[0], *edge_cases], PAGE_SCHEMA)
    texts = ["\n".join(article(n)) for n in [*range(30), 0]]
    texts += ["Please support our work.", "no address", "no id", "", ""]
    expected = [
        (*row[:2], text)
        for row, text in zip(
            [*site_rows, site_rows[0], *edge_cases], texts, strict=True
        )
    ]

    wrappers = learn_wrappers(pages)
    page_counts = {
        host: Pattern.from_json(wrapper).pages for host, wrapper in wrappers.collect()
    }
    assert page_counts == {"big.example": 31, "small.example": 1}
    assert to_sorted_tuples(extract_main_text(pages, wrappers)) == to_sorted_tuples(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).collect() == []


def test_page_texts_query_returns_article_element_text(spark, folders):
    pages = spark.read.parquet(f"{folders['medium']}/pages.parquet")
    rows = (
        page_texts(spark, folders["medium"]).join(pages, ["page_id", "url"]).collect()
    )
    assert len(rows) == pages.count()
    for row in rows:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        lines = filter(
            None, (" ".join(html.unescape(block).split()) for block in blocks)
        )
        assert (row.text, row.n_chars) == ("\n".join(lines), len(row.text))
