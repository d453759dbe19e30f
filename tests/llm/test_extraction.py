"""Round-trip tests for HTML extraction: render articles in site templates and recover the text."""

import random
from html import escape

import pytest

from stocktrace.llm.core.dom import parse_html
from stocktrace.llm.extraction import extract_main_text
from stocktrace.llm.wrappers import (
    PageStructure,
    Skeleton,
    extract_article_text,
    simple_tree_matching,
)
from tests.llm.corpus import generate_words, with_clashing_columns
from tests.support import to_multiset, create_df, rows

SITE_TEMPLATES = {
    "declared.example": """<!DOCTYPE html><html><head><title>{other}</title>
        <script>var end = "</p>";</script></head><body><header><h1>Site</h1></header>
        <nav><a href="/">{other}</a></nav><div class="top-ad">{other}</div>
        <main><article><h1>{title}</h1>{body}<p>Tell a friend about us.<aside>{other}</aside>
        </article><section id="comments"><article><p>{long}</p></article></section></main>
        <form><label>{other}</label></form><footer>&copy; {other}</footer>""",
    # No semantic markup: boilerplate can only be detected by comparing pages.
    "opaque.example": """<div class=a>Welcome to our site, where we say the same every day.</div>
        <div class=b><div class=c><p>About us: {constant}</p></div>
        <div class=d><h2>{title}</h2><p>Listen to this story{body}<p>Printed on request.</div>
        <div class=e><p>{other}</div></div><div class=f>All rights reserved</div>""",
    "talkative.example": """<div class="k3ad7f has-sidebar"><div class=c1><h1>{title}</h1>{body}
        <div class=c4><a href=/buy>{other}</a></div><div><h3>Related posts</h3><p>{other}</div>
        </div><div class=c2><div><p>{long}</div></div><div class=c3><p>{other}</div></div>""",
    "split.example": """<div class=t><h1>{title}</h1></div><div class=u>{other}</div>
        <div class=v>{body}</div><div class=w><p>{constant}</div>""",
    "tables.example": """<table><tr><td><a href=/a>{other}</a> <a href=/b>{other}</a>
        <td><h1>{title}</h1>{body}<td><p>{constant}</table>""",
}


def pages(spark, values):
    return create_df(spark, "page_id long, url string, html string", values)


def generate_article_page(host, rng):
    def make_sentence(length):
        return " ".join(generate_words(rng, length))

    blocks = [
        make_sentence(5),
        *(make_sentence(30) + ' & "é" <3' for _ in range(rng.randint(1, 6))),
    ]
    body = "".join(
        f"<p><b>{escape(block[:3])}</b>{escape(block[3:])}\n" for block in blocks[1:]
    )
    boilerplate = {
        "other": make_sentence(6),
        "long": make_sentence(300),
        "constant": "Since long ago. " * 150,
    }
    return SITE_TEMPLATES[host].format(
        title=blocks[0], body=body, **boilerplate
    ), " ".join(blocks)


def test_extracts_articles_from_site_templates(spark):
    rng = random.Random(16)
    cases = [
        (f"https://{host}/{n}", *generate_article_page(host, rng))
        for host in SITE_TEMPLATES
        for n in range(20)
    ]
    # With no other pages to compare, the last sentence cannot be detected as boilerplate.
    html, text = generate_article_page("declared.example", rng)
    single_page_urls = [None, *["https://mirror.example/"] * 6]
    cases += [
        (url, html, f"{text} Tell a friend about us.") for url in single_page_urls
    ] + cases[:1] * 2
    cases += [
        ("https://declared.example/null", None, ""),
        ("https://declared.example/empty", "", ""),
        ("https://declared.example/menu", "<nav>Home</nav><footer>End</footer>", ""),
        ("https://opaque.example/plain", "Just  text", "Just text"),
        ("https://deep.example/", "<div>" * 5000 + "core", "core"),
        (
            "https://long.example/",
            "<article>" + "<p>word" * 50_000,
            " ".join(["word"] * 50_000),
        ),
    ]
    pages_df = pages(
        spark, [(n // 2 or None, url, html) for n, (url, html, _) in enumerate(cases)]
    )
    expected = [
        (n // 2 or None, url, text, len(text)) for n, (url, _, text) in enumerate(cases)
    ]
    assert to_multiset(
        extract_main_text(with_clashing_columns(pages_df))
    ) == to_multiset(expected)


def test_detects_template_despite_duplicate_pages(spark):
    rng = random.Random(19)
    cases = [generate_article_page("opaque.example", rng) for _ in range(20)] * 10
    pages_df = pages(
        spark, [(n, "//opaque.example", html) for n, (html, _) in enumerate(cases)]
    )
    assert to_multiset(extract_main_text(pages_df).select("text")) == to_multiset(
        (text,) for _, text in cases
    )


def assert_extracted_text_matches(spark, cases):
    pages_df = pages(
        spark, [(n, "//opaque.example", html) for n, (html, _) in enumerate(cases)]
    )
    expected = [(n, text) for n, (_, text) in enumerate(cases)]
    assert to_multiset(
        extract_main_text(pages_df).select("page_id", "text")
    ) == to_multiset(expected)


def test_detects_separate_template_per_host_layout(spark):
    rng, cases = random.Random(20), []

    def add_pages(count, name, prefix="", widget=""):
        for n in range(count):
            html, text = generate_article_page("opaque.example", rng)
            html = html.replace("About us", f"About {name}").replace(
                "class=", f"class={prefix}"
            )
            cases.append((html + widget.format(n), text))

    add_pages(100, "us")
    for name in "ghijklmnop":
        add_pages(4, name, prefix=name)
        add_pages(4, name, widget=f"<div class={name}>More to come</div>")
    # Each of these pages has a widget with a unique element ID.
    add_pages(5, "the shop", prefix="shop", widget="<div id=q{}>In stock</div>")
    add_pages(5, "us", widget="<div id=r{}>New</div>")
    html, text = generate_article_page("opaque.example", rng)
    cases += [(f"{html}<div class=z>Version {n}</div>", text) for n in range(2)]
    assert_extracted_text_matches(spark, cases)


def test_detects_template_with_large_menu_or_many_siblings(spark):
    rng = random.Random(21)
    submenus = (
        "".join(f"<li><a href=/>Topic {n} {m}</a>" for m in range(50))
        for n in range(25)
    )
    menu = "<nav>" + "".join(f"<ul>{links}</ul>" for links in submenus) + "</nav>"
    widgets = "".join(f"<div class=s{n}><p>Hint {n}</div>" for n in range(1100))
    notices = "".join(f"<p>Term {n} applies." for n in range(100))
    cases = []
    for prefix, suffix in ((menu, ""), (widgets, widgets)):
        for html, text in (
            generate_article_page("opaque.example", rng) for _ in range(6)
        ):
            # Make the article longer than the notices, because a mostly constant slot is
            # treated as a republished article and retained.
            ending = " ".join(generate_words(rng, 500))
            html = html.replace("<p>Printed", f"{notices}<p>{ending}<p>Printed")
            cases.append((prefix + html + suffix, f"{text} {ending}"))
    assert_extracted_text_matches(spark, cases)


def test_outline_is_compact_and_includes_all_slots():
    menu = "<nav><ul>" + "<li><a href=/>Topic</a>" * 3000 + "</nav>"
    table = "<table>" + "<tr class=odd><td>a<tr class=even><td>b" * 3000 + "</table>"
    assert len(PageStructure(parse_html(menu + table)).outline) == 6
    outline = PageStructure(
        parse_html("".join(f"<div id=s{n}>a</div>" for n in range(20_000)))
    ).outline
    assert Skeleton(outline).align(Skeleton(outline)) == {n: n for n in range(20_001)}


def test_removes_boilerplate_and_template_at_any_depth(spark):
    rng, cases = random.Random(22), []
    for opening_tags in ("<div>" * 130, "<div>" * 3000 + "<form><main>"):
        for n in range(4):
            html, text = generate_article_page("opaque.example", rng)
            boilerplate = f"<nav>Menu {n}</nav><div class=ad>Offer {n}</div><footer>End {n}</footer>"
            cases.append(
                (opening_tags + html.replace("</h2>", f"</h2>{boilerplate}"), text)
            )
        assert (
            extract_article_text(
                parse_html(f"{opening_tags}<h1>Title</h1>{boilerplate}<p>Body"), {}
            )
            == "Title Body"
        )
    assert_extracted_text_matches(spark, cases)


def test_article_repeated_on_most_pages_is_not_treated_as_template(spark):
    rng = random.Random(17)
    texts = [" ".join(generate_words(rng, 50))] * 30 + [
        " ".join(generate_words(rng, 50))
    ]
    html = (
        "<div class=ad>{}</div><div class=x><p>{}</p></div><div class=y>Imprint</div>"
    )
    pages_df = pages(
        spark,
        [(n, "//a.example", html.format(n, text)) for n, text in enumerate(texts)],
    )
    assert to_multiset(extract_main_text(pages_df).select("text")) == to_multiset(
        (text,) for text in texts
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a&amp;b &lt;c&gt; &#233;&#x1F642;&nbsp;d &amp;amp;",
            "a&b <c> é🙂 d &amp;",
        ),
        ("<P>in<B>line</B><br>next<!-- <p>no</p> --> 1 < 2</P>", "inline next 1 < 2"),
        ("<p title='a > b'>kept<style>p {}</style><script>cut off", "kept"),
        (
            "<article><header><h1>Title</h1></header><p><a href=/>A link</a>",
            "Title A link",
        ),
        ("<form class=has-sidebar><h1>Title</h1><p>Body</p></form>", "Title Body"),
        ("<p>seen<span hidden>not</span><p style='display: none'>not", "seen"),
        ("<pre>x <span class=comment># note</span></pre>", "x # note"),
        ("<main><section><p>longer</section><section><p>next</section>", "longer next"),
    ],
)
def test_extracts_single_page_without_template(html, text):
    assert extract_article_text(parse_html(html), {}) == text


def test_tree_matching_preserves_order_and_depth():
    left = parse_html("<div><p>a</p></div><ul><li>b<li>c</ul><h1>d</h1>")
    right = parse_html("<h1>d</h1><p>a</p><ul><li>x<li>b<li>c</ul>")
    pairs = simple_tree_matching(left, right)
    assert len(pairs) == 6 and sorted(node.text for node, _ in pairs if node.text) == [
        "b",
        "c",
    ]


def test_empty_input(spark):
    assert rows(extract_main_text(pages(spark, []))) == []
