"""The sites and pages here are made up."""

import random

import pytest

from footfall.llm.article import extract_article_text
from footfall.llm.html_text import extract_main_text, infer_wrappers
from footfall.llm.markup import parse_page
from footfall.llm.wrappers import from_json, generalise
from footfall.scratch import materialize
from footfall.session import create_literal_df
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import generate_text, with_clashing_columns, words

PAGES_SCHEMA = "page_id long, url string, html string"
LAYOUTS = {
    "semantic": """<header><h1>The Site</h1><nav>{menu}</nav></header><main><article>
        <header><h1>{title}</h1></header>{body}<footer>{varying}</footer></article>
        <section class="comments">{comments}</section></main><aside><p>{varying}</p></aside>
        <footer>{fixed}</footer>""",
    "named": """<div id="page" class="has-sidebar"><div class="topMenu">{menu}</div>
        <div class="cookie-notice"><p>{fixed}</p><button>OK</button></div>
        <div class="post post-{n}"><h1>{title}</h1><div class="ad-slot">{varying}</div>{body}
        <form><label>Mail</label><input name=a></form></div>
        <div id="comments">{comments}</div><div class="sidebar"><p>{varying}</p></div></div>""",
    "obscure": """<div class="xa">{menu}</div><div class="xb"><p>{fixed}</p></div>
        <div class="xc"><div class="xd"><h1>{title}</h1></div><div class="xe">{body}</div>
        <div class="xf">{comments}</div></div><div class="xg">{varying}</div>""",
    "nameless": """<div>{menu}</div><div>{varying}</div><div><h1>{title}</h1>{body}
        <p>{fixed}</p></div><div>{comments}</div><div><p>{fixed}</p></div>""",
    "tables": """<table><tr><td colspan=2>{fixed}<tr><td>{menu}<td><h1>{title}</h1>{body}
        <td>{varying}<tr><td colspan=2>{fixed}</table>""",
    "flat": "{menu}<h1>{title}</h1>{body}<hr><address>{fixed}</address>",
    "in-a-form": """<form><div class="nav">{menu}</div><div><h1>{title}</h1>{body}</div>
        <div class="footer">{fixed}</div></form>""",
    "threaded": """{menu}<article><h1>{title}</h1>{body}
        <div class="xa"><h3>Views</h3>{comments}</div><div class="xb">{menu}</div></article>""",
    "second-level": """<div class="xa">{menu}</div><div class="xb"><h2>{title}</h2>
        <div class="xc">{body}</div></div><div class="xd"><p>{varying}</p></div>""",
    "all-divs": """<div class="xa">{menu}</div><div class="xb"><h2>{title}</h2>{divs}</div>
        <div class="xc"><p>{varying}</p><p>{varying}</p></div><div class="xd">{comments}</div>""",
    "named-divs": """{menu}<div class="xb"><h1>{title}</h1>{named_divs}</div><p>{varying}</p>""",
    "boxed": """{menu}<article><h1>{title}</h1>{boxes}</article><div>{comments}</div>""",
    "line-breaks": """<table><tr><td>{menu}</td><td><b>{title}</b><br><br>{lines}</td>
        <td>{varying}</td></tr></table><center>{varying}</center>""",
    "numbered": """<div class="c1">{menu}</div><div class="c2"><p>{varying}</p></div>
        <div class="box c3"><h1>{title}</h1>{body}</div><div class="box c4"><p>{varying}</p></div>
        <div class="c5">{comments}</div>""",
    "in-parts": """<div><h1>{title}</h1><div class="part1">{opening}</div>
        <div class="part2">{rest}</div><div class="c7">{comments}</div></div>""",
    "with-insert": """<div class="c1"><h1>{title}</h1>{opening}<div class="c9">{varying}</div>
        {rest}</div><div class="c2">{varying}</div>""",
    "untitled": """<div class="xa"><h1>The Site</h1><p>{fixed}</p></div>{menu}
        <div class="xb"><h2>{title}</h2>{body}</div><div class="xc">{comments}</div>""",
}


def generate_page(layout: str, number: int) -> tuple[str, str]:
    """A page's HTML and the text of its article."""
    rng = random.Random(f"{layout}{number}")

    def text(fewest, most):
        return " ".join(words(rng, rng.randint(fewest, most)))

    blocks, body = [text(3, 8)], ""
    for tag in [
        "p",
        *rng.choices(["p", "p", "p", "h2", "li", "blockquote"], k=rng.randint(1, 9)),
    ]:
        left, right = text(10, 40), text(1, 20)
        blocks.append(f"{left} & <{right}>")
        element = f"<{tag}>\n {left} &amp; &lt;<em>{right}</em>&#62; </{tag}>"
        body += f"<ul>{element}</ul>" if tag == "li" else element
    links = "".join(
        f'<li><a href="/{n}">{text(1, 3)}</a>' for n in range(rng.randint(3, 9))
    )
    comment = '<div class="c"><div class="who">{}</div><p>{}</p></div>'
    parts = {
        "menu": f"<ul>{links}</ul>",
        "comments": "".join(
            comment.format(text(1, 2), text(5, 40)) for _ in range(number % 7)
        ),
        "opening": "".join(body.partition("</p>")[:2]),
        "rest": body.partition("</p>")[2],
        "divs": body.replace("<p>", "<div>").replace("</p>", "</div>"),
        "named_divs": body.replace("<p>", "<div class=c8>").replace("</p>", "</div>"),
        "boxes": body.replace("<p>", "<div><p>").replace("</p>", "</p></div>"),
        "lines": body.replace("<p>", "").replace("</p>", "<br><br>"),
        "fixed": generate_text(layout, 30),
        "varying": text(5, 25),
    }
    page = LAYOUTS[layout].format(n=number, title=blocks[0], body=body, **parts)
    head = '<title>x</title><style>p{}</style><script>let t = "</p><p>no";</script>'
    return (
        f"<!DOCTYPE html><html><head>{head}</head><body><!-- <p>no -->{page}",
        "\n".join(blocks),
    )


def infer_expression(*pages):
    return str(generalise([parse_page(page)[0] for page in pages]))


def test_mismatches_become_optional_and_repeated_terms():
    short = "<h1>A</h1><p>b</p>"
    long = "<h1>C</h1><h2>d</h2><p>e</p><p>f</p>"
    assert infer_expression(short) == "<html.><h1.>#</><p.>#</></>"
    assert infer_expression(short, long) == "<html.><h1.>#</><h2.>#</>?<p.>#</>+</>"


def test_a_repeated_group_also_matches_a_single_occurrence():
    once = "<dl><dt>a<dd>b</dl>"
    twice = "<dl><dt>c<dd>d<dt>e<dd>f<dd>g</dl>"
    assert infer_expression(once, twice) == "<html.><dl.>(<dt.>#</><dd.>#</>+)+</></>"


def extract_all_layouts(spark, max_terms):
    """Each made-up page's layout, article and extracted text."""
    made = [(name, *generate_page(name, n)) for name in LAYOUTS for n in range(40)]
    rows = [
        (n, f"https://{name}.example/{n}", html)
        for n, (name, html, _) in enumerate(made)
    ]
    pages = with_clashing_columns(create_literal_df(spark, rows, PAGES_SCHEMA))
    found = collect_sorted_rows(
        extract_main_text(pages, infer_wrappers(pages, max_terms))
    )
    return [
        (name, article, row[2])
        for (name, _, article), row in zip(made, found, strict=True)
    ]


def test_articles_are_found_in_every_layout(spark, as_if_large):
    for _, article, text in extract_all_layouts(spark, max_terms=2000):
        assert text == article


def test_articles_are_found_in_every_layout_however_small_the_wrappers(spark):
    found = extract_all_layouts(spark, max_terms=1)
    assert sum(text == article for _, article, text in found) == len(found)


def test_layouts_that_do_not_fit_get_further_wrappers(spark, as_if_large):
    made = [generate_page("nameless", n) for n in range(400)]
    rows = [
        (n, "//a.example", f'<div class="skin{n % 8}">{html}')
        for n, (html, _) in enumerate(made)
    ]
    pages = create_literal_df(
        spark, [*rows, (400, "//b.example", "<p>alone")], PAGES_SCHEMA
    )
    wrappers = materialize(infer_wrappers(pages, max_terms=30))
    counts = [
        from_json(wrapper).pages
        for (wrapper,) in collect_sorted_rows(wrappers, "wrapper")
    ]
    assert sum(counts) == 401 and len(counts) > 2
    found = [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(pages, wrappers), "page_id", "text"
        )
    ]
    assert found == [*(article for _, article in made), "alone"]


def test_frequent_labels_are_aligned_on_long_pages():
    body = "".join(
        f"<{tag}>x</{tag}>" for tag in ["p", "h2", "pre", "h3", "blockquote"] * 60
    )
    pages = [parse_page(start + body)[0] for start in ("<h1>a</h1>", "<h4>b</h4>")]
    assert len(generalise(pages).body) == 302


def test_a_wrapper_covers_all_pages_however_they_are_partitioned(spark):
    urls = ["http://a.example/x", "HTTPS://www.A.example:443?q", "//user@a.example"]
    rows = [(n, urls[n % 3], generate_page("obscure", n)[0]) for n in range(150)]
    pages = create_literal_df(spark, rows, PAGES_SCHEMA)
    ((host, wrapper, _),) = whole = collect_sorted_rows(
        infer_wrappers(pages.coalesce(1))
    )
    assert (host, from_json(wrapper).pages) == ("a.example", 150)
    assert collect_sorted_rows(infer_wrappers(pages.repartition(7))) == whole


def test_copies_of_one_article_are_not_taken_for_a_template(spark):
    html, text = generate_page("semantic", 3)
    pages = create_literal_df(spark, [(1, "http://a.example", html)] * 20, PAGES_SCHEMA)
    assert collect_sorted_rows(extract_main_text(pages), "text") == [(text,)] * 20


def test_copies_and_near_copies_count_as_one_article(spark):
    def page(host, seed, quote=(), edition=(), fixed=""):
        blocks = [
            ("h1", generate_text(f"title{seed}", 5)),
            ("p", generate_text(seed, 150)),
        ]
        blocks += [("blockquote", text) for text in quote] + [
            ("p", text) for text in edition
        ]
        body = "".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks)
        return (
            host,
            f"<div>{body}<p>{fixed}</div>",
            "\n".join(text for _, text in blocks),
        )

    quote = [generate_text("quote", 20)]
    fixed = generate_text("fixed", 20)
    made = [page("//mixed", n, fixed=fixed) for n in range(10)]
    made += [page("//mixed", "copied", quote, fixed=fixed)] * 6
    made += [
        page("//near", "edited", edition=[generate_text(n, 40)]) for n in range(30)
    ]
    made += [page("//two", n % 2, quote) for n in range(8)]
    pages = create_literal_df(
        spark, [(n, *row[:2]) for n, row in enumerate(made)], PAGES_SCHEMA
    )
    found = collect_sorted_rows(
        extract_main_text(pages.repartition(3)), "page_id", "text"
    )
    assert sum(text == made[n][2] for n, text in found) == len(made)


@pytest.mark.parametrize(
    "html, text",
    [
        ("just text, 1 < 2 &copy", "just text, 1 < 2 ©"),
        ("<p><b>one<br><p>two\n  <i>thr</i>ee</div></p></p>", "one\ntwo three"),
        ('<P title="a > b">one<SCRIPT>x</SCRIPT >two<a href=', "onetwo"),
        ("<p>a <button>Buy</button>b<p hidden>c<p>d<!-- cut off", "a b\nd"),
        ("<nav>menu</nav><footer>legal</footer>", ""),
        (
            '<h2 id="cookies">Baking</h2><pre>a <span class="comment"># b',
            "Baking\na # b",
        ),
        (f"&#{'9' * 5000}; &#xD800;", "\ufffd \ufffd"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=[
        "plain",
        "unclosed",
        "upper case",
        "hidden",
        "no article",
        "topics",
        "references",
        "deep",
    ],
)
def test_sloppy_markup(html, text):
    assert extract_article_text(*parse_page(html)) == text


@pytest.mark.parametrize("depth", [10, 62, 63, 100, 5000])
def test_frames_and_closing_tags_work_at_any_depth(depth):
    article = """<nav>menu</nav><h1>Title</h1><p>one</p><div class="ad"><div>buy</div>now</div>
        <p>two</p><footer>legal</footer>"""
    assert (
        extract_article_text(*parse_page("<div>" * depth + article))
        == "Title\none\ntwo"
    )
    comments = (
        f'<div class="comments">{"<div>" * depth}first{"</div>" * depth}second</div>'
    )
    assert (
        extract_article_text(*parse_page(f"<h1>Title</h1><p>one</p>{comments}"))
        == "Title\none"
    )


def test_odd_rows(spark):
    lines = [generate_text(n, 12) for n in range(20_000)]
    tags = random.Random(0).choices(["p", "h2", "pre"], k=len(lines))
    long = "".join(f"<{tag}>{line}</{tag}>" for tag, line in zip(tags, lines))
    rows = [
        (None, None, "<p>\U0001f33b"),
        (1, "no host", None),
        (2, "", ""),
        (3, "//b", long),
    ]
    assert collect_sorted_rows(
        extract_main_text(create_literal_df(spark, rows, PAGES_SCHEMA))
    ) == [
        (None, None, "\U0001f33b", 1),
        (1, "no host", "", 0),
        (2, "", "", 0),
        (3, "//b", "\n".join(lines), len("\n".join(lines))),
    ]
    assert extract_main_text(create_literal_df(spark, [], PAGES_SCHEMA)).isEmpty()
