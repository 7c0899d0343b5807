"""All pages, hosts and page comments in these tests are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxweave.llm import queries
from rxweave.llm.markup import Page
from rxweave.llm.site_templates import extract_main_text, learn_templates
from rxweave.runtime import materialize
from tests.compare import assert_rows, get_physical_plan, collect_sorted_rows
from tests.helpers import create_df
from tests.llm.samples import (
    assert_columns_preserved,
    generate_text,
    with_conflicting_columns,
)


def make_pages_df(spark, pages: list[tuple[str | None, str | None]]):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    return materialize(
        create_df(spark, rows, "page_id BIGINT, url STRING, html STRING")
    )


def collect_extracted_texts(pages, *args, **kwargs) -> list[str]:
    extracted = extract_main_text(pages, *args, **kwargs)
    return [text for _, text in collect_sorted_rows(extracted, "page_id", "text")]


def make_article_blocks(seed: int) -> list[str]:
    return [
        generate_text(seed, 5),
        *(generate_text(1000 * i + seed, 30) for i in range(1, 4)),
    ]


def make_unmarked_page(seed: int, blocks: list[str]) -> str:
    """Build a page whose boilerplate is detectable only by repetition across pages."""
    links = "".join(
        f"<div><a>{generate_text(seed + n, 2)}</a></div>" for n in range(seed % 4 + 1)
    )
    ad_block = f"<div class=x4>{generate_text(-3, 12)}</div>" * (seed % 2)
    paragraphs = "".join(f"<p>{block}" for block in blocks[2:])
    return f"""<div class=x1><h1>{generate_text(-1, 3)}</h1></div><div class=x2>{links}</div>
        <div class=x3><h1>{blocks[0]}</h1><div><p>{blocks[1]}</p>{ad_block}{paragraphs}
        <p>{generate_text(-4, 8)}</p></div></div>
        <div class=x5><p>{generate_text(seed + 7000, 15)}</p></div><div><p>{generate_text(-2, 300)}</div>"""


def test_learns_template_without_semantic_markup_and_applies_it_to_new_pages(spark):
    site_pages = [
        (f"http://A.test/{n}", make_unmarked_page(n, make_article_blocks(n)))
        for n in range(10, 40)
    ]
    pages = make_pages_df(spark, site_pages)
    templates = learn_templates(pages)
    assert collect_sorted_rows(templates, "host", "n_pages") == [("a.test", 30)]
    expected = ["\n".join(make_article_blocks(n)) for n in range(10, 40)]
    assert collect_extracted_texts(pages, templates, trust_markup=False) == expected
    assert collect_extracted_texts(pages, templates) == expected

    new_page = make_unmarked_page(99, make_article_blocks(99))
    known_host_text, unknown_host_text = collect_extracted_texts(
        make_pages_df(
            spark, [("https://me@a.test", new_page), ("http://b.test/", new_page)]
        ),
        templates,
    )
    assert known_host_text == "\n".join(make_article_blocks(99))
    assert generate_text(-2, 300) in unknown_host_text


def test_duplicates_and_shared_passages_are_not_treated_as_boilerplate(spark):
    articles = [make_article_blocks(n) for n in range(10, 30)]
    articles += [make_article_blocks(50)] * 300
    articles += [
        [*make_article_blocks(60)[:3], generate_text(n, 9)] for n in range(100, 115)
    ]
    pages = [
        (f"http://a.test/{n}", make_unmarked_page(1, blocks))
        for n, blocks in enumerate(articles)
    ]
    versions = [[*make_article_blocks(70), generate_text(n, 4)] for n in range(8)]
    pages += [
        ("http://b.test/", f"<article><p>{'<p>'.join(blocks)}") for blocks in versions
    ]
    assert collect_extracted_texts(make_pages_df(spark, pages)) == [
        "\n".join(blocks) for blocks in articles + versions
    ]


SINGLE_PAGES = {
    None: "",
    "": "",
    "just text": "just text",
    "<nav><a>only a menu</a></nav>": "",
    "\N{BOM}<p>a &amp;lt; b&nbsp; &#x1F600;&#233; &bogus; 1 < 2": "a &lt; b 😀é &bogus; 1 < 2",
    f"<p>&#{'9' * 5000}; &#{'0' * 5000}65;": "\N{REPLACEMENT CHARACTER} A",
    "<p>in<b>li</B>ne <a href='>'>li</a>nk<br>next\n\t line<P>two": "inline link next line\ntwo",
    '<title>t</title><script>"</p><p>"</script ><style>p{}</style><p>a<!-- <p>b -->c': "ac",
    "<p>kept<script>never closed <p>lost": "kept",
    "<p>kept</p></div></span><p>too<a href='": "kept\ntoo",
    "<main><ul><li>a<li>b<ol><li>c</ol>d</ul><table><tr><td>e<td>f<tr><td>g": "a\nb\nc\nd\ne\nf\ng",
    """<header><h1>Site</h1></header><div id=cookieNotice>Cookies</div>Stray
       <article><header><h1>Title</h1></header><p>One<span class='ad top'>Buy</span> more</p>
       <aside>Box</aside><p hidden>No</p><h2 id=related-work>Two</h2><p>One more</p>
       <form><button>Send</button></form><section class=comments><article><p>Reply</article>
       </section></article><footer>Bye""": "Title\nOne more\nTwo\nOne more",
    "<form><div class='page has-sidebar'><h1>Title</h1><p>Text</div><nav>Menu": "Title\nText",
    "<article class=a>one</article><article class=b>two</article>": "one",
    "<div><ul><li><a>Home</a><li><a>Help</a></ul></div><div><p>The text</div>": "The text",
    "<div>" * 50_000 + "deep" + "</i></span>" * 50_000: "deep",
    "<article>" + "<p>the same line" * 100_000: "\n".join(["the same line"] * 100_000),
}


def test_pages_without_template_fall_back_to_markup(spark):
    urls = [
        None,
        "no scheme",
        *(f"http://{n}.test" for n in range(len(SINGLE_PAGES) - 2)),
    ]
    pages = make_pages_df(spark, list(zip(urls, SINGLE_PAGES, strict=True)))
    assert collect_extracted_texts(pages) == list(SINGLE_PAGES.values())


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from("<p> </p> <div> </div> <li> <td> <a> </a> <b> <br> x y".split())
    )
)
def test_parser_preserves_text_and_order_for_any_nesting(tokens):
    page = Page("".join(tokens))
    letters = [token for token in tokens if len(token) == 1]
    assert "".join(text for text, _, _ in page.pieces).replace(" ", "") == "".join(
        letters
    )
    assert all(element.parent.holds(element) for element in page.elements[1:])


def test_skewed_host_is_spread_across_partitions_without_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    hosts = ["http://hot.test"] * 400 + [f"http://{n % 9}.test" for n in range(90)]
    site_pages = [
        (f"{host}/{n}", make_unmarked_page(n, make_article_blocks(n)))
        for n, host in enumerate(hosts, 10)
    ]
    null_url_pages = [(None, f"<p>{n}") for n in range(400)]
    extracted = extract_main_text(make_pages_df(session, site_pages + null_url_pages))
    result = extracted.selectExpr(
        "page_id", "text", "spark_partition_id() AS task"
    ).toPandas()
    expected = ["\n".join(make_article_blocks(n)) for n in range(10, 500)] + list(
        map(str, range(400))
    )
    assert result.sort_values("page_id").text.tolist() == expected
    assert result.task.value_counts().max() < len(result) / 3


def test_handles_conflicting_columns_duplicate_rows_and_empty_input(spark):
    pages = make_pages_df(spark, [("http://a.test", "<p>same</p>")] * 9)
    pages = with_conflicting_columns(
        pages.union(pages), "host", "recurring", "n_pages", "text"
    )
    extracted = extract_main_text(pages)
    assert collect_sorted_rows(extracted, "text") == [("same",)] * 18
    assert_columns_preserved(extracted, "host", "recurring", "n_pages")
    assert "hashpartitioning" not in get_physical_plan(extracted)
    assert extract_main_text(pages.where("false")).isEmpty()
    with pytest.raises(ValueError):
        learn_templates(pages, min_pages=1)


def test_query_extracts_full_article_text(spark, medium_data):
    expected = []
    for page_id, url, page_html in collect_sorted_rows(
        spark.read.parquet(f"{medium_data}/pages.parquet")
    ):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        lines = [
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        ]
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    texts = queries.main_texts(spark, medium_data)
    assert_rows(texts.select("page_id", "url", "text", "n_chars"), expected)
    removed_by_template, removed_by_markup = (
        texts.groupBy().sum("n_template_chars", "n_furniture_chars").first()
    )
    assert removed_by_template > removed_by_markup
