"""Tests for main text extraction using markup heuristics and per-host wrapper induction."""

from functools import reduce
from itertools import product

import pyarrow as pa
import pytest

from shelfmark.llm import dom, html_extraction, wrappers
from shelfmark.llm.html_extraction import extract_main_text
from shelfmark.llm.main_content import main_text
from shelfmark.plans import joins
from tests.helpers import assert_same_rows
from tests.llm.rows import make_pages_df, generate_text, find_column_shuffles


def outline(html: str) -> wrappers.Slot:
    return wrappers.build_page_wrapper(dom.parse(html))


def extract_main_texts(*host_pages: str) -> list[str]:
    wrapper = wrappers.loads(
        wrappers.dumps(reduce(wrappers.merge, map(outline, host_pages)))
    )
    return [main_text(outline(html), wrapper) for html in host_pages]


def aggregate_wrappers(host_pages: list[str]) -> list[wrappers.Slot]:
    batch = pa.record_batch(
        {"host": ["example.org"] * len(host_pages), "html": host_pages}
    )
    wrapper_table = pa.Table.from_batches(
        html_extraction._aggregate_page_wrappers([batch])
    )
    return list(map(wrappers.loads, wrapper_table["wrapper"].to_pylist()))


def unmarked_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of a page with non-semantic class names and synthetic user comments."""
    headline = generate_text(seed, 5)
    paragraphs = [generate_text(100 * seed + i, 30) for i in range(1 + seed % 4)]
    links = "".join(
        f'<li><a href="/{i}">{generate_text(seed + i, 2)}</a>' for i in range(4)
    )
    comment_template = '<div class="x"><div>{}</div><p>{}</div>'
    comments = "".join(
        comment_template.format(generate_text(i, 1), generate_text(seed + i, 25))
        for i in range(seed % 7)
    )
    html = f"""<div class="t"><ul>{links}</ul></div> {'<div class="o">Offer ends soon</div>' * (seed % 2)}
        <div class="u"><div class="v"><h1>{headline}</h1><p>{'<p>'.join(paragraphs)}<p>Tell a friend about us.</p>
        <div class="w">Printed from our site</div></div><div class="y">{comments}</div></div>
        <div class="z"><p>{generate_text(0, 400)}</p></div>"""
    return html, "\n".join([headline, *paragraphs])


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("plain &amp; simple < 3", "plain & simple < 3"),
        (
            "<P>a\n  <b>b</b>c&nbsp;&#x41;&eacute;<br>d<p>&lt;p&gt;&amp;amp;",
            "a bc Aé d\n<p>&amp;",
        ),
        (
            '<title>t</title><script>"</p><p>no"</script><!-- <p>no --><style>p{}</style><p title="a>b">yes',
            "yes",
        ),
        (
            "<nav>n</nav><header>h</header><div>one<p>two</p>three</div><aside>a</aside><footer>f",
            "one\ntwo\nthree",
        ),
        (
            "<article><header><h1>T</h1></header><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>",
            "T\na\nb\nc\nd",
        ),
        (
            '<article><p>a<span class="ad">no<span>no</span></span>b</p><div class="ad-slot">no</div><p hidden>no',
            "ab",
        ),
        (
            '<article><p>a</p><form>no</form><section id="comments"><article>no</article></section></article>',
            "a",
        ),
        (
            '<div class="cookie-notice">no</div><form><div class="has-sidebar"><main><p>yes</main></div></form>',
            "yes",
        ),
        (
            '<article class="post comments-open"><h1>T</h1><p>a</p><div class="comments">no</div></article>',
            "T\na",
        ),
        (
            '<div class="layout sidebar-left"><div class="sidebar">no</div><article><p>a</p></article></div>',
            "a",
        ),
        (
            '<div class="site-header">no</div><div class="post-header"><h1>T</h1></div><div><p>a b c</p>',
            "T\na b c",
        ),
        (
            '<div class="a"><h1>A long title</h1></div><div class="b"><p>text</p></div>',
            "A long title\ntext",
        ),
        ("<div>a longer stray remark</div><article><p>short</p></article>", "short"),
        (
            "<main><section><h2>A</h2><p>long long long</p></section><section><p>b</section>",
            "A\nlong long long\nb",
        ),
        (
            '<nav>n</nav><div class="ad">buy</div><article></article><footer>f</footer>',
            "",
        ),
        (
            '<article><p><a href="/">only a link</a></p><p>cut off <a hre',
            "only a link\ncut off",
        ),
    ],
)
def test_single_page_extraction_uses_markup_heuristics(html, text):
    assert extract_main_texts(html) == [text]


def test_preserves_text_in_deep_and_wide_dom_trees():
    assert extract_main_texts("<div>x" * 5000) == ["\n".join(["x"] * 5000)]
    assert extract_main_texts("<article>" + "<h2>a</h2><p>b</p>" * 20_000) == [
        "\n".join(["a", "b"] * 20_000)
    ]


def test_simple_tree_matching_preserves_order_and_depth():
    left = outline("<div><h1></h1><p></p><ul><li></li></ul></div><p></p>")
    right = outline("<div><ul><li></li></ul><h1></h1></div><section><p></p></section>")
    assert wrappers.align(left, right)[0] == 4


def test_drops_template_text_and_extracts_main_variable_slot():
    pages, expected_texts = zip(*map(unmarked_page, range(1, 9)))
    assert extract_main_texts(*pages) == list(expected_texts)
    assert extract_main_texts(pages[0]) != [expected_texts[0]]


def test_article_in_duplicate_pages_is_not_treated_as_template():
    html = "<article><h1>Title</h1><p>Text</p></article>"
    assert (
        extract_main_texts(*(f'{html}<div class="ad">{i}</div>' for i in range(5)))
        == ["Title\nText"] * 5
    )


def test_partial_wrappers_flush_at_slot_limit_without_data_loss(monkeypatch):
    monkeypatch.setattr(html_extraction, "OPEN_SLOTS", 20)
    pages = [
        f'<article><div class="{"x" * i}">{i}</div></article>' for i in range(1, 60)
    ]
    partial_wrappers = aggregate_wrappers(pages)
    # A wrapper is flushed only after merging the page that pushes it over the limit.
    assert [len(partial.walk()) for partial in partial_wrappers] == [21, 21, 21, 4]
    wrapper = reduce(wrappers.merge, partial_wrappers)
    assert [slot.n_pages for slot in wrapper.walk()] == [59, 59] + [1] * 59
    assert [main_text(outline(html), wrapper) for html in pages] == [
        str(i) for i in range(1, 60)
    ]
    assert extract_main_texts(*pages) == [str(i) for i in range(1, 60)]


def test_detects_template_text_with_over_1000_slots():
    class_names = [
        "x" + "".join(letters) for letters in product("bcdfghjklmn", repeat=3)
    ]
    body = "".join(f'<p class="{name}">{name} {{0}}</p>' for name in class_names)
    pages = [
        f'<article>{body.format(i)}<div class="w">Printed from our site</div></article>'
        for i in range(3)
    ]
    wrapper = reduce(wrappers.merge, aggregate_wrappers(pages))
    assert main_text(outline(pages[0]), wrapper).split("\n") == [
        f"{name} 0" for name in class_names
    ]


@pytest.mark.parametrize("broadcast_limit", [0, joins.BROADCAST_LIMIT_BYTES])
def test_wrappers_are_induced_across_partitions(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rows = [
        (i, f"http{'s' * (i % 2)}://Example.org:8{i}/{i}", *unmarked_page(i))
        for i in range(1, 9)
    ]
    rows += [
        rows[0],
        (20, "http://example.org/", None, ""),
        (None, None, "<p>no host", "no host"),
    ]
    rows += [
        (21, "//other.example/", "<p>Printed from our site", "Printed from our site"),
        (22, "not a URL", "", ""),
    ]
    result_df = extract_main_text(
        make_pages_df(spark, [row[:3] for row in rows]).repartition(3)
    )
    assert_same_rows(
        result_df, [(page_id, url, text) for page_id, url, _, text in rows]
    )


def test_uses_salted_join_when_wrappers_exceed_broadcast_limit(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = extract_main_text(
        make_pages_df(spark, [(i, f"//example.org/{i}", f"<p>{i}") for i in range(20)])
    )
    (partitioning,) = find_column_shuffles(result_df, "html")
    assert "_salt" in partitioning
    assert_same_rows(
        result_df.select("page_id", "text"), [(i, str(i)) for i in range(20)]
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_pages_df(spark, [])).collect() == []
