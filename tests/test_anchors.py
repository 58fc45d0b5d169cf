from html.parser import HTMLParser

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from scopesift.functions import anchors
from scopesift.operators.links import with_hrefs
from scopesift.operators.relational import create_local_table
from scopesift.session import BATCH_SIZE_CONFIG_KEY

# Synthetic test data. Some pages are deliberately truncated.
CASES = {
    "": [],
    '<a href="/a">x<a href="/a">': ["/a", "/a"],
    "<A\nHREF = '/b' >": ["/b"],
    "<a href=/c/><a href=d?x=1 id=e>": ["/c/", "d?x=1"],
    '<a href><a href=""><a href= ><a href class=x>': ["", "", "", ""],
    '<a href=" spaced\n">': [" spaced\n"],
    '<a href="1" href="2"><a href="3" href>': ["2", ""],
    '<a title="href=no >" href="it\'s > 1">': ["it's > 1"],
    '<a name="top"><a data-href="x"><a hreflang="en"><abbr href="x"><link href="x">': [],
    '<img alt="<a href=inside>"><a href=after>': ["after"],
    "<!-- <a href=x> --><style><a href=y></style><SCRIPT src='>'><a href=z></Script ><a href=ok>": [
        "ok"
    ],
    "<scripted><a href=ok>1 < 2 <a href=too>": ["ok", "too"],
    '<a href=ok><a href="cut': ["ok"],
    '<a href=ok><a href="whole" title="cut > <a href=no>': ["ok"],
    "<a href=ok><!-- <a href=never>": ["ok"],
    "<a href=ok><script><a href=never>": ["ok"],
    '<a href="?a=1&amp;b=&amp;amp;&copy=2">': ["?a=1&b=&amp;&copy=2"],
    '<a href="&#47;&#x2F;&sol;&eacute;&#128;&amp;&copy=2&nope;"><a href=&quot;q&quot;>': [
        "///é€&&copy=2&nope;",
        '"q"',
    ],
}


def collect_hrefs(spark, pages):
    rows = with_hrefs(
        create_local_table(spark, enumerate(pages), "n int, html string"), "n"
    ).collect()
    return [row.hrefs for row in sorted(rows)]


def test_extracts_hrefs_from_markup_edge_cases(spark):
    assert dict(zip(CASES, collect_hrefs(spark, CASES))) == CASES


def test_huge_tags_and_unclosed_markup_do_not_overflow_stack_or_hang(spark):
    pages = [
        "<a " + "x=1 " * 200_000 + "href=last>",
        "<a " * 200_000,
        "<!--" * 200_000,
        None,
    ]
    assert collect_hrefs(spark, pages) == [["last"], [], [], None]


class AnchorParser(HTMLParser):
    def __init__(self, page):
        super().__init__()
        self.hrefs = []
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        if tag == "a" and "href" in dict(attrs):
            self.hrefs.append(dict(attrs)["href"] or "")


ATTRIBUTE_VALUES = st.lists(
    st.sampled_from([*"ab/é >=<", "&amp;", "&#47;", "<a href=x>"]), max_size=4
).map("".join)
ATTRIBUTES = st.tuples(
    st.sampled_from([" href", "\nHREF", " title", " data-href"]),
    st.one_of(
        st.sampled_from(["", "=bare", " = /x/y"]),
        ATTRIBUTE_VALUES.map('="{}"'.format),
        ATTRIBUTE_VALUES.map("='{}'".format),
    ),
).map("".join)
TAGS = st.builds(
    "<{}{}>".format,
    st.sampled_from(["a", "A", "abbr", "p"]),
    st.lists(ATTRIBUTES).map("".join),
)
HTML_FRAGMENTS = st.one_of(
    TAGS,
    TAGS.map("<!--{}-->".format),
    TAGS.map("<script>{}</script>".format),
    st.just("x</a>"),
)


@given(
    st.lists(
        st.lists(HTML_FRAGMENTS, min_size=1, max_size=4).map("".join),
        min_size=30,
        max_size=30,
    )
)
def test_matches_html_parser_on_well_formed_pages(spark, pages):
    assert collect_hrefs(spark, pages) == [AnchorParser(page).hrefs for page in pages]


def test_href_decoding_batch_size_is_bounded(spark, monkeypatch):
    def report_batch_bytes(pages: pa.Array) -> pa.Array:
        return pa.array([[str(pages.nbytes)]] * len(pages))

    monkeypatch.setattr(anchors, "_decode_pages", report_batch_bytes)
    spark.conf.unset(BATCH_SIZE_CONFIG_KEY)
    pages_df = spark.range(0, 400, 1, 1).selectExpr(
        "concat('<a href=&lt;', id, repeat('x', 50000), '>') as html"
    )
    assert max(int(row.hrefs[0]) for row in with_hrefs(pages_df).collect()) < 8 << 20
