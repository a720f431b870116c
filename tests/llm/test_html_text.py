"""Tests for HTML main text extraction. All pages, including comments and adverts, are synthetic."""

from __future__ import annotations

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from bintally.llm.html_blocks import parse_blocks
from bintally.llm.html_text import (
    BlockRules,
    extract_main_text,
    resolve_labels_by_context,
)
from tests.llm.corpus import get_executed_plan, with_conflicting_columns
from tests.support import to_multiset, records, create_df

PAGES_SCHEMA = "page_id long, url string, html string"

FIRST_PARAGRAPH = (
    "The ferry left the port at dawn, and it was not long before the fog came in. " * 3
    + "End."
)
SECOND_PARAGRAPH = (
    "There was a bell on the far bank, which the pilot had known all of his life. " * 3
    + "So."
)
OTHER = (
    "I think that this is one of the best pieces that you have written in a long time. "
    * 3
)
MENU_HTML = (
    "<div><a href='/'>Home</a> <a href='/news'>News</a> <a href='/shop'>Shop</a></div>"
)
KEYWORDS = "ferry tickets, harbour hotels, fog lamps, cheap bells, river cruises, pilot jackets"
COOKIE_NOTICE = "We use cookies to make this site work for you, and you agree to that if you stay on it."
RUSSIAN = (
    "Паром вышел из порта на рассвете, и вскоре над рекой поднялся густой туман. " * 3
    + "Да."
)
CHINESE = "渡船在黎明时分离开港口，不久江面上就起了浓雾。" * 4
FINNISH = (
    "Lautta lähti satamasta aamun koitteessa ja pian joelle nousi sakea sumu. " * 3
    + "Niin."
)
PROSE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"

CASES = {
    **{
        f"prose in {language}, whose stop words are not known": (
            f"{MENU_HTML}<div><p>{text}</p><p>{text}</p></div>{MENU_HTML}<div>{text}</div><div>Print</div>",
            [text] * 3,
        )
        for language, text in {
            "Russian": RUSSIAN,
            "Chinese": CHINESE,
            "Finnish": FINNISH,
        }.items()
    },
    "unknown stop words under a title, beside a notice with known ones": (
        f"<div>{COOKIE_NOTICE}</div><h1>雾</h1><div><p>{CHINESE}</p><p>{CHINESE[:30]}</p></div>",
        ["雾", CHINESE, CHINESE[:30]],
    ),
    "an article named for its comments, after its title": (
        f"""<h1>Fog</h1><article class="post comments-open">{PROSE_HTML}</article>
        <section class="reader-comments"><article class="comment-body">{OTHER}</article>""",
        ["Fog", FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "chapters whose names sound like furniture": (
        f"""<article><h1>Fog</h1><section id="related-work"><h2>Earlier</h2><p>{FIRST_PARAGRAPH}</p></section>
        <div id="binary-search"><p>{SECOND_PARAGRAPH}</p></div><div class="related-posts"><p>{OTHER}</p></div>
        <div class="quick-search">Find</div></article>""",
        ["Fog", "Earlier", FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "a form around a page with a lesser title": (
        f"<form>{MENU_HTML}<div><h2>Fog</h2>{PROSE_HTML}</div></form>",
        ["Fog", FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "unnamed adverts, notices and imprints in the main area": (
        f"""<main><div>{COOKIE_NOTICE}</div><h1>Fog</h1><p>{FIRST_PARAGRAPH}</p><div>Advertisement</div><p>{SECOND_PARAGRAPH}</p>
        <table><tr><td>1<td>2</table><div><p>{COOKIE_NOTICE}</p></div><p>&copy; 2024</p></main>""",
        ["Fog", FIRST_PARAGRAPH, SECOND_PARAGRAPH, "1", "2"],
    ),
    "an unnamed sidebar and footer in the content": (
        f"""<div id="content"><div><h1>Fog</h1>{PROSE_HTML}</div><div><h3>About</h3><p>{OTHER}</p>
        <ul><li>Boats<li>Bells</ul></div><div>All rights reserved</div></div>""",
        ["Fog", FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "an unnamed box below the prose of the content": (
        f'<div id="content"><h1>Fog</h1>{PROSE_HTML}<div><h3>About</h3><p>{COOKIE_NOTICE}</p></div></div>',
        ["Fog", FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "semantic markup": (
        f"""<head><title>Site</title><style>p {{}}</style><script>a = "</p>";</script></head>
        <header><h1>Site</h1></header><nav>{MENU_HTML}</nav><div class="cookie-bar">{OTHER}</div>
        <main><article><header><h1>Fog</h1></header><p>{FIRST_PARAGRAPH}<div class="adSlot">Buy now</div>
        <p>Yes.<form><p>{OTHER}</p><input></form><p>{SECOND_PARAGRAPH}</p></article>
        <section id="comments"><article><p>{OTHER}</p></article></section></main>
        <aside><p>{OTHER}</p></aside><div><p>{OTHER}</p></div><footer>{OTHER}</footer>""",
        ["Fog", FIRST_PARAGRAPH, "Yes.", SECOND_PARAGRAPH],
    ),
    "nothing but divs": (
        f"""{MENU_HTML}<div>Log in</div>{MENU_HTML}<h2>Fog</h2><div>{FIRST_PARAGRAPH}</div><div>Yes.</div>
        <div>{SECOND_PARAGRAPH}</div><div>Print</div><div>{KEYWORDS}</div><div>&copy; Ferry</div>""",
        ["Fog", FIRST_PARAGRAPH, "Yes.", SECOND_PARAGRAPH],
    ),
    "short paragraphs at the edges of the prose": (
        f"{MENU_HTML}<div><p>First.</p><p>{FIRST_PARAGRAPH}</p><p>Last.</p></div><div><p>Buy now</p></div>",
        ["First.", FIRST_PARAGRAPH, "Last."],
    ),
    "unnamed notices and comments around a titled text": (
        f"""<div><p>{OTHER}</p></div><div><h1>Fog</h1>{MENU_HTML}<p>{FIRST_PARAGRAPH}</p><div>Yes.</div>
        <p>{SECOND_PARAGRAPH} {SECOND_PARAGRAPH}</p></div><div><h3>Replies</h3><p>{OTHER}</p><div>{OTHER}</div></div>""",
        ["Fog", FIRST_PARAGRAPH, "Yes.", f"{SECOND_PARAGRAPH} {SECOND_PARAGRAPH}"],
    ),
    "unnamed articles beside the titled one": (
        f"""<div><h1>Site</h1></div><main><p>{OTHER}</p><article><h1>Fog</h1><p>{FIRST_PARAGRAPH}</p>
        <article><p>{OTHER * 2}</p></article></article><article><p>{OTHER}</p></article></main>""",
        ["Fog", FIRST_PARAGRAPH],
    ),
    "a named container without prose": (
        f"{MENU_HTML}<div id='mainContent'><div>{KEYWORDS}</div><p>Yes.</p></div><div>Print</div>",
        [KEYWORDS, "Yes."],
    ),
    "a title and no prose": (
        f"{MENU_HTML}<div><h1>Fog</h1><p>{KEYWORDS}</p><p>Yes.</p></div><div>Print</div>",
        ["Fog", KEYWORDS, "Yes."],
    ),
    "a table layout with breaks": (
        f"<table><tr><td>{MENU_HTML}<td>{FIRST_PARAGRAPH}<br> <br>{SECOND_PARAGRAPH}<br>More.</table>",
        [FIRST_PARAGRAPH, f"{SECOND_PARAGRAPH} More."],
    ),
    "a short article beside a long notice": (
        f"<div>{OTHER}</div><article><h1>Fog</h1><p>No ferry today.</p></article>",
        ["Fog", "No ferry today."],
    ),
    "references and white space": (
        "<article><p> a&amp;b\n\t&lt;p&gt; <b>bo</b>ld &#x1F600;&nbsp;&amp;amp; <!-- no --></p>",
        ["a&b <p> bold 😀 &amp;"],
    ),
    "hidden parts and links": (
        f"""<article class="has-comments"><p>See <a href=x>this</a> for more of it.<p hidden>No</p>
        <div style="display: none">No</div>{MENU_HTML}<ul><li>a<li>b</ul></article>""",
        ["See this for more of it.", "a", "b"],
    ),
    "broken markup": (
        f"</div></p><article><![bad]><p>a &#{'9' * 5000}; b</span><p>c",
        ["a \ufffd b", "c"],
    ),
    "very long and deep": (
        "<div>" * 3000 + f"<p>{FIRST_PARAGRAPH}</p><p>Yes.</p>" * 3000,
        [FIRST_PARAGRAPH, "Yes."] * 3000,
    ),
    "a form around the whole page": (
        f"""<form id="page">{MENU_HTML}<div><h1>Fog</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div>
        <div class="comments"><p>{OTHER}</p></div></form>""",
        ["Fog", FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "layouts named for their sidebar": (
        f"""<div class="nav-open"><div class="content-sidebar-wrap"><article><h1>Fog</h1>
        <p>No ferry today.</p></article><div class="sidebar"><p>{OTHER}</p></div></div></div>""",
        ["Fog", "No ferry today."],
    ),
    "an article named for its comments": (
        f"""<article class="post comments-open"><h1>Fog</h1><p>{FIRST_PARAGRAPH}</p></article>
        <div class="comments"><p>{OTHER * 3}</p></div>""",
        ["Fog", FIRST_PARAGRAPH],
    ),
    "a menu that is never closed": (
        f"<body><nav>{MENU_HTML}<article><h1>Fog</h1><p>{FIRST_PARAGRAPH}</p></article><footer>{OTHER}</body>",
        ["Fog", FIRST_PARAGRAPH],
    ),
    "titles in the furniture of a page without an article": (
        f"""<div class="header"><h1>Site</h1></div><header><h1>Site</h1><p>{OTHER}</p></header>
        <aside><article><h1>Teaser</h1><p>{OTHER}</p></article></aside>""",
        [],
    ),
    "titled comments that outweigh the article": (
        f"""<div><h1>Fog</h1><p>{FIRST_PARAGRAPH}</p></div>
        <div id="comments"><h1>Replies</h1><p>{OTHER * 3}</p><p>{OTHER * 3}</p></div>""",
        ["Fog", FIRST_PARAGRAPH],
    ),
    "a titled teaser beside an untitled text": (
        f"""<div><p>{FIRST_PARAGRAPH}</p></div>
        <div class="related"><article><h1>Teaser</h1><p>{OTHER}</p></article></div>""",
        [FIRST_PARAGRAPH],
    ),
    "comments known only by their heading": (
        f"""<article><h1>Fog</h1><p>{FIRST_PARAGRAPH}</p><section><h3>3 Comments</h3><div><h3>Ann</h3>
        <p>{OTHER}</p></div></section><h2>Kommentare (1)</h2><p>{OTHER}</p>
        <h2 id="social-history">Past</h2><p>{SECOND_PARAGRAPH}</p></article>""",
        ["Fog", FIRST_PARAGRAPH, "Past", SECOND_PARAGRAPH],
    ),
    "names that are run together": (
        f"""<div id="content"><div id="topnav">Welcome</div><div role="search">Find</div>
        <h1>Fog</h1><p class="commentary">{FIRST_PARAGRAPH}</p><div class="adbox">Buy now</div>
        <ol class="commentlist"><li>{OTHER}</ol></div>""",
        ["Fog", FIRST_PARAGRAPH],
    ),
    "inline adverts and invisible blocks": (
        """<article><p>Use <span class="menu">File, Open, Recent</span>.</p>
        <span class="ad">Buy now</span><div aria-hidden="true">No</div>
        <div style="visibility: hidden">No</div></article>""",
        ["Use File, Open, Recent."],
    ),
    "a short paragraph between two adverts": (
        f"""<div><h1>Fog</h1><div>{FIRST_PARAGRAPH}</div><div class="ad">Buy</div><div>Yes.</div>
        <div class="ad">Buy</div><div>{SECOND_PARAGRAPH}</div><footer>Us</footer>{OTHER[:90]}</div>""",
        ["Fog", FIRST_PARAGRAPH, "Yes.", SECOND_PARAGRAPH],
    ),
    "a linked title in the header of a post": (
        f"""<div class="post-header"><h1><a href="/fog">Fog</a></h1></div>
        <div class="post-body"><p>{FIRST_PARAGRAPH}</p></div>""",
        ["Fog", FIRST_PARAGRAPH],
    ),
    "a link that is never closed": (
        f"<div><a href='/'>Home<a href='/news'>News</a><h1>Fog</h1><p>{FIRST_PARAGRAPH}</p></div>",
        ["Fog", FIRST_PARAGRAPH],
    ),
    "only a menu": (MENU_HTML, []),
    "empty": ("", []),
    "null": (None, []),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages_df = create_df(
        spark, PAGES_SCHEMA, [(0, name, html) for name, (html, _) in CASES.items()]
    )
    return {row["url"]: row for row in records(extract_main_text(pages_df))}


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text(extracted, name):
    expected = "\n\n".join(CASES[name][1])
    assert (extracted[name]["text"], extracted[name]["n_chars"]) == (
        expected,
        len(expected),
    )


@pytest.mark.parametrize(
    "rules, let_in",
    [
        (BlockRules(), []),
        (BlockRules(max_link_density=1), ["Home News Shop"]),
        (BlockRules(low_stop_density=0), [KEYWORDS]),
        (BlockRules(short_chars=0), ["Go to the top"]),
    ],
)
def test_each_rule_filters_boilerplate_without_semantic_markup(spark, rules, let_in):
    blocks = [
        FIRST_PARAGRAPH,
        MENU_HTML,
        SECOND_PARAGRAPH,
        KEYWORDS,
        FIRST_PARAGRAPH,
        "Go to the top",
    ]
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(0, "", "".join(f"<div>{block}</div>" for block in blocks))],
    )
    extracted_blocks = extract_main_text(pages_df, rules).first().text.split("\n\n")
    assert sorted(extracted_blocks) == sorted(
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH, FIRST_PARAGRAPH, *let_in]
    )


def test_resolves_ambiguous_blocks_from_nearest_classified_neighbours(spark):
    def resolve_label(labels: str, index: int) -> str:
        sides = (labels[:index][::-1] + "B", labels[index + 1 :] + "B")
        neighbour_labels = [side.lstrip("SN")[0] for side in sides]
        if labels[index] in "GB":
            return labels[index]
        if neighbour_labels[0] == neighbour_labels[1]:
            return neighbour_labels[0]
        bad_side_labels = labels[index] + sides[neighbour_labels.index("B")]
        return "G" if bad_side_labels.lstrip("S")[0] == "N" else "B"

    label_sequences = [
        "".join(labels) for size in range(6) for labels in product("GBNS", repeat=size)
    ]
    df = create_df(spark, "labels string", zip(label_sequences))
    assert dict(
        df.select("labels", resolve_labels_by_context(col("labels"))).collect()
    ) == {
        labels: "".join(resolve_label(labels, index) for index in range(len(labels)))
        for labels in label_sequences
    }


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([*"<>/!&#[-; 1x'\"=", "p", "a", "br", "li", "div", "script"])
    )
)
def test_arbitrary_markup_yields_non_empty_blocks_with_normalized_whitespace(fragments):
    for block in parse_blocks("".join(fragments), ()):
        assert block.text and block.text == " ".join(block.text.split())


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        (None, None, None),
        (1, "u", f"<p>{FIRST_PARAGRAPH}"),
        (1, "u", f"<p>{FIRST_PARAGRAPH}"),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, rows)
    ).withColumn("text", lit("own"))
    result_df = extract_main_text(pages_df).select("page_id", "url", "text")
    assert to_multiset(result_df) == to_multiset(
        [(None, None, ""), (1, "u", FIRST_PARAGRAPH), (1, "u", FIRST_PARAGRAPH)]
    )
    assert "Exchange" not in get_executed_plan(result_df)
    assert extract_main_text(create_df(spark, PAGES_SCHEMA, [])).isEmpty()
