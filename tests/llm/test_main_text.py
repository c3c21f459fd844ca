"""Article extraction from small made-up pages."""

import time

import pytest

from quartercast.llm.main_text import extract, host_paths, main_texts, page_blocks

ARTICLE = """<html><head><title>T</title><style>p{}</style><script>var a="</p><p>no";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li></ul></nav><!-- <p>hidden</p> -->
<header class="site"><h1>Site</h1></header><div class="ad">Buy</div>
<article class="post-12"><header><h1>Title &amp; more</h1></header><p><b>First  &eacute;<br>line<br><p>Second\n line.</p>
<ul><li>One</li><li>Two</li></ul><aside>Side</aside><div class="comments"><p>Me too</p></div>
<form><p>Mail</p></form></article><footer>(c)</footer></body></html>"""
EXPECTED = "Title & more\nFirst é line\nSecond line.\nOne\nTwo"
PLAIN = """<body><div id="wrap"><div class="menu">Menu</div><div class="story n{0}"><p>{1}</p><p>Tail.</p></div>
<div class="box"><p>{2}</p></div><div id="cookie-notice">We use cookies</div></div></body>"""


def test_article_without_its_surroundings():
    assert extract(ARTICLE, []) == EXPECTED


def test_odd_markup():
    assert extract("", []) == ""
    assert extract("just text &lt;b&gt;", []) == "just text <b>"
    assert extract("<p>a < b</p><script>never closed", []) == "a < b"
    assert extract("<p>a</p><!-- b > c", []) == extract("<p>a</p><!-- b", []) == "a"
    assert extract('<div title="a > b"><p>x</div></div></p>y', []) == "x"
    assert extract("<body><nav>only a menu</nav></body>", []) == ""
    assert len(page_blocks("<div><p>word</p>" * 3000)) == 3000


def test_names_that_mention_side_parts():
    page = """<body class="no-sidebar"><div class="layout has-sidebar"><article class="post with-comments">
    <div class="entry-header"><h1>Title</h1></div><p>Story.</p></article>
    <div class="sidebar-left">Links</div><article class="comment"><p>A much longer remark by a reader.</p></article>
    </div></body>"""
    assert extract(page, []) == "Title\nStory."


STORY = "A sentence of the story. " * 12


@pytest.mark.parametrize("page, expected", [
    ('<body><div class="search-results"><p>{s}</div></body>', "{s}"),
    ('<body><div id="cookies">Accept?</div><section class="notice-period"><p>{s}</section></body>', "{s}"),
    ("<body><h1>Head</h1><div class='content'><p>{s}</p></div></body>", "Head\n{s}"),
    ("<body><h1>Head</h1><article><p>{s}</p></article></body>", "Head\n{s}"),
    ("<body><div class='title'><h1>Head</h1></div><p>Intro.</p><div class='content'><p>{s}</p></div></body>", "Head\nIntro.\n{s}"),
    ("<body><div class='lead'>What this long story is about, in a few words.</div><div class='story'><p>{s}</div></body>",
     "What this long story is about, in a few words.\n{s}"),
    ("<article><ul class=menu><li>Home<li>News</ul><p>{s}</p><ol class='comments'><li><p>Me too</ol></article>", "{s}"),
    ("<article><p>{s}</p><div class='commentlist'>Me too</div><p class='cookie-notice'>We use</p><p>End</article>", "{s}\nEnd"),
    ("<article><p>{s} <span class='ad'>Buy <span>now</span></span>End</p><ul><li class='share'><p>Tweet<li>Item</ul></article>",
     "{s} End\nItem"),
    ("<article><p title='it's'>{s}</p><p title='a > b'>End</article>", "{s}\nEnd")])
def test_common_page_forms(page, expected):
    assert extract(page.format(s=STORY.strip()), []) == expected.format(s=STORY.strip())


def test_a_megabyte_of_broken_tags_takes_seconds():
    for part in "<a ", "<p title='", "<!-", "<div class=\"x", "<script ", "</":
        started = time.process_time()
        extract(part * (1_000_000 // len(part)), [])
        assert time.process_time() - started < 5, part


def test_hosts_agree_on_a_container(spark):
    long, short = "A long story sentence. " * 20, "Tiny."
    pages = [(i, f"https://News.example:80/{i}", PLAIN.format(i, long, "Box text")) for i in range(8)]
    # On its own this page would choose the box, which holds more text than the story.
    pages += [(8, "http://news.example/8?x", PLAIN.format(8, short, long)),
              (9, "https://other.example/a", ARTICLE), (10, None, ARTICLE), (11, "no url", None),
              (12, "https://news.example/none", ""), (9, "https://other.example/a", ARTICLE)]
    df = spark.createDataFrame([(*p, "x", 1) for p in pages],
                               "page_id long, url string, html string, host string, paths int")
    assert {r.host for r in host_paths(df).collect()} == {"news.example", "other.example"}
    rows = main_texts(df).collect()
    assert len(rows) == len(pages)
    texts = {r.page_id: r.text for r in rows}
    assert texts[0] == long.strip() + "\nTail."
    assert texts[8] == "Tiny.\nTail."
    assert texts[9] == texts[10] == EXPECTED
    assert texts[11] == texts[12] == ""
    assert all(r.n_chars == len(r.text) for r in rows)
    assert main_texts(df.limit(0)).count() == 0
