import time

import pytest

from tickframe.llm.main_text import extract, main_texts

PAGE = """<html><head><title>T</title><style>p{}</style><script>var a = "<p>no</p>";</script></head><body>
<header><h1>Site name</h1></header><nav><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul></nav>
<div class="cookie-notice">We use cookies for a better experience on this site, see our long policy.</div>
<div class="ad">Buy one of these very good things now, while the offer lasts and stocks are there.</div>
<article><header><h1>Head &amp; line</h1></header><p>First   paragraph with <b>bold</b>
 text &#233; and more.<p>Short.</p><ul><li>One</li><li>Two</li></ul></article>
<aside>Other stories that you may like to read as well</aside><form>Your mail <input name=q><button>Send</button></form>
<div id="comments"><p>A reader says that this was a good article, and goes on about it for long.</p></div>
<footer>&copy; Somebody, all rights reserved, with a long text about everything.</footer></body></html>"""


def test_article_without_furniture():
    assert extract(PAGE) == "Head & line\nFirst paragraph with bold text é and more.\nShort.\nOne\nTwo"


FIRST, SECOND = "The first part says a good deal about it. " * 9, "The second part is a bit shorter than that. " * 6
WHOLE = f"Title\n{FIRST.strip()}\n{SECOND.strip()}"
BOX = "<aside>Other stories</aside><div class=comments><p>A reader says that it was good.</div>"


@pytest.mark.parametrize("html", [
    f"<article><h1>Title</h1><section><p>{FIRST}</section><section><p>{SECOND}</section></article>",
    f"<article><h1>Title</h1><div class=body><p>{FIRST}<p>{SECOND}</div></article>",
    f"<article><h1>Title</h1><blockquote>{FIRST}</blockquote><p>{SECOND}</article>",
    f"<div><h1>Title</h1><div><p>{FIRST}</div><div><p>{SECOND}</div></div>"])
def test_article_of_several_parts_is_whole(html):
    assert extract(f"<body>{html}{BOX}<footer>Imprint</footer></body>") == WHOLE


@pytest.mark.parametrize("start", ["<div class='layout with-sidebar'>", "<div class=no-sidebar>", "<div class='page sidebar'>", "<form action=/>",
                                   "<form><div class=widget>", "<head><title>T</title>", "<head><meta charset=utf-8><body>"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_wrappers_of_the_page_are_no_furniture(start, tag):
    assert extract(f"{start}<{tag}><h1>Title</h1><p>{FIRST}<p>{SECOND}</{tag}>{BOX}") == WHOLE


def test_blocks_of_a_page_builder_are_no_furniture():
    blocks = "".join(f"<div class='elementor-element elementor-widget'><p>{text}</div>" for text in ("Title", FIRST, SECOND))
    assert extract(f"<body><div>{blocks}</div>{BOX}") == WHOLE


@pytest.mark.parametrize("tag", ["article", "div"])
def test_long_comments_stay_out(tag):
    comments = "".join(f"<article class=comment><p>{SECOND}</article>" for _ in range(3))
    assert extract(f"<div class=with-sidebar><{tag}><h1>Title</h1><p>{FIRST}<p>{SECOND}</{tag}><div id=comments>{comments}</div></div>") == WHOLE


@pytest.mark.parametrize("html, text", [("", ""), ("<p>", ""), ("plain <i>text", "plain text"), ("<nav>a</nav>", ""), ("a<br>b", "a b"),
                                        ("<p>unclosed <b>one<p>two</p>", "unclosed one\ntwo"), ("<p>1 < 2 &amp;&lt;</p></div>", "1 < 2 &<"),
                                        ("<div>" * 3000 + "deep", "deep")])
def test_odd_pages(html, text):
    assert extract(html) == text


@pytest.mark.parametrize("name", ["social-policy", "share-price", "navy", "banner-image", "related-work", "cookie-recipes"])
def test_sections_named_after_their_subject_stay(name):
    page = f"<body><article><h1>Title</h1><section class='{name}'><p>{FIRST}</section><p>{SECOND}<div class=share-buttons>Send this to your friends</div></article>{BOX}"
    assert extract(page) == WHOLE


def test_named_lists_of_links_in_an_article_go():
    links = "".join(f"<li><a href=/{i}><span>Story {i}</span></a></li>" for i in range(5))
    assert extract(f"<article><h1>Title</h1><p>{FIRST}<p>{SECOND}<ul class=related-reading>{links}</ul></article>") == WHOLE


@pytest.mark.parametrize("start, item", [("<ul>", "<li>item"), ("<dl>", "<dt>term<dd>item"), ("<table>", "<tr><td>cell<td>item"), ("", "<div>item"), ("", "<p class=ad><i>item")])
def test_unclosed_items_take_linear_time_and_memory(start, item):
    began = time.process_time()
    text = extract(f"<article><p>{FIRST}</p>" + start + item * 50_000)
    assert text.startswith(FIRST.strip()) and time.process_time() - began < 15


def test_every_row_gives_a_text(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (2, "u", "<p>é</p>", "x"), (2, "u", "<p>é</p>", "x")], "page_id long, url string, html string, text string")
    assert sorted(map(tuple, main_texts(pages).collect()), key=str) == [(1, None, "", 0), (2, "u", "é", 1), (2, "u", "é", 1)]
    assert main_texts(pages.limit(0)).count() == 0
