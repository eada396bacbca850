from __future__ import annotations

from almanac.llm.html_text import OPTIONAL, REPEATED, align, article_path, article_words, extract_text, main_text, parse, pattern

# Pages made up for the test.
PAGE = """<html><head><title>T{n}</title></head><body class="home page"><header>Site</header>
<div id="top-nav"><ul><li>Menu</li></ul></div>
<div class="wrap"><div class="text"><h2>Title {n}</h2><p>First &amp; {n}<br>line<p>Second <i>par</i>t {n} {more}</div>
<div class="cookie-notice">We use cookies</div><div id=comments><p>Nice {n}!</p></div></div>
<form><p>Search</p></form><script>var a = "<p>no</p>";</script><footer>(c)</footer></body></html>"""


def test_wrapper_has_repeats_options_and_slots():
    pages = ["<h2>a</h2><p>x</p><h2>b</h2><p>y</p>", "<h2>a</h2><p>x</p><hr><ul><li>1<li>2</ul>"]
    a, b = (pattern(parse(p))[4] for p in pages)
    assert [(n[0], n[1]) for n in a] == [("(h2 p)", REPEATED)]
    assert [n[0] for n in b] == ["h2", "p", "ul"] and b[2][4][0][1] == REPEATED
    found = align(pattern(parse("<h2>a</h2><p>x</p>"))[4], pattern(parse("<h2>a</h2><ul><li>1</ul><p>z</p>"))[4])
    assert [(n[0], n[1]) for n in found] == [("h2", 0), ("ul", OPTIONAL), ("p", 0)]
    assert found[0][4][0][2] == "a" and found[2][4][0][2] is None


def test_article_without_semantic_tags():
    pages = [parse(PAGE.format(n=n, more="word " * 10 * n)) for n in range(4)]
    wrapper = pattern(pages[0])
    for page in pages[1:]:
        wrapper[4] = align(wrapper[4], pattern(page)[4])
    text = main_text(pages[1], article_path(wrapper))
    assert text == "Title 1\nFirst & 1 line\nSecond part 1 " + " ".join(["word"] * 10)


def texts_of(pages):
    """Texts by the wrapper of all ``pages``, and the wrapper."""
    blocks = [parse(p) for p in pages]
    wrapper = pattern(blocks[0])
    for block in blocks[1:]:
        wrapper[4] = align(wrapper[4], pattern(block)[4])
    path = article_path(wrapper)
    return [main_text(b, path, article_words(wrapper, path)) for b in blocks], wrapper


def test_names_that_only_sound_like_a_sidebar():
    around = '<div class="content-sidebar-wrap"><main><p>Story {0} {0}</p></main><div class="sidebar">Latest {0}</div></div>'
    assert texts_of([around.format(n) for n in range(3)])[0] == [f"Story {n} {n}" for n in range(3)]
    part = '<div class="elementor-widget-text-editor"><p>Part {0} of a story</p></div>'
    within = "<article><h1>T{0}</h1>" + part * 3 + '<div class="share">Share {0}</div></article>'
    assert texts_of([within.format(n) for n in range(3)])[0][1] == "T1" + "\nPart 1 of a story" * 3
    teaser = "<div class=text><p>A long story {0} with many words</p></div><aside><article>Next {0}</article></aside>"
    assert texts_of([teaser.format(n) for n in range(3)])[0][2] == "A long story 2 with many words"


def test_pages_with_an_id_of_their_own_share_a_wrapper():
    page = '<body class="postid-{0}"><article id="post-{0}" class="post-{0} tag-{1}"><p>{2}</p></article></body>'
    texts, wrapper = texts_of([page.format(n, "abc"[n % 3], f"Story {n} " + "word " * 50) for n in range(20)])
    assert [t[:8].strip() for t in texts] == [f"Story {n}"[:8].strip() for n in range(20)]
    assert len(str(wrapper)) < 300


def test_text_after_deep_nests_and_closed_drawings():
    nest = "<div>" * 150 + "deep" + "</div>" * 150
    assert texts_of([f"<div><article>{nest}<p>after</p></article></div>"])[0] == ["deep\nafter"]
    assert texts_of(["<article>a<svg class='i'/><p>b</p><svg><path/>x</svg>c</article>"])[0] == ["a\nb\nc"]


def test_odd_pages(spark):
    host = "http://a.example/x"
    rows = [
        (1, host, "<article><h1>A</h1><p>b&nbsp;&lt;c&gt;\n\td</article><footer>f"),
        (1, host, "<article><h1>A</h1><p>b&nbsp;&lt;c&gt;\n\td</article><footer>f"),
        (2, host, None),
        (3, None, ""),
        (4, None, "just < text <b>here"),
        (None, "nonsense", "<div>" * 3000 + "deep" + "</div>" * 3000),
        (5, host, "<p>no article element</p><!-- <p>x</p>"),
    ]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, path string")
    found = {(r.page_id, r.text) for r in extract_text(pages).collect()}
    assert extract_text(pages).count() == 7
    assert found == {(1, "A\nb <c> d"), (2, ""), (3, ""), (4, "just < text here"), (None, "deep"), (5, "no article element")}
    assert extract_text(pages.limit(0)).count() == 0


def test_long_pages(spark):
    page = "<article>" + "".join(f"<p>{i}</p>" for i in range(20_000)) + "</article>"
    pages = spark.createDataFrame([(1, "http://b.example", page)], "page_id long, url string, html string")
    assert extract_text(pages).first().text == "\n".join(map(str, range(20_000)))


def test_tags_that_only_begin_like_a_dropped_one():
    page = "<article><p>one</p><button-group><p>two</p></button-group><template-x>x</template-x><button\n>no</button><p>three</p></article>"
    assert texts_of([page])[0] == ["one\ntwo\nx\nthree"]


def test_comments_marked_up_as_articles():
    inside = "<main><article><p>A story {0} with many words</p></article><article class=comment><p>Nice {0}</p></article></main>"
    assert texts_of([inside.format(n) for n in range(3)])[0][1] == "A story 1 with many words"
    after = '<article class="post"><p>A story {0} with many words</p></article><article class="comment"><p>Nice {0}</p></article>'
    assert texts_of([after.format(n) for n in range(3)])[0][1] == "A story 1 with many words"


def test_menus_in_deep_nests():
    nest = "<div>" * 150 + "deep<nav><ul><li>Menu<li>More</ul></nav><div class=share>Share</div><p>text" + "</div>" * 150
    assert texts_of([f"<article>{nest}<p>after</p></article>"])[0] == ["deep\ntext\nafter"]
