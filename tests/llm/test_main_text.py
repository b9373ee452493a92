import os
import re
import time

from zonelens.llm.main_text import LABELLED, decided, extract_main_text, grown_tree, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="home">
<header><div class="logo">Site</div></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div id="cookie-notice">We use cookies on this site and would like you to accept all of them today.</div>
<article><header><h1>Title &amp; more</h1></header><script>var t="</p>";</script>
<p>One <b>two</b>&nbsp;three
four<br>five <a href="x">six</a>.<p>Short.<!-- <p>no</p> --><div class="ad">Buy it now</div><p>Last &lt;b&gt; line</p>
<section class="comments"><p>A reader says that this is a very long and thoughtful remark on the text above.</p></section></article>
<aside>More to read</aside><form><label>Name</label><input></form><footer>&copy; Site</footer></body></html>"""


def test_article_without_its_surroundings():
    expected = "Title & more\nOne two three four five six.\nShort.\nLast <b> line"
    assert main_text(PAGE, grown_tree(LABELLED)) == expected


def test_marked_elements_around_the_whole_text():
    tree, expected = grown_tree(LABELLED), "Title & more\nOne two three four five six.\nShort.\nLast <b> line"
    for start, end in (("<form action=x>", "</form>"), ('<div class="has-sidebar">', "</div>"), ('<form><div id="share-page">', "</div></form>")):
        assert main_text(PAGE.replace('class="home">', f'class="home">{start}').replace("</body>", f"{end}</body>"), tree) == expected
    long, remark = " ".join(["word"] * 40), " ".join(["remark"] * 100)
    page = f'<div class="with-comments"><div>{long}</div><div class="comments">{remark}</div></div><div class="footer">{long}</div>'
    assert main_text(page, tree) == long
    titled = f'<article><div class="entry-header"><h1>A title</h1></div><p>{long}</p><div class="comments"><article>{remark}</article></div></article>'
    assert main_text(titled, tree) == f"A title\n{long}"


def test_pages_without_an_article_element():
    long = " ".join(["word"] * 40)
    page = f"<div><a href=a>One</a></div><div><a href=b>Two</a></div><div>{long}</div><p>{long} end</p><div><a href=c>More</a></div>"
    assert main_text(page, grown_tree(LABELLED)) == f"{long}\n{long} end"


def test_short_blocks_of_pages_without_an_article_element():
    long = " ".join(["word"] * 40)
    text = ["A title", long, "Why?", long, "One", "Two three", "Four", long, "The end."]
    page = "<div><a href=a>One</a></div><div>Menu</div><div><a href=b>Two</a></div>" + "".join(f"<p>{x}</p>" for x in text) + "<div><a href=c>More</a></div><div>Contact</div><div><a href=d>Us</a></div>"
    assert main_text(page, grown_tree(LABELLED)) == "\n".join(text)
    titled = f'<div class="entry-header"><h1>A title</h1><p>By a writer</p></div><div class="post"><p>{long}</p></div>'
    assert main_text(titled, grown_tree(LABELLED)) == f"A title\n{long}"


def test_missing_end_tags():
    tree = grown_tree(LABELLED)
    pages = {
        "<html><head><title>T</title><meta charset=utf-8><style>p{}</style><body><article><p>Text</article>": "Text",
        "<title>T</title><head><link href=x><article><p>Text</article>": "Text",
        "<div><button>Menu</div><article><p>Text</article><button>Go</button>": "Text",
        "<div><select><option>A<option>B</div><article><p>Text</article>": "Text",
        "<button>Menu<article><p>Text</article>": "Text",
        "<article><p>Some <svg><g><text>no</text></g></svg>text <button><div>no</div></button>here<object><p>no<object>no</object></p></object></article>": "Some text here",
        "<article><p>Text<script>no<p>no</article>": "Text",
    }
    assert {page: main_text(page, tree) for page in pages} == pages


def test_tree_fits_its_table():
    tree = grown_tree(LABELLED)
    assert all(decided(tree, row) == bool(row[-1]) for row in LABELLED)


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "u", ""), (3, "u", "plain"), (4, "u", "<article><p>a" * 3000), (5, "u", "<script>x"), (6, "u", "<article>a < b &am"), (6, "u", "<article>a < b &am")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    found = [(r.page_id, r.text, r.n_chars) for r in extract_main_text(pages).orderBy("page_id").collect()]
    assert [(i, t) for i, t, _ in found if i != 4] == [(1, ""), (2, ""), (3, ""), (5, ""), (6, "a < b &am"), (6, "a < b &am")]
    assert found[3][2] == 5999 and extract_main_text(pages.limit(0)).count() == 0


def test_every_article_of_the_table(spark, medium):
    pages = spark.read.parquet(os.path.join(medium, "pages.parquet"))
    source = {r.page_id: r.html for r in pages.collect()}
    for row in extract_main_text(pages).collect():
        article = re.search("<article>(.*)</article>", source[row.page_id], re.S)[1]
        letters = re.sub(r"[\W_]+", "", re.sub(r"<[^>]*>|&(amp|quot|lt|gt);?", "", article))
        assert re.sub(r"[\W_]+", "", row.text) == letters


def test_quotes_inside_unquoted_values():
    page = "<article><p title=it's>Hello first</p><p>Lost middle text</p><p>We don't mind</p><p>end</p></article>"
    assert main_text(page, grown_tree(LABELLED)) == "Hello first\nLost middle text\nWe don't mind\nend"
    page = """<article><p title = 'a > b' data-x=a="b>One</p><p class="x>y" hidden>two "quoted"</p><p title="open>three</p>"""
    assert main_text(page, grown_tree(LABELLED)) == 'One\ntwo "quoted"\nthree'


def test_names_of_elements():
    tree, long = grown_tree(LABELLED), " ".join(["word"] * 40)
    remark = " ".join(["remark"] * 30)
    pages = {
        f'<article><p>{long}</p><div class="share-of-market">They hold a third of the whole market today.</div><p>{long}</p></article>':
            f"{long}\nThey hold a third of the whole market today.\n{long}",
        f'<article><p>{long}</p><div class="share-of-page"><a href=x>Post</a></div><div class="share-of-page"><a href=y>Mail</a></div></article>': long,
        f'<article><p>{long}</p></article><ol class="commentlist"><li>{remark}</li></ol>': long,
        f'<article><p>{long}</p></article><article class="comment"><p>{remark}</p></article>': long,
        f'<div><p>{long}</p><p>{long}</p></div><div class="siteFooter"><p>{remark}</p></div>': f"{long}\n{long}",
        f'<article><p>{long}</p><p>See <a href=x>this</a>.</p><p>{long}</p><ul><li><a href=a>Read this next</a></li><li><a href=b>And then this</a></li></ul></article>':
            f"{long}\nSee this.\n{long}",
    }
    assert {page: main_text(page, tree) for page in pages} == pages


def test_long_malformed_pages_take_linear_time():
    tree = grown_tree(LABELLED)
    for piece in ("<div></span>", "<a x='", '<p a="b', "<!", "<b ", "</i>", "<form class=ad>", "<p =", "&amp", "<svg>", "<script"):
        page = piece * (1_000_000 // len(piece))
        start = time.process_time()
        main_text(page, tree)
        assert time.process_time() - start < 10, piece
