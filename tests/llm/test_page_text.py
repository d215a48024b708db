import time

import pytest

from deedline.llm.page_text import article_text, main_text

STORY = [
    "The mill on the river closed in the spring, after ninety years of work.",
    "Its owner, who had bought it from an aunt, said that nobody wanted the flour; the shops had other suppliers.",
    "Short line.",
    "In the end the wheel went to a museum. The building, though, will stay, and two families plan to live there.",
]
PARAGRAPHS = "".join(f"<p>{line}</p>" for line in STORY)
MENU = "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(9)) + "</ul>"

# Made-up pages around one story, each with the text that should be found.
PAGES = {
    "landmarks": (
        f"<html><head><title>Mill</title><style>p{{x}}</style></head><body><header><h1>The Daily</h1></header><nav>{MENU}</nav>"
        f'<main><article><h2>A mill closes</h2>{PARAGRAPHS}<aside><p>Read more about mills, rivers, and bread.</p></aside></article></main>'
        '<footer><p>All rights reserved, The Daily, 12 Mill Lane.</p></footer></body></html>',
        ["A mill closes", *STORY],
    ),
    "comments within the article": (
        f'<body><article><header><h1>A mill closes</h1><span>Menu</span></header>{PARAGRAPHS}<section id="comments"><article>'
        "<p>I worked there, and I am sad to see it go. Those were good years, all of them.</p></article></section></article></body>",
        ["A mill closes", *STORY],
    ),
    "answers as nested articles": (
        f"<body><article><h1>A mill closes</h1>{PARAGRAPHS}<article><p>Me too, said nobody, ever, in all these long years.</p></article></article></body>",
        ["A mill closes", *STORY],
    ),
    "no landmarks": (
        f'<body><div class="top">{MENU}</div><div class="cookie-notice"><p>We use cookies, as everybody does, to know you better.</p></div>'
        f'<div class="page with-sidebar"><h1>A mill closes</h1>{PARAGRAPHS}<form><p>Your name, please.</p><input></form></div>'
        f'<div class="sidebar"><p>Buy flour now, while it lasts, at a very good price.</p></div></body>',
        ["A mill closes", *STORY],
    ),
    "an advert that was never closed": (f'<div class="ad"><p>Buy now.<article>{PARAGRAPHS}</article>', STORY),
    "open paragraphs and upper case": ("<BODY><ARTICLE>" + "".join(f"<P>{line}" for line in STORY) + "</ARTICLE><FOOTER>x", STORY),
    "one short paragraph": ('<nav>A long menu, with text.</nav><div class="ad">Buy, buy, buy.</div><article><p>Yes.</p></article>', ["Yes."]),
    "references and white space": (
        "<article><h1>Salt &amp; pepper</h1><p>5 &lt; 6,\n  caf&eacute;&nbsp;&#233;\t<b>bold</b><i>er</i><br>next</p><p> </p><!-- <p>no</p> --><p>&amp;amp;</p></article>",
        ["Salt & pepper", "5 < 6, café é bolder next", "&amp;"],
    ),
    "script in the text": ("<article><p>One.<script>var t='</p><p>no';</script> Two.</p></article><script>never closed <p>no", ["One. Two."]),
    "no markup": ("Only a line of text", ["Only a line of text"]),
    "nothing": ("<html><body></body></html>", []),
    "cut off": ("<article><p>One, two.</p><p class='x", ["One, two."]),
}


@pytest.mark.parametrize("name", PAGES)
def test_article_of_made_up_pages(name):
    html, lines = PAGES[name]
    assert article_text(html) == "\n".join(lines)


def test_odd_rows_and_extra_columns(spark):
    rows = [(1, "u", None, "x"), (1, "u", "", "x"), (None, None, "<article><p>Hi there.</p></article>", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    out = sorted((tuple(r) for r in main_text(pages).collect()), key=str)
    assert out == [(1, "u", ""), (1, "u", ""), (None, None, "Hi there.")]
    assert main_text(pages.limit(0)).collect() == []


def test_very_long_pages_take_time_in_proportion():
    start = time.time()
    assert len(article_text("<article>" + PARAGRAPHS * 5000 + "</article>").split("\n")) == 20000
    assert article_text("<p>" + "<b>" * 20000 + "x") == "x"
    article_text("<a b=\"" * 20000)
    assert time.time() - start < 60
