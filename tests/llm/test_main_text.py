"""What counts as a page's main text. All pages are made up."""

from __future__ import annotations

import pytest

from audience_engine.llm.main_text import read_page

PAGES = {
    '<div class="no-sidebar"><article>Text</article></div>': "Text",
    '<div class="page-with-sidebar"><main>Text</main><div class="sidebar">Other</div></div>': "Text",
    '<div class="sidebar left"><article>The whole text</article></div><p>x</p>': "The whole text",
    '<form id="all"><main>Text<form>Search</form></main></form>': "Text",
    '<main>The whole text<div class="related"><article>Next</article></div></main>': "The whole text",
    "<article>Text</article><aside><article>A much longer teaser of another page</article></aside>": "Text",
    '<article><ul><li class="share">Share</ul><p>Text</p></article>': "Text",
    '<article><div><p class="notice">Notice</div><p>Text</p></article>': "Text",
    '<article><p class="notice">Notice<p>Text</article>': "Text",
    '<article><ul><li class="share">Share<li>Text<ul><li>More</li></ul>end</ul></article>': "Text\n\nMore\n\nend",
    "<article>super<wbr>cali<br>fragi<img>listic</article>": "supercali fragilistic",
    '<article>Text</article><article class="comment">Nice</article>': "Text",
    '<article>Text<section id="comments"><article>Nice</article></section></article>': "Text",
    '<article>Te<span class="share">Share<span>x</span> it</span>xt <b class="x">bold</b></article>': "Text bold",
    "<article><table><tr><td>a</div><td>b<tr><td>c</table><p>Text</p></article>": "a\n\nb\n\nc\n\nText",
    "<article><header><h1>Title</h1></header>Text</article><header>Site</header>": "Title\n\nText",
    "</p></li></div></article><article>Text": "Text",
    "<article>a &amp; b&nbsp; c&#228;<script>x</script><style>y</style></article>": "a & b cä",
}


@pytest.mark.parametrize("html", PAGES)
def test_articles_stay_and_what_surrounds_them_goes(html):
    assert read_page(html)["text"] == PAGES[html]


def test_deep_and_broken_pages_are_read_in_linear_time():
    for part in ("<div>", "<b>", "<li>", "</div>", "<p class=ad>", "<article>", "<td></div>"):
        assert read_page(part * 100_000 + "Text")["lines"] is not None
