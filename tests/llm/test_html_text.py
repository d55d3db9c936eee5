"""The main text of made-up pages."""

import pytest

from macroseries.llm.html_text import main_text, page_texts

LONG = "A sentence that goes on for a while, with a comma or two, as those of articles do."

PAGES = {
    "menus, adverts and footers": (f"<nav><a href=x>Home</a></nav><div class='ad box'>{LONG} {LONG}</div><article><h1>T</h1><p>Short.</p></article><footer>{LONG}</footer>", "T\nShort."),
    "comments longer than the article": (f"<div id=post><h2>T</h2><p>{LONG}</p></div><section class='comments-area'>{f'<p>{LONG}</p>' * 9}</section>", f"T\n{LONG}"),
    "comments as articles": (f"<article><p>{LONG}</p><article><p>I agree, a lot, truly.</p></article></article>", LONG),
    "open paragraphs and inline markup": ("<article><p><b>One<br>two<i>!</i><p>A &lt;b&gt; &amp c &eacute;&#33;", "One two!\nA <b> & c é!"),
    "sections side by side": (f"<main><section><p>{LONG}</p></section><section><p>{LONG} More, and more.</p></section></main>", f"{LONG}\n{LONG} More, and more."),
    "a list of links without a name": (f"<div><p>{LONG}</p><ul><li><a href=1>one</a><li><a href=2>two</a></ul><ul><li>kept</li></ul></div>", f"{LONG}\nkept"),
    "scripts that hold markup": ("<article><script>var t='</p><p>no'</script><style>p{}</style><p>yes</p></article>", "yes"),
    "a form around the whole page": (f"<form><h1>T</h1><div><p>{LONG}</p></div></form>", f"T\n{LONG}"),
    "a form in an article": ("<article><p>yes</p><form><p>Your name</p><input></form></article>", "yes"),
    "a page cut off in a tag": ("<article><p>yes</p><p cla", "yes"),
    "an open quote": ("<article><p>yes</p><a href='x>too", "yes\ntoo"),
    "plain text": ("just  text\n&amp; no tags", "just text & no tags"),
    "nothing": ("", ""),
    "null": (None, ""),
    "only a menu": ("<nav>Home</nav>", ""),
}


@pytest.mark.parametrize("html,text", PAGES.values(), ids=PAGES)
def test_only_the_article_is_kept(html, text):
    assert main_text(html) == text


def test_very_long_and_deep_pages_are_read_whole():
    assert main_text("<div>" * 20_000 + "<p>word</p>" * 20_000).count("word") == 20_000


def test_every_page_gets_a_row(spark, tmp_path):
    rows = [(i, "u", html, "extra") for i, (html, _) in enumerate([*PAGES.values(), PAGES["plain text"]])]
    spark.createDataFrame(rows, "page_id long, url string, html string, text string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {row["page_id"]: (row["text"], row["n_chars"]) for row in page_texts(spark, str(tmp_path)).collect()}
    assert found == {i: (text, len(text)) for i, (_, text) in enumerate([*PAGES.values(), PAGES["plain text"]])}
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/none/pages.parquet")
    assert page_texts(spark, f"{tmp_path}/none").collect() == []
