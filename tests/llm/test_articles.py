"""Main texts of made-up web pages."""

import pytest

from civicpulse.llm import articles

PAGES = "page_id bigint, url string, html string, text string, site string, low string"


@pytest.mark.parametrize(("html", "texts"), [
    ("<p>a &amp b<br>c <b>d<p>e</b> f</p>g<ul><li>x<li>y</ul>", ["a & b c d", "e f", "g", "x", "y"]),
    ("<table><tr><td>1<td>2<tr><td>3</table>", ["1", "2", "3"]),
    ("a < b <3 &#x41;&nbsp;\n c <!-- x > -->d<script>var t='</p>'</script><style>p{}</style>", ["a < b <3 A c d"]),
    ("<title>no</title><nav>no</nav><div class=ad>no</div><form>no</form><p hidden>no</p>yes<aside>no</aside>", ["yes"]),
    ("<header>no</header><article><header><h1>Title</h1></header><p>text</p><footer>no</footer></article>", ["Title", "text"]),
    ("<body class=has-sidebar><div class=sidebar-left><main>yes</main>no</div><div id=comments><article>no</article></div>", ["yes"]),
    ("<p>one</p><p>two</p><a href='broken", ["one", "two"]),
    ("<div>" * 3_000 + "deep", ["deep"]), ("<a " * 50_000, []), ("word " * 100_000, [("word " * 100_000).strip()]), ("", []), (None, []),
])
def test_blocks(html, texts):
    assert [text for *_, text in articles.blocks(html)] == texts


def page(i):
    menu = "".join(f"<li><a href='/{name}'>{name}</a></li>" for name in ("Home", "World", "Sport"))
    return (
        f"<body><div class=x1><ul>{menu}</ul></div><div class=x2><h2>Story {i}</h2><p>Text {i} of the day.</p>"
        f"<p>More on {i * 7}.</p></div><div class=x3>Read our paper.</div></body>"
    )


def test_what_a_site_repeats_is_left_out(spark):
    """Nothing in this markup says what it is for; only the comparison of pages tells."""
    rows = [(i, f"http://a.example/{i}", page(i), "old", "s", "l") for i in range(40)]
    # Copies of one page, on the same site and making up a site of their own.
    rows += [(100 + i, "http://A.example/copy", page(0), None, "s", "l") for i in range(30)]
    rows += [(200 + i, "http://copies.example/", page(0), None, "s", "l") for i in range(30)]
    rows += [(300, "http://small.example/", page(1), None, "s", "l"), (301, None, page(2), None, None, None)]
    rows += [(302, None, None, None, None, None), (303, "http://a.example/", "", None, None, None)]
    found = articles.main_texts(spark.createDataFrame(rows, PAGES).repartition(4))
    assert found.columns == ["page_id", "url", "site", "low", "text"]
    texts = {row.page_id: row.text for row in found.collect()}
    whole = "Home\nWorld\nSport\nStory {0}\nText {0} of the day.\nMore on {1}.\nRead our paper."
    story = "Story {0}\nText {0} of the day.\nMore on {1}."
    assert len(texts) == len(rows)
    assert all(texts[i] == story.format(i, 7 * i) for i in range(40))
    assert all(texts[100 + i] == story.format(0, 0) and texts[200 + i] == whole.format(0, 0) for i in range(30))
    assert texts[300] == whole.format(1, 7) and texts[301] == whole.format(2, 14)
    assert texts[302] == texts[303] == ""


def test_no_pages(spark):
    assert articles.main_texts(spark.createDataFrame([], PAGES)).collect() == []
