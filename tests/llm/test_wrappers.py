"""Wrappers and main text of made-up pages with known articles."""

from __future__ import annotations

from mizan.llm.wrappers import aligned, content_path, expression, extract, extract_main_text, fixed_texts, parse, wrapper_of

TOP = "<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t='</p>';</script></head><body>"


def _with_article(i, blocks):
    return (
        f"{TOP}<nav><ul><li><a href=/{i}>Go {i}</a></li><li>More</li></ul></nav><!-- no <p> --><div class='ad'>Buy {i}</div>"
        f"<article><h1>Title {i}</h1>{blocks}<div class=\"post-comments\"><p>Nice!</p></div></article><footer>&copy; {i}</footer>"
    )


def _without_article(i):
    return f"{TOP}<div id=header>Site name</div><div><div><p>First {i} text, long enough to matter.<p>Second {i} text &lt;b&gt;</div></div><form>Mail <input></form></body></html>"


def test_text_of_unclosed_and_inline_markup():
    page = _with_article(1, "<p><b>One&nbsp; two<br><p>th<i>re</i>e &amp; &#x66;our</p><ul><li>a<li>b</ul>")
    assert extract(page, "html/body/article") == "Title 1 One two three & four a b"
    for broken in ("<", "<p", "a < b", "<a href='x>y", "</", "<!--", "<script>x", "</p></p>x<p>"):
        assert isinstance(extract(broken, "html/body"), str)
    assert extract("a < b and 3<4", "") == "a < b and 3<4"


def test_wrapper_generalises_mismatches():
    pages = [_with_article(1, "<p>a</p><p>b</p>"), _with_article(2, "<p>c</p><table><tr><td>x</table>")]
    one, two = (wrapper_of(parse(p)) for p in pages)
    wrapper = aligned(one, two)
    assert expression(wrapper) == expression(aligned(two, one))
    assert "(<p>#</p>)+" in expression(wrapper) and "(<table>" in expression(wrapper) and ")?" in expression(wrapper)
    assert content_path(wrapper) == "html/body/article"


def test_pages_of_hosts(spark):
    rows = [(i, f"https://a.example/{i}", _with_article(i, f"<p>Body {i}</p>")) for i in range(5)]
    rows += [(10 + i, f"http://B.example/{i}?q", _without_article(i)) for i in range(4)]
    rows += [(20, None, None), (21, "no address", ""), (None, "https://a.example/x", _with_article(7, "")), (1, rows[1][1], rows[1][2])]
    pages = spark.createDataFrame([(*r, "t") for r in rows], "page_id long, url string, html string, text string").repartition(3)
    got = extract_main_text(pages).collect()
    assert len(got) == len(rows)
    text = {r.page_id: r.text for r in got}
    assert all(text[i] == f"Title {i} Body {i}" for i in range(5)) and text[None] == "Title 7"
    assert all(text[10 + i] == f"First {i} text, long enough to matter. Second {i} text <b>" for i in range(4))
    assert text[20] == text[21] == ""


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def _texts(spark, page_of, n=4):
    rows = [(i, f"https://c.example/{i}", page_of(i)) for i in range(n)]
    return [r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_element_that_seems_to_surround_holds_the_article(spark):
    inner = "<h2 id='related-work'>Related {0}</h2><p>Body {0}</p>"
    marked = f"<div id='page' class='site has-sidebar'><article>{inner}</article><div class=sidebar>Side {{0}}</div></div>"
    unmarked = f"<form><div class='page sidebar-left'><div>{inner}</div><div class=sidebar>Side {{0}}</div></div></form><div class=ad>Buy</div>"
    for page in (marked, unmarked):
        assert _texts(spark, page.format) == [f"Related {i} Body {i}" for i in range(4)]


def test_title_and_intro_beside_the_body(spark):
    page = "<div><h1>Title {0}</h1><p>Intro {0}</p><div><p>A first long paragraph of text {0}</p><p>A second long paragraph of text {0}</p></div></div>"
    expected = "Title {0} Intro {0} A first long paragraph of text {0} A second long paragraph of text {0}"
    assert _texts(spark, page.format) == [expected.format(i) for i in range(4)]


def test_template_text_is_left_out(spark):
    page = "<div class='top'>menu</div><div class='story'>Story {0}</div><div class='legal'>imprint</div>"
    for p in (page, page.replace(" class", " title")):
        assert _texts(spark, p.format) == [f"Story {i}" for i in range(4)]
    # A page alone, or copies of one, do not tell template from article.
    assert _texts(spark, page.format, 1) == ["menu Story 0 imprint"]
    assert _texts(spark, lambda i: page.format(7)) == ["menu Story 7 imprint"] * 4


def test_wrappers_do_not_depend_on_grouping():
    pages = [wrapper_of(parse(_without_article(i) + "<table><tr><td>x" * (i % 2))) for i in range(5)]
    one = aligned(*pages)
    two = aligned(aligned(*pages[3:]), aligned(*pages[:3][::-1]))
    assert expression(one) == expression(two) and sorted(fixed_texts(one)) == sorted(fixed_texts(two))


def test_deeply_nested_page(spark):
    for around in ("<article>{}</article>", "<p>{}"):
        page = "<div>" + around.format("<div>" * 200 + "Deep {0}<form>Mail</form>" + "</div>" * 200 + "<p>After {0}</p>") + "</div>"
        assert _texts(spark, page.format) == [f"Deep {i} After {i}" for i in range(4)]


def test_tags_that_begin_like_scripts_keep_the_article():
    """Made-up pages: custom elements and a closed drawing stand before text."""
    for tag in ("<svg-icon name='x'></svg-icon>", "<svg-icon>", "<template-x>", "<svg/>", "<svg width='1' />", "<title-bar></title-bar>", "<svg><path/></svg>"):
        assert extract(f"<body><article><p>One.</p>{tag}<p>Two.</p></article></body>", "") == "One. Two."
    assert extract("<article>a<script>b</script><style>c</style><template>d</template>e</article>", "") == "ae"


def test_near_copies_on_a_host_keep_their_text(spark):
    """Made-up recipes that differ in a few words, on a host that marks no article."""
    page = "<div class='story'><h1>Bread</h1><p>Mix flour, water and salt well.</p><p>Let the dough rest for an hour.</p><p>Bake it {}.</p></div>"
    rows = [(i, f"http://few.test/{i}", page.format(w)) for i, w in enumerate(("hot", "long"))]
    rows += [(10 + i, f"http://more.test/{i}", page.format(w)) for i, w in enumerate(("hot", "long", "twice", "today"))]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Bread Mix flour, water and salt well. Let the dough rest for an hour. Bake it {h[h.index('Bake it ') + 8 : h.index('.</p></div>')]}." for i, _, h in rows}


def test_title_in_a_header_is_left_out():
    assert extract("<h1>Site</h1><article><header><h1>Title</h1></header><h2>Part</h2><p>Text.</p></article>", "") == "Part Text."
