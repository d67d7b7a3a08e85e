from brewbooks.llm.site_tree import extract_main_text, main_text


def test_article_without_what_surrounds_it():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{a:b}</style><script>var t="</p>";</script></head><body class="has-menu">
    <header>Site</header><nav><ul><li>Home</li></ul></nav><!-- ad --><div class="ad">Buy</div><div class='cookie-notice'>Ok?</div>
    <article><header><h1>A &amp;&lt; B</h1></header><p><b>One\n two<br>three<p>Four&nbsp;<i>f</i>ive</p><ul><li>x<li>y</ul>
    <form>Mail <input></form><aside>More</aside><section id="comments"><p>First!</p></section><p>End</article>
    <p>after</p><footer>&copy; me</footer></body></html>"""
    assert main_text(page) == "A &< B\nOne two three\nFour five\nx\ny\nEnd"


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<article></article>") == ""
    assert main_text("plain &eacute; text") == "plain é text"
    assert main_text("<p>a < b and <3</p></div>") == "a < b and <3"
    assert main_text("<article>open <p>never closed") == "open\nnever closed"
    assert len(main_text("<div>" * 3000 + "deep")) == 4
    assert main_text("<article>" + "<p>long text</p>" * 20_000).count("\n") == 19_999


def test_repeated_branches_of_a_site_go(spark):
    page = "<body><div class=x><b>Same on</b> every page</div><div class=y><p>text {0}</p></div></body>"
    rows = [(i, "http://one.example/p", page.format(i)) for i in range(9)] + [(20, "http://two.example/", page.format(20)), (21, None, None)]
    pages = spark.createDataFrame(rows + rows[:1], "page_id int, url string, html string").selectExpr("*", "1 AS site", "2 AS paths")
    texts = extract_main_text(pages).collect()
    assert sorted((r.page_id, r.text) for r in texts) == sorted(
        [(0, "text 0"), *[(i, f"text {i}") for i in range(9)], (20, "Same on every page\ntext 20"), (21, "")]
    )
    assert extract_main_text(pages.limit(0)).count() == 0


def test_names_count_only_as_a_whole():
    assert main_text('<article class="ad-free">story</article>') == "story"
    assert main_text('<article class="post comment-open">story</article><div class="comment-list">First!</div>') == "story"
    assert main_text('<article>story<p class="share-price">12 EUR</p><p class="ad-slot">Buy</p></article>') == "story\n12 EUR"
    # an article can be a comment, but the only one is the page's text
    assert main_text('<article>story<article class="comment">First!</article></article><article class="promo">Buy</article>') == "story"
    assert main_text('<main><article class="notice">story</article></main>') == "story"


def test_where_the_text_stands_in_a_form_or_a_menu():
    form = "<form><h1>Title</h1><p>The content of the page.</p></form>"
    assert main_text(f"<nav>Home</nav>{form}<footer>f</footer>") == "Title\nThe content of the page."
    assert main_text("<nav>Home<article>never closed menu<aside>more</aside></article>") == "never closed menu"
    assert main_text("<aside><article>teaser</article></aside><div>the text</div>") == "the text"


def _texts(spark, pages):
    rows = [(i, "http://site.example/p", html) for i, html in enumerate(pages)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    return [r.text for r in sorted(found)]


def test_near_copies_keep_their_story(spark):
    page = "<nav>Home</nav><article><h1>{0}</h1><section><p>{1}</p></section></article><div>Printed on day {0}</div>"
    story, own = "One story that the whole site tells again and again.", "Another story that only this page tells, once."
    assert _texts(spark, [page.format(i, story) for i in range(30)] + [page.format(30, own)]) == [
        *[f"{i}\n{story}" for i in range(30)], f"30\n{own}"
    ]
    # without an article a long block is a story, too
    plain, long = page.replace("article", "div"), " ".join([story] * 5)
    assert _texts(spark, [plain.format(i, long) for i in range(30)])[7].startswith(f"7\n{long}")


def test_the_tree_alone_finds_menus_and_footers(spark):
    """Without telling names: a menu that differs on each page, an advert on some pages, and a footer."""
    page = "<body><div><ul><li><a href=/>{0} home</a><li><a href=/x>{0} news</a></ul></div>{1}<div><h1>Title {0}</h1><p>Story number {0} of this site.</p></div><div>All rights reserved</div></body>"
    pages = [page.format(i, "<div>Buy now</div>" if i % 2 else "") for i in range(20)]
    assert _texts(spark, pages) == [f"Title {i}\nStory number {i} of this site." for i in range(20)]
