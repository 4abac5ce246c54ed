from apptrail.llm import site_template
from apptrail.llm.site_template import extract_main_text, main_text

#: Made-up pages; some are malformed or cut off on purpose.
PAGE = ("<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t='</p>';</script></head><body>"
        "<header>Site</header><nav><ul><li><a href='/x'>Menu</a></li></ul></nav><!-- c <p>no</p> -->"
        "<div class=\"ad\">Buy</div><article><h1>Title &amp; more</h1><p><b>One\n two<br>three<p>Four &lt;5&gt;"
        "<div class='comments'><p>first!</p></div></article><footer>&copy; us</footer></body></html>")


def test_main_text_of_marked_pages():
    assert main_text(PAGE) == "Title & more\n\nOne two three\n\nFour <5>"
    assert main_text(PAGE[:PAGE.index("Four") + 4]) == "Title & more\n\nOne two three\n\nFour"
    assert main_text(None) == main_text("") == main_text("<p>") == ""
    assert main_text("just text &am") == "just text &am"
    assert main_text("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>") == "a\n\nb\n\nc\n\nd"


def test_recurring_subtrees_are_deleted_per_host(spark):
    def page(i, host):
        return (i, f"https://{host}/p{i}", f"<body><div><p>Welcome to us</p><p>Call now</p></div><p>Story {i}</p>"
                                           f"<div>Page {i}</div></body>", "x")
    rows = [page(i, "A.example:80") for i in range(8)] + [page(i, "b.example") for i in range(8, 11)]
    rows += [page(11, "c.example")] * 9 + [(12, None, "<p>x</p>", "x"), (13, "nonsense", None, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = {row.page_id: row.text for row in extract_main_text(pages).collect()}
    assert got[3] == "Story 3\n\nPage 3"
    assert got[9] == "Welcome to us\n\nCall now\n\nStory 9\n\nPage 9"
    assert got[11].startswith("Welcome")  # copies of one page are no template
    assert got[12] == "x" and got[13] == ""
    assert extract_main_text(pages).count() == len(rows)
    assert extract_main_text(pages.limit(0)).count() == 0


def test_quoted_paragraphs_of_articles_stay(spark):
    rows = [(i, f"http://a.example/{i}", f"<article><p>Quote</p><p>{i}</p><div>Share it</div></article>") for i in range(9)]
    texts = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {row.text for row in texts.collect()} == {f"Quote\n\n{i}" for i in range(9)}


def test_wrappers_named_after_their_parts_keep_the_article():
    for wrapper in ('div class="content-sidebar-wrap"', 'div class="site has-sidebar"', "form id=search", 'div role="banner"'):
        for inner in ("main", "article"):
            page = (f"<body><{wrapper}><p class='menu'>Menu</p><{inner}><header class='entry-header'><h1>Title</h1></header>"
                    f"<div class='widget'>Ad</div><p>Text</p></{inner}><div class='sidebar'>More</div></{wrapper.split()[0]}>")
            assert main_text(page) == "Title\n\nText", page
    assert main_text("<main><div class='has-sidebar'><article><p>Text</p></article></div></main>") == "Text"
    assert main_text("<div class='no-sidebar'><p>Text</p><div class='left-sidebar'>Links</div></div>") == "Text"


def test_comments_and_teasers_do_not_stand_for_the_article():
    comments = "<div class='comments-area'><p>Replies</p><article class='comment-body'><p>first!</p></article></div>"
    assert main_text(f"<main><article><p>Text</p></article>{comments}</main>") == "Text"
    assert main_text(f"<p>Text</p>{comments}") == "Text"
    assert main_text("<p>Text</p><div class='related'><article>Next</article></div>") == "Text\n\nNext"


def test_each_section_has_a_template(spark):
    rows = [(i, f"http://a.example/{'abcd'[i % 4]}/{i}", f"<div>Notice of {'abcd'[i % 4]}</div><p>{i}</p>") for i in range(40)]
    rows += [(40 + i, f"http://a.example/{i}", f"<div>Notice of a</div><p>{40 + i}</p>") for i in range(2)]
    rows.append((42, "http://a.example/e/0", rows[0][2]))  # a copy in another section
    texts = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {row.page_id: row.text for row in texts.collect()}
    assert all(got[i] == str(i) for i in range(40)) and len(got) == len(rows)
    assert got[40] == "Notice of a\n\n40"


def test_recurring_headings_stay_in_pages_without_article(spark):
    rows = [(i, f"http://a.example/{i}", f"<div><h2>Ingredients</h2><ul><li>Salt<li>Rice {i}</ul><h2>Method</h2><p>Stir.</p>"
                                         f"<p>Wait {i} minutes.</p></div><div><p>About us</p></div>") for i in range(9)]
    texts = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {row.page_id: row.text for row in texts.collect()} == {
        i: f"Ingredients\n\nSalt\n\nRice {i}\n\nMethod\n\nStir.\n\nWait {i} minutes." for i in range(9)}


def test_class_names_never_take_a_title_or_all_text():
    for names in ("search-results", "post-social-policy"):
        assert main_text(f"<body><div class='{names}'><h1>Title</h1><p>Text</p></div></body>") == "Title\n\nText"
    assert main_text("<div class='page-header'><h1>Title</h1><p>Menu</p></div><p>Text</p>") == "Title\n\nText"
    assert main_text("<h1 class='header'>Title</h1><p>Text</p><div class='ad'>Buy</div>") == "Title\n\nText"


def test_templates_too_large_to_send_give_the_same(spark, sf_small, monkeypatch):
    pages = spark.read.parquet(f"{sf_small}/pages.parquet")
    sent = sorted(map(tuple, extract_main_text(pages).collect()))
    monkeypatch.setattr(site_template, "BROADCAST_HASHES", -1)
    assert sorted(map(tuple, extract_main_text(pages).collect())) == sent


def test_very_long_and_deep_pages():
    assert main_text("<div>" * 20_000 + "deep") == "deep"
    paragraphs = [f"Paragraph {i}" for i in range(50_000)]
    assert main_text("".join(f"<p>{text}" for text in paragraphs)) == "\n\n".join(paragraphs)
