from recurra.llm import page_text, url_filter


def test_rules_hosts_and_paths(spark):
    urls = {
        "https://A.Example.org/es/1?x=1": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12#t": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/de/": ("example.org", "/de/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "ftp://x.com/fr/a": ("x.com", "/fr/a", "com/fr/", "allow"),
        "http://x.com/de/a?b=://c": ("x.com", "/de/a", "com/de/", "block"),
        "http://x.org": ("x.org", "", None, None),
        "http://ÄX.net?q": ("Äx.net", "", None, None),
        "no address": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "h", 1.0) for i, u in enumerate(urls)] * 2, "page_id long, url string, html string, score2 double")
    rows = url_filter.filter_urls(pages).collect()
    assert len(rows) == 2 * len(urls)
    for r in rows:
        host, path, rule, verdict = urls[r["url"]]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict if verdict else r["verdict"] in ("allow", "block")
    assert url_filter.filter_urls(pages.limit(0)).count() == 0


def test_model_tells_held_out_urls_apart(spark):
    good = [(f"https://x/news/article-{i}", "allow") for i in range(150)]
    bad = [(f"https://x/casino/win{i}", "block") for i in range(150)]
    unseen = [("https://x/news/story-9", None), ("https://x/casino/wins", None)]
    scores = {r["url"]: r["score"] for r in url_filter.url_scores(
        spark.createDataFrame(good + bad + unseen, "url string, verdict string")).collect()}
    assert scores[unseen[0][0]] > 0.2 and scores[unseen[1][0]] < -0.2


def test_cut_catches_most_rejected_kinds_of_url(spark):
    words = ("red", "blue", "green", "north", "south", "river", "stone", "cloud")
    urls = [(f"https://site{n}.org/{kind}/{a}-{b}-{c}", kind) for n in (1, 2) for kind in ("news/article", "casino/jackpot")
            for a in words for b in words for c in words]
    rules = (("site1.org/news/", "allow"), ("site1.org/casino/", "block"))
    rows = url_filter.filter_urls(spark.createDataFrame(urls, "url string, kind string"), rules).where("rule is null").collect()
    blocked = [r["kind"] for r in rows if r["verdict"] == "block"]
    assert blocked.count("casino/jackpot") > 0.9 * 512 and blocked.count("news/article") < 0.1 * 512


PAGE = """<html><head><title>T</title><script>x="</p>"</script></head><body><nav><a>Menu</a></nav>
<div class="cookie-notice">We use cookies</div>{}<form>Mail <input></form><footer>&copy; us</footer></body></html>"""


def test_article_text():
    page = PAGE.format("<article class='post'><h1>Caf&eacute;  &amp; bar</h1><p><b>One\n two<br>three<p>Four"
                       "<section id='comments'><p>First!</p></section></article><aside>Also</aside>")
    assert page_text.text_lines(page) == [
        ("Menu", False), ("We use cookies", False), ("Café & bar", True), ("One two three", True), ("Four", True),
        ("First!", False), ("Also", False), ("Mail", False), ("© us", False)]
    assert page_text.text_lines("") == []
    assert page_text.text_lines("<p>a<p>b</div></div>c < d") == [("a", None), ("b", None), ("c < d", None)]


def test_shared_lines_are_a_longest_common_subsequence():
    assert page_text.unshared(list("axbycz"), list("abc")) == list("xyz")
    assert len(page_text.unshared(list("aabb"), list("ba"))) == 3
    assert page_text.unshared([], ["a"]) == [] and page_text.unshared(["a"], []) == ["a"]


def test_pages_without_article_lose_what_neighbours_share(spark):
    body = "<div>Our shop</div><div><p>Own {0}</p><p>More {0}</p></div><div>Call us</div>"
    rows = [(i, f"http://h.org/p/{i}", PAGE.format(body.format(i)), "x") for i in range(6)]
    rows += [(7, None, None, None), (8, "http://alone.net/", PAGE.format("<p>Only</p>"), "x"), (8, "http://alone.net/", PAGE.format("<p>Only</p>"), "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    out = sorted((r["page_id"], r["text"], r["n_chars"]) for r in page_text.page_texts(pages).collect())
    texts = [f"Own {i}\nMore {i}" for i in range(6)] + ["", "Only", "Only"]
    assert out == [(i, t, len(t)) for i, t in zip([0, 1, 2, 3, 4, 5, 7, 8, 8], texts)]
    assert page_text.page_texts(pages.limit(0)).count() == 0


def test_difference_decides_beside_an_article_and_across_ranges(spark):
    # made-up pages: a headline of their own and a slogan of the host stand outside the marked article
    body = "<div>Our shop</div><h1>Title {0}</h1><article><p>Own {0}</p><p>Common</p></article>"
    rows = [(i, f"http://h.org/p/{i:03}", PAGE.format(body.format(i))) for i in range(150)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(7)
    out = {r["page_id"]: r["text"] for r in page_text.page_texts(pages).collect()}
    assert out == {i: f"Title {i}\nOwn {i}\nCommon" for i in range(150)}
