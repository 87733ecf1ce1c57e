from revscore.llm import page_text as P

# Invented pages.
TEXT = ["A first paragraph, which is long enough to look like one &amp; ends here.",
        "The second one has some <b>bold</b>\n words, and a <a href='/x'>link</a> in it.", "Short."]
BODY = "".join(f"<p>{t}" for t in TEXT)
WANTED = ("A first paragraph, which is long enough to look like one & ends here.\n"
          "The second one has some bold words, and a link in it.\nShort.")
PAGES = [f"<html><head><title>T {i}</title><style>p{{}}</style></head><body><nav><ul><li><a>Home</a>"
         f"<li><a>News {i}</a></ul></nav><article><h1>Title {i}</h1>{BODY}</article>"
         f"<footer>&copy; someone {i}</footer></body>" for i in range(40)]


def test_keeps_the_article_only(spark):
    odd = [None, "", "<", "plain", "<nav><a>x</a></nav>", "<div>" * 3000 + "x"]
    other = ("<div class='menu'><a>Home</a><a>About</a></div><div id='content'>" + BODY
             + "<div class='comments'><p>Great article, thank you!</p></div></div>"
             "<script>var a = '<p>no</p>';</script><form>Name <input></form>")
    rows = [(i, h, "u") for i, h in enumerate([*PAGES, other, *odd])] + [(0, PAGES[0], "u")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = P.main_texts(pages, P.train_page_model(pages)).collect()
    assert len(got) == len(rows)
    texts = {r.page_id: r.text for r in got}
    assert all(texts[i] == f"Title {i}\n{WANTED}" for i in range(40))
    assert texts[40] == WANTED
    assert texts[41] == texts[42] == ""


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, html string")
    assert P.main_texts(pages, P.train_page_model(pages)).count() == 0
