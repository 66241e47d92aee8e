"""Article text from pages whose article is known; all pages are made up for the tests."""

import html
import random
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from barlytics.llm.html_text import extracted, main_text, page_texts

LONG = "The house by the river was sold in the spring, and for the first time in years it is not empty at night."
MORE = "It has been said that the old owner left for the coast with a boat, which was never seen again by anyone."
FOREIGN = "Kala mipo runu teka lomi sena, pori talu keno miru sapo leti runo kila metu pano siru teko lami peru nosa kile."


def test_a_page_with_everything_around_the_article():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p {{}}</style><script>if (a < b) document.write("<p>{LONG}</p>")</script></head>
    <body class="with-sidebar"><header><h1>Site name</h1><nav><ul><li><a href=/a>Home</a><li><a href='/b'>News</a></ul></nav></header>
    <div class="cookie-notice"><p>We use cookies. {LONG}</p></div><div id="sidebarLeft"><p>{MORE}</p></div>
    <div class=content><h1>A &amp; B</h1><p>{LONG}<p class="lead">{MORE}
    <div class="ad">Buy now! {LONG}</div><p>Short  one.<br>Next&nbsp;line &lt;3</p>
    <form action="x"><label>Your mail</label><input name="m"><button>Send</button></form><!-- <p>{LONG}</p> -->
    <table><tr><td>1<td>two</table></div>
    <section class="comments"><article><p>{LONG}</p></article></section><footer>&copy; all of us</footer></body></html>"""
    assert main_text(page) == "\n\n".join(["A & B", LONG, MORE, "Short one. Next line <3", "1", "two"])


def test_blocks_without_telling_names_are_judged_by_their_words():
    links = "<div><a href=1>First story of the day</a> <a href=2>Second story</a></div>"
    page = f"<div>{links}<div>Sections</div>{links}<div>Title</div><div>{LONG}</div><div>Yes.</div><div>{MORE}</div>{links}<div>Imprint</div></div>"
    assert main_text(page) == "\n\n".join(["Title", LONG, "Yes.", MORE])
    assert main_text(f"<div>{LONG}</div><div>{FOREIGN}</div><div>{MORE}</div>") == f"{LONG}\n\n{MORE}"


def test_other_languages_and_short_articles_are_kept():
    assert main_text(f"<nav>menu</nav><p>{FOREIGN}</p><p>Ka.</p>") == f"{FOREIGN}\n\nKa."
    assert main_text("<nav>menu</nav><article><h1>One</h1><p>two</p></article><p>below") == "One\n\ntwo"
    assert main_text(f"<form id=aspnet><article><p>{FOREIGN}</p></article></form>") == FOREIGN


def test_odd_pages():
    for page in (None, "", " \n", "<", "</", "<!", "<!--", "<p", "<a href='", "<script>x", "<nav>menu", "<a href=1>only a link</a>"):
        assert main_text(page) == ("<" if page == "<" else "")
    assert main_text("a < b &amp; c &#x41; &bogus; <b>d</b>e") == "a < b & c A &bogus; de"
    assert main_text("<P>one</p ><p>two</P\n><p title='a>b' don't>three") == "one\n\ntwo\n\nthree"


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["<", ">", "</", "<p>", "</p>", "<li>", "<ul>", "</ul>", "<a x='", "'", '"', "<!--", "-->", "<td>", "<table>", "text ", "&amp", "<script>", "</script>", "="]), max_size=30).map("".join))
def test_any_markup_is_read(page):
    assert isinstance(main_text(page), str)


def test_time_grows_with_the_page():
    for part in ("<", "<a ", '<a b="', "<b>", "<p><li><a>", "<ul><li>", "&", "</x", "<!-"):
        began = time.perf_counter()
        main_text(part * (600_000 // len(part)))
        assert time.perf_counter() - began < 20


def test_query_columns(spark, tmp_path):
    rng = random.Random(1)
    rows, expected = [], {}
    for i in range(40):
        texts = [" ".join(rng.choice(["the", "of", "Käse", "a<b", "&", "x" * 9]) for _ in range(rng.choice([1, 4, 60]))) for _ in range(5)]
        rows.append((i, f"http://a/{i}", "<nav>n</nav><article>" + "".join(f"<p> {html.escape(t)}\n" for t in texts) + "</article><footer>f</footer>", "x"))
        expected[i] = "\n\n".join(texts)
    rows += [(40, None, None, "x"), (41, "u", "", "x"), (0, *rows[0][1:])]
    expected |= {40: "", 41: ""}
    spark.createDataFrame(rows, "page_id long, url string, html string, text string").write.parquet(f"{tmp_path}/pages.parquet")
    got = page_texts(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.text, r.n_chars) == (expected[r.page_id], len(expected[r.page_id]))
    empty = spark.createDataFrame([], "html string")
    assert empty.select(extracted()).collect() == []
