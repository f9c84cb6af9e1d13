"""Page text, URL verdicts and archives; all pages are made up."""

import base64
import gzip
import hashlib
import io
import json
import time

import pytest

from taxilake.llm import url_filter, warc
from taxilake.llm.html_text import main_text, with_main_text

PROSE = "The story of the town is long and it was told by the people who lived there for many years."


def test_main_text_of_an_article():
    html = f"""<html><head><title>T</title><script>var x = "</p>"; a < b</script></head><body>
      <header><h2>Site name</h2></header><nav><a href="/">Home</a></nav><div class="cookie-notice">{PROSE}</div>
      <article><header><h1>A &amp; B&nbsp;&mdash; <i>title</i></h1></header><p>{PROSE}<p>Short.</p>
      <div class="ad">Buy now</div><p>Two<br>lines <a href="x">linked</a></p><pre> a
      b </pre><aside>{PROSE}</aside><form>Name <input></form>
      <section id="comments"><p>{PROSE}</p></section></article><aside>{PROSE}</aside><footer>&copy; us</footer>"""
    assert main_text(html) == f"A & B — title\n{PROSE}\nShort.\nTwo lines linked\na b"


def test_main_text_without_an_article_element():
    links = "<div>" + "<a href='/a'>All of the news</a> " * 9 + "</div>"
    html = f"<body>{links}<p>Near links</p>{links}<div><p>{PROSE}</p><p>Near text</p></div>{links}"
    assert main_text(html) == f"{PROSE}\nNear text"
    assert main_text("<p>Only this</p>") == "Only this"


@pytest.mark.parametrize("page", [
    '<body class="single has-sidebar"><p>{}</p></body>',
    '<div class="no-comments"><h1>Title</h1><p>{}</p><div id="comments"><p>Mine.</p></div></div>',
    '<body><h2>Site</h2><form action="x"><div class="no-comments"><article><p>{}</p></article></div></form>',
    "<html><head><title>T</title><meta name=a><body><p>{}</p>", "<head><title>T</title><p>{}</p>",
    '<p>{}</p><div class="comments"><p>{}</p><p>{}</p><p>{}</p></div>'])
def test_names_and_forms_around_the_article_keep_it(page):
    text = main_text(page.replace("{}", 2 * PROSE))
    assert text.count(2 * PROSE) == 1 and "T\n" not in text


def test_pages_without_known_stop_words():
    russian = "Город стоит на берегу реки, и люди живут там уже много лет. " * 8
    chinese = "这座城市位于河边，人们在那里生活了很多年。" * 20
    links = "<ul>" + "<li><a href='/a'>Новости</a></li>" * 9 + "</ul>"
    for text in (russian.strip(), chinese):
        assert main_text(f"<body>{links}<p>{text}</p><p>1999</p>{links}") == f"{text}\n1999"
    code = " ".join(f"x{n} = f(x{n - 1});" for n in range(60))
    assert main_text(f"<body><p>{PROSE}</p><pre>{code}</pre>") == f"{PROSE}\n{code}"


def test_odd_pages(spark):
    rows = [(1, None, "own"), (2, "", "own"), (3, "<p>", None), (4, "a<b", None), (5, "<article><p>" + "é " * 90_000, None)]
    found = sorted(with_main_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect())
    assert [r.text for r in found[:3]] == ["", "", ""] and found[4].n_chars == 179_999


def test_url_rules_and_model(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    cases = [("https://A.example.com/en/1?x", "a.example.com", "/en/1", "example.com/en/", "block"),
             ("http://www.Example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
             ("x://notexample.com/en/#a", "notexample.com", "/en/", "com/", "allow"),
             ("x://a.net/es", "a.net", "/es", None, None), ("x://b.com", "b.com", "", None, None),
             ("b.com/en/", "", "", None, None), (None, "", "", None, None), ("://?/", "", "", None, None)]
    bad, good = ("casino", "pills", "bets"), ("garden", "museum", "school")
    rows = [(f"http://{a}{w}{b}.org/{n}", int(w in bad)) for w in bad + good
            for n, (a, b) in enumerate((("", ""), ("my-", ""), ("", "-one"), ("the", "s")))]
    model = url_filter.train(spark.createDataFrame(rows + [(None, 1), ("x", None)], "url string, blocked int"))
    pages = spark.createDataFrame([(n, c[0], "own") for n, c in enumerate(cases)], "page_id long, url string, host string")
    for r in url_filter.with_verdict(pages, model, rules).collect():
        _, host, path, rule, verdict = cases[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")
    unseen = [(f"https://www.{a}-{w}.net/en/{n}", w in bad) for n, w in enumerate(bad + good) for a in ("big", "city")]
    judged = url_filter.with_verdict(spark.createDataFrame(unseen, "url string, bad boolean"), model, {}).collect()
    assert sum(r.bad == (r.verdict == "block") for r in judged) >= 0.9 * len(judged)


def test_archives_round_trip(spark, tmp_path):
    rows = [(3, "http://a/b c", "same"), (1, None, "same"), (2, "x\r\ny", ""), (7, "u", None),
            (5, "u", "é\r\n\r\nWARC/1.1" * 50_000), (None, "u", "same"), (9, "u", "same"), (9, "u", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = warc.normalise_archives(spark, warc.write_archives(spark, pages, str(tmp_path / "archives")))
    found = warc.read_archives(files).collect()
    sha = lambda text: base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()
    first = {1: None, 3: 1, 9: 1, 2: None, 7: 2, 5: None, None: None}
    assert sorted([(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found], key=str) == \
        sorted([(i, len((t or "").encode()), sha(t), "revisit" if first[i] else "response", first[i])
                for i, _, t in rows], key=str)
    assert all(r.payload.decode() == next(t or "" for i, _, t in rows if i == r.page_id)
               for r in found if r.record_type == "response")
    # The new file reads as one stream too, and the index leads to single records.
    one = files.first()
    path, index = (p.removeprefix("file:") for p in (one["path"], one["index"]))
    whole, places = gzip.open(path).read(), [json.loads(line) for line in open(index)]
    assert len(places) == one["records"] == len(list(warc.split_records([whole])))
    small = warc.archived(spark, pages, least_revisit_bytes=1).where("payload_bytes = 0").collect()
    assert {r.record_type for r in small} == {"response"}
    assert warc.archived(spark, pages.limit(0)).count() == 0


def test_rows_that_share_an_id_keep_their_own_payloads(spark):
    rows = [(-5, "u", "a"), (3, "u", "a"), (3, "u", "b"), (3, "u", "c"), (1, "u", "b"), (4, "u", "own"), (4, "u", "other")]
    found = warc.archived(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.refers_to, r.payload and r.payload.decode()) for r in found if r.refers_to is None) == [
        (-5, None, "a"), (1, None, "b"), (3, None, "c"), (4, None, "other"), (4, None, "own")]
    assert sorted((r.page_id, r.refers_to) for r in found if r.refers_to is not None) == [(3, -5), (3, 1)]


@pytest.mark.parametrize("page, text", [
    ("<p>The <![ a]>first</p><![foo[<p>and it is the last.</p>", "The first\nand it is the last."),
    ("<div class=ad>" * 20_000 + "<p>The text of it all.</p>", "The text of it all."),
    ("<p>The text of it.</p>" + "<a " * 100_000, "The text of it."),
    ("<div>" * 20_000 + "</section>" * 20_000 + "<p>It is 1 < 2 and so", "It is 1 < 2 and so")])
def test_odd_markup_is_read_in_one_pass(page, text):
    start = time.process_time()
    assert main_text(page) == text
    assert time.process_time() - start < 10


def test_cut_off_archive_is_an_error():
    data = gzip.compress(warc.record(1, "u", b"text" * 1000, None, False, "2020-01-01T00:00:00Z"))
    assert len(list(warc.split_records(warc.inflated(io.BytesIO(data + data))))) == 2
    with pytest.raises(ValueError):
        list(warc.split_records(warc.inflated(io.BytesIO(data[:-20]))))
