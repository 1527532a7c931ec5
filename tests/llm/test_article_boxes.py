"""Boxes that a site puts into its articles, copied articles and deeply nested pages."""

from __future__ import annotations

import time

from labweave.llm.main_text import PageReader, extract_main_text

ADVERT = "<div><p>Buy our magazine today</p></div>"


def page(body: str, menu: str = "") -> str:
    return f"<html><body><ul>{menu}</ul><article><div class='body'>{body}</div></article></body></html>"


def test_boxes_on_many_articles_go_and_their_own_text_stays(spark):
    # invented pages: each has an article of its own, a heading that all use, and the site's advert in the middle
    own = {k: page(f"<h2>Summary</h2><p>Story {k} is about the number {k} alone.</p>{ADVERT}<p>It ends after {k} lines.</p>") for k in range(30)}
    copies = {k: page("<p>The same story.</p><p>On many pages.</p>", f"<li>Menu {k}</li>") for k in range(100, 130)}
    few = {k: page(f"<p>Story {k} has a rare box with it.</p><div>Seen seldom</div>") for k in range(200, 203)}
    rows = [(k, "https://site.example/" + str(k), html) for k, html in (own | copies | few).items()]
    got = {row["page_id"]: row["text"] for row in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for k in own:
        assert got[k] == f"Summary\n\nStory {k} is about the number {k} alone.\n\nIt ends after {k} lines."
    assert {got[k] for k in copies} == {"The same story.\n\nOn many pages."}
    assert all(got[k].endswith("Seen seldom") for k in few)


def test_nested_elements_take_linear_time():
    started = time.process_time()
    reader = PageReader("<div>a" * 100_000)
    assert reader.main_text(reader.template_parts()) == "" and len(reader.blocks) == 100_000
    assert time.process_time() - started < 10
