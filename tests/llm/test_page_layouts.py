"""Main text of pages in layouts made up here, with none of the training pages' text."""

import time

import pytest

from ridelog.llm import labelled_pages
from ridelog.llm.main_text import main_text, train_pages

FIRST, SECOND = "The harbour was rebuilt after the storm of last autumn.", "Fishing boats now share the pier with the ferry."
BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"
NAV = '<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav>'
FOOT = "<footer><p>Copyright by the harbour office.</p></footer>"
LINKS = '<ul><li><a href="/1">Map of the pier</a></li><li><a href="/2">Timetable</a></li></ul>'
TITLE = "<h1>New pier</h1>"

#: Page body, and the lines of the article besides title and both sentences.
LAYOUTS = {
    "title in its own header": (f'{NAV}<article><header class="post-header">{TITLE}</header>{BODY}</article>{FOOT}', []),
    "linked paragraph and list of links": (f'{NAV}<article>{TITLE}{BODY}<p><a href="/x">Read the report of the council</a></p>{LINKS}</article>{FOOT}',
                                           ["Read the report of the council", "Map of the pier", "Timetable"]),
    "comments inside the article": (f'{NAV}<article>{TITLE}{BODY}<section id="comments"><h2>2 comments</h2><p>I like the new pier very much, thanks.</p>'
                                    f'<p>Too expensive if you ask me.</p></section></article>{FOOT}', []),
    "list of comments": (f'{NAV}<article>{TITLE}{BODY}<ol class="comment-list"><li>Well done, finally.</li><li>When is the party?</li></ol></article>{FOOT}', []),
    "menu in a table cell": (f'<table><tr><td class="menu"><a href="/a">Home</a><br><a href="/b">News</a></td><td>{TITLE}{BODY}</td></tr></table>', []),
    "footer inside the article": (f'{NAV}<article>{TITLE}{BODY}<footer class="entry-footer"><a href="/t">Tags: harbour</a></footer></article>{FOOT}', []),
    "related links in the main element": (f'{NAV}<main>{TITLE}{BODY}<div class="related"><h3>Related</h3><ul><li><a href="/9">Old pier sold</a></li></ul></div></main>{FOOT}', []),
    "plain divisions": (f'<div id="top"><ul class="menu"><li><a href="/a">Home</a></li></ul></div><div class="post">{TITLE}{BODY}</div><div id="footer">Copyright</div>', []),
    "newsletter between paragraphs": (f'{NAV}<article>{TITLE}<p>{FIRST}</p><div class="newsletter-signup"><p>Get our letter every Friday.</p></div><p>{SECOND}</p></article>', []),
}


@pytest.fixture(scope="module")
def model():
    return train_pages([*labelled_pages.PAGES, *labelled_pages.layout_pages()])


@pytest.mark.parametrize("name", LAYOUTS)
def test_exactly_the_article(model, name):
    body, more = LAYOUTS[name]
    assert main_text(f"<html><head><title>Harbour</title></head><body>{body}</body></html>", model).split("\n") == ["New pier", FIRST, SECOND, *more]


def test_short_and_long_articles(model):
    short = main_text(f"<body>{NAV}<article>{TITLE}<p>Opened today.</p></article>{FOOT}</body>", model)
    long = main_text(f"<body>{NAV}<article>{TITLE}{BODY * 300}{LINKS}</article>{FOOT}</body>", model)
    assert short == "New pier\nOpened today." and long.split("\n") == ["New pier", *[FIRST, SECOND] * 300, "Map of the pier", "Timetable"]


def test_unmatched_end_tags_take_linear_time(model):
    def seconds(n):
        start = time.perf_counter()
        main_text("<div>" * n + "</section>" * n + "text", model)
        return time.perf_counter() - start

    seconds(1_000)
    assert seconds(40_000) < 20 * max(seconds(5_000), 0.02)
