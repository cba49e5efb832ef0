"""Tests for main text extraction. The pages are synthetic, and some are deliberately malformed."""

import html
import random
import re

import pyarrow.parquet as pq

from tallyhouse.llm import queries
from tallyhouse.llm.main_text import (
    find_max_sum_region,
    extract_main_text,
    learn_page_weights,
)
from tests.llm.brute_force import generate_words
from tests.support import collect_sorted_rows

PAGES_SCHEMA = "page_id long, html string, url string"
ARTICLE_TEXT = " ".join(generate_words("story", 60))
MENU_HTML = "<ul>" + '<li><a href="/x?a>b">Section</a>' * 8 + "</ul>"


def extract_page_texts(table, html_pages, *weights):
    extracted_df = extract_main_text(
        table(enumerate(html_pages), PAGES_SCHEMA), *weights
    )
    return [text for _, text in collect_sorted_rows(extracted_df, "page_id", "text")]


def test_max_sum_region_matches_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        scores = [rng.randint(-4, 3) for _ in range(rng.randrange(15))]
        sums = [sum(scores[start:end]) for end in range(16) for start in range(end + 1)]
        assert sum(scores[find_max_sum_region(scores)]) == max(sums)


def test_removes_boilerplate_in_any_position(table):
    cases = {
        f"<header>Site</header>{MENU_HTML}<article><h1>T</h1><p>{ARTICLE_TEXT}<div class='ad-slot'>Buy</div>"
        f"<ul><li>One<li><a href=x>Two</a></ul><section id=comments><p>{ARTICLE_TEXT} {ARTICLE_TEXT}</section>"
        f"</article><div>{ARTICLE_TEXT}</div>": f"T {ARTICLE_TEXT} One Two",
        f"{MENU_HTML}<div><h2>T</h2><p>{ARTICLE_TEXT}</p><p>The end.</p></div>{MENU_HTML}": f"T {ARTICLE_TEXT} The end.",
        f"<form><div class=has-sidebar><main><p>{ARTICLE_TEXT}</main><aside>x</aside></div></form>": ARTICLE_TEXT,
        f"<main><p>Home</p><article>{ARTICLE_TEXT}</article><article>Teaser</article></main>": ARTICLE_TEXT,
        "<article>a<b>b</b>c<br>d&amp;e&#233;&lt;p&gt;\n\t f<!-- <p>no -->g 1 < 2</article>": (
            "abc d&eé<p> fg 1 < 2"
        ),
        '<title>T</title><script>"</p>"</script><STYLE>p{}</STYLE><p hidden>x<p>Kept<a hr': "Kept",
        "</div></b><p><b>Open<p>tags</span> stay": "Open tags stay",
        f"<div>We would like to store a few things on your device.</div><div><h1>T</h1><p>{ARTICLE_TEXT}"
        "</div><div><p>Ada</p><p>Thanks for this, it was a good read.</p></div>": f"T {ARTICLE_TEXT}",
        f"&#{'0' * 5000}65;&#{'9' * 5000};": "A\ufffd",
        f"<div class=sidebar-left><h1>T</h1><p>{ARTICLE_TEXT}<aside>x</aside></div>": f"T {ARTICLE_TEXT}",
        "<section class=comments><article>Nothing but a comment</article></section>": "",
        "Just text": "Just text",
        "<nav>Only a menu</nav>": "",
        "": "",
        None: "",
    }
    assert extract_page_texts(table, cases) == list(cases.values())


def test_deeply_nested_and_long_pages_are_not_truncated(table):
    pages = [
        "<article>" + "<div>word " * 50_000,
        "<a " * 100_000,
        "<p>" + "word " * 500_000,
    ]
    assert [len(text.split()) for text in extract_page_texts(table, pages)] == [
        50_000,
        0,
        500_000,
    ]


def test_learned_weights_generalize_to_unlabelled_pages(table):
    def make_page(seed, tag):
        main_text, boilerplate = (
            " ".join(generate_words(f"{seed}{part}", 80)) for part in "ab"
        )
        article = f"<{tag}><div class=k1><p>{main_text}</div></{tag}>"
        return f"{article}<div class=zz><p>{boilerplate}</div>", main_text

    labelled_df = table(
        [(seed, make_page(seed, "article")[0]) for seed in range(40)], PAGES_SCHEMA
    )
    html_pages, expected_texts = zip(
        *[make_page(seed, "div") for seed in range(100, 105)]
    )
    assert extract_page_texts(
        table, html_pages, learn_page_weights(labelled_df)
    ) == list(expected_texts)
    assert extract_page_texts(table, html_pages) != list(expected_texts)


def test_page_texts_query_extracts_every_sample_article(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, sample_dir)) == sorted(
        expected
    )
