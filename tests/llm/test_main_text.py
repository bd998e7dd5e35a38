"""Main text of made-up pages, and scores learned from pages that mark up their article."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshore.llm.main_text import (
    FIRST_SCORES,
    _marked_range,
    _tokens,
    best_run,
    extract_text,
    learn_scores,
    main_text,
    marked_up_sample,
)


def _page(article: str) -> str:
    return (f"<html><head><title>A title</title><style>p {{}}</style></head><body><ul><li><a href=/>Home page</a></li>"
            f"<li><a href=/a>All about us</a></li></ul>{article}<div>Printed by us in the old town</div></body></html>")


@pytest.mark.parametrize("html,text", [
    (None, ""), ("", ""), ("<p></p>", ""), ("no tags &amp; no end", "no tags & no end"),
    ("<p>One\n  two</p><p>thr<b>ee</b>.<br>Four</p>", "One two three. Four"),
    ("<article><h1>Head</h1><nav>Menu of links</nav><p>First text here.<aside>Buy this now</aside><p>Yes.</article>",
     "Head First text here. Yes."),
    ("<main><p>Words of the text.</p><script>var t = '</p>';</script><form>Your name</form></main>", "Words of the text."),
    ("<body><header>My site</header><div class='post has-sidebar'><p>Text of the post.</p></div>"
     "<div id='userComments'><p>I liked this one a lot, thank you!</p></div><footer>The end</footer>", "Text of the post."),
    ("<p class='cookie-notice'>We use cookies<p>Real text stands here", "Real text stands here"),
    ("<article><ul><li>one<li>two</ul><table><tr><td>a<td>b</table>and the rest of it</article>", "one two a b and the rest of it"),
    ("</div></p><p>Stray ends <b>and open tags <i>do not matter</p", "Stray ends and open tags do not matter"),
])
def test_extracts(html, text):
    assert extract_text(html, FIRST_SCORES) == text


def test_best_run_equals_trying_all():
    random = np.random.default_rng(2)
    for _ in range(200):
        scores = random.integers(-3, 3, random.integers(1, 12))
        sums = {(a, b): scores[a:b].sum() for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)}
        start, end = best_run(scores)
        best = max(sums.values())
        assert scores[start:end].sum() == max(best, 0)
        assert (start, end) == (0, 0) if best <= 0 else end == max(b for (_, b), total in sums.items() if total == best)


def test_scores_learned_from_marked_pages(spark):
    text = "<p>Here is some prose of seven words.</p>"
    pages = [_page(f"<article>{text * n}</article>") for n in range(1, 12)]
    df = spark.createDataFrame([(page,) for page in [*pages, None, "", "<p>not marked"]], "html string")
    sample = marked_up_sample(df, "html")
    assert sorted(sample) == sorted(pages)
    scores = learn_scores(sample * 20)
    found = lambda page, scores: best_run(scores[page.kinds] * page.sizes)
    read = [_tokens(page, aside=False) for page in pages[2:]]
    assert [found(page, scores) for page in read] == [_marked_range(page) for page in read]
    assert [found(page, FIRST_SCORES) for page in read] != [_marked_range(page) for page in read]
    assert (learn_scores([]) == FIRST_SCORES).all()
    got = df.select(main_text(F.col("html"), scores)).collect()
    assert len(got) == 14 and got[-3:] == [("",), ("",), ("not marked",)]
    assert df.limit(0).select(main_text(F.col("html"), scores)).collect() == []


def test_very_long_page():
    # Made-up page of a million words with many unclosed tags.
    html = "<p><b>word " * 100_000 + "word " * 900_000
    assert len(extract_text(html, FIRST_SCORES).split()) == 1_000_000
