"""Text and terms that repetition or a single clean use must not take away."""

import random
import time

import pytest

from eventlake.llm import html_wrapper, toxicity


@pytest.mark.parametrize("pages", [1, 2, 3, 6])
def test_a_heading_all_articles_have_stays(spark, pages):
    rows = [(f"http://a.net/{i}", f"<body><nav>Menu</nav><article><h1>T{i}</h1><h2>Summary</h2><p>Body {i}</p></article>")
            for i in range(pages)]
    got = {r["url"]: r["text"] for r in html_wrapper.extract_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert got == {f"http://a.net/{i}": f"T{i}\nSummary\nBody {i}" for i in range(pages)}


def test_a_page_of_elements_never_closed_takes_no_time():
    began = time.time()
    found = list(html_wrapper.blocks("<body><article>" + "<div>word " * 8000))
    assert len(found) == 8000 and max(len(path) for path, _ in found) < 1000 and time.time() - began < 5


@pytest.mark.parametrize("clean_use", ["", " a grumblor was here", ' he said "grumblor" to me'])
def test_one_clean_use_leaves_misspellings_toxic(clean_use):
    # Made-up abuse for the test.
    rng = random.Random(1)
    words = ["bolu", "koma", "tine", "reso", "balust", "komand"]
    prose = [" ".join(rng.choice(words) for _ in range(40)) for _ in range(300)]
    examples = [(text + " you grumblor", 1) if i % 3 == 0 else (text, 0) for i, text in enumerate(prose)]
    model = toxicity.ToxicityModel(toxicity.learn_trie([*examples, (prose[0] + clean_use, 0)]))
    assert model.score("you grumbolr", {})[0] >= toxicity.DECISION > model.score(prose[5], {})[0]
