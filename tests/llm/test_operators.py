"""Each operator against a brute-force version, a law or held-out accuracy, on rows built here, odd ones included."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlake.llm import (decontaminate, exact_dedup, html_wrapper, mixing, ngram_join, personal_data, quality,
                           sharding, toxicity, url_filter)

WORDS = [a + b + c for a in ("ba", "ko", "ti", "re") for b in ("lu", "ma", "ne", "so") for c in ("", "r", "st", "nd")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_url_rules_longest_match_and_odd_urls(spark):
    rules = [url_filter.UrlRule("com", "/", "allow"), url_filter.UrlRule("example.com", "/en/", "block"),
             url_filter.UrlRule("example.com", "/en/a", "allow")]
    urls = ["http://X.example.com/en/b?q", "http://example.com/en/ab", "http://notexample.com/en/", "http://a.com",
            "http://example.org/en/", "no url", "", None]
    df = spark.createDataFrame([(u, "clash") for u in urls], "url string, verdict string")
    got = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(df, rules).collect()}
    assert got["http://X.example.com/en/b?q"] == ("x.example.com", "/en/b", "example.com/en/", "block")
    assert got["http://example.com/en/ab"][2:] == ("example.com/en/a", "allow")
    assert got["http://notexample.com/en/"][2:] == ("com/", "allow")
    assert got["http://a.com"] == ("a.com", "", None, "allow")
    assert got["http://example.org/en/"][2] is None
    assert got[None] == got["no url"] == got[""] == ("", "", None, "allow")


def test_contamination_equals_brute_force(spark, documents):
    rng = random.Random(3)
    few = ["a", "b", "c", "D", "é1"]
    items = [(i, " ".join(rng.choice(few) for _ in range(n))) for i, n in enumerate([4, 5, 6, 7, 9, 3, 5])] + [(7, None), (8, "!")]
    texts = [" ".join(rng.choice(few) for _ in range(rng.randrange(40))) for _ in range(60)] + [None, "", "..."]
    df = documents(list(enumerate(texts)))
    got = decontaminate.contamination(df, spark.createDataFrame(items, "item_id int, text string"), window=5).collect()
    windows = {}
    for i, text in items:
        words = re.findall(r"\w+", (text or "").lower())
        for k in range(max(1, len(words) - 4)) if words else ():
            windows.setdefault(tuple(words[k:k + 5]), set()).add(str(i))
    for row in got:
        words = re.findall(r"\w+", (row["text"] or "").lower())
        hit, found = set(), set()
        for window, names in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= names
        assert (row["n_words"], row["n_hit"], row["hit_items"]) == (len(words), len(hit), sorted(found))
        if hit:
            assert re.findall(r"\w+", row["clean_text"].lower()) == [w for i, w in enumerate(words) if i not in hit]


def test_contaminated_documents_go_or_lose_their_spans(spark, documents):
    passage = " ".join(f"w{i}" for i in range(12))
    df = documents([(1, f"before {passage} after " + "x " * 50), (2, "clean text"), (3, None), (4, passage)])
    items = spark.createDataFrame([("q", passage)], "item_id string, text string")
    assert {r["doc_id"] for r in decontaminate.remove_contamination(df, items).collect()} == {2, 3}
    cut = {r["doc_id"]: r["text"] for r in decontaminate.remove_contamination(df, items, 0.5).collect()}
    assert cut.keys() == {1, 2, 3} and cut[1].startswith("before after x")
    assert decontaminate.remove_contamination(df, items).columns == df.columns
    assert decontaminate.remove_contamination(df.limit(0), items.limit(0)).count() == 0


# Made-up pages for the test.
PAGE = ("<html><head><title>t</title></head><body><nav><ul><li>Menu</li></ul></nav><div class='ad'>Buy</div>"
        "{0}<div id='comments-3'><p>reader</p></div><footer>&copy; x</footer></body>")


def test_main_text_with_and_without_article_elements(spark):
    rows = [(f"http://a.net/{i}", PAGE.format(f"<article><h1>T{i}</h1><p>One &amp;\n two<br>x {i}<p>Same</article>")) for i in range(4)]
    rows += [(f"http://b.net/{i}", PAGE.format(f"<div>All rights</div><div class='post'><p>Body {i}</p></div>")) for i in range(4)]
    rows += [(None, None), ("http://c.net/", "")]
    got = [(r["url"], r["text"]) for r in html_wrapper.extract_text(spark.createDataFrame(rows, "url string, html string")).collect()]
    assert ("http://a.net/1", "T1\nOne & two x 1\nSame") in got
    assert ("http://b.net/2", "Body 2") in got
    assert (None, "") in got and ("http://c.net/", "") in got


def test_text_of_one_page_or_its_copies_is_no_template(spark):
    layouts = ["<p>One</p><table><tr><td>Only here</table>", "<p>Two</p>", "<p>Three</p>", "<blockquote>Own layout</blockquote>"]
    rows = [(f"http://a.net/{i}", PAGE.format(f"<div>All rights</div>{x}")) for i, x in enumerate(layouts)]
    rows += [(f"http://b.net/{i}", PAGE.format("<h1>Title</h1><p>Copied</p>")) for i in range(5)]
    got = {r["url"]: r["text"] for r in html_wrapper.extract_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert [got[f"http://a.net/{i}"] for i in range(4)] == ["One\nOnly here", "Two", "Three", "Own layout"]
    assert {got[f"http://b.net/{i}"] for i in range(5)} == {"Title\nCopied"}


def test_template_inside_articles_goes_and_named_headings_stay(spark):
    article = ("<article><div>Print this page</div><h2 id='related-work'>Work {0}</h2><p id=search>Found {0}</p>"
               "<section id='social-life'><p>Life {0}</p></section><div class='related'><p>More</p></div></article>")
    rows = [(f"http://a.net/{i}", PAGE.format(article.format(i))) for i in range(4)]
    got = {r["url"]: r["text"] for r in html_wrapper.extract_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert got["http://a.net/2"] == "Work 2\nFound 2\nLife 2"


def test_wrappers_align_into_optional_repeated_and_slots():
    pages = ["<body><h1>a</h1><p>x</p><p>y</p>", "<body><h1>a</h1><table><tr><td>1</table>", "<body><h1>a</h1><p>z</p>"]
    one, two, three = (html_wrapper.Wrapper.of(html_wrapper.blocks(p)) for p in pages)
    places = {p.path: (p.text is None, p.optional, p.repeated) for p in one.align(two).align(three).places}
    assert places == {"/body/h1": (False, False, False), "/body/p": (True, True, True), "/body/table/tr/td": (False, True, False)}


def labelled(rng, n):
    rows = []
    for i in range(n):
        good = rng.random() < 0.7
        text = prose(rng, rng.randrange(30, 300))
        rows.append((i, text if good else text.upper().replace(" ", "!! "), int(good)))
    return rows


def test_quality_on_held_out_documents(spark, documents):
    rows = labelled(random.Random(5), 600)
    df = documents([r[:2] for r in rows] + [(None, "x"), (-1, None), (-2, "")])
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 400], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(df, quality.train_quality(df, labels)).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[r[0]] >= 0.5) == r[2] for r in rows if r[0] >= 400]) > 0.95
    none = quality.train_quality(df.limit(0), labels.limit(0))
    assert quality.score_quality(df, none).where("score between 0 and 1").count() == df.count()


def test_toxicity_finds_misspellings_and_spares_quotation(spark, documents):
    # Made-up abuse for the test.
    rng = random.Random(1)
    rows = [(i, prose(rng, 40) + (f" you {rng.choice(['grumblor', 'snivelox'])} " if i % 3 == 0 else " ") + prose(rng, 20), int(i % 3 == 0))
            for i in range(300)]
    df = documents([r[:2] for r in rows])
    model = toxicity.train_toxicity(df, spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int"))
    tried = documents([(1, "you grumblor"), (2, "you grumbolr"), (3, "what a snivlox"), (4, prose(rng, 500)), (5, None), (6, ""),
                       (7, 'She said "grumblor" and left')])
    got = {r["doc_id"]: r["score"] >= 0.3 for r in toxicity.score_toxicity(tried, model).collect()}
    assert got == {1: True, 2: True, 3: True, 4: False, 5: False, 6: False, 7: False}


def test_levenshtein_automaton_equals_edit_distance():
    def near(a, b):
        letters = "abc"
        edits = {a} | {a[:i] + a[i + 1:] for i in range(len(a))} | {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in letters}
        edits |= {a[:i] + c + a[i + 1:] for i in range(len(a)) for c in letters}
        edits |= {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
        return b in edits

    rng = random.Random(2)
    terms = {"".join(rng.choice("abc") for _ in range(6)) for _ in range(20)}
    trie = toxicity.LexiconTrie({t + "$": 1.0 for t in terms})
    for _ in range(2000):
        word = "".join(rng.choice("abc") for _ in range(rng.randrange(4, 9)))
        assert set(trie.within_one_edit(word)) == {t for t in terms if near(t, word)}
        assert (trie.weight(word) > 0) == any(near(t, word) for t in terms)


@pytest.mark.parametrize("size,percent", [(3, 90), (2, 60)])
def test_near_duplicates_equal_brute_force(documents, size, percent):
    rng = random.Random(7)
    texts = []
    for _ in range(12):
        base = prose(rng, rng.randrange(1, 80)).split()
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "One", "one", texts[0], texts[0].upper()]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in ngram_join.near_duplicates(documents(list(enumerate(texts))), size, percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_hot_groups_meet_in_blocks(documents, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_POINTS", 5)
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 300)
    rng = random.Random(9)
    base = prose(rng, 60).split()
    rows = [(i, " ".join(w if k != i else "new" + str(i) for k, w in enumerate(base))) for i in range(40)]
    got = ngram_join.near_duplicates(documents(rows), 1, 80)
    assert {r["component_id"] for r in got.collect()} == {0}
    assert [r["doc_id"] for r in ngram_join.keep_one_of_each(documents(rows + rows[:1]), 1, 80).collect()] == [0]


def test_count_tree_never_rules_out_a_similar_pair():
    rng = np.random.default_rng(4)
    base = rng.integers(0, 1 << 60, 400, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[:390 - i], rng.integers(0, 1 << 60, 5, dtype=np.uint64)])) for i in range(100)]
    pairs = ngram_join.CountTree(np.array([ngram_join.group_counts(s) for s in sets]), 90).pairs()
    found = {frozenset(p) for a, b in pairs for p in zip(a.tolist(), b.tolist())}
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            shared = len(np.intersect1d(a, b))
            assert 100 * shared < 90 * (len(a) + len(b) - shared) or frozenset((i, j)) in found


def test_personal_data_positions_and_additions(documents):
    # Made-up personal data for the test.
    texts = ["é𝄞 mail a.b@x.com_c@d.org, ip 10.0.0.300 1.2.3.4.5", "card 4111-1111 1111 1111 or +1 (212) 555-0100.", None, "",
             "7" * 3000 + " " + "a" * 3000]
    got = {r["doc_id"]: r for r in personal_data.find_personal_data(documents(list(enumerate(texts)))).collect()}
    text = texts[0]
    spans = [(s["kind"], text[s["start"]:s["end"]]) for s in got[0]["base_spans"]]
    assert spans == [("email", "a.b@x.com"), ("email", "_c@d.org"), ("ip", "1.2.3.4")]
    assert [(s["kind"], texts[1][s["start"]:s["end"]]) for s in got[1]["base_spans"]] == [
        ("card", "4111-1111 1111 1111"), ("phone", "+1 (212) 555-0100")]
    assert got[2]["spans"] == got[3]["spans"] == got[4]["base_spans"] == []
    assert all(set(r["base_spans"]) <= set(r["spans"]) for r in got.values())


def test_reliability_estimates_recover_the_better_labeler():
    rng, counts = random.Random(6), Counter()
    for _ in range(5000):
        truth = rng.random() < 0.4
        counts[tuple(int(truth == (rng.random() < p)) for p in (0.95, 0.9, 0.7))] += 1
    truth = personal_data.estimate_reliability(counts)
    assert truth[(1, 1, 0)] > 0.9 > 0.1 > truth[(0, 0, 1)]


def test_shards_are_exact_uniform_and_repeatable(spark):
    df = spark.range(0, 10_007, numPartitions=7).selectExpr("id", "if(id % 9 = 0, null, id) as shard")
    got = sharding.shard_rows(df, 8, seed=3, rows_per_cell=300).toPandas()
    sizes = got.groupby("shard")["slot"].agg(["size", "min", "max", "nunique"])
    assert sizes["size"].max() - sizes["size"].min() <= 1 and sizes["size"].sum() == 10_007
    assert (sizes["min"] == 0).all() and (sizes["max"] == sizes["size"] - 1).all() and (sizes["nunique"] == sizes["size"]).all()
    from_first = got[got["id"] < 1429].groupby("shard").size()
    assert from_first.between(110, 250).all() and abs(np.corrcoef(got["id"], got["slot"])[0, 1]) < 0.05
    again = sharding.shard_rows(df, 8, seed=3, rows_per_cell=300).toPandas()
    assert got.sort_values("id").reset_index(drop=True).equals(again.sort_values("id").reset_index(drop=True))
    assert sharding.shard_rows(df.limit(0), 8).count() == 0


def test_large_hypergeometric_draws_have_the_right_mean():
    rng = np.random.default_rng(1)
    draws = [sharding.hypergeometric(rng, np.array([6 * 10**9]), np.array([2 * 10**9]), np.array([10**6]))[0] for _ in range(50)]
    assert abs(np.mean(draws) - 750_000) < 300 and 200 < np.std(draws) < 700


def test_exact_duplicates_equal_grouping(documents):
    rng = random.Random(8)
    texts = [rng.choice(["Aa", "aA", "É", "é", "", None, "b " * 50, str(i)]) for i in range(300)]
    rows = list(enumerate(texts)) + [(None, "aa"), (299, texts[299])]
    groups = {}
    def low(t):
        return "".join(c.lower() if c < "\x80" else c for c in t or "")
    for i, text in rows:
        groups.setdefault(low(text), []).append(i)
    got = exact_dedup.dedupe_exact(documents(rows)).toPandas()
    assert len(got) == len(rows) and got["kept"].sum() == len(groups)
    texts = dict(rows)
    for row in got.dropna().itertuples():
        members = groups[low(texts[row.doc_id])]
        assert (row.keep_id, row.group_size) == (max(m for m in members if m is not None), len(members))
    assert exact_dedup.dedupe_exact(documents(rows).limit(0)).count() == 0


def test_fuse_filter_misses_nothing():
    keys = np.random.default_rng(2).integers(0, 1 << 60, 20_000, dtype=np.uint64)
    for n in (1, 2, 3, 50, 10_000):
        filter_ = exact_dedup.BinaryFuseFilter.build(keys[:n])
        assert filter_.may_hold(keys[:n]).all()
    assert filter_.may_hold(keys[10_000:]).mean() < 0.01 and len(filter_.prints) <= 1.25 * 10_000 + filter_.segment


def test_mix_meets_targets_with_at_most_three_copies(spark, documents):
    rng = random.Random(10)
    sizes = {"a": 900, "b": 300, None: 20, "c": 100}
    rows = [(i, prose(rng, rng.randrange(1, 60)), s) for s, n in sizes.items() for i in range(n)] + [(5, None, "a"), (6, "", "d")]
    df = documents(rows).withColumnRenamed("lang", "share").withColumn("whole", F.lit("clash"))
    got = mixing.mix_sources(df).toPandas()
    assert len(got) == len(rows) and (got["size"] == [len((t or "").split()) for t in got["text"]]).all()
    assert (got["taken"] <= 3 * got["size"]).all()
    by = got.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert (abs(by["taken"] - by["target"]) <= 60).all() and abs(by["target"].sum() - by["size"].sum()) < 1e-6
    order = ["a", "b", "c", "d", None]
    left, weights, targets = float(by["size"].sum()), dict(zip(order, (1, 2, 3, 1, 2))), {}
    own = {s: by["size"].get(s, by["size"].iloc[-1]) for s in order[:-1]} | {None: int(by["size"][by.index.isna()].iloc[0])}
    while True:  # give out by weight, fix those above their limit, and share the rest again
        free = [s for s in order if s not in targets]
        over = [s for s in free if left * weights[s] / sum(weights[x] for x in free) > 3 * own[s]]
        if not over:
            targets |= {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
            break
        for s in over:
            targets[s] = 3.0 * own[s]
        left = by["size"].sum() - sum(targets.values())
    found = {s if isinstance(s, str) else None: t for s, t in by["target"].items()}
    assert found == pytest.approx(targets)
    assert mixing.mixed_documents(df).count() == got["copies"].sum()
    assert mixing.mix_sources(df.limit(0)).count() == 0


def test_a_very_long_document_does_not_end_the_mix(documents):
    rows = [(0, "w " * 50_000, "a")] + [(i, "w " * 500, "a") for i in range(1, 101)]
    rows += [(i, "w " * 500, "b" if i < 232 else "c") for i in range(200, 280)]
    for seed in range(3):
        got = mixing.mix_sources(documents(rows), seed).where("source = 'a'").toPandas()
        assert abs(got["taken"].sum() - got["target"][0]) <= 250


def test_innocent_words_are_no_forms_of_a_stem():
    from eventlake.llm.toxicity import LexiconTrie

    trie = LexiconTrie({"bla": 0.5}, frozenset({"bla"}))  # a made-up stem
    assert (trie.weight("bla"), trie.weight("blaro")) == (0.0, 0.5)


def test_short_documents_have_larger_odds(documents):
    rows = [(i, "w " * (20 if i % 11 else 200), "a" if i < 2000 else "b") for i in range(2400)]
    got = mixing.mix_sources(documents(rows), seed=1).where("source = 'a'").toPandas()
    rates = got["copies"].groupby(got["size"]).mean()
    assert got["taken"].sum() == pytest.approx(got["target"][0], abs=200) and rates[20] > 1.1 * rates[200]
