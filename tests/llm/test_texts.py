"""Measurements, languages, toxicity, licences, pages and URLs."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tendero.llm import urls
from tendero.llm.common import bounded_sample, document_texts, fold
from tendero.llm.html_text import extract_text, main_text
from tendero.llm.language import fit_languages, identify_language
from tendero.llm.licenses import NOTICES, license_notices
from tendero.llm.quality import POLICIES, RULES, ablations, rule_ledger
from tendero.llm.toxicity import CharacterModel, fit_toxicity, toxicity
from tendero.llm.urls import build_cascade, is_listed, judge_urls
from tests.llm.conftest import SENTENCES

SPACE = "[\x20\x09-\x0D]"


def test_measurements(odd_docs):
    docs = document_texts(odd_docs)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for r in rule_ledger(docs).collect():
        text = texts[r["doc_id"]]
        words = [w for w in re.split(SPACE, text) if w]
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        inside = {k + i for k in range(len(words) - 2) for i in range(3) if windows[tuple(words[k:k + 3])] > 1}
        lines = [line for line in text.split("\n") if re.sub(SPACE, "", line)]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(inside))
        assert (r["n_symbols"], r["n_dup_lines"]) == (len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)))


def test_ablations_count_what_a_rule_alone_rejects(odd_docs):
    ledger = rule_ledger(document_texts(odd_docs))
    rows = [r["failures"] for r in ledger.collect()]
    names = list(RULES)
    mask = sum(1 << names.index(r) for r in POLICIES[2])
    for r in ablations(ledger, 2).collect():
        bit = 1 << names.index(r["rule"])
        assert (r["failing"], r["failing_alone"]) == (sum(bool(f & bit) for f in rows), sum(f & mask == bit for f in rows))


def test_language_of_held_out_texts(spark, odd_docs, no_docs):
    words = [s.split() for s in SENTENCES]
    rng = np.random.default_rng(1)
    rows = [(n, " ".join(rng.choice(words[n % 3], 12)), ("en", "de", "es")[n % 3]) for n in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs.where(fold(F.col("doc_id"), 3) != 1), landmarks=40)
    held_out = docs.where(fold(F.col("doc_id"), 3) == 1).select("lang", identify_language(F.col("text"), model).alias("f")).collect()
    assert np.mean([r["lang"] == r["f"]["lang"] for r in held_out]) > 0.97
    for r in odd_docs.select("text", identify_language(F.col("text"), model).alias("f")).collect():
        assert (r["f"]["lang"] == "und") == (not any(map(str.isalpha, r["text"] or "")))
        assert 0 <= r["f"]["score"] <= 1
    nothing = fit_languages(no_docs)
    assert {r["f"]["lang"] for r in odd_docs.select(identify_language(F.col("text"), nothing).alias("f")).collect()} == {"und"}


def test_toxicity_sees_through_disguise(spark, odd_docs, no_docs):
    # The insult is made up for the test.
    rng = np.random.default_rng(2)
    words = " ".join(SENTENCES).split()
    rows = [(n, " ".join([*rng.choice(words, 20), *["blorpion"] * (n % 3 == 0), *rng.choice(words, 5)]), int(n % 3 == 0)) for n in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, docs.where(fold(F.col("doc_id"), 5) != 0))
    found = docs.where(fold(F.col("doc_id"), 5) == 0).select("toxic", toxicity(F.col("text"), model).alias("s")).collect()
    assert all((r["s"] >= 0.5) == bool(r["toxic"]) for r in found)
    for disguised in ("bl0rp10n", "b l o r p i o n", "blooorpion", "b.l.o.r.p.i.o.n", "BLORPION!!"):
        assert model.score(f"the small cat {disguised} sleeps") >= 0.5, disguised
    for sign in " .-":
        assert model.score(sign.join("blorpionsleepsnearthewarmstove")) >= 0.5, sign
        assert model.score(sign.join("thesmallcatsleepsnearthewarmstove")) < 0.5, sign
    for clean in (None, "", "the small cat sleeps", "a a a a a a", "1 2 3 4 555 !!!"):
        assert model.score(clean) < 0.5
    assert odd_docs.select(toxicity(F.col("text"), model).alias("s")).where("s between 0 and 1").count() == odd_docs.count()
    assert fit_toxicity(no_docs, no_docs.withColumn("toxic", F.lit(1))).score("any") == 0.5


def test_toxicity_of_short_words_and_scripts_without_spaces(spark):
    # The insults are made up for the test: a short word, the end of a long one, and two signs inside a run.
    rng = np.random.default_rng(4)
    words = " ".join(SENTENCES).split()
    signs = "天地山川日月星風雨雪花草木石水火"

    def text(n: int) -> str:
        run = "".join(rng.choice(list(signs), 24))
        start = "".join(rng.choice(list("abdefgh"), 9))
        hidden = {0: " zug", 1: f" {start}blorp", 2: f" {run[:14]}龘麤{run[14:]}"}.get(n % 6, f" {start} {run}")
        return " ".join(rng.choice(words, 20)) + hidden

    docs = spark.createDataFrame([(n, text(n), int(n % 6 < 3)) for n in range(600)], "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, docs.where(fold(F.col("doc_id"), 5) != 0))
    found = docs.where(fold(F.col("doc_id"), 5) == 0).select("toxic", toxicity(F.col("text"), model).alias("s")).collect()
    assert np.mean([(r["s"] >= 0.5) == bool(r["toxic"]) for r in found]) > 0.97


def test_character_model_is_a_share():
    model = CharacterModel(np.ones(1 << 17), np.ones(1 << 17))
    assert model("a", "b", "c") < 0


def test_license_notices(spark, odd_docs):
    filler = "some other words stand here and say nothing of the kind at all "
    rows = [(n, filler * n + text.upper() + " " + filler * 3) for n, text in enumerate(NOTICES.values())]
    rows += [(90, filler * 4000 + NOTICES["GPL grant"] + " " + filler * 10), (91, "Licensed under the"), (92, None)]
    found = {(r["doc_id"], r["license"], r["first_word"]) for r in license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(n, name, 13 * n) for n, name in enumerate(NOTICES)} | {(90, "GPL grant", 52_000)}
    assert license_notices(odd_docs).count() == 0


def test_short_and_reworded_notices(spark):
    filler = "some other words stand here and say nothing of the kind at all "
    cases = {
        "All rights reserved.": ("All rights reserved", 0),
        filler + "© Alle Rechte vorbehalten": ("All rights reserved", 13),
        filler + "Licensed under the Apache License 2.0": ("Apache-2.0", 16),
        filler + "You may use it under a CC BY-SA 4.0 licence.": ("CC-BY-SA-4.0", 19),
        filler + "GPLv3": ("GPL-3.0", 13),
        filler + NOTICES["AGPL grant"]: ("AGPL grant", 13),
        filler * 3846 + NOTICES["GPL grant"] + filler * 20: ("GPL grant", 49_998),
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = sorted(tuple(r)[:3] for r in license_notices(docs).collect())
    assert found == [(n, *want) for n, want in enumerate(cases.values())]


def test_main_text(spark):
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><nav><ul><li><a href="/">Home</a></ul></nav>
      <div class="cookie-notice">We use cookies on this site.</div><article><h1>A &amp; B</h1><p>First   <b>bold</b>
      text.<p>Second&nbsp;one<br>goes on.<form><input><p>Sign up</form></article><section id="comments"><p>Nice article, thank you all.</p>
      </section><footer>&copy; us</footer></body>"""
    assert main_text(page) == "A & B\n\nFirst bold text.\n\nSecond one goes on."
    pages = spark.createDataFrame([(page,), (None,), ("",), ("<p",), ("<article>" + "<div>" * 2000 + "deep",)], "html string")
    assert [r["t"] for r in pages.select(extract_text(F.col("html")).alias("t")).collect()] == [main_text(page), "", "", "", "deep"]


def test_main_text_inside_forms_and_wrappers():
    story = "<h1>A day out</h1>" + f"<p>{SENTENCES[0]} {SENTENCES[0]}</p>" * 3
    want = "\n\n".join(["A day out", *[f"{SENTENCES[0]} {SENTENCES[0]}"] * 3])
    menu = '<nav><a href="/">Home</a></nav>'
    comments = f'<div id="comments"><article><p>{SENTENCES[0] * 20}</p></article></div>'
    for page in (f'<body><form id="aspnetForm">{menu}<div>{story}</div></form></body>',
                 f'<body class="no-comments has-sidebar">{menu}{story}</body>',
                 f'<body><div class="has-sidebar">{menu}{story}</div></body>',
                 f'<body><div class="has-sidebar">{menu}<article>{story}</article></div>{comments}</body>',
                 f'<body><form>{menu}<main>{story}</main></form>{comments}</body>'):
        assert main_text(page) == want, page


def test_main_text_without_article_elements():
    """The length of a block counts there, not only that of its neighbours."""
    line, end = SENTENCES[0], '<div><a href="/x">About us</a></div>'
    menu = '<ul><li><a href="/">Home</a><li><a href="/b">News</a></ul>'
    report = "今天北京下了大雨，许多道路被淹，人们只好待在家里。"
    sources = "".join(f'<li><a href="{n}">Source {n}</a>' for n in range(3))
    for page, want in {
        f"<body>{menu}<div><h1>A day</h1><div>{f'{line} ' * 50}</div></div>{end}</body>": ["A day", " ".join([line] * 50)],
        f"<body>{menu}<h1>A day</h1><p>{line}</p>{end}</body>": ["A day", line],
        f"<body>{menu}<h1>天气新闻</h1><p>{report * 3}</p>{end}</body>": ["天气新闻", report * 3],
        f"<article><p>{line}</p><ul>{sources}</ul></article>": [line, "Source 0", "Source 1", "Source 2"],
        f'<article><p class="ad-hoc">{line}</p><p class="share-price">{line}</p><p class="ad">Buy</p></article>': [line, line],
    }.items():
        assert main_text(page).split("\n\n") == want


def test_long_texts_keep_their_language(spark):
    words = [s.split() for s in SENTENCES]
    rng = np.random.default_rng(9)
    rows = [(n, " ".join(rng.choice(words[n % 3], 30)), ("en", "de", "es")[n % 3]) for n in range(150)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), landmarks=40)
    # Random syllables, made up for the test, bring ever new n-grams.
    syllables = ["".join(rng.choice(list("aeioubcdfghklmnprst"), 3)) for _ in range(3000)]
    short = " ".join(rng.choice([*words[1] * 300, *syllables], 3000))
    (lang, score), (long_lang, long_score) = model.identify([short, " ".join([short[:19_000]] * 100)])
    assert lang == long_lang == "de" and abs(score - long_score) < 0.1 * score


def test_cascade_is_exact(spark):
    keys = spark.range(6000).select(F.concat(F.lit("host"), "id").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    levels = build_cascade(keys)
    assert len(levels) > 1
    assert keys.where(is_listed(F.col("key"), levels) != F.col("listed")).count() == 0
    assert build_cascade(keys.where("false")) == []


def test_url_verdicts(spark):
    cases = {
        "http://WWW.Example.org/es/1?x=/": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12#top": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.com/de/": ("a.com", "/de/", "com/de/", "block"),
        "http://casino-win.example.net/": ("casino-win.example.net", "/", None, "block"),
        "http://news.example.net?a=://b/c": ("news.example.net", "", None, "allow"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(n, u, 1) for n, u in enumerate(cases)], "page_id long, url string, rule int")
    assert [tuple(r)[1:] for r in judge_urls(pages).orderBy("page_id").collect()] == list(cases.values())
    assert judge_urls(pages.where("false")).count() == 0


def test_given_hosts_are_blocked(spark, monkeypatch):
    # Small arrays, as if the list were very long.
    monkeypatch.setattr(urls, "WORDS_PER_ARRAY", 100)
    pages = spark.range(20_000).selectExpr("id AS page_id", "concat('http://H', id % 15000, '.net/a') AS url")
    blocklist = spark.range(9_000).selectExpr("concat('h', id * 3, '.NET') AS host", "1 AS page_id")
    blocklist = blocklist.unionByName(blocklist.limit(50)).unionByName(spark.createDataFrame([(None, 1), ("casino.net", 1)], "host string, page_id int"))
    judged = judge_urls(pages, blocklist=blocklist)
    assert judged.count() == 20_000
    assert judged.where("(verdict = 'block') != (page_id % 15000 % 3 = 0)").count() == 0
    assert judge_urls(pages, blocklist=blocklist.where("false")).where("verdict != 'allow'").count() == 0


def test_sample_holds_the_smallest_hashes_of_each_label(spark):
    rows = spark.range(9000).selectExpr("id AS doc_id", "CASE WHEN id % 50 = 0 THEN 'rare' WHEN id % 7 > 0 THEN 'often' END AS lang")
    got = {tuple(r) for r in bounded_sample(rows, "doc_id", "lang", 300).collect()}
    by_hash = rows.where("lang IS NOT NULL").selectExpr("doc_id", "lang", "xxhash64(doc_id) AS h").orderBy("h").collect()
    want = {(r.doc_id, r.lang) for name in ("rare", "often") for r in [r for r in by_hash if r.lang == name][:300]}
    assert got == want and len(got) == 480
    assert bounded_sample(rows.where("false"), "doc_id", "lang", 300).count() == 0
