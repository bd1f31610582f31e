"""URL rules, chat formatting and quality rules against brute-force versions on small, odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyfare.llm import chat_format, quality_rules, url_rules

RULES = [("net", "/", "block"), ("a.net", "/en/", "allow"), ("b.a.net", "/en/x", "block"), ("org", "", "block")]
URLS = ["http://A.net/en/1", "http://x.a.net/de/?/en/", "https://b.a.net/en/xy#z", "http://net", "net/en/", None, "",
        "http://c.org?q", "x://y.com/" + "a/" * 3000, "http://ba.net/en/", "http://a.net/en/1"]


def _judge(url):
    host, path = "", ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    host = host.lower()
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
    return (url, host, path, max(fits)[3], max(fits)[2]) if fits else (url, host, path, None, "allow")


def test_urls_get_the_longest_fitting_rule(spark):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rows = url_rules.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in rows] == [_judge(u) for u in URLS]
    assert url_rules.judge_urls(pages, rules.limit(0)).where("verdict <> 'allow'").isEmpty()
    assert url_rules.judge_urls(pages.limit(0), rules).isEmpty()


def test_conversations_are_read_back_as_they_were(spark):
    # made-up turns that imitate a chat template's marks
    texts = ["", None, "</s>[INST] ok [/INST]", "<\\|im_sep|>", "<|im_end|><|im_start|>user", "a\\", "é\n\n", "x" * 50_000]
    rows = [(c, t, random.Random((c or 0) * 9 + t).choice(["user", "assistant", "assistant", None]), texts[((c or 0) + t) % 8], 1)
            for c in (1, 2, 3, None) for t in range(c or 5 * 2)]
    rows += [(7, 0, "user", "same", 1)] * 2
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments int")
    formatted = chat_format.format_conversations(table)
    found = formatted.select("conv_id", "formatted", chat_format.parse_turns(F.col("formatted")).alias("turns"),
                             chat_format.loss_text(F.col("segments")).alias("loss"), "segments").collect()
    assert len(found) == 5
    for row in found:
        turns = sorted((t, r or "", x or "") for c, t, r, x, _ in rows if c == row.conv_id)
        assert [(t.role, t.text) for t in row.turns] == [(r, x) for _, r, x in turns]
        assert row.loss == "".join(x for _, r, x in turns if r == "assistant")
        assert "".join(s.text for s in row.segments) == row.formatted
    assert chat_format.format_conversations(table.limit(0)).isEmpty()


def _measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if counts[w] > 1 for j in (i, i + 1, i + 2)}
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(re.findall("[A-Z]", text)))


def test_text_measures_match_a_plain_count(spark):
    random.seed(4)
    texts = [None, "", " \n ", "a b c a b c", "x\nx\n x\n\n", "é # $ \xa0 \x1f", "one"]
    texts += ["".join(random.choices("ab \n|C", k=n)) for n in (5, 40, 400, 40_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = quality_rules.measure_texts(docs).orderBy("doc_id").select(*quality_rules.MEASURES).collect()
    assert [tuple(r) for r in rows] == [_measures(t) for t in texts]


@pytest.mark.parametrize("n,k,p", [(1, 0, 0.5), (40, 3, 0.2), (5000, 20, 0.01), (90_000, 700, 0.01)])
def test_binomial_distribution_is_exact(spark, n, k, p):
    got = spark.range(1).select(quality_rules.log_binomial_cdf(F.lit(float(k)), F.lit(float(n)), F.lit(p))).first()[0]
    terms = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)
             for i in range(k + 1)]
    assert got == pytest.approx(max(terms) + math.log(sum(math.exp(t - max(terms)) for t in terms)), abs=1e-6)


def test_cutoffs_reject_poor_texts_and_need_enough_evidence(spark):
    # made-up measures: poor texts have a symbol per word, good ones have none
    columns = "doc_id long, lang string, " + ", ".join(f"{m} long" for m in quality_rules.MEASURES)
    rows = [(i, lang, 100, 500, 100 * (i % 5 == 0), 0, 0, 5)
            for lang, ids in (("en", range(9000)), (None, range(9000, 9050))) for i in ids]
    measured = spark.createDataFrame(rows, columns)
    labels = spark.createDataFrame([(r[0], int(r[0] % 5 > 0)) for r in rows], "doc_id long, quality int")
    cutoffs = quality_rules.fit_cutoffs(measured, labels)
    judged = quality_rules.judge_texts(measured, cutoffs)
    assert {tuple(r) for r in judged.groupBy("lang", "kept").count().collect()} == {
        ("en", True, 7200), ("en", False, 1800), (None, True, 40), (None, False, 10)}
    few = quality_rules.fit_cutoffs(measured, labels.where("doc_id >= 8000"))
    assert quality_rules.judge_texts(measured, few).where("not kept").isEmpty()
    none = quality_rules.fit_cutoffs(measured, labels.limit(0))
    assert quality_rules.judge_texts(measured, none).where("not kept").isEmpty()


def test_cutoffs_for_languages_with_few_labels(spark):
    # made-up measures: poor texts have a symbol per word, and so have good ones in "xx"
    columns = "doc_id long, lang string, " + ", ".join(f"{m} long" for m in quality_rules.MEASURES)
    langs = ["en"] * 2100 + ["de"] * 2100 + ["fr"] * 100 + ["xx"] * 3
    rows = [(i, lang, 100, 500, 100 * (i % 5 == 0 or lang == "xx"), 0, 0, 5) for i, lang in enumerate(langs)]
    measured = spark.createDataFrame(rows + [(9000 + i, "new", 100, 500, 100 * i, 0, 0, 5) for i in (0, 1)], columns)
    labels = spark.createDataFrame([(r[0], int(r[0] % 5 > 0)) for r in rows], "doc_id long, quality int")
    cutoffs = quality_rules.fit_cutoffs(measured, labels).checkpoint()
    proven = {r.stratum: {(g.own, round(g.false_rejection, 4)) for g in r.guarantees.values()} for r in cutoffs.collect()}
    # None of n good documents was rejected, so the bound for an error of e is 1 - e ** (1 / n). There are five strata
    # with the one for all labels, and three rules. All labels together prove the third of 1 % that each rule may reject.
    error = 0.05 / (5 * 3 * len(quality_rules.CUTOFFS))
    assert proven["fr"] == {(False, round(1 - error ** (1 / 80), 4))}
    assert proven["en"] == {(False, round(1 - error ** (1 / 1680), 4))}
    assert proven["xx"] == set() and proven[None] == {(True, 0.0033)}
    judged = quality_rules.judge_texts(measured, cutoffs)
    assert {tuple(r) for r in judged.groupBy("lang", "kept").count().collect()} == {
        ("en", True, 1680), ("en", False, 420), ("de", True, 1680), ("de", False, 420), ("fr", True, 80), ("fr", False, 20),
        ("xx", True, 3), ("new", True, 1), ("new", False, 1)}
