"""Tokens, languages, quality scores, page texts, neighbours, duplicates and mixes on small, odd rows."""

from __future__ import annotations

import os
import random
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from skyfare.llm import bpe, html_text, language_id, mixing, near_duplicates, quality_model, vector_search

ODD_TEXTS = [None, "", " \n", "Zwölf Boxkämpfer's 12½ <|endoftext|>x </w>", "e\u0301 \x1c ΑΣ ﬁ 🙂 漢字", "word " * 30_000]


def _docs(spark, texts, **columns):
    rows = [(i, t, *(c[i] for c in columns.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{c} string" for c in columns)]))


def test_tokens_equal_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    definition, tokenizer = bpe.read_tokenizer(path), Tokenizer.from_file(path)
    random.seed(2)
    texts = ODD_TEXTS + ["".join(random.choices("abcdeTH 'st.,!é\n", k=60)) for _ in range(200)]
    decoded = bpe.decode(bpe.encode(_docs(spark, texts, token_ids=texts), definition), definition)
    for row in decoded.orderBy("doc_id").collect():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert list(struct.unpack(f"<{row.n_tokens}I", row.token_ids)) == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert bpe.encode(_docs(spark, ["x"], a=["x"]).limit(0), definition).isEmpty()


def test_long_words_and_only_needed_prefixes_are_encoded(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, tokenizer = bpe.TrieEncoder(bpe.read_tokenizer(path)), Tokenizer.from_file(path)
    asked, last_token = [], bpe.TrieEncoder.last_token
    monkeypatch.setattr(encoder, "last_token", lambda word, end, *rest: asked.append(end) or last_token(encoder, word, end, *rest))
    texts = ["because"]  # a token of its own, so no shorter prefix matters
    assert "because</w>" in encoder.vocab
    assert len(encoder.encode(texts)[0]) == 4 and asked == [7]
    texts = ["a" * 5_000, "x" + "ab" * 600, *("abcab" * n + "d" for n in (19, 20, 21)), "漢" * 2_000]  # made-up words
    for text, packed in zip(texts, encoder.encode(texts), strict=True):
        assert list(struct.unpack(f"<{len(packed) // 4}I", packed)) == tokenizer.encode(text, add_special_tokens=False).ids


def _language(seed, letters, n=60):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(letters, k=pick.randint(2, 7))) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    # made-up languages that prefer other letters
    letters = {"xa": "aaaeiouklmn", "xb": "eeerstdghiü"}
    names = [random.Random(i).choice(["xa", "xb"]) for i in range(60)]
    docs = _docs(spark, [_language(i, letters[n]) for i, n in enumerate(names)] + ODD_TEXTS[:3], lang=names + [None] * 3)
    profiles = language_id.fit(docs.where("doc_id < 30"))
    found = docs.select("doc_id", language_id.identify(F.col("text"), profiles).alias("f")).orderBy("doc_id").collect()
    assert [r.f.lang for r in found] == names + ["und"] * 3
    assert all(0 <= r.f.score <= 1 for r in found)
    empty = language_id.fit(docs.limit(0))
    assert {r.f.lang for r in docs.select(language_id.identify(F.col("text"), empty).alias("f")).collect()} == {"und"}


def test_texts_stay_where_no_language_is_named(spark):
    docs = _docs(spark, ["Zwölf", "12 !", None, "漢字"], lang=[None] * 4)
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [0, 3]


def test_long_texts_are_bundled_whole(monkeypatch):
    text, letters = _language(1, "abcdefg", 300), language_id.Letters()
    whole = language_id.bundle([text, ""], letters)
    monkeypatch.setattr(language_id, "SLICE_CHARS", 97)
    parts = language_id.bundle([text, ""], letters)
    assert not whole[1].any()
    assert (whole * parts).sum() / np.linalg.norm(whole) / np.linalg.norm(parts) > 0.98


def test_quality_scores_of_held_out_texts(spark):
    texts = [_language(i, "abcdefghi") if i % 3 else _language(i, "abcdefghi").upper().replace(" ", "!! ") for i in range(300)]
    docs = _docs(spark, texts + ODD_TEXTS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    machine = quality_model.fit(docs.where("doc_id < 200"), labels)
    scores = [r.s for r in docs.select("doc_id", quality_model.score(F.col("text"), machine).alias("s")).orderBy("doc_id").collect()]
    assert all((scores[i] >= 0.3) == (i % 3 > 0) for i in range(200, 300))
    assert all(0 <= s <= 1 for s in scores)
    neutral = quality_model.fit(docs, labels.limit(0))
    assert {r.s for r in docs.select(quality_model.score(F.col("text"), neutral).alias("s")).collect()} == {0.5}


def test_pair_terms_equal_the_double_sum():
    random_ = np.random.default_rng(1)
    machine = quality_model.Machine(random_.normal(size=9), random_.normal(size=(9, 3)))
    x = random_.normal(size=9)
    pairs = sum(x[i] * x[j] * machine.vectors[i] @ machine.vectors[j] for i in range(9) for j in range(i))
    assert machine.parts(np.arange(9), x, np.array([0]))[0][0] == pytest.approx(machine.weights @ x + pairs)


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Home of many words in a row</a></header>
<nav><ul><li><a>One</a><li><a>Two</a></ul></nav><div class="cookie-notice">We use cookies on this site today</div>
<article><h1>Head &amp; line</h1><p>First  part <b>bold</b><br>next.<p>Second &lt;b&gt;.<aside>Read this also</aside>
<form>Your mail <input></form><p>Last.</p></article><section id="comments"><p>I liked this article very much indeed</p></section>
<script>var x = "<p>no</p>";</script><footer>&copy; us</footer></body></html>"""


def test_page_text_is_the_article(spark):
    pages = spark.createDataFrame([(i, h) for i, h in enumerate([PAGE] * 9 + [None, "", "<p", "a < b", "<p>x</p>" * 9999])],
                                  "page_id long, html string")
    costs = html_text.learn_costs(pages)
    texts = [r.t for r in pages.select("page_id", html_text.extract(F.col("html"), costs).alias("t")).orderBy("page_id").collect()]
    assert texts[0] == "Head & line\n\nFirst part bold next.\n\nSecond <b>.\n\nLast."
    assert texts[9:11] == ["", ""] and texts[12] == "a < b" and texts[13].count("x") == 9999
    assert html_text.learn_costs(pages.limit(0)) == {}


def test_page_text_keeps_lists_tables_and_divs(spark):
    def words(n):
        return " ".join(f"w{i}" for i in range(n))

    content = (f"<p>{words(12)}</p><ul><li>one</li><li>two</li><li><a>three</a></li></ul><p>{words(100)}</p><div><div>four</div></div>"
               "<table><tr><td>5</td><td>6</td></tr><tr><td>7</td><td>8</td></tr></table>")
    whole = [words(12), "one", "two", "three", words(100), "four", *"5678"]
    costs = html_text.learn_costs(spark.createDataFrame([(i, PAGE) for i in range(50)], "page_id long, html string"))
    assert html_text.main_text(f"<nav><ul><li>Menu</ul></nav><article>{content}</article>", costs).split("\n\n") == whole
    menu = "<ul><li><a>Home</a></li><li><a>About us</a></li></ul>"
    assert html_text.main_text(f"<body>{menu}<div>{content}</div>{menu}</body>", costs).split("\n\n") == whole


def test_page_text_survives_telling_names_around_it():
    text = "This is the text of a page that stands in an element with an odd name"
    for page in ['<div class="content-sidebar-wrap"><main>{}</main></div>', '<div class="no-sidebar"><div>{}</div></div>',
                 '<form id="page-form"><nav>Menu</nav><article>{}</article><aside><article>More</article></aside></form>',
                 '<form><div class="x text-widget">{}</div><div class="sidebar-left">See also</div></form>',
                 '<article>{}</article><div class="related"><article>' + "Read this too " * 20 + "</article></div>",
                 '<article>{}</article><form>Your name</form><ol class="comment-list">' + "I agree " * 99 + "</ol>"]:
        assert html_text.main_text(f"<body>{page.format(text)}</body>", {}) == text


@pytest.mark.parametrize("page,text", [
    ('<pre>x = 1 <span class="hljs-comment"># one</span> <span class="token comment"># two</span></pre>', "x = 1 # one # two"),
    ("<p>Hello world<!-- cut", "Hello world"), ("<p>Hello world<script>cut(", "Hello world"), ("<p>Hello <b", "Hello <b"),
    ("<p data-x=don't>Text here isn't lost</p>", "Text here isn't lost"),
    ("""<p title='a > b' data-y = "c > d">Quotes hold a tag together</p>""", "Quotes hold a tag together"),
    ("<p " + "a='b' " * 5000, "<p " + ("a='b' " * 5000).strip())])
def test_broken_and_odd_markup_loses_no_text(page, text):
    assert html_text.main_text(page, {}) == text


def test_tag_costs_do_not_depend_on_pages_without_article(spark):
    pages = spark.createDataFrame([(i, PAGE if i < 20 else "<p>x</p>") for i in range(5000)], "page_id long, html string")
    assert html_text.learn_costs(pages, most_pages=20) == html_text.learn_costs(pages.where("page_id < 20")) != {}


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATES_PER_BLOCK", 100)
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", 4)
    random_ = np.random.default_rng(8)
    vectors = [[float(x) for x in v] for v in random_.normal(size=(300, 6)).round(1)] + [[0.5] * 6] * 30
    rows = list(enumerate(vectors)) + [(0, vectors[0]), (400, None), (450, [1.0, None]), (500, [float("nan")]), (None, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    table = table.select("vec_id", vector_search.quantised(F.col("embedding")).alias("vector"))
    found = vector_search.top_k(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    whole = np.floor(256 * np.array(vectors)).astype(int)
    expected = []
    for q in range(0, len(vectors), 50):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5]
        expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    assert [tuple(r) for r in found] == expected
    assert vector_search.top_k(table.limit(0), F.lit(True)).isEmpty()


def test_search_ends_on_proof_before_the_last_segment():
    random_ = np.random.default_rng(9)
    vectors = random_.normal(size=(4_000, 64))
    vectors = np.floor(256 * vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(np.int64)
    vectors[:50] *= 10 ** 6  # some are far longer, so all others lie in the lower segments
    for rows in (vectors[50:], vectors):
        index, ids = vector_search.ImpactIndex(np.arange(len(rows)), rows), np.arange(0, len(rows), 9)
        for query, found, scores in index.search(ids, rows[ids], 5):
            every = rows @ rows[query]
            best = [i for i in np.lexsort((np.arange(len(rows)), -every)) if i != query][:5]
            assert found[:5].tolist() == best and scores[:5].tolist() == every[best].tolist()
        assert sum(index.ended) == len(ids) and index.ended[-1] < 0.1 * len(ids)


def test_groups_equal_those_of_all_pairs(spark):
    random.seed(6)
    base = [f"w{i}" for i in range(120)]
    texts = [" ".join(base)]
    for _ in range(60):  # loose copies: each is close to the base, few to each other
        copy = list(base)
        for _ in range(random.randint(0, 5)):
            copy[random.randrange(120)] = f"x{random.random()}"
        texts.append(" ".join(copy).upper())
    texts += [" ".join(random.sample(base, 40)) for _ in range(20)] + ["a b", "A  b\n", "a c", None, "", " "] + texts[:3]
    shingler = near_duplicates.Shingler()
    sets = [set(shingler(t).tolist()) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    rows = near_duplicates.group_documents(_docs(spark, texts, component_id=["clash"] * len(texts))).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id, r.kept) for r in rows] == [
        (len(s), c, c == i) for i, (s, c) in enumerate(zip(sets, label))]
    assert near_duplicates.group_documents(_docs(spark, ["x"]).limit(0)).isEmpty()


def test_mix_has_the_target_shares(spark):
    random.seed(3)
    n = 6000
    docs = _docs(spark, [random.choice(["a b c", "see www.x.y"]) for _ in range(n)], lang=random.choices(["en", "de", None], [8, 2, 1], k=n),
                 source=random.choices(["s", "t", None], [6, 2, 1], k=n))
    targets = mixing.Targets(languages={"en": 0.5, "de": 0.4, "other": 0.1}, topics={"web": 0.3, "other": 0.7}, source_power=0.9,
                             kept_tokens=0.2)
    mixed = mixing.sample(docs, mixing.fit_probabilities(docs, targets), targets)
    rows = mixed.withColumn("w", F.col("probability") * (F.size(F.split("text", " ")) + 1)).toPandas()
    assert len(rows) == n
    share = rows.groupby(rows["lang"].fillna("other"))["w"].sum() / rows["w"].sum()
    assert share["de"] == pytest.approx(0.4, abs=0.01) and share["en"] == pytest.approx(0.5, abs=0.01)
    assert rows.groupby("topic")["w"].sum()["web"] / rows["w"].sum() == pytest.approx(0.3, abs=0.01)
    assert rows["sampled"].mean() == pytest.approx(rows["probability"].mean(), abs=0.03)
    assert mixing.sample(docs.limit(0), mixing.fit_probabilities(docs.limit(0))).isEmpty()


def test_mix_has_the_target_shares_where_all_of_a_cell_is_kept(spark):
    docs = _docs(spark, ["a b c"] * 800 + ["see www.x.y"] * 200, lang=["en"] * 700 + ["de"] * 100 + ["en", "de"] * 100,
                 source=["s", "t"] * 500)
    for kept, tokens in ((0.5, 0.5), (0.9, 0.5)):  # de has a fifth of the tokens and shall have two fifths
        targets = mixing.Targets(languages={"en": 0.6, "de": 0.4}, topics={"web": 0.3, "other": 0.7}, kept_tokens=kept)
        rows = mixing.sample(docs, mixing.fit_probabilities(docs, targets), targets).toPandas()
        rows["n"] = rows["text"].str.split().str.len() + 1
        rows["w"] = rows["probability"] * rows["n"]
        share = rows.groupby("lang")["w"].sum() / rows["w"].sum()
        assert share["de"] == pytest.approx(0.4, abs=0.01)
        assert rows.groupby("topic")["w"].sum()["web"] / rows["w"].sum() == pytest.approx(0.3, abs=0.01)
        assert rows["probability"].max() <= 1 and rows["w"].sum() / rows["n"].sum() == pytest.approx(tokens, abs=0.06)
