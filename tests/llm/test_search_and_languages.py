"""Lexical search against plain counting, and language identification on held-out texts.

All texts are made up for the tests.
"""

import math
import random
import re
from collections import Counter

import pytest

from faregate.llm import language_id, lexical_search

ODD = [None, "", " \t", "...", "Ab1é ab1É", "x" * 50_000, "one " * 20_000]
SCHEMA = "doc_id long, text string, score string, query int, n int"
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def best(docs, items, k):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    queries = {}
    for item_id, text in items:
        queries.setdefault(item_id, set()).update(terms(text))
    found = []
    for item_id, query in queries.items():
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in query}
        scores = []
        for doc_id, c in counted:
            length = 50 + 50 * sum(c.values()) * n_docs // max(n_terms, 1)
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * length)) for t in query if c[t])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def texts():
    """Skewed words, one of them in nearly all texts, exact copies, odd texts and a null id."""
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdé1") for _ in range(rng.randint(1, 4))) for _ in range(300)]
    made = [" ".join(["the"] * (i % 9 > 0) + [words[int(300 * rng.random() ** 3)] for _ in range(rng.randint(1, 60))]) for i in range(400)]
    return [*enumerate(made + made[:90] + [made[7]] * 80 + ODD), (None, made[3]), (5, made[5])]


@pytest.mark.parametrize("block_bytes", [4 << 20, 600])
def test_best_documents_equal_plain_counting(spark, texts, block_bytes):
    items = [(i, texts[i * 7][1]) for i in range(25)] + [(3, "a the b"), (30, None), (31, "?"), (32, "unheard0 of0"), (None, "the é")]
    docs = spark.createDataFrame([(*t, "x", 1, 1) for t in texts], SCHEMA).repartition(3)
    found = lexical_search.best_documents(docs, spark.createDataFrame(items, "item_id int, text string"), 20, block_bytes)
    assert sorted(map(tuple, found.collect()), key=str) == best(texts, items, 20)


def test_search_without_documents_or_items(spark, texts):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.best_documents(none, items).count() == 0
    assert lexical_search.best_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0


def sentence(rng, syllables):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 3))) for _ in range(rng.randint(20, 40))) + "."


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    sounds = {"xa": ["ka", "lo", "mi", "te"], "xb": ["ška", "lo", "mö", "te"], "xc": ["кა", "ло", "ми", "те"]}
    rows = [(i, sentence(rng, sounds[lang]), lang, "x") for i, lang in enumerate(["xa", "xb", "xc"] * 60)]
    docs = spark.createDataFrame([*rows, (900, "ka lo", None, "x"), (901, None, "xa", "x")], "doc_id long, text string, lang string, score string")
    model = language_id.fit_language_id(docs)
    asked = [(i, sentence(rng, sounds[lang]), lang) for i, lang in enumerate(["xa", "xb", "xc"] * 30)]
    odd = [(900, None, "und"), (901, " 12, 3!", "und"), (902, "", "und"), (None, "ŠKAŠKA", "xb"), (903, "МИЛО " * 30_000, "xc")]
    asked = asked + asked[:1] + odd
    scored = language_id.identify_languages(spark.createDataFrame(asked, "doc_id long, text string, lang_pred string"), model)
    found = [tuple(r) for r in scored.collect()]
    assert sorted((i, lang) for i, lang, _ in found if i is not None) == sorted((i, lang) for i, _, lang in asked if i is not None)
    assert [lang for i, lang, _ in found if i is None] == ["xb"]
    assert all(s == 0 if lang == "und" else 1 / 3 < s <= 1 for _, lang, s in found)


def test_repeated_words_count_each_time(spark):
    model = language_id.fit_language_id(spark.createDataFrame([("Ab ab 7", "x")], "text string, lang string"))
    # Every n-gram of "ab" occurs twice, and most buckets have none.
    twice, none = 2 + language_id.SMOOTHING, language_id.SMOOTHING
    assert math.isclose(model.log_likelihood.max() - model.log_likelihood.min(), math.log(twice / none), rel_tol=1e-5)


def test_no_languages_and_too_many(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert tuple(language_id.identify_languages(docs, language_id.fit_language_id(docs)).first()) == (1, "und", 0.0)
    many = spark.createDataFrame([(str(i), "abc") for i in range(4)], "lang string, text string")
    with pytest.raises(ValueError):
        language_id.fit_language_id(many, max_languages=3)
