"""Toxicity, fill-in-the-middle texts and word search, against brute force and on odd rows; all texts are made up here."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamtables.llm import lexical_search, toxicity
from streamtables.llm.fill_in_middle import fill_in_middle, original_text

RANDOM = np.random.default_rng(11)
DOCS = "doc_id long, text string, query_id string, n string, rank string, score string"
ODD_TEXTS = [None, "", " ", "\n\t  ", "one", "  two  spaces ", "has <P> inside", "ends with <", "P> starts", "é😀 日本\r\nx\x0by", "a b " * 40_000, " " * 20_000]


def table(spark, texts, first=0):
    return spark.createDataFrame([(k, t, "x", "y", "z", "w") for k, t in enumerate(texts, first)], DOCS)


def some_words(n, of=400):
    return " ".join(f"w{k}" for k in (RANDOM.pareto(1.0, n) * 5).astype(int) % of)


# ---- fill in the middle

def test_fill_in_middle_equals_brute_force(spark):
    texts = ODD_TEXTS * 8 + [some_words(n) for n in range(60)]
    docs = table(spark, texts)
    rows = fill_in_middle(docs).withColumn("back", original_text(F.col("output"), F.col("form"))).collect()
    unit = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        units = unit.findall(text)
        digest = hashlib.sha256(f"42:{r.doc_id}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(digest[k: k + 8], 16) for k in range(0, 32, 8))
        a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        want = ("plain", None, None, text)
        if text and not re.search("<[PSM]>", text) and h3 % 100 < 50:
            spm = h4 % 100 < 80
            want = ("spm" if spm else "psm", len(prefix), len(middle),
                    f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (r.n, r.back) == (len(units), text)
        assert (r.form, r.prefix_chars, r.middle_chars, r.output) == want
    assert {r.form for r in rows} == {"plain", "spm", "psm"}


def test_fill_in_middle_repeated_rows_and_rates(spark):
    docs = table(spark, ["one two three"] * 50)
    rows = fill_in_middle(docs.union(docs), rate=100, spm_rate=0).collect()
    assert {r.form for r in rows} == {"psm"} and len(rows) == 100 and len({tuple(r) for r in rows}) == 50
    no_id = docs.limit(1).withColumn("doc_id", F.lit(None).cast("long"))
    assert fill_in_middle(no_id, rate=0).first().output == "one two three"
    assert fill_in_middle(docs.limit(0)).count() == 0


# ---- word search

def best_by_brute_force(texts, query, k):
    low = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(low))
    docs = {d: Counter(terms(t)) for d, t in texts}
    n_docs, n_terms = sum(bool(c) for c in docs.values()), sum(c.total() for c in docs.values())
    scores = []
    for d, counts in docs.items():
        length = 75 + 25 * counts.total() * n_docs // max(1, n_terms)
        score = 0
        for t in terms(query):
            df = sum(t in c for c in docs.values())
            if counts[t]:
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * length))
        scores.append((-score, d))
    return [(rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1) if s < 0]


@pytest.mark.parametrize("query_bytes,block_bytes", [(1 << 20, 1 << 20), (300, 4000)])
def test_search_equals_brute_force(spark, query_bytes, block_bytes):
    texts = ODD_TEXTS + [some_words(n) for n in RANDOM.integers(1, 200, 150)] + ["same words here"] * 30 + ["ÉÜ w3 W3 w3", "w1 " * 5000]
    queries = [some_words(12) for _ in range(12)] + ["same WORDS, same", "éü Éü ÉÜ w3", "nowhere", "", None, "w1 w1 w2"]
    docs = table(spark, texts).repartition(5)
    asked = spark.createDataFrame(list(enumerate(queries)), "query_id long, text string")
    got = {}
    for r in lexical_search.search_documents(docs, asked, k=7, query_bytes=query_bytes, block_bytes=block_bytes).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.doc_id, r.score))
    for q, query in enumerate(queries):
        assert sorted(got.get(q, [])) == best_by_brute_force(list(enumerate(texts)), query, 7), query


def test_search_stops_creating_accumulators():
    """With a high bar, documents that only hold the query's frequent term get no score."""
    rows = [np.array([0, 0]), *[np.array([d]) for d in range(1, 50)]]
    terms = [np.array([0, 1]), *[np.array([1])] * 49]
    ones = [np.ones(len(r), np.int64) for r in rows]
    block = lexical_search._Block(list(range(50)), [2] + [1] * 49, rows, terms, ones, 2, 50, 51)
    scores, ids = block.best(np.array([0, 1]), np.array([4000, 10]), 1, 0)
    assert ids.tolist() == [0] and scores[0] == 4000 * block.shares[block.starts[0]] + 10 * block.shares[block.starts[1]]


def test_search_odd_tables(spark):
    docs = table(spark, ["one two", "two three"])
    asked = spark.createDataFrame([(1, "one"), (1, "three"), (None, "two")], "query_id long, text string")
    twice = lexical_search.search_documents(docs.union(docs), asked, k=3).collect()
    assert [(r.query_id, r["rank"]) for r in sorted(twice, key=lambda r: r["rank"])] == [(1, 1), (1, 2), (1, 3)]
    assert [r.doc_id for r in sorted(twice, key=lambda r: r["rank"])] == [0, 0, 1]
    for d, q in ((docs.limit(0), asked), (docs, asked.limit(0)), (docs.withColumn("doc_id", F.lit(None).cast("long")), asked)):
        assert lexical_search.search_documents(d, q).count() == 0


# ---- toxicity

def weight(text):
    return toxicity.clause_weights(text, toxicity._Classes(toxicity.ToxicityModel()))[0]


def test_grammar_weighs_clauses():
    known = toxicity.KNOWN_WEIGHT
    assert weight("the weather is fine") == 0 and weight("I will beat the eggs") == 0
    assert weight("an idiot") == known
    assert weight("you are such an idiot") == 1.5 * known
    assert weight("he is not an idiot") == 0.3 * known
    assert weight("I do not know. An idiot") == known  # a negation ends with its clause
    assert weight("she wrote that they called him an idiot") == 0.5 * known
    assert weight("I will hurt you") == 1.5 * known and weight("I will not hurt you") < weight("I will hurt you")
    assert weight("you idiot. " * 300_000) == pytest.approx(1.5 * known * 300_000)


def test_toxicity_held_out(spark):
    # Invented insults: one whole word, one beginning of words.
    def text(k, toxic):
        own = some_words(80, of=3000).split()
        if toxic:
            own[k % 60] = ["blorf", f"zunkt{'abcdefgh'[k % 8]}"][k % 2]
        return " ".join(own)
    texts = [text(k, k % 4 == 0 or k % 4 == 1) for k in range(800)]
    docs = table(spark, [*texts, None, "", "w1 " * 100_000])
    labels = spark.createDataFrame([(k, int(k % 4 < 2)) for k in range(600)] + [(None, 1), (5, None), (800, 1)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels.union(labels))
    scores = {r.doc_id: r.score for r in docs.select("doc_id", toxicity.toxicity_score(F.col("text"), model).alias("score")).collect()}
    right = [(scores[k] >= 0.5) == (k % 4 < 2) for k in range(600, 800)]
    assert np.mean(right) >= 0.98
    assert scores[800] == scores[801] < 0.3 and scores[802] < 0.3


def test_toxicity_without_labels(spark):
    docs = table(spark, ["you idiot", "a fine day"])
    model = toxicity.train_toxicity(docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int"))
    insult, fine = [r.score for r in docs.orderBy("doc_id").select(toxicity.toxicity_score(F.col("text"), model).alias("score")).collect()]
    assert 0 <= fine < 0.3 < insult <= 1
    assert docs.limit(0).select(toxicity.toxicity_score(F.col("text"), model)).count() == 0
