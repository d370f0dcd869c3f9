"""Language model, language ID, quality and vector search."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbtide.llm import language_id, language_model, quality, vector_search
from tests.llm.conftest import prose


def test_base_score_and_counts_equal_plain_sums(odd_docs, odd_texts, no_docs):
    rows = language_model.score_texts(odd_docs.withColumn("trains", F.col("doc_id") % 4 > 0)).collect()
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in odd_texts.items()}
    counts = Counter(w for i, ws in tokens.items() if i % 4 for w in ws)
    total = sum(counts.values())
    assert len(rows) == len(odd_texts)
    for r in rows:
        own = tokens[r["doc_id"]]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            len(own), sum(counts[w] > 0 for w in own), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] <= 1e-6
    assert language_model.score_texts(no_docs.withColumn("trains", F.lit(True))).count() == 0
    untrained = language_model.score_texts(odd_docs.withColumn("trains", F.lit(False)))
    assert untrained.agg(F.count_if(F.isnan("score") | F.col("score").isNull())).first()[0] == 0


def test_words_are_predicted_from_their_history(spark):
    """In two made-up languages the word before tells much about the next."""
    draw = random.Random(1)
    languages = [[f"{c}{i}" for i in range(40)] for c in "ab"]
    rows = [(i, " ".join(draw.choice(languages[i % 2]) for _ in range(300)), i < 350) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, trains boolean")
    found = language_model.score_texts(table).where("not trains").agg(
        F.sum("score") / F.sum("n_tokens"), F.sum("base_score") / F.sum("n_tokens")).first()
    assert found[0] > found[1] + 0.1


def test_history_tells_words_of_one_class_apart(spark):
    """In this made-up language each word has one successor, in far more words than classes."""
    rows = [(i, " ".join(f"w{(i * 7 + j) % 200}" for j in range(300)), i < 7900) for i in range(8000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, trains boolean")
    found = language_model.score_texts(table).where("not trains").agg(F.sum("score") / F.sum("n_tokens")).first()
    assert found[0] > -1


def test_scores_do_not_depend_on_files(spark, tmp_path, monkeypatch):
    """The texts of each task are dealt by id, in whatever files they lie."""
    monkeypatch.setattr(language_model, "TOKENS_PER_TASK", 2_000)
    draw = random.Random(2)
    rows = [(i, " ".join(f"w{int(draw.paretovariate(1)) % 90}" for _ in range(100)), i % 7 > 0) for i in range(300)]
    scores = []
    for files, order in ((1, "doc_id"), (6, "text")):
        path = str(tmp_path / order)
        (spark.createDataFrame(rows, "doc_id long, text string, trains boolean")
         .repartition(files).sortWithinPartitions(order).write.parquet(path))
        found = language_model.score_texts(spark.read.parquet(path)).collect()
        scores.append({r["doc_id"]: r["score"] for r in found})
    assert scores[0] == pytest.approx(scores[1], rel=1e-5)


def test_choices_inside_classes_are_probabilities():
    """For any weights, the words of a class share its probability."""
    draw = np.random.default_rng(0)
    counts = np.array([9, 0, *draw.integers(1, 50, 60)])
    classes = np.array([0, 1, *(np.arange(60) % 17 + 1)])  # each class has words
    known = language_model.Vocabulary([b"w"] * 60, counts, 3, 2, 0.5)
    model = language_model.untrained_model(known, classes)
    for table in (model.by_class, model.choices):
        table.values[:] = draw.normal(size=len(table.values))
    chances = [np.exp(model.token_logs(np.array([5, 8, word]))[-1]) for word in range(62)]
    assert sum(chances) == pytest.approx(1, abs=1e-4)


def test_languages_of_held_out_texts(spark):
    letters = {"xx": "abcdefgh", "yy": "efghijkl", "zz": "äöüßéñabc"}
    word = lambda draw, lang: "".join(draw.choice(letters[lang]) for _ in range(5))
    rows = []
    for i in range(300):
        draw, lang = random.Random(i), list(letters)[i % 3]
        rows.append((i, " ".join(word(draw, lang) for _ in range(30)), lang))
    odd = [(900, None, "xx"), (901, "", "yy"), (902, "12 !? 3", None), (903, "abc abc", None)]
    table = spark.createDataFrame([*rows, *odd], "doc_id long, text string, lang string")
    tables = language_id.fit_language_tables(table.where("doc_id % 3 = 0 or doc_id % 5 > 0"))
    found = {r["id"]: r for r in language_id.predict_languages(table, tables).collect()}
    assert np.mean([found[i]["lang_pred"] == lang for i, _, lang in rows]) > 0.99
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i in (900, 901, 902))
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert {r["lang_pred"] for r in language_id.predict_languages(table, {}).collect()} == {"und"}


def test_code_lengths_belong_to_probabilities():
    counts = np.random.default_rng(0).poisson(0.02, language_id.SYMBOLS ** 3)
    bits = language_id.code_lengths(counts).reshape(-1, language_id.SYMBOLS).astype(float)
    assert np.exp2(-bits).sum(axis=1) == pytest.approx(1, abs=1e-4)


def test_quality_tells_poor_texts(spark, no_docs):
    """Poor texts, made up here, repeat one word; half of the good ones are trusted."""
    texts = [(i, prose(i, 80) if i % 4 else " ".join([f"spam{i}"] * 80)) for i in range(400)]
    docs = spark.createDataFrame([*texts, (900, None), (901, "")], "doc_id long, text string")
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 4 > 0).cast("int").alias("quality"))
    model = quality.fit_quality_model(docs, labels)
    rows = docs.select("doc_id", quality.quality_score(model, F.col("text")).alias("s")).collect()
    scores = {r["doc_id"]: r["s"] for r in rows}
    assert all(0 <= s <= 1 for s in scores.values())
    held_out = range(200, 400)
    assert min(scores[i] for i in held_out if i % 4) > max(scores[i] for i in held_out if i % 4 == 0)
    kept = quality.without_poor_texts(docs, labels)
    assert kept.columns == docs.columns and kept.where("doc_id < 400 and doc_id % 4 > 0").count() == 300
    assert quality.without_poor_texts(no_docs, labels).count() == 0
    assert quality.without_poor_texts(docs, labels.limit(0)).count() == docs.count()


def test_search_equals_all_inner_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 64)
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(400, 10)).round(2).astype(np.float32)
    vectors[100:180] = vectors[7]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")]), (1003, [float("inf")] * 10), (1100, [])]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    whole = vector_search.integer_vectors(table, "vec_id", "embedding")
    found = vector_search.nearest(whole, whole.where("id % 100 = 0"), 10).orderBy("query_id", "rank").collect()
    ids = np.array([*range(400), 1100])
    scaled = np.vstack([np.floor(1024 * vectors.astype(float)).astype(int), np.zeros((1, 10), int)])
    wanted = []
    for query in (0, 100, 200, 300, 1100):
        scores = scaled @ scaled[ids == query][0]
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != query][:10]
        wanted += [(query, rank, int(ids[j]), int(scores[j])) for rank, j in enumerate(order, 1)]
    assert [tuple(r) for r in found] == wanted
    assert vector_search.nearest(whole.limit(0), whole.limit(0)).count() == 0
    assert vector_search.nearest(whole.limit(3), whole.limit(3)).count() == 6


def test_a_repeated_query_id_has_each_neighbour_once(spark):
    vectors = spark.createDataFrame([(0, [1, 0]), (0, [1, 0]), *[(i, [i, 1]) for i in range(1, 15)]],
                                    "id long, values array<long>")
    found = vector_search.nearest(vectors, vectors.where("id = 0"), 10).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == list(range(14, 4, -1))
