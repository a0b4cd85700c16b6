"""Learned operators on held-out rows and odd ones, and the whole pipeline."""

from itertools import product

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from slotwise.llm import jobs, language, quality_classifier


def test_languages_of_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    found = jobs.document_languages(spark, root).where("held_out").join(spark.read.parquet(f"{root}/documents.parquet"), "doc_id")
    right, total = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("lang")).first()
    assert total > 20 and right >= 0.95 * total


def test_mixed_and_odd_texts(spark):
    """The two languages are made up."""
    rows = [(n, "xx", "omo lomo tomo " * 9) for n in range(5)] + [(n, "yy", "sik brik trik " * 9) for n in range(5, 10)] + [(10, None, "zz"), (11, "yy", None)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = language.fit(docs)
    assert model.languages == ["xx", "yy"]
    texts = [(0, None, 1), (1, "", 1), (2, "12 ... ²", 1), (3, "OMO LOMO " * 30 + "sik brik " * 10, 1), (4, "ωμέγα", 1), (5, "trik", 1), (6, "a" * 100_000, 1)]
    found = {r.id: r for r in language.with_language(spark.createDataFrame(texts, "id long, text string, score long"), model).collect()}
    assert [found[n].lang_pred for n in range(3)] == ["und"] * 3 and found[5].lang_pred == "yy"
    assert [(s.lang, s.words) for s in found[3].spans] == [("xx", 60), ("yy", 20)] and 0.5 < found[3].score < 1
    assert {r.lang_pred for r in language.with_language(docs, language.fit(docs.limit(0))).collect()} == {"und"}


def test_best_path_among_all_label_sequences():
    """No sequence of languages has a higher sum of scores, less a penalty per change, than the path found."""
    labeller = language.Labeller(language.LanguageModel(["xx", "yy", "zz"], np.zeros((language.BINS, 3), np.float32), np.ones((1, 3), bool)), penalty=3.0)
    random = np.random.default_rng(7)

    def worth(scores, labels):
        return scores[np.arange(len(scores)), labels].sum() - 3.0 * np.count_nonzero(np.diff(labels))

    for size in (1, 2, 7, 7, 7, 7, 7, 7):
        scores = random.normal(scale=3, size=(size, 3))
        best = max(worth(scores, np.array(labels)) for labels in product(range(3), repeat=size))
        assert abs(worth(scores, labeller.path(scores)) - best) < 1e-9


def test_quality_of_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    found = jobs.document_quality(spark, root).where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    right = found.agg(F.sum((F.col("quality") == F.col("predicted")).cast("int")), F.count("quality")).first()
    assert right[1] > 50 and right[0] >= 0.95 * right[1]


def test_quality_scores_of_odd_texts(spark):
    rows = [(n, f"A quiet line {n} of text.", 1) for n in range(6)] + [(n, f"BUY!!! {n} $$$ ###", 0) for n in range(6, 12)] + [(12, None, 0), (13, "x", None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    texts = spark.createDataFrame([(None, 1), ("", 1), ("x" * 200_000, 1), ("Another quiet line of text.", 1)], "text string, predicted int")
    scored = quality_classifier.with_quality_score(texts, quality_classifier.fit(labelled)).collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in scored) and scored[3].predicted == 1
    assert scored[0].score == scored[1].score and abs(scored[0].score - 6 / 13) < 1e-6
    unlearned = quality_classifier.with_quality_score(texts, quality_classifier.fit(labelled.limit(0)))
    assert {r.score for r in unlearned.collect()} == {0.5}


def test_quality_that_only_words_tell(spark):
    """The texts are made up, all in the same sentences."""
    random = np.random.default_rng(3)
    words = {1: "river teacher window garden history letter engine music".split(), 0: "casino jackpot bonus winner lottery wager poker payout".split()}

    def rows(count):
        return [(n, " ".join("The {} of the {} is near.".format(*random.choice(words[n % 2], 2)) for _ in range(12)), n % 2) for n in range(count)]

    model = quality_classifier.fit(spark.createDataFrame(rows(80), "doc_id long, text string, quality int"))
    found = quality_classifier.with_quality_score(spark.createDataFrame(rows(20), "doc_id long, text string, quality int"), model)
    assert found.where("predicted = quality").count() == 20


def test_pipeline_rejects_poor_documents_that_pass_the_rules(spark, tmp_path):
    """The texts are made up; the rules drop every document labelled poor, but not the last one."""

    def text(n, poor, every):
        words = [w.replace("_", chr(97 + (n + i) % 26)) for i in range(12) for w in "the offer_ of_ a_ house_ in town_ is_ good_ for_".split()]
        return "\n".join(" ".join(w + "!!" * (poor and i % every == 0) for i, w in enumerate(words[at : at + 12])) for at in range(0, 120, 12))

    rows = [(n, text(n, False, 1), 1) for n in range(40)] + [(n, text(n, True, 1).upper(), 0) for n in range(40, 80)] + [(80, text(5, True, 12).upper(), None), (81, text(6, False, 1), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    docs.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", "quality").where("quality is not null").write.parquet(f"{tmp_path}/labels.parquet")
    passed = corpus_pipeline.quality_rules_stage(spark, docs.select("doc_id", "text"), str(tmp_path))
    assert {r.doc_id for r in passed.collect()} == {*range(40), 80, 81}
    kept = corpus_pipeline.quality_classifier_stage(spark, passed, str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == {*range(40), 81}


def test_pipeline_keeps_clean_documents_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = docs.withColumns({"score": F.lit("own"), "Kept": F.lit("own"), "items": F.lit(1)})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, root).cache()
        assert kept.columns == before.columns, name
        assert kept.where("score != 'own' or Kept != 'own'").count() == 0
    final = corpus_pipeline.run(spark, root)
    assert final.columns == ["doc_id", "n_tokens", "tokens"]
    assert sorted(r.doc_id for r in final.collect()) == sorted(r.doc_id for r in kept.collect())
    assert 0.5 * docs.count() < final.count() < docs.count()
