"""Language identification: held-out accuracy, and rows without usable text or label."""

from __future__ import annotations

from pyspark.sql import functions as F

from martkit.llm import language


def test_held_out_documents_get_their_language(spark, sf01):
    found = language.document_languages(spark, sf01).join(spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang", "text"), "doc_id")
    rows = found.where("held_out").collect()
    assert len(rows) > 200
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.98 * len(rows)
    assert sum(r.accepted for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_in_an_unlearnt_language_are_rejected(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/documents.parquet").select("text", "lang").collect()
    for learnt in (["en"], ["en", "fr"], ["de", "en", "fr"]):
        known = [r for r in rows if r.lang in learnt]
        model = language.fit([r.text for r in known[::2]], [r.lang for r in known[::2]])
        accepted = [model.predict(r.text)[2] for r in known[1::2]]
        assert sum(accepted) >= 0.97 * len(accepted), learnt
        others = [model.predict(r.text)[2] for r in rows if r.lang not in learnt]
        assert sum(others) <= 0.03 * len(others), learnt
        assert not model.predict("Все люди рождаются свободными и равными")[2] and not model.predict("xq zvk wqjx kkzq vvx")[2]


def test_rows_without_letters_or_labels(spark):
    # made-up two-word languages
    rows = [(n, "oui non " * (n % 7 + 1), "fr") for n in range(60)] + [(100 + n, "yes no " * (n % 5 + 1), "en") for n in range(60)]
    docs = spark.createDataFrame([*rows, (300, None, "en"), (301, "yes no", None), (None, "", "fr"), (303, "12 !?", "en"), (304, "oui " * 200_000, None)], "doc_id long, text string, lang string")
    model = language.train(docs.withColumn("score", F.lit("clash")))
    assert model.languages == ["en", "fr"]
    found = {r.doc_id: (r.p.lang_pred, r.p.accepted) for r in docs.select("doc_id", language.predicted(F.col("text"), model).alias("p")).collect()}
    assert found[300] == found[None] == found[303] == ("und", False)
    assert found[301] == ("en", True) and found[304] == ("fr", True)
    assert all(found[i][0] == lang for i, _, lang in rows)
    untaught = language.train(docs.where(F.lit(False)))
    assert untaught.predict("yes")[0] == "und"


def test_a_language_with_long_texts_alone_is_learnt(spark):
    # made-up two-word languages
    rows = [(n, "oui non " * 4000, "fr") for n in range(30)] + [(100 + n, "yes no " * (n % 5 + 1), "en") for n in range(30)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.predict("oui non")[0] == "fr" and model.predict("yes no yes")[0] == "en"
