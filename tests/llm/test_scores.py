"""Trained scores: held-out accuracy on the tables, and defined results for odd rows."""

from pyspark.sql import functions as F

from agency_metrics.llm import language_id, quality, toxicity
from agency_metrics.sources.tables import read_table

ODD = [(1, None, "a"), (2, "", None), (None, "12 !? ...", "b"), (3, "word " * 30_000, None), (3, "word " * 30_000, None)]


def _accuracy(spark, folder, found, label):
    rows = found.where("held_out").join(read_table(spark, folder, "labels").select("doc_id", F.col(label).alias("truth")), "doc_id")
    return rows.where("truth is not null").agg(F.avg((F.col("predicted") == F.col("truth")).cast("int"))).first()[0]


def test_quality_on_rows_it_has_not_seen(spark, sf_mid):
    assert _accuracy(spark, sf_mid, quality.quality_scores(spark, sf_mid), "quality") > 0.95


def test_toxicity_on_rows_it_has_not_seen(spark, sf_mid):
    assert _accuracy(spark, sf_mid, toxicity.toxicity_scores(spark, sf_mid), "toxic") > 0.9


def test_languages_on_rows_they_have_not_seen(spark, sf_mid):
    found = language_id.document_languages(spark, sf_mid).where("held_out").join(read_table(spark, sf_mid, "documents"), "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97


def test_disguised_words_are_restored(spark, sf_mid):
    model = toxicity.character_model(toxicity.character_counts(read_table(spark, sf_mid, "documents")))
    # Disguises made up for this test.
    for token, word in {"1d10t": "idiot", "tr@sh!!": "trash", "i.d.i.o.t": "idiot", "m0r0n": "moron", "plain,": "plain"}.items():
        assert toxicity.plain_word(token, model) == word
    assert "stupid" in toxicity.tokens_of("so s t u p i d of")


def test_hidden_insults_are_found(spark, sf_mid):
    model = toxicity.character_model(toxicity.character_counts(read_table(spark, sf_mid, "documents")))
    evidence = toxicity.Evidence({"idiot": 2.0, "stupid": 2.0, "ass": 2.0}, model)
    # Disguises made up for this test.
    texts = {"an iddiot here": "idiot", "so stuupid": "stupid", "such a s t u p i d thing": "stupid", "an a$$": "ass", "an a$$!": "ass",
             "iddiot!": "idiot", "u r s t u p i d": "stupid", "a good class, all three!": None, "r u a b s t u p i d i o t y": "stupid",
             "t h i s c l a s s": None, "a b c d": None}
    assert {t: next((w for _, w in evidence.strongest(t)), None) for t in texts} == texts


def test_odd_rows_have_scores(spark, sf_small):
    docs = spark.createDataFrame(ODD, "doc_id bigint, text string, score string")
    labels = read_table(spark, sf_small, "labels")
    for known in (labels, labels.limit(0)):
        for column in (quality.quality(docs, known), toxicity.toxicity(docs, known)["score"]):
            scores = [r[0] for r in docs.select(column).collect()]
            assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
    learned = language_id.fit_languages(read_table(spark, sf_small, "documents"))
    names = [r[0] for r in docs.select(language_id.language(F.col("text"), learned)["language"]).collect()]
    assert names[:3] == ["und"] * 3 and names[3] == names[4] != "und"
    assert docs.limit(0).select(language_id.language(F.col("text"), None)).count() == 0


def test_characters_are_counted_in_small_slices():
    texts = ["abcd", "", "x" * 50, "ab cd" * 9, "e"]
    sequences = lambda parts: sorted(p[i:i + 4] for p in parts for i in range(len(p) - 3))
    whole = "    " + "".join(t + "    " for t in texts)
    assert sequences(toxicity.slices(texts, 7)) == sequences(toxicity.slices(texts)) == sequences([whole])
    assert max(map(len, toxicity.slices(texts, 7))) < 3 * 7
