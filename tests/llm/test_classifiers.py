from feedgate.llm import language, toxicity
from feedgate.llm.tables import table
from tests.llm.helpers import documents, rows


def test_languages_of_held_out_documents(spark, sf001):
    got = language.document_languages(spark, sf001)
    both = got.where("held_out").join(table(spark, sf001, "documents").select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in both) >= 0.97 * len(both) > 100


def test_language_of_odd_rows(spark):
    texts = ["the house and the garden", "das haus und der garten"] * 20
    docs = documents(spark, texts).selectExpr("doc_id", "text", "IF(doc_id % 2 = 0, 'en', 'de') AS label")
    model = language.fit(docs)
    got = rows(language.predict(documents(spark, ["the garden", "der garten", None, "", "12 !?", "the " * 50000]), model))
    assert [got[i].lang_pred for i in range(6)] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in got.values()) and got[2].rejected
    nothing = language.fit(docs.limit(0))
    assert language.predict(docs, nothing).first().lang_pred == "und"
    assert language.predict(docs.limit(0), model).count() == 0


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = toxicity.document_toxicity(spark, folder).where("held_out")
    both = got.join(table(spark, folder, "labels"), "doc_id").toPandas()
    toxic = both["toxic"] == 1
    assert (both["predicted"][toxic] == 1).mean() > 0.8      # some labels are wrong on purpose
    assert (both["predicted"][~toxic] == 1).mean() < 0.02


def test_misspelled_insults_and_odd_rows(spark):
    # The insults are made up for the test.
    clean = ["a walk in the park with friends number {}", "the recipe needs {} eggs and flour"]
    bad = ["you {} are a grumblefink and a snorkhead", "what a grumblefink {} and snorkhead indeed"]
    rows_ = [(i, (clean if i % 3 else bad)[i % 2].format(chr(97 + i % 26) * 3), int(i % 3 == 0)) for i in range(300)]
    docs = spark.createDataFrame(rows_, "doc_id long, text string, label int")
    model = toxicity.fit(docs)
    got = rows(toxicity.score(documents(spark, [
        "such grumblefinks and snorkheads", "a walk with flour", None, "", "?"]), model))
    assert got[0].score > 0.5 > got[1].score
    assert max(got[2].score, got[3].score, got[4].score) < 0.5
    assert toxicity.score(docs, toxicity.fit(docs.where("label = 0"))).first().score == 0


def test_a_rare_language_and_signs_that_are_no_letters(spark, monkeypatch):
    monkeypatch.setattr(language, "DOCUMENTS_PER_LANGUAGE", 60)
    texts = ["the house and the garden", "das haus und der garten"] * 1500 + ["wixu qolm zurp vaxo"] * 5
    docs = documents(spark, texts).selectExpr(
        "doc_id", "text", "CASE WHEN doc_id >= 3000 THEN 'xx' WHEN doc_id % 2 = 0 THEN 'en' ELSE 'de' END AS label")
    model = language.fit(docs)
    got = rows(language.predict(documents(spark, ["zurp wixu", "½ ² ①", "½ haus"]), model))
    assert [got[i].lang_pred for i in range(3)] == ["xx", "und", "de"]
