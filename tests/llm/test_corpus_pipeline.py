import corpus_pipeline
from feedgate.llm.tables import table
from tests.llm.helpers import documents


def test_stages_filter_what_they_should(spark, sf001):
    docs = table(spark, sf001, "documents")
    columns, left = docs.columns, docs
    for name, stage in corpus_pipeline.STAGES:
        before = left.count()
        left = corpus_pipeline.stored(stage(spark, left, sf001), f"test-{name}")
        if name != "mixing":
            assert left.columns == columns and 0.4 * before < left.count() < before
    assert set(columns) < set(left.columns) and left.count() > 0


def test_a_copy_with_an_added_passage_is_dropped(spark, sf001):
    text = " ".join(f"w{i}" for i in range(200))
    docs = documents(spark, [text, text + "".join(f" new{i}" for i in range(40)), "another text of some other words"])
    left = corpus_pipeline.without_near_copies(spark, docs, sf001)
    assert sorted(r.doc_id for r in left.collect()) == [0, 2]
