"""The corpus pipeline over small tables, stage by stage."""

import corpus_pipeline
from gridwork.jobs import table


def test_stages_hand_on_documents(spark, odd):
    docs = table(spark, odd, "documents")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, odd), name)
        assert docs.columns == list(corpus_pipeline.COLUMNS)
        assert 0.5 * before < docs.count() <= before
        before = docs.count()
    packs = corpus_pipeline.pack_sequences(spark, docs, odd)
    assert packs.agg({"used": "sum"}).first()[0] == docs.selectExpr("sum(octet_length(text))").first()[0]
