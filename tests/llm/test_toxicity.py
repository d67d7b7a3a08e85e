import os

from brewbooks.llm.queries import toxic_documents
from brewbooks.llm.toxicity import fit, toxicity


def test_held_out_labels_are_found(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic IS NOT NULL").select("doc_id", "toxic")
    rows = toxic_documents(spark, folder).where("held_out").join(labels, "doc_id").collect()
    toxic, ordinary = ([r.score for r in rows if r.toxic == y] for y in (1, 0))
    ranked = sum((a > b) + 0.5 * (a == b) for a in toxic for b in ordinary) / len(toxic) / len(ordinary)
    assert ranked > 0.85
    assert sum(r.toxic == r.predicted for r in rows) > 0.91 * len(rows)
    languages = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect())
    for language in ("de", "en", "es", "fr"):
        found = [r.predicted for r in rows if r.toxic and languages[r.doc_id] == language]
        assert sum(found) > 0.7 * len(found), language


def test_odd_texts_and_labels(spark):
    # made-up words stand for insults
    texts = [f"plain words number {'abcdefghij'[i % 10]} about the weather today" for i in range(300)]
    toxic = [f"you are a grobblefink {'abcdefghij'[i % 10]} of the weather today" for i in range(60)]
    model = fit(texts + toxic, [0] * 300 + [1] * 60)
    rows = [(1, None), (2, ""), (3, "a grobblefink"), (3, "a grobblefink"), (None, "the weather"), (5, "weather today " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = sorted((r.doc_id or 0, r.score > 0.5) for r in docs.select("doc_id", toxicity(docs.text, model).alias("score")).collect())
    assert scores == [(0, False), (1, False), (2, False), (3, True), (3, True), (5, False)]
    assert docs.limit(0).select(toxicity(docs.text, model)).count() == 0
    assert fit([], []).score("anything") < 0.5
    assert fit(["only", "ordinary"], [0, 0]).score("anything") < 0.5
