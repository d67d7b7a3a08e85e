import hashlib

import pyarrow as pa

from brewbooks.llm import queries
from corpus_pipeline import STAGES, drop_near_copies, encode, run


def test_rows_that_share_a_doc_id_are_judged_by_their_own_texts(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(30)) for name in ("one", "two", "three"))
    rows = [(1, one), (2, one), (2, two), (3, three), (3, two + " more"), (3, three), (4, ""), (4, ""), (5, ""), (None, one), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(((r.doc_id or 0, r.text) for r in drop_near_copies(spark, docs, "").collect()))
    assert kept == [(0, one), (0, one), (1, one), (2, two), (3, three), (4, ""), (5, "")]
    named = docs.selectExpr("*", "7 AS row_id", "8 AS class", "9 AS doc")
    out = drop_near_copies(spark, named, "")
    assert out.columns == named.columns and {(r.row_id, r["class"], r.doc) for r in out.collect()} == {(7, 8, 9)}
    assert drop_near_copies(spark, named.limit(0), "").count() == 0


def _folder(spark, path, rows, labels):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_stages_keep_clean_texts_once_and_encode_them(spark, tmp_path):
    # made up for the test: "vilgar" stands for a toxic word
    texts = {i: " ".join(f"w{(i * 7 + k * k) % 997}" for k in range(40)) + (" you vilgar vilgar thing" if i % 4 == 0 else "") for i in range(400)}
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in texts.items()]
    rows += [(1000 + i, texts[i] + " again", None, None, None) for i in (1, 2, 3)] + [(2000, None, "en", "s1", 0), (2001, "", "en", "s1", 0)]
    folder = _folder(spark, tmp_path / "tables", rows, [(i, 1, int(i % 4 == 0)) for i in range(300)] + [(1, None, None)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = {i for i in texts if i % 4}
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        kept = {r.doc_id for r in docs.collect()}
        assert clean - kept == set() or name == "mixing"
        assert kept & {i for i in texts if i % 4 == 0} == set()
        assert not kept & {1001, 1002, 1003} or name == "toxicity"
    out = run(spark, folder).collect()
    assert {r.doc_id for r in out} == kept <= clean
    assert all(r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in out)


def test_empty_tables_give_nothing(spark, tmp_path):
    assert run(spark, _folder(spark, tmp_path / "empty", [], [])).count() == 0


def test_encoding_sends_texts_to_python_in_small_batches(spark, monkeypatch):
    sizes = lambda batches: (pa.RecordBatch.from_pydict({"n": pa.array([len(b)], pa.int64())}) for b in batches)
    monkeypatch.setattr(queries, "encoded_documents", lambda docs: docs.mapInArrow(sizes, "n long"))
    assert [r.n for r in encode(spark, spark.range(0, 3000, 1, 1), "").collect()] == [1000, 1000, 1000]
