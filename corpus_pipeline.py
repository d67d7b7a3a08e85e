"""From raw documents to token ids: toxic texts go, near copies go, sources are mixed, texts are encoded.

    spark-submit corpus_pipeline.py FOLDER OUTPUT
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewbooks.llm import curriculum_mix, queries
from brewbooks.llm.scratch import Scratch
from brewbooks.llm.shingle_join import near_duplicate_classes
from brewbooks.llm.texts import small_batches
from brewbooks.llm.toxicity import toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the toxicity score clears. Null and empty texts score like any other; repeated rows stay."""
    return docs.where(toxicity(F.col("text"), queries.toxicity_model(spark, docs, folder)) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies, that with the smallest doc_id. Documents without a
    doc_id stay. Rows that share a doc_id are judged by their own texts; equal ones count once."""
    scratch = Scratch(spark, "near-copies")
    row_id = "IF(doc_id IS NULL, NULL, monotonically_increasing_id()) AS row_id"
    rows = scratch.table(docs.select(F.struct("*").alias("doc"), F.expr(row_id)), "rows")
    classes = near_duplicate_classes(rows.select(F.col("row_id").alias("doc_id"), "doc.text")).withColumnRenamed("doc_id", "row_id")
    # texts without words are in no class, so only equal rows are copies there
    same = "IF(n_shingles = 0, concat_ws(' ', 'text', doc_id, digest), string(component_id))"
    members = scratch.table(
        rows.selectExpr("row_id", "doc.doc_id", "sha2(doc.text, 256) AS digest").join(classes, "row_id").selectExpr("row_id", "doc_id", f"{same} AS class"), "members"
    )
    kept = members.groupBy("class").agg(F.min(F.struct("doc_id", "row_id")).alias("first")).select("first.row_id")
    copies = scratch.table(members.select("row_id").join(kept, "row_id", "left_anti"), "copies")
    return rows.join(copies, "row_id", "left_anti").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in training order, each as often as its source's target weight asks for. One without words never is."""
    return curriculum_mix.in_training_order(curriculum_mix.mix(docs))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids, with checksums of them and of the decoded text. A null or empty text has no ids; repeated rows stay.

    They are written here, because only then does the size of the batches that go to Python hold for them."""
    with small_batches(spark):
        return Scratch(spark, "encoding").table(queries.encoded_documents(docs), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over `documents`, each one's result written before the next reads it."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = scratch.table(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
