"""Jobs over a folder of Parquet tables: `documents`, `embeddings`, `pages`, `benchmark`, `labels`, `conversations`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewbooks.llm import byte_bpe
from brewbooks.llm.chat_format import format_chats, learned_text, read_turns
from brewbooks.llm.collocations import collocations
from brewbooks.llm.curriculum_mix import mix
from brewbooks.llm.decontamination import verbatim_passages
from brewbooks.llm.exact_topk import exact_top_k
from brewbooks.llm.lexical_search import lexical_search
from brewbooks.llm.shingle_join import near_duplicate_classes
from brewbooks.llm.site_tree import extract_main_text
from brewbooks.llm.token_store import read_token_store, write_token_store
from brewbooks.llm.toxicity import CompressionDistance, fit_on_labels, toxicity
from brewbooks.llm.vector_dedup import near_duplicate_vectors
from brewbooks.llm.warc import read_archives, write_archives


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shingle_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their class of near copies: at least 80% of five-word shingles in common."""
    return near_duplicate_classes(_table(spark, folder, "documents"))


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with their group of near copies of one label: a cosine of 0.98 or more."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth one."""
    return exact_top_k(_table(spark, folder, "embeddings"), "vec_id % 100 = 0")


def encoded_documents(documents: DataFrame) -> DataFrame:
    """Every text's token ids, with checksums of them and of what they decode to."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    return (
        documents.select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
        .select("doc_id", "ids", byte_bpe.decode(F.col("ids"), ranks).alias("decoded"))
        .select(
            "doc_id",
            (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
            F.sha2("ids", 256).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
            "ids",
        )
    )


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    return encoded_documents(_table(spark, folder, "documents")).drop("ids")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids lie in the written binary files, with their checksum."""
    store = write_token_store(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
    return read_token_store(*store).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the written web archives say of every page."""
    return read_archives(*write_archives(_table(spark, folder, "pages")), payloads=False).drop("payload", "url")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes, in training order."""
    mixed = mix(_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select(
        "doc.doc_id", "size", "source_size", "target", "taken", F.try_element_at("positions", F.lit(1)).alias("position")
    ).orderBy(F.asc_nulls_last("position"), "doc_id")


def chat_checksums(turns: DataFrame) -> DataFrame:
    """What formatted chats hold when they are read back: their turns and the text under the loss mask."""
    chats = format_chats(turns).withColumn("turns", read_turns(F.col("formatted")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return chats.withColumn("learned", learned_text(F.col("segments"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "in_order",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    texts = extract_main_text(_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


#: A fifth of all documents, whose labels are never learned from.
_HELD_OUT = "crc32(CAST(doc_id AS string)) % 5 = 0"


def toxicity_model(spark: SparkSession, documents: DataFrame, folder: str) -> CompressionDistance:
    return fit_on_labels(documents, _table(spark, folder, "labels"), f"NOT {_HELD_OUT}")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document; its label is predicted from a score of 0.5."""
    documents = _table(spark, folder, "documents")
    scores = documents.select("doc_id", toxicity(F.col("text"), toxicity_model(spark, documents, folder)).alias("score"))
    held_out = F.coalesce(F.expr(_HELD_OUT), F.lit(False))
    return scores.select("doc_id", held_out.alias("held_out"), "score", F.expr("int(score >= 0.5)").alias("predicted"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together."""
    return collocations(_table(spark, folder, "documents"))


def documents_per_question(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    return lexical_search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items for ten words or more, and which items."""
    found = verbatim_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), keep=["doc_id"])
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    items = F.array_sort(F.array_distinct(F.col("found.item_id")))
    return found.select("doc.doc_id", "n_words", n_hit.alias("n_hit"), items.alias("items")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
