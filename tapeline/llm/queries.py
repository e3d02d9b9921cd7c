"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and covers all rows and whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm import (exact_search, fill_in_middle, main_text, mixing, near_duplicates, packing, quality,
                          repeated_text, secret_scan, token_files, toxicity, warc)
from tapeline.llm.storage import Workspace
from tapeline.llm.tokens import tokenizer_file


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``pages`` as WARC archives and list the records read back."""
    records = warc.page_archive(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of each document: counts by kind, a digest of the strong finds, and all spans."""
    found = secret_scan.with_spans(_documents(spark, data_dir).select("doc_id", "text"))
    strong = F.filter("spans", lambda s: s["kind"] <= 2)

    def count(kind: str):
        number = secret_scan.KINDS.index(kind)
        return F.size(F.filter("spans", lambda s: s["kind"] == number)).cast("long").alias(f"n_{kind}")

    return found.select("row.doc_id", *map(count, ("assign", "access", "hex")),
                        F.sha2(secret_scan.span_list(strong), 256).alias("base_sha256"),
                        secret_scan.span_list(F.col("spans")).alias("spans"),
                        *map(count, ("value", "endpoint")))


def token_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to binary files and summarise what is read back."""
    tokens = token_files.token_archive(_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return tokens.select("doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                         F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of each document; labelled good documents are the trusted corpus."""
    docs = _documents(spark, data_dir)
    trusted = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1")
    weights = quality.bucket_weights(docs, trusted)
    return docs.select("doc_id", quality.quality_measures(docs["text"], weights).alias("m")).select(
        "doc_id", "m.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order in which the documents of all sources are mixed to tempered weights."""
    docs = _documents(spark, data_dir).select("doc_id", "source", F.length("text").alias("chars"))
    return mixing.mix_sources(docs, F.col("chars")).select(
        "slot", "row.source", "block", "pass", "row.doc_id", "row.chars", "released", "due")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of each document, and the document that is kept."""
    return near_duplicates.duplicate_groups(_documents(spark, data_dir))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2,048 tokens."""
    return pack(_documents(spark, data_dir))


def pack(docs: DataFrame) -> DataFrame:
    """Pack documents, with a checksum in place of the token ids of each piece."""
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), end_id=0)
    work = Workspace(docs.sparkSession, "packing")
    kept = work.keep(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return packing.place_pieces(kept)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others."""
    vectors = exact_search.whole_components(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return exact_search.top_products(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    texts = main_text.extract_main_text(pages, main_text.learn_weights(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document; a quarter of the labels is held out from learning."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    held_out = F.expr("coalesce(crc32(CAST(CAST(doc_id AS string) AS binary)) % 4 = 2, false)")
    model = toxicity.character_model(docs)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    words = toxicity.telling_words(docs, labels, model)
    return (docs.select("doc_id", held_out.alias("held_out"),
                        toxicity.toxicity(docs["text"], words, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def middle_last_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its middle moved to the end: form, lengths, and digests of the result and of its reversal."""
    moved = fill_in_middle.fill_in_middle(_documents(spark, data_dir).select("doc_id", "text"))
    original = fill_in_middle.restored(F.col("output"), F.col("form"))
    return moved.select("row.doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2(original, 256).alias("restored_sha256"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur more than once."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    size = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long")
    return repeated_text.remove_repeats(docs).select(
        "row.doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
