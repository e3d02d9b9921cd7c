"""Every corpus query on empty tables, and the pipeline on odd documents with clashing column names."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tapeline.llm import queries

TABLES = ("documents", "pages", "embeddings", "labels")
JOBS = (queries.archived_pages, queries.document_secrets, queries.similar_vectors, queries.document_toxicity,
        queries.token_archive, queries.page_texts, queries.document_quality, queries.source_mix,
        queries.near_duplicate_groups, queries.packed_documents, queries.middle_last_texts,
        queries.texts_without_repeats, corpus_pipeline.run)


def test_empty_tables_give_empty_results(spark, small_dir, scratch):
    for name in TABLES:
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    for job in JOBS:
        found = job(spark, scratch)
        assert found.count() == 0 and found.columns, job.__name__


def test_tables_of_nulls_give_a_row_each(spark, small_dir, scratch):
    for name in TABLES:
        table = spark.read.parquet(f"{small_dir}/{name}.parquet").limit(3)
        table.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in table.schema]).write.parquet(
            f"{scratch}/{name}.parquet")
    for job in JOBS[:-1]:
        assert job(spark, scratch).count() == (0 if job is queries.similar_vectors else 3), job.__name__
    assert corpus_pipeline.run(spark, scratch).count() == 0  # texts without words are rejected


def test_pipeline_keeps_columns_and_good_documents(spark, scratch):
    # Made-up texts: 80 different words each, one copied, one very long, its start without an id,
    # one too short.
    def text(n, words=80):
        return " ".join(f"word{n}x{i}" for i in range(words))

    texts = [(1, text(1)), (2, text(2)), (3, text(1)), (2, text(2)), (None, text(5, 90)), (5, text(5, 30_000)),
             (6, "too short"), (7, None), (8, ""), (9, text(9) + ' token = "abcdefgh1234"')]
    docs = spark.createDataFrame([(i, t, None, "s", n, "x", n, n, None) for n, (i, t) in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars int, "
                                 "row string, slot int, kept int, spans string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in (1, 2, 5, 9, None)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        folder = os.path.join(scratch, f"stage-{number}")
        stage(spark, docs, scratch).write.parquet(folder)
        assert spark.read.parquet(folder).columns == docs.columns
        docs = spark.read.parquet(folder)
    assert sorted(r.doc_id or 0 for r in docs.collect()) == [0, 1, 2, 5, 9]
    assert docs.where("doc_id = 9").first().text == text(9) + ' [secret]"'
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == {None, 1, 2, 5, 9}
