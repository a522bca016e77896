"""Each operator over the corpus tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (decontamination, embedding_duplicates, jaccard_join, language, licenses, manifest, packing, personal_data,
               sharding, spelling, token_counts, toxicity, url_rules)


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment names in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    return token_counts.token_counts(_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces, placed in sequences of 1024 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard, of 64, that each document belongs to."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "n_chars")
    return sharding.assign_shards(docs, [f"shard-{i:02d}" for i in range(64)], ["doc_id"])


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are 90 % the same."""
    return jaccard_join.similar_texts(_table(spark, data_dir, "documents"), shingle=3, percent=90)


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with the share of each item found."""
    found = decontamination.find_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "item_id", "containment")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document.

    ``spans`` lists ``kind:start:end`` of all findings, ``base_sha256`` is the
    digest of such a list of those found by pattern alone.
    """
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))
    kinds = F.array(*(F.lit(k) for k in personal_data.KINDS))
    base = F.filter("spans", lambda s: s["kind"] < personal_data.KINDS.index("term"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda i: F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("long")
    return found.select(
        "doc_id", *(count(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS[:4])),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between vectors of one label with a cosine of 0.98 or more, and their groups."""
    return embedding_duplicates.near_duplicates(_table(spark, data_dir, "embeddings"), cosine=0.98)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices found in documents."""
    found = licenses.find_licenses(_table(spark, data_dir, "documents"), licenses.notices(spark))
    return found.drop("row")


def _remainder(divisor: int) -> Column:
    """Splits documents into fixed parts by their id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """Learned from labelled documents, a third of which is held out."""
    learnt = labels.where(F.coalesce(_remainder(3) != 1, F.lit(False))).select("doc_id", "toxic")
    return toxicity.learn_toxicity(docs, learnt)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic; ``held_out`` ones taught the model nothing."""
    docs = _table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(docs, _table(spark, data_dir, "labels")))
    return scored.select("doc_id", F.coalesce(_remainder(3) == 1, F.lit(False)).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of each document; ``held_out`` ones taught the model nothing."""
    docs = _table(spark, data_dir, "documents")
    model = language.learn_languages(docs.where(F.coalesce(_remainder(4) != 2, F.lit(False))))
    found = language.label_languages(docs, model)
    return found.select("doc_id", F.coalesce(_remainder(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


#: Which hosts and paths to keep out of a crawl.
URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return url_rules.judge_urls(_table(spark, data_dir, "pages"), rules)


def document_leaves(docs: DataFrame) -> DataFrame:
    """``docs`` with ``leaf``, the digest of each document's fields."""
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    return docs.withColumn("leaf", manifest.row_digest([F.col(c) for c in fields]))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Words of all documents with the more frequent spelling each is a variant of."""
    return spelling.variant_groups(spelling.count_words(docs))
