"""From raw documents to packed training sequences, in five stages.

``run`` applies the stages in order. Each stage takes ``(spark, docs, folder)``
and returns a DataFrame, which is written as Parquet and read again as the next
stage's documents. So a lost executor costs at most part of one stage. All
stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.encoding import tokenizer_file
from cardlake.llm.near_duplicates import near_duplicate_groups
from cardlake.llm.packing import pack_documents
from cardlake.llm.personal_data import mask_identifiers
from cardlake.llm.quality import score_quality, train_quality_model
from cardlake.llm.repeated_passages import remove_repeated_passages
from cardlake.llm.store import stored

#: Documents that score lower are left out. It is below even odds, so that doubtful documents stay.
LEAST_QUALITY = 0.4


def _held(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but ``doc_id`` and ``text`` numbered, so that none clashes with what an operator adds."""
    names = {c: c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)}
    return docs.withColumnsRenamed(names)


def _released(held: DataFrame, columns: list[str]) -> DataFrame:
    """The reverse of ``_held``."""
    return held.select(*[F.col(c if c in ("doc_id", "text") else f"column_{i}").alias(c) for i, c in enumerate(columns)])


def _with_text_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where there is one, brought in line with the changed text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents of low quality, as learned from the labelled ones."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    weights = train_quality_model(docs.select("doc_id", "text").join(labels, "doc_id"))
    return _released(score_quality(_held(docs), weights).where(F.col("score") >= LEAST_QUALITY), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    leave = near_duplicate_groups(docs, shingle_words=5, percent=80).where(~F.col("kept")).select("doc_id")
    return docs.join(leave, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words and more that occurred earlier; a document of which nothing is left goes."""
    cut = remove_repeated_passages(_held(docs), window=50)
    left = cut.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    return _with_text_length(_released(left, docs.columns))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind of an identifier in its place."""
    return _with_text_length(mask_identifiers(docs))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, cut into sequences of 2048."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), length=2048)


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
