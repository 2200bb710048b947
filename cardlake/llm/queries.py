"""The operators applied to the tables of a folder, one query per operator.

Each query takes ``(spark, folder)`` and reads ``<folder>/documents.parquet``,
``labels.parquet``, ``embeddings.parquet`` or ``pages.parquet`` whole. Where an operator returns
texts or token ids, the query returns checksums of them, so that results stay
small and can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.encoding import tokenizer_file
from cardlake.llm.near_duplicates import near_duplicate_groups
from cardlake.llm.nearest import nearest_neighbours
from cardlake.llm.packing import pack_documents
from cardlake.llm.personal_data import KINDS, find_identifiers
from cardlake.llm.quality import score_quality, train_quality_model
from cardlake.llm.repeated_passages import remove_repeated_passages
from cardlake.llm.sentence_pieces import decode_sentence_pieces, encode_sentence_pieces
from cardlake.llm.token_counts import count_tokens
from cardlake.llm.token_files import read_token_files, write_token_files
from cardlake.llm.top_products import highest_products
from cardlake.llm.web_archives import find_captures, read_captures, write_web_archives
from cardlake.plans.workspace import new_folder


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector, by Euclidean distance."""
    vectors = _embeddings(spark, folder).select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, F.col("vec_id") % 100 == 0, 10)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens, with a checksum of its ids."""
    pieces = pack_documents(_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), length=2048, end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token-id files of all documents, written and read back: each document's place and a checksum of its ids."""
    path = new_folder(spark, "token-files")
    write_token_files(_documents(spark, folder), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products for every fiftieth vector, after rounding components down to 1/256."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), x))
    vectors = _embeddings(spark, folder).withColumn("embedding", finite).select("vec_id", scaled.alias("vector"))
    return highest_products(vectors, F.col("vec_id") % 50 == 0, 5)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels; the rest is held out."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    weights = train_quality_model(docs.select("doc_id", "text").join(labels, "doc_id"))
    scored = score_quality(docs.select("doc_id", "text"), weights)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 of 100 four-word shingles, directly or through others."""
    return near_duplicate_groups(_documents(spark, folder), shingle_words=4, percent=80)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document because they lie in 20 words that occur earlier, with a checksum of the rest."""
    docs = _documents(spark, folder).select("doc_id", "text")
    words = F.array_join(F.regexp_extract_all("text", F.lit(r"([^\x20\x09-\x0D]+)"), F.lit(1)), " ")
    kept = F.sha2(F.coalesce(words, F.lit("")), 256)
    return remove_repeated_passages(docs, window=20).select("doc_id", "n_words", "n_removed", kept.alias("kept_sha256"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers of each document: how many of each kind, and where they are, plain ones and all."""
    found = find_identifiers(_documents(spark, folder))

    def places(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    plain = F.filter("identifiers", lambda x: x["plain"])
    kinds = F.transform("identifiers", lambda x: x["kind"])
    counts = [F.size(F.array_remove(kinds, "")).cast("long") - F.size(F.array_remove(kinds, kind)) for kind in KINDS]
    counts = [count.alias(f"n_{kind}") for count, kind in zip(counts, KINDS, strict=True)]
    return found.select("doc_id", *counts, F.sha2(places(plain), 256).alias("base_sha256"), places(F.col("identifiers")).alias("spans"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy longest-match tokens of each document."""
    return count_tokens(_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each document, their number and checksum, and a checksum of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = encode_sentence_pieces(_documents(spark, folder).select("doc_id", "text"), model)
    decoded = decode_sentence_pieces(encoded.withColumn("sent", F.col("ids")), model)
    return decoded.select(
        "doc_id", F.coalesce(F.octet_length("sent") / 4, F.lit(0)).cast("long").alias("n_pieces"),
        F.crc32(F.coalesce("sent", F.to_binary(F.lit(""), F.lit("hex")))).alias("ids_crc32"), F.crc32("text").alias("text_crc32"),
    )


def web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as web archives, looked up by their URLs and read back: size and digest of each page, and what it repeats."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    path = new_folder(spark, "web-archives")
    write_web_archives(pages, path)
    records = read_captures(path, find_captures(spark, path, pages.select("url")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
