"""Predefined jobs, each applying one operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.llm import hilbert, lattice, packing, records
from tickmart.llm.cap_filters import find_near_duplicate_vectors
from tickmart.llm.jaccard import JaccardJoin
from tickmart.llm.language import fit_language_model
from tickmart.llm.maxent import fit_maxent_model
from tickmart.llm.pieces import PieceTable
from tickmart.llm.tokens import Vocabulary, ids_crc32, tokenizer_path
from tickmart.llm.top_products import find_top_k_inner_products
from tickmart.llm.toxicity import fit_toxicity_model
from tickmart.sources.workspace import new_scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a document is in ``fold``, based on the CRC-32 of its id as a string."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, read them back and return a summary of each.

    ``start`` is the document's global token offset, and ``ids_crc32`` is a checksum of its ids.
    """
    output_dir = new_scratch_path(spark, "token-records")
    vocabulary = Vocabulary.load(tokenizer_path("word_bpe_49k.json"), end_id=1)
    records.write_records(
        read_table(spark, data_dir, "documents"), vocabulary, output_dir
    )
    return records.read_records(spark, output_dir).select(
        "doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32")
    )


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Tokenize documents with byte-level BPE and pack the pieces into 1,024-token sequences."""
    vocabulary = Vocabulary.load(tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return packing.pack_documents(docs, vocabulary, capacity=1_024)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its checksum."""
    pieces = build_training_sequences(read_table(spark, data_dir, "documents"))
    checksum = ids_crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 8 equal shards in Hilbert order of language, source and length.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a ninth shard would
    move every shard boundary.
    """
    dimensions = ["lang", "source", "n_chars"]
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        *dimensions,
    )
    return hilbert.assign_shards(doc_metadata, dimensions, shards=8).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on 4-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return JaccardJoin(docs, width=4, threshold=0.85).components()


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model and a unigram baseline.

    Both are trained on the six of seven folds that are not ``held_out``.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    model = fit_maxent_model(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ``ids`` and whether they round-trip to its text."""
    table = PieceTable.load(tokenizer_path("piece_bpe_32k.model"))
    docs = read_table(spark, data_dir, "documents")
    encoded = lattice.encode_documents(docs, table, with_decoded=True)
    round_trip = F.xxhash64("decoded") == F.col("text_hash")
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, round_trip.alias("round_trip"), "ids")


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, return the top 5 other embeddings by inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_top_k_inner_products(
        vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5, scale=256
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings per label at a cosine similarity threshold of 0.98."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), 0.98, within="label"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on labels not ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on documents not ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    prediction = (
        fit_language_model(docs.where(~held_out)).identify("text").alias("verdict")
    )
    return docs.select("doc_id", held_out.alias("held_out"), prediction).selectExpr(
        "doc_id",
        "held_out",
        "verdict.lang AS lang_pred",
        "verdict.score",
        "verdict.rejected",
    )
