"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All stages but the
last preserve the input columns. The two filters are applied row by row, so null and duplicate ids
matter only from the third stage on. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickmart.llm import queries
from tickmart.llm.jaccard import JaccardJoin
from tickmart.llm.language import fit_language_model
from tickmart.llm.toxicity import fit_toxicity_model
from tickmart.sources.workspace import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as one of the languages in the ``lang`` column.

    Texts that are null, empty or contain no letters are dropped. A null ``lang`` only excludes a
    document from training; it is still classified by its text.
    """
    return docs.where(~fit_language_model(docs).identify("text")["rejected"])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more, using a model trained on ``labels``.

    Every document, labelled or not, is scored on its full text. Null text is treated as empty.
    """
    model = fit_toxicity_model(docs, queries.read_table(spark, sf_dir, "labels"))
    return docs.where(model.score("text") < 0.5)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard >= 0.8 on 5-word shingles).

    Texts without words match nothing and are kept. Rows are deduplicated by id, dropping null ids.
    """
    return JaccardJoin(docs, width=5, threshold=0.8).deduplicated()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's token ids into 1,024-token sequences, returning one row per piece.

    Only longer documents are split. Null or empty text yields a piece with just the end token id.
    """
    return queries.build_training_sequences(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is written to shared storage and read back."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs
