"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that its predecessor kept and returns documents with the same columns;
the last returns the packed pieces. ``run`` writes every stage's result to shared storage before the next
one starts, so a lost executor costs no earlier stage.

Documents with null or empty texts pass every stage and end as a single end-of-text id. A repeated row counts as a
near duplicate of itself, so one stays. Further columns are carried along until the texts are packed. Without labels,
test items or documents the stages keep everything, or nothing to keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatile.llm.decontaminate import drop_contaminated
from seatile.llm.jobs import read, tokenizer_path
from seatile.llm.near_duplicates import drop_near_duplicates
from seatile.llm.packing import pack_sequences
from seatile.llm.personal_data import learn_spans, mask_personal_data
from seatile.llm.toxicity import drop_toxic, fit_toxicity
from seatile.session import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop toxic documents, as learned from the labels."""
    return drop_toxic(docs, fit_toxicity(docs, read(spark, tables, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_contaminated(docs, read(spark, tables, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data by its kind; lengths follow the new texts."""
    masked = mask_personal_data(docs, learn_spans(docs))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids in sequences of 1,024."""
    return pack_sequences(docs, tokenizer_path())


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents in ``tables``."""
    docs = read(spark, tables, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables))
    return docs
