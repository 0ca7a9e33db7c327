"""Named jobs over a folder of corpus tables: documents, labels, benchmark and pages as Parquet.

Each function takes the session and the folder and returns one row per document (or piece, or page).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatile.llm.chat_format import format_conversations, formatted_text, read_turns, unescape
from seatile.llm.decontaminate import contamination_report
from seatile.llm.language_model import backoff_scores
from seatile.llm.main_text import main_text
from seatile.llm.matrices import pack_matrices
from seatile.llm.near_duplicates import near_duplicate_groups
from seatile.llm.packing import pack_sequences
from seatile.llm.personal_data import find_personal_data, learn_spans
from seatile.llm.sharding import assign_shards
from seatile.llm.toxicity import fit_toxicity, score_toxicity
from seatile.llm.vector_codes import encode_vectors, fit_codebooks
from seatile.llm.whitening import fit_whitening, identity_error, whiten
from seatile.session import broadcast_if_small, materialize

TOKENIZER = "byte_bpe_50k.json"


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document's tokens went in training sequences of 1,024 tokens, with checksums."""
    pieces = pack_sequences(read(spark, tables, "documents"), tokenizer_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def language_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document's words are, judged by all other documents."""
    return backoff_scores(read(spark, tables, "documents"))


def packed_matrices(spark: SparkSession, tables: str) -> DataFrame:
    """Training rows of 1,024 token ids with segment lengths and positions, whole documents kept together."""
    return pack_matrices(read(spark, tables, "documents"), tokenizer_path())


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    docs = read(spark, tables, "documents")
    return find_personal_data(docs, learn_spans(docs))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicate_groups(read(spark, tables, "documents"), shingle_words=4)


def toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned without the fifth of the labels that is held out for testing."""
    docs, labels = read(spark, tables, "documents"), read(spark, tables, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def page_text(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return main_text(read(spark, tables, "pages"))


def contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How far documents consist of 13-word passages of the benchmark."""
    return contamination_report(read(spark, tables, "documents"), read(spark, tables, "benchmark"))


def shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in eight shards whose counts differ by one at most."""
    dealt = assign_shards(read(spark, tables, "documents"), 8)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def vector_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding as a code of 16 bytes, with the error of the code and of all codes of its label."""
    vectors = read(spark, tables, "embeddings")
    books = fit_codebooks(vectors)
    codes = materialize(encode_vectors(vectors, books, keep=("vec_id", "label")))
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Conversations formatted for training, and digests of what their formatted text and loss mask hold."""
    def digest(text: F.Column) -> F.Column:
        return F.sha2(text.cast("binary"), 256)

    formatted = format_conversations(turns).select("conv_id", "segments", formatted_text(F.col("segments")).alias("text"))
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return formatted.select(
        "conv_id", "text", read_turns(F.col("text")).alias("turns"), F.array_join(trained, "").alias("trained")
    ).select(
        "conv_id",
        F.array_size("turns").cast("long").alias("n_turns"),
        digest(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        digest(F.col("trained")).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )


def whitened_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding along the eight directions of greatest variance, in standard deviations."""
    vectors = read(spark, tables, "embeddings")
    model = fit_whitening(vectors, components=8, steps=1024, offset=100_000)
    explained = F.element_at(F.lit(model.explained.tolist() or [0.0]), F.col("component"))
    return whiten(vectors, model).select(
        "vec_id", "component", F.lit(model.n).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", explained.alias("explained"), F.lit(identity_error(vectors, model)).alias("identity_error"),
    )
