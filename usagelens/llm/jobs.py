"""The corpus jobs over a folder of tables, each taking (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.bpe import encode_texts
from usagelens.llm.chats import chat_transcripts
from usagelens.llm.collocations import collocations
from usagelens.llm.decontaminate import leaked_passages
from usagelens.llm.languages import label_languages, train_language_model
from usagelens.llm.main_text import extract_main_text
from usagelens.llm.near_copies import near_copy_groups
from usagelens.llm.packing import pack_documents
from usagelens.llm.personal_data import KINDS, count_of, find_personal_data, learn_labelers, span_list
from usagelens.llm.quality_rules import judge_quality
from usagelens.llm.quality_votes import score_quality, train_vote_model
from usagelens.llm.tables import read_table, saved
from usagelens.llm.web_archive import read_archives, write_archives

TOKENIZER = "word_bpe_49k.json"
LOW_QUALITY = 0.3


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a row is set aside for measuring a trained model: one in five, by its id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def tokenizer_json(folder: str | None = None, name: str = TOKENIZER) -> str:
    """Content of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the documents that are near copies of each other."""
    return near_copy_groups(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the benchmark items that documents hold."""
    return leaked_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_language_model(docs.where(~held_out()))
    found = label_languages(docs.select("doc_id", "text"), model, keep_text=False)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; digests of both stand for the results."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, tokenizer_json()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and locate the personal data of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, learn_labelers(docs)).select("doc_id", "strict", "spans")
    return found.select(
        "doc_id",
        *(count_of(kind, F.col("strict")).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(span_list(F.col("strict")), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by rules that adapt to its language and source."""
    return judge_quality(read_table(spark, tables_dir, "documents"))


def article_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the article of every web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by the labelled documents most similar to it in form."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    model = train_vote_model(docs, labels.where(~held_out()))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= LOW_QUALITY).cast("int").alias("predicted")
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every web page to archives and read their records back."""
    records = read_archives(write_archives(read_table(spark, tables_dir, "pages")))
    return records.select(
        F.col("page").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render the conversations that no longer one contains."""
    return chat_transcripts(read_table(spark, tables_dir, "conversations"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences; a checksum of each piece stands for its ids."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_json())
    return saved(
        pieces.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
        )
    )


def phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the best word collocations of every language."""
    return collocations(read_table(spark, tables_dir, "documents"))
