"""Jobs that run the corpus operators on full tables in a data directory with standard settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap.llm import (
    decontamination,
    embedding_dedup,
    html_extraction,
    language,
    line_dedup,
    minhash,
    mixing,
    substring_dedup,
    token_counts,
    toxicity,
)
from regsnap.llm.groups import total_span_length
from regsnap.sources.files import literal_path
from regsnap.sources.scratch import checkpoint

VOCABULARY_FILE = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(literal_path(f"{data_dir}/{table}.parquet"))


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus, keeping short coincidental repeats."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs).select(
        "doc_id",
        total_span_length("removed_lines").alias("n_removed_lines"),
        F.size("removed_lines").cast("long").alias("n_runs"),
        "text",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and tag toxic spans, holding out 25% of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity_tagger(docs, labels))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "spans"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group embeddings that share a label and have cosine similarity of at least 0.98."""
    return embedding_dedup.group_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which item matches best."""
    docs = read_corpus_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return decontamination.summarize_contamination(docs, leaks)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    model = language.train_language_model(docs.filter(~held_out))
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_copy_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share at least 80% of their four-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return minhash.group_near_duplicates(
        docs, minhash.SimilarityConfig(shingle_words=4)
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Count subword tokens per document. The default vocabulary is read from ``TOKENIZER_DIR``."""
    path = vocabulary_path or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    docs = read_corpus_table(spark, data_dir, "documents")
    return token_counts.count_tokens(docs, token_counts.read_vocabulary(path))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of at least 50 bytes and summarize the result per document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return substring_dedup.remove_repeated_substrings(docs).select(
        "doc_id",
        "n_bytes",
        total_span_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = html_extraction.extract_main_text(
        read_corpus_table(spark, data_dir, "pages")
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the corpus size."""
    doc_stats = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        mixing.word_count("text").alias("size"),
        mixing.prose_quality("text").alias("quality"),
    )
    plan = mixing.plan_mix(checkpoint(doc_stats), F.col("size"), F.col("quality"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "document.source",
        "copies",
    )
