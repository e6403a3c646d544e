"""Queries that run the operators with production settings on a directory of `documents`, `benchmark` and `pages`."""

from __future__ import annotations

import os
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.llm.corpus import read_table
from haulbook.llm.decontamination import flag_contamination
from haulbook.llm.language import fit_language_model, identify_language
from haulbook.llm.lines import remove_repeated_lines
from haulbook.llm.mixing import mix_sources
from haulbook.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from haulbook.llm.substrings import remove_repeated_spans
from haulbook.llm.tokens import Vocabulary, count_tokens
from haulbook.llm.warc_reader import read_warc
from haulbook.llm.warc_writer import PAGE_ID_FIELD, REFERS_TO_PAGE_FIELD, write_warc
from haulbook.sources.scratch import temporary_folder

# Placeholder: WARC requires a capture timestamp, but the pages table has none.
_UNKNOWN_TIME = datetime(1970, 1, 1)


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` from training to measure accuracy."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", is_held_out.eqNullSafe(True)
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "entropy"
    )


def repeated_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 35-word windows and return each document's word counts and a digest of the remaining words."""
    docs = (
        read_table(spark, sf_dir, "documents")
        .select("doc_id", "text")
        .fillna("", "text")
    )
    deduped = remove_repeated_spans(docs, window=35)
    # Single spaces are already normalized, so the regex skips them, which saves most of the work.
    normalized_text = F.trim(
        F.regexp_replace(
            "text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
        )
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping the first occurrence, and report each document's removed lines."""
    return remove_repeated_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def token_counts(
    spark: SparkSession, sf_dir: str, model: str | None = None, limit: int = 4096
) -> DataFrame:
    """Count bytes and tokens per document and flag those over `limit`. The default model is in `TOKENIZER_DIR`."""
    model = (
        model
        or f"file:{Path(os.environ['TOKENIZER_DIR'], 'piece_bpe_32k.model').absolute()}"
    )
    return count_tokens(
        read_table(spark, sf_dir, "documents"), Vocabulary.read(spark, model)
    ).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return each record's metadata."""
    warc_dir = temporary_folder(spark).path
    write_warc(read_table(spark, sf_dir, "pages"), warc_dir, _UNKNOWN_TIME)
    headers = F.col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    content_length = F.col("http_headers")["content-length"].cast("long")
    header_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    return read_warc(spark, warc_dir).select(
        headers[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        F.when(is_revisit, content_length)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, header_digest)
        .otherwise(F.sha1("payload"))
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers[REFERS_TO_PAGE_FIELD.lower()].cast("long").alias("refers_to"),
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one shuffled epoch with each source's share of the text proportional to the square root of its size."""
    return mix_sources(read_table(spark, sf_dir, "documents"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each document's near-duplicate group using four-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched item count and the highest-containment item."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return flag_contamination(
        docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    ).drop("text")
