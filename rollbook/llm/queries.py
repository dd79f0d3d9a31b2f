"""Jobs that run each operator with its production settings, given a session and a corpus folder.

The folder contains the ``documents``, ``labels``, ``benchmark`` and ``pages`` Parquet tables. Jobs
return digests instead of texts to keep their output small.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from rollbook.llm import quality, warc
from rollbook.llm.additive_model import AdditiveModel
from rollbook.llm.corpus import assign_fold, read_table
from rollbook.llm.decontamination import measure_contamination
from rollbook.llm.exact_dedup import group_exact_duplicates
from rollbook.llm.language_model import fit_language_model, score_likelihood
from rollbook.llm.licenses import scan_licenses
from rollbook.llm.near_dedup import SimilarityConfig, group_near_duplicates
from rollbook.llm.packing import pack_documents
from rollbook.llm.substring_dedup import remove_duplicate_substrings
from rollbook.llm.url_filter import Rule, classify_urls
from rollbook.operators.joins import salted_join
from rollbook.storage import materialize, create_temp_folder

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return measure_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in a new folder, then read back and list the records.

    Revisit records report the payload of the response they refer to.
    """
    output = output or f"{create_temp_folder(spark, 'warc')}/archives"
    warc.write_warc(read_table(spark, folder, "pages"), output)
    records = warc.read_warc(spark, output).select(
        warc.field(warc.PAGE_ID_FIELD).cast("long").alias("page_id"),
        "record_type",
        coalesce("refers_to", "record_id").alias("response"),
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    records = materialize(records, "records")
    responses = records.filter("record_type = 'response'").selectExpr(
        "response", "page_id AS original", "payload_bytes", "payload_digest"
    )
    response_refs = records.select("page_id", "record_type", "response")
    return salted_join(response_refs, responses, ["response"]).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "if(record_type = 'revisit', original, NULL) AS refers_to",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality, holding out one third of the labels from training."""
    docs = read_table(spark, folder, "documents")
    return quality.score_documents(
        docs, train_quality_model(spark, docs, folder)
    ).select(
        "doc_id",
        (assign_fold("doc_id", 3) == 1).alias("held_out"),
        "score",
        (col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all duplicated passages of 35 or more words and hash each remaining text."""
    normalized_text = trim(regexp_replace("text", r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " "))
    return remove_duplicate_substrings(
        read_table(spark, folder, "documents"), window=35
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case. The largest id in each group is kept."""
    groups = group_exact_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumnRenamed("digest", "text_sha256")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group near duplicates (Jaccard >= 0.8 on four-word shingles). The smallest id is kept."""
    return group_near_duplicates(
        read_table(spark, folder, "documents"), SimilarityConfig(shingle_words=4)
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 4096-token sequences and return the placement of each piece."""
    return pack_corpus(read_table(spark, folder, "documents")).drop("token_ids")


def likelihood_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a recurrent language model trained on 90% of the corpus."""
    docs = read_table(spark, folder, "documents")
    is_held_out = assign_fold("doc_id", 10) == 0
    model = fit_language_model(docs.filter(~is_held_out))
    return score_likelihood(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.lexicon.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect known licences in each document, as a full-text match or a licence notice."""
    return scan_licenses(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "digest AS canonical_sha256",
        "text_license",
        "bigint(size(licenses)) AS n_licenses",
        "nullif(array_join(licenses, ','), '') AS licenses",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by the URL rules, falling back to its host's low-quality rate.

    A page is low quality if its visible text scores below the quality threshold. Pages without HTML
    are unlabelled.
    """
    pages = read_table(spark, folder, "pages")
    model = train_quality_model(spark, read_table(spark, folder, "documents"), folder)
    boilerplate_pattern = r"<(script|style|nav|footer)\b.*?(?:</\1>|\z)"
    visible_text = regexp_replace("html", rf"(?is){boilerplate_pattern}|<[^<>]*>", "\n")
    is_low_quality = quality.quality_score(model, visible_text) < quality.THRESHOLD
    page_labels = pages.filter("html IS NOT NULL").select(
        "page_id", is_low_quality.alias("bad")
    )
    return classify_urls(pages, page_labels, URL_RULES)


def train_quality_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> AdditiveModel:
    """Train the quality model on ``docs``, excluding labels in the held-out fold."""
    train_labels = read_table(spark, folder, "labels").filter(
        assign_fold("doc_id", 3) != 1
    )
    return quality.fit_quality_model(docs, train_labels)


def pack_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents using the tokenizer in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER
    return pack_documents(docs, tokenizer_file, END_OF_DOCUMENT).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


JOBS = [
    benchmark_overlap,
    archived_pages,
    quality_scores,
    repeated_passages,
    exact_copies,
    near_copies,
    packed_pieces,
    likelihood_scores,
    document_licenses,
    url_verdicts,
]
