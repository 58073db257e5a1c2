"""Predefined reports, each running one operator over a full table in a folder of Parquet tables.

The tables are ``documents`` (``doc_id, text, lang, source``), ``pages`` (``page_id, url, html``),
``benchmark`` (``item_id, text``), ``labels`` (``doc_id, quality``) and ``conversations``
(``conv_id, turn, role, text``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import bpe
from tickloom.llm.chunks import resolve_tokenizer_path
from tickloom.llm.conversations import (
    NODE_KEY,
    PrefixTrie,
    compute_ending_digests,
    build_prefix_trie,
)
from tickloom.llm.decontamination import find_leaks
from tickloom.llm.extraction import extract_main_text, fit_weights
from tickloom.llm.frames import to_utf8_bytes, append_struct_fields
from tickloom.llm.language import fit_language_model, identify_languages
from tickloom.llm.licenses import distinct_labels, scan_licenses
from tickloom.llm.near_duplicates import near_duplicate_groups
from tickloom.llm.quality_model import (
    fit_quality_model,
    score_quality,
    sample_trusted_documents,
)
from tickloom.llm.quality_rules import apply_quality_rules
from tickloom.llm.repeats import remove_repeats
from tickloom.llm.spelling import group_spelling_variants, extract_words
from tickloom.llm.suffix_model import fit_suffix_model, score_texts
from tickloom.llm.text_stats import COUNT_COLUMNS
from tickloom.llm.token_files import read_tokens, write_tokens
from tickloom.sources.tables import Tables
from tickloom.sources.workspace import new_temp_path

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
MIN_QUALITY = 0.3


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on the pages with article markup."""
    pages = Tables(spark, folder).read("pages")
    extracted_df = extract_main_text(pages, fit_weights(pages))
    return extracted_df.select(
        "page_id", "url", "text", _as_long(F.length("text"), "n_chars")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 400-byte substrings and report each document's removal counts and output hash."""
    n_bytes = F.length(to_utf8_bytes())
    return remove_repeats(_read_documents(spark, folder)).select(
        "doc_id",
        _as_long(n_bytes, "n_bytes"),
        _as_long(n_bytes - F.length("kept_bytes"), "n_removed"),
        _as_long(F.size("repeats"), "n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's licences, from exact phrases alone (``base``) and with templates too."""
    return scan_licenses(_read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        _as_long(F.size("phrases"), "n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        F.array_join(distinct_labels(F.col("phrases.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report the benchmark items found in each document and the highest overlap with any item."""
    benchmark = Tables(spark, folder).read("benchmark")
    return find_leaks(_read_documents(spark, folder), benchmark).select(
        "doc_id",
        "contaminated",
        _as_long(F.size("leaks"), "n_items"),
        F.coalesce(F.array_max("leaks.share"), F.lit(0.0)).alias("score"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's text counts, per-source boilerplate and quality rule results."""
    return apply_quality_rules(_read_documents(spark, folder)).select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        _as_long(F.size("removed_lines"), "n_removed_lines"),
        "removed_chars",
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out one fifth of the documents from training."""
    documents = _read_documents(spark, folder)
    predictions_df = identify_languages(
        documents, fit_language_model(documents.filter(~_is_held_out()))
    )
    return predictions_df.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    output_path = new_temp_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(TRAINING_TOKENIZER)
    write_tokens(
        _read_documents(spark, folder), output_path, tokenizer_path, END_OF_DOCUMENT_ID
    )
    tokens_df = read_tokens(spark, output_path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity threshold of 0.8 on five-word shingles."""
    groups_df = near_duplicate_groups(_read_documents(spark, folder))
    return groups_df.select("doc_id", "n_shingles", "component_id")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Report hashes of each document's multilingual token ids and of their decoded bytes."""
    return round_trip(_read_documents(spark, folder)).drop("ids")


def round_trip(documents: DataFrame) -> DataFrame:
    """Return ``doc_id, n_tokens, ids_sha256, decoded_sha256, ids`` using the multilingual BPE ranks."""
    ranks = bpe.read_ranks(resolve_tokenizer_path(MULTILINGUAL_RANKS))
    return append_struct_fields(documents, bpe.encode_and_decode(ranks)).select(
        "doc_id",
        _as_long(F.size("ids"), "n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, training on the positive labels outside the held-out fifth."""
    documents = _read_documents(spark, folder)
    train_df = documents.filter(~_is_held_out())
    positive_labels_df = (
        Tables(spark, folder)
        .read("labels")
        .filter("quality = 1")
        .filter(~_is_held_out())
    )
    model = fit_quality_model(
        sample_trusted_documents(train_df, positive_labels_df), train_df
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    scored_df = score_quality(documents, model)
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map each long, recurring word in the documents to its canonical spelling."""
    return group_spelling_variants(extract_words(_read_documents(spark, folder)))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability, holding out one seventh of them from training."""
    documents = _read_documents(spark, folder)
    is_held_out = _is_held_out(7, 2)
    model = fit_suffix_model(documents.filter(~is_held_out))
    return score_texts(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        _as_long(F.lit(model.train_tokens), "train_tokens"),
        "base_score",
        "score",
    )


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Report every distinct sequence of turns that is a prefix of a conversation."""
    return trie_report(build_prefix_trie(Tables(spark, folder).read("conversations")))


def trie_report(trie: PrefixTrie) -> DataFrame:
    """Return the trie nodes with a hash of the ids ending at each, counting each byte as a token."""
    nodes_df = trie.nodes.withColumnRenamed("saved_bytes", "saved_tokens")
    joined_df = nodes_df.join(
        compute_ending_digests(trie.endings), list(NODE_KEY), "left"
    )
    return joined_df.withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).read("documents")


def _is_held_out(n_folds: int = 5, fold: int = 0) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold


def _as_long(column: Column, name: str) -> Column:
    return column.cast("long").alias(name)
