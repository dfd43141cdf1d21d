"""Corpus jobs over the stored tables: each takes (spark, data_dir) and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import (
    decontaminate,
    importance,
    language,
    main_text,
    merkle,
    packing,
    quality,
    secret_scan,
    simhash,
    token_counts,
    warc,
    winnowing,
)
from reelrank.sources.tables import table_path
from reelrank.store import Store


#: Files in the folder of public tokenizers that TOKENIZER_DIR names.
PACKING_TOKENIZER, PACKING_END_ID = "word_bpe_49k.json", 2
COUNTING_VOCABULARY = "piece_bpe_32k.model"


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash and the group of near copies it belongs to."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", simhash.fingerprint_hex(F.col("fingerprint")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = decontaminate.contamination_report(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    )
    items = F.array_sort(F.array_distinct("matches.item_id"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.array_max(F.col("matches.length")).alias("longest_match"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    texts = main_text.extract_main_text(_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 4096-token windows, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(
        _table(spark, data_dir, "documents"), tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    count = token_counts.token_count(spark, F.col("text"), tokenizer_path(COUNTING_VOCABULARY))
    return _table(spark, data_dir, "documents").select("doc_id", count.alias("n_tokens"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records, and what reading the archives back gives."""
    store = Store.for_run(spark, "warc")
    archives = warc.write_archives(_table(spark, data_dir, "pages"), store)
    records = warc.read_archives(archives, store)
    return records.where("last").select(
        F.col("record_id").alias("page_id"),
        F.col("bytes_so_far").alias("payload_bytes"),
        F.col("sha1_so_far").alias("payload_digest"),
        "record_type", "refers_to",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    In the edited copy, the second half of the text is replaced by as much from
    the start of the next document.
    """
    pairs = winnowing.with_next_text(_table(spark, data_dir, "documents"))
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), size - half), F.substring(F.col("next_text"), F.lit(1), half))
    kept = pairs.select("id", "text", "next_text", edited.alias("edited")).select(
        "id", "text", "edited",
        winnowing.winnow(F.col("text")).alias("own"),
        winnowing.winnow(F.col("edited")).alias("changed"),
        winnowing.winnow(F.col("next_text")).alias("next"),
    )
    return kept.select(
        F.col("id").alias("doc_id"),
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        winnowing.fingerprint_text(F.col("own")).alias("fingerprint"),
        winnowing.fingerprint_text(F.col("changed")).alias("edited_fingerprint"),
        winnowing.likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        winnowing.likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.fit_language_model(language.labelled_sample(docs.where(~held_out), "doc_id", "text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), language.text_language(model, F.col("text")).alias("of"))
    return found.select("doc_id", "held_out", F.col("of.lang").alias("lang_pred"), "of.score", "of.shares")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is of good quality, by both views and together."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model, views = quality.fit_quality_model(docs, labels)
    if model is None:
        unknown = F.lit(None).cast("double")
        scored = views.select("id", *[unknown.alias(c) for c in ("text_score", "page_score", "score")])
    else:
        scored = model.score_views(views)
    return scored.select(
        F.col("id").alias("doc_id"), "text_score", "page_score", "score",
        F.coalesce(F.col("score") >= quality.LEAST_SCORE, F.lit(True)).alias("kept"),
    )


def verified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a Merkle manifest of all documents, then check a copy in which some lengths were tampered with.

    The tampered rows, a seventh chosen by a checksum of the id, have one more in
    ``n_chars``. They are the rows whose ``verified`` is false, but for null lengths.
    """
    store = Store.for_run(spark, "merkle")
    docs = _table(spark, data_dir, "documents")
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    digest = merkle.row_digest(values)
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    values[3] = F.col("n_chars") + 1
    presented = F.when(tampered, merkle.row_digest(values)).otherwise(digest)
    manifest = merkle.build_manifest(docs, "doc_id", "lang", digest, presented, store)
    climbs = merkle.climb(manifest, store).join(manifest.group_roots, "tree")

    def text(digest: str) -> Column:
        return F.lower(F.hex(digest))

    return climbs.select(
        F.col("id").alias("doc_id"),
        text("digest").alias("leaf"),
        text("group_root").alias("subroot"),
        F.lit(manifest.root).alias("root"),
        F.sha2(text("siblings"), 256).alias("proof_sha256"),
        text("folded").alias("folded_root"),
        (text("folded") == F.lit(manifest.root)).alias("verified"),
    )


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words are distributed like the benchmark's."""
    drawn = importance.draw_like_target(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, and all their places."""
    found = _table(spark, data_dir, "documents").select("doc_id", secret_scan.find_secrets(F.col("text")).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    by_pattern = F.filter("found", lambda s: s["kind"] != secret_scan.LITERAL)
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(places(by_pattern), 256).alias("base_sha256"),
        places(F.col("found")).alias("spans"),
    )
