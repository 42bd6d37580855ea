"""Queries that run each corpus operator on a full input table with production parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    substring_index,
    when,
)

from roadflow.llm import corpus, licenses, packing, quality, toxicity, warc
from roadflow.llm.centroids import cluster_embeddings
from roadflow.llm.corpus import ROW_KEY, read_table
from roadflow.llm.decontamination import find_leaks
from roadflow.llm.lexicon import Lexicon
from roadflow.llm.license_templates import NOTICE_TEMPLATES, PHRASE_TEMPLATES
from roadflow.llm.minhash import JaccardSimilarity
from roadflow.llm.near_dedup import find_near_duplicate_groups
from roadflow.llm.substring_dedup import remove_repeated_words
from roadflow.llm.suffix_dedup import remove_repeated_bytes
from roadflow.llm.url_examples import RULES, generate_synthetic_examples
from roadflow.llm.urls import classify_urls, train_url_model
from roadflow.operators.joins import lookup_join
from roadflow.sources import storage

TOKENIZER_NAME = "byte_bpe_50k.json"


def _is_held_out() -> Column:
    """Return a predicate for the third of the documents held out for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_toxicity_lexicon(docs_df: DataFrame, data_dir: str) -> Lexicon:
    """Train the toxicity lexicon on the labels in ``data_dir``, excluding the holdout set."""
    labels_df = read_table(docs_df.sparkSession, data_dir, "labels")
    return toxicity.learn_lexicon(docs_df, labels_df.where(~_is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs_df = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(
        docs_df, train_toxicity_lexicon(docs_df, data_dir)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "toxicity.score",
        (col("toxicity.score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        array_join("toxicity.terms", ",").alias("terms"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and the positions of base phrases explicitly naming one."""

    def format_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_col}.label")), ",")

    scanned_df = licenses.scan_licenses(
        read_table(spark, data_dir, "documents"), PHRASE_TEMPLATES + NOTICE_TEMPLATES
    )
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(PHRASE_TEMPLATES)
    )
    return scanned_df.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items and match score.

    Matches that may be coincidental are listed separately and do not count as contamination.
    """

    def collect_item_ids(condition: Column) -> Column:
        item_ids = sort_array(collect_set(when(condition, col("item_id"))))
        return concat_ws(",", item_ids.cast("array<string>"))

    docs_df = read_table(spark, data_dir, "documents")
    may_be_chance = col("may_be_chance")
    leaks_df = (
        find_leaks(docs_df, read_table(spark, data_dir, "benchmark"))
        .groupBy(*ROW_KEY)
        .agg(
            collect_item_ids(~may_be_chance).alias("items"),
            collect_item_ids(may_be_chance).alias("chance_items"),
            F.max(when(~may_be_chance, col("subsequence"))).alias("score"),
        )
    )
    return lookup_join(
        docs_df.select(corpus.doc_id(), corpus.text_hash()), leaks_df, ROW_KEY
    ).select(
        "doc_id",
        col("score").isNotNull().alias("contaminated"),
        coalesce("score", lit(0.0)).alias("score"),
        *(coalesce(name, lit("")).alias(name) for name in ("items", "chance_items")),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its host pass the rules."""
    base_failed = arrays_overlap("failed_rules", lit(["too_short", "repeated_words"]))
    return quality.evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_failure_rate",
        "host_blocked",
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled_df: DataFrame | None = None
) -> DataFrame:
    """Return each page's host, path, matching rule and classification.

    Trains on ``url`` and ``blocked`` in ``labelled_df``, or on synthetic examples if it is omitted.
    """
    model = train_url_model(
        generate_synthetic_examples(spark) if labelled_df is None else labelled_df
    )
    return classify_urls(read_table(spark, data_dir, "pages"), model, RULES)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 0.8 Jaccard similarity on word bigrams."""
    docs_df = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs_df, JaccardSimilarity(shingle_words=2)).drop(
        "text_hash"
    )


def _n_removed() -> Column:
    def add_span_length(acc: Column, span: Column) -> Column:
        return acc + span["end"] - span["start"]

    return aggregate("dedup.removed", lit(0).cast("long"), add_span_length).alias(
        "n_removed"
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word sequences found in an earlier document."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_words(docs_df).select(
        "doc_id",
        col("dedup.length").alias("n_words"),
        _n_removed(),
        sha2("dedup.kept", 256).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in an earlier document."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs_df).select(
        "doc_id",
        col("dedup.length").alias("n_bytes"),
        _n_removed(),
        size("dedup.removed").cast("long").alias("n_spans"),
        sha2("dedup.kept", 256).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, then read back, verify and list the records."""
    warc_dir = storage.resolve_output_dir(spark, output_dir)
    warc.write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    headers = col("headers")
    # A revisit record has the HTTP headers of the full payload but omits the payload itself.
    payload_bytes = when(
        headers["warc-type"] == "revisit",
        col("http_headers")["content-length"].cast("long"),
    ).otherwise(length("payload"))
    return warc.read_warc(spark, warc_dir).select(
        headers["page-id"].cast("long").alias("page_id"),
        payload_bytes.alias("payload_bytes"),
        substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        headers["warc-type"].alias("record_type"),
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
        "error",
    )


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and checksum."""
    docs_df = read_table(spark, data_dir, "documents")
    return packing.pack_documents(docs_df, get_tokenizer_path(tokenizer_dir)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster (k=16), distance, inertia metrics and centroid hash."""
    assignments_df, clusters_df = cluster_embeddings(
        read_table(spark, data_dir, "embeddings")
    )
    centroid_hash = sha2(array_join(col("centroid").cast("array<string>"), ","), 256)
    hashed_clusters_df = clusters_df.withColumn("centroid_sha256", centroid_hash)
    return assignments_df.join(broadcast(hashed_clusters_df), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
