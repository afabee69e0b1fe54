"""Queries that run each operator with its production settings on a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    to_json,
    transform,
)

from boxmart.functions.columns import alias_columns
from boxmart.llm.decontamination import report_contamination
from boxmart.llm.language_model.scoring import score_documents
from boxmart.llm.language_model.training import train_language_model
from boxmart.llm.licenses import scan_licenses
from boxmart.llm.mixing import Mixture, Weights, mix_sources
from boxmart.llm.near_duplicates import near_duplicate_classes
from boxmart.llm.pii.candidates import PII_KINDS
from boxmart.llm.pii.examples import generate_synthetic_examples
from boxmart.llm.pii.model import fit_span_model
from boxmart.llm.pii.redaction import find_personal_data
from boxmart.llm.quality import assess_quality
from boxmart.llm.repeats import remove_repeats
from boxmart.llm.urls import ALLOW, BLOCK, filter_urls, create_rule_table
from boxmart.sources.folder import repartition_scan
from boxmart.sources.scratch import delete_materialised

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)

_CURATED_SOURCES = {
    "books": range(10, 14),
    "encyclopedias": range(14, 16),
    "forums": range(16, 20),
}
TRAINING_MIXTURE = Mixture(
    domains={
        f"src{source_id}": domain
        for domain, source_ids in _CURATED_SOURCES.items()
        for source_id in source_ids
    },
    other_domain="web",
    domain=Weights({"web": 0.55, "books": 0.2, "encyclopedias": 0.15, "forums": 0.1}),
    lang=Weights({"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.15}, other=0.01),
    max_epochs=2,
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a folder without enforcing a schema."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_scan(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts and filter decision."""
    return assess_quality(read_table(spark, folder, "documents")).drop("clean_text")


def training_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per occurrence of a document in the training mixture."""
    mixture_df = mix_sources(read_table(spark, folder, "documents"), TRAINING_MIXTURE)
    return mixture_df.select("doc_id", "domain", "lang", "source", "epoch", "n_tokens")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items, match count and minimum distance."""
    report_df = report_contamination(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return report_df.select(
        "doc_id",
        "contaminated",
        *alias_columns(
            n_items=size("leaks").cast("long"),
            items=concat_ws(",", col("leaks.item_id").cast("array<string>")),
            least_distance=array_min("leaks.distance"),
        ),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's allow or block decision under the URL rules."""
    return filter_urls(
        read_table(spark, folder, "pages"), create_rule_table(spark, URL_RULES)
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's confirmed licenses, along with all its findings as JSON."""
    return scan_licenses(_read_documents(spark, folder)).select(
        "doc_id",
        *alias_columns(
            licenses=concat_ws(",", "licenses"),
            n_findings=size("findings").cast("long"),
            findings=to_json("findings"),
        ),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize PII per document: counts by kind and a hash of ``certain`` spans, plus all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(strict_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    strict_spans = F.filter("spans", lambda span: span.certain)
    pii_df = find_personal_data(
        _read_documents(spark, folder),
        fit_span_model(generate_synthetic_examples(spark)),
    )
    return pii_df.select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        *alias_columns(
            base_sha256=sha2(format_spans(strict_spans), 256),
            spans=format_spans(col("spans")),
        ),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model trained on a 90% split. Null IDs are scored but excluded from training."""
    docs = _read_documents(spark, folder)
    held_out = crc32(col("doc_id").cast("string")) % 10 == 0
    model = train_language_model(docs.filter(~held_out))
    train_tokens = lit(model.tokens).cast("long")
    scores_df = score_documents(docs, model).withColumns(
        {"held_out": held_out, "train_tokens": train_tokens}
    )
    delete_materialised(model.counts)
    count_cols = ["n_tokens", "n_known", "train_tokens"]
    return scores_df.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "perplexity"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 400-byte substrings, with a hash of the remainder.

    ``n_shared_words`` counts words in passages of over 50 words shared with another document, removed or not.
    """

    def sum_span_lengths(spans_col: str) -> Column:
        return aggregate(
            spans_col,
            lit(0).cast("long"),
            lambda acc, span: acc + span.end - span.start,
        )

    return remove_repeats(_read_documents(spark, folder), min_shared_words=51).select(
        "doc_id",
        *alias_columns(
            n_bytes=col("n_bytes").cast("long"),
            n_removed=sum_span_lengths("removed"),
            n_spans=size("removed").cast("long"),
            kept_sha256=sha2("kept", 256),
            n_shared_words=sum_span_lengths("shared"),
        ),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster."""
    return near_duplicate_classes(_read_documents(spark, folder))
