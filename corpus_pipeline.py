"""Build a training mixture from raw documents in five stages, each consuming the previous stage's full output.

Every stage accepts documents with arbitrary extra columns, and all but the last preserve the input columns.
Empty input produces empty output. The handling of nulls, empty and long texts, ties and duplicate rows is
documented on the operator that each stage calls.
"""

from pyspark.sql import DataFrame, SparkSession

from boxmart.llm.decontamination import drop_contaminated
from boxmart.llm.mixing import mix_sources
from boxmart.llm.near_duplicates import drop_near_duplicates
from boxmart.llm.pii.examples import generate_synthetic_examples
from boxmart.llm.pii.model import fit_span_model
from boxmart.llm.pii.redaction import redact_personal_data
from boxmart.llm.quality import filter_by_quality
from boxmart.llm.queries import TRAINING_MIXTURE, read_table
from boxmart.sources.scratch import delete_materialised, materialise


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and documents that fail the quality rules, including null and empty texts."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, and drop duplicate rows."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags. All rows are kept, and null texts stay null."""
    return redact_personal_data(
        docs, fit_span_model(generate_synthetic_examples(spark))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the training mixture. Texts with no words are excluded."""
    return mix_sources(docs, TRAINING_MIXTURE)


STAGES = [
    ("quality_rules", clean),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
        delete_materialised(*previous_outputs)
        previous_outputs = [docs]
    return docs
