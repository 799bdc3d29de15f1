"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the last
preserve the document schema. See the underlying operators for how nulls, duplicates and ties are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from feedgauge.llm.minhash import Similarity, drop_near_duplicates
from feedgauge.llm.mixing import mix_sources
from feedgauge.llm.packing import pack_documents
from feedgauge.llm.pii import redact_personal_data
from feedgauge.llm.quality import drop_low_quality
from feedgauge.llm.queries import MIX_CONFIG, training_labels
from feedgauge.llm.tables import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. Null is treated as empty; identical texts get the same result."""
    return drop_low_quality(docs, training_labels(spark, sf_dir))


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the smallest id per cluster. Rows with no words or no id are always kept."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, threshold=0.8))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and rows with no PII or null text are unchanged."""
    return redact_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample or truncate documents to each source's budget. Null counts as a source; wordless texts are dropped."""
    return mix_sources(docs, MIX_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the words of all rows, including duplicates, into sequences. Rows with no words are returned unassigned."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_originals),
    ("personal_data", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each stage's output as Parquet to the shared directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
