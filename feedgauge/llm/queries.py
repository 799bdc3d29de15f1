"""Queries that run the corpus operators with production settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.llm.embedding_dedup import find_embedding_duplicates
from feedgauge.llm.knn_join import top_inner_products
from feedgauge.llm.language_model import score_texts
from feedgauge.llm.minhash import Similarity, near_duplicates
from feedgauge.llm.mixing import MixConfig, plan_mix
from feedgauge.llm.packing import pack_documents
from feedgauge.llm.pii import BASE_KINDS, find_personal_data
from feedgauge.llm.quality import classify_quality
from feedgauge.llm.vectors import is_finite_vector

MIX_CONFIG = MixConfig(weights=(5, 2, 1), share=1.0, max_epochs=3)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix with source weights cycling through 5, 2, 1."""
    return plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and component within its label, at a cosine similarity threshold of 0.98."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.98, within="label"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the kinds detectable by format alone."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under language models trained on six sevenths of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(7).eqNullSafe(2)
    scores = score_texts(docs, training=docs.filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th embedding, after quantizing to steps of 1/256."""
    finite_embeddings = read_table(spark, data_dir, "embeddings").filter(
        is_finite_vector("embedding")
    )
    quantized = F.transform(
        "embedding", lambda value: F.floor(256 * value.cast("double"))
    )
    vectors = finite_embeddings.select("vec_id", quantized.alias("embedding"))
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on four fifths of the labels."""
    scores = classify_quality(
        read_table(spark, data_dir, "documents"),
        training_labels(spark, data_dir),
        pass_mark=0.3,
    )
    return scores.select(
        "doc_id",
        _assign_fold(5).eqNullSafe(0).alias("held_out"),
        "score",
        "predicted",
        "strength",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences of 512 to 8,192 words and return their placements."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity threshold of 0.85 over three-word shingles."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"),
        Similarity(shingle_words=3, threshold=0.85),
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality classifier's training labels. One fifth is held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(_assign_fold(5) != 0)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
