"""Train/holdout split of a data directory's labels, and training of the quality classifier."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from casesift.llm.quality import QualityModel, fit_quality_model
from casesift.llm.selection import filter_by_ids
from casesift.llm.tables import read_corpus_table
from casesift.llm.text_statistics import text_statistics

NUM_FOLDS = 5


def is_held_out() -> Column:
    """Return whether `doc_id` falls in the deterministic 20% holdout set reserved for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `doc_id` and `label` for the labelled documents that are not held out."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out()).select("doc_id", col("quality").alias("label"))


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Return the `doc_id` and text `statistics` of each document."""
    return documents.select("doc_id", text_statistics(col("text")).alias("statistics"))


def train_quality_classifier(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the classifier on a data directory, computing statistics only for the training documents."""
    labels = read_training_labels(spark, data_dir)
    labelled = filter_by_ids(read_corpus_table(spark, data_dir, "documents"), labels)
    return fit_quality_model(
        compute_document_statistics(labelled).join(labels, "doc_id")
    )
