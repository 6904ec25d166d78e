"""Build training sequences from raw documents: quality filtering, near-duplicate removal, source mixing and packing.

Each stage takes a Spark session, the previous stage's output and the data directory. All but the last return
unmodified rows of `documents`. Results are materialized to shared storage between stages, so losing an executor
recomputes at most part of one stage. Every stage returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from casesift.execution import materialize
from casesift.llm.jaccard import drop_near_duplicates
from casesift.llm.jobs import (
    END_ID,
    PACKING_TOKENIZER,
    QUALITY_THRESHOLD,
    SOURCE_WEIGHTS,
)
from casesift.llm.mixing import mix_sources
from casesift.llm.packing import pack_documents
from casesift.llm.quality_labels import train_quality_classifier
from casesift.llm.tables import read_corpus_table, tokenizer_file


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labeled documents in `sf_dir`.

    The filter depends only on the text, with null treated as empty, so duplicate rows are kept or dropped together.
    """
    return train_quality_classifier(spark, sf_dir).keep(docs, QUALITY_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Documents with no words or no id never match and are always kept. Rows sharing an id are kept or dropped together.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, emitting each document zero to three times with its original id.

    A null source is treated as a separate source. Documents with no words do not count towards one and are dropped.
    """
    return mix_sources(docs, SOURCE_WEIGHTS).resample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2,048-token sequences. Return one row per segment, with its token ids.

    Null or empty text produces only the end-of-document token.
    """
    return pack_documents(docs, tokenizer_file(PACKING_TOKENIZER), end_id=END_ID)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed segments."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
