"""Jobs that normalise free-text drug names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    upper,
    when,
)

from casesift.functions.text import normalized_name
from casesift.operators.baskets import extract_drug_items
from casesift.operators.features import find_watchlist_matches
from casesift.operators.ingredients import map_ingredients
from casesift.operators.spelling import cluster_spellings
from casesift.sources.tables import read_table
from casesift.vocabulary import WATCHLIST


def normalized_polypharmacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct raw and normalised drug names per report, to show where spelling variants inflate the count.

    Normalisation ignores case, punctuation and whitespace; names that differ in accents or dose remain distinct.
    """
    drugs = read_table(spark, data_dir, "drugs").filter(col("report_id").isNotNull())
    raw = col("drug_name")
    normalized = col("normalized")
    text = col("text")
    # Two distinct counts would double the shuffled rows. Most names are already normalised, so one row covers both.
    variants = when(raw != normalized, array(raw, normalized)).otherwise(array(raw))
    exploded = drugs.withColumn("normalized", normalized_name(raw)).withColumn(
        "text", explode(variants)
    )
    flags = {
        "raw_count": text == raw,
        "normalized_count": (text == normalized) & (text != ""),
    }
    deduped = exploded.groupBy("report_id", "text").agg(
        *[bool_or(flag).alias(name) for name, flag in flags.items()]
    )
    return deduped.groupBy("report_id").agg(
        *[count_if(name).alias(name) for name in flags]
    )


def drug_spelling_groups(
    spark: SparkSession, data_dir: str, *, min_length: int = 8
) -> DataFrame:
    """Cluster drug names transitively linked by an edit distance of 1 under their most frequent spelling.

    The result needs manual review, since different drugs can also be one edit apart. Names shorter than
    `min_length` are never linked.
    """
    counts = (
        extract_drug_items(read_table(spark, data_dir, "drugs"))
        .groupBy("drug")
        .agg(count("*").alias("row_count"))
    )
    return cluster_spellings(counts, "drug", min_length)


def drug_ingredient_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw drug name to its active ingredients, one row per ingredient, with the resolution method.

    Strips lot numbers, strengths, dosage forms and salts, splits combination products, replaces brand names with
    their ingredients and corrects obvious typos. Join the result to `drugs` on `drug_name`.
    """
    return map_ingredients(read_table(spark, data_dir, "drugs"))


def watchlist_misses(
    spark: SparkSession, data_dir: str, *, watchlist: Sequence[str] = WATCHLIST
) -> DataFrame:
    """Find drug names that resolve to a watchlist ingredient but do not contain its watchlist term.

    The high-risk flag matches on the raw name, so a typo, an accent or a brand-only name causes a false negative.
    """
    mapping = map_ingredients(read_table(spark, data_dir, "drugs"))
    matches = find_watchlist_matches(mapping, col("ingredient"), watchlist).withColumn(
        "term", explode("terms")
    )
    false_negatives = matches.filter(~upper("drug_name").contains(col("term")))
    return false_negatives.select(
        "term", "drug_name", "ingredient", "resolution", "row_count"
    )
