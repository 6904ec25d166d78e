"""Resolve product names to active ingredients using only the reports, with no external dictionary.

Normalization rules reduce a name to its substances. The rest is inferred from frequencies across the whole table. For
ambiguous names such as 'ONE (OTHER)' and 'ONE: OTHER', the part that occurs on its own more often is treated as the
substance, and bracket contents are then used to resolve the same brand where it appears without brackets. Rare
misspellings are corrected to a trusted spelling.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    length,
    lit,
    overlay,
    regexp_replace,
    replace,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from casesift.execution import materialize, get_parallelism
from casesift.frames import lookup_join
from casesift.functions.drug_names import (
    normalize_annotation,
    parse_products,
    normalize_drug_name,
    strip_lot_number,
)
from casesift.functions.text import normalize_watchlist
from casesift.vocabulary import WATCHLIST

# A spelling is trusted if it appears in at least this many name variants (differing in dose, dosage form or case).
MIN_ATTESTED_FORMS = 3

# A typo is corrected only to a spelling at least this many times as frequent. Short names are too similar to correct.
DOMINANCE_RATIO = 3
MIN_CORRECTABLE_LENGTH = 5


def map_ingredients(
    drugs: DataFrame, substances: Iterable[str] = WATCHLIST
) -> DataFrame:
    """Return one row per distinct `drug_name` and `ingredient`, with the name's `row_count` and the `resolution`.

    The resolution is 'as_written', 'cleaned' (by rules), 'brand', 'respelled', or 'unresolved' with a null ingredient
    if the name is empty after cleaning. The known `substances` are never treated as brands, however rare they are.
    """
    names = (
        drugs.filter(col("drug_name").isNotNull())
        .groupBy("drug_name")
        .agg(count("*").alias("row_count"))
    )
    # Lot numbers make name cardinality grow with data volume, so strip them before any further processing.
    names = materialize(names.withColumn("form", strip_lot_number(col("drug_name"))))
    variants = (
        names.groupBy("form")
        .agg(F.sum("row_count").alias("rows"))
        .repartition(get_parallelism(drugs.sparkSession))
    )
    products = materialize(
        _select_best_parses(variants).select(
            "form", "rows", inline(parse_products(col("skeleton")))
        )
    )

    product_substances = materialize(
        _expand_brands(products, normalize_watchlist(substances))
    )
    corrected = lookup_join(
        product_substances, _resolve_canonical_spellings(product_substances), "letters"
    )
    resolved = corrected.groupBy("form", "ingredient").agg(
        F.max("from_brand").alias("from_brand"),
        F.min(col("substance") != col("ingredient")).alias("respelled"),
    )
    resolution = (
        when(col("ingredient").isNull(), "unresolved")
        .when(col("respelled"), "respelled")
        .when(col("from_brand"), "brand")
        .when(col("ingredient") == col("drug_name"), "as_written")
        .otherwise("cleaned")
    )
    mapped = names.join(materialize(resolved), "form", "left")
    return mapped.select(
        "drug_name", "ingredient", resolution.alias("resolution"), "row_count"
    )


def _select_best_parses(variants: DataFrame) -> DataFrame:
    """Add `skeleton`: the normalized main name, or its label or quoted text if the main name is empty or less frequent."""
    main, annotation = col("main"), col("aside")
    parsed = materialize(
        variants.withColumns(
            {
                "main": normalize_drug_name(col("form")),
                "aside": normalize_annotation(col("form")),
            }
        )
    )
    unannotated = parsed.filter(annotation == "")
    name_counts = materialize(unannotated.groupBy("main").agg(F.sum("rows")))
    annotated = parsed.filter(annotation != "")
    for column in ("main", "aside"):
        annotated = annotated.join(
            name_counts.toDF(column, f"{column}_uses"), column, "left"
        )
    use_annotation = (main == "") | (col("aside_uses") > zeroifnull("main_uses"))
    best_parses = annotated.select(
        "form",
        "rows",
        when(use_annotation, annotation).otherwise(main).alias("skeleton"),
    )
    return best_parses.union(unannotated.select("form", "rows", "main"))


def _expand_brands(products: DataFrame, substances: list[str]) -> DataFrame:
    """Return one row per variant and substance, expanding brands by their own bracket or else their most common mapping."""
    brackets = materialize(_classify_brackets(products, substances))
    explicit_mappings = brackets.filter("explains").select(
        "name", "rows", col("contents").alias("meaning")
    )
    # In 'SUBSTANCE (BRAND)' the bracket holds a brand. A value seen after several substances is a manufacturer or note.
    by_bracket_value = brackets.filter(size("contents") == 1).groupBy(
        col("contents")[0].alias("inner")
    )
    reverse_mappings = by_bracket_value.agg(
        F.sum("rows").alias("rows"),
        array(F.max("name")).alias("meaning"),
        ((count("*") == 1) & ~bool_or("explains")).alias("is_brand"),
    )
    mappings = explicit_mappings.union(
        reverse_mappings.filter("is_brand").drop("is_brand")
    ).filter(~col("name").isin(substances))
    brand_lookup = mappings.groupBy("name").agg(
        F.max(struct("rows", "meaning"))["meaning"].alias("usual")
    )

    enriched = lookup_join(
        products.join(brackets.drop("rows"), ["name", "contents"], "left"),
        brand_lookup,
        "name",
        "left",
    )
    brand_ingredients = when(col("explains"), col("contents")).otherwise(col("usual"))
    substance = explode(coalesce(brand_ingredients, array("name"))).alias("substance")
    expanded = enriched.select(
        "form", "rows", brand_ingredients.isNotNull().alias("from_brand"), substance
    )
    return expanded.withColumn("letters", replace("substance", lit(" "), lit("")))


def _classify_brackets(products: DataFrame, substances: list[str]) -> DataFrame:
    """Sum `rows` per `name` and bracket `contents`, and set `explains` if the bracket lists the name's ingredients.

    A bracket qualifies if one part occurs standalone at least as often as the name, or if it has multiple parts that
    all occur standalone.
    """
    standalone_counts = materialize(
        products.filter(col("contents").isNull()).groupBy("name").agg(F.sum("rows"))
    )
    pairs = (
        products.dropna(subset="contents")
        .groupBy("name", "contents")
        .agg(F.sum("rows").alias("rows"))
    )
    parts = pairs.withColumn("part", explode("contents"))
    for column in ("name", "part"):
        parts = parts.join(
            standalone_counts.toDF(column, f"{column}_alone"), column, "left"
        ).fillna(0, [f"{column}_alone"])
    is_ingredient = col("part").isin(substances) | (
        col("part_alone") >= col("name_alone")
    )
    is_combination = (count("*") > 1) & (F.min("part_alone") > 0)
    is_self_reference = array_contains("contents", col("name"))
    lists_ingredients = (
        (bool_or(is_ingredient) | is_combination)
        & ~col("name").isin(substances)
        & ~is_self_reference
    )
    return parts.groupBy("name", "contents", "rows").agg(
        lists_ingredients.alias("explains")
    )


def _resolve_canonical_spellings(product_substances: DataFrame) -> DataFrame:
    """Map each `letters` value (a substance name without spaces) to its canonical `ingredient`.

    Spellings that differ only in spaces map to the most frequent one. An untrusted spelling is corrected to the most
    frequent trusted spelling within one insertion or deletion, ignoring plural or foreign suffixes. *Substitutions* are
    never corrected, because distinct look-alike drugs tend to differ that way; nor are digits or standalone letters.
    """
    spellings = product_substances.groupBy("letters", "substance").agg(
        F.sum("rows").alias("rows"), count("*").alias("forms")
    )
    vocabulary = materialize(
        spellings.groupBy("letters").agg(
            F.max(struct("rows", "substance"))["substance"].alias("spelling"),
            F.sum("rows").alias("rows"),
            (F.sum("forms") >= MIN_ATTESTED_FORMS).alias("attested"),
        )
    )
    letters = col("letters")
    has_standalone_letter = col("spelling").rlike(r"(?:\A| )\p{L}(?:\z| )")
    correctable = vocabulary.filter(
        (length(letters) >= MIN_CORRECTABLE_LENGTH) & ~has_standalone_letter
    )

    # The join key records which side had a letter deleted, so deletions on both sides cannot match as a substitution.
    trusted_keys = correctable.filter("attested").select(
        "spelling", "rows", inline(_keys(letters, "attested", "slip"))
    )
    targets = trusted_keys.groupBy("rest", "shortened").agg(
        F.max(struct("rows", "spelling")).alias("target")
    )
    stems = array_distinct(
        array(
            letters, *[regexp_replace(letters, suffix, "") for suffix in ("S$", "ES?$")]
        )
    )
    typo_candidates = correctable.filter(~col("attested")).select(
        "letters", explode(stems).alias("stem")
    )
    typo_keys = typo_candidates.select(
        "letters", inline(_keys(col("stem"), "slip", "attested"))
    )
    best_matches = (
        typo_keys.join(targets, ["rest", "shortened"])
        .groupBy("letters")
        .agg(F.max("target").alias("target"))
    )

    should_correct = col("target.rows") >= DOMINANCE_RATIO * col("rows")
    ingredient = when(should_correct, col("target.spelling")).otherwise(col("spelling"))
    return vocabulary.join(best_matches, "letters", "left").select(
        "letters", ingredient.alias("ingredient")
    )


def _keys(word: Column, own_side: str, other_side: str) -> Column:
    """Build join keys that match `word` to words on the other side within one letter insertion or deletion."""

    def build_key(text: Column, deletion_side: str) -> Column:
        return struct(
            xxhash64(text).alias("rest"), lit(deletion_side).alias("shortened")
        )

    letter_positions = F.filter(
        sequence(lit(1), length(word)),
        lambda pos: word.substr(pos, lit(1)).rlike(r"\p{L}"),
    )
    deletions = transform(
        letter_positions,
        lambda pos: build_key(overlay(word, lit(""), pos, 1), own_side),
    )
    return concat(
        array(build_key(word, "neither"), build_key(word, other_side)), deletions
    )
