"""Corpus jobs over a data directory. Each runs one operator on a full table and returns a compact summary."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    size,
)

from casesift.execution import materialize, new_scratch_path
from casesift.llm import fingerprints, warc
from casesift.llm.jaccard import JaccardJoin
from casesift.llm.license_rules import BASE_PHRASE_RULES, RULES
from casesift.llm.licenses import scan_licenses
from casesift.llm.mixing import mix_sources
from casesift.llm.packing import assemble_sequences, pack_documents
from casesift.llm.quality import fit_quality_model
from casesift.llm.quality_labels import (
    is_held_out,
    compute_document_statistics,
    read_training_labels,
)
from casesift.llm.search import quantize, top_inner_products
from casesift.llm.sharding import assign_shards, write_shards
from casesift.llm.tables import read_corpus_table, tokenizer_file
from casesift.llm.token_counts import count_tokens, read_piece_scores
from casesift.sources.tables import write_table

QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (1.0, 2.0, 3.0)
PACKING_TOKENIZER, END_ID = "word_bpe_49k.json", 1


def deduplicated_archives(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_bytes: int = 0,
) -> DataFrame:
    """Write `pages` as WARC files with deduplicated payloads, then read them back and list the records.

    Returns each page's full payload size and digest, its record type and, for revisit records, the referenced page.
    """
    warc_dir = f"{output_dir or new_scratch_path(spark, 'crawl')}/warc"
    warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), warc_dir, min_bytes=min_bytes
    )
    payload_size = length("payload").cast("long").alias("payload_bytes")
    records = warc.read_archives(spark, warc_dir).select(
        "page_id", payload_size, "payload_digest", "record_type"
    )
    return warc.resolve_revisits(records, "payload_bytes")


def unigram_token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer: str = "piece_bpe_32k.model"
) -> DataFrame:
    """Count pre-tokens and tokens per document using a unigram model over a SentencePiece vocabulary."""
    documents = read_corpus_table(spark, data_dir, "documents")
    token_counts = count_tokens(documents, read_piece_scores(tokenizer_file(tokenizer)))
    return token_counts.select("doc_id", "n_pre_tokens", "n_tokens")


def paragraph_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's order-independent paragraph fingerprint and its short digest."""
    fingerprint_col = fingerprints.fingerprint(col("text"))
    columns = fingerprint_col.alias("fingerprint"), fingerprints.fingerprint_digest(
        fingerprint_col
    ).alias("fingerprint_key")
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", *columns)


def shuffled_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    shards: int = 24,
    seed: int = 0,
) -> DataFrame:
    """Shuffle documents into shards of equal row count and return a manifest. Write the shards if `output_dir` is set.

    `size` is the stored record size (the text plus an eight-byte id), and `text_crc32` is a checksum for readers.
    `law` is always `rows`. Changing the shard count reassigns most rows, so `grown_shard` is always null.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    text_bytes = coalesce("text", lit("")).cast("binary")
    record_cols = (
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    if output_dir:
        sharded = assign_shards(documents, shards, seed=seed)
        write_shards(sharded, f"{output_dir}/shards")
        manifest = sharded.select(*record_cols, "shard", "slot")
    else:
        manifest = assign_shards(
            materialize(documents.select(*record_cols)), shards, seed=seed
        )
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for licence statements.

    `n_base`, `first_word`, `last_word` and `base_labels` give the count, first and last start offsets, and labels of
    base phrase matches, including suppressed ones. `labels` adds the licences of all unsuppressed detections, and
    `score` is the highest confidence among those detections.
    """
    scanned = scan_licenses(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_matches = F.filter(
        "detections",
        lambda match: match.rule.isin(
            [RULES.index(rule) for rule in BASE_PHRASE_RULES]
        ),
    )

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches.start).cast("long").alias("first_word"),
        array_max(base_matches.start).cast("long").alias("last_word"),
        format_labels(base_matches.label).alias("base_labels"),
        format_labels(concat(base_matches.label, "licenses")).alias("labels"),
        col("confidence").alias("score"),
    )


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Mix sources according to target weights and return the number of words sampled from each document.

    Weights are assigned cyclically to sources in name order. The schedule is written to `output_dir` if it is set.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    mixture = mix_sources(
        documents, weights, share=share, max_epochs=max_epochs, seed=seed
    )
    if output_dir:
        write_table(mixture.spans, output_dir, "schedule")
    return mixture.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )


def quality_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Train a quality model on `labels` and score every document. A fixed 20% of ids is held out from training."""
    documents = materialize(
        compute_document_statistics(read_corpus_table(spark, data_dir, "documents"))
    )
    model = fit_quality_model(
        documents.join(read_training_labels(spark, data_dir), "doc_id")
    )
    score = model.probability(col("statistics"))
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, *, width: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their word shingles, with no false negatives."""
    return JaccardJoin(
        read_corpus_table(spark, data_dir, "documents"), width, threshold
    ).components()


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    query_every: int = 50,
    scale: float = 256.0,
) -> DataFrame:
    """Find the exact top-k neighbours by inner product for each embedding whose id is a multiple of `query_every`.

    Self-matches are excluded. Vectors are first multiplied by `scale` and floored, so scores and ties are exact.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), scale).alias("vector")
    )
    return top_inner_products(
        vectors, vectors.filter(col("vec_id") % query_every == 0), k
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer: str = PACKING_TOKENIZER,
    end_id: int = END_ID,
    capacity: int = 2048,
) -> DataFrame:
    """Pack documents into token sequences and list the chunks. Write the padded sequences if `output_dir` is set."""
    documents = read_corpus_table(spark, data_dir, "documents")
    chunks = pack_documents(
        documents, tokenizer_file(tokenizer), end_id=end_id, capacity=capacity
    )
    if output_dir:
        chunks = materialize(chunks)
        write_table(assemble_sequences(chunks, capacity), output_dir, "sequences")
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")
