"""Predefined corpus jobs. Each takes (spark, data_dir) and runs one operator over a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.decontamination import find_benchmark_matches
from panelcast.llm.embeddings import embedding_components
from panelcast.llm.language import LanguageModel, identify_languages
from panelcast.llm.licenses import scan_licenses
from panelcast.llm.packing import pack_documents
from panelcast.llm.repeats import find_duplicate_spans
from panelcast.llm.sharding import plan_shards
from panelcast.llm.simhash import simhash_components
from panelcast.llm.token_counts import length_histogram, length_report
from panelcast.llm.toxicity import ToxicityModel, score_toxicity
from panelcast.sources.tables import table_path

TOXIC_SCORE = 0.7
N_SHARDS = 8


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the license phrases and labels found in each document."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report each one's best match by coverage."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    best_match = F.get("matches", 0)
    return find_benchmark_matches(docs, items).select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        best_match["item_id"].alias("best_item"),
        F.coalesce(best_match["coverage"], F.lit(0.0)).alias("coverage"),
        F.coalesce(best_match["n_words"], F.lit(0))
        .cast("long")
        .alias("n_matched_words"),
        F.coalesce(best_match["n_changed"], F.lit(0))
        .cast("long")
        .alias("n_changed_slots"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and worst sentence, holding out a third of labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(1, of=3)
    false_negative_cost = TOXIC_SCORE / (1 - TOXIC_SCORE)
    model = ToxicityModel.fit(
        docs, labels.filter(~held_out), miss_cost=false_negative_cost
    )
    by_score = F.expr(
        "transform(offending, one -> struct(one.score AS score, one.text AS text))"
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        F.size("offending").cast("long").alias("n_offending"),
        F.array_max(by_score)["text"].alias("worst_sentence"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    return identify_languages(docs, LanguageModel.fit(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
        F.array_join("mixture.lang", ",").alias("languages"),
        F.get("mixture.share", 0).alias("main_share"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each chunk."""
    return with_chunk_checksums(
        pack_documents(read_corpus_table(spark, data_dir, "documents"))
    )


def kd_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of roughly equal byte size."""
    manifest = plan_shards(read_corpus_table(spark, data_dir, "documents"), N_SHARDS)
    return manifest.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component."""
    components = simhash_components(read_corpus_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label and its component's first id."""
    return embedding_components(read_corpus_table(spark, data_dir, "embeddings"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact token length histogram, its quantiles, and retention per context limit."""
    return length_report(
        length_histogram(read_corpus_table(spark, data_dir, "documents"))
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first, and report removals per document."""
    return find_duplicate_spans(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def with_chunk_checksums(chunks: DataFrame, *extra_cols: str) -> DataFrame:
    """Return packed chunks with a checksum of their token ids, followed by `extra_cols`."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by CRC-32 of the id string, for portability. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
