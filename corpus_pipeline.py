"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains `documents` and `benchmark`. All but
the last preserve the input schema. See the operators' docstrings for how nulls, empty texts and
duplicate rows are handled; every stage accepts an empty DataFrame.

Running `spark-submit corpus_pipeline.py CORPUS OUTPUT` also writes the padded sequences.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm.decontamination import drop_contaminated
from panelcast.llm.language import LanguageModel, filter_by_language_score
from panelcast.llm.packing import assemble_sequences, pack_documents
from panelcast.llm.queries import with_chunk_checksums, read_corpus_table
from panelcast.llm.repeats import remove_duplicate_spans
from panelcast.llm.runs import CheckpointStore, corpus_sizes
from panelcast.llm.simhash import drop_near_duplicates
from panelcast.runtime import new_temp_path

SEQUENCE_TOKENS = 1_024


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no dominant language among those labelled in the corpus."""
    return filter_by_language_score(docs, LanguageModel.fit(docs))


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def suffix_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate spans of 100 bytes or more, keeping the first occurrence."""
    return remove_duplicate_spans(docs, window=100)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with substituted values."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences: one row per chunk, with its token `ids`."""
    return with_chunk_checksums(pack_documents(docs, capacity=SEQUENCE_TOKENS), "ids")


STAGES = [
    ("language_id", language_id),
    ("simhash_dedup", simhash_dedup),
    ("suffix_dedup", suffix_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`, writing each result as Parquet to shared temp storage."""
    _, tables = _run_stages(spark, sf_dir, new_temp_path(spark))
    return tables[STAGES[-1][0]]


def prepare_corpus(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Write each stage's result, the padded `sequences` and a `sizes` table to `output`.

    Returns `sizes`: document and byte counts for the input and after each filtering stage.
    An interrupted run resumes after the last completed table.
    """
    checkpoints, tables = _run_stages(spark, sf_dir, output)
    _, chunks = tables.popitem()
    checkpoints.table("sequences", partial(assemble_sequences, chunks, SEQUENCE_TOKENS))
    return checkpoints.table("sizes", partial(corpus_sizes, tables))


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder, or that of a stopped run on the same files"
    )
    options = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    prepare_corpus(spark, options.corpus, options.output).orderBy("step").show(
        truncate=False
    )


def _run_stages(
    spark: SparkSession, sf_dir: str, output: str
) -> tuple[CheckpointStore, dict[str, DataFrame]]:
    inputs = {
        name: read_corpus_table(spark, sf_dir, name)
        for name in ("documents", "benchmark")
    }
    checkpoints = CheckpointStore(spark, output, inputs)
    docs = inputs["documents"]
    tables = {"input": docs}
    for step, (name, stage) in enumerate(STAGES, start=1):
        docs = tables[name] = checkpoints.table(
            f"{step}-{name}", partial(stage, spark, docs, sf_dir)
        )
    return checkpoints, tables


if __name__ == "__main__":
    main()
