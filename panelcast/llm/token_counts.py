"""Exact corpus token statistics, computed from a single histogram of document token lengths.

The texts are tokenized once. The histogram is small, since n distinct lengths require at least
n (n - 1) / 2 tokens, and all statistics derive from its suffix sums without rescanning the texts.
"""

from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import Texts, apply_text_kernel
from panelcast.llm.tables import stored
from panelcast.llm.tokenizing import ENCODER_SLICE_BYTES, Encoder
from panelcast.operators.ordered import with_lag, with_running_totals

CONTEXT_LIMITS = tuple(2**power for power in range(7, 18))
QUANTILES = (0.0, 0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 0.999, 1.0)


def token_count(text: Column, tokenizer_file: str | None = None) -> Column:
    """Count the tokens in the full text, excluding special tokens. Null text counts as 0."""
    encoder = Encoder(tokenizer_file)

    def count_tokens(texts: Texts) -> pa.Array:
        return pa.array(encoder.lengths(texts))

    return apply_text_kernel(
        F.make_valid_utf8(text), count_tokens, "bigint", ENCODER_SLICE_BYTES
    )


def length_histogram(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Materialize a histogram with one row per token `length` of `text`, always including 0.

    `n_docs` counts the documents of that length. `docs_longer` and `tokens_longer` are suffix sums
    over all greater lengths, the smallest of which is `next_length`. Every row also includes
    `total_docs` and `total_tokens`.

    Null and empty texts have length 0, and long texts are not truncated. Documents are grouped by
    length without deduplication. Other columns are ignored. Empty input produces only the row for
    length 0, with zero counts.
    """
    lengths = docs.select(
        token_count(F.col("text"), tokenizer_file).alias("length"), F.lit(1)
    )
    counts = stored(
        lengths.union(docs.sparkSession.range(1).select("id", F.lit(0)))
        .toDF("length", "n_docs")
        .groupBy("length")
        .agg(F.sum("n_docs").alias("docs"))
        .selectExpr("length", "-length AS falling", "docs", "length * docs AS tokens")
    )
    with_next_length = stored(with_lag(counts, [], ["falling"], ["length"]))
    return stored(
        with_running_totals(
            with_next_length, [], ["falling"], ["docs", "tokens"]
        ).selectExpr(
            "length",
            "lag_length AS next_length",
            "docs AS n_docs",
            "docs_so_far - docs AS docs_longer",
            "tokens_so_far - tokens AS tokens_longer",
            "docs_total AS total_docs",
            "tokens_total AS total_tokens",
        )
    )


def truncated_totals(
    histogram: DataFrame, limits: Sequence[int] = CONTEXT_LIMITS
) -> DataFrame:
    """Return token totals after truncating documents to each context limit (output as `length`)."""
    if any(limit < 0 for limit in limits):
        raise ValueError("a context limit cannot be negative")
    exploded = histogram.withColumn(
        "limit", F.explode(F.lit(list(limits)).cast("array<bigint>"))
    )
    matched = exploded.filter(
        "length <= limit AND (next_length IS NULL OR limit < next_length)"
    )
    return matched.select(*_truncation_metrics(F.col("limit")))


def length_quantiles(
    histogram: DataFrame, quantiles: Sequence[float] = QUANTILES
) -> DataFrame:
    """Return the nearest-rank document `length` for each quantile (output as `share`)."""
    if any(not 0 <= q <= 1 for q in quantiles):
        raise ValueError("a share must be from 0 to 1")
    decimal_quantiles = F.lit([Decimal(str(q)) for q in quantiles]).cast(
        "array<decimal(13, 12)>"
    )
    rank = F.greatest(F.ceil(F.col("share") * F.col("total_docs")), F.lit(1))
    cumulative_docs = F.col("total_docs") - F.col("docs_longer")
    return (
        histogram.withColumn("share", F.explode(decimal_quantiles))
        .filter(rank.between(cumulative_docs - F.col("n_docs") + 1, cumulative_docs))
        .select(F.col("share").cast("double"), *_truncation_metrics(F.col("length")))
    )


def length_report(
    histogram: DataFrame,
    limits: Sequence[int] = CONTEXT_LIMITS,
    quantiles: Sequence[float] = QUANTILES,
) -> DataFrame:
    """Report metrics for each observed length, context limit and quantile, tagged by `kind`."""
    observed = histogram.filter("n_docs > 0").select(
        *_truncation_metrics(F.col("length"))
    )
    truncated = truncated_totals(histogram, limits)
    null_share = F.lit(None).cast("double").alias("share")
    return (
        observed.select(F.lit("length").alias("kind"), null_share, "*")
        .union(truncated.select(F.lit("limit"), null_share, "*"))
        .union(length_quantiles(histogram, quantiles).select(F.lit("quantile"), "*"))
    )


def _truncation_metrics(limit: Column) -> list[Column | str]:
    """Build the metric columns to select from the row with the largest `length` <= `limit`."""
    dropped_tokens = F.col("tokens_longer") - limit * F.col("docs_longer")
    return [
        limit.alias("length"),
        F.when(limit == F.col("length"), F.col("n_docs")).otherwise(0).alias("n_docs"),
        "docs_longer",
        (F.col("total_tokens") - dropped_tokens).alias("truncated_tokens"),
        "total_docs",
        "total_tokens",
    ]
