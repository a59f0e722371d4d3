"""Turn raw documents into training tokens: filter toxic text, deduplicate, mix sources and tokenize.

Null and empty texts are treated as non-toxic and as duplicates of each other; source mixing drops them because they
have no words. No stage truncates long texts. Deduplication keeps one row with the largest ``doc_id`` per group, even
when rows are identical. A null ID or source is treated as a regular value. Extra columns pass through unchanged,
regardless of name, until the last stage drops them. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from claimtally.llm import bpe, jobs
from claimtally.llm.batches import prepare_for_udf
from claimtally.llm.exact_dedup import drop_exact_copies
from claimtally.llm.mixing import apply_mix
from claimtally.llm.near_dedup import drop_near_duplicates
from claimtally.llm.tables import read_corpus_table
from claimtally.llm.toxicity import drop_toxic
from claimtally.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(
        prepare_for_udf(docs), jobs.train_production_toxicity_model(spark, sf_dir)
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of the word count."""
    return apply_mix(docs, jobs.plan_production_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``source``, ``n_tokens``, token ``ids`` and a round-trip check flag."""
    tokens_col = bpe.encode_checked("text", jobs.load_production_tokenizer(spark))
    encoded = prepare_for_udf(docs).select(
        "doc_id", "source", tokens_col.alias("tokens")
    )
    return encoded.select(
        "doc_id",
        "source",
        size("tokens.ids").cast("long").alias("n_tokens"),
        "tokens.*",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), bulky_rows=True)
    return docs
