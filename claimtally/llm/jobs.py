"""Jobs that run the corpus operators on a data directory with production settings."""

import hashlib
import os
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from claimtally.errors import ConfigurationError
from claimtally.llm import bpe, lm_scoring, mixing, pii, toxicity, toxicity_training
from claimtally.llm.batches import prepare_for_udf, limit_arrow_batch_size
from claimtally.llm.exact_dedup import mark_exact_copies
from claimtally.llm.licenses import scan_licenses
from claimtally.llm.near_dedup import mark_near_duplicates
from claimtally.llm.tables import read_corpus_table
from claimtally.llm.url_filter import classify_urls, build_rule_table
from claimtally.llm.vector_search import quantize, top_inner_products
from claimtally.operators.sizing import repartition_if_small

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Verdict, host and path of each URL rule.
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

# Source weights (ordered by source name), mix size relative to the corpus, and maximum epochs per document.
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_for_udf(read_corpus_table(spark, data_dir, "documents"))


def load_production_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.Tokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir``, or the ``TOKENIZER_DIR`` environment variable."""
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise ConfigurationError(
            f"set TOKENIZER_DIR to the folder that holds {RANK_FILE}"
        )
    return bpe.broadcast_tokenizer(
        spark, bpe.read_ranks(os.path.join(resolved_dir, RANK_FILE))
    )


def plan_production_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan the source mix for ``docs`` using the production weights and budget."""
    word_counts = mixing.word_counts(docs)
    return mixing.plan_mix(
        word_counts,
        mixing.assign_cyclic_weights(word_counts, SOURCE_WEIGHTS),
        BUDGET_SHARE,
        MAX_EPOCHS,
    )


def held_out() -> Column:
    """Return whether a document is in the one-third holdout set used to evaluate the toxicity model."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def train_production_toxicity_model(
    spark: SparkSession, data_dir: str
) -> toxicity.ToxicityModel | None:
    """Train the toxicity model on the labels outside the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    return toxicity_training.train(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
  SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
  FROM embeddings
  WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), pairs AS (
  SELECT q.vec_id AS query_id, d.vec_id, list_inner_product(q.vector, d.vector)::BIGINT AS score
  FROM vectors q JOIN vectors d ON q.vec_id % 50 = 0 AND q.vec_id <> d.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM pairs
QUALIFY rank <= 5
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 inner product neighbours of every 50th embedding, quantized to steps of 1/256."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's matched licenses, their minimum containment score and their starting word offsets."""
    scanned = scan_licenses(
        repartition_if_small(read_corpus_table(spark, data_dir, "documents"))
    )
    return scanned.select(
        "doc_id",
        size("matches").cast("long").alias("n_licenses"),
        array_join("matches.license", ",").alias("licenses"),
        array_min("matches.containment").alias("least_containment"),
        array_join(col("matches.first_word").cast("array<string>"), ",").alias(
            "first_words"
        ),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 digests of the IDs and decoded bytes."""

    @arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.to_numpy().astype("<i4", copy=False)
        return pa.array(
            [
                hashlib.sha256(ids[a:b]).hexdigest()
                for a, b in pairwise(id_lists.offsets.to_pylist())
            ]
        )

    tokenizer = load_production_tokenizer(spark, tokenizer_dir)
    encoded = _read_documents(spark, data_dir).select(
        "doc_id", bpe.encode("text", tokenizer).alias("ids")
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        hash_token_ids("ids").alias("ids_sha256"),
        sha2(bpe.decode("ids", tokenizer), 256).alias("decoded_sha256"),
    )


EXACT_DEDUP_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical document ID and exact-duplicate group size for each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    hashed_docs = docs.select(
        "doc_id", "text", sha2(coalesce("text", lit("")), 256).alias("text_sha256")
    )
    return mark_exact_copies(hashed_docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


URL_RULES_SQL = r"""
WITH rules(verdict, host, path) AS (
  VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
         ('allow', 'org', '/fr/')
), urls AS (
  SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
         translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
  FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, r.verdict AS rule_verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest matching URL rule, falling back to keywords in the URL."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    classified = classify_urls(pages, build_rule_table(spark, URL_RULES))
    return classified.withColumn("terms", array_join("terms", ",")).drop("url")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster ID (the canonical document's ID) and cluster size."""
    marked = mark_near_duplicates(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return marked.select(
        "doc_id",
        col("keep_id").alias("class_id"),
        col("group_size").alias("class_size"),
        "kept",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's source target and the number of words it contributes to the mix."""
    return mixing.compute_document_usage(
        plan_production_mix(read_corpus_table(spark, data_dir, "documents"))
    )


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a span digest for the base PII kinds."""
    detected = _read_documents(spark, data_dir).select(
        "doc_id", pii.find_spans("text").alias("found")
    )
    base_spans = F.filter("found", lambda span: span["base"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detected.select(
        "doc_id",
        *map(count_spans, pii.BASE_KINDS),
        sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(col("found")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    model = train_production_toxicity_model(spark, data_dir)
    docs = _read_documents(spark, data_dir)
    scored = docs.select(
        "doc_id",
        held_out().alias("held_out"),
        toxicity.score("text", model).alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def pseudo_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by how well a model trained on the full corpus predicts each word from its context."""
    docs = limit_arrow_batch_size(read_corpus_table(spark, data_dir, "documents"))
    return lm_scoring.score(docs, lm_scoring.train(docs))
