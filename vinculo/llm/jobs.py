"""Jobs that run the corpus operators with production settings on a folder of Parquet tables.

``documents``      doc_id, text, source, and any other columns
``labels``         doc_id, toxic (0 or 1), for a subset of the documents
``benchmark``      item_id, text: evaluation items that must be excluded from training
``conversations``  conv_id, turn, role, and either text or typed parts
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, size

from vinculo.llm import (
    chat,
    decontamination,
    exact_dedup,
    fingerprints,
    line_dedup,
    lm_scoring,
    mixing,
    near_duplicates,
    periodic_runs,
    pii,
    prefix_trie,
    sharding,
    toxicity,
)
from vinculo.runtime.scratch import scratch_folder

SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)
SECRET_CONFIG_KEY = "spark.vinculo.surrogateSecret"

_TRIAL_SECRET = "for trial runs only"

# DuckDB SQL equivalent of ``exact_duplicate_groups``, assuming unique ids.
EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Flag a deterministic third of the documents as the holdout set for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_toxicity_model(
    spark: SparkSession, data_dir: str
) -> toxicity.FactorizationMachine:
    """Train the toxicity model on the ``labels`` table, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the shuffled documents to ``out_dir/shards`` and return a manifest of the contents.

    Shards are balanced by row count (``law`` is ``rows``). This gives no placement guarantee when
    a shard is added, so ``grown_shard`` is null.
    """
    sharded = sharding.shuffle_into_shards(
        read_table(spark, data_dir, "documents"), SHARDS
    )
    written = sharding.write_shards(
        sharded, f"{out_dir or scratch_folder(spark, 'outputs')}/shards"
    )
    content = coalesce("text", lit("")).cast("binary")
    return written.select(
        "doc_id",
        (length(content) + sharding.ROW_OVERHEAD_BYTES).cast("bigint").alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and its benchmark matches with their positions.

    Very short items such as "yes" are reported as ``trivial`` and do not set the flag on their own.
    """
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.mark_leaks(docs, benchmark).select(
        "doc_id",
        decontamination.is_contaminated().alias("contaminated"),
        size("leaks").alias("n_leaks"),
        "leaks",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 on three-word shingles."""
    method = near_duplicates.MinHash(shingle_words=3, threshold=0.85)
    return near_duplicates.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), method
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each row for a corpus-sized mix of up to 3 epochs.

    Duplicate rows each get their own result row and are sampled equally often.
    """
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    columns = ("doc_id", "size", "source_size", "target", "taken", "source", "times")
    return mixing.expand_plan_rows(plan).select(*columns)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with its loss spans and attachments."""
    messages = read_table(spark, data_dir, "conversations")
    if "parts" not in messages.columns:
        messages = messages.withColumn("parts", chat.text_to_parts(col("text")))
    return chat.format_conversations(messages)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model of the corpus."""
    return lm_scoring.score_documents(read_table(spark, data_dir, "documents"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each text with surrogates keyed by ``spark.vinculo.surrogateSecret``."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        warnings.warn(
            f"{SECRET_CONFIG_KEY} is not set; stand-ins can be traced back",
            stacklevel=2,
        )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymized = pii.pseudonymize(docs, secret or _TRIAL_SECRET)
    return pseudonymized.withColumn("n_replaced", size("replacements"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's winnowed hashes and their positions."""
    docs = read_table(spark, data_dir, "documents")
    return fingerprints.fingerprint_documents(docs).select("doc_id", "fingerprint.*")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove later occurrences of repeated runs of lines and report their positions."""
    docs = read_table(spark, data_dir, "documents")
    return line_dedup.remove_repeated_lines(docs.select("doc_id", "text"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, marking the largest id in each group as kept."""
    return exact_dedup.exact_duplicate_groups(read_table(spark, data_dir, "documents"))


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix with its members and the savings from sharing it."""
    return prefix_trie.build_prefix_trie(read_table(spark, data_dir, "conversations"))


def documents_without_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each text's periodic runs to a single period and report their positions."""
    marked = periodic_runs.mark_periodic_runs(read_table(spark, data_dir, "documents"))
    return marked.select(
        "doc_id", col("collapsed").alias("text"), "runs", "n_dropped_words"
    )
