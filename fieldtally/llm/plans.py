"""Named queries over a folder of corpus tables, and their configuration.

Each query only passes tables to an operator and formats the output. The tables are `documents`,
`labels`, `pages` and `embeddings`, each a Parquet file or folder named `<table>.parquet`.
"""

from __future__ import annotations

import os
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    floor,
    sha2,
    transform,
    when,
)

from fieldtally.llm import bpe
from fieldtally.llm.exact_dedup import mark_exact_duplicates
from fieldtally.llm.language import fit_language_model, identify_languages
from fieldtally.llm.mixing import mix_sources
from fieldtally.llm.near_dedup import mark_near_duplicates
from fieldtally.llm.neighbours import find_nearest_neighbours
from fieldtally.llm.quality import score_quality
from fieldtally.llm.secret_scan import BASE_RULES, scan_for_secrets
from fieldtally.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules
from fieldtally.sources.files import own_subfolder
from fieldtally.sources.scratch import get_checkpoint_dir

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Documents have no URL, so use source and language as proxies for host and path.
SITE_COLUMNS = {"host_col": "source", "path_col": "lang"}

# Each source's share of output characters is proportional to the square root of its input share.
MIX_OPTIONS = {
    "exponent": 0.5,
    "epochs": 1.0,
    "size_col": "text",
    "key": ("doc_id", "text"),
}

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

VECTOR_SCALE = 1_024
QUERY_STRIDE = 100
FOLDS, HELD_OUT_FOLD = 4, 2


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table with all its columns."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the BPE vocabulary from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return bpe.read_vocabulary(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{RANK_FILE}"
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with base-rule counts and a digest."""
    with own_subfolder(spark, get_checkpoint_dir(spark), "ledger") as ledger_dir:
        scanned = scan_for_secrets(
            read_corpus_table(spark, folder, "documents"), ledger_dir
        )

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end))
        return array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scanned.select(
        "doc_id",
        *(
            array_size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        "blob_sha256",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one kept among its exact duplicates, ignoring whitespace."""
    return mark_exact_duplicates(read_corpus_table(spark, folder, "documents"))


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""

    @arrow_udf("string")
    def hash_token_ids(token_ids: pa.Array) -> pa.Array:
        packed = (ids.values.to_numpy().astype("<u4") for ids in token_ids)
        return pa.array([sha256(ids).hexdigest() for ids in packed])

    vocabulary = load_multilingual_vocabulary(tokenizer_dir)
    encoded = bpe.encode(read_corpus_table(spark, folder, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        array_size("token_ids").cast("long").alias("n_tokens"),
        hash_token_ids("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return a shuffled corpus of about the same size, with small sources upsampled."""
    return mix_sources(read_corpus_table(spark, folder, "documents"), **MIX_OPTIONS)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return mark_near_duplicates(read_corpus_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Mark each page as allowed or blocked by the rule matching its URL or an alias."""
    return apply_url_rules(read_corpus_table(spark, folder, "pages"), URL_RULES)


def top_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by inner product of quantised vectors."""

    def quantise(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < float("inf"), floor(value * VECTOR_SCALE))

    embeddings = read_corpus_table(spark, folder, "embeddings")
    data = embeddings.select("vec_id", transform("embedding", quantise).alias("vector"))
    return find_nearest_neighbours(
        data.filter(col("vec_id") % QUERY_STRIDE == 0), data, k=10
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality probability, based on text and site, and its `kept` flag."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    return score_quality(docs, labels, **SITE_COLUMNS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding a quarter out of training for evaluation."""
    held_out = crc32(col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    docs = read_corpus_table(spark, folder, "documents").withColumn(
        "held_out", held_out
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
