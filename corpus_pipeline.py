"""Build a shuffled, tokenised training corpus from raw documents.

Quality filtering runs first, so later stages process less data and a low-quality document is never
the one retained from a group of duplicates. Exact deduplication precedes the more expensive
near-deduplication. Mixing follows both because it intentionally upsamples documents. Tokenisation
runs last because training reads only the tokens.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables, and
all but the last preserve the columns of `docs`. Null text is treated as empty, text is never
truncated, extra columns pass through regardless of name, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, struct

from fieldtally.llm import bpe
from fieldtally.llm.exact_dedup import drop_exact_duplicates
from fieldtally.llm.mixing import mix_sources
from fieldtally.llm.near_dedup import drop_near_duplicates
from fieldtally.llm.plans import (
    MIX_OPTIONS,
    SITE_COLUMNS,
    load_multilingual_vocabulary,
    read_corpus_table,
)
from fieldtally.llm.quality import drop_low_quality
from fieldtally.session import build_session
from fieldtally.sources.files import make_unique_path
from fieldtally.sources.scratch import get_checkpoint_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as more likely low quality than high quality.

    Ties are kept, so nothing is dropped when there are no labels. A null source or language is
    treated as a separate site, and duplicate rows get the same classification.
    """
    return drop_low_quality(
        docs, read_corpus_table(spark, sf_dir, "labels"), **SITE_COLUMNS
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, and shuffle them.

    Upsampled rows keep their id. Null is treated as a regular source, and duplicate rows are
    sampled equally often.
    """
    packed_df = docs.select(
        struct("*").alias("document"), "doc_id", "source", MIX_OPTIONS["size_col"]
    )
    return mix_sources(packed_df, **MIX_OPTIONS).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`, verifying that the encoding round-trips.

    Duplicate rows are kept, and existing columns with either name are overwritten.
    """
    encoded_df = bpe.encode(docs, load_multilingual_vocabulary(), verify=True)
    return encoded_df.withColumn("n_tokens", array_size("token_ids").cast("long")).drop(
        "text"
    )


PIPELINE_STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on `documents`, with each stage reading the previous one's Parquet output.

    Stage outputs are written under `output_dir` and must not already exist. The default is a new
    directory under the shared checkpoint directory. Outputs are retained so that the rows removed
    by each stage can be inspected.
    """
    output_dir = output_dir or make_unique_path(get_checkpoint_dir(spark), "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the table of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
