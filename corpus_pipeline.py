"""Convert raw documents to token ids: quality filtering, exact and near deduplication, source mixing, tokenization.

Every stage takes ``(spark, docs, sf_dir)``. Its output is written as Parquet to the checkpoint directory and
read back as the next stage's ``docs``. All stages except the last preserve their input columns. Each stage
processes full texts of any length and returns an empty result for empty input.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangeledger.checkpoints import scratch_scope
from rangeledger.llm.corpus import read_table, staged, write_order_id
from rangeledger.llm.exact_dedup import drop_exact_duplicates
from rangeledger.llm.mixing import mix_sources
from rangeledger.llm.near_dedup import drop_near_duplicates
from rangeledger.llm.quality import fit_and_filter, training_labels
from rangeledger.llm.tokenization import tokenize
from rangeledger.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled subset of ``docs`` and drop the documents it rejects.

    Duplicate rows get the same result. Texts that are null, empty or have no alphanumeric characters are always
    dropped. If there are no labels, all other documents are kept.
    """
    return fit_and_filter(docs, training_labels(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words never match."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample, upsample and split documents so that each source meets its target word count.

    Each repeat of a document and each passage of a split document is a separate row with the original id.
    Texts with no words are dropped. Rows are returned in sampling order.
    """
    mixed_df = mix_sources(docs).documents()
    return (
        mixed_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else mixed_df
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``ids``, with digests of the ids and of the decoded text. A null text has no ids.

    A document can appear in the mixture more than once, so each row is keyed by ``place``, its position in the
    mixture, and retains its source. Sort by ``place`` to restore sampling order.
    """
    return tokenize(
        docs.withColumn("place", write_order_id(docs)), carried=["place", "source"]
    )


STAGES = [
    ("quality_filter", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also contain ``labels``.

    Empty input produces an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope() as run_in_outer_scope:
            docs = run_in_outer_scope(staged, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the token ids, as Parquet")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output_dir)
