"""Build training batches from a raw corpus: filter by language, deduplicate, redact secrets, resample and pack.

Each stage consumes the full output of the previous one. All stages except the last preserve the input columns,
including any extra ones. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from gaugecast.llm.jaccard import drop_near_duplicates
from gaugecast.llm.language import filter_known_languages, train_language_models
from gaugecast.llm.mixing import assign_cyclic_weights, mix_documents
from gaugecast.llm.packing import pack_documents
from gaugecast.llm.queries import (
    CONTEXT_TOKENS,
    SOURCE_WEIGHTS,
    read_documents,
    load_training_vocabulary,
)
from gaugecast.llm.secret_scan import redact_secrets
from gaugecast.session import build_session
from gaugecast.sources.scratch import temp_tables, materialize


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language models on the labelled documents and drop texts that match no model or contain no letters.

    Unlabelled documents are filtered the same way, and duplicate rows are all kept or all dropped.
    """
    return filter_known_languages(docs, train_language_models(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and keep the smallest id in each near-duplicate cluster. Texts without words are kept."""
    return drop_near_duplicates(docs)


def redact_document_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact secrets without dropping any rows. Null and empty texts are unchanged."""
    return redact_secrets(docs)


def resample_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the source weights. Null counts as its own source."""
    return mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates. Long texts are split; null texts become an end token."""
    return pack_documents(docs, load_training_vocabulary(), max_length=CONTEXT_TOKENS)


STAGES = [
    ("language_id", filter_by_language),
    ("jaccard_join", deduplicate_documents),
    ("secret_scan", redact_document_secrets),
    ("source_mix", resample_sources),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with temp_tables(docs) as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn a raw corpus into batches of token ids."
    )
    parser.add_argument("input", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed sequences")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
