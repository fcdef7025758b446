"""Queries that run each corpus operator with production settings on the full tables in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast.llm.encoding import Vocabulary, tokenizer_file
from gaugecast.llm.jaccard import cluster_near_duplicates
from gaugecast.llm.language import identify_languages, train_language_models
from gaugecast.llm.mixing import assign_cyclic_weights, plan_mix
from gaugecast.llm.neighbours import build_index, find_nearest_neighbours
from gaugecast.llm.packing import pack_documents
from gaugecast.llm.quality import evaluate_quality
from gaugecast.llm.secret_scan import BASE_KINDS, scan_secrets
from gaugecast.llm.sharding import shuffle_into_shards
from gaugecast.llm.token_counts import count_tokens
from gaugecast.llm.token_store import read_token_store, write_token_store
from gaugecast.relational import project
from gaugecast.sources.files import create_scratch_dir

SOURCE_WEIGHTS = (3, 1, 2)
CONTEXT_TOKENS = 4096
N_SHARDS = 40


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def load_training_vocabulary() -> Vocabulary:
    """Load the tokenizer vocabulary used to store and pack training data."""
    return Vocabulary.from_file(
        tokenizer_file("word_bpe_49k.json"), end_id=1, by_words=True
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds and holding out the rest to measure accuracy."""
    docs = read_documents(spark, data_dir)
    is_held_out = F.expr("crc32(string(doc_id)) % 3 <=> 1")
    predictions_df = identify_languages(
        docs, train_language_models(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), *predictions_df.columns[1:]
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose id is divisible by 20."""
    vectors_df = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id % 20 = 0"), k=20
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality limits for its language and source."""
    return evaluate_quality(read_documents(spark, data_dir))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store, read it back, and return each document's offset, token count and checksum."""
    store_dir = create_scratch_dir(spark)
    write_token_store(
        read_documents(spark, data_dir), store_dir, load_training_vocabulary()
    )
    stored_df = read_token_store(spark, store_dir)
    return project(
        stored_df,
        "doc_id",
        "start",
        n_tokens="length(ids) DIV 4",
        ids_crc32="crc32(ids)",
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the corpus and assign each sequence to a batch and slot."""
    return pack_documents(
        read_documents(spark, data_dir),
        load_training_vocabulary(),
        max_length=CONTEXT_TOKENS,
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and number of direct matches."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the spans that match known patterns."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents uniformly into shards of equal row count, returning each one's shard, slot and text checksum."""
    return shuffle_into_shards(
        read_documents(spark, data_dir).select("doc_id", "text"), N_SHARDS
    ).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 16L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and flag documents that exceed the context window."""
    counts_df = count_tokens(
        read_documents(spark, data_dir), tokenizer_file("piece_bpe_32k.model")
    )
    return counts_df.selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
        "n_chunks",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's contribution to a source-weighted mix 1.5 times the size of the corpus."""
    docs = read_documents(spark, data_dir)
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
