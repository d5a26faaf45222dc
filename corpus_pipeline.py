"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, mix and tokenize.

Each stage consumes the full output of the previous one. All but the last return their input columns
unchanged, so null text stays null and extra columns pass through regardless of their names. Null or
duplicate ids and empty or very long texts are handled as documented by each stage's underlying operator.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import decontamination, mixing, queries, simhash, toxicity
from tillhouse.llm.corpus import checkpoint_corpus


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on labelled data in ``sf_dir``. Duplicates get the same result."""
    return toxicity.drop_toxic(
        docs, queries.toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, choosing the smallest id. Null and blank texts form one group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, keeping its id, to meet per-source targets. Drop documents with no words."""
    return mixing.mix_sources(docs, **queries.MIX_OPTIONS)


def export_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row as token ids and return a manifest of the output. Null text encodes to just the end token."""
    return queries.export_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", export_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``, checkpointing each stage's output to Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_corpus(stage(spark, docs, sf_dir)).rows
    return docs
