"""Jobs that run the corpus operators on the tables in a data directory with default parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from tillhouse.llm import (
    decontamination,
    embeddings,
    licenses,
    mixing,
    pii,
    repeats,
    simhash,
    toxicity,
    url_filter,
)
from tillhouse.llm.pii_candidates import KINDS
from tillhouse.llm.pii_examples import generate_synthetic_examples
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.session import apply_job_settings, new_scratch_path
from tillhouse.sources import files

ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")

# Hostname keywords that indicate gambling, adult, pharmacy and spam sites.
BLOCKED_HOST_WORDS = (
    "bets",
    "betting",
    "casino",
    "poker",
    "adult",
    "porn",
    "xxx",
    "pills",
    "viagra",
    "spam",
    "warez",
)

TOXICITY_THRESHOLD = 0.3

# License notices whose exact matches are counted separately.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
MIN_COSINE = 0.98

# Weights are assigned to sources round-robin. The total budget is a multiple of the corpus word count.
MIX_OPTIONS = {"weights": (5, 2, 1), "budget": 1.5, "max_copies": 2}

TOKENIZER_NAME = "byte_bpe_50k.json"
END_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` and tune shuffles to its size, unless the user has configured them."""
    path = files.child(str(data_dir), f"{name}.parquet")
    apply_job_settings(spark, input_bytes=files.size_in_bytes(spark, path))
    return spark.read.parquet(files.escape_glob(path))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to the trust and distrust propagated to its host."""
    rules = url_filter.build_rule_table(spark, ALLOWED_URLS, BLOCKED_URLS)
    return url_filter.classify_pages(
        read_table(spark, data_dir, "pages"), rules, BLOCKED_HOST_WORDS
    )


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on 75% of the labels, holding out the rest for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and list the offsets of its toxic sentences."""
    scored = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    offsets = transform(
        "sentences", lambda sentence: concat_ws(":", sentence["start"], sentence["end"])
    )
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        array_join(offsets, ",").alias("offending_sentences"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier documents, with a hash of the remaining bytes."""
    return repeats.remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document and locate exact matches of the three most common notices."""
    base_matches = F.filter(
        "matches",
        lambda match: (match["edits"] == 0) & match["phrase"].isin(*BASE_PHRASES),
    )
    return (
        licenses.scan_licenses(read_table(spark, data_dir, "documents"))
        .withColumn("base", base_matches)
        .select(
            "doc_id",
            "n_words",
            size("base").cast("long").alias("n_base"),
            array_min("base.word").alias("first_word"),
            array_max("base.word").alias("last_word"),
            array_join(sort_array(array_distinct("base.label")), ",").alias(
                "base_labels"
            ),
            array_join("labels", ",").alias("labels"),
            "score",
        )
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all PII spans in each document, with counts and a hash of those flagged ``certain``."""

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def format_spans(spans: Column) -> Column:
        by_kind = concat(*(filter_by_kind(spans, kind) for kind in KINDS))
        return array_join(
            transform(
                by_kind, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    detections = pii.find_pii(
        read_table(spark, data_dir, "documents"),
        pii.fit_pii(generate_synthetic_examples(spark)),
    )
    certain_spans = F.filter("spans", lambda span: span["certain"])
    return detections.select(
        "doc_id",
        *(
            size(filter_by_kind(certain_spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in KINDS
        ),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's group and its number of near-duplicates with the same label."""
    return embeddings.near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE
    )


def export_tokens(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write ``documents`` as token files and return a manifest with a checksum of each document's token ids.

    ``tokenizer_dir`` defaults to the local directory in the TOKENIZER_DIR environment variable.
    """
    spark = documents.sparkSession
    path = str(output_dir or new_scratch_path(spark, "tokens"))
    tokenizer_dir = (
        tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    )
    write_token_files(
        documents, path, files.child(tokenizer_dir, TOKENIZER_NAME), END_ID
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as Huffman-coded token ids, and read the files back."""
    return export_tokens(read_table(spark, data_dir, "documents"), output_dir)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a source-weighted data mix."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents"), **MIX_OPTIONS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(documents, benchmark)
