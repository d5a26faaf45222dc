"""Detect and redact email addresses, IP addresses, card numbers and phone numbers.

High-recall generators produce candidate spans, boosted trees score each one on its format and context,
and spans are selected by a threshold on the calibrated probability. The trees are compiled to a Spark
expression, so detection, scoring and redaction use only built-in Spark functions.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    decode,
    desc,
    encode,
    exp,
    explode,
    format_string,
    inline,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.boosting import BoostedTrees, calibrate, sigmoid
from tillhouse.llm.corpus import keyed_texts, row_key
from tillhouse.llm.pii_candidates import KINDS, feature_columns, generate_candidates

SPAN_TYPE = "struct<start: long, end: long, kind: string, certain: boolean, probability: double>"

# One in this many documents is held out from training for calibration and threshold selection.
CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees with a linear calibration of their log-odds and a probability threshold per PII kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def probability(self) -> Column:
        return 1 / (1 + exp(-self.slope * self.trees.margin_column() - self.intercept))


def fit_pii(
    annotated: DataFrame, min_precision: float = 0.97, max_candidates: int = 50_000
) -> PiiModel:
    """Train on rows with ``doc_id``, ``text`` and ground-truth ``spans`` (``kind``, ``start``, exclusive ``end``).

    A candidate is labeled positive if it exactly matches a ground-truth span. At most ``max_candidates`` are
    sampled by hash. Each kind's threshold is the lowest probability, at least 0.5, at which held-out precision
    reaches ``min_precision``. If there is none, only ``certain`` spans of that kind will be detected.
    """
    feature_names = list(feature_columns())
    join_keys = ["key", "kind", "start", "end"]
    ground_truth = annotated.select(row_key().alias("key"), inline("spans")).select(
        *join_keys, lit(1).alias("right")
    )
    sample = (
        generate_candidates(keyed_texts(annotated))
        .join(ground_truth.distinct(), join_keys, "left")
        .orderBy(xxhash64(*join_keys), *feature_names)
        .limit(max_candidates)
        .select(
            pmod(xxhash64("key"), lit(CALIBRATION_FOLDS)),
            coalesce("right", lit(0)),
            *feature_names,
        )
    )
    matrix = np.array(sample.collect(), np.int8).reshape(-1, len(feature_names) + 2)
    held_out = matrix[:, 0] == 0
    labels = matrix[:, 1] == 1
    features = matrix[:, 2:]
    if held_out.all() or not held_out.any():
        raise ValueError("The annotated texts have too few candidates to learn from")

    trees = BoostedTrees.fit(feature_names, features[~held_out], labels[~held_out])
    slope, intercept = calibrate(trees.margins(features[held_out]), labels[held_out])
    probs = sigmoid(slope * trees.margins(features) + intercept)
    kind_masks = {
        kind: held_out & (features[:, feature_names.index(f"is_{kind}")] == 1)
        for kind in KINDS
    }
    thresholds = {
        kind: _threshold_for_precision(probs[mask], labels[mask], min_precision)
        for kind, mask in kind_masks.items()
    }
    return PiiModel(trees, slope, intercept, thresholds)


def _threshold_for_precision(
    probs: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    unique_probs = np.unique(probs[probs > 0.5])
    cutoffs = np.append(0.5, (unique_probs[:-1] + unique_probs[1:]) / 2)[
        : len(unique_probs)
    ]
    return next(
        (
            float(cutoff)
            for cutoff in cutoffs
            if labels[probs >= cutoff].mean() >= min_precision
        ),
        float("inf"),
    )


def find_pii(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Return ``doc_id``, the PII ``spans`` sorted by start offset, and the ``redacted`` text for every row.

    Each span has ``start`` and exclusive ``end`` offsets in code points, ``kind``, the model's ``probability``
    and a ``certain`` flag, set if it matches the strict format for its kind with a valid checksum or range.
    Spans flagged ``certain`` are always kept. Others are kept if they meet the model's threshold and are not
    contained in another selected span. Redaction replaces spans with placeholders such as "[EMAIL]", using a
    single placeholder for overlapping spans.

    Null text is treated as empty and has no spans. Rows are scanned independently, even if ids are null or
    duplicated. Texts can be any length, other columns are ignored, and empty input returns an empty result.
    """
    thresholds = create_map(
        *(lit(part) for entry in model.thresholds.items() for part in entry)
    )
    scored = generate_candidates(keyed_texts(documents)).select(
        "key",
        "start",
        "end",
        "kind",
        "certain",
        explode(array(model.probability())).alias("probability"),
    )
    selected = scored.filter(
        col("certain") | (col("probability") >= thresholds[col("kind")])
    )

    span_order = ["start", desc("end"), desc("certain"), desc("probability"), "kind"]
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(*span_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_coverage = selected.withColumn(
        "covered_to", coalesce(F.max("end").over(preceding_window), lit(0))
    )
    is_run_start = col("start") >= col("covered_to")
    by_document = (
        with_coverage.filter(col("certain") | (col("end") > col("covered_to")))
        .groupBy("key")
        .agg(
            sort_array(
                collect_list(struct("start", "end", "kind", "certain", "probability"))
            ).alias("spans"),
            sort_array(
                collect_list(when(is_run_start, struct("covered_to", "start", "kind")))
            ).alias("runs"),
        )
    )

    # UTF-32 is fixed-width, so a substring can be located by byte offset without scanning the preceding text.
    has_spans = col("spans").isNotNull()
    utf32_text = when(has_spans, encode("text", "UTF-32"))
    return (
        keyed_texts(documents)
        .join(by_document, "key", "left")
        .withColumn("characters", utf32_text)
        .select(
            "key.doc_id",
            coalesce("spans", array().cast(f"array<{SPAN_TYPE}>")).alias("spans"),
            when(has_spans, _redacted_text()).otherwise(col("text")).alias("redacted"),
        )
    )


def _redacted_text() -> Column:
    def slice_text(start: Column, end: Column) -> Column:
        utf32_slice = substring(
            "characters", (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
        )
        # Decoding strips one leading byte order mark, so prepend one to preserve any BOM in the text itself.
        return decode(concat(lit(BOM_UTF32_BE), utf32_slice), "UTF-32")

    def redact_run(run: Column) -> Column:
        return concat(
            slice_text(run["covered_to"], run["start"]),
            format_string("[%S]", run["kind"]),
        )

    trailing_text = slice_text(
        coalesce(array_max("spans.end"), lit(0)), length("characters") / 4
    )
    return concat_ws("", transform("runs", redact_run), trailing_text)
