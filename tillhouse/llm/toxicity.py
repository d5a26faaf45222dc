"""Document- and sentence-level toxicity scoring, trained on document-level labels.

This is multiple-instance learning with a noisy-or (Maron and Lozano-Pérez, 1998): a document is clean
only if all of its sentences are. Every toxic label must therefore be attributed to some sentence, so the
model learns to identify toxic sentences without sentence-level labels.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    log,
    octet_length,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import checkpoint_corpus, sanitized_text
from tillhouse.llm.workers import map_text, ship_library
from tillhouse.operators.checkpoints import Checkpoint

SENTENCE = re.compile(r"[^.!?\s][^.!?\n]*[.!?]*")
WORD = re.compile(r"\w+")
STEM_LENGTHS = (4, 5, 6)
WORD_CACHE_SIZE = 2**18

# Intercept, in log-odds, added to the sum of a sentence's word weights.
SENTENCE_BIAS = -4.0

# A candidate feature must be at least MIN_LIFT times as frequent in toxic documents as in clean ones,
# and its likelihood-ratio statistic must reach MIN_EVIDENCE, the critical value for p = 0.01.
MIN_LIFT = 2.0
MIN_EVIDENCE = 6.63

# Adaptive elastic net (Zou and Zhang, 2009): the L1 penalty is 1 at this statistic and much lower above it.
# The ridge penalty spreads weight across co-occurring words, so that each is also recognised alone.
WEAK_EVIDENCE = 10.0
RIDGE_PENALTY = 0.2

FITTING_STEPS = 400
LEARNING_RATE = 0.2

SCORE_TYPE = "struct<score: double, sentences: array<struct<start: long, end: long, score: double>>>"


def word_features(word: str) -> list[str]:
    """Return the word and its prefix features, which generalise to unseen inflections."""
    return [
        word,
        *(f"{word[:length]}-" for length in STEM_LENGTHS if length <= len(word)),
    ]


def _hazard(weight_sum: np.ndarray) -> np.ndarray:
    """Return the negative log-probability that a sentence is clean.

    It is 0 when ``weight_sum`` is 0, so harmless sentences never add up to a toxic document.
    """
    return np.logaddexp(0, SENTENCE_BIAS + weight_sum) - np.logaddexp(0, SENTENCE_BIAS)


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-or model with ``weights`` for ``word_features``. ``leak`` is P(toxic) when no feature is present."""

    weights: Mapping[str, float]
    leak: float

    @cached_property
    def _word_weight(self) -> Callable[[str], float]:
        weights = self.weights
        return lru_cache(WORD_CACHE_SIZE)(
            lambda word: sum(weights.get(name, 0) for name in word_features(word))
        )

    def score(
        self, text: str, sentence_threshold: float
    ) -> tuple[float, list[tuple[int, int, float]]]:
        """Return the text's score and the (start, end, score) of each sentence at or above the threshold."""
        hazard, toxic_spans = -math.log1p(-self.leak), []
        for sentence in SENTENCE.finditer(text):
            if weight_sum := sum(
                map(self._word_weight, WORD.findall(sentence[0].casefold()))
            ):
                hazard += (sentence_hazard := _hazard(weight_sum))
                if (score := -math.expm1(-sentence_hazard)) >= sentence_threshold:
                    toxic_spans.append((*sentence.span(), score))
        return -math.expm1(-hazard), toxic_spans

    def __reduce__(self) -> tuple:
        """Serialize without the word cache, which cannot be pickled."""
        return ToxicityModel, (self.weights, self.leak)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.3
) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` from 0 to 1, and toxic ``sentences``.

    Each listed sentence has character offsets ``start`` and ``end`` (exclusive) and a ``score`` of at least
    ``sentence_threshold``. A sentence ends at ".", "!", "?" or a newline. Scores depend only on the text.

    A null or empty text scores the model's leak. Rows are scored independently, even with null or duplicate
    ids. Texts may be any length, other columns are ignored, and empty input produces empty output.
    """
    scored = documents.select(
        "doc_id", _toxicity_column(documents, model, sentence_threshold).alias("scored")
    )
    return scored.select("doc_id", "scored.*")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Keep the rows that ``score_toxicity`` scores below ``threshold``, preserving all columns."""
    return documents.filter(
        _toxicity_column(documents, model, math.inf)["score"] < threshold
    )


def _toxicity_column(
    documents: DataFrame, model: ToxicityModel, sentence_threshold: float
) -> Column:
    score = partial(model.score, sentence_threshold=sentence_threshold)
    return map_text(documents.sparkSession, score, SCORE_TYPE, sanitized_text())


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_bytes: int = 64 * 2**20,
    max_features: int = 50_000,
) -> ToxicityModel:
    """Fit a model on the labelled documents. ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1).

    Training uses whole documents totalling at most about ``sample_bytes`` of text, half per class, sampled
    by text hash and reweighted to the true class proportions. Only the ``max_features`` most discriminative
    features are considered. Weights are non-negative, so harmless words cannot lower a sentence's score.

    Null labels and ids are ignored, null texts are treated as empty, and texts are deduplicated. If labels
    conflict, toxic takes precedence. Without toxic examples, every text scores about 0.
    """
    ship_library(documents.sparkSession)
    sample, clean_weight = _training_sample(documents, labels, sample_bytes)
    toxic_count = sample.metrics["toxic_count"]
    if not toxic_count:
        return ToxicityModel({}, leak=0.0)
    features = _select_features(
        sample.rows, toxic_count, sample.count - toxic_count, max_features
    )
    bags = sample.rows.mapInArrow(
        partial(_encode_bags, {name: index for index, name in enumerate(features)}),
        "digest long, toxic boolean, sentences array<array<int>>",
    )
    penalties = (WEAK_EVIDENCE / np.array(list(features.values()))) ** 2
    weights, leak = _fit_noisy_or(
        bags.toArrow().sort_by("digest"), clean_weight, penalties
    )
    return ToxicityModel(
        {name: weight for name, weight in zip(features, weights.tolist()) if weight},
        leak,
    )


def _training_sample(
    documents: DataFrame, labels: DataFrame, sample_bytes: int
) -> tuple[Checkpoint, float]:
    """Return a stratified sample of distinct labelled texts and the clean class weight relative to toxic."""
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = documents.select("doc_id", sanitized_text().alias("text")).withColumn(
        "digest", xxhash64("text")
    )
    sizes = texts.select(
        "doc_id", "digest", (octet_length("text") + 1).alias("bytes")
    ).join(doc_labels, "doc_id")
    distinct = checkpoint_corpus(
        sizes.groupBy("digest", "bytes").agg(
            F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
        ),
        toxic=F.sum(when(col("toxic"), col("bytes"))),
        clean=F.sum(when(~col("toxic"), col("bytes"))),
    )
    toxic_rate, clean_rate = (
        min(1.0, sample_bytes / 2 / (distinct.metrics[name] or 1))
        for name in ("toxic", "clean")
    )
    draw = shiftrightunsigned("digest", 11) / float(2**53)
    sampled_keys = checkpoint_corpus(
        distinct.rows.filter(
            draw < when(col("toxic"), toxic_rate).otherwise(clean_rate)
        )
    )
    sample = texts.join(sampled_keys.lookup(), ["doc_id", "digest"]).dropDuplicates(
        ["digest"]
    )
    return (
        checkpoint_corpus(
            sample.select("digest", "toxic", "text"), toxic_count=count_if("toxic")
        ),
        toxic_rate / clean_rate,
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_frequencies = {True: Counter(), False: Counter()}
        for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
            words = set(WORD.findall(text.as_py().casefold()))
            doc_frequencies[toxic].update(
                set(chain.from_iterable(map(word_features, words)))
            )
        for toxic, counts in doc_frequencies.items():
            if counts:
                yield pa.record_batch(
                    {
                        "name": list(counts),
                        "toxic": [toxic] * len(counts),
                        "n": [*counts.values()],
                    }
                )


def _select_features(
    sample: DataFrame, toxic_count: int, clean_count: int, limit: int
) -> dict[str, float]:
    """Return the features most associated with the toxic label, mapped to their likelihood-ratio (G) statistic."""

    def log_likelihood(hits: Column, total: int) -> Column:
        return sum(
            when(count > 0, count * log(count / total)).otherwise(0)
            for count in (hits, total - hits)
        )

    counts = (
        sample.mapInArrow(_count_features, "name string, toxic boolean, n long")
        .groupBy("name")
        .agg(
            F.sum(col("n") * col("toxic").cast("int")).alias("toxic"),
            F.sum("n").alias("all"),
        )
    )
    toxic = col("toxic")
    clean = col("all") - col("toxic")
    alt_log_likelihood = log_likelihood(toxic, toxic_count) + log_likelihood(
        clean, clean_count
    )
    g_statistic = 2 * (
        alt_log_likelihood - log_likelihood(col("all"), toxic_count + clean_count)
    )
    significant = counts.filter(
        (toxic * clean_count >= MIN_LIFT * clean * toxic_count)
        & (g_statistic >= MIN_EVIDENCE)
    )
    ranked = significant.select("name", g_statistic.alias("evidence")).orderBy(
        desc("evidence"), "name"
    )
    return dict(ranked.limit(limit).collect())


def _encode_bags(
    numbers: Mapping[str, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each document as one list of feature indices per sentence, dropping sentences with no features."""

    @lru_cache(WORD_CACHE_SIZE)
    def encode_word(word: str) -> tuple[int, ...]:
        return tuple(numbers[name] for name in word_features(word) if name in numbers)

    def encode_sentence(sentence: str) -> list[int]:
        return list(
            chain.from_iterable(map(encode_word, WORD.findall(sentence.casefold())))
        )

    for batch in batches:
        bags = [
            list(filter(None, map(encode_sentence, SENTENCE.findall(text.as_py()))))
            for text in batch["text"]
        ]
        yield batch.drop_columns("text").append_column(
            "sentences", pa.array(bags, pa.list_(pa.list_(pa.int32())))
        )


def _fit_noisy_or(
    bags: pa.Table, clean_weight: float, penalties: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and the leak by penalised maximum likelihood, using Adam."""
    sentences = bags["sentences"].combine_chunks()
    doc_indices = sentences.value_parent_indices().to_numpy()
    sentence_indices = sentences.flatten().value_parent_indices().to_numpy()
    feature_indices = sentences.flatten().flatten().to_numpy()
    toxic = bags["toxic"].to_numpy()

    # The last parameter is the log of the leak's hazard. A prior of two clean documents keeps the leak below 1.
    parameters = np.append(np.zeros(len(penalties)), math.log(0.05))
    momentum = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, FITTING_STEPS + 1):
        leak_hazard = math.exp(parameters[-1])
        weight_sums = np.bincount(
            sentence_indices, parameters[feature_indices], len(doc_indices)
        )
        hazard = leak_hazard + np.bincount(
            doc_indices, _hazard(weight_sums), len(toxic)
        )
        hazard_grad = np.where(toxic, np.exp(-hazard) / np.expm1(-hazard), clean_weight)
        logit_grad = hazard_grad[doc_indices] / (
            1 + np.exp(-SENTENCE_BIAS - weight_sums)
        )
        weight_grad = np.bincount(
            feature_indices, logit_grad[sentence_indices], len(penalties)
        )
        weight_grad = (
            weight_grad + penalties + (RIDGE_PENALTY + 2 * penalties) * parameters[:-1]
        )
        gradient = np.append(weight_grad, (hazard_grad.sum() + 2) * leak_hazard)

        momentum = 0.9 * momentum + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        parameters -= (
            LEARNING_RATE
            * (1 - step / FITTING_STEPS)
            * momentum
            / np.sqrt(second_moment + 1e-12)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], -math.expm1(-math.exp(parameters[-1]))
