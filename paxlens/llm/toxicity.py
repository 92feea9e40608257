"""Toxicity scoring with a string-kernel support vector machine (SVM) trained on sentences.

A sentence's toxicity is the maximum over its words, so training is a multiple-instance problem
(Andrews et al., 2002): a toxic sentence needs one *witness* word on the toxic side of the margin,
and a clean sentence needs all its words on the other side. Spark finds the witnesses and mines
hard negatives (the clean words closest to the margin) on each pass. Only these bounded lists are
passed to the solver.

A text is scored from its top few word margins, so an insult is never diluted by the surrounding
text, and a borderline word scores higher alongside other high-margin words.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    concat,
    desc,
    exp,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    regexp_extract_all,
    rint,
    transform,
    xxhash64,
    zip_with,
)

from paxlens.llm.batches import WordCache, chunks, values_of
from paxlens.llm.string_kernel import KernelMachine, add_boundary_markers
from paxlens.llm.text import doc_id, text_or_empty
from paxlens.models.leaves import sigmoid, to_vectors
from paxlens.operators.sampling import sample_exactly
from paxlens.session import BroadcastValue
from paxlens.sources.scratch import ScratchDirectory

THRESHOLD = 0.3
# The score is a logistic function of the top margins, each clipped to [-1, 1]. These L2 penalties
# let the largest margin dominate unless the labels show that the others matter.
WEIGHT_PENALTIES = (0.02, 0.2, 0.2)
VIOLATION_COST = 10.0

# Longer words are split into overlapping chunks, and longer sentences into multiple sentences.
MAX_WORD_CHARS = 24
MAX_SENTENCE_WORDS = 40

# Cues are character n-grams of these lengths. Cues from insults are assumed to have this precision.
CUE_LENGTHS = (4, 6)
CUE_PRECISION = 0.97
# A toxic text's top-scoring sentence is labelled toxic, plus a few more above this log-likelihood.
STRONG_CUE_EVIDENCE = 9.0
SENTENCES_PER_TEXT = 3

_SENTENCE_BREAK = re.compile(r"(?<=[.!?])\s+|[\n。！？]")
_LETTERS = re.compile(r"[^\W_]+")
_SPACED_OUT = re.compile(r" \w(?: \w\b){2,}")


class TrainingLimits(NamedTuple):
    """Limits on the solver's input size, independent of the number of labelled examples.

    Training uses the top ``cues`` by evidence, a deterministic sample of ``toxic_sentences``, and
    up to ``clean_words`` hard negatives in each of the ``passes``.
    """

    cues: int = 20_000
    toxic_sentences: int = 10_000
    passes: int = 3
    clean_words: int = 1_000


class ToxicityModel(NamedTuple):
    """A word-level SVM and the calibration coefficients that map its top margins to log-odds."""

    machine: KernelMachine
    weights: Sequence[float]
    intercept: float


def extract_words(text: str) -> set[str]:
    """Return distinct lowercase words, also rejoining any split by punctuation or spaces."""
    lowered, words = text.lower(), []
    for token in {*lowered.split(), *_SPACED_OUT.findall(" " + lowered)}:
        if token.isalnum():
            words.append(token)
        elif len(parts := _LETTERS.findall(token)) > 1:
            words += [*parts, "".join(parts)]
        else:
            words += parts
    if max(map(len, words), default=0) <= MAX_WORD_CHARS:
        return set(words)
    step = MAX_WORD_CHARS // 2
    return {
        w[i : i + 2 * step]
        for w in words
        for i in range(0, max(1, len(w) - step), step)
    }


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DataFrame:
    """Return ``text`` and ``toxic`` for a deterministic sample of up to ``max_examples`` ids.

    Null ids and labels other than 0 or 1 are ignored. An id with both labels is treated as toxic.
    """
    valid_labels = (
        labels.select(doc_id(), col("toxic").cast("int"))
        .dropna()
        .filter("toxic IN (0, 1)")
    )
    labels_by_id = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = broadcast(
        sample_exactly(labels_by_id, max_examples, seed=0, key="doc_id")
    )
    return docs.select(doc_id(), "text").join(sampled_labels, "doc_id").drop("doc_id")


def fit_toxicity(
    examples: DataFrame,
    n_landmarks: int = 512,
    limits: TrainingLimits = TrainingLimits(),
) -> ToxicityModel:
    """Train on ``text`` (sentences or whole documents) with binary ``toxic`` labels.

    Every sentence in a clean text is labelled clean. In a toxic text, the sentences with the
    strongest cues are labelled toxic and the rest are unused. If there are no toxic sentences,
    the model predicts nothing as toxic. The result is independent of row order.
    """
    if min(limits) < 1 or n_landmarks < 2:
        raise ValueError("training needs positive bounds and at least two landmarks")
    with ScratchDirectory(examples.sparkSession) as scratch:
        texts = scratch.store(examples.select(text_or_empty().alias("text"), "toxic"))
        vocabulary = scratch.store(_count_words_by_label(texts))
        cues = _select_cues(vocabulary, limits.cues)
        sentences = _sample_toxic_sentences(
            texts.filter("toxic = 1"), cues, limits.toxic_sentences
        )
        if not sentences:
            return ToxicityModel(
                KernelMachine.constant(-1.0), [1.0] * len(WEIGHT_PENALTIES), 0.0
            )
        clean_words = vocabulary.filter("n_clean > 0")
        witnesses, negatives_by_pass = Counter(words[0] for words in sentences), []
        difficulty = col("n_clean")
        for _ in range(limits.passes):
            candidates = clean_words.select("word", difficulty.alias("difficulty"))
            hard_negatives = candidates.orderBy(desc("difficulty"), "word").limit(
                limits.clean_words
            )
            negatives_by_pass.append([row.word for row in hard_negatives.collect()])
            svm = _fit_word_classifier(witnesses, negatives_by_pass, n_landmarks)
            witnesses = _count_witness_words(svm, sentences)
            difficulty = _top_margins(svm, col("word"))[0]
        return _fit_calibration(svm, texts)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Return a score in [0, 1]. Null text or text with no words is scored from the SVM bias."""
    margins = transform(_top_margins(model.machine, text), _clip_margin)
    terms = zip_with(
        margins, lit(list(model.weights)), lambda margin, weight: margin * weight
    )
    return 1 / (
        1 + exp(-aggregate(terms, lit(model.intercept), lambda acc, x: acc + x))
    )


def score_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and 0/1 ``predicted`` for each row, using only its full text.

    No shuffle is required. Null ids and duplicate rows are scored normally, and other columns
    are ignored.
    """
    scored = docs.select(
        doc_id(), toxicity_score(model, text_or_empty()).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(toxicity_score(model, text_or_empty()) < threshold)


def _top_margins(svm: KernelMachine, text: Column) -> Column:
    """Return the largest margins of the text's distinct words, in descending order."""
    broadcast_svm = BroadcastValue(svm)
    top_k = len(WEIGHT_PENALTIES)
    min_margins = [svm.bias] * top_k

    @arrow_udf("array<double>")
    def top_margins_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = WordCache(lambda words: broadcast_svm.value.margins(words).tolist())
        for texts in batches:
            margins = []
            for word_sets in chunks(
                (extract_words(value or "") for value in values_of(texts)), len
            ):
                get_margin = cache.lookup(word_sets)
                margins += [
                    heapq.nlargest(top_k, [*min_margins, *map(get_margin, w)])
                    for w in word_sets
                ]
            yield to_vectors(np.reshape(margins, (-1, top_k)))

    return top_margins_udf(text)


def _clip_margin(margin: Column) -> Column:
    return least(greatest(margin, lit(-1.0)), lit(1.0))


def _fit_calibration(svm: KernelMachine, texts: DataFrame) -> ToxicityModel:
    """Fit a logistic regression of the labels on the top margins, binned to the nearest 0.1."""
    margins = _top_margins(svm, col("text")).alias("margins")
    scored = texts.filter("toxic IN (0, 1)").select(margins, "toxic")
    binned_margins = transform(
        "margins", lambda margin: rint(10 * _clip_margin(margin))
    )
    histogram = scored.groupBy(binned_margins, "toxic").count()
    bins, labels, counts = map(np.array, zip(*sorted(histogram.collect())))
    features = np.column_stack([bins / 10, np.ones(len(counts))])
    penalties = np.diag([*WEIGHT_PENALTIES, 0.02])
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        p = sigmoid(features @ weights)
        hessian = (features.T * counts * p * (1 - p)) @ features + penalties
        weights += np.linalg.solve(
            hessian, counts * (labels - p) @ features - penalties @ weights
        )
    return ToxicityModel(svm, weights[:-1].tolist(), float(weights[-1]))


def _count_words_by_label(texts: DataFrame) -> DataFrame:
    """Count the toxic and clean texts that contain each ``word``."""

    @arrow_udf("array<string>")
    def extract_words_udf(batch: pa.Array) -> pa.Array:
        word_lists = (list(extract_words(text)) for text in values_of(batch))
        return pa.array(word_lists, pa.list_(pa.string()), size=len(batch))

    words = texts.select(
        "toxic", explode_outer(extract_words_udf("text")).alias("word")
    ).dropna()
    counts = expr("count_if(toxic = 1) AS n_toxic"), expr(
        "count_if(toxic = 0) AS n_clean"
    )
    return words.groupBy("word").agg(*counts)


def _select_cues(vocabulary: DataFrame, max_cues: int) -> dict[str, float]:
    """Return the top character n-grams with their log-likelihood ratios (insult vs. chance)."""
    n_toxic, n_clean = (
        n or 0 for n in vocabulary.agg(F.sum("n_toxic"), F.sum("n_clean")).first()
    )
    base_rate = min((n_toxic + 1) / (n_toxic + n_clean + 2), CUE_PRECISION**8)
    word = concat(lit("^"), "word", lit("$"))
    ngrams = (regexp_extract_all(word, lit(f"(?=(.{{{n}}}))")) for n in CUE_LENGTHS)
    toxic_weight = math.log(CUE_PRECISION / base_rate)
    clean_weight = math.log((1 - CUE_PRECISION) / (1 - base_rate))
    scored_cues = (
        vocabulary.withColumn("cue", explode(array_distinct(concat(*ngrams))))
        .groupBy("cue")
        .agg(
            (toxic_weight * F.sum("n_toxic") + clean_weight * F.sum("n_clean")).alias(
                "evidence"
            )
        )
        .filter("evidence > 0")
    )
    return dict(scored_cues.orderBy(desc("evidence"), "cue").limit(max_cues).collect())


def _split_sentences(text: str) -> Iterator[list[str]]:
    for sentence in _SENTENCE_BREAK.split(text):
        words = sorted(extract_words(sentence))
        for start in range(0, len(words), MAX_SENTENCE_WORDS):
            yield words[start : start + MAX_SENTENCE_WORDS]


def _select_suspect_sentences(text: str, cues: Mapping[str, float]) -> list[list[str]]:
    """Select the sentences of a toxic text to label toxic, prepending each one's top-scoring word."""

    def score_word(word: str) -> float:
        ngrams = (
            word[i : i + n] for n in CUE_LENGTHS for i in range(len(word) - n + 1)
        )
        return max((cues.get(ngram, 0.0) for ngram in ngrams), default=0.0)

    sentences_by_top_word = {
        max((score_word(add_boundary_markers(w)), w) for w in words): words
        for words in _split_sentences(text)
    }
    return [
        [word, *sentences_by_top_word[score, word]]
        for rank, (score, word) in enumerate(
            heapq.nlargest(SENTENCES_PER_TEXT, sentences_by_top_word)
        )
        if score > (STRONG_CUE_EVIDENCE if rank else 0)
    ]


def _sample_toxic_sentences(
    toxic_texts: DataFrame, cues: dict[str, float], max_sentences: int
) -> list[list[str]]:
    broadcast_cues = BroadcastValue(cues)

    @arrow_udf("array<array<string>>")
    def select_sentences_udf(batch: pa.Array) -> pa.Array:
        sentence_lists = [
            _select_suspect_sentences(text, broadcast_cues.value)
            for text in values_of(batch)
        ]
        return pa.array(sentence_lists, pa.list_(pa.list_(pa.string())))

    sentences = toxic_texts.select(
        explode_outer(select_sentences_udf("text")).alias("words")
    ).dropna()
    sampled_sentences = (
        sentences.distinct().orderBy(xxhash64("words")).limit(max_sentences)
    )
    return [row.words for row in sampled_sentences.collect()]


def _count_witness_words(
    svm: KernelMachine, sentences: Sequence[list[str]]
) -> Counter[str]:
    get_margin = WordCache(svm.margins).lookup(sentences)
    return Counter(max(words, key=get_margin) for words in sentences)


def _fit_word_classifier(
    witnesses: Counter[str], negatives_by_pass: Sequence[list[str]], n_landmarks: int
) -> KernelMachine:
    """Fit the SVM with the most frequent witnesses and each pass's hardest negatives as landmarks."""
    toxic_words, counts = zip(*witnesses.most_common())
    clean_words = list(
        dict.fromkeys(
            word for words_at_rank in zip(*negatives_by_pass) for word in words_at_rank
        )
    )
    landmarks = list(dict.fromkeys([*toxic_words[: n_landmarks // 2], *clean_words]))[
        :n_landmarks
    ]
    labels = np.repeat([1.0, -1.0], [len(toxic_words), len(clean_words)])
    costs = VIOLATION_COST * np.concatenate(
        [np.sqrt(counts), np.ones(len(clean_words))]
    )
    return KernelMachine.fit([*toxic_words, *clean_words], labels, costs, landmarks)
