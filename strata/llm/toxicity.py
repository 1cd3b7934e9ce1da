"""Score toxicity with bags of subword vectors.

A toxic text has few toxic words, so vectors are averaged over short segments,
and a text is as toxic as its worst one. Misspelt words share most of their
byte n-grams with the words that the model has learnt.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strata.llm import words
from strata.llm.subwords import BLOCK_BYTES, DIMENSIONS, HASH_BITS, MAX_TRAINING_DOCS, SEED, SubwordModel, calibrated, labelled_sample, scored, without_evidence, word_bags

SEGMENT_WORDS = 8
EPOCHS, RATE = 8, 0.3
#: In the first epochs all segments of a text have its label; later only its worst one.
WARM_UP = 3
#: Weight of a clean text's other segments from then on.
OTHERS = 0.05
#: Odds of a segment are its mean times this.
SHARPNESS = 10
#: One in so many training texts only calibrates the scores.
CALIBRATION = 8


def train_on_worst(texts: pa.Array, labels: np.ndarray, true_share: float, *, segment_words: int = SEGMENT_WORDS, epochs: int = EPOCHS) -> SubwordModel:
    """Learn from whole labelled texts what their worst segments have in common.

    Vectors and output weights take a step for each block of texts, scaled by
    their past gradients. Both labels weigh the same, however rare one is. The
    scores are calibrated on texts that the vectors have not learnt from.
    """
    random = np.random.default_rng(SEED)
    vectors = random.uniform(-0.5 / DIMENSIONS, 0.5 / DIMENSIONS, (1 << HASH_BITS, DIMENSIONS)).astype(np.float32)
    output = random.uniform(-1, 1, DIMENSIONS).astype(np.float32)
    model = SubwordModel(segment_words, True, vectors @ output)
    if len(labels) == 0 or labels.min() == labels.max():
        return without_evidence(model, labels)
    kept_out = np.arange(len(labels)) % CALIBRATION == CALIBRATION - 1
    if len(set(labels[kept_out])) < 2 or len(set(labels[~kept_out])) < 2:
        kept_out[:] = False
    share = labels[~kept_out].mean()
    past, past_output = np.full(1 << HASH_BITS, 1e-8, np.float32), np.full(DIMENSIONS, 1e-8)
    for epoch in range(epochs):
        for block in words.blocks(texts.filter(pa.array(~kept_out)), size=BLOCK_BYTES // 2):
            own = labels[~kept_out][block.first_row : block.first_row + len(block)]
            ids, bags = word_bags(block)
            odds, spans, first = model.segment_odds(block, ids, bags)
            segments, size = np.diff(first), spans[:, 1] - spans[:, 0]
            text = np.repeat(np.arange(len(block)), segments)
            label = own[text]
            weight = np.where(label == 1, 0.5 / share, 0.5 / (1 - share))
            if epoch < WARM_UP:
                weight /= np.sqrt(segments)[text]
            else:
                worst = np.zeros(len(odds), bool)
                worst[np.lexsort((-odds, text))[first[:-1][segments > 0]]] = True
                weight = np.where(worst, weight, np.where(label == 1, 0, OTHERS))
            error = (1 / (1 + np.exp(-np.clip(SHARPNESS * odds, -30, 30))) - label) * weight * SHARPNESS
            subwords = np.diff(bags)
            slope = np.bincount(ids, np.repeat(np.repeat(error / size, size) / subwords, subwords), 1 << HASH_BITS).astype(np.float32)
            there = np.flatnonzero(slope)
            past[there] += slope[there] ** 2
            output_slope = slope[there] @ vectors[there]
            past_output += output_slope**2
            vectors[there] -= (RATE * slope[there] / np.sqrt(past[there]))[:, None] * output
            output -= (0.1 * RATE * output_slope / np.sqrt(past_output)).astype(np.float32)
            model.odds = vectors @ output
    measured = kept_out if kept_out.any() else ~kept_out
    raw = np.concatenate([model.raw(b, *word_bags(b)) for b in words.blocks(texts.filter(pa.array(measured)), size=BLOCK_BYTES)])
    model.slope, model.shift = calibrated(raw, labels[measured])
    logit = lambda share: np.log(share / (1 - share))
    model.shift += float(logit(np.clip(true_share, 1e-3, 1 - 1e-3)) - logit(labels[measured].mean()))
    return model


def score_toxicity(
    docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_training_docs: int = MAX_TRAINING_DOCS
) -> DataFrame:
    """Every document's id and ``score``, the probability that its toxicity label is 1.

    The model learns from at most ``max_training_docs`` of the rows in
    ``labels``, up to half of them toxic, which the caller restricts to those it may learn from; all
    documents are scored, whole texts each.

    A NULL or empty text gets the score of a text without evidence. NULL and
    unmatched labels are ignored; of repeated labels the highest counts.
    Repeated rows are scored each, a NULL id stays NULL, other columns are not
    read. Without labels of both kinds the score is the smoothed share of 1.
    """
    texts, known, share = labelled_sample(docs, labels, label_col, id_col=id_col, text_col=text_col, max_docs=max_training_docs, balanced=True)
    return scored(docs, train_on_worst(texts, known, share), id_col, text_col)
