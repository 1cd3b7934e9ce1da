"""Score text quality with supervised subword embeddings.

Hashed vectors of words and byte n-grams are learnt from labelled documents,
averaged over the document and put through a softmax.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.llm.subwords import MAX_TRAINING_DOCS, labelled_sample, scored, train

SEGMENT_WORDS = 50


def score_quality(
    docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_training_docs: int = MAX_TRAINING_DOCS
) -> DataFrame:
    """Every document's id and ``score``, the probability that its quality label is 1.

    The model learns from at most ``max_training_docs`` of the rows in
    ``labels``, which the caller restricts to those it may learn from; all
    documents are scored, whole texts each.

    A NULL or empty text gets the score of a text without evidence. NULL and
    unmatched labels are ignored; of repeated labels the highest counts.
    Repeated rows are scored each, a NULL id stays NULL, other columns are not
    read. Without labels of both kinds the score is the smoothed share of 1.
    """
    texts, known, _ = labelled_sample(docs, labels, label_col, id_col=id_col, text_col=text_col, max_docs=max_training_docs)
    return scored(docs, train(texts, known, segment_words=SEGMENT_WORDS), id_col, text_col)
