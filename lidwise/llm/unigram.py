"""Unigram language model, used as the baseline for a document's context-tree score."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lidwise.llm.corpus import join_results
from lidwise.llm.lookup import count_items, sum_over_items
from lidwise.llm.texts import split_words
from lidwise.scratch import materialize

# End-of-text token. It is whitespace, so it cannot collide with a word.
_END_TOKEN = " "
# The frequent words are rehashed for each chunk, so a chunk's words should outnumber them.
_CHUNK_BYTES = 8 << 20


def score_by_word_frequency(docs: DataFrame, is_training: Column) -> DataFrame:
    """Score every text with a unigram model fitted on the rows where ``is_training`` is true.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. Adds
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and ``base_score``, the
    log10 probability with add-0.5 smoothing over the training vocabulary plus one unknown token.

    A null or empty text has only the end token. Duplicate rows each count in training and get equal
    scores. Existing columns with these names are overwritten. Empty input gives empty output.
    """
    counts = materialize(count_items(docs, is_training, _tokenize, "string"))
    train_count = F.col("trained")
    train_tokens, vocab_size = (
        counts.select(F.sum(train_count), F.count_if(train_count > 0)).fillna(0).first()
    )
    token_scores = counts.select(
        "item",
        "uses",
        F.lit(1.0).alias("n_tokens"),
        (train_count > 0).cast("double").alias("n_known"),
        F.log10((train_count + 0.5) / (train_tokens + 0.5 * (vocab_size + 1))).alias(
            "base_score"
        ),
    )
    doc_scores = sum_over_items(
        docs, token_scores, _tokenize, _CHUNK_BYTES
    ).withColumns(
        {
            "n_tokens": F.col("n_tokens").cast("bigint"),
            "n_known": F.col("n_known").cast("bigint"),
            "train_tokens": F.lit(train_tokens).cast("bigint"),
        }
    )
    return join_results(docs, doc_scores)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words, text_indices = split_words(pc.ascii_lower(texts))
    word_counts = np.bincount(text_indices, minlength=len(texts))
    token_indices = np.insert(np.arange(len(words)), np.cumsum(word_counts), len(words))
    return (
        pa.concat_arrays([words, pa.array([_END_TOKEN], words.type)]).take(
            token_indices
        ),
        word_counts + 1,
    )
