"""Identify languages by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every document in one scan. The model is a fixed-size matrix of log-probabilities,
which is broadcast. Training and prediction both extract n-grams only once per distinct word in a batch.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.llm.arrays import sizes_to_segment_ids
from shopstrata.llm.batches import (
    map_texts,
    slice_by_bytes,
    to_struct_array,
    valid_text,
    expand_struct,
)
from shopstrata.llm.saving import load_arrays, save_arrays
from shopstrata.llm.sums import BLOCK_SCHEMA, split_into_blocks, collect_sums
from shopstrata.llm.words import character_ngrams, split_normalised_words

UNDETERMINED = "und"

_NGRAM_SIZES = range(1, 5)
# Maximum size of the matrix that is collected and broadcast: 128 MB in single precision.
_MAX_CELLS = 1 << 25


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier holding the sorted ``languages``, each with a row of log-probabilities by hash bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, bits: int = 17, smoothing: float = 0.1
    ) -> "LanguageModel":
        """Train on all rows with a non-null ``text`` and ``lang``. Rows are not deduplicated."""
        examples = docs.select(valid_text(), "lang").dropna()
        doc_counts = dict(
            sorted(examples.groupBy("lang").count().take((_MAX_CELLS >> bits) + 1))
        )
        if len(doc_counts) << bits > _MAX_CELLS:
            raise ValueError(
                f"Over {_MAX_CELLS >> bits} languages need fewer than {bits} bits."
            )

        blocks = examples.mapInArrow(
            partial(_count_ngrams, languages=list(doc_counts), bits=bits), BLOCK_SCHEMA
        )
        counts = collect_sums(blocks, len(doc_counts), 1 << bits)
        # Ignore n-grams unseen in training: they carry no signal and would favour the language with the least data.
        seen = counts.any(axis=0)
        smoothed = counts[:, seen] + smoothing
        counts[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
        return cls(
            list(doc_counts),
            np.log(np.array(list(doc_counts.values())) / sum(doc_counts.values())),
            counts,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        save_arrays(spark, path, **vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        arrays = load_arrays(spark, path)
        return cls(arrays.pop("languages").tolist(), **arrays)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its posterior probability ``score``, replacing any columns with those names.

        Prediction uses the full text and no other column. Null texts and texts without letters get ``und`` and 0,
        as do all texts if the model is empty. Ties resolve to the first language in sorted order.
        """
        model = docs.sparkSession.sparkContext.broadcast(
            (self.languages, self.log_priors, self.log_probabilities)
        )
        schema = "lang_pred string, score double"
        return expand_struct(
            docs,
            map_texts(
                lambda texts: _predict(texts, *model.value), schema, valid_text()
            ),
        )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: list[str], bits: int
) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(partial(np.zeros, 1 << bits, np.float32))
    for batch in batches:
        language_ids = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        for language_id in np.unique(language_ids):
            for (texts,) in slice_by_bytes(
                batch["text"].filter(language_ids == language_id)
            ):
                vocabulary, codes = split_normalised_words(texts).distinct()
                word_counts = np.bincount(codes)
                for word_ids, buckets in character_ngrams(
                    vocabulary, _NGRAM_SIZES, bits
                ):
                    counts[language_id] += np.bincount(
                        buckets, word_counts[word_ids], 1 << bits
                    )
    for language_id, row in counts.items():
        yield split_into_blocks(language_id, row)


def _predict(
    texts: pa.Array,
    languages: list[str],
    log_priors: np.ndarray,
    log_probabilities: np.ndarray,
):
    if not languages:
        return to_struct_array(
            lang_pred=pa.repeat(UNDETERMINED, len(texts)), score=np.zeros(len(texts))
        )
    words = split_normalised_words(texts)
    (vocabulary, codes), rows = words.distinct(), sizes_to_segment_ids(words.per_text)
    bits = log_probabilities.shape[1].bit_length() - 1
    word_ids, buckets = map(
        np.concatenate, zip(*character_ngrams(vocabulary, _NGRAM_SIZES, bits))
    )

    log_joint = np.tile(log_priors[:, None], len(texts))
    for language_id, bucket_log_probs in enumerate(log_probabilities):
        word_log_probs = np.bincount(
            word_ids, bucket_log_probs[buckets], len(vocabulary)
        )
        log_joint[language_id] += np.bincount(rows, word_log_probs[codes], len(texts))

    has_letters = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    return to_struct_array(
        lang_pred=pc.if_else(
            has_letters,
            pa.array(languages).take(log_joint.argmax(axis=0)),
            UNDETERMINED,
        ),
        score=pc.if_else(
            has_letters, 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0), 0.0
        ),
    )
