"""Text quality scoring using ordinal regression on hashed word and word-shape features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, size, xxhash64

from cardlake.llm.batches import (
    TokenizedTexts,
    to_list_array,
    hash_texts,
    mix64,
    is_run_start,
    make_text_udf,
)
from cardlake.llm.corpus import store
from cardlake.llm.ordinal import OrdinalRegression, SparseRows
from cardlake.llm.sampling import labelled_sample
from cardlake.storage.scratch import ScratchScope

NUM_FEATURES = 1 << 18
MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_VALUES = 5_000_000

# Word shapes: "Word," maps to "Aa," and "x86" to "a0". Non-ASCII characters count as letters.
_WORD_SHAPES = {r"[^\x00-\x60\x7B-\x7F]+": "a", "[A-Z]+": "A", "[0-9]+": "0"}
_DIVERSITY_BINS = 10
_PREDICTION_SCHEMA = "expected_grade double, tail_probability double"


@dataclass(frozen=True)
class QualityModel:
    regression: OrdinalRegression

    def grade(self, text: Column | str, at_least: float) -> Column:
        """Return a struct of `expected_grade` and `tail_probability`, i.e. P(grade >= `at_least`).

        Null text is scored as an empty string. A model trained without any ratings returns null.
        """
        regression = self.regression
        if not len(regression.grades):
            return lit(None).cast(f"struct<{_PREDICTION_SCHEMA}>")

        def predict(texts: pa.Array) -> pa.Array:
            probs = regression.chances(hashed_features(texts))
            tail_prob = probs[:, regression.grades >= at_least].sum(axis=1).clip(0, 1)
            columns = {
                "expected_grade": probs @ regression.grades,
                "tail_probability": tail_prob,
            }
            return pa.record_batch(columns).to_struct_array()

        return make_text_udf(predict, _PREDICTION_SCHEMA)(make_valid_utf8(text))


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    penalty: float = 0.02,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_training_values: int = MAX_TRAINING_VALUES,
) -> QualityModel:
    """Fit a model on document `text` and the numeric `grade` from `ratings`, joined on `doc_id`.

    The training sample is capped at `max_training_rows` distinct texts and `max_training_values`
    feature values in total. Null grades and ratings with no matching document are ignored. If a
    text has several ratings, the highest is used. If all grades are equal, the model always
    predicts that grade. Other columns are ignored.
    """
    ratings = ratings.select("doc_id", col("grade").cast("double").alias("grade"))
    features_udf = make_text_udf(
        _feature_lists, "columns array<int>, values array<float>"
    )
    with ScratchScope():
        sample = labelled_sample(docs, ratings, "grade", max_training_rows)
        sampling_key = xxhash64("text").alias("draw")
        sample = store(
            sample.select(sampling_key, "label", features_udf("text").alias("x"))
        )
        sizes = (
            sample.select("draw", size("x.columns").alias("size"))
            .toArrow()
            .sort_by("draw")
        )
        over_limit_keys = sizes["draw"].filter(
            np.cumsum(sizes["size"].to_numpy()) > max_training_values
        )
        if len(over_limit_keys):
            sample = sample.filter(col("draw") < over_limit_keys[0].as_py())
        table = sample.select("draw", "label", "x.*").toArrow().sort_by("draw")

    features = SparseRows(
        pc.list_value_length(table["columns"]).to_numpy(),
        pc.list_flatten(table["columns"]).to_numpy().astype(np.intp),
        pc.list_flatten(table["values"]).to_numpy(),
    )
    return QualityModel(
        OrdinalRegression.fit(
            features, table["label"].to_numpy(), NUM_FEATURES, penalty
        )
    )


def hashed_features(texts: pa.Array) -> SparseRows:
    """Extract sqrt frequencies of words and word shapes, plus a length/lexical-diversity bucket."""
    words = TokenizedTexts(texts)
    normalised_words = pc.utf8_trim(pc.utf8_lower(words.distinct), ".,;:!?")
    shapes = words.distinct
    for pattern, symbol in _WORD_SHAPES.items():
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    encoded_shapes = shapes.dictionary_encode()
    word_features = _sqrt_term_frequencies(words, hash_texts(normalised_words))
    shape_features = _sqrt_term_frequencies(
        words,
        mix64(hash_texts(encoded_shapes.dictionary))[encoded_shapes.indices.to_numpy()],
    )

    distinct_word_counts = np.bincount(word_features[0], minlength=len(texts))
    diversity_bin = (
        _DIVERSITY_BINS * distinct_word_counts // np.maximum(words.counts, 1)
    )
    bucket = np.frexp(words.counts)[1] * (_DIVERSITY_BINS + 1) + diversity_bin
    bucket_features = (
        np.arange(len(texts)),
        _feature_index(mix64(bucket.astype(np.uint64))),
        np.ones(len(texts)),
    )

    rows, columns, values = map(
        np.concatenate, zip(word_features, shape_features, bucket_features)
    )
    order = np.argsort(rows, kind="stable")
    return SparseRows(
        np.bincount(rows), columns[order], values[order].astype(np.float32)
    )


def _feature_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes % NUM_FEATURES).astype(np.int64)


def _sqrt_term_frequencies(
    words: TokenizedTexts, vocabulary_hashes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the square roots of relative term frequencies as sparse (rows, columns, values)."""
    flat_indices = np.sort(
        words.rows * NUM_FEATURES + _feature_index(vocabulary_hashes)[words.codes]
    )
    run_starts = np.flatnonzero(is_run_start(flat_indices))
    rows, columns = np.divmod(flat_indices[run_starts], NUM_FEATURES)
    return (
        rows,
        columns,
        np.sqrt(np.diff(run_starts, append=len(flat_indices)) / words.counts[rows]),
    )


def _feature_lists(texts: pa.Array) -> pa.Array:
    features = hashed_features(texts)
    list_arrays = {
        "columns": to_list_array(features.columns.astype(np.int32), features.counts),
        "values": to_list_array(features.values, features.counts),
    }
    return pa.record_batch(list_arrays).to_struct_array()
