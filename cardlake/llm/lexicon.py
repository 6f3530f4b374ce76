"""Learn a lexicon of words and stems that indicate toxicity from labelled texts.

A term is either a normalized word or a stem: a word prefix followed by `*`. Stems let a few
examples cover all inflections of a word, in any language.
"""

from collections.abc import Iterator, Mapping
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from cardlake.llm.batches import TokenizedTexts, iter_chunks, is_run_start

# Vocabulary size limit. Only the terms that occur in the largest number of toxic texts are scored.
MAX_TERMS = 200_000

_STEM_LENGTHS = range(3, 9)
_MIN_TOXIC_TEXTS = 3
_MAX_VOTES_PER_TEXT = 8
_WILSON_Z_SCORE = 2.0
_MIN_WEIGHT = 0.25
# Character substitutions used to evade filters.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}


class Lexicon:
    """Terms weighted from 0 to 1 by how strongly they indicate that a text is toxic."""

    def __init__(self, weights: Mapping[str, float]):
        self.weights = dict(weights)
        self._terms = pa.array(self.weights, pa.string())
        self._weight_of_term = np.array([*self.weights.values(), 0.0])

    def weigh(self, terms: list[pa.Array]) -> np.ndarray:
        """Return each word's maximum term weight, or 0, given the output of `extract_terms`."""
        return self._weight_of_term[_lookup_term_ids(terms, self._terms)].max(axis=0)


def extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return the normalized words, then their stems by length (null if a word is too short)."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words), r"^[^\pL\pN]+|[^\pL\pN]+$", ""
    )
    normalized = reduce(
        lambda text, pair: pc.replace_substring(text, *pair),
        _LEETSPEAK_MAP.items(),
        normalized,
    )
    normalized, word_lengths = normalized.cast(pa.string()), pc.utf8_length(normalized)
    stems = (
        pc.if_else(
            pc.greater_equal(word_lengths, stem_length),
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(normalized, 0, stem_length), "*", ""
            ),
            None,
        )
        for stem_length in _STEM_LENGTHS
    )
    return [normalized, *stems]


def learn_lexicons(sample: DataFrame, folds: int) -> tuple[Lexicon, list[Lexicon]]:
    """Learn one lexicon from all (`text`, `label`, `fold`) rows and one per held-out fold."""
    toxic_counts = sample.filter("label = 1").mapInArrow(
        _count_texts_by_term, "term string, texts long"
    )
    frequent_terms = toxic_counts.groupBy("term").agg(F.sum("texts").alias("texts"))
    frequent_terms = frequent_terms.filter(col("texts") >= _MIN_TOXIC_TEXTS).orderBy(
        desc("texts"), "term"
    )
    terms = frequent_terms.limit(MAX_TERMS).toArrow()["term"].combine_chunks()

    # Votes by term, fold and label. An extra last term gets one vote per text, for the base rate.
    votes = np.zeros((len(terms) + 1, folds, 2))
    partial_counts = sample.mapInArrow(
        partial(_count_votes, terms=terms, folds=folds), "cell long, n long"
    )
    cell_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    votes.ravel()[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    total_votes = votes.sum(axis=1)
    fold_lexicons = [
        _build_weighted_lexicon(terms, total_votes - votes[:, fold])
        for fold in range(folds)
    ]
    return _build_weighted_lexicon(terms, total_votes), fold_lexicons


def _build_weighted_lexicon(terms: pa.Array, votes: np.ndarray) -> Lexicon:
    """Weight terms by how far their toxic vote rate (Wilson lower bound) exceeds the base rate."""
    toxic_votes = votes[:, 1]
    total_votes = np.maximum(votes.sum(axis=1), 1)
    z = _WILSON_Z_SCORE
    margin = z * np.sqrt(
        toxic_votes * (total_votes - toxic_votes) / total_votes + z**2 / 4
    )
    lower_bound = (toxic_votes + z**2 / 2 - margin) / (total_votes + z**2)
    base_rate = toxic_votes[-1] / (total_votes[-1] + 1)
    weights = ((lower_bound - base_rate) / (1 - base_rate))[:-1]
    is_toxic_term = weights >= _MIN_WEIGHT
    return Lexicon(
        dict(
            zip(
                terms.filter(is_toxic_term).to_pylist(), weights[is_toxic_term].tolist()
            )
        )
    )


def _lookup_term_ids(terms: list[pa.Array], vocabulary: pa.Array) -> np.ndarray:
    """Return the vocabulary index of each term from `extract_terms`, or -1 if it is missing."""
    term_ids = pc.index_in(pa.concat_arrays(terms), vocabulary).fill_null(-1).to_numpy()
    return term_ids.reshape(len(terms), -1)


def _compute_term_votes(
    words: TokenizedTexts, term_ids_by_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, term id, votes) arrays. Each distinct word adds one vote, up to a cap."""
    text_word_pairs = np.sort(words.rows << 32 | words.codes)
    rows, word_codes = np.divmod(
        text_word_pairs[is_run_start(text_word_pairs)], 1 << 32
    )
    term_ids = term_ids_by_word[:, word_codes]
    text_term_pairs = np.sort((rows << 32 | term_ids)[term_ids >= 0])
    run_starts = np.flatnonzero(is_run_start(text_term_pairs))
    votes = np.minimum(
        np.diff(run_starts, append=len(text_term_pairs)), _MAX_VOTES_PER_TEXT
    )
    return *np.divmod(text_term_pairs[run_starts], 1 << 32), votes


def _count_texts_by_term(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = TokenizedTexts(chunk["text"])
        terms = extract_terms(words.distinct)
        vocabulary = pa.concat_arrays(terms).drop_null().unique()
        _, term_ids, _ = _compute_term_votes(words, _lookup_term_ids(terms, vocabulary))
        yield pa.record_batch(
            {"term": vocabulary, "texts": np.bincount(term_ids, None, len(vocabulary))}
        )


def _count_votes(
    batches: Iterator[pa.RecordBatch], terms: pa.Array, folds: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(terms) + 1, folds, 2), np.int64)
    for chunk in iter_chunks(batches):
        words = TokenizedTexts(chunk["text"])
        rows, term_ids, votes = _compute_term_votes(
            words, _lookup_term_ids(extract_terms(words.distinct), terms)
        )
        fold_ids = chunk["fold"].to_numpy()
        labels = chunk["label"].to_numpy()
        flat_indices = np.ravel_multi_index(
            (term_ids, fold_ids[rows], labels[rows]), counts.shape
        )
        np.add.at(counts.ravel(), flat_indices, votes)
        np.add.at(counts[-1], (fold_ids, labels), 1)
    flat_indices = np.flatnonzero(counts)
    yield pa.record_batch({"cell": flat_indices, "n": counts.ravel()[flat_indices]})
