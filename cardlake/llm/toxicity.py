"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

Training is cross-fitted to avoid label leakage. Features come from out-of-fold lexicons and the
calibration is fitted on out-of-fold margins, so each stage trains on inputs like those at inference.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8, pmod

from cardlake.llm.batches import (
    TokenizedTexts,
    to_list_array,
    iter_chunks,
    make_text_udf,
)
from cardlake.llm.boosting import BoostedTrees, Isotonic
from cardlake.llm.corpus import store
from cardlake.llm.jaccard import shingle_sets
from cardlake.llm.lexicon import Lexicon, learn_lexicons, extract_terms
from cardlake.llm.sampling import labelled_sample
from cardlake.storage.scratch import ScratchScope

TOXICITY_THRESHOLD = 0.3
MAX_TRAINING_ROWS = 20_000

_NUM_FOLDS = 5
_EXAMPLE_SCHEMA = "family long, label int, fold long, x array<double>"
_MINHASH_SHINGLE_WORDS = 8
_LEXICON_TIERS = (0.25, 0.45, 0.65, 0.85)
_CONTEXT_WINDOW_WORDS = 3
# Added to the word count to smooth rates, so a single spurious match does not flag a short text.
_NEUTRAL_WORDS = 50
# Second-person pronouns of English, German, French and Spanish.
_SECOND_PERSON_WORDS = """
    you your yours yourself you're u ur
    du dich dir dein deine euch euer
    tu toi ton tes vous votre
    tú tus usted ustedes vosotros
""".split()
_STYLE_PATTERNS = {
    "shouted": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "exclaimed": r"[!?]",
    "punctuated": r"[[:punct:]]",
    "obfuscated": r"\pL[0-9@$*#%]+\pL",
}


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees: BoostedTrees
    calibration: Isotonic

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null is scored as an empty string."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.calibration(
                    self.trees.margins(extract_features(texts, self.lexicon))
                )
            )

        return make_text_udf(predict_proba, "double")(make_valid_utf8(text))


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Train a model on the `text` in `docs` and the `toxic` flag in `labels`, joined on `doc_id`.

    Uses at most `max_training_rows` rows. Near-duplicates are approximately deduplicated so that
    their shared words are not learned as toxic. Null labels and labels without a document are
    ignored, and a text with conflicting labels is treated as toxic. If all labels are the same,
    every text scores that label; with no labels, every text scores 0. Other columns are ignored.
    """
    labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("toxic")
    )
    with ScratchScope():
        sample = store(
            labelled_sample(docs, labels, "toxic", max_training_rows)
            .groupBy(
                make_text_udf(_compute_minhash, "long")("text").alias("family"), "label"
            )
            .agg(F.min("text").alias("text"))
            .withColumn("fold", pmod("family", lit(_NUM_FOLDS)))
        )
        lexicon, out_of_fold_lexicons = learn_lexicons(sample, _NUM_FOLDS)
        featurize = partial(
            _extract_out_of_fold_features, lexicons=out_of_fold_lexicons
        )
        examples = sample.mapInArrow(featurize, _EXAMPLE_SCHEMA)
        table = examples.toArrow().sort_by(
            [("family", "ascending"), ("label", "ascending")]
        )

    label = table["label"].to_numpy()
    fold = table["fold"].to_numpy()
    num_features = extract_features(pa.array([""]), lexicon).shape[1]
    features = pc.list_flatten(table["x"]).to_numpy().reshape(-1, num_features)
    margins = np.zeros(len(features))
    for is_held_out in (fold == fold_id for fold_id in range(_NUM_FOLDS)):
        trees = BoostedTrees.fit(features[~is_held_out], label[~is_held_out])
        margins[is_held_out] = trees.margins(features[is_held_out])
    return ToxicityModel(
        lexicon, BoostedTrees.fit(features, label), Isotonic.fit(margins, label)
    )


def extract_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one feature vector per text: per-word rates, lexicon hit counts and the word count."""
    words = TokenizedTexts(texts)
    terms = extract_terms(words.distinct)
    weights = lexicon.weigh(terms)
    is_second_person = pc.is_in(terms[0], pa.array(_SECOND_PERSON_WORDS)).to_numpy(
        zero_copy_only=False
    )

    hits = [words.count(weights >= tier) for tier in _LEXICON_TIERS]
    counts = [
        words.total(weights**3),
        *hits,
        words.count(is_second_person),
        _sum_weights_near_targets(words, weights, is_second_person),
        *(
            words.count(pc.match_substring_regex(words.distinct, pattern))
            for pattern in _STYLE_PATTERNS.values()
        ),
    ]
    return np.column_stack(
        [*(counts / (words.counts + _NEUTRAL_WORDS)), *hits, words.counts]
    )


def _sum_weights_near_targets(
    words: TokenizedTexts, weights: np.ndarray, is_target: np.ndarray
) -> np.ndarray:
    """For each text, sum the weights of the words within the context window of any target word."""
    targets = np.flatnonzero(is_target[words.codes])[:, None]
    windows = (
        targets + np.arange(-_CONTEXT_WINDOW_WORDS, _CONTEXT_WINDOW_WORDS + 1)
    ).clip(0, len(words.codes) - 1)
    positions = np.unique(windows[words.rows[windows] == words.rows[targets]])
    return np.bincount(
        words.rows[positions], weights[words.codes[positions]], len(words.counts)
    )


def _compute_minhash(texts: pa.Array) -> pa.Array:
    """Return the minimum shingle hash of each text, which near-duplicates tend to share."""
    hash_sets = shingle_sets(texts, _MINHASH_SHINGLE_WORDS)
    return pa.array(np.array([hashes[:1].sum() for hashes in hash_sets]).view(np.int64))


def _extract_out_of_fold_features(
    batches: Iterator[pa.RecordBatch], lexicons: list[Lexicon]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for fold, lexicon in enumerate(lexicons):
            for chunk in iter_chunks([batch.filter(pc.equal(batch["fold"], fold))]):
                features = extract_features(chunk["text"], lexicon)
                x = to_list_array(features.ravel(), np.full(*features.shape))
                yield chunk.select(["family", "label", "fold"]).append_column("x", x)
