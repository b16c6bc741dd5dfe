"""Dense document-level features for the toxicity classifier."""

import string
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from gatebook.llm.arrays import Batches, matrix_to_list_array, slice_batches
from gatebook.llm.toxicity.lexicon import NUM_FOLDS, Lexicon, Terms
from gatebook.llm.words import build_byte_class_table

FEATURE_NAMES = (
    "damped_weight_density",
    "damped_lexicon_density",
    "damped_strong_density",
    "weight_density",
    "lexicon_density",
    "strong_density",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "elongation_rate",
    "log_words",
)
STRONG_WEIGHT_THRESHOLD = 0.7
# Any long text has some lexicon hits, so features are densities rather than counts. Damped ones add
# this pseudocount to the denominator, so that a single hit in a very short text does not dominate.
DAMPING_WORDS = 100
# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    "you your yours yourself yourselves u ur "
    "du dich dir dein deine euch euer eure "
    "tu toi ton tes vous votre vos "
    "tú tus usted ustedes vosotros"
)

_LETTERS = build_byte_class_table(string.ascii_letters)
_UPPERCASE_LETTERS = build_byte_class_table(string.ascii_uppercase)
_PUNCTUATION = build_byte_class_table(string.punctuation)
_EXCLAMATIONS = build_byte_class_table("!?")
_OBFUSCATION_CHARS = build_byte_class_table(string.digits + "@$*#!_")


def with_features(
    df: DataFrame, lexicon: Broadcast, out_of_fold: bool = False
) -> DataFrame:
    """Replace ``text`` with ``fold`` and a ``features`` vector in ``FEATURE_NAMES`` order.

    With ``out_of_fold``, each text's features use the lexicon trained without its fold.
    """
    schema = StructType(list(df.drop("text").schema))
    schema = schema.add("fold", LongType()).add("features", ArrayType(DoubleType()))
    features_df = df.mapInArrow(
        partial(_extract_features, shared=lexicon, out_of_fold=out_of_fold), schema
    )
    return features_df.withColumn("features", array_to_vector("features"))


def compute_dense_features(terms: Terms, weights: np.ndarray) -> dict[str, np.ndarray]:
    """Compute per-text features from per-word lexicon weights. Texts with no words get zeros."""
    words = terms.words
    num_words = np.maximum(words.counts, 1)

    def count_per_text(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), words.text_starts))

    is_letter = words.bytes_in(_LETTERS)
    data = words.data
    is_second_person = np.isin(
        terms.hashes, Terms(pa.array([SECOND_PERSON_WORDS])).hashes
    )
    hits = words.per_text(weights > 0)
    strong_hits = words.per_text(weights >= STRONG_WEIGHT_THRESHOLD)
    squared_weight_sum = words.per_text(weights**2)
    is_obfuscated = (
        is_letter[:-2] & words.bytes_in(_OBFUSCATION_CHARS)[1:-1] & is_letter[2:]
    )
    is_elongated = is_letter[:-2] & (data[:-2] == data[1:-1]) & (data[:-2] == data[2:])
    return {
        "damped_weight_density": squared_weight_sum / (num_words + DAMPING_WORDS),
        "damped_lexicon_density": hits / (num_words + DAMPING_WORDS),
        "damped_strong_density": strong_hits / (num_words + DAMPING_WORDS),
        "weight_density": squared_weight_sum / num_words,
        "lexicon_density": hits / num_words,
        "strong_density": strong_hits / num_words,
        "second_person_density": words.per_text(is_second_person) / num_words,
        "second_person_proximity": _compute_second_person_proximity(
            terms, weights, np.flatnonzero(is_second_person)
        ),
        "capital_rate": count_per_text(words.bytes_in(_UPPERCASE_LETTERS)) / num_words,
        "punctuation_rate": count_per_text(words.bytes_in(_PUNCTUATION)) / num_words,
        "exclamation_rate": count_per_text(words.bytes_in(_EXCLAMATIONS)) / num_words,
        "obfuscation_rate": count_per_text(is_obfuscated) / num_words,
        "elongation_rate": count_per_text(is_elongated) / num_words,
        "log_words": np.log1p(words.counts),
    }


def _compute_second_person_proximity(
    terms: Terms, weights: np.ndarray, pronoun_positions: np.ndarray
) -> np.ndarray:
    """Return each text's maximum ratio of hit weight to word distance from a second-person word."""
    words = terms.words
    hit_positions = np.flatnonzero(weights)
    max_proximity = np.zeros(len(words.counts))
    if len(pronoun_positions):
        text_idx = words.text_of(hit_positions)
        next_idx = np.searchsorted(pronoun_positions, hit_positions)
        for neighbor_idx in (next_idx - 1, next_idx):
            neighbor_positions = pronoun_positions.take(neighbor_idx, mode="clip")
            proximity = weights[hit_positions] / np.maximum(
                np.abs(neighbor_positions - hit_positions), 1
            )
            np.maximum.at(
                max_proximity,
                text_idx,
                proximity * (words.text_of(neighbor_positions) == text_idx),
            )
    return max_proximity


def _extract_features(
    batches: Batches, shared: Broadcast, out_of_fold: bool
) -> Batches:
    lexicon = Lexicon(shared.value)
    for docs in slice_batches(batches):
        terms = Terms(docs["text"])
        folds = terms.folds() if out_of_fold else np.full(len(docs), NUM_FOLDS)
        feature_values = compute_dense_features(terms, lexicon.weigh(terms, folds))
        features = matrix_to_list_array(
            np.column_stack([feature_values[name] for name in FEATURE_NAMES])
        )
        output_batch = docs.drop_columns("text").append_column("fold", pa.array(folds))
        yield output_batch.append_column("features", features)
