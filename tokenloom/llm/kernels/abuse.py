"""Vectorized extraction of dense features for abusive language detection."""

from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from tokenloom.llm.kernels.arrays import (
    count_per_segment,
    flatten_bytes,
    offsets_to_parent_indices,
)
from tokenloom.llm.kernels.words import ASCII_LOWER, Words, byte_class, in_byte_class

# Common insults, profanity and threats in English, German, French and Spanish. These are seed terms
# for the tree model; lexicons learned from the labels add corpus-specific vocabulary.
INSULTS = (
    "asshole bastard bitch crap cretin damn disgusting dumb dumbass fool fuck fucking hate idiot "
    "idiots imbecile jerk kill loser moron pathetic scum shit slut stupid trash ugly whore "
    "worthless arschloch depp dummkopf hurensohn miststück scheiße schlampe trottel vollidiot "
    "abruti connard connasse crétin enculé imbécile merde putain salaud salope "
    "cabrón estúpido gilipollas idiota imbécil mierda pendejo puta"
)
# Second-person words in the same languages.
SECOND_PERSON = (
    "you your yours yourself yourselves u ur du dich dir dein deine euch "
    "tu toi ton tes vous votre tú tus usted ustedes vosotros"
)

# Terms are whole words (0) and their 4-, 6- and 8-byte prefixes, which match inflected forms.
TERM_BYTES = (0, 4, 6, 8)
# Strength is 0 for an uninformative term and near 1 for a term that occurs only in toxic texts.
STRENGTH_TIERS = (0.12, 0.3, 0.5)

_SMOOTHING_TEXTS = 10
_SECOND_PERSON_RADIUS = 4
_PASSAGE_WORDS = 50
# Lowercases text and maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = ASCII_LOWER.translate(bytes.maketrans(b"013457@$", b"oieastas"))
_WORD_BYTES = byte_class(rb"[a-z0-9\x80-\xFF]")
_LETTERS = byte_class(rb"[A-Za-z]")
_UPPERCASE = byte_class(rb"[A-Z]")
_EMPHASIS_MARKS = byte_class(rb"[!?]")
_PUNCTUATION = byte_class(rb"[!-/:-@\[-`{-~]")
_OBFUSCATION_CHARS = byte_class(rb"[0-9@$*#!]")


def split_words(texts: pa.Array) -> Words:
    return Words.split(texts, _WORD_BYTES, _LEETSPEAK_TABLE)


def hash_terms(words: Words) -> list[np.ndarray]:
    """Return one array of per-word term hashes for each entry of ``TERM_BYTES``."""
    return [
        (words.hashes(size) + np.uint64(size)).view(np.int64) for size in TERM_BYTES
    ]


def term_strength(toxic_count, total_count, base_rate: float):
    """Return how far a term shifts the toxic rate from ``base_rate`` to 1, smoothed for rare terms.

    ``total_count`` texts contain the term, and ``toxic_count`` of them are toxic. Both may be
    arrays or columns.
    """
    return (
        (toxic_count - total_count * base_rate)
        / (total_count + _SMOOTHING_TEXTS)
        / (1 - base_rate)
    )


@dataclass(frozen=True)
class Lexicon:
    """Learned terms with their toxic and total document frequencies in the training set."""

    terms: np.ndarray
    toxic: np.ndarray
    total: np.ndarray
    base_rate: float

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.terms)

    def strengths(self, terms: np.ndarray, labels: np.ndarray | None) -> np.ndarray:
        """Return the strength of each term, using leave-one-out counts if ``labels`` is given."""
        indices = self._index.get_indexer(terms)
        matched = np.flatnonzero(indices >= 0)
        toxic_count = self.toxic[indices[matched]]
        total_count = self.total[indices[matched]]
        if labels is not None:
            toxic_count = toxic_count - labels[matched]
            total_count = total_count - 1
        strengths = np.zeros(len(terms))
        strengths[matched] = term_strength(toxic_count, total_count, self.base_rate)
        return strengths


def dense_features(
    texts: pa.Array, lexicon: Lexicon, labels: np.ndarray | None = None
) -> dict[str, np.ndarray]:
    """Compute one value per text for each feature. Pass ``labels`` for the lexicon's training texts.

    All features are rates, since raw counts would make any sufficiently long text look toxic.
    """
    words = split_words(texts)
    text_indices = offsets_to_parent_indices(words.offsets)
    terms = hash_terms(words)
    word_labels = None if labels is None else labels[text_indices]
    word_strength, *prefix_strengths = (
        lexicon.strengths(hashes, word_labels) for hashes in terms
    )
    stem_strength = np.maximum.reduce(prefix_strengths)
    word_counts = np.maximum(words.counts, 1)
    is_insult = _build_term_index(INSULTS).get_indexer(terms[0]) >= 0
    is_second_person = _build_term_index(SECOND_PERSON).get_indexer(terms[0]) >= 0
    is_abusive = is_insult | (
        np.maximum(word_strength, stem_strength) >= STRENGTH_TIERS[1]
    )

    # Pad the positions between texts so that no window crosses a text boundary.
    positions = np.arange(len(text_indices)) + text_indices * _PASSAGE_WORDS
    is_targeted = np.zeros(len(text_indices), bool)
    is_targeted[is_abusive] = (
        _count_within_radius(
            positions[is_second_person], positions[is_abusive], _SECOND_PERSON_RADIUS
        )
        > 0
    )
    # Use the peak density over passages so that a long, otherwise clean text does not dilute it.
    peaks = {}
    is_strong = is_insult | (word_strength >= STRENGTH_TIERS[-1])
    for name, mask in {
        "insult": is_insult,
        "strong": is_strong,
        "abusive": is_abusive,
    }.items():
        window_counts = _count_within_radius(
            positions[mask], positions[mask], _PASSAGE_WORDS // 2
        )
        peaks[f"{name}_peak"] = np.zeros(len(texts))
        np.maximum.at(
            peaks[f"{name}_peak"], text_indices[mask], window_counts / _PASSAGE_WORDS
        )

    masks = {
        "insult": is_insult,
        "second_person": is_second_person,
        "abusive": is_abusive,
        "aimed": is_targeted,
    }
    for tier, threshold in enumerate(STRENGTH_TIERS):
        masks |= {
            f"word_tier{tier}": word_strength >= threshold,
            f"stem_tier{tier}": stem_strength >= threshold,
        }
    densities = {
        f"{name}_density": count_per_segment(mask, words.offsets) / word_counts
        for name, mask in masks.items()
    }
    return densities | peaks | _style_rates(texts, word_counts)


@cache
def _build_term_index(words: str) -> pd.Index:
    return pd.Index(hash_terms(split_words(pa.array([words])))[0]).unique()


def _count_within_radius(
    positions: np.ndarray, centres: np.ndarray, radius: int
) -> np.ndarray:
    """Count the sorted ``positions`` within ``radius`` (inclusive) of each centre."""
    return np.searchsorted(positions, centres + radius + 1) - np.searchsorted(
        positions, centres - radius
    )


def _style_rates(texts: pa.Array, word_counts: np.ndarray) -> dict[str, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    content = data.tobytes()
    is_letter = in_byte_class(content, _LETTERS)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    between_letters = (
        np.roll(is_letter, 1)
        & np.roll(is_letter, -1)
        & ~is_boundary[:-1]
        & ~is_boundary[1:]
    )
    is_elongated = (
        between_letters & (data == np.roll(data, 1)) & (data == np.roll(data, -1))
    )
    masks = {
        "exclamations": in_byte_class(content, _EMPHASIS_MARKS),
        "punctuation": in_byte_class(content, _PUNCTUATION),
        "masked_letters": in_byte_class(content, _OBFUSCATION_CHARS) & between_letters,
        "stretched_letters": is_elongated,
    }
    rates = {
        name: count_per_segment(mask, offsets) / word_counts
        for name, mask in masks.items()
    }
    uppercase_counts = count_per_segment(in_byte_class(content, _UPPERCASE), offsets)
    return rates | {"capitals": uppercase_counts / np.maximum(np.diff(offsets), 1)}
