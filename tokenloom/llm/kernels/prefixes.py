"""Prefix filtering for set similarity joins, using k-wise signatures for frequent tokens.

All sets use one global token order, rarest first. Each token is assigned a class ``k`` by frequency
and a group within that class by hash. A *signature* is a combination of ``k`` tokens from one
group. Two sets with no common signature share at most ``k - 1`` tokens per group, so each additional
token in a group implies one mismatch. The prefix is extended until it implies more mismatches than
the threshold allows. Two sets that meet the threshold therefore always share a prefix signature
(Wang et al., "Local similarity search for unstructured text", 2016).

The number of groups depends on the *scale*, the floor of log2 of the smaller set's size. This keeps
each group in a prefix to a few tokens, and the signature count proportional to the prefix length.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np

from tokenloom.llm.kernels.arrays import concat_ranges, is_run_start

# Target number of prefix tokens beyond ``k - 1`` per group, for the smallest sets at a given scale.
_EXCESS_PER_GROUP = 1.5


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """Return ``ceil(log2(count))``, the token sort key: 0 for one set, 1 for two, 2 for up to four."""
    return np.frexp(np.asarray(counts) - 1)[1].astype(np.uint8)


@dataclass(frozen=True)
class PrefixScheme:
    """Generates prefix signatures for a Jaccard similarity ``threshold``.

    Tokens that occur in up to ``class_limits[0]`` sets are used individually, those in up to
    ``class_limits[1]`` are combined in pairs, and so on. Limits are rounded up to powers of two.
    """

    threshold: Fraction
    class_limits: tuple[int, ...]

    def max_missing(self, sizes: np.ndarray | int) -> np.ndarray | int:
        """Return how many of a set's tokens another set can lack while meeting the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return sizes * (denominator - numerator) // denominator

    def signatures(
        self, tokens: np.ndarray, levels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures of a set, given its sorted ``tokens`` and their ``frequency_levels``.

        Also returns, for each signature, an upper bound on the overlap with another set if it is
        their first common signature. Tokens unique to this set count toward the prefix but produce
        no signatures.
        """
        order = np.argsort(levels, kind="stable")
        size = len(tokens)
        min_match_size = size - self.max_missing(size)
        scales = range(min_match_size.bit_length() - 1, size.bit_length())
        scale_results = [
            self._at_scale(tokens[order], levels[order], scale) for scale in scales
        ]
        signatures, missing_counts = map(np.concatenate, zip(*scale_results))
        return signatures, size - missing_counts

    @cached_property
    def _class_levels(self) -> np.ndarray:
        return frequency_levels(np.array(self.class_limits, np.int64))

    def _largest_class(self, scale: int, group_count: int) -> int:
        """Return the largest class ``k`` for which every set at this scale still has a valid prefix.

        The first ``k - 1`` tokens in each group of class ``k`` imply no mismatch. Very small sets
        and low thresholds leave too little slack, so their frequent tokens use a lower class.
        """
        slack = math.ceil(self.threshold * 2**scale) - 1
        classes = range(1, len(self.class_limits) + 2)
        return max(k for k in classes if group_count * sum(range(k)) <= slack)

    def _at_scale(
        self, tokens: np.ndarray, levels: np.ndarray, scale: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures, each with its missing token count if no earlier one is shared."""
        group_count = max(int(self.max_missing(2**scale) / _EXCESS_PER_GROUP), 1)
        max_class = self._largest_class(scale, group_count)
        classes = 1 + np.searchsorted(self._class_levels[: max_class - 1], levels)
        groups = classes * group_count + (tokens % group_count).astype(np.int64)
        group_order = np.argsort(groups, kind="stable")
        positions = np.arange(len(tokens))
        ranks = positions - np.maximum.accumulate(
            positions * is_run_start(groups[group_order])
        )
        completes_signature = np.empty(len(tokens), bool)
        completes_signature[group_order] = ranks >= classes[group_order] - 1
        missing_counts = np.cumsum(completes_signature) - 1
        is_signature_end = (
            completes_signature
            & (missing_counts <= self.max_missing(len(tokens)))
            & (levels > 0)
        )

        # Enumerate combinations from their last token, extending with each earlier token in the group.
        indices = np.flatnonzero(is_signature_end[group_order])
        grouped_tokens = tokens[group_order]
        hashes, target_lengths, missing_counts = (
            grouped_tokens[indices] + scale,
            classes[group_order[indices]],
            missing_counts[group_order[indices]],
        )
        for length in range(1, len(self.class_limits) + 1):
            is_incomplete = target_lengths > length
            fanout = np.where(is_incomplete, ranks[indices], 1)
            indices = concat_ranges(indices - ranks[indices] * is_incomplete, fanout)
            hashes, target_lengths, missing_counts = (
                np.repeat(array, fanout)
                for array in (hashes, target_lengths, missing_counts)
            )
            hashes += grouped_tokens[indices] * (target_lengths > length)
        return hashes, missing_counts
