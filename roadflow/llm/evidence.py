"""Check whether a window of a document leaks a benchmark item. Words are represented as hashes."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

# Sharing an n-gram of this length with an item counts as a leak, regardless of context.
VERBATIM_WORDS = 13
MIN_OVERLAP, MIN_SUBSEQUENCE = 0.5, 0.6
# Items with fewer words are too short for fuzzy matching and must match in full.
MIN_REWORDED = 5
# Extra words allowed in a match window beyond the length of the item and its answer.
SLACK_WORDS = 64


class LeakEvidence(NamedTuple):
    """An item's in-order word match ratio, IDF-weighted overlap, and whether its answer appears."""

    subsequence: float
    overlap: float
    has_answer: bool


class Item:
    """A benchmark item's words and answer, preprocessed for repeated comparisons."""

    def __init__(
        self, words: Sequence[int], idf: Sequence[float], answer: Sequence[int]
    ):
        self._length = len(words)
        self._answer = tuple(answer)
        self._weights = dict(zip(words, idf))
        self._total_weight = sum(self._weights.values())
        self._quote_length = min(self._length, VERBATIM_WORDS)
        self._quotes = _runs(words, self._quote_length)
        self._places = build_position_masks(words)

    def evidence_in(self, words: Sequence[int]) -> LeakEvidence | None:
        """Return the evidence that ``words`` leak the item, or None if they do not.

        A verbatim match of a long n-gram or the whole item is a leak. So is an IDF-weighted overlap
        of at least half, combined with either most of the item's words in order (an edited copy)
        or its answer (a paraphrase).
        """
        shared_words = [word for word in words if word in self._weights]
        overlap = sum(map(self._weights.get, set(shared_words))) / self._total_weight
        lcs_len = lcs_length(self._places, self._length, shared_words)
        verbatim = lcs_len >= self._quote_length and self._quotes & _runs(
            words, self._quote_length
        )
        if not verbatim and (overlap < MIN_OVERLAP or self._length < MIN_REWORDED):
            return None
        is_edited_copy = lcs_len >= max(
            MIN_SUBSEQUENCE * self._length, self._quote_length
        )
        has_answer = self._answer in _runs(words, len(self._answer))
        evidence = LeakEvidence(lcs_len / self._length, min(overlap, 1.0), has_answer)
        return evidence if verbatim or is_edited_copy or has_answer else None

    def best_stretch(
        self, words: Sequence[int], width: int, lower_bound: LeakEvidence | None = None
    ) -> tuple[LeakEvidence, int] | None:
        """Return the evidence and start offset of the best window of ``width`` words.

        Returns None if no window has evidence above ``lower_bound``. Adding words never weakens
        the evidence, so ranges of adjacent windows can be pruned together (branch and bound).
        """
        best = None
        stack = [(0, max(len(words) - width, 0))]
        while stack:
            first, last = stack.pop()
            evidence = self.evidence_in(words[first : last + width])
            if not evidence or (lower_bound and evidence <= lower_bound):
                continue
            if first == last:
                best, lower_bound = (evidence, first), evidence
            else:
                middle = (first + last) // 2
                stack += [(middle + 1, last), (first, middle)]
        return best


def build_position_masks(words: Sequence[int]) -> dict[int, int]:
    """Map each word to a bitmask of the positions where it occurs."""
    masks = defaultdict(int)
    for position, word in enumerate(words):
        masks[word] |= 1 << position
    return dict(masks)


def lcs_length(
    position_masks: Mapping[int, int], length: int, words: Sequence[int]
) -> int:
    """Return the length of the longest common subsequence of ``words`` and a reference text.

    The reference is given by its :func:`build_position_masks` output and its ``length``. Each
    dynamic programming row is packed into one integer, as in Hyyrö, "Bit-Parallel LCS-length
    Computation Revisited" (2004).
    """
    row = full_mask = (1 << length) - 1
    for word in words:
        matched = row & position_masks.get(word, 0)
        row = (row + matched | row - matched) & full_mask
    return length - row.bit_count()


def _runs(words: Sequence[int], length: int) -> set[tuple[int, ...]]:
    return set(zip(*(words[offset:] for offset in range(length))))
