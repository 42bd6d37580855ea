"""Build generalized suffix automata over passages and compute matching statistics against them.

Based on Blumer et al., "The Smallest Automaton Recognizing the Subwords of a Text" (1985).
"""

from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np

from roadflow.llm.arrays import Ragged, lengths_to_offsets, expand_ranges

_ROOT, _NONE = 0, -1
_LETTER_BITS = 32
_UNKNOWN_LETTER = 2**_LETTER_BITS - 1


class Automata(NamedTuple):
    """One or more suffix automata stored in flat arrays, using about 50 bytes per symbol.

    Automaton ``i`` starts at state ``roots[i]``. Its sorted symbols are stored in ``alphabets``
    starting at ``alphabet_offsets[i]``, and each symbol is encoded as its rank there (its *letter*).
    ``moves`` holds the sorted transition keys, each packing a state and a letter into one integer,
    and ``targets`` holds their destination states. Each state has a suffix link, a maximum length
    and the rank of the earliest document it occurs in.
    """

    roots: np.ndarray
    alphabet_offsets: np.ndarray
    alphabets: np.ndarray
    moves: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    lengths: np.ndarray
    earliest: np.ndarray


def build_automaton(passages: Ragged, doc_ranks: np.ndarray) -> Automata:
    """Build a suffix automaton over ``passages``, indexing only the earliest of any duplicates."""
    alphabet, letters = np.unique(passages.values, return_inverse=True)
    rows = list(Ragged(letters, passages.offsets).rows())
    first_indices = {}
    for idx in np.argsort(doc_ranks).tolist():
        first_indices.setdefault(rows[idx].tobytes(), idx)

    state_tables = transitions, links, lengths, min_ranks = [{}], [_NONE], [0], [0]
    for idx in first_indices.values():
        last, doc_rank = _ROOT, int(doc_ranks[idx])
        for letter in rows[idx].tolist():
            if letter in transitions[last]:
                last = _get_or_clone_state(state_tables, last, letter)
                continue
            state, last = last, len(transitions)
            transitions.append({})
            links.append(_ROOT)
            lengths.append(lengths[state] + 1)
            min_ranks.append(doc_rank)
            while state != _NONE and letter not in transitions[state]:
                transitions[state][letter] = last
                state = links[state]
            if state != _NONE:
                links[last] = _get_or_clone_state(state_tables, state, letter)

    states = np.repeat(
        np.arange(len(transitions)), np.fromiter(map(len, transitions), np.int64)
    )
    keys = states << _LETTER_BITS | np.fromiter(
        chain.from_iterable(transitions), np.int64
    )
    targets = np.fromiter(chain.from_iterable(map(dict.values, transitions)), np.int32)
    order = np.argsort(keys, kind="stable")
    return Automata(
        np.array([_ROOT]),
        np.array([0, len(alphabet)]),
        alphabet,
        keys[order],
        targets[order],
        np.maximum(links, _ROOT, dtype=np.int32),
        np.array(lengths, np.int32),
        np.array(min_ranks),
    )


def _get_or_clone_state(state_tables: tuple[list, ...], state: int, letter: int) -> int:
    """Return the state whose longest string is that of ``state`` plus ``letter``, cloning if needed."""
    transitions, links, lengths, min_ranks = state_tables
    target = transitions[state][letter]
    if lengths[target] == lengths[state] + 1:
        return target
    clone = len(transitions)
    transitions.append(transitions[target].copy())
    links.append(links[target])
    lengths.append(lengths[state] + 1)
    min_ranks.append(min_ranks[target])
    links[target] = clone
    while state != _NONE and transitions[state].get(letter) == target:
        transitions[state][letter] = clone
        state = links[state]
    return clone


def concat_automata(automata: Sequence[Automata]) -> Automata:
    """Concatenate automata from :func:`build_automaton` into one set of arrays, preserving order."""
    roots = lengths_to_offsets([len(automaton.links) for automaton in automata])[:-1]
    renumbered = (
        automaton._replace(
            moves=automaton.moves + (root << _LETTER_BITS),
            targets=automaton.targets + root,
            links=automaton.links + root,
        )
        for automaton, root in zip(automata, roots.tolist())
    )
    alphabet_offsets = lengths_to_offsets(
        [len(automaton.alphabets) for automaton in automata]
    )
    combined = Automata(*map(np.concatenate, zip(*renumbered)))
    return combined._replace(roots=roots, alphabet_offsets=alphabet_offsets)


def matching_statistics(
    automata: Automata,
    automaton_ids: np.ndarray,
    passages: Ragged,
    doc_ranks: np.ndarray,
) -> np.ndarray:
    """Return the length of the longest match with an earlier document that ends at each symbol.

    ``automaton_ids`` selects the automaton for each passage. Passages are processed in lockstep: on
    every iteration, each one either consumes a symbol or follows a suffix link.
    """
    letters = _encode_symbols(automata, automaton_ids, passages)
    match_lengths = np.zeros(len(passages.values), np.int32)
    pos, end = passages.offsets[:-1], passages.offsets[1:]
    state, length = automata.roots[automaton_ids], np.zeros(
        len(automaton_ids), np.int32
    )
    while len(automata.moves) and (active := pos < end).any():
        if not active.all():
            pos, end, state, length, doc_ranks = (
                array[active] for array in (pos, end, state, length, doc_ranks)
            )
        key = state << _LETTER_BITS | letters[pos]
        key_idx = np.minimum(
            np.searchsorted(automata.moves, key), len(automata.moves) - 1
        )
        target = automata.targets[key_idx]
        link = automata.links[state]
        is_match = (automata.moves[key_idx] == key) & (
            automata.earliest[target] < doc_ranks
        )
        match_lengths[pos] = length = np.where(
            is_match, length + 1, automata.lengths[link]
        )
        pos = pos + (is_match | (link == state))
        state = np.where(is_match, target, link).astype(np.int64)
    return match_lengths


def matched_windows(
    automata: Automata,
    automaton_ids: np.ndarray,
    passages: Ragged,
    doc_ranks: np.ndarray,
    width: int,
) -> np.ndarray:
    """Flag the start of each window of ``width`` symbols that occurs in an earlier document."""
    return np.roll(
        matching_statistics(automata, automaton_ids, passages, doc_ranks) >= width,
        1 - width,
    )


def _encode_symbols(
    automata: Automata, automaton_ids: np.ndarray, passages: Ragged
) -> np.ndarray:
    letters = np.full(len(passages.values), _UNKNOWN_LETTER, np.uint32)
    for automaton_id, alphabet in enumerate(
        Ragged(automata.alphabets, automata.alphabet_offsets).rows()
    ):
        if len(alphabet):
            row_indices = np.flatnonzero(automaton_ids == automaton_id)
            positions = expand_ranges(
                passages.offsets[row_indices], passages.offsets[row_indices + 1]
            ).values
            ranks = np.searchsorted(alphabet, passages.values[positions])
            in_alphabet = (
                alphabet.take(ranks, mode="clip") == passages.values[positions]
            )
            letters[positions[in_alphabet]] = ranks[in_alphabet]
    return letters
