"""Word-level suffix automaton for a shard of passages (Blumer et al., 1985)."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """A suffix automaton stored as per-state arrays: transitions, suffix link, length of the longest
    word sequence, and whether the state's sequences occur more than once.
    """

    moves: list[dict[str | int, int]]
    links: list[int]
    lengths: list[int]
    repeated: bytearray

    @classmethod
    def of(cls, passage_counts: Mapping[str, int]) -> SuffixAutomaton:
        """Build an automaton from passages (words joined by single spaces) and their occurrence counts."""
        transitions: list[dict[str | int, int]] = [{}]
        links = [-1]
        lengths = [0]
        duplicate_passage_states = []
        last = 0
        for passage_index, (passage, count) in enumerate(passage_counts.items()):
            # The index is a unique sentinel that equals no word, so matches can't cross passages.
            for word in (*passage.split(" "), passage_index):
                state, last = last, len(transitions)
                transitions.append({})
                links.append(0)
                lengths.append(lengths[state] + 1)
                if count > 1:
                    duplicate_passage_states.append(last)
                while (
                    state >= 0
                    and (target := transitions[state].setdefault(word, last)) == last
                ):
                    state = links[state]
                if state < 0:
                    continue
                if lengths[target] == lengths[state] + 1:
                    links[last] = target
                    continue
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                links.append(links[target])
                lengths.append(lengths[state] + 1)
                links[target] = links[last] = clone
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word] = clone
                    state = links[state]
        # A suffix link's target has strictly more end positions than its source, so it is repeated.
        repeated = bytearray(len(transitions))
        for state in (*links[1:], *duplicate_passage_states):
            repeated[state] = 1
        return cls(transitions, links, lengths, repeated)

    def matching_statistics(self, words: list[str]) -> Iterator[int]:
        """Yield the length of the longest sequence ending at each word that is repeated in the shard."""
        transitions, links, lengths, repeated = self
        state = length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = links[state]
                length = lengths[state]
            state = transitions[state].get(word, 0)
            length = length + 1 if state else 0
            yield length if repeated[state] or not state else lengths[links[state]]

    def repeated_spans(self, passage: str, min_length: int) -> list[tuple[int, int]]:
        """Return the maximal word spans covered by repeated sequences of at least ``min_length`` words."""
        spans: list[tuple[int, int]] = []
        for end, length in enumerate(self.matching_statistics(passage.split(" ")), 1):
            if length >= min_length:
                start = (
                    spans.pop()[0]
                    if spans and spans[-1][1] >= end - length
                    else end - length
                )
                spans.append((start, end))
        return spans
