"""Fuzzy matching of words against a lexicon by Levenshtein distance."""

from __future__ import annotations

from collections.abc import Mapping

_MAX_STATES = 50_000

# Pairs of (trie node, minimum edit distance to reach it).
_Positions = frozenset[tuple[int, int]]


class _State(dict):
    """An automaton state. Its dict entries cache the outgoing transitions computed so far."""

    def __init__(self, positions: _Positions, match: tuple[int, str] | None) -> None:
        self.positions = positions
        self.match = match


class LexiconAutomaton:
    """The Levenshtein automata of all terms, intersected with a trie of those terms.

    Terms share the work for common prefixes, and branches that exceed their edit budget are
    pruned. The automaton is determinized lazily, so once the cache is warm a word costs one lookup
    per character, regardless of lexicon size.
    """

    def __init__(self, allowed_edits: Mapping[str, int]) -> None:
        self._children: list[dict[str, int]] = [{}]
        self._budgets = [max(allowed_edits.values(), default=0)]
        self._terms: dict[int, tuple[str, int]] = {}
        for term, max_edits in allowed_edits.items():
            node = 0
            for char in term:
                if char not in self._children[node]:
                    self._children[node][char] = len(self._children)
                    self._children.append({})
                    self._budgets.append(0)
                node = self._children[node][char]
                self._budgets[node] = max(self._budgets[node], max_edits)
            self._terms[node] = (term, max_edits)
        self._forget()

    def match(self, word: str) -> tuple[int, str] | None:
        """Return ``(edit distance, term)`` for the closest term within its edit budget, or None."""
        if len(self._states) > _MAX_STATES:
            self._forget()
        state = self._start
        for char in word:
            if char not in state:
                state[char] = self._state(self._advance(state.positions, char))
            state = state[char]
            if not state.positions:
                return None
        return state.match

    def _forget(self) -> None:
        self._states: dict[_Positions, _State] = {}
        self._start = self._state(self._within_budget([(0, 0)]))

    def _state(self, positions: _Positions) -> _State:
        if positions not in self._states:
            terminals = [
                (edits, *self._terms[node])
                for node, edits in positions
                if node in self._terms
            ]
            matches = [
                (edits, term)
                for edits, term, max_edits in terminals
                if edits <= max_edits
            ]
            self._states[positions] = _State(positions, min(matches, default=None))
        return self._states[positions]

    def _advance(self, positions: _Positions, char: str) -> _Positions:
        """Consume one character as an insertion, match or substitution."""
        pending = [(node, edits + 1) for node, edits in positions]
        for node, edits in positions:
            children = self._children[node].items()
            pending += [(child, edits + (label != char)) for label, child in children]
        return self._within_budget(pending)

    def _within_budget(self, pending: list[tuple[int, int]]) -> _Positions:
        """Return positions within some term's edit budget, including those reached by deletions."""
        min_edits: dict[int, int] = {}
        while pending:
            node, edits = pending.pop()
            if edits < min_edits.get(node, self._budgets[node] + 1):
                min_edits[node] = edits
                pending += [
                    (child, edits + 1) for child in self._children[node].values()
                ]
        return frozenset(min_edits.items())
