"""Fuzzy matching of lexicon terms in text using a Levenshtein automaton.

Terms are stored in a trie. While reading a word, the automaton tracks a set of trie nodes, each
with the minimum edit distance needed to reach it (Schulz and Mihov, 2002). These sets are the
states of a DFA whose transition table is built lazily. All words in a batch are processed together
with one table lookup per character, and most are rejected after a few characters.
"""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Map leetspeak characters to the letters they replace. Punctuation only counts inside a word.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
IN_WORD_SYMBOLS = "@$!*"
# Minimum term lengths that allow one and two edits, respectively. Stems must match exactly.
EDIT_LENGTH_THRESHOLDS = (5, 9)

BREAK, OTHER_LETTER = 0, 1
DEAD, START = 0, 1
UNKNOWN = -1

State = tuple[tuple[int, int], ...]


class Term(NamedTuple):
    """A whole word, or a prefix if ``stem`` is set. Weight 0 allowlists a harmless look-alike."""

    text: str
    weight: float = 1.0
    stem: bool = False


class TermMatches(NamedTuple):
    """Start and end offsets (in code points), term index and edit distance of each match."""

    starts: np.ndarray
    ends: np.ndarray
    terms: np.ndarray
    edits: np.ndarray


class LexiconAutomaton:
    """Matches each word to the closest term by edit distance, preferring whole words on ties."""

    def __init__(self, terms: Sequence[Term]):
        self.terms = list(terms)
        alphabet = sorted(
            {
                _normalize_character(character)
                for term in terms
                for character in term.text
            }
        )
        self.symbols = {
            letter: symbol for symbol, letter in enumerate(alphabet, OTHER_LETTER + 1)
        }
        self.children: list[dict[int, int]] = [{}]
        self.budgets = [0]
        self.word_at: dict[int, int] = {}
        self.stem_at: dict[int, int] = {}
        for term_id, term in enumerate(terms):
            self._insert(term_id, term)

        self.symbol_of = np.full(0, UNKNOWN, np.int16)
        self.states: list[State] = []
        self.numbers: dict[State, int] = {}
        self.table = np.full((64, len(alphabet) + 2), UNKNOWN, np.int32)
        self.verdicts = np.full((64, 2), UNKNOWN, np.int32)
        self._number({})
        self._number({0: 0})

    def find(self, text: str) -> TermMatches:
        """Return the words of ``text`` that match a term, in order."""
        symbols = self._read(text)
        boundaries = np.flatnonzero(
            np.diff(symbols != BREAK, prepend=False, append=False)
        )
        starts, ends = boundaries[::2], boundaries[1::2]
        final_states = np.zeros(len(starts), np.int32)
        word_ids = np.arange(len(starts))
        states = np.full(len(starts), START)
        positions = starts
        while len(word_ids):
            states = self._advance(states, symbols[positions])
            positions = positions + 1
            is_finished = positions == ends[word_ids]
            final_states[word_ids[is_finished]] = states[is_finished]
            active = np.flatnonzero(~is_finished & (states != DEAD))
            word_ids = word_ids[active]
            states = states[active]
            positions = positions[active]
        matched = np.flatnonzero(self.verdicts[final_states, 0] != UNKNOWN)
        return TermMatches(
            starts[matched], ends[matched], *self.verdicts[final_states[matched]].T
        )

    def _insert(self, term_id: int, term: Term) -> None:
        node, max_edits = 0, _max_edit_distance(term)
        self.budgets[0] = max(self.budgets[0], max_edits)
        for symbol in (
            self.symbols[_normalize_character(character)] for character in term.text
        ):
            node = self.children[node].setdefault(symbol, len(self.children))
            if node == len(self.children):
                self.children.append({})
                self.budgets.append(0)
            self.budgets[node] = max(self.budgets[node], max_edits)
        (self.stem_at if term.stem else self.word_at).setdefault(node, term_id)

    def _read(self, text: str) -> np.ndarray:
        """Encode text as automaton symbols, with ``BREAK`` as the word separator."""
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        pad_length = int(code_points.max(initial=0)) + 1 - len(self.symbol_of)
        self.symbol_of = np.pad(
            self.symbol_of, (0, max(pad_length, 0)), constant_values=UNKNOWN
        )
        symbols = self.symbol_of[code_points]
        if (is_uncached := symbols == UNKNOWN).any():
            for character in map(chr, np.unique(code_points[is_uncached])):
                is_word_char = (
                    unicodedata.category(character)[0] in "LMN"
                    or character in IN_WORD_SYMBOLS
                )
                symbol = (
                    self.symbols.get(_normalize_character(character), OTHER_LETTER)
                    if is_word_char
                    else BREAK
                )
                self.symbol_of[ord(character)] = symbol
            symbols = self.symbol_of[code_points]
        is_punct = np.logical_or.reduce(
            [code_points == ord(punct) for punct in IN_WORD_SYMBOLS]
        )
        is_letter = np.pad((symbols != BREAK) & ~is_punct, 1)
        punct_indices = np.flatnonzero(is_punct)
        symbols[
            punct_indices[~(is_letter[punct_indices] & is_letter[punct_indices + 2])]
        ] = BREAK
        return symbols

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        flat_indices = states * np.int64(self.table.shape[1]) + symbols
        next_states = self.table.take(flat_indices)
        if (is_uncached := next_states == UNKNOWN).any():
            for flat_index in np.unique(flat_indices[is_uncached]).tolist():
                state, symbol = divmod(flat_index, self.table.shape[1])
                next_state = self._number(self._step(self.states[state], symbol))
                self.table[state, symbol] = next_state
            next_states = self.table.take(flat_indices)
        return next_states

    def _step(self, state: State, symbol: int) -> dict[int, int]:
        """Consume a symbol as a match, insertion or substitution.

        Node -n represents any suffix after the stem that ends at node n.
        """
        transitions = []
        for node, edits in state:
            if node < 0 or (node in self.stem_at and not edits):
                transitions.append((-abs(node), 0))
            if node >= 0 and symbol in self.children[node]:
                transitions.append((self.children[node][symbol], edits))
            if node >= 0 and edits < self.budgets[node]:
                transitions += [
                    (target, edits + 1)
                    for target in (node, *self.children[node].values())
                ]
        allowed = (
            transition
            for transition in transitions
            if transition[1] <= self.budgets[abs(transition[0])]
        )
        return dict(sorted(allowed, reverse=True))

    def _number(self, edits_by_node: dict[int, int]) -> int:
        """Add the nodes reachable by deletions (the epsilon closure) and return the state id."""
        stack = [node for node in edits_by_node if node >= 0]
        while stack:
            node = stack.pop()
            for child in self.children[node].values():
                if edits_by_node[node] < min(
                    self.budgets[child], edits_by_node.get(child, np.inf) - 1
                ):
                    edits_by_node[child] = edits_by_node[node] + 1
                    stack.append(child)
        state = tuple(sorted(edits_by_node.items()))
        state_id = self.numbers.setdefault(state, len(self.states))
        if state_id == len(self.states):
            self.states.append(state)
            if state_id == len(self.table):
                self.table, self.verdicts = (
                    np.pad(array, ((0, state_id), (0, 0)), constant_values=UNKNOWN)
                    for array in (self.table, self.verdicts)
                )
            self.verdicts[state_id] = self._verdict(state)
        return state_id

    def _verdict(self, state: State) -> tuple[int, int]:
        """Return the best match's term index and edit distance for a word ending in this state."""
        candidates = [(self.word_at.get(node), edits) for node, edits in state]
        candidates += [(self.stem_at.get(abs(node)), edits) for node, edits in state]
        matches = [
            (edits, self.terms[term_id].stem, -self.terms[term_id].weight, term_id)
            for term_id, edits in candidates
            if term_id is not None and edits <= _max_edit_distance(self.terms[term_id])
        ]
        edits, *_, term_id = min(matches, default=(UNKNOWN, UNKNOWN))
        return term_id, edits


def _normalize_character(character: str) -> str:
    return character.lower()[0].translate(LEETSPEAK_TABLE)


def _max_edit_distance(term: Term) -> int:
    if term.stem or not term.weight:
        return 0
    return sum(len(term.text) >= min_length for min_length in EDIT_LENGTH_THRESHOLDS)
