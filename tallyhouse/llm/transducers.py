"""A byte-level BPE tokenizer as two deterministic transducers, for ``llm.token_counts``.

The splitter replaces the tokenizer's regular expression, and its transitions emit cuts between
pieces. The counter replaces the merge loop, and its transitions emit numbers of tokens.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# Character classes. Some letters have dedicated classes to match the contractions 's 't 'm 'd 're 've and 'll.
OTHER, DIGIT, BLANK, SPACE, QUOTE, BORDER, LETTER, STMD, RV, E, L = range(11)
_N_CLASSES = 11
OWN_CLASSES = {SPACE: " ", QUOTE: "'", STMD: "stmd", RV: "rv", E: "e", L: "l"}
# Splitter states, describing the contents of the current piece so far.
(
    _FRESH,
    _LETTERS,
    _DIGITS,
    _OTHERS,
    _ENDS_BLANK,
    _ENDS_SPACE,
    _QUOTED,
    _QUOTED_RV,
    _QUOTED_L,
) = range(9)
_N_STATES = 9
START_STATE = _FRESH
# Splitter output flags: split before the current character, or before the previous one.
CUT_HERE, CUT_BEFORE = 1, 2

_CHUNK_CHARS = 64
_LOCKSTEP_BYTES = 64
_TABLE_BITS = 22


class Splitter:
    """Splits text like the byte-level pre-tokenizer, vectorized across all chunks of the text.

    A chunk's state map gives the exit state for each possible entry state. There are few distinct
    maps, so each gets an id and composing two of them takes a single table lookup.
    """

    def __init__(self):
        table = np.array(
            [
                [_split_step(state, c) for c in range(_N_CLASSES)]
                for state in range(_N_STATES)
            ]
        )
        self._next, self._emitted = table.astype(np.uint8).transpose(2, 0, 1).copy()
        maps = [tuple(range(_N_STATES))]
        for known_map in maps:
            maps.extend(
                sorted(set(map(tuple, self._next[list(known_map)].T)) - set(maps))
            )
        map_ids = {state_map: i for i, state_map in enumerate(maps)}
        self._maps = np.array(maps, np.uint8)
        next_map_ids = [
            [map_ids[tuple(m)] for m in self._next[prev].T] for prev in self._maps
        ]
        self._then_class = np.array(next_map_ids, np.uint16)
        self._then_map = np.array(
            [[map_ids[tuple(m)] for m in self._maps[:, prev]] for prev in self._maps],
            np.uint16,
        )

    def run(self, classes: np.ndarray, state: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the output flags and the entry state at each position of ``classes``."""
        padded = np.append(
            classes, np.full(-len(classes) % _CHUNK_CHARS, BORDER, np.uint8)
        )
        columns = padded.reshape(-1, _CHUNK_CHARS).T.copy()
        chunk_maps = np.zeros(columns.shape[1], np.uint16)
        for column in columns:
            chunk_maps = self._then_class.take(chunk_maps * _N_CLASSES + column)

        states = np.empty_like(columns)
        states[0] = np.append(
            state, self._maps[self._prefix_scan(chunk_maps)[:-1], state]
        )
        for pos in range(1, _CHUNK_CHARS):
            states[pos] = self._next.take(
                states[pos - 1] * _N_CLASSES + columns[pos - 1]
            )
        flags = self._emitted.take(states * _N_CLASSES + columns)
        return flags.T.ravel()[: len(classes)], states.T.ravel()[: len(classes)]

    def _prefix_scan(self, maps: np.ndarray) -> np.ndarray:
        """Compose each chunk's state map with all preceding maps using a Hillis-Steele scan."""
        for stride in (1 << power for power in range((len(maps) - 1).bit_length())):
            maps[stride:] = self._then_map[maps[:-stride], maps[stride:]]
        return maps


def _split_step(state: int, char_class: int) -> tuple[int, int]:
    """Return the splitter's next state and output flags."""
    run_state = {DIGIT: _DIGITS, OTHER: _OTHERS, QUOTE: _OTHERS}.get(
        char_class, _LETTERS if char_class >= LETTER else None
    )
    start_state = {
        QUOTE: _QUOTED,
        BLANK: _ENDS_BLANK,
        SPACE: _ENDS_SPACE,
        BORDER: _FRESH,
    }.get(char_class, run_state)
    if state in (_ENDS_BLANK, _ENDS_SPACE) and char_class != BORDER:
        if run_state is None:
            return start_state, 0
        # Split off the last character of a whitespace run. If it is a space, it joins the next piece.
        return (
            (run_state, CUT_BEFORE)
            if state == _ENDS_SPACE
            else (start_state, CUT_BEFORE | CUT_HERE)
        )
    if (state, char_class) in ((_QUOTED, STMD), (_QUOTED_RV, E), (_QUOTED_L, L)):
        return _FRESH, 0
    if state in (_QUOTED_RV, _QUOTED_L):
        next_state, flags = _split_step(_LETTERS, char_class)
        return next_state, flags | CUT_BEFORE
    if state == _QUOTED:
        return {RV: (_QUOTED_RV, 0), L: (_QUOTED_L, 0)}.get(char_class) or _split_step(
            _OTHERS, char_class
        )
    return (state, 0) if state == run_state else (start_state, CUT_HERE)


class BpeTokenCounter:
    """Counts the BPE tokens in a piece with one table lookup per byte.

    A token sequence is the BPE encoding of its bytes if and only if no adjacent tokens would merge
    across their boundary. So exactly one token ending at a given byte is compatible with the last token
    of the bytes before it. A state lists the candidate tokens, each as its prefix so far, the preceding
    token and the number of tokens counted since. A transition emits the count delta, which is negative
    when a byte merges earlier tokens into one.

    The state space is finite but too large to enumerate, so transitions are compiled lazily and cached
    in a fixed-size hash table, where a collision evicts the existing entry. Each piece starts in state 0.
    """

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._origins = {bytes([byte]): (-1, b"", b"") for byte in range(256)}
        for rank, (left, right) in enumerate(merges):
            if (
                left in self._origins
                and right in self._origins
                and self._stay_apart(left, right, rank)
            ):
                self._origins[left + right] = (rank, left, right)
        self._beginnings = {
            token[:n]: token[:n]
            for token in self._origins
            for n in range(1, len(token) + 1)
        }
        self._unfinished = {prefix[:-1] for prefix in self._beginnings}
        self._states: list[tuple] = [(b"", None, 0)]
        self._numbers = {self._states[0]: 0}
        self._table = None

    @property
    def n_states(self) -> int:
        return len(self._states)

    def run(self, piece: bytes, state: int = 0) -> tuple[int, int]:
        """Consume ``piece`` starting from ``state`` and return the net token count and the final state."""
        table, total = memoryview(self._transitions()), 0
        for byte in piece:
            slot = _hash_slot(state + byte)
            if table[slot, 0] != state + byte:
                table[slot, 0], table[slot, 1], table[slot, 2] = self._compile(
                    state + byte
                )
            state = table[slot, 1]
            total = total + table[slot, 2]
        return total, state

    def run_all(self, pieces: pa.BinaryArray) -> np.ndarray:
        """Return the token count of each complete piece. Vectorized for pieces of up to ``_LOCKSTEP_BYTES`` bytes."""
        offsets = np.frombuffer(pieces.buffers()[1], np.int32)
        data = np.frombuffer(pieces.buffers()[2], np.uint8)
        lengths = np.diff(offsets[: len(pieces) + 1])
        table = self._transitions()
        totals, states = np.zeros((2, len(pieces)), np.int64)
        active = np.flatnonzero(lengths <= _LOCKSTEP_BYTES)
        pos = 0
        while len(active := active[lengths[active] > pos]):
            keys = states[active] + data[offsets[active] + pos]
            transitions = table.take(_hash_slot(keys), axis=0)
            if (is_miss := transitions[:, 0] != keys).any():
                missing_keys, inverse = np.unique(keys[is_miss], return_inverse=True)
                table[_hash_slot(missing_keys)] = compiled = np.array(
                    list(map(self._compile, missing_keys.tolist()))
                )
                transitions[is_miss] = compiled[inverse]
            states[active], pos = transitions[:, 1], pos + 1
            totals[active] += transitions[:, 2]
        for i in np.flatnonzero(lengths > _LOCKSTEP_BYTES):
            totals[i], _ = self.run(pieces[i].as_py())
        return totals

    def forget(self, state: int) -> int:
        """Clear the cached states and transitions to free memory, and return the new id of ``state``."""
        start = self._states[0]
        current = self._states[state >> 8]
        self._states, self._numbers, self._table = [start], {start: 0}, None
        return self._number(current)

    def _transitions(self) -> np.ndarray:
        """Return the transition table, with rows of (key, next state, token count delta)."""
        if self._table is None:
            self._table = np.full((1 << _TABLE_BITS, 3), -1, np.int32)
        return self._table

    def _compile(self, key: int) -> tuple[int, int, int]:
        flat_state = self._states[key >> 8]
        next_byte = bytes([key & 0xFF])
        candidates = [
            (
                self._beginnings[flat_state[i] + next_byte],
                flat_state[i + 1],
                flat_state[i + 2],
            )
            for i in range(0, len(flat_state), 3)
            if flat_state[i] + next_byte in self._beginnings
        ]
        last_token, delta = next(
            (token, 1 - n_counted)
            for token, prev_token, n_counted in candidates
            if token in self._origins
            and (prev_token is None or self._stay_apart(prev_token, token))
        )
        pending = ()
        for token, prev_token, n_counted in candidates:
            if token in self._unfinished:
                pending += (token, prev_token, n_counted + delta)
        return key, self._number((*pending, b"", last_token, 0)), delta

    def _number(self, flat_state: tuple) -> int:
        """Get or assign a state's id. Ids are multiples of 256, so id + byte is a unique transition key."""
        state_id = self._numbers.setdefault(flat_state, len(self._states) << 8)
        if state_id >> 8 == len(self._states):
            self._states.append(flat_state)
        return state_id

    def _stay_apart(
        self, left: bytes, right: bytes, rank_limit: float = math.inf
    ) -> bool:
        """Return whether no merge ranked below ``rank_limit`` crosses the two tokens' boundary as they are built.

        Undoes the tokens' own merges in reverse order. Rank ties go to the leftmost merge.
        """
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False


def _hash_slot(key: int | np.ndarray) -> int | np.ndarray:
    """Map a transition key to its table slot using Fibonacci hashing."""
    return (key * 0x9E3779B1 & 0xFFFFFFFF) >> 32 - _TABLE_BITS
