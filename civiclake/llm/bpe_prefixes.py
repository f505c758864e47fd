"""BPE encoding by dynamic programming over prefixes.

A token sequence is the BPE encoding of its text if and only if each adjacent pair is the encoding of its
own text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Every prefix therefore has a
unique last token: the one that ends there and is compatible with the last token of the preceding prefix.
An automaton enumerates the tokens that end at each position, and backtracking recovers the ids.
"""

import math
from collections.abc import Callable, Mapping

import numpy as np

from civiclake.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets
from civiclake.llm.texts import Texts

# Pieces up to this length are vectorized, one byte per step. Longer ones are too rare to amortize the step overhead.
_LOCKSTEP_BYTES = 48
_ID_BITS = 21
_MEMO_BITS = 20


class PrefixEncoder:
    """BPE encoder. `spellings` maps token ids to bytes; `merges` lists (left, right, result) rules in rank order."""

    def __init__(self, spellings: Mapping[int, bytes], merges: np.ndarray):
        # Sentinel id for the last token of the empty prefix. It is in no merge rule, so any token may follow it.
        self._start = max(spellings) + 1
        self._rules = _MergeRules(spellings, merges)
        self._suffixes = _SuffixMatcher(
            {token: spellings[token] for token in self._rules.reachable}
        )
        self._lengths = np.array(
            [len(spellings.get(token, b"")) for token in range(self._start)]
        )
        self._advance, self._compatible = _Memo(self._suffixes.advance), _Memo(
            self._rules.compatible
        )

    def encode(self, pieces: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Encode all pieces and return the flat token ids and per-piece offsets."""
        starts = pieces.offsets[:-1]
        sizes = np.diff(pieces.offsets)
        token_ending_at = np.full(len(pieces.data), -1, np.int32)
        short_indices = np.flatnonzero(sizes <= _LOCKSTEP_BYTES)
        short_indices = short_indices[
            np.argsort(sizes[short_indices].astype(np.uint8), kind="stable")[::-1]
        ]
        self._encode_in_lockstep(
            pieces.data, starts[short_indices], sizes[short_indices], token_ending_at
        )
        for piece_index in np.flatnonzero(sizes > _LOCKSTEP_BYTES):
            span = slice(*pieces.offsets[piece_index : piece_index + 2])
            self._encode_alone(pieces.data[span].tobytes(), token_ending_at[span])
        is_token_end = token_ending_at >= 0
        return (
            token_ending_at[is_token_end],
            lengths_to_offsets(is_token_end)[pieces.offsets],
        )

    def _encode_alone(self, piece: bytes, token_ending_at: np.ndarray) -> None:
        lengths, longest, shorter = map(
            memoryview, (self._lengths, self._suffixes.longest, self._suffixes.shorter)
        )
        last_tokens, state = [self._start], 0
        for byte in piece:
            state = self._suffixes.advance(state, byte)
            token = longest[state]
            while not self._rules.compatible(last_tokens[-lengths[token]], token):
                token = shorter[token]
            last_tokens.append(token)
        end = len(piece)
        while end:
            token_ending_at[end - 1] = last_tokens[end]
            end -= lengths[last_tokens[end]]

    def _encode_in_lockstep(
        self, data, starts: np.ndarray, sizes: np.ndarray, token_ending_at: np.ndarray
    ) -> None:
        """Batch-encode pieces sorted longest first. `row_offsets[n] + i` is the DP cell for piece i's n-byte prefix."""
        active_counts = np.cumsum(np.bincount(sizes)[::-1])[::-1]
        row_offsets = lengths_to_offsets(active_counts)
        last_tokens = np.full(row_offsets[-1], self._start)
        states = np.zeros(len(sizes), np.int64)
        for end, num_active in enumerate(active_counts[1:], start=1):
            states = self._advance(
                states[:num_active], data[starts[:num_active] + (end - 1)]
            )
            pieces = np.arange(num_active)
            tokens = self._suffixes.longest[states]
            while pieces.size:
                last_tokens[row_offsets[end] + pieces] = tokens
                incompatible = (
                    self._compatible(
                        last_tokens[row_offsets[end - self._lengths[tokens]] + pieces],
                        tokens,
                    )
                    == 0
                )
                pieces = pieces[incompatible]
                tokens = self._suffixes.shorter[tokens[incompatible]]
        pieces, ends = np.arange(len(sizes)), sizes
        while (active := np.flatnonzero(ends)).size:
            pieces, ends = pieces[active], ends[active]
            token_ending_at[starts[pieces] + ends - 1] = tokens = last_tokens[
                row_offsets[ends] + pieces
            ]
            ends = ends - self._lengths[tokens]


class _MergeRules:
    """BPE merge rules, indexed for checking whether two tokens can be adjacent."""

    def __init__(self, spellings: Mapping[int, bytes], merges: np.ndarray):
        num_ids = max(spellings) + 2
        self._rank_of_pair: dict[int, int] = {}
        self._made_at = [-1] * num_ids
        self._left = [None] * num_ids
        self._right = [None] * num_ids
        self.reachable = {
            token for token, token_bytes in spellings.items() if len(token_bytes) == 1
        }
        for rank, (left, right, token) in enumerate(merges.tolist()):
            # A merge never applies if earlier merges prevent its two tokens from being adjacent.
            if (
                left in self.reachable
                and right in self.reachable
                and self.compatible(left, right)
            ):
                self._rank_of_pair[left << _ID_BITS | right] = rank
                self._made_at[token], self._left[token], self._right[token] = (
                    rank,
                    left,
                    right,
                )
                self.reachable.add(token)

    def compatible(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the tokens' concatenated text as exactly these two tokens.

        Undoes their merges in reverse rank order, looking for an earlier merge across the token boundary.
        """
        merge_ranks, rank_limit = self._made_at, math.inf
        while self._rank_of_pair.get(left << _ID_BITS | right, math.inf) >= rank_limit:
            if merge_ranks[left] > merge_ranks[right]:
                rank_limit = merge_ranks[left]
                left = self._right[left]
            elif merge_ranks[right] >= 0:
                # Merges apply left to right, so at equal rank the cross-boundary merge precedes the right token's.
                rank_limit = merge_ranks[right] + 1
                right = self._left[right]
            else:
                return True
        return False


class _SuffixMatcher:
    """Aho-Corasick automaton. `longest` maps a state to its longest match; `shorter` links a match to the next."""

    def __init__(self, spellings: Mapping[int, bytes]):
        bytes_to_id = {token_bytes: token for token, token_bytes in spellings.items()}
        prefixes = sorted(
            {
                token_bytes[:end]
                for token_bytes in bytes_to_id
                for end in range(len(token_bytes) + 1)
            },
            key=len,
        )
        if max(len(prefixes), max(spellings) + 2) >> _ID_BITS:
            raise ValueError("the vocabulary is too large")
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self._children = {}
        self._fallback = [0] * len(states)
        self.longest = np.zeros(len(states), np.int64)
        self.shorter = np.zeros(max(spellings) + 1, np.int64)
        for state, prefix in enumerate(prefixes[1:], start=1):
            if parent := states[prefix[:-1]]:
                self._fallback[state] = self.advance(self._fallback[parent], prefix[-1])
            self._children[parent << 8 | prefix[-1]] = state
            self.longest[state] = suffix_match = self.longest[self._fallback[state]]
            if prefix in bytes_to_id:
                self.longest[state], self.shorter[bytes_to_id[prefix]] = (
                    bytes_to_id[prefix],
                    suffix_match,
                )

    def advance(self, state: int, byte: int) -> int:
        while (child := self._children.get(state << 8 | byte)) is None:
            state = self._fallback[state]
        return child


class _Memo:
    """Applies a function of two ids element-wise, caching recent results in a fixed-size hash table."""

    def __init__(self, function: Callable[[int, int], int]):
        self._function = function
        self._entries = np.full(1 << _MEMO_BITS, -1)

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first << _ID_BITS | second
        slots = (keys.view(np.uint64) * GOLDEN_GAMMA >> (64 - _MEMO_BITS)).view(
            np.int64
        )
        entries = self._entries.take(slots)
        if (cache_misses := np.flatnonzero(entries >> _ID_BITS != keys)).size:
            missing_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
            results = np.array(
                [
                    self._function(*divmod(key, 1 << _ID_BITS))
                    for key in missing_keys.tolist()
                ]
            )
            self._entries[slots[cache_misses]] = entries[cache_misses] = (
                missing_keys << _ID_BITS | results
            )[inverse]
        return entries & ((1 << _ID_BITS) - 1)
