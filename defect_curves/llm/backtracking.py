"""Linear-time byte-pair encoding (BPE) of a single pre-tokenized piece of text.

A token sequence is the BPE encoding of a text if and only if every adjacent pair is compatible,
meaning that encoding the pair's concatenated text returns the same two tokens. The encoder
greedily takes the longest token that is compatible with the previous one, and backtracks when
there is none. It backtracks from each position at most once.
"""

import sys
from array import array
from collections.abc import Iterable, Mapping

import ahocorasick

_NO_TOKEN = -1
_NO_MERGE_RANK = sys.maxsize
_REMEMBERED_PAIRS = 1 << 19


class BacktrackingEncoder:
    """Backtracking BPE encoder for strings of symbols.

    `alphabet` maps each single-character symbol to its token id, and `merges` lists
    (left, right, merged) token ids in rank order.
    """

    def __init__(
        self,
        size: int,
        alphabet: Mapping[str, int],
        merges: Iterable[tuple[int, int, int]],
    ):
        self._size = size
        self._rank, self._left, self._right = ([_NO_TOKEN] * size for _ in range(3))
        self._merge_rank: dict[int, int] = {}
        self._compatible: dict[int, bool] = {}

        token_to_text = {token: symbol for symbol, token in alphabet.items()}
        for rank, (left, right, merged) in enumerate(merges):
            # Skip unreachable merges, whose two parts can never be adjacent.
            if (
                left in token_to_text
                and right in token_to_text
                and self._stay_apart(left, right)
            ):
                token_to_text[merged] = token_to_text[left] + token_to_text[right]
                self._rank[merged], self._left[merged], self._right[merged] = (
                    rank,
                    left,
                    right,
                )
                self._merge_rank[left * size + right] = rank

        text_to_token = {symbols: token for token, symbols in token_to_text.items()}
        self._length = [0] * size
        self._shorter = [_NO_TOKEN] * size
        self._backwards = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for symbols, token in text_to_token.items():
            prefixes = (symbols[:end] for end in range(len(symbols) - 1, 0, -1))
            self._shorter[token] = next(
                (text_to_token[p] for p in prefixes if p in text_to_token), _NO_TOKEN
            )
            self._length[token] = len(symbols)
            self._backwards.add_word(symbols[::-1], token)
        self._backwards.make_automaton()

    def encode(self, symbols: str) -> list[int]:
        """Return the token ids that result from applying all merges in rank order."""
        # Positions count back from the last symbol. The automaton reports longer matches first.
        longest_match = array("i")
        for pos, token in self._backwards.iter(symbols[::-1]):
            if pos == len(longest_match):
                longest_match.append(token)
        # Dead ends are marked with _NO_TOKEN. This sentinel keeps the end of the text (-1) valid.
        longest_match.append(0)
        size = self._size
        lengths = self._length
        next_prefix = self._shorter
        pair_cache = self._compatible
        tokens, pos = [], len(symbols) - 1
        token = longest_match[pos]
        while pos >= 0:
            if token == _NO_TOKEN:
                longest_match[pos] = _NO_TOKEN
                pos += lengths[tokens[-1]]
                token = next_prefix[tokens.pop()]
                continue
            next_pos = pos - lengths[token]
            is_valid = longest_match[next_pos] != _NO_TOKEN
            if is_valid and tokens:
                is_valid = pair_cache.get(tokens[-1] * size + token)
                if is_valid is None:
                    is_valid = self._note_pair(tokens[-1], token)
            if is_valid:
                tokens.append(token)
                pos, token = next_pos, longest_match[next_pos]
            else:
                token = next_prefix[token]
        return tokens

    def _note_pair(self, left: int, right: int) -> bool:
        if len(self._compatible) >= _REMEMBERED_PAIRS:
            self._compatible.clear()
        is_compatible = self._compatible[left * self._size + right] = self._stay_apart(
            left, right
        )
        return is_compatible

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether two adjacent tokens are compatible.

        Undoes both tokens' merges in reverse rank order, and returns False if a merge across the
        token boundary would have applied earlier.
        """
        ranks, rank_limit = self._rank, _NO_MERGE_RANK
        while (
            self._merge_rank.get(left * self._size + right, _NO_MERGE_RANK)
            >= rank_limit
        ):
            if ranks[left] > ranks[right]:
                rank_limit, left = ranks[left], self._right[left]
            elif ranks[right] != _NO_TOKEN:
                # Rank ties go to the leftmost merge, which is the one across the boundary.
                rank_limit = ranks[right] + 1
                right = self._left[right]
            else:
                return True
        return False
