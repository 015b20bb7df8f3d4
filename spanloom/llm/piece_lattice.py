"""Viterbi segmentation of words into vocabulary pieces, reusing work across common prefixes.

Iterating over sorted words is a depth-first traversal of their trie. The best segmentation of a
prefix does not depend on what follows it, so the traversal keeps one lattice node per character of
the current path, and each word only adds nodes beyond its common prefix with the previous word.

For a unigram vocabulary the best path has the highest total score. The scores of a BPE vocabulary
are merge ranks, so their sum is meaningless. Instead, a piece may follow another only if applying
BPE to their concatenation yields exactly those two pieces. Exactly one path uses only such
transitions, and it matches the BPE segmentation of the whole word.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

_UNKNOWN_PENALTY = 10.0
_MAX_CACHE_ENTRIES = 1_000_000


@dataclass(frozen=True)
class Vocabulary:
    """Piece ``ids`` and ``scores``, with a fallback for out-of-vocabulary characters.

    Such characters are encoded byte by byte with ``byte_ids`` if set, otherwise as ``unknown_id``.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    by_merging: bool
    unknown_id: int = 0
    byte_ids: tuple[int, ...] = ()

    def ids_of(self, piece: str) -> tuple[int, ...]:
        """Return the token ids for a piece or an out-of-vocabulary character."""
        if piece in self.ids or not self.byte_ids:
            return (self.ids.get(piece, self.unknown_id),)
        return tuple(self.byte_ids[byte] for byte in piece.encode())

    def may_follow(self, prev_piece: str, piece: str) -> bool:
        """Return whether ``piece`` can follow ``prev_piece`` (empty at the start of a word)."""
        if not self.by_merging:
            return True
        parts = list(prev_piece + piece)
        while len(parts) > 1:
            scores = [
                self.scores.get(left + right, -math.inf)
                for left, right in pairwise(parts)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            merge_idx = scores.index(best_score)
            parts[merge_idx] += parts.pop(merge_idx + 1)
        return parts == ([prev_piece, piece] if prev_piece else [piece])


class _MemoDict(dict):
    """A dictionary that computes and caches values for missing keys."""

    __slots__ = ("compute",)

    def __init__(self, compute: Callable):
        self.compute = compute

    def __missing__(self, key):
        self[key] = value = self.compute(key)
        return value


class PrefixViterbi:
    """Viterbi segmentation over a trie of words, with a bounded cache of vocabulary lookups."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._beginnings = {
            piece[:n] for piece in vocabulary.ids for n in range(len(piece) + 1)
        }
        self._unknown_score = (
            min(vocabulary.scores.values(), default=0.0) - _UNKNOWN_PENALTY
        )
        self.n_nodes = 0
        self._forget()

    def encode(self, sorted_words: Iterable[str]) -> tuple[list[int], list[int]]:
        """Return the concatenated token ids and word offsets. Ties go to the longer last piece."""
        if self._n_answers > _MAX_CACHE_ENTRIES:
            self._forget()
        has_unique_path = self._vocabulary.by_merging
        # A node holds the forward score, the last piece and its reversed ids, a backpointer, and
        # a transition table of the pieces that each next character would complete.
        root = (0.0, "", (), None, self._tables[""])
        path = [root]
        prev_word = ""
        ids = []
        offsets = [0]
        for word in sorted_words:
            prefix_len = 0
            for word_char, prev_char in zip(word, prev_word):
                if word_char != prev_char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            node = path[-1]
            for character in word[prefix_len:]:
                (transitions, candidates), node = node[4][character], None
                for back_offset, piece, piece_ids, score, allowed_after in candidates:
                    prev_node = path[back_offset]
                    if allowed_after[prev_node[1]] and (
                        not node or prev_node[0] + score > node[0]
                    ):
                        node = (
                            prev_node[0] + score,
                            piece,
                            piece_ids,
                            prev_node,
                            transitions,
                        )
                        if has_unique_path:
                            break
                path.append(node)
            reversed_ids = []
            while node is not root:
                reversed_ids += node[2]
                node = node[3]
            ids += reversed_ids[::-1]
            offsets.append(len(ids))
            prev_word = word
            self.n_nodes += len(word) - prefix_len
        return ids, offsets

    def _forget(self) -> None:
        self._n_answers = 0
        self._tables = _MemoDict(lambda suffix: _MemoDict(partial(self._step, suffix)))
        self._endings = _MemoDict(self._ending)

    def _step(self, suffix: str, character: str) -> tuple[_MemoDict, list[tuple]]:
        """Return the next transition table and the pieces that ``character`` completes.

        ``suffix`` is the longest suffix of the input so far that is a prefix of some piece.
        """
        self._n_answers += 4
        suffixes = [suffix[start:] + character for start in range(len(suffix) + 1)]
        pieces = [
            text for text in suffixes if text in self._vocabulary.ids or len(text) == 1
        ]
        longest = next((text for text in suffixes if text in self._beginnings), "")
        return self._tables[longest], [self._endings[piece] for piece in pieces]

    def _ending(self, piece: str) -> tuple:
        def can_follow(prev_piece: str) -> bool:
            self._n_answers += 1
            return self._vocabulary.may_follow(prev_piece, piece)

        score = self._vocabulary.scores.get(piece, self._unknown_score)
        return (
            -len(piece),
            piece,
            self._vocabulary.ids_of(piece)[::-1],
            score,
            _MemoDict(can_follow),
        )
