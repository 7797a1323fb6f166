"""Segmentations of words into the pieces of a fixed public vocabulary, many words at a time.

A word is a row of code points in a matrix of words of equal length. ``Lattice`` finds every piece at every
place of every word, and sums over all ways to cut the words into pieces (the forward algorithm) as well as
over all ways to complete a cut (the backward algorithm). Work is done on whole matrices, not per character.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

import numpy as np

SPACE_MARK = 0x2581
SLOT_BITS = 18
# Up to this length, products of piece probabilities fit a number.
PLAIN_LENGTH = 24
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)


def _hash(codes: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """Hash of one more character after the characters hashed before."""
    start = np.uint64(1) if before is None else before
    return start * _BASE + codes.astype(np.uint64) + np.uint64(1)


@dataclass
class Vocabulary:
    """Pieces of a SentencePiece model: text of every id ('' for control ids), ids of single bytes, and rank.

    ``rank`` orders the pieces by usefulness from 0; byte and control ids have rank -1.
    """

    pieces: list[str]
    byte_ids: np.ndarray
    rank: np.ndarray
    keys: np.ndarray = field(init=False)
    ids: np.ndarray = field(init=False)

    def __post_init__(self):
        found = {}
        for i, piece in enumerate(self.pieces):
            if self.rank[i] >= 0:
                h = None
                for c in piece:
                    h = _hash(np.array([ord(c)]), h)
                found[int(h[0])] = i
        self.longest = max(len(p) for i, p in enumerate(self.pieces) if self.rank[i] >= 0)
        keys = np.array(sorted(found), dtype=np.uint64)
        ids = np.array([found[int(k)] for k in keys], dtype=np.int32)
        self.keys, self.ids = np.zeros(1 << SLOT_BITS, np.uint64), np.full(1 << SLOT_BITS, -1, np.int32)
        _, first = np.unique(self._slot(keys), return_index=True)
        slots = self._slot(keys[first])
        self.keys[slots], self.ids[slots] = keys[first], ids[first]
        rest = np.ones(len(keys), bool)
        rest[first] = False
        self.more_keys, self.more_ids = keys[rest], ids[rest]

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return ((hashes * _SPREAD) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Id of the piece with each hash, else -1."""
        slots = self._slot(hashes)
        there, found = self.keys[slots] == hashes, self.ids[slots]
        other = np.flatnonzero(~there & (found >= 0))
        found[~there] = -1
        if len(other) and len(self.more_keys):
            at = np.minimum(np.searchsorted(self.more_keys, hashes[other]), len(self.more_keys) - 1)
            found[other] = np.where(self.more_keys[at] == hashes[other], self.more_ids[at], -1)
        return found


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece model with byte fallback.

    ``path`` is the model file, or the folder that holds ``piece_bpe_32k.model``; it defaults to the folder
    that the environment variable TOKENIZER_DIR names.
    """
    import sentencepiece

    path = path or os.environ["TOKENIZER_DIR"]
    model = os.path.join(path, "piece_bpe_32k.model") if os.path.isdir(path) else path
    reader = sentencepiece.SentencePieceProcessor(model_file=model)
    n = reader.get_piece_size()
    special = [reader.is_control(i) or reader.is_unknown(i) or reader.is_byte(i) for i in range(n)]
    scores = np.array([-np.inf if special[i] else reader.get_score(i) for i in range(n)])
    rank = np.empty(n, np.int64)
    rank[np.argsort(-scores, kind="stable")] = np.arange(n)
    rank[special] = -1
    return Vocabulary([reader.id_to_piece(i) if not special[i] else "" for i in range(n)],
                      np.array([reader.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32), rank)


def rank_probabilities(vocabulary: Vocabulary) -> np.ndarray:
    """Zipf probabilities by rank, for vocabularies that publish merge ranks instead of probabilities.

    The entry after the last piece stands for a character that is no piece.
    """
    p = np.where(vocabulary.rank >= 0, 1.0 / (vocabulary.rank + 3.0), 0.0)
    return np.append(p / p.sum(), 1e-7)


class Lattice:
    """All pieces in words of one length. ``words`` is a matrix of code points, a row per word.

    A character that is no piece counts as the piece after the last one, so every word can be cut. Sums over the cuts of
    long words are kept near 1, and what they were divided by apart, since they get too small for a number.
    """

    def __init__(self, vocabulary: Vocabulary, words: np.ndarray):
        self.unknown = len(vocabulary.pieces)
        self.count, self.length = words.shape
        codes, hashes, self.pieces = np.ascontiguousarray(words.T), None, []
        for size in range(1, min(self.length, vocabulary.longest) + 1):
            hashes = _hash(codes[size - 1:], None if hashes is None else hashes[:-1])
            found = vocabulary.find(hashes.ravel()).reshape(hashes.shape)
            self.pieces.append(np.where(found < 0, self.unknown, found) if size == 1 else found)

    def arcs(self, end: int) -> list[tuple[int, np.ndarray]]:
        """Places where a piece up to ``end`` may begin, with each word's piece or -1."""
        return [(end - size, pieces[end - size]) for size, pieces in enumerate(self.pieces[:end], 1)]

    def forward(self, p: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray] | None]:
        """Sum over all segmentations up to each place, and for long words the logarithm of what it was divided by.

        ``p`` is by piece, or by piece and model.
        """
        p = np.concatenate([p, np.zeros_like(p[:1])])  # piece -1 is none
        total = [np.ones((self.count, *p.shape[1:]))]
        if self.length <= PLAIN_LENGTH:
            for end in range(1, self.length + 1):
                total.append(sum(total[start] * p[piece] for start, piece in self.arcs(end)))
            return total, None
        near, divided = [total[0]], [np.zeros_like(total[0])]
        for end in range(1, self.length + 1):
            new = sum(near[start - end] * p[piece] for start, piece in self.arcs(end))
            near = [*near[1 - len(self.pieces):], new] if len(self.pieces) > 1 else [new]
            if end % PLAIN_LENGTH == 0:
                near = [t / new for t in near]
                divided.append(divided[-1] + np.log(new))
            else:
                divided.append(divided[-1])
            total.append(near[-1])
        return total, divided

    def log_total(self, p: np.ndarray) -> np.ndarray:
        """Logarithm of the sum over all segmentations of each word."""
        total, divided = self.forward(p)
        return np.log(total[-1]) + (divided[-1] if divided else 0)

    def last_pieces(self, end: int, sums: tuple[list[np.ndarray], list[np.ndarray] | None], p: np.ndarray) -> np.ndarray:
        """Probability of each arc to ``end`` among all segmentations up to there, by arc and word.

        ``sums`` come from ``forward``, and ``p`` is by piece with 0 at its end.
        """
        total, divided = sums
        shares = np.array([total[start] * p[piece] * (1 if divided is None or divided[start] is divided[end] else np.exp(divided[start] - divided[end]))
                           for start, piece in self.arcs(end)])
        return shares / total[end]

    def expected(self, p: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Expected uses of each piece, by piece and column of ``weights`` (uses of each word)."""
        sums, p = self.forward(p), np.append(p, 0.0)
        reached = [np.zeros(self.count) for _ in range(self.length)] + [np.ones(self.count)]
        uses = np.zeros((self.unknown + 1, weights.shape[1]))
        for end in range(self.length, 0, -1):
            for (start, piece), share in zip(self.arcs(end), self.last_pieces(end, sums, p) * reached[end]):
                reached[start] += share
                some = np.flatnonzero(piece >= 0)
                for k in range(weights.shape[1]):
                    uses[:, k] += np.bincount(piece[some], share[some] * weights[some, k], self.unknown + 1)
        return uses


def text_codes(text: str) -> np.ndarray:
    """Code points of a text."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


@dataclass
class Words:
    """Distinct words of equal length, and which of them stands at each place."""

    length: int
    codes: np.ndarray
    starts: np.ndarray
    which: np.ndarray


def distinct_words(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> list[Words]:
    """Group the words at ``starts`` by length and content."""
    found = []
    for length in np.unique(lengths):
        own = starts[lengths == length]
        hashes = None
        for i in range(length):
            hashes = _hash(codes[own + i], hashes)
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        words = codes[own[first][:, None] + np.arange(length)]
        found.append(Words(int(length), words, own, which))
    return found


def text_blocks(texts: list[str], most: int) -> list[tuple[int, int]]:
    """Ranges of texts with at most ``most`` characters together; a longer text has a range of its own."""
    blocks, first, size = [], 0, 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > most:
            blocks.append((first, i))
            first, size = i, 0
        size += len(text)
    return [*blocks, (first, len(texts))] if texts else []
