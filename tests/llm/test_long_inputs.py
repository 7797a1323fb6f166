"""Very long words, addresses and secrets, and segmentations against brute force. All texts and personal data are made up."""

import math
import random
import time
from collections import Counter
from fractions import Fraction
from itertools import product

import numpy as np
import pytest

from breachlens.llm import pieces, sampled_pieces
from breachlens.llm.language_id import LanguageModel, text_scores


@pytest.fixture(scope="module")
def small():
    """A vocabulary of a few short pieces, with their probabilities."""
    names = ["", "a", "b", "ab", "ba", "aab", "▁", "▁a", "▁ab"]
    vocabulary = pieces.Vocabulary(names, np.zeros(256, np.int32), np.array([-1, *range(len(names) - 1)]))
    return vocabulary, np.array([0, 0.2, 0.1, 0.15, 0.05, 0.1, 0.1, 0.2, 0.09, 0.01])


def exact_sum(vocabulary, p, word):
    """Logarithm of the sum over all cuts of a word, by fractions of whole numbers."""
    chance = {piece: Fraction(float(q)) for piece, q in zip(vocabulary.pieces, p) if piece}
    total = [Fraction(1)]
    for end in range(1, len(word) + 1):
        total.append(sum(total[start] * chance.get(word[start:end], 0) for start in range(max(0, end - 3), end)))
    digits = total[-1].denominator.bit_length() - total[-1].numerator.bit_length()
    return math.log(total[-1] * 2 ** digits) - digits * math.log(2)


@pytest.mark.parametrize("length", [5, 24, 25, 60, 700])
def test_sum_over_all_cuts(small, length):
    vocabulary, p = small
    r = random.Random(length)
    words = ["".join(r.choices("ab", k=length)) for _ in range(4)]
    lattice = pieces.Lattice(vocabulary, np.array([[ord(c) for c in w] for w in words]))
    expected = [exact_sum(vocabulary, p, w) for w in words]
    if length == 5:
        expected = [np.log(sum(np.prod([p[vocabulary.pieces.index(x)] for x in cut]) for cut in cuts(vocabulary, w))) for w in words]
    assert lattice.log_total(p) == pytest.approx(expected, rel=1e-9)
    uses = lattice.expected(p, np.ones((4, 1)))[:, 0]
    assert sum(len(x) * n for x, n in zip(vocabulary.pieces, uses)) == pytest.approx(4 * length)


def cuts(vocabulary, word):
    for marks in product([0, 1], repeat=len(word) - 1):
        ends = [0, *(i + 1 for i, m in enumerate(marks) if m), len(word)]
        parts = [word[i:j] for i, j in zip(ends, ends[1:])]
        if all(part in vocabulary.pieces for part in parts):
            yield tuple(parts)


@pytest.mark.parametrize("tail", ["", " " + "ab" * 30])
def test_cuts_are_drawn_by_their_probability(small, tail):
    vocabulary, p = small
    n = 20_000
    ids, counts = sampled_pieces.sample_pieces(vocabulary, p, ["aabab" + tail] * n, np.arange(n))
    found, at = Counter(), 0
    for count in counts:
        parts = [vocabulary.pieces[i] for i in ids[at:at + count]]
        at += count
        assert "".join(parts) == "aabab" + tail.replace(" ", "▁")
        found[tuple(parts[:next(i for i in range(len(parts) + 1) if "".join(parts[:i]) == "aabab")])] += 1
    weights = {cut: np.prod([p[vocabulary.pieces.index(x)] for x in cut]) for cut in cuts(vocabulary, "aabab")}
    assert found.keys() == weights.keys()
    for cut, weight in weights.items():
        share = weight / sum(weights.values())
        assert abs(found[cut] - n * share) <= 5 * (n * share) ** 0.5 + 1


def test_very_long_words_are_scored_and_cut():
    vocabulary = pieces.load_vocabulary()
    p = pieces.rank_probabilities(vocabulary)
    word = "".join(random.Random(1).choices("abcdefgh", k=20_000))
    scores = text_scores(LanguageModel(["x", "y"], vocabulary, np.stack([p, p], axis=1)), [word, "ab"])
    assert np.isfinite(scores).all() and scores[0, 0] < scores[1, 0] < 0
    ids, _ = sampled_pieces.sample_pieces(vocabulary, p, [word], np.array([5]))
    assert "".join(vocabulary.pieces[i] for i in ids) == word
