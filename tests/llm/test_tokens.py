"""Token ids, aligned tokenizers and hard negatives against brute force, on small rows made up here."""

import hashlib
import os

import numpy as np
import pytest
import sentencepiece
import tokenizers

from breachlens.llm import byte_pairs, hard_negatives

LONG = byte_pairs.LONG_TEXT
TEXTS = ["It's  <|endoftext|> 123abc!? \r\n\n x ", "é▁a", "naïve ßtraße 東京 \U0001F600", " lead", "trail  ", " 　x\u0085y", "<s> <0x41>"]


@pytest.fixture(scope="module")
def plain():
    """The same vocabulary in another library."""
    coder = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coder.encode_special_tokens = True
    return lambda text: coder.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", [
    " " * (3 * LONG), "a" + "\n" * (2 * LONG) + "b", "x" * (2 * LONG) + " y", "word, it's " * (LONG // 4), "ab  \t " * (LONG // 3) + " " * LONG + " é",
    "　" * LONG + "q" + " " * LONG])
def test_long_texts_have_the_ids_of_the_whole(plain, text):
    coder = byte_pairs.byte_pairs(byte_pairs.read_ranks())
    ids = coder.encode(text)
    assert "".join(part for part, _ in byte_pairs.safe_parts(text)) == text
    assert ids == plain(text) and coder.decode(ids) == text.encode()


def test_parts_of_very_long_white_space():
    coder = byte_pairs.byte_pairs(byte_pairs.read_ranks())
    text = " " * 1_500_000 + "a"
    assert coder.decode(coder.encode(text)) == text.encode()


def brute_groups(text, plain, pieces):
    """Groups of one text by comparing the end of every token with every other."""
    left, right = plain(" " + text), pieces.encode(text)
    tokens = [[byte_pairs.byte_pairs(byte_pairs.read_ranks()).tokens[i] for i in left],
              [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i in right for p in [pieces.id_to_piece(i)]]]
    if not text or any(b"".join(t) != (" " + text).encode() for t in tokens):
        return [], [], []
    ends = [[sum(map(len, t[:i + 1])) for i in range(len(t))] for t in tokens]
    groups, i, k = [], 0, 0
    for a, end in enumerate(ends[0]):
        if end in ends[1]:
            b = ends[1].index(end)
            groups.append((left[i:a + 1], right[k:b + 1]))
            i, k = a + 1, b + 1
    return left, right, groups


def brute_negatives(rows, anchors, positives=5, negatives=10):
    found = []
    for a, label, v in rows:
        if a in anchors:
            scored = sorted((-int(np.dot(v, w)), i, other == label) for i, other, w in rows if i != a)
            for score, p, _ in [s for s in scored if s[2]][:positives]:
                inside = [(n, -s) for s, n, same in scored if not same and 30 * -score <= 100 * -s <= 90 * -score]
                found += [(a, p, rank + 1, n, -score, s) for rank, (n, s) in enumerate(inside[:negatives])]
    return sorted(found)


@pytest.mark.parametrize("spread", [0.3, 3.0])
def test_negatives_equal_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "PACK_ROWS", 10)
    monkeypatch.setattr(hard_negatives, "FIRST_ROWS", 60)
    r = np.random.default_rng(5)
    centres = r.normal(0, 40, (12, 8))
    rows = [(i, int(r.integers(4)) if i % 50 else 9, [int(x) for x in (centres[i % 12] + r.normal(0, 40 * spread, 8)) * r.choice([0.1, 1, 3])]) for i in range(600)]
    rows += [(1000 + i, 1, rows[3][2]) for i in range(40)] + [(2000, 1, [0] * 8), (2100, 2, [0] * 8)]
    odd = [(3000, None, rows[0][2]), (3100, 1, None), (3200, 1, [1] * 7 + [None]), (None, 1, [1] * 8), (3300, 1, [1] * 3), (3400, 1, [])]
    table = spark.createDataFrame(rows + odd + rows[:100], "vec_id long, label int, embedding array<long>")
    anchors = {i for i, _, _ in rows if i % 20 == 0}
    found = hard_negatives.mine(table, table["vec_id"] % 20 == 0)
    assert sorted(map(tuple, found.collect())) == brute_negatives(rows, anchors)
    assert hard_negatives.mine(table.limit(0), table["vec_id"] % 20 == 0).count() == 0


def test_ranges_leave_few_candidates():
    r = np.random.default_rng(1)
    v = r.normal(size=(5000, 16))
    v /= np.linalg.norm(v, axis=1)[:, None]
    bucket = hard_negatives.Bucket(np.arange(5000), np.zeros(5000, object), v)
    near = bucket.candidates(v[7], 0.9)
    assert set(np.flatnonzero(v @ v[7] >= 0.9)) <= set(near) and len(near) < 1000
