"""Fingerprints of benchmark items: look-up by block against comparing all, and how many reworded passages are found."""

import random
from collections import Counter

import numpy as np

from demandcast.llm.decontamination import RADIUS, ItemIndex, fingerprints
from demandcast.llm.words import ALPHANUMERIC, hash_words, split_words


def index_of(items):
    return ItemIndex.build(5, list(range(len(items))), [hash_words(" ".join(item), ALPHANUMERIC) for item in items], 0.8)


def random_words(rng, n):
    return [f"w{rng.randrange(20000)}" for _ in range(n)]


def test_every_fingerprint_within_the_radius_is_found():
    rng = random.Random(1)
    index = index_of([random_words(rng, 30) for _ in range(300)])
    marks = []
    for mark in index.marks.tolist():
        for wrong in (0, 1, RADIUS - 1, RADIUS, RADIUS + 1):
            marks.append(mark ^ sum(1 << bit for bit in rng.sample(range(64), wrong)))
    marks = np.array(marks, np.uint64)
    found = set(zip(*(pairs.tolist() for pairs in index.near(marks, 0))))
    close = np.bitwise_count(marks[:, None] ^ index.marks) <= RADIUS
    assert found == set(zip(*(pairs.tolist() for pairs in np.nonzero(close))))


def test_fingerprint_has_the_bits_of_most_words():
    rng = random.Random(2)
    hashes = np.array([rng.getrandbits(64) for _ in range(50)], np.uint64)
    runs = [(0, 1), (0, 4), (3, 9), (9, 9), (20, 45), (21, 50)]
    expected = []
    for start, end in runs:
        votes = Counter(bit for value in hashes[start:end].tolist() for bit in range(64) if value >> bit & 1)
        expected.append(sum(1 << bit for bit, n in votes.items() if 2 * n > end - start))
    assert fingerprints(hashes, *np.array(runs).T).tolist() == expected


def test_passages_just_above_the_threshold_are_found():
    rng = random.Random(3)
    items, texts, expected = [random_words(rng, length) for length in range(16, 400, 2)], [], set()
    for n, item in enumerate(items):
        # As many words reworded as the threshold allows: in one phrase, or scattered.
        spare = (len(item) - 4) // 9
        for edits in (range(len(item) // 2, len(item) // 2 + spare - 4), rng.sample(range(len(item)), spare // 5)):
            passage = list(item)
            for at in edits:
                passage[at] = f"edited{at}"
            own, other = (Counter(tuple(t[k : k + 5]) for k in range(len(t) - 4)) for t in (item, passage))
            assert (own & other).total() >= 0.8 * (own | other).total()
            expected.add((len(texts), n))
            texts.append(" ".join(random_words(rng, 40) + passage + random_words(rng, 40)))
    data = [text.encode() for text in texts]
    offsets = np.cumsum([0] + [len(text) for text in data])
    words = split_words(np.frombuffer(b"".join(data), np.uint8), offsets, ALPHANUMERIC)
    found = {(text, item) for text, item, _, _ in index_of(items).search(words, 0.8)}
    assert found <= expected
    recall = len(found) / len(expected)
    assert recall >= 0.98, recall
