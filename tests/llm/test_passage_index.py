"""The index behind repeated passages: its answers against a plain search, its size, and its word hashes."""

import numpy as np

from hitflow.llm.fm_index import FmIndex
from hitflow.llm.words import find_words


def test_first_owner_of_any_pattern():
    rng = np.random.Generator(np.random.PCG64(5))
    sequences = [rng.integers(10, 14, size).astype(np.uint64) for size in (1, 40, 7, 300, 90, 16)]
    owners = np.array([9, 7, 7, 30, 2, 1])
    index = FmIndex(sequences, owners)
    for length in (1, 2, 3, 5):
        for pattern in {tuple(s[i:i + length]) for s in sequences for i in range(len(s) - length + 1)}:
            low, high = np.array([0]), np.array([index.size])
            for symbol in index.encode(np.array(pattern[::-1])):
                low, high = index.extend(np.array([symbol]), low, high)
            places = [owner for s, owner in zip(sequences, owners) for i in range(len(s) - length + 1)
                      if tuple(s[i:i + length]) == pattern]
            assert high[0] - low[0] == len(places)
            assert index.first_owner(low, high)[0] == min(places)


def test_index_takes_less_memory_than_its_words():
    rng = np.random.Generator(np.random.PCG64(6))
    words = rng.integers(1, 2**63, 20_000).astype(np.uint64)
    sequences = [words[(rng.random(80) ** 3 * len(words)).astype(int)] for _ in range(2_500)]
    index = FmIndex(sequences, np.arange(len(sequences)))
    assert index.nbytes < sum(s.nbytes for s in sequences)


def test_words_with_equal_polynomial_hashes_are_told_apart():
    # Made-up words: the Thue-Morse sequence and its complement collide in any polynomial hash modulo 2**64.
    one = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    text = f"{one} {one.translate(str.maketrans('ab', 'ba'))} {one}".encode()
    first, second, third = find_words(np.frombuffer(text, np.uint8), np.array([0, len(text)])).hashes()
    assert first == third != second
