"""Suffix arrays and common prefixes against sorting and comparing plainly."""

import numpy as np
import pytest

from ecotable.llm.suffix import common_prefixes, suffix_array

TEXTS = [b"", b"a", b"aaaa", b"banana", b"mississippi", b"abcabcabc" * 5, bytes(range(256)), b"ba" * 50 + b"\xff" + b"ab" * 30]
TEXTS += [bytes(np.random.default_rng(i).integers(97, 97 + 1 + i % 5, 300, dtype=np.uint8)) for i in range(30)]


@pytest.mark.parametrize("text", TEXTS)
def test_order_and_prefixes(text):
    data = np.frombuffer(text, np.uint8)
    sa = suffix_array(data)
    assert sa.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    before, shared = common_prefixes(data, sa)
    for a, b in zip(sa, sa[1:]):
        n = next((k for k in range(len(text) - max(a, b)) if text[a + k] != text[b + k]), len(text) - max(a, b))
        assert (before[b], shared[b]) == (a, n)
