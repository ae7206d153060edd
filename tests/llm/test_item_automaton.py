"""The automaton of benchmark items: exact windows in little memory."""

import pickle

import numpy as np
import pytest

from estateprep.llm.decontamination import ItemAutomaton


@pytest.mark.parametrize("seed", range(20))
def test_windows_are_those_of_a_plain_search(seed):
    rng = np.random.default_rng(seed)
    window = int(rng.integers(1, 6))
    items = [(f"i{i}", rng.integers(0, 3, rng.integers(0, 12)).astype(np.uint64)) for i in range(6)]
    document = rng.integers(0, 4, 80).astype(np.uint64)
    expected = set()
    for name, words in items:
        size = min(len(words), window)
        for i in range(len(words) - size + 1 if size else 0):
            for at in range(len(document) - size + 1):
                if (document[at : at + size] == words[i : i + size]).all():
                    expected.add((at, at + size, name))
    automaton = ItemAutomaton(items, window)
    found = {(a, b, name) for a, b, group in automaton.windows(document) for name in automaton.items_of({group})}
    assert found == expected


def test_a_worker_needs_under_25_bytes_for_each_byte_of_items():
    rng = np.random.default_rng(1)
    items = [(str(i), rng.zipf(1.3, 100).astype(np.uint64)) for i in range(1_000)]
    text_bytes = 6 * 100 * 1_000
    assert len(pickle.dumps(ItemAutomaton(items, 10))) < 25 * text_bytes
