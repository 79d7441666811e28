import numpy as np
import pytest

from trisketch.llm.fm_index import FmIndex, occurrences


@pytest.mark.parametrize("depth", [2, 3, 4, 5, 8, 9, 35])
@pytest.mark.parametrize("symbols", [2, 3, 70])
def test_occurrences_match_a_plain_count(depth, symbols):
    rng = np.random.default_rng(depth)
    unit = rng.integers(1, symbols, 60)
    parts = [np.concatenate([rng.integers(1, symbols, rng.integers(0, 5)), unit[rng.integers(0, 20) :]]) for _ in range(40)] + [unit[:1]]
    text = np.concatenate([np.append(p, 0) for p in parts])
    lengths = np.array([len(p) for p in parts])
    part, place, n = occurrences(FmIndex(text, depth), text, np.cumsum(lengths + 1) - lengths - 1, lengths, depth)
    got = {(i, j): c for i, j, c in zip(part.tolist(), place.tolist(), n.tolist())}
    windows = [(i, j, tuple(p[j : j + depth])) for i, p in enumerate(parts) for j in range(len(p) - depth + 1)]
    all_of_them = [w for *_, w in windows]
    assert got == {(i, j): all_of_them.count(w) for i, j, w in windows}
