"""Price alerts against a plain walk over all messages, across batches and a restart."""

from quoteflow.operators.alerts import moves
from quoteflow.sources import read_table


def test_moves_are_told_once():
    inf, nan = float("inf"), float("nan")
    arrivals = [("a", 1, None), ("b", 2, 100.0), ("c", 3, 101.9), ("d", 4, 102.0), ("d again", 4, 50.0), ("late", 3, 50.0),
                ("no time", None, 50.0), ("e", 5, 0.0), ("f", 6, inf), ("g", 7, nan), ("h", 8, 99.96), ("i", 9, 99.97)]
    found, latest, reference = moves(arrivals, None, None, 0.02)
    assert found == [("d", 100.0, 102.0), ("h", 102.0, 99.96)] and (latest, reference) == (9, 99.96)
    for cut in range(len(arrivals)):
        first, *state = moves(arrivals[:cut], None, None, 0.02)
        assert first + moves(arrivals[cut:], *state, 0.02)[0] == found
