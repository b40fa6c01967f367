"""Message offsets that a stream has seen, as ranges: exact for ever, and small while offsets have few holes."""

from __future__ import annotations

import json
import sys

from pyspark import cloudpickle


def unseen(ranges: list, offsets: list[int]) -> tuple[list[int], list]:
    """Which of the sorted, different offsets lie in none of the ranges [first, last]; and the ranges with them."""
    new, k = [], 0
    for o in offsets:
        while k < len(ranges) and ranges[k][1] < o:
            k += 1
        if k == len(ranges) or o < ranges[k][0]:
            new.append(o)
    merged: list = []
    for a, b in sorted([*map(tuple, ranges), *((o, o) for o in new)]):
        if merged and a <= merged[-1][1] + 1:
            merged[-1][1] = max(b, merged[-1][1])
        else:
            merged.append([a, b])
    return new, merged


def first_deliveries(columns: list[str]):
    """applyInPandasWithState function: of a stretch of one partition's messages, those not delivered before."""
    def run(key, pdfs, state):
        ranges = json.loads(state.get[0]) if state.exists else []
        for pdf in pdfs:
            pdf = pdf.drop_duplicates("offset").sort_values("offset")
            new, ranges = unseen(ranges, pdf["offset"].tolist())
            yield pdf[pdf["offset"].isin(new)][columns]
        state.update((json.dumps(ranges),))

    return run


# This runs in Python workers; shipped by value, it needs no installed copy there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
