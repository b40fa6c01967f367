"""The snapshots one feed's history holds, kept from arrivals in any order and from any number of inputs."""

from __future__ import annotations

import json
import sys

from pyspark import cloudpickle

HELD_ROWS = "feed string, source string, snapshot_ts string, `partition` int, `offset` bigint, run_end timestamp"


def hold(held: list, arrivals: list, cap: int) -> list:
    """The history after more arrivals, each (time, kind, text of a backfill or "", offset, text, partition).

    Evicting the smallest time text before every insert leaves the newest arrival and the ``cap`` - 1
    others with the greatest text, later ones on a tie.  That is all the next arrival needs, in
    whichever order they come; a repeated one changes nothing.
    """
    by_arrival = sorted({tuple(a) for a in [*held, *arrivals]})
    others = sorted(by_arrival[:-1], key=lambda a: (a[4], a), reverse=True)[:cap - 1]
    return [by_arrival[-1], *others] if by_arrival else []


def held_history(cap: int):
    """applyInPandasWithState function: a feed's history after a batch's arrivals (at, kind, snapshot_ts, partition, offset)."""
    def run(key, pdfs, state):
        import pandas as pd

        held = json.loads(state.get[0]) if state.exists else []
        for pdf in pdfs:
            arrivals = [(int(r.at), int(r.kind), "" if r.kind else r.snapshot_ts, int(r.offset), r.snapshot_ts, int(r.partition))
                        for r in pdf.itertuples(index=False)]
            held = hold(held, arrivals, cap)
        state.update((json.dumps(held),))
        yield pd.DataFrame({
            "feed": [key[0]] * len(held), "source": ["stream" if a[1] else "backfill" for a in held],
            "snapshot_ts": [a[4] for a in held], "partition": pd.array([a[5] if a[1] else None for a in held], "Int32"),
            "offset": pd.array([a[3] if a[1] else None for a in held], "Int64"),
            "run_end": pd.to_datetime([None if a[1] else a[0] for a in held], unit="us")})

    return run


# This runs in Python workers; shipped by value, it needs no installed copy there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
