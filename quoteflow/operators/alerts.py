"""Price alerts: a coin is reported once its price has moved far enough from the one last reported."""

from __future__ import annotations

import math
import sys

from pyspark import cloudpickle

ALERT_ROWS = "feed string, slug string, snapshot_ts string, reference_price double, price double, change_pct double"
ALERT_STATE = "latest bigint, reference double"
#: The order in which a feed's messages reach the consumer.
DELIVERY = ["delivered_at", "batch_id", "timestamp", "partition", "offset"]


def moves(arrivals, latest: int | None, reference: float | None, threshold: float) -> tuple[list[tuple], int | None, float | None]:
    """Alerts (snapshot_ts, reference, price) of one coin's arrivals (snapshot_ts, epoch, price), and the new state.

    An arrival whose time is missing, or not later than every time before it, counts for nothing, so
    resends and late messages raise no alert.  The first price is the first reference.
    """
    found = []
    for text, epoch, price in arrivals:
        if epoch is None or (latest is not None and epoch <= latest):
            continue
        latest = epoch
        if price is None or not math.isfinite(price) or price <= 0:
            continue
        if reference is None:
            reference = price
        elif abs(price - reference) >= threshold * reference:
            found.append((text, reference, price))
            reference = price
    return found, latest, reference


def price_alerts(threshold: float):
    """applyInPandasWithState function: the alerts of one feed's coin in a micro-batch."""
    def run(key, pdfs, state):
        import pandas as pd

        rows = pd.concat(list(pdfs), ignore_index=True).sort_values(DELIVERY, kind="stable")
        arrivals = [(r.snapshot_ts, None if pd.isna(r.epoch_s) else int(r.epoch_s), None if pd.isna(r.price) else float(r.price))
                    for r in rows.itertuples(index=False)]
        found, latest, reference = moves(arrivals, *(state.get if state.exists else (None, None)), threshold)
        state.update((latest, reference))
        if found:
            yield pd.DataFrame([(*key, text, old, new, (new - old) / old * 100) for text, old, new in found],
                               columns=["feed", "slug", "snapshot_ts", "reference_price", "price", "change_pct"])

    return run


# This runs in Python workers; shipped by value, it needs no installed copy there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
