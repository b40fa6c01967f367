"""Least-squares price trends: grouped fits, rolling fits and forecasts.

A trend is the ordinary least-squares line of price on time, with intercept
and no regularisation.  With a single distinct time the slope is null and the
forecast is the mean price; with no points everything is null.

Two evaluation paths share these rules:

* grouped fits (``fit_trend``) use Spark's ``regr_*`` aggregates, which are
  computed from centred moments and so stay exact under a shift of time;
* rolling fits over the last ``cap`` snapshots use window sums over small
  integer step offsets, exact in ``bigint``, so one window pass gives every
  snapshot's fit without a job per asset or per snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions import BUCKET_SECONDS


def fit_trend(points: DataFrame, keys: list[str], x: str = "epoch_s", y: str = "price") -> DataFrame:
    """One model per key: n_points, mean_epoch, mean_price, slope, intercept.

    ``points`` holds one row per usable point; x is in seconds.  Partial
    aggregation runs map-side, so a hot key costs no more than a cold one.
    """
    xd = F.col(x).cast("double")
    return (
        points.groupBy(*keys)
        .agg(
            F.count(F.col(y)).alias("n_points"),
            F.avg(xd).alias("mean_epoch"),
            F.avg(F.col(y)).alias("mean_price"),
            F.regr_slope(F.col(y), xd).alias("slope"),
        )
        .withColumn("intercept", F.col("mean_price") - F.col("slope") * F.col("mean_epoch"))
    )


def predict_at(mean_x: Column, mean_y: Column, slope: Column, x_target: Column) -> Column:
    """The line at ``x_target``; the mean when the slope is undefined; not clamped."""
    return mean_y + F.coalesce(slope, F.lit(0.0)) * (x_target - mean_x)


def line_from_sums(n: Column, sx: Column, sxx: Column, sy: Column, sxy: Column) -> tuple[Column, Column, Column]:
    """(mean_x, mean_y, slope) from window sums; slope null for one distinct x."""
    var_term = n * sxx - sx * sx  # exact: bigint
    cov_term = n.cast("double") * sxy - sx.cast("double") * sy
    slope = F.when(var_term != 0, cov_term / var_term.cast("double"))
    mean_x = F.when(n > 0, sx.cast("double") / n)
    mean_y = F.when(n > 0, sy / n)
    return mean_x, mean_y, slope


def rolling_step_fits(series: DataFrame, cap: int = 50, prefixes: tuple[str, ...] = ("cur_",)) -> DataFrame:
    """Window sums of each coin's priced steps over a feed's last ``cap`` snapshots.

    ``series`` has feed, coin_id, snapshot_no, x (the step offset from the
    feed's origin) and price (null where unpriced).  The frames are RANGEs
    over ``snapshot_no``, so a sparse series (only priced steps) still counts
    snapshots, not rows:

    * ``cur_`` sums cover snapshots ``[s - cap + 1, s]``;
    * ``prev_`` sums cover ``[s - cap, s - 1]``, the window of the feed's
      preceding snapshot.

    The integer sums (count, x, x squared) are differences of two running
    sums, which Spark evaluates incrementally and which are exact in bigint.
    The price sums use sliding frames, which add the window's prices
    directly, so no rounding from long running totals enters the fit.
    Windows are partitioned by (feed, coin_id); each partition holds at most
    one row per five-minute step.
    """
    order = Window.partitionBy("feed", "coin_id").orderBy("snapshot_no")
    priced = F.col("price").isNotNull()
    x = F.when(priced, F.col("x"))
    ints = {"n": F.when(priced, F.lit(1)).cast("bigint"), "sx": x, "sxx": x * x}
    doubles = {"sy": F.col("price"), "sxy": x.cast("double") * F.col("price")}
    bounds = {"cur_": (0, -cap), "prev_": (-1, -cap - 1)}
    cols = []
    for p in prefixes:
        hi, lo = bounds[p]
        for name, term in ints.items():
            upto_hi = F.sum(term).over(order.rangeBetween(Window.unboundedPreceding, hi))
            upto_lo = F.sum(term).over(order.rangeBetween(Window.unboundedPreceding, lo))
            cols.append((F.coalesce(upto_hi, F.lit(0)) - F.coalesce(upto_lo, F.lit(0))).alias(f"{p}{name}"))
        frame = order.rangeBetween(lo + 1, hi)
        for name, term in doubles.items():
            cols.append(F.sum(term).over(frame).alias(f"{p}{name}"))
    # One select, so every frame is evaluated by one window operator over one sorted partition.
    return series.select("*", *cols)


def step_prediction(prefix: str, x_target: Column) -> Column:
    """Forecast in price units from ``prefix`` window sums at step offset ``x_target``."""
    mx, my, slope = line_from_sums(
        F.col(f"{prefix}n"), F.col(f"{prefix}sx"), F.col(f"{prefix}sxx"),
        F.col(f"{prefix}sy"), F.col(f"{prefix}sxy"))
    return F.when(F.col(f"{prefix}n") > 0, predict_at(mx, my, slope, x_target))


def step_fit_columns(prefix: str, origin: Column, step_s: int = BUCKET_SECONDS) -> dict[str, Column]:
    """n_points, mean_epoch, mean_price and slope per second from window sums."""
    n = F.col(f"{prefix}n")
    mx, my, slope = line_from_sums(
        n, F.col(f"{prefix}sx"), F.col(f"{prefix}sxx"), F.col(f"{prefix}sy"), F.col(f"{prefix}sxy"))
    return {
        "n_points": n,
        "mean_epoch": (origin.cast("double") + mx) * step_s,
        "mean_price": my,
        "slope": slope / step_s,
    }
