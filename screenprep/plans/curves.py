"""Dose-response curves fitted to the wells of every experiment.

The curve falls from 1 to a lower plateau: ``einf + (1 - einf) / (1 + (dose / ec50) ** hs)``.
Wells are first summed up per dose, so an experiment reaches its fit as a few
numbers, however often its wells are repeated.  Many experiments are fitted at
once on whole arrays, doses first, so that sums over doses add up long rows.
For a given slope and midpoint the best plateau has a closed form, so two
parameters remain: a grid over both finds every valley of the error, and damped
Newton steps go down the deepest ones, each until it gains nothing more or can't
reach the depth of another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenprep.constants import EXPERIMENT_KEY
from screenprep.operators.relational import bounded_join

CURVE_KEY = ("dataset", *EXPERIMENT_KEY)
CURVE = ("fit_einf", "fit_hs", "ec50_um", "sse", "fit_auc", "fit_r2")
CHECKED = ("fit_auc", "fit_einf", "fit_hs", "fit_r2")

LEAST_DOSES = 4
SLOPES = (0.1, 10.0)
BEYOND = 100.0  # how far the midpoint may lie outside the doses, as a factor
GRID_SLOPES = 13
GRID_STEP = 0.1  # distance of midpoints on the grid for the steepest curves, in natural logarithms of the dose
FLAT_STEPS = 20  # the same for the flattest ones, in such steps
MARK_STEP = 0.025  # distance of the doses at which the grid's curves are worked out, in natural logarithms
VALLEYS = 6
STEPS = 40
GAIN = 1e-14  # share of its error that a step must promise, or the valley's floor is reached
LEAST_GAIN = 1e-18  # the same as a squared error, for curves without any
REACH = 10  # a valley is left when so many times its last gain wouldn't bring it down to another's error
SURE_STEPS = 2  # steps taken in every valley before that
AT_ONCE = 1 << 17  # grid points worked on at a time; they should fit into a processor's cache
DOSES = 1 << 16  # doses of experiments fitted at a time


def _grid(steps: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Midpoints above the lowest one and logarithms of slopes, over ``steps`` of ``GRID_STEP``, and the nearest points of both slopes beside each.

    A curve changes along its midpoint as fast as it is steep, so flatter ones need fewer midpoints.
    Each slope's midpoints follow one another, with a NaN before the first and after the last.
    """
    slopes = np.linspace(*np.log(SLOPES), GRID_SLOPES)
    apart = GRID_STEP * np.minimum(SLOPES[1] / np.exp(slopes), FLAT_STEPS)
    counts = np.ceil(steps * GRID_STEP / apart).astype(int) + 1
    first = np.cumsum([1, *counts + 1])
    mids = np.concatenate([[np.nan], *(np.append(d * np.arange(k), np.nan) for d, k in zip(apart, counts))])
    column = np.append(0, np.repeat(np.arange(GRID_SLOPES), counts + 1))
    beside = []
    for other in (column - 1, column + 1):
        exists = (other >= 0) & (other < GRID_SLOPES) & ~np.isnan(mids)
        other = np.where(exists, other, 0)
        nearest = np.minimum(np.rint(np.nan_to_num(mids) / apart[other]).astype(int), counts[other] - 1)
        beside.append(np.where(exists, first[other] + nearest, len(mids)))
    return mids, slopes[column], np.stack(beside)


def _grid_errors(above: np.ndarray, n: np.ndarray, lack: np.ndarray, mids: np.ndarray, log_slopes: np.ndarray) -> np.ndarray:
    """Squared error at the best plateau by grid point and experiment, less the error of no fall at all, in units of each experiment; infinite where ``mids`` is NaN.

    It only tells where to start, so single precision will do, and curves are
    taken as straight between marks ``MARK_STEP`` apart.  Every dose (``above``
    the lowest midpoint) gives its weight to the marks on both sides, and sums
    over doses become matrix products, whatever doses the experiments have.
    """
    size, share = np.maximum(np.abs(lack).max(0), 1), n / n.max(0)
    mark, after = np.divmod(above / MARK_STEP, 1)
    marks, place = np.unique(np.stack([mark, mark + 1]), return_inverse=True)
    weights, every = np.zeros((2, len(marks), len(size)), np.float32), np.arange(len(size))
    for side, part in zip(place.reshape(2, *mark.shape), (1 - after, after)):
        for at, own, fall in zip(side, part * share, part * share * (lack / size)):
            weights[0, at, every] += own
            weights[1, at, every] += fall
    ahead = np.exp(log_slopes)[:, None] * (np.nan_to_num(mids)[:, None] - MARK_STEP * marks)
    fallen = 1 / (1 + np.exp(np.minimum(ahead, 80).astype(np.float32)))
    norm, along = fallen**2 @ weights[0], fallen @ weights[1]
    depth = along / np.maximum(norm, np.float32(1e-30))
    np.minimum(np.maximum(depth, 0, out=depth), (1 / size).astype(np.float32), out=depth)
    norm *= depth
    along *= 2
    norm -= along
    norm *= depth
    norm[np.isnan(mids)] = np.inf
    return norm


def _valleys(error: np.ndarray, beside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Grid points that no neighbour lies below, at most ``VALLEYS`` of each experiment, and the experiment of each; of equal neighbours the first counts."""
    inner = error[1:-1]
    three = np.full((len(error) + 1, error.shape[1]), np.inf, error.dtype)  # the lowest of each point and those next to it
    np.minimum(np.minimum(error[:-2], error[2:]), inner, out=three[1:-2])
    flatter, steeper = (three[points[1:-1]] for points in beside)
    lowest = (inner < np.minimum(flatter, error[:-2], out=flatter)) & (inner <= np.minimum(steeper, error[2:], out=steeper))
    point, of = np.nonzero(lowest)
    order = np.lexsort((inner[point, of], of))
    point, of = point[order] + 1, of[order]
    kept = np.arange(len(of)) - np.searchsorted(of, of) < VALLEYS
    return point[kept], of[kept]


def _fallen(log_dose: np.ndarray, log_mid: np.ndarray, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How much of its way down the curve has fallen at every dose, and how far that dose is from the midpoint, in units of the slope."""
    ahead = slope * (log_dose - log_mid)
    return 1 / (1 + np.exp(np.minimum(-ahead, 500))), ahead


def _sums(log_dose: np.ndarray, n: np.ndarray, lack: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The best depth, what it adds to the error of no fall at all, and sums over the doses of all products that a step needs.

    These are the fall with itself, its change by midpoint and by slope with
    itself and ``lack``, the changes with each other, and the residual with the
    second changes.
    """
    slope = np.exp(at[1])
    fallen, ahead = _fallen(log_dose, at[0], slope)
    dot = lambda x, y: np.einsum("ij,ij->j", x, y)
    change = 1 - fallen  # by the distance from the midpoint
    turn = change - fallen
    change *= fallen
    weighted = n * fallen
    norm, along = dot(weighted, fallen), dot(weighted, lack)
    depth = _depth(norm, along)
    weighted = np.multiply(n, change, out=weighted)
    turn *= weighted
    turn *= depth * fallen - lack
    change *= weighted
    by_mid = dot(weighted, fallen), dot(weighted, lack)
    weighted *= ahead
    by_slope = dot(weighted, fallen), dot(weighted, lack)
    aa, ab, bend_a, bend_ab = change.sum(0), dot(change, ahead), turn.sum(0), dot(turn, ahead)
    change *= ahead
    turn *= ahead
    sums = np.stack([depth, depth * (depth * norm - 2 * along), norm, *by_mid, *by_slope, aa, ab, dot(change, ahead), bend_a, bend_ab, dot(turn, ahead)])
    sums[[3, 4, 8, 11]] *= -slope
    sums[[7, 10]] *= slope**2
    return sums


def _depth(norm: np.ndarray, along: np.ndarray) -> np.ndarray:
    """How far the best curve of a given shape falls below 1."""
    return np.clip(along / np.where(norm > 0, norm, 1), 0, 1)


def _descend(
    log_dose: np.ndarray, n: np.ndarray, lack: np.ndarray, at: np.ndarray, least: np.ndarray, most: np.ndarray, of: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Where Newton steps, or Gauss-Newton steps where the error isn't convex, lead from every start ``at`` (midpoint, slope) of the experiments ``of``, and the error there."""
    flat = np.einsum("ij,ij,ij->j", n, lack, lack)
    ended, errors, lowest = at.copy(), np.empty(at.shape[1]), np.full(of.max(initial=0) + 1, np.inf)
    open_, damping = np.arange(at.shape[1]), np.full(at.shape[1], 1e-2)
    sums = _sums(log_dose, n, lack, at)
    error = flat + sums[1]
    for taken in range(STEPS):
        depth, _, norm, fall_a, lack_a, fall_b, lack_b, aa, ab, bb, bend_a, bend_ab, bend_b = sums
        fall_a, fall_b, square = depth * fall_a, depth * fall_b, depth**2
        left_a, left_b = lack_a - fall_a, lack_b - fall_b
        # The plateau shifts along with midpoint and slope, unless it is held at an end.
        share = ((depth > 0) & (depth < 1)) / np.where(norm > 0, norm, 1)
        p, q = share * (left_a - fall_a), share * (left_b - fall_b)
        aa, ab, bb = square * aa, square * ab, square * bb
        a = aa + depth * bend_a - p * (left_a - fall_a)
        b = ab + depth * (bend_ab - left_a) - p * (left_b - fall_b)
        c = bb + depth * (bend_b - left_b) - q * (left_b - fall_b)
        bent = np.flatnonzero(~((a > 0) & (c > 0) & (a * c > b * b)))
        a[bent], b[bent], c[bent] = (x[bent] for x in (aa + p * lack_a, ab + p * left_b + q * fall_a, bb + q * lack_b))
        downhill = np.stack([depth * left_a, depth * left_b])
        held = ((at <= least) & (downhill < 0)) | ((at >= most) & (downhill > 0))
        downhill[held] = 0
        a[held[0]], b[held[0] | held[1]], c[held[1]] = 0, 0, 0
        a, c = a * (1 + damping) + 1e-15, c * (1 + damping) + 1e-15
        step = np.stack([c * downhill[0] - b * downhill[1], a * downhill[1] - b * downhill[0]]) / (a * c - b * b)
        gain = step[0] * downhill[0] + step[1] * downhill[1]
        reach = np.maximum(1, 2 / np.exp(at[1])), 1
        there = np.stack([at[k] + np.minimum(np.maximum(step[k], -reach[k]), reach[k]) for k in (0, 1)])
        there = np.minimum(np.maximum(there, least), most)
        other = _sums(log_dose, n, lack, there)
        there_error = flat + other[1]
        better = there_error < error
        for now, then in ((at, there), (error, there_error), (sums, other)):
            np.copyto(now, then, where=better)
        damping = np.minimum(np.maximum(damping * np.where(better, 0.2, 4), 1e-9), 1e9)
        np.minimum.at(lowest, of, error)
        beaten = better & (error - REACH * gain > lowest[of]) & (taken >= SURE_STEPS)
        go = (gain > GAIN * error + LEAST_GAIN) & ~beaten
        stay = np.flatnonzero(~go)
        ended[:, open_[stay]], errors[open_[stay]] = at[:, stay], error[stay]
        if len(stay) == len(go):
            return ended, errors
        if len(stay):
            go = np.flatnonzero(go)
            open_, damping, error, flat, of = (x[go] for x in (open_, damping, error, flat, of))
            at, least, most, log_dose, n, lack, sums = (x.take(go, 1) for x in (at, least, most, log_dose, n, lack, sums))
    ended[:, open_], errors[open_] = at, error
    return ended, errors


def fit_curves(log_dose: np.ndarray, n: np.ndarray, mean: np.ndarray) -> tuple[np.ndarray, ...]:
    """Plateau, slope, logarithm of the midpoint and squared error of the best curve of each row.

    Every row is an experiment: the logarithms of its doses, the wells of each
    and their mean.
    """
    log_dose, n, lack = (np.ascontiguousarray(x.T) for x in (log_dose, n, 1 - mean))
    low, high = log_dose.min(0) - np.log(BEYOND), log_dose.max(0) + np.log(BEYOND)
    mids, slopes, beside = _grid(int(np.ceil((high - low).max() / GRID_STEP)))
    each, found = max(1, AT_ONCE // len(mids)), []
    for first in range(0, len(low), each):
        part = slice(first, first + each)
        point, of = _valleys(_grid_errors(log_dose[:, part] - low[part], n[:, part], lack[:, part], mids, slopes), beside)
        found.append((point, of + first))

    point, of = map(np.concatenate, zip(*found))  # every start and its experiment
    starts = np.stack([np.minimum(low[of] + mids[point], high[of]), slopes[point]])
    bounds = (np.stack([end[of], np.full(len(of), np.log(slope))]) for end, slope in zip((low, high), SLOPES))
    ended, errors = _descend(log_dose[:, of], n[:, of], lack[:, of], starts, *bounds, of)
    order = np.lexsort((errors, of))
    fitted, best = np.unique(of[order], return_index=True)
    log_mid, log_slope = np.full((2, len(low)), np.inf)
    log_mid[fitted], log_slope[fitted] = ended[:, order[best]]
    slope = np.exp(log_slope)
    fallen, _ = _fallen(log_dose, log_mid, slope)
    depth = _depth((n * fallen**2).sum(0), (n * fallen * lack).sum(0))
    return 1 - depth, slope, log_mid, (n * (depth * fallen - lack) ** 2).sum(0)


def _fitted(doses: pa.ListArray) -> dict[str, np.ndarray]:
    """Curve values of experiments given as lists of (log_dose, n, mean); NaN where there are too few doses.

    ``between`` and ``total`` sum up the squared distances of the means from the
    curve and from the mean of all wells.
    """
    sizes = np.asarray(doses.value_lengths())
    first = np.cumsum(sizes) - sizes
    values = np.stack([np.asarray(c) for c in doses.flatten().flatten()])
    found = np.full((5, len(doses)), np.nan)
    for size in np.unique(sizes[sizes >= LEAST_DOSES]):
        rows = np.flatnonzero(sizes == size)
        each = max(1, DOSES // int(size))
        for part in np.split(rows, range(each, len(rows), each)):
            own = values[:, first[part, None] + np.arange(size)]
            log_dose, n, mean = np.take_along_axis(own, own[:1].argsort(2), 2)  # so that sums don't depend on the order of arrival
            centre = (n * mean).sum(1, keepdims=True) / n.sum(1, keepdims=True)
            found[:, part] = *fit_curves(log_dose, n, mean), (n * (mean - centre) ** 2).sum(1)
    return dict(zip(("fit_einf", "fit_hs", "log_mid", "between", "total"), found))


def mean_height(einf: Column, hs: Column, ec50: Column, low: Column, high: Column) -> Column:
    """Mean of the curve over the logarithm of the dose from ``low`` to ``high``."""
    area = lambda z: F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))
    fall = lambda dose: hs * (F.log(ec50) - F.log(dose))
    share = (area(fall(low)) - area(fall(high))) / (hs * (F.log(high) - F.log(low)))
    return einf + (F.lit(1.0) - einf) * F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0))


def refitted_curves(wells: DataFrame) -> DataFrame:
    """One row per experiment key of ``wells``, NULL a value of its own, with its refitted curve.

    Wells count when dose and viability are finite and the dose is above 0;
    repeated rows each count.  ``low_um`` and ``high_um`` are the smallest and
    largest such dose.  The curve is NULL with fewer than four doses, and
    ``fit_r2`` also where all viabilities are equal.
    """
    finite = lambda c: F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) < float("inf"))
    used = finite("dose_um") & (F.col("dose_um") > 0) & finite("viability")
    rows = wells.select(*CURVE_KEY, F.when(used, F.col("dose_um")).alias("dose"), F.when(used, F.col("viability")).alias("v"))
    # Fits take far longer than reading, so the keys go to all tasks instead of being packed by size.
    spread = rows.repartition(int(wells.sparkSession.conf.get("spark.sql.shuffle.partitions")), *CURVE_KEY)
    by_dose = spread.groupBy(*CURVE_KEY, "dose").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), (F.var_pop("v") * F.count("v")).alias("within"), F.min("v").alias("least"), F.max("v").alias("most")
    )
    dose = F.when(F.col("dose").isNotNull(), F.struct(F.log("dose").alias("log_dose"), F.col("n").cast("double").alias("n"), "mean"))
    each = by_dose.groupBy(*CURVE_KEY).agg(
        F.sum("n").alias("wells"), F.count("dose").alias("doses"), F.min("dose").alias("low_um"), F.max("dose").alias("high_um"),
        F.sum("within").alias("within"), (F.min("least") != F.max("most")).alias("varied"),
        F.collect_list(dose).alias("by_dose"),
    )

    def fit(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            found, kept = _fitted(batch["by_dose"]), batch.drop_columns(["by_dose"])
            columns = [pa.array(c, from_pandas=True) for c in found.values()]
            yield pa.RecordBatch.from_arrays([*kept.columns, *columns], names=[*kept.schema.names, *found])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in each.drop("by_dose").schema.fields)
    fitted = each.mapInArrow(fit, f"{schema}, fit_einf double, fit_hs double, log_mid double, between double, total double")
    ends = F.col("low_um"), F.col("high_um")
    sse, ec50 = F.col("between") + F.col("within"), F.exp("log_mid")
    return fitted.select(
        *CURVE_KEY, "wells", "doses", "fit_einf", "fit_hs", ec50.alias("ec50_um"), sse.alias("sse"),
        mean_height(F.col("fit_einf"), F.col("fit_hs"), ec50, *ends).alias("fit_auc"),
        F.when(F.col("varied"), 1 - sse / (F.col("total") + F.col("within"))).alias("fit_r2"), "low_um", "high_um",
    )


def common_range_curves(curves: DataFrame) -> DataFrame:
    """Mean height of every fitted curve over the doses that all datasets tested for its drug.

    A dataset's range for a drug spans the used doses of its fitted experiments.
    ``common_auc`` is NULL where the ranges have no stretch in common.
    """
    fitted = curves.where(F.col("fit_einf").isNotNull())
    ranges = fitted.groupBy("dataset", "improve_drug_id").agg(F.min("low_um").alias("low"), F.max("high_um").alias("high"))
    common = ranges.groupBy("improve_drug_id").agg(F.max("low").alias("common_low_um"), F.min("high").alias("common_high_um"))
    rows = bounded_join(fitted, common, "improve_drug_id")
    low, high = F.col("common_low_um"), F.col("common_high_um")
    return rows.select(
        *CURVE_KEY, "fit_einf", "fit_hs", "ec50_um", low, high,
        F.when(low < high, mean_height(F.col("fit_einf"), F.col("fit_hs"), F.col("ec50_um"), low, high)).alias("common_auc"),
        F.when(low < high, (F.col("low_um") > low) | (F.col("high_um") < high)).alias("extrapolated"),
    )


def fit_differences(response: DataFrame, curves: DataFrame) -> DataFrame:
    """Shipped fit values beside refitted ones, a row per key of either table and metric.

    Both sides meet in one aggregation by key, where NULL equals NULL.
    """
    side = lambda df, name, wells: df.select(*CURVE_KEY, F.struct(*CHECKED).alias(name), F.lit(wells).alias("has_wells"))
    both = side(response, "shipped", False).unionByName(side(curves, "refit", True), allowMissingColumns=True)
    # Each side has one row a key, so first and largest are its only value.
    keyed = both.groupBy(*CURVE_KEY).agg(F.first("shipped", True).alias("shipped"), F.first("refit", True).alias("refit"), F.max("has_wells").alias("has_wells"))
    metric = lambda m: F.struct(F.lit(m).alias("metric"), F.col("shipped")[m].alias("shipped_value"), F.col("refit")[m].alias("refit_value"))
    rows = keyed.select(*CURVE_KEY, F.explode(F.array(*map(metric, CHECKED))).alias("m"), "has_wells")
    return rows.select(*CURVE_KEY, "m.*", (F.col("m.refit_value") - F.col("m.shipped_value")).alias("difference"), "has_wells")
