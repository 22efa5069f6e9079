"""Phi-K association between numeric and categorical columns.

Method of Baak, Koopman, Snoek and Klous (arXiv:1811.11440): numeric columns
are cut into equal-width bins, every pair of columns becomes a contingency
table, and the table's Pearson chi-square is mapped to the correlation of a
bivariate normal that would produce the same (rescaled) chi-square.

Spark does all the counting: one pass explodes each row into its column
pairs, one aggregation counts the cells of all tables, and the chi-square of
each table comes from its non-empty cells and margins alone,
chi2 = n * (sum of O^2 / (row total * column total) - 1), so no table is
ever gathered in one place, whatever the number of levels. Python sees one
row per column pair - (chi2, n, levels_a, levels_b) - in an Arrow-batched
pandas UDF that inverts the chi-square.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tallyspark.operators.joins import join_null_safe
from tallyspark.operators.ranking import ensure_checkpoint_dir

_ERF = np.frompyfunc(math.erf, 1, 1)
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(48)
GRID_LIMIT = 5.0


def _phi_cdf(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + _ERF(np.asarray(x, dtype=float) / math.sqrt(2.0)).astype(float))


def _edges(n: int) -> np.ndarray:
    e = np.linspace(-GRID_LIMIT, GRID_LIMIT, n + 1)
    e[0], e[-1] = -np.inf, np.inf
    return e


def bivariate_normal_table(rho: float, r: int, k: int) -> np.ndarray:
    """Cell probabilities of a standard bivariate normal on an r x k grid over [-5, 5]^2."""
    xe, ye = _edges(r), _edges(k)
    s = math.sqrt(max(1.0 - rho * rho, 1e-18))
    out = np.zeros((r, k))
    for i in range(r):
        lo, hi = max(xe[i], -9.0), min(xe[i + 1], 9.0)
        t = 0.5 * (hi - lo) * _NODES + 0.5 * (hi + lo)
        w = 0.5 * (hi - lo) * _WEIGHTS * np.exp(-0.5 * t * t) / math.sqrt(2.0 * math.pi)
        cdf = np.stack([_phi_cdf((y - rho * t) / s) if np.isfinite(y) else (np.ones_like(t) if y > 0 else np.zeros_like(t)) for y in ye])
        out[i] = (np.diff(cdf, axis=0) * w).sum(axis=1)
    total = out.sum()
    return out / total if total > 0 else out


def _chi2(table: np.ndarray) -> float:
    n = table.sum()
    if n <= 0:
        return 0.0
    rows, cols = table.sum(axis=1), table.sum(axis=0)
    expected = np.outer(rows, cols) / n
    mask = expected > 0
    return float(((table[mask] - expected[mask]) ** 2 / expected[mask]).sum())


def phik_from_chi2(chi2: float, n: float, r: int, k: int, iterations: int = 60) -> float | None:
    """Invert an observed chi-square into phi-K; None when a column is constant."""
    if r < 2 or k < 2 or n <= 0:
        return None
    pedestal = float((r - 1) * (k - 1))
    chi2_max = n * min(r - 1, k - 1)
    if chi2 <= pedestal:
        return 0.0
    if chi2 >= chi2_max:
        return 1.0
    top = _chi2(n * bivariate_normal_table(0.9999, r, k))

    def model(rho: float) -> float:
        return pedestal + (chi2_max - pedestal) * _chi2(n * bivariate_normal_table(rho, r, k)) / top

    lo, hi = 0.0, 0.9999
    for _ in range(iterations):
        mid = 0.5 * (lo + hi)
        if model(mid) < chi2:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


@F.pandas_udf(DoubleType())
def _phik_udf(chi2: pd.Series, n: pd.Series, r: pd.Series, k: pd.Series) -> pd.Series:
    """phi-K of each pair from its chi-square, count and level counts (NULL when undefined)."""
    out = [phik_from_chi2(float(c), float(m), int(a), int(b)) for c, m, a, b in zip(chi2, n, r, k)]
    return pd.Series([np.nan if v is None else v for v in out], dtype="float64")


def pair_chi2(cells: DataFrame) -> DataFrame:
    """Per pair ``(var_x, var_y, chi2, n, levels_a, levels_b)`` from cell counts ``(var_x, var_y, a, b, cnt)``.

    Only non-empty cells exist, and every level present has a positive margin,
    so chi2 = n * (sum(O^2 / (R * C)) - 1) needs no expected counts of empty cells.
    """
    pair = ["var_x", "var_y"]
    row_totals = cells.groupBy(*pair, "a").agg(F.sum("cnt").alias("_ra"))
    col_totals = cells.groupBy(*pair, "b").agg(F.sum("cnt").alias("_cb"))
    per_pair = (
        cells.join(row_totals, [*pair, "a"])
        .join(col_totals, [*pair, "b"])
        .groupBy(*pair)
        .agg(
            F.sum(F.col("cnt").cast("double") * F.col("cnt") / (F.col("_ra").cast("double") * F.col("_cb"))).alias("_s"),
            F.sum("cnt").alias("n"),
        )
    )
    levels_a = row_totals.groupBy(*pair).agg(F.count(F.lit(1)).alias("levels_a"))
    levels_b = col_totals.groupBy(*pair).agg(F.count(F.lit(1)).alias("levels_b"))
    chi2 = F.greatest(F.col("n") * (F.col("_s") - F.lit(1.0)), F.lit(0.0))
    return (
        per_pair.join(levels_a, pair)
        .join(levels_b, pair)
        .select(*pair, chi2.alias("chi2"), F.col("n").cast("long").alias("n"), "levels_a", "levels_b")
    )


def binned_levels(df: DataFrame, categorical: Sequence[str], interval: Sequence[str], bins: int = 10) -> DataFrame:
    """Every column as a text level: numeric columns cut into equal-width bins.

    The range of every numeric column comes from one aggregate, attached to
    the rows as a one-row broadcast, so the bounds never pass through the
    driver. A column with no values gives NULL levels.
    """
    cols = [F.col(c).cast("string").alias(c) for c in categorical]
    if not interval:
        return df.select(*cols)
    bounds = df.agg(*[F.min(c).alias(f"_lo_{c}") for c in interval], *[F.max(c).alias(f"_hi_{c}") for c in interval])
    # one row: a bounded broadcast
    rows = join_null_safe(df, F.broadcast(bounds), [])
    for c in interval:
        lo, hi = F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
        width = (hi - lo) / F.lit(float(bins))
        idx = F.when(width > 0, F.least(F.floor((F.col(c) - lo) / width), F.lit(bins - 1))).otherwise(F.lit(0))
        cols.append(F.when(F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")), idx.cast("int").cast("string")).alias(c))
    return rows.select(*cols)


def phik_matrix(
    df: DataFrame,
    categorical: Sequence[str],
    interval: Sequence[str],
    bins: int = 10,
    pairs: Sequence[tuple[str, str]] | None = None,
) -> DataFrame:
    """Long-form phi-K matrix ``(var_x, var_y, phik, chi2, n)``, both orders and the diagonal.

    Rows missing either value of a pair are left out of that pair only.
    """
    columns = [*categorical, *interval]
    levels = binned_levels(df, categorical, interval, bins)
    wanted = list(pairs) if pairs is not None else list(combinations(columns, 2))
    exploded = levels.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(x).alias("var_x"), F.lit(y).alias("var_y"), F.col(x).alias("a"), F.col(y).alias("b"))
                    for x, y in wanted
                ]
            )
        ).alias("_p")
    ).select("_p.*")
    ensure_checkpoint_dir(df)
    # the cells (pairs x levels) feed five branches of the chi-square: counted once
    cells = (
        exploded.where(F.col("a").isNotNull() & F.col("b").isNotNull())
        .groupBy("var_x", "var_y", "a", "b")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .checkpoint(eager=True)
    )
    # one row per column pair: the only rows that reach Python
    per_pair = pair_chi2(cells).select(
        "var_x", "var_y", _phik_udf("chi2", "n", "levels_a", "levels_b").alias("phik"), "chi2", "n"
    )
    mirrored = per_pair.select(
        F.col("var_y").alias("var_x"), F.col("var_x").alias("var_y"), "phik", "chi2", "n"
    )
    diagonal = levels.sparkSession.createDataFrame(
        [(c, c, 1.0, None, None) for c in columns], "var_x string, var_y string, phik double, chi2 double, n long"
    )
    return per_pair.unionByName(mirrored).unionByName(diagonal)


def rank_associations(
    df: DataFrame, target: str, categorical: Sequence[str], interval: Sequence[str], bins: int = 10
) -> DataFrame:
    """Columns ordered by phi-K with ``target`` (the target itself excluded), rank 1 strongest."""
    others = [c for c in [*categorical, *interval] if c != target]
    pairs = [(c, target) for c in others]
    m = phik_matrix(df, categorical, interval, bins, pairs).where(
        (F.col("var_y") == target) & (F.col("var_x") != target)
    )
    # one row per other column: a tiny window
    order = Window.orderBy(F.col("phik").desc_nulls_last(), F.col("var_x"))
    return m.select(
        F.row_number().over(order).cast("int").alias("rank"), F.col("var_x").alias("attribute"), "phik", "chi2", "n"
    )
