"""Polynomial least squares with confidence bounds of the fitted mean.

The fit needs only the moment sums of x^k and x^k y, gathered in one
aggregate; the small normal-equation system is solved on the driver and
the coefficients and inverse enter the scoring projection as literals, so
scoring is a narrow map over any number of rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.functions.distributions import student_t_quantile


@dataclass
class PolyFit:
    degree: int
    center: float
    scale: float
    coef: list[float]
    xtx_inv: list[list[float]]
    n: int
    rss: float
    tss: float | None

    @property
    def dof(self) -> int:
        return self.n - (self.degree + 1)

    @property
    def sigma(self) -> float | None:
        return float(np.sqrt(self.rss / self.dof)) if self.dof > 0 else None

    @property
    def r_squared(self) -> float | None:
        if self.tss is None or self.tss == 0:
            return None
        return 1.0 - self.rss / self.tss

    @property
    def adj_r_squared(self) -> float | None:
        r2 = self.r_squared
        if r2 is None or self.dof <= 0:
            return None
        return 1.0 - (1.0 - r2) * (self.n - 1) / self.dof

    def _basis(self, x: Column) -> list[Column]:
        z = (x.cast("double") - F.lit(self.center)) / F.lit(self.scale)
        return [F.lit(1.0)] + [F.pow(z, F.lit(float(k))) for k in range(1, self.degree + 1)]

    def predict(self, x: Column) -> Column:
        terms = [F.lit(b) * t for b, t in zip(self.coef, self._basis(x))]
        out = terms[0]
        for t in terms[1:]:
            out = out + t
        return out

    def leverage(self, x: Column) -> Column:
        basis = self._basis(x)
        out = None
        for i, bi in enumerate(basis):
            for j, bj in enumerate(basis):
                term = F.lit(self.xtx_inv[i][j]) * bi * bj
                out = term if out is None else out + term
        return out

    def transform(self, df: DataFrame, x: str, level: float = 0.99) -> DataFrame:
        """Add fit, se, lower and upper: the fitted mean and its confidence bounds."""
        t = student_t_quantile(0.5 + level / 2.0, self.dof)
        s = self.sigma
        fit = self.predict(F.col(x))
        se = F.lit(s) * F.sqrt(F.greatest(self.leverage(F.col(x)), F.lit(0.0)))
        return df.withColumn("fit", fit).withColumn("se", se).withColumn("lower", F.col("fit") - F.lit(t) * F.col("se")).withColumn(
            "upper", F.col("fit") + F.lit(t) * F.col("se")
        )


def fit_poly(df: DataFrame, x: str, y: str, degree: int = 3) -> PolyFit | None:
    """Ordinary least squares of y on 1, x, ..., x^degree; None when the design
    is rank deficient (fewer than degree + 1 distinct x, or too few rows)."""
    p = degree + 1
    data = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).dropna()
    first = data.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mx"),
        F.max(F.abs("x")).alias("ax"),
        F.stddev_pop("x").alias("sx"),
        F.avg("y").alias("my"),
        F.count_distinct("x").alias("dx"),
    ).first()
    n = int(first["n"])
    if n < p + 1 or first["dx"] is None or int(first["dx"]) < p:
        return None
    center = float(first["mx"])
    scale = float(first["sx"]) if first["sx"] else 1.0
    my = float(first["my"])
    z = (F.col("x") - F.lit(center)) / F.lit(scale)
    yc = F.col("y") - F.lit(my)
    sums = [F.sum(F.pow(z, F.lit(float(k)))).alias(f"z{k}") for k in range(2 * degree + 1)]
    sums += [F.sum(F.pow(z, F.lit(float(k))) * yc).alias(f"zy{k}") for k in range(p)]
    sums.append(F.sum(yc * yc).alias("tss"))
    m = data.agg(*sums).first()
    xtx = np.array([[m[f"z{i + j}"] for j in range(p)] for i in range(p)], dtype=float)
    xty = np.array([m[f"zy{i}"] for i in range(p)], dtype=float)
    xtx_inv = np.linalg.inv(xtx)
    beta = xtx_inv @ xty
    beta[0] += my
    fit = PolyFit(degree, center, scale, [float(b) for b in beta], xtx_inv.tolist(), n, 0.0, float(m["tss"]))
    rss = data.agg(F.sum(F.pow(F.col("y") - fit.predict(F.col("x")), F.lit(2.0))).alias("rss")).first()["rss"]
    fit.rss = float(rss)
    return fit
