"""Fitted preprocessing: impute and standardise numbers, one-hot encode categories.

Fitting is one aggregate (means, variances, category levels); the fitted state
is a handful of numbers and level lists, which become the constants of a
``SQLTransformer`` statement. That stage, followed by a ``VectorAssembler``,
persists inside a ``PipelineModel`` and scores new rows exactly as it scored
the fitting rows; an unseen level gives all zeros.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MISSING = "missing"


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass
class FittedPreprocessor:
    numeric: list[str]
    categorical: list[str]
    fill: dict[str, float] = field(default_factory=dict)
    mean: dict[str, float] = field(default_factory=dict)
    sd: dict[str, float] = field(default_factory=dict)
    levels: dict[str, list[str]] = field(default_factory=dict)

    @property
    def feature_names(self) -> list[str]:
        names = list(self.numeric)
        for c in self.categorical:
            names += [f"{c}={lv}" for lv in self.levels[c]]
        return names

    def _numeric_sql(self, c: str) -> str:
        x = f"CAST(`{c}` AS DOUBLE)"
        if c in self.fill:
            x = f"coalesce({x}, CAST({self.fill[c]!r} AS DOUBLE))"
        if self.sd[c] == 0:
            return "CAST(0.0 AS DOUBLE)"
        return f"(({x} - CAST({self.mean[c]!r} AS DOUBLE)) / CAST({self.sd[c]!r} AS DOUBLE))"

    def expressions(self) -> list[str]:
        out = [self._numeric_sql(c) for c in self.numeric]
        for c in self.categorical:
            v = f"coalesce(CAST(`{c}` AS STRING), {_sql_str(MISSING)})"
            out += [f"CASE WHEN {v} = {_sql_str(lv)} THEN 1.0D ELSE 0.0D END"
                    for lv in self.levels[c]]
        return out

    def sql_stage(self, prefix: str = "__f") -> SQLTransformer:
        cols = ", ".join(f"{e} AS {prefix}{i}" for i, e in enumerate(self.expressions()))
        return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")

    def stages(self, out: str = "features", prefix: str = "__f") -> list[Transformer]:
        n = len(self.expressions())
        return [self.sql_stage(prefix),
                VectorAssembler(inputCols=[f"{prefix}{i}" for i in range(n)], outputCol=out)]

    def array(self) -> Column:
        """The feature values as one ``array<double>`` column expression."""
        return F.array(*[F.expr(e) for e in self.expressions()])

    def transform_vector(self, df: DataFrame, out: str = "features") -> DataFrame:
        stages = self.stages(out)
        res = df
        for s in stages:
            res = s.transform(res)
        return res.drop(*[c for c in res.columns if c.startswith("__f")])


def fit_preprocessor(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                     impute: Sequence[str] = ()) -> FittedPreprocessor:
    """Fit means (for imputation), population deviations and sorted category levels.

    After mean imputation the mean is unchanged and the population variance is
    the observed variance scaled by (observed / all rows), so one aggregate
    gives everything.
    """
    aggs = [F.count(F.lit(1)).alias("__n")]
    for c in numeric:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__k"), F.avg(x).alias(f"{c}__m"),
                 F.var_pop(x).alias(f"{c}__v")]
    for c in categorical:
        aggs.append(F.array_sort(F.collect_set(F.coalesce(F.col(c).cast("string"),
                                                          F.lit(MISSING)))).alias(f"{c}__l"))
    r = df.agg(*aggs).first()
    fp = FittedPreprocessor(list(numeric), list(categorical))
    for c in numeric:
        m, v, k = r[f"{c}__m"] or 0.0, r[f"{c}__v"] or 0.0, r[f"{c}__k"]
        if c in impute:
            fp.fill[c] = float(m)
            v = v * k / r["__n"] if r["__n"] else 0.0
        fp.mean[c] = float(m)
        fp.sd[c] = float(v) ** 0.5
    for c in categorical:
        fp.levels[c] = list(r[f"{c}__l"])
    return fp
