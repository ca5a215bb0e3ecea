"""Hourly station weather: parsing the feed, profiling and wind-speed models.

The feed stores readings as text with suspect flags (``7s``), markers (``*``,
``VRB``, ``T``) and doubled readings. Parsing turns them into numbers, and the
cleaned readings feed correlations, regressions, classifiers and profiles.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import uniform
from quarry.functions.strings import clean_numeric
from quarry.operators import evaluation as ev
from quarry.operators import regression as ls
from quarry.operators.sampling import bernoulli_sample, dense_index, hash_split
from quarry.operators.windows import rolling_forward
from quarry.session import materialize, work_dir
from quarry.sources.tables import Tables

MEASURES = ["wind_speed", "wind_direction", "station_pressure", "precip", "relative_humidity",
            "dry_bulb_temp_c"]
CLEAN_COLUMNS = ["station", "observed_at", *MEASURES, "pressure_tendency", "elevation"]
HOLDOUT_START = "2024-07-01"
WIND_FEATURES = ["wind_direction", "elevation", "station_pressure"]
SEED = 42


def parse_readings(raw: DataFrame) -> DataFrame:
    """Numbers from the feed's text; what will not parse becomes NULL.

    Repeated rows count once. Wind values are read as they stand (so a flagged
    ``7s`` is NULL); pressure and precipitation lose every ``s`` and ``,``;
    humidity and temperature lose every ``*``.
    """
    r = raw.distinct()
    return r.select(
        "station", "observed_at",
        clean_numeric("hourly_wind_speed").alias("wind_speed"),
        clean_numeric("hourly_wind_direction").alias("wind_direction"),
        clean_numeric("hourly_station_pressure", "s,").alias("station_pressure"),
        clean_numeric("hourly_precip", "s,").alias("precip"),
        clean_numeric("hourly_relative_humidity", "*").alias("relative_humidity"),
        clean_numeric("hourly_dry_bulb_temp_c", "*").alias("dry_bulb_temp_c"),
        F.col("hourly_pressure_tendency").alias("pressure_tendency"), "elevation")


def clean(raw: DataFrame) -> DataFrame:
    """Complete, non-calm readings used for modelling."""
    p = parse_readings(raw)
    keep = (F.col("wind_speed") != 0) & F.col("pressure_tendency").isNotNull()
    for m in MEASURES:
        keep = keep & F.col(m).isNotNull()
    return p.where(keep).select(*CLEAN_COLUMNS)


def clean_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(Tables(spark, data_dir).weather_hourly)


def weather_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned readings as a table and return it."""
    path = work_dir(spark, "weather_clean")
    clean_from(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def weather_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of wind speed with each other measure, strongest first."""
    df = clean_from(spark, data_dir)
    others = ["wind_direction", "station_pressure", "precip", "relative_humidity",
              "dry_bulb_temp_c", "pressure_tendency", "elevation"]
    ws = F.col("wind_speed")
    row = df.agg(*[F.struct(F.corr(ws, F.col(c).cast("double")).alias("r"),
                            F.var_pop(F.col(c).cast("double")).alias("v")).alias(c)
                   for c in others], F.var_pop(ws).alias("__vy"))
    long = row.select("__vy", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}.r").alias("r"),
                 F.col(f"{c}.v").alias("v")) for c in others])).alias("x"))
    corr = F.when((F.col("x.v") == 0) | (F.col("__vy") == 0), None).otherwise(F.col("x.r"))
    from pyspark.sql import Window
    out = long.select(F.col("x.column_name").alias("column_name"), corr.alias("corr"))
    w = Window.orderBy(F.abs("corr").desc_nulls_last(), F.col("column_name"))
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def _split_time(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    cut = F.lit(HOLDOUT_START).cast("timestamp_ntz")
    return df.where(F.col("observed_at") < cut), df.where(F.col("observed_at") >= cut)


def _l1_normalised(cols) -> list[Column]:
    norm = None
    for c in cols:
        a = F.abs(F.col(c))
        norm = a if norm is None else norm + a
    return [F.try_divide(F.col(c), norm) for c in cols]


def _fit(train: DataFrame, feats: list[Column], label: Column, alpha: float = 0.0):
    centre_row = train.agg(*[F.avg(f).alias(f"m{i}") for i, f in enumerate(feats)],
                           F.avg(label).alias("my")).first()
    center = [centre_row[f"m{i}"] for i in range(len(feats))]
    stats = ls.sufficient_stats(train, feats, label, center=center,
                                label_center=centre_row["my"]).first()
    m = ls.Moments(stats, len(feats))
    b0, beta = ls.solve(m, alpha)
    return ls.predict(feats, b0, beta, center, centre_row["my"]), (b0, beta, center,
                                                                    centre_row["my"], m)


def _metric_rows(spark, pairs: list[tuple[str, float]], name_col: str = "metric") -> DataFrame:
    return spark.createDataFrame([(k, float(v) if v is not None else None) for k, v in pairs],
                                 f"{name_col} string, value double")


def weather_wind_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of wind speed on L1-normalised direction, elevation and pressure."""
    df = clean_from(spark, data_dir)
    train, test = _split_time(df)
    feats = _l1_normalised(WIND_FEATURES)
    pred, _ = _fit(train, feats, F.col("wind_speed"))
    tr = ev.regression_metrics(train.select("wind_speed", pred.alias("p")), "wind_speed", "p")
    te = ev.regression_metrics(test.select("wind_speed", pred.alias("p")), "wind_speed", "p")
    a, b = tr.first(), te.first()
    median_ae = ev.exact_median(test, F.abs(F.col("wind_speed") - pred))
    return _metric_rows(spark, [
        ("r2_train", a["r2"]), ("mse", b["mse"]), ("rmse", b["rmse"]), ("mae", b["mae"]),
        ("median_ae", median_ae), ("r2", b["r2"]), ("residual_sd", b["residual_sd"]),
        ("n_train", a["n"]), ("n_test", b["n"])])


def weather_ridge(spark: SparkSession, data_dir: str, alpha: float = 0.1) -> DataFrame:
    """Ridge regression of wind speed on raw direction, elevation and pressure."""
    df = clean_from(spark, data_dir)
    train, test = _split_time(df)
    feats = [F.col(c) for c in WIND_FEATURES]
    pred, (b0, beta, center, my, _) = _fit(train, feats, F.col("wind_speed"), alpha)
    intercept = b0 + my - float(np.dot(beta, center))
    tr = ev.regression_metrics(train.select("wind_speed", pred.alias("p")), "wind_speed",
                               "p").first()
    te = ev.regression_metrics(test.select("wind_speed", pred.alias("p")), "wind_speed",
                               "p").first()
    return _metric_rows(spark, [
        ("slope_wind_direction", beta[0]), ("slope_elevation", beta[1]),
        ("slope_station_pressure", beta[2]), ("intercept", intercept),
        ("r2_train", tr["r2"]), ("rmse_test", te["rmse"]), ("r2_test", te["r2"])], "name")


def _standard(train: DataFrame, cols) -> list[Column]:
    """The columns centred and scaled by the training rows."""
    s = train.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                  *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    return [(F.col(c) - F.lit(s[f"m_{c}"])) / F.lit(s[f"s_{c}"] or 1.0) for c in cols]


def _degree_two(c: list[Column]) -> list[Column]:
    terms = list(c)
    for i in range(len(c)):
        for j in range(i, len(c)):
            terms.append(c[i] * c[j])
    return terms


def weather_polynomial_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of wind speed on all degree-two monomials of the three features."""
    df = clean_from(spark, data_dir)
    train, test = _split_time(df)
    # Monomials of standardised features span the same fits and stay far from collinear.
    feats = _degree_two(_standard(train, WIND_FEATURES))
    pred, _ = _fit(train, feats, F.col("wind_speed"))
    tr = ev.regression_metrics(train.select("wind_speed", pred.alias("p")), "wind_speed",
                               "p").first()
    te = ev.regression_metrics(test.select("wind_speed", pred.alias("p")), "wind_speed",
                               "p").first()
    return _metric_rows(spark, [("n_terms", len(feats)), ("r2_train", tr["r2"]),
                                ("rmse_train", tr["rmse"]), ("rmse_test", te["rmse"]),
                                ("r2_test", te["r2"])], "name")


def weather_repeated_holdout(spark: SparkSession, data_dir: str, repeats: int = 50,
                             seed: int = SEED) -> DataFrame:
    """Test MSE of the wind-speed regression over repeated random 70/30 splits.

    Every repeat has its own seeded split and a fresh fit. The sufficient
    statistics of all repeats' train and test sides come from a single pass:
    each row is expanded over the repeats and reduced by partial aggregation.
    """
    df = clean_from(spark, data_dir)
    feats = [F.col(c) for c in WIND_FEATURES]
    cent = df.agg(*[F.avg(f).alias(f"m{i}") for i, f in enumerate(feats)],
                  F.avg("wind_speed").alias("my")).first()
    center = [cent[f"m{i}"] for i in range(len(feats))]
    rep = df.select(*WIND_FEATURES, "wind_speed", "station", "observed_at",
                    F.explode(F.sequence(F.lit(1), F.lit(repeats))).alias("repeat"))
    rep = rep.withColumn("is_test", uniform(seed, "repeat", "station", "observed_at") < 0.3)
    stats = ls.sufficient_stats(rep, feats, F.col("wind_speed"), ["repeat", "is_test"],
                                center, cent["my"]).collect()
    by = {(r["repeat"], r["is_test"]): ls.Moments(r, len(feats)) for r in stats}
    rows = []
    for r in range(1, repeats + 1):
        train, test = by[(r, False)], by[(r, True)]
        b0, beta = ls.solve(train)
        rows.append((r, int(test.n), ls.sse(test, b0, beta) / test.n, None))
    mses = np.array([x[2] for x in rows])
    summary = (0, int(sum(x[1] for x in rows)), float(mses.mean()), float(mses.std(ddof=1)))
    return spark.createDataFrame([summary] + rows,
                                 "repeat int, n_test bigint, mse double, std_mse double")


def weather_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                   seed: int = SEED) -> DataFrame:
    """Bernoulli sample of the cleaned readings, decided by each reading's key."""
    df = clean_from(spark, data_dir)
    return bernoulli_sample(df, fraction, seed, ["station", "observed_at"]).select(
        "station", "observed_at", "wind_speed", "dry_bulb_temp_c")


def weather_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Disjoint 80/20 train and test assignment by each reading's key."""
    df = clean_from(spark, data_dir)
    return hash_split(df, [0.8, 0.2], ["train", "test"], seed,
                      ["station", "observed_at"]).select("station", "observed_at", "split")


def _time_bucket(col: str = "observed_at") -> Column:
    return F.floor(F.unix_micros(F.col(col).cast("timestamp")) / F.lit(86_400_000_000 * 7))


def weather_rolling_features(spark: SparkSession, data_dir: str, following: int = 10
                             ) -> DataFrame:
    """Null-skipping min and max of each measure over a reading and the next ten."""
    p = parse_readings(Tables(spark, data_dir).weather_hourly)
    rolled = rolling_forward(p, ["station"], ["observed_at"], MEASURES, following,
                             _time_bucket())
    keep = None
    for m in MEASURES:
        cond = F.col(f"min_{m}").isNotNull()
        keep = cond if keep is None else keep & cond
    cols = [c for m in MEASURES for c in (f"min_{m}", f"max_{m}")]
    return rolled.where(keep).select("station", "observed_at", *cols)


def weather_time_slice(spark: SparkSession, data_dir: str, start: str = "2024-03-01 00:00:00",
                       end: str = "2024-03-08 00:00:00") -> DataFrame:
    """Non-null temperatures with start < observed_at <= end, numbered in time order."""
    p = parse_readings(Tables(spark, data_dir).weather_hourly)
    s = F.lit(start).cast("timestamp_ntz")
    e = F.lit(end).cast("timestamp_ntz")
    sl = p.where((F.col("observed_at") > s) & (F.col("observed_at") <= e)
                 & F.col("dry_bulb_temp_c").isNotNull()).select(
        "station", "observed_at", "dry_bulb_temp_c")
    bucket = F.date_trunc("hour", F.col("observed_at"))
    idx = dense_index(sl, [], ["observed_at", "station"], bucket)
    return idx.select((F.col("__idx") + 1).cast("long").alias("seq"), "station", "observed_at",
                      "dry_bulb_temp_c")


PCA_MEASURES = ["wind_speed", "wind_direction", "station_pressure", "relative_humidity",
                "dry_bulb_temp_c"]


def weather_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal components of the standardised measures, from one covariance aggregate."""
    df = clean_from(spark, data_dir)
    d = len(PCA_MEASURES)
    row = df.agg(*[F.covar_samp(a, b).alias(f"c{i}_{j}") for i, a in enumerate(PCA_MEASURES)
                   for j, b in enumerate(PCA_MEASURES) if j >= i]).first()
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
    sd = np.sqrt(np.diag(cov))
    corr = cov / np.outer(sd, sd)
    vals, vecs = np.linalg.eigh(corr)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    total = vals.sum()
    rows, cum = [], 0.0
    for k in range(d):
        v = vecs[:, k]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        cum += vals[k] / total
        rows.append((k + 1, float(vals[k]), float(vals[k] / total), float(cum),
                     [float(x) for x in v]))
    return spark.createDataFrame(rows, "component int, variance double, ratio double, "
                                       "cumulative double, loadings array<double>")


def _edges_scalar(df: DataFrame, col: str):
    return df.agg(F.struct(F.min(col).alias("lo"), F.max(col).alias("hi")).alias("r")).scalar()


def temperature_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width temperature histogram per station with shared edges."""
    df = clean_from(spark, data_dir)
    r = _edges_scalar(df, "dry_bulb_temp_c")
    lo, hi = r["lo"], r["hi"]

    def edge(i):
        return lo + i * (hi - lo) / F.lit(bins)

    v = F.col("dry_bulb_temp_c")
    b = sum((v >= edge(F.lit(i))).cast("int") for i in range(1, bins))
    counts = df.groupBy("station", b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    stations = df.groupBy("station").agg(F.count(F.lit(1)).alias("__t"))
    grid = stations.select("station", "__t", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
                           .alias("bin"))
    return (grid.join(counts, ["station", "bin"], "left")
            .select("station", F.col("bin").cast("int").alias("bin"),
                    edge(F.col("bin")).alias("lower"),
                    edge(F.col("bin") + 1).alias("upper"),
                    F.coalesce("n", F.lit(0)).alias("n"))
            .join(stations, "station")
            .select("station", "bin", "lower", "upper", "n",
                    (F.col("n") / F.col("__t")).alias("share")))


def temperature_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count of temperature per station."""
    df = clean_from(spark, data_dir).select("station", F.col("dry_bulb_temp_c").alias("v"))
    q = df.groupBy("station").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"))
    q = q.select("station", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                 F.col("q")[2].alias("q3")).withColumn("iqr", F.col("q3") - F.col("q1"))
    j = df.join(q, "station")
    lo_f = F.col("q1") - 1.5 * F.col("iqr")
    hi_f = F.col("q3") + 1.5 * F.col("iqr")
    w = j.groupBy("station").agg(
        F.min(F.when(F.col("v") >= lo_f, F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= hi_f, F.col("v"))).alias("whisker_high"))
    j2 = df.join(w, "station")
    outl = j2.groupBy("station").agg(F.count_if((F.col("v") < F.col("whisker_low"))
                                                | (F.col("v") > F.col("whisker_high")))
                                     .alias("outliers"))
    return q.join(w, "station").join(outl, "station").select(
        "station", "n", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high", "outliers")


def temperature_density(spark: SparkSession, data_dir: str, points: int = 50) -> DataFrame:
    """Gaussian kernel density of temperature per station on a shared 50-point grid.

    Readings are first reduced to counts per (station, value), so the grid is
    evaluated once per distinct value rather than once per reading.
    """
    df = clean_from(spark, data_dir).select("station", F.col("dry_bulb_temp_c").alias("v"))
    r = _edges_scalar(df, "v")
    lo, hi = r["lo"], r["hi"]
    st = df.groupBy("station").agg(F.count(F.lit(1)).alias("n"),
                                   F.stddev_samp("v").alias("s"))
    st = st.where((F.col("n") >= 2) & (F.col("s") > 0)).withColumn(
        "h", F.col("s") * F.pow(F.col("n"), F.lit(-0.2)))
    vals = df.groupBy("station", "v").agg(F.count(F.lit(1)).alias("c"))
    grid_x = lo + F.col("point") * (hi - lo) / F.lit(points - 1)
    j = vals.join(st, "station").select(
        "station", "v", "c", "n", "h",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    z = (grid_x - F.col("v")) / F.col("h")
    kern = F.col("c") * F.exp(-z * z / 2) / F.lit(float(np.sqrt(2 * np.pi)))
    dens = j.groupBy("station", "point", "n", "h").agg(F.sum(kern).alias("k"))
    return dens.select("station", F.col("point").cast("int"), grid_x.alias("x"),
                       (F.col("k") / (F.col("n") * F.col("h"))).alias("density"))


def weather_wind_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted and random-forest regression of wind speed on the time holdout."""
    from quarry.operators.models import assemble, metric_table, regressor
    df = materialize(assemble(clean_from(spark, data_dir), WIND_FEATURES))
    train, test = _split_time(df)
    mean = train.agg(F.avg("wind_speed")).first()[0]
    base = ev.regression_metrics(test.select("wind_speed", F.lit(mean).alias("p")),
                                 "wind_speed", "p").first()["rmse"]
    rows = []
    for name in ("gbt", "random_forest"):
        model = regressor(name, label="wind_speed").fit(train)
        m = ev.regression_metrics(model.transform(test), "wind_speed", "prediction").first()
        rows += [(name, "rmse", m["rmse"]), (name, "mae", m["mae"]), (name, "r2", m["r2"]),
                 (name, "baseline_rmse", base)]
    return metric_table(spark, rows, "model string, metric string, value double")


DIRECTION_FEATURES = ["wind_speed", "elevation", "station_pressure", "relative_humidity",
                      "dry_bulb_temp_c"]


def wind_direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two half-circle wind-direction classes from the other measures, on the time holdout."""
    from pyspark.ml.feature import Bucketizer
    from quarry.operators.models import (assemble, classification_scores, classifier,
                                         metric_table)
    df = clean_from(spark, data_dir).where(F.col("wind_direction") >= 0)
    df = Bucketizer(splits=[0.0, 180.0, float("inf")], inputCol="wind_direction",
                    outputCol="label").transform(df)
    df = materialize(assemble(df, DIRECTION_FEATURES))
    train, test = _split_time(df)
    rows = []
    for name in ("logistic", "random_forest", "gbt"):
        scores = classification_scores(classifier(name).fit(train).transform(test))
        rows += [(name, k, v) for k, v in scores.items()]
    return metric_table(spark, rows, "model string, metric string, value double")
