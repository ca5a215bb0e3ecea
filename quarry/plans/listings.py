"""Rental listings and venue-search responses around neighbourhood centres.

Listings are repeated scrapes (the newest per room is current); venue
responses are nested JSON flattened to one row per venue. Together they give
neighbourhood category profiles, k-means segments, venues near each listing
and a price profile per segment.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.hashing import uniform
from quarry.operators.clean import empty_columns, fill_missing, latest_per_key
from quarry.operators.geo import CELL, radius_join
from quarry.operators.networks import Variant, repeated_holdout_errors
from quarry.operators.stats import correlations
from quarry.operators.windows import top_n_per_group, wide_ranks
from quarry.session import materialize, work_dir
from quarry.sources.tables import Tables

SEED = 42

_CATEGORY = T.StructType([T.StructField("id", T.StringType()),
                          T.StructField("name", T.StringType()),
                          T.StructField("primary", T.BooleanType())])
_VENUE = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("location", T.StructType([
        T.StructField("lat", T.DoubleType()), T.StructField("lng", T.DoubleType()),
        T.StructField("distance", T.IntegerType()),
        T.StructField("formattedAddress", T.ArrayType(T.StringType()))])),
    T.StructField("categories", T.ArrayType(_CATEGORY))])
#: Declared schema of a venue-search response body.
BODY_SCHEMA = T.StructType([
    T.StructField("meta", T.StructType([T.StructField("code", T.IntegerType())])),
    T.StructField("response", T.StructType([T.StructField("groups", T.ArrayType(
        T.StructType([T.StructField("items", T.ArrayType(T.StructType([
            T.StructField("venue", _VENUE)])))])))]))])


def current_listings(listings: DataFrame) -> DataFrame:
    """Newest scrape per room: greatest last_modified, then price, then reviews."""
    rows = listings.distinct()
    cur = latest_per_key(rows, ["room_id"], [F.col("last_modified"), F.col("price"),
                                             F.col("reviews")])
    return cur.select(*listings.columns)


def listings_current_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_listings(Tables(spark, data_dir).listings).drop("minstay")


def listings_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current listings without ``minstay``, which the source never fills, written as a table."""
    cur = listings_current_from(spark, data_dir)
    path = work_dir(spark, "listings_current")
    cur.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def listing_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the listing table with no value at all."""
    return empty_columns(Tables(spark, data_dir).listings)


def flatten_venues(responses: DataFrame) -> DataFrame:
    """One row per venue of each successful response, with its first category."""
    body = F.from_json(F.col("body"), BODY_SCHEMA)
    r = responses.distinct().withColumn("__b", body).where(F.col("__b.meta.code") == 200)
    items = F.flatten(F.transform(F.col("__b.response.groups"), lambda g: g["items"]))
    ex = r.select("response_id", "neighborhood", "requested_at",
                  F.posexplode(items).alias("item_pos", "it"))
    v = F.col("it.venue")
    return ex.select(
        "response_id", F.col("item_pos").cast("int"), "neighborhood", "requested_at",
        v["id"].alias("venue_id"), v["name"].alias("venue_name"),
        v["location"]["lat"].alias("venue_lat"), v["location"]["lng"].alias("venue_lng"),
        v["location"]["distance"].alias("distance"),
        F.try_element_at(v["categories"], F.lit(1))["name"].alias("category"))


def venues_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_venues(Tables(spark, data_dir).venue_responses)


def venue_items_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested venue-search responses flattened to one row per returned venue."""
    return venues_from(spark, data_dir)


def _latest_listing_of_venue(items: DataFrame, keys) -> DataFrame:
    return latest_per_key(items, keys, [F.col("requested_at"), F.col("response_id"),
                                        -F.col("item_pos")])


def venue_profile(items: DataFrame) -> DataFrame:
    latest = _latest_listing_of_venue(
        items.select("neighborhood", "venue_id", "requested_at", "response_id", "item_pos",
                     "category"), ["neighborhood", "venue_id"])
    counted = latest.where(F.col("category").isNotNull())
    per = counted.groupBy("neighborhood", "category").agg(F.count(F.lit(1)).alias("venues"))
    tot = per.groupBy("neighborhood").agg(F.sum("venues").alias("__t"))
    return per.join(tot, "neighborhood").select(
        "neighborhood", "category", "venues", (F.col("venues") / F.col("__t")).alias("share"))


def neighbourhood_venue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each category among the distinct venues around each neighbourhood."""
    return venue_profile(venues_from(spark, data_dir))


def neighbourhood_top_categories(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten most common categories of each neighbourhood as 1st to 10th columns."""
    prof = venue_profile(venues_from(spark, data_dir))
    ranked = top_n_per_group(prof, ["neighborhood"],
                             [F.col("share").desc(), F.col("category").asc()], n)
    return wide_ranks(ranked, ["neighborhood"], "rank", "category", n, "cat")


def neighbourhood_venue_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Venue names of each neighbourhood's latest non-empty response, in returned order."""
    items = venues_from(spark, data_dir)
    per_resp = items.groupBy("neighborhood", "response_id", "requested_at").agg(
        F.array_sort(F.collect_list(F.struct("item_pos", "venue_name"))).alias("v"))
    latest = latest_per_key(per_resp, ["neighborhood"],
                            [F.col("requested_at"), F.col("response_id")])
    return latest.select("neighborhood", "response_id", F.size("v").cast("int").alias("venues"),
                         F.array_join(F.transform("v", lambda x: x["venue_name"]), ", ")
                         .alias("names"))


def profile_vectors(prof: DataFrame) -> DataFrame:
    """One dense share vector per neighbourhood over all categories in name order."""
    idx = StringIndexer(inputCol="category", outputCol="__i", stringOrderType="alphabetAsc") \
        .fit(prof)
    width = len(idx.labels)
    p = idx.transform(prof).select("neighborhood", F.col("__i").cast("int").alias("i"), "share")
    m = p.groupBy("neighborhood").agg(F.map_from_entries(F.collect_list(F.struct("i", "share")))
                                      .alias("m"))
    arr = F.transform(F.sequence(F.lit(0), F.lit(width - 1)),
                      lambda i: F.coalesce(F.element_at("m", i), F.lit(0.0)))
    return m.select("neighborhood", array_to_vector(arr).alias("features"))


def _kmeans(vectors: DataFrame, k: int, seed: int = SEED):
    return KMeans(k=k, seed=seed, maxIter=300, tol=0.0, featuresCol="features",
                  predictionCol="cluster").fit(vectors)


def clusters_from(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    vec = materialize(profile_vectors(venue_profile(venues_from(spark, data_dir))))
    out = _kmeans(vec, k).transform(vec).select("neighborhood",
                                                 F.col("cluster").cast("int"))
    return out


def neighbourhood_clusters(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """k-means segments of neighbourhoods by venue-category profile."""
    return clusters_from(spark, data_dir, k)


def cluster_sweep_k(spark: SparkSession, data_dir: str, ks=range(2, 9)) -> DataFrame:
    """Inertia and silhouette of neighbourhood k-means for each k."""
    from pyspark.ml.functions import vector_to_array
    vec = materialize(profile_vectors(venue_profile(venues_from(spark, data_dir))))
    rows = []
    for k in ks:
        labelled = _kmeans(vec, k).transform(vec)
        sil = ClusteringEvaluator(featuresCol="features", predictionCol="cluster",
                                  metricName="silhouette",
                                  distanceMeasure="squaredEuclidean").evaluate(labelled)
        arr = labelled.select("cluster", vector_to_array("features").alias("x"))
        width = len(arr.first()["x"])
        means = arr.groupBy("cluster").agg(*[F.avg(F.col("x")[i]).alias(f"m{i}")
                                             for i in range(width)])
        j = arr.join(means, "cluster")
        sq = sum((F.col("x")[i] - F.col(f"m{i}")) ** 2 for i in range(width))
        inertia = j.agg(F.sum(sq)).first()[0]
        rows.append((int(k), float(inertia), float(sil)))
    return spark.createDataFrame(rows, "k int, inertia double, silhouette double")


def unique_venues(items: DataFrame) -> DataFrame:
    """Each venue once, placed where the latest response listing it puts it."""
    latest = _latest_listing_of_venue(
        items.select("venue_id", "requested_at", "response_id", "item_pos", "venue_lat",
                     "venue_lng", "category"), ["venue_id"])
    return latest.select("venue_id", F.col("venue_lat").alias("lat"),
                         F.col("venue_lng").alias("lng"), "category")


def listing_venue_radius(spark: SparkSession, data_dir: str, metres: float = 500.0,
                         limit: int = 100) -> DataFrame:
    """Venues within ``metres`` of each current listing, nearest first (top ``limit``)."""
    cur = listings_current_from(spark, data_dir).select("room_id", "latitude", "longitude")
    venues = unique_venues(venues_from(spark, data_dir))
    pairs = radius_join(cur, venues, metres, cells=True).select(*CELL, "room_id", "venue_id", "distance_m",
                                                                "category")
    # A room is in one cell, so its pairs, which far outnumber the rooms, are ranked where they were found.
    return top_n_per_group(pairs, [*CELL, "room_id"], [F.col("distance_m"), F.col("venue_id")],
                           limit).select("room_id", "venue_id", "distance_m", "rank", "category")


def price_tier(mean_log_price: Column) -> Column:
    return F.when(mean_log_price >= 5, "high").when(mean_log_price >= 4.5, "medium").otherwise("low")


def listing_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, mean price and satisfaction, main room type and price tier per cluster."""
    cur = listings_current_from(spark, data_dir)
    cl = clusters_from(spark, data_dir).select(
        F.lower(F.trim("neighborhood")).alias("__nb"), "cluster")
    j = cur.withColumn("__nb", F.lower(F.trim("neighborhood"))).join(cl, "__nb", "inner")
    g = j.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("price").alias("mean_price"),
        F.avg("overall_satisfaction").alias("mean_satisfaction"),
        F.avg(F.when(F.col("price") > 0, F.log(F.col("price")))).alias("mean_log_price"))
    rt = j.groupBy("cluster", "room_type").agg(F.count(F.lit(1)).alias("c"))
    top = top_n_per_group(rt, ["cluster"], [F.col("c").desc(), F.col("room_type").asc()], 1) \
        .select("cluster", F.col("room_type").alias("top_room_type"))
    return g.join(top, "cluster").select("cluster", "listings", "mean_price",
                                         "mean_satisfaction", "mean_log_price",
                                         "top_room_type", price_tier(F.col("mean_log_price")).alias("tier"))


def listing_price_log_histogram(spark: SparkSession, data_dir: str, bins: int = 10
                                ) -> DataFrame:
    """Histogram of sign-preserving log price per room type with shared edges."""
    cur = listings_current_from(spark, data_dir).where(F.col("price").isNotNull())
    v = F.signum("price") * F.log1p(F.abs("price"))
    df = cur.select("room_type", v.alias("v"))
    r = df.agg(F.struct(F.min("v").alias("lo"), F.max("v").alias("hi")).alias("r")).scalar()
    lo, hi = r["lo"], r["hi"]

    def edge(i):
        return lo + i * (hi - lo) / F.lit(bins)

    b = sum((F.col("v") >= edge(F.lit(i))).cast("int") for i in range(1, bins))
    counts = df.groupBy("room_type", b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = df.select("room_type").distinct().select(
        "room_type", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, ["room_type", "bin"], "left").select(
        "room_type", F.col("bin").cast("int").alias("bin"), edge(F.col("bin")).alias("lower"),
        edge(F.col("bin") + 1).alias("upper"), F.coalesce("n", F.lit(0)).alias("n"))


#: Numeric measures of a listing that are compared with each other.
MEASURES = ["reviews", "overall_satisfaction", "accommodates", "bedrooms", "price", "latitude",
            "longitude"]


def host_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings, mean price and mean satisfaction of every host's current rooms."""
    return listings_current_from(spark, data_dir).groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("price").alias("mean_price"),
        F.avg("overall_satisfaction").alias("mean_satisfaction"))


def listings_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current listings with missing numbers set to their median and missing text to a constant."""
    cur = listings_current_from(spark, data_dir)
    gaps = fill_missing(cur, ["bedrooms", "overall_satisfaction"], {"neighborhood": "missing"})
    return gaps.select("room_id", "room_type", "neighborhood", "reviews", "overall_satisfaction",
                       "accommodates", "bedrooms", "price", "latitude", "longitude", "filled")


def listing_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric measures of the current listings."""
    return correlations(listings_current_from(spark, data_dir), MEASURES)


#: Networks that predict a listing's price: plain inputs, standardised ones, longer training, more layers.
PRICE_NETWORKS = [Variant("A", 1, 50, standardised=False), Variant("B", 1, 50), Variant("C", 1, 100), Variant("D", 3, 50)]


def listing_price_network(spark: SparkSession, data_dir: str, repeats: int = 50, seed: int = SEED) -> DataFrame:
    """Test error of small neural networks that predict the logarithm of a listing's price.

    Each repeat trains new networks on a random 70% of the listings. A missing input (a measure that no
    listing has) counts as 0.
    """
    rows = listings_filled(spark, data_dir)
    measures = ["reviews", "overall_satisfaction", "accommodates", "bedrooms", "latitude", "longitude"]
    kinds = [r[0] for r in rows.select("room_type").distinct().orderBy("room_type").collect()]
    inputs = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in measures]
    inputs += [F.col("room_type").eqNullSafe(F.lit(kind)).cast("double") for kind in kinds]
    target = F.signum("price") * F.log1p(F.abs("price"))
    train = F.array(*[uniform(seed + r, "room_id") < 0.7 for r in range(repeats)])
    rows = materialize(rows.select(F.array(*inputs).alias("x"), target.alias("y"), train.alias("train")))
    stats = rows.agg(F.avg("y").alias("level"), F.var_pop("y").alias("variance"), *[f(F.col("x")[i]).alias(f"{name}{i}") for i in range(len(inputs))
                                                         for name, f in (("mean", F.avg), ("dev", F.stddev_pop))]).first()
    schema = ("variant string, hidden_layers int, epochs int, mean_mse double, std_mse double, "
              "target_variance double")
    if stats["variance"] is None:
        return spark.createDataFrame([], schema)
    mean, deviation = (np.array([stats[f"{name}{i}"] for i in range(len(inputs))]) for name in ("mean", "dev"))
    errors = repeated_holdout_errors(rows, PRICE_NETWORKS, mean, deviation, repeats, seed, stats["level"])
    scored = {name: e[~np.isnan(e)] for name, e in errors.items()}
    return spark.createDataFrame(
        [(v.name, v.hidden_layers, v.epochs, float(e.mean()) if len(e) else None,
          float(e.std(ddof=1)) if len(e) > 1 else None, stats["variance"])
         for v in PRICE_NETWORKS for e in [scored[v.name]]], schema)
