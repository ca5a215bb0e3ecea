"""Listing and venue jobs against reference SQL, plus clustering properties."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from quarry.plans import listings as L
from quarry.plans.sql import load
from tests.conftest import assert_same, duck

EXACT = ["venue_items_flat", "neighbourhood_venue_profile", "neighbourhood_top_categories",
         "neighbourhood_venue_names", "listing_venue_radius", "listing_price_log_histogram",
         "listing_empty_columns"]


def test_current_listings_match_sql(spark, sf001):
    assert_same(L.listings_current(spark, sf001), duck(sf001), load("listings_current"))


def test_clusters_are_a_fixed_point(spark, sf001):
    vec = L.profile_vectors(L.venue_profile(L.venues_from(spark, sf001)))
    lab = L.clusters_from(spark, sf001)
    pdf = vec.join(lab, "neighborhood").select("cluster", vector_to_array("features")
                                               .alias("x")).toPandas()
    x = np.stack(pdf.x.to_numpy())
    c = pdf.cluster.to_numpy()
    assert len(set(c)) <= 5
    means = {k: x[c == k].mean(0) for k in set(c)}
    for xi, ci in zip(x, c):
        own = ((xi - means[ci]) ** 2).sum()
        assert all(own <= ((xi - m) ** 2).sum() + 1e-12 for m in means.values())


def test_venue_pairs_are_ranked_without_a_shuffle(spark, sf0001):
    plan = L.listing_venue_radius(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("Join")[0]


def test_cluster_profile_adds_up(spark, sf0001):
    got = L.listing_cluster_profile(spark, sf0001).toPandas().set_index("cluster")
    rooms = L.listings_current(spark, sf0001).toPandas()
    clusters = L.neighbourhood_clusters(spark, sf0001).toPandas()
    key = lambda names: names.str.strip().str.lower()
    rooms["cluster"] = key(rooms.neighborhood).map(dict(zip(key(clusters.neighborhood), clusters.cluster)))
    want = rooms.dropna(subset=["cluster"]).groupby("cluster")
    assert set(got.index) == set(want.groups)
    for cluster, g in want:
        r = got.loc[cluster]
        logs = np.log(g.price[g.price > 0].astype(float)).mean()
        assert r.listings == len(g)
        assert r.mean_price == pytest.approx(g.price.astype(float).mean())
        assert r.mean_log_price == pytest.approx(logs)
        assert r.top_room_type == sorted(g.room_type.value_counts().items(), key=lambda x: (-x[1], x[0]))[0][0]
        assert r.tier == ("high" if logs >= 5 else "medium" if logs >= 4.5 else "low")
