"""Neighbour search and roles against the pairwise reference SQL, and scaled features."""

from __future__ import annotations

import pytest

from test_features import same_rows
from tessera.plans import features as feat
from tessera.plans import jobs


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_neighbour_graph_and_roles_match_sql(spark, sf001, odd_dir, which):
    folder = sf001 if which == "sf" else odd_dir
    same_rows(jobs.product_eps_neighbors(spark, folder), jobs.PRODUCT_EPS_NEIGHBORS_SQL, folder, ["src", "dst"], tol=1e-9)
    same_rows(jobs.product_dbscan_roles(spark, folder), jobs.PRODUCT_DBSCAN_ROLES_SQL, folder, ["product_id"])


def test_scaled_knn_and_curve_match_sql(spark, sf001):
    same_rows(jobs.product_features_scaled(spark, sf001), feat.PRODUCT_FEATURES_SCALED_SQL, sf001, ["product_id"],
              tol=1e-9)
    same_rows(jobs.product_knn_distances(spark, sf001), feat.PRODUCT_KNN_DISTANCES_SQL, sf001,
              ["product_id", "rank"], tol=1e-9)
    same_rows(jobs.product_k_distance_curve(spark, sf001), feat.PRODUCT_K_DISTANCE_CURVE_SQL, sf001, ["rank"],
              tol=1e-9)
