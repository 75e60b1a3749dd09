"""Held-out accuracy of the stock-out forecast, and the shape of the profile clusters."""

import numpy as np
import pandas as pd

from dockscope.plans import clusters, forecast
from dockscope.plans.common import feed_readings


def auc(labels, scores):
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.asarray(labels)
    n1 = labels.sum()
    n0 = len(labels) - n1
    return (ranks[labels == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_forecast_is_accurate_and_calibrated(spark, data_root):
    tables = f"{data_root}/sf0.01"
    pred = forecast.stockout_forecast(spark, tables)
    labels = forecast.station_hours(feed_readings(spark, tables))
    joined = pred.join(labels, ["station", "hour_start"]).toPandas()
    assert len(joined) == pred.count() > 0
    assert joined["hour_start"].min() >= pd.Timestamp("2025-04-16")
    assert joined["p"].between(0, 1).all()
    assert auc(joined["label"], joined["p"]) >= 0.7
    assert abs(joined["p"].mean() - joined["label"].mean()) <= 0.05


def test_clusters_cover_every_station_once(spark, data_root):
    tables = f"{data_root}/sf0.01"
    rows = clusters.station_profile_clusters(spark, tables, k=3).collect()
    stations = [r.station for r in rows]
    assert len(stations) == len(set(stations)) > 3
    assert {r.cluster for r in rows} <= {0, 1, 2}
    assert all(r.distance >= 0 for r in rows)
