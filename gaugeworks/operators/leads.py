"""Which station's water level announces another's, and how many hours ahead.

Every pair of stations of a network is compared at every lag, so the work per
network grows with the square of its stations.  It is dealt out in blocks of
stations: a task holds the hourly changes of two blocks and compares all their
pairs with a few matrix products per lag.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.operators.forecast import measured_hours
from gaugeworks.operators.stored import hourly_level_means

#: Stations of a block; a task holds the history of two blocks.
BLOCK_STATIONS = 32
#: Changes (in metres) that lie within this of each other count as no change at all.
FLAT_M = 0.001
LEADS_SCHEMA = "station_name STRING, lead_name STRING, lag_hours INT, correlation DOUBLE, n_hours BIGINT"


def hourly_changes(stored: DataFrame) -> DataFrame:
    """Per station, its ``hours`` (since 1970) that follow an hour with a mean level, and the ``changes`` since then.

    One row per station, with at most one number per hour of its history.
    """
    before = Window.partitionBy("station_name").orderBy("hour_no").rangeBetween(-1, -1)
    change = F.col("mean_level") - F.max("mean_level").over(before)
    changes = measured_hours(hourly_level_means(stored)).select("station_name", "hour_no", change.alias("change"))
    # Infinite levels leave no usable change; the comparison is false for them, for NaN and for null.
    changes = changes.filter((F.abs("change") < float("inf")) & ~F.isnan("change"))
    series = changes.groupBy("station_name").agg(F.sort_array(F.collect_list(F.struct("hour_no", "change"))).alias("series"))
    return series.select("station_name", F.col("series.hour_no").alias("hours"), F.col("series.change").alias("changes"))


def _matrix(block: pd.DataFrame, hours: np.ndarray) -> np.ndarray:
    """Changes by hour and station, NaN where there is none."""
    table = np.full((len(hours), len(block)), np.nan)
    for column, (own, changes) in enumerate(zip(block["hours"], block["changes"])):
        table[np.searchsorted(hours, own), column] = changes
    return table


def _flat(own: np.ndarray, lead: np.ndarray) -> bool:
    both = ~(np.isnan(own) | np.isnan(lead))
    return min(np.ptp(own[both]), np.ptp(lead[both])) <= FLAT_M


def _correlations(own: np.ndarray, lead: np.ndarray, min_hours: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlation of every column of ``own`` with every column of ``lead``, and the hours both have.

    Pairs that do not count get minus infinity.
    """
    x, y = np.nan_to_num(own), np.nan_to_num(lead)
    has_x, has_y = (~np.isnan(own)).astype(float), (~np.isnan(lead)).astype(float)
    n = has_x.T @ has_y
    some = np.maximum(n, 1)
    sum_x, sum_y = x.T @ has_y, has_x.T @ y
    spread_x = (x * x).T @ has_y - sum_x**2 / some
    spread_y = has_x.T @ (y * y) - sum_y**2 / some
    counts = n >= max(min_hours, 2)
    # A flat series has a small spread, so only these pairs need a closer look.
    for a, b in np.argwhere(counts & (np.minimum(spread_x, spread_y) <= 1.1 * n * (FLAT_M / 2) ** 2)):
        counts[a, b] = not _flat(own[:, a], lead[:, b])
    size = np.sqrt(np.where(counts, spread_x * spread_y, 1.0))
    return np.where(counts, np.round((x.T @ y - sum_x * sum_y / some) / size, 6), -np.inf), n


def _best_leads(blocks: pd.DataFrame, max_lag: int, min_hours: int) -> pd.DataFrame:
    """The best lead of each station of one block among those of another."""
    blocks = blocks.sort_values("station_name")  # of equal correlations the first name wins
    own, lead = blocks[~blocks["leads"]], blocks[blocks["leads"]]
    if own.empty or lead.empty:
        return pd.DataFrame(columns=["station_name", "lead_name", "lag_hours", "correlation", "n_hours"])
    hours = np.unique(np.concatenate([*blocks["hours"]]))
    changes, earlier = _matrix(own, hours), _matrix(lead, hours)
    names, lead_names = own["station_name"].to_numpy(), lead["station_name"].to_numpy()
    rows = np.arange(len(names))
    best = pd.DataFrame({"station_name": names, "lead_name": None, "lag_hours": 0, "correlation": -np.inf, "n_hours": 0})
    for lag in range(1, max_lag + 1):
        at = np.minimum(np.searchsorted(hours, hours - lag), len(hours) - 1)
        known = hours[at] == hours - lag
        found, n = _correlations(changes[known], earlier[at[known]], min_hours)
        found[names[:, None] == lead_names[None, :]] = -np.inf
        first = found.argmax(axis=1)
        better = found[rows, first] > best["correlation"].to_numpy()
        best.loc[better, "lead_name"] = lead_names[first[better]]
        best.loc[better, "lag_hours"] = lag
        best.loc[better, "correlation"] = found[rows, first][better]
        best.loc[better, "n_hours"] = n[rows, first][better].astype(np.int64)
    return best[best["lead_name"].notna()]


def leading_stations(stored: DataFrame, stations: DataFrame, max_lag: int = 24, min_hours: int = 100) -> DataFrame:
    """For each station, the one of its network whose level changes best announce its own.

    The change of a station's hourly mean level is correlated with the change
    of each other station ``lag_hours`` earlier, for lags up to ``max_lag``.
    Lags with fewer than ``min_hours`` common hours do not count, nor do those
    in which either level hardly moves.  Of equal correlations the smaller lag
    counts, then the smaller name.  Stations without a network, or without a
    lag that counts, are left out.
    """
    members = stations.filter(F.col("collector").isNotNull()).select("station_name", "collector").distinct()
    members = members.join(hourly_changes(stored), "station_name")
    blocks = stations.groupBy("collector").agg(F.ceil(F.count(F.lit(1)) / BLOCK_STATIONS).cast("int").alias("blocks"))
    members = members.join(blocks, "collector").withColumn("block", F.pmod(F.xxhash64("station_name"), "blocks").cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    series = ["station_name", "hours", "changes"]
    own = members.select("collector", F.col("block").alias("own_block"), others.alias("lead_block"), F.lit(False).alias("leads"), *series)
    lead = members.select("collector", others.alias("own_block"), F.col("block").alias("lead_block"), F.lit(True).alias("leads"), *series)
    found = own.union(lead).groupBy("collector", "own_block", "lead_block").applyInPandas(
        lambda blocks: _best_leads(blocks, max_lag, min_hours), LEADS_SCHEMA
    )
    order = F.struct((-F.col("correlation")).alias("c"), "lag_hours", "lead_name")
    best = F.min_by(F.struct("lead_name", "lag_hours", "correlation", "n_hours"), order)
    return found.groupBy("station_name").agg(best.alias("best")).select("station_name", "best.*")
