"""Overnight van moves that bring stations back to a target fill over the least total distance."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.operators.geo import great_circle_m, station_positions
from dockwise.operators.movements import trip_movements
from dockwise.plans.analytics import stations_listed_once

UNKNOWN_M = 1e8  # stands for the way to a station without a position, which therefore comes last


def least_cost_moves(cost: np.ndarray, spare: np.ndarray, missing: np.ndarray) -> np.ndarray:
    """How many units go from each giver (row) to each taker (column) at the least total cost.

    As many units move as both sides allow.  Each giver in turn sends its units
    along the cheapest path to a taker in need, which may redirect units that
    earlier givers send; ``price`` keeps the costs of all paths non-negative.
    """
    givers, takers = cost.shape
    # A free partner of its own absorbs what one side has more than the other.
    cost = np.pad(cost.astype(float), ((0, 1), (0, 1)))
    spare = np.append(spare, max(0, missing.sum() - spare.sum()))
    missing = np.append(missing, max(0, spare[:-1].sum() - missing.sum()))
    moves, price = np.zeros(cost.shape, np.int64), cost[spare > 0].min(axis=0, initial=np.inf)
    for giver in range(givers + 1):
        while spare[giver]:
            way, sender = cost[giver] - price, np.full(takers + 1, giver)
            reached_by = np.full(givers + 1, -1)  # the taker whose units a giver on the path redirects
            final, seen = np.zeros(takers + 1, bool), np.zeros(givers + 1, bool)
            seen[giver] = True
            while True:
                taker = int(np.argmin(np.where(final, np.inf, way)))
                final[taker] = True
                if missing[taker]:
                    break
                others = np.flatnonzero((moves[:, taker] > 0) & ~seen)
                if len(others):
                    seen[others], reached_by[others] = True, taker
                    further = cost[others] - price - (cost[others, taker] - price[taker])[:, None]
                    best = further.argmin(axis=0)
                    further = way[taker] + further[best, np.arange(takers + 1)]
                    nearer = ~final & (further < way)
                    way[nearer], sender[nearer] = further[nearer], others[best[nearer]]
            price[final] += way[final] - way[taker]
            path, at = [], taker
            while True:
                path.append((sender[at], at))
                if sender[at] == giver:
                    break
                at = reached_by[sender[at]]
            redirected = [(one, reached_by[one]) for one, _ in path[:-1]]
            units = min([spare[giver], missing[taker], *[moves[pair] for pair in redirected]])
            for pair in path:
                moves[pair] += units
            for pair in redirected:
                moves[pair] -= units
            spare[giver] -= units
            missing[taker] -= units
    return moves


def rebalancing_plan(j: DataFrame, s: DataFrame, target_fill: float = 0.5) -> DataFrame:
    """Van moves of every night: plan_date, sector, from_station, to_station, bikes and distance_m (of the way).

    Each station is taken to start a day at ``target_fill`` of its capacity;
    the day's arrivals and departures leave it above or below that (within
    0..capacity).  Overnight, surplus bikes move to stations short of bikes so
    that the bikes' ways add up to the least distance.  ``sector`` is that of the
    giving station.  Bikes that no station needs, and shortfalls that no bike is
    left for, are reported with a NULL counterpart.  A task plans one night, whose
    size is bounded by the stations.
    """
    listed = stations_listed_once(s).where(F.col("capacity") > 0)
    sectors = s.where(F.col("station_id").isNotNull()).groupBy("station_id").agg(F.min("sector").alias("sector"))
    info = listed.join(sectors, "station_id").join(station_positions(s), "station_id", "left")
    moves = trip_movements(j, carry=()).where(F.col("station_id").isNotNull() & F.col("activity_timestamp").isNotNull())
    net = moves.groupBy("station_id", F.date_add(F.to_date("activity_timestamp"), 1).alias("plan_date")).agg(F.sum("bike_change").alias("net"))
    target = F.round(F.col("capacity") * F.lit(target_fill)).cast("long")
    end_stock = F.greatest(F.lit(0).cast("long"), F.least(F.col("capacity"), target + F.col("net")))
    surplus = net.join(info, "station_id").select(
        "plan_date", "sector", "station_id", "latitude", "longitude", (end_stock - target).alias("surplus")
    ).where(F.col("surplus") != 0)

    def plan(night: pa.Table) -> pa.Table:
        night = night.sort_by("station_id")
        spare = night.column("surplus").to_numpy()
        givers, takers = np.flatnonzero(spare > 0), np.flatnonzero(spare < 0)
        lat, lon = (night.column(c).to_numpy().astype(float) for c in ("latitude", "longitude"))
        metres = great_circle_m(lat[givers, None], lon[givers, None], lat[takers], lon[takers])
        bikes = least_cost_moves(np.nan_to_num(metres, nan=UNKNOWN_M), spare[givers], -spare[takers])
        giver, taker = np.nonzero(bikes)
        # The last row and column stand for no counterpart.
        gives, takes = giver < len(givers), taker < len(takers)
        from_row, to_row = np.append(givers, 0)[giver], np.append(takers, 0)[taker]
        far = np.pad(metres, ((0, 1), (0, 1)), constant_values=np.nan)[giver, taker]
        station = night.column("station_id")
        return pa.table(
            {
                "plan_date": night.column("plan_date").take(pa.array(np.zeros(len(giver), np.int64))),
                "sector": night.column("sector").take(pa.array(np.where(gives, from_row, to_row))),
                "from_station": station.take(pa.array(from_row, mask=~gives)),
                "to_station": station.take(pa.array(to_row, mask=~takes)),
                "bikes": pa.array(bikes[giver, taker]),
                "distance_m": pa.array(far, mask=np.isnan(far)),
            }
        )

    # Few rows, each with much to work out: a fixed number of parts keeps them from being merged into one task.
    parts = 4 * s.sparkSession.sparkContext.defaultParallelism
    return surplus.repartition(parts, "plan_date").groupBy("plan_date").applyInArrow(
        plan, "plan_date date, sector string, from_station long, to_station long, bikes long, distance_m double"
    )
