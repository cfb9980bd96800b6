"""Nearest places on a sphere."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.session import ship_package

EARTH_RADIUS = 6_371_000.0
BLOCK = 200_000      # places that are broadcast at a time
PAIRS = 2_000_000    # distances that a task holds at a time


def distances(lat: np.ndarray, lon: np.ndarray, lats: np.ndarray, lons: np.ndarray) -> np.ndarray:
    """Great-circle distances in metres from each point (rows) to each place (columns), all in degrees."""
    lat, lon, lats, lons = (np.radians(v) for v in (lat[:, None], lon[:, None], lats, lons))
    half = np.sin((lats - lat) / 2) ** 2 + np.cos(lat) * np.cos(lats) * np.sin((lons - lon) / 2) ** 2
    return 2 * EARTH_RADIUS * np.arcsin(np.sqrt(np.minimum(half, 1)))


def nearest_place(points: DataFrame, places: DataFrame, lat: str, lon: str, block: int = BLOCK) -> DataFrame:
    """Add ``nearest_id`` and ``distance`` in metres to ``points``, whose columns ``lat`` and ``lon`` hold degrees.

    ``places`` has ``id, latitude, longitude``; an id may have several places, and one without both
    coordinates is no place. On a tie the smallest id wins. A point without both coordinates gets
    nulls. The places are broadcast in blocks of a fixed size, and each point keeps the best so far.
    """
    ship_package(points.sparkSession)
    places = places.select(F.col("id").cast("bigint"), "latitude", "longitude").dropna().distinct()
    blocks = -(-places.count() // block)
    found = points.withColumns({"nearest_id": F.lit(None).cast("bigint"), "distance": F.lit(None).cast("double")})
    for k in range(blocks):
        part = places.where(F.pmod(F.xxhash64(*places.columns), F.lit(blocks)) == k).toPandas().sort_values("id")
        shared = points.sparkSession.sparkContext.broadcast(part)

        def compare(frames: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            ids, lats, lons = (shared.value[name].to_numpy() for name in ("id", "latitude", "longitude"))
            for frame in frames:
                frame["nearest_id"] = frame["nearest_id"].astype("Int64")
                rows = np.flatnonzero(frame[[lat, lon]].notna().all(axis=1)) if len(ids) else []
                step = max(1, PAIRS // max(1, len(ids)))
                for at in range(0, len(rows), step):
                    some = rows[at:at + step]
                    far = distances(*(frame[c].to_numpy(dtype=float)[some] for c in (lat, lon)), lats, lons)
                    best = far.argmin(axis=1)  # the first of equal ones, so the smallest id
                    near, now = far[np.arange(len(some)), best], frame["distance"].to_numpy(dtype=float, na_value=np.inf)[some]
                    now = np.where(np.isnan(now), np.inf, now)
                    before = frame["nearest_id"].fillna(np.iinfo(np.int64).max).to_numpy(dtype=np.int64)[some]
                    better = (near < now) | ((near == now) & (ids[best] < before))
                    frame.iloc[some[better], frame.columns.get_loc("nearest_id")] = ids[best[better]]
                    frame.iloc[some[better], frame.columns.get_loc("distance")] = near[better]
                yield frame

        found = found.mapInPandas(compare, found.schema)
    return found
