"""Where and when trajectories stayed in one place, to tell visits from passing by.

Each next step depends on the last: a stay is found from an anchor, and only its end says where the
next anchor is. Every trajectory is therefore read in order, as a stream. No more than the fixes of
one minimum stay are held: until then a stay may turn out to be none, and the fix after its anchor
becomes the next one. From then on only its sums are kept, so a logger that never moves needs no
more memory than a passer-by.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wayfarer.functions.geometry import Box
from wayfarer.plans import city
from wayfarer.plans.trips import city_fixes
from wayfarer.sources.tables import read_fixes

STAY_RADIUS = 100.0
STAY_MINUTES = 20
STAYS = "id long, start_time timestamp_ntz, end_time timestamp_ntz, lon double, lat double, fixes long"
# Fixes compared with an anchor at a time.
AHEAD = 128


class Scanner:
    """Finds the stays of one trajectory, whose fixes (time in microseconds, lon, lat) come in order."""

    def __init__(self, radius: float, micros: int):
        self.square, self.micros = radius * radius, micros
        self.waiting = np.zeros((2, 0))
        self.times = np.zeros(0, np.int64)
        self.stay: list | None = None  # anchor's lon and lat, start, end, sums of lon and lat, fixes

    def _near(self, lon: float, lat: float, at: int) -> int:
        """The place of the first fix from ``at`` on that lies beyond the radius, or the end."""
        end = len(self.times)
        while at < end:
            x, y = self.waiting[0, at : at + AHEAD] - lon, self.waiting[1, at : at + AHEAD] - lat
            beyond = np.flatnonzero(x * x + y * y > self.square)
            if len(beyond):
                return at + int(beyond[0])
            at += AHEAD
        return end

    def add(self, times: np.ndarray, places: np.ndarray, last: bool = False) -> Iterator[tuple]:
        """The stays that end within these fixes; with ``last``, also one that the trajectory ends in."""
        self.times = np.concatenate((self.times, times))
        self.waiting = np.concatenate((self.waiting, places), axis=1)
        at, end = 0, len(self.times)
        while at < end or self.stay:
            if not self.stay:
                lon, lat = self.waiting[:, at]
                until = self._near(lon, lat, at + 1)
                if self.times[until - 1] - self.times[at] < self.micros:
                    if until == end and not last:
                        break  # fixes to come may still make it a stay
                    at += 1
                    continue
                self.stay = [lon, lat, int(self.times[at]), 0, 0.0, 0.0, 0]
            else:
                until = self._near(self.stay[0], self.stay[1], at)
            if until > at:
                self.stay[3] = int(self.times[until - 1])
                self.stay[4] += float(self.waiting[0, at:until].sum())
                self.stay[5] += float(self.waiting[1, at:until].sum())
                self.stay[6] += until - at
                at = until
            if at == end and not last:
                break
            _, _, start, stop, lons, lats, fixes = self.stay
            yield start, stop, lons / fixes, lats / fixes, fixes
            self.stay = None
        self.times, self.waiting = self.times[at:], self.waiting[:, at:]


def stay_points(fixes: DataFrame, radius: float = STAY_RADIUS, minutes: int = STAY_MINUTES, box: Box = city.CITY_BOX) -> DataFrame:
    """One row per stay: (id, start_time, end_time, lon, lat, fixes), lon and lat being means.

    A stay is an anchor and the fixes after it up to the first one beyond ``radius`` of it, if they
    last at least ``minutes``. Then the search goes on behind it, otherwise behind the anchor.
    """
    ordered = city_fixes(fixes, box).repartition("id").sortWithinPartitions("id", "time", "lon", "lat")
    names = ["id", "start_time", "end_time", "lon", "lat", "fixes"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, scanner = None, None
        none = np.zeros(0, np.int64), np.zeros((2, 0))

        def rows(stays: list[tuple]) -> pa.RecordBatch:
            time = pa.timestamp("us")
            kinds = [pa.int64(), time, time, pa.float64(), pa.float64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*stays), kinds)], names=names)

        for batch in batches:
            ids = batch.column(0).to_pylist()
            times = batch.column(1).cast(pa.int64()).to_numpy()
            places = np.stack([batch.column(n).to_numpy() for n in (2, 3)]) if ids else none[1]
            borders = [0, *(n for n in range(1, len(ids)) if ids[n] != ids[n - 1]), len(ids)]
            stays = []
            for at, end in zip(borders, borders[1:]):
                if at == end:
                    continue
                if scanner is None or ids[at] != own:
                    stays += [(own, *stay) for stay in scanner.add(*none, last=True)] if scanner else []
                    own, scanner = ids[at], Scanner(radius, minutes * 60_000_000)
                stays += [(own, *stay) for stay in scanner.add(times[at:end], places[:, at:end])]
            if stays:
                yield rows(stays)
        if scanner and (stays := [(own, *stay) for stay in scanner.add(*none, last=True)]):
            yield rows(stays)

    return ordered.select("id", "time", "lon", "lat").mapInArrow(scan, STAYS)


def stay_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays of at least 20 minutes within 100 m, in the city rectangle."""
    return stay_points(read_fixes(spark, data_dir))
