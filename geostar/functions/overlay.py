"""How much of two polygons overlaps.

Built-in functions can't sort the edges of a shape anew at every height, so
this runs as a vectorised function over batches of pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from geostar.functions.geometry import Shape

#: Numbers held at once while the bands of two shapes are measured.
_BLOCK = 1 << 20


def _heights(edges: np.ndarray) -> np.ndarray:
    """All heights at which an edge ends or crosses another one, in ascending order."""
    x1, y1, x2, y2 = edges.T
    dx, dy = x2 - x1, y2 - y1
    found = [y1, y2]
    step = max(1, _BLOCK // len(edges))
    with np.errstate(divide="ignore", invalid="ignore"):
        for i in range(0, len(edges), step):
            k = np.s_[i : i + step, None]
            between = dx[k] * dy - dy[k] * dx
            t = ((x1 - x1[k]) * dy - (y1 - y1[k]) * dx) / between
            u = ((x1 - x1[k]) * dy[k] - (y1 - y1[k]) * dx[k]) / between
            found.append((y1[k] + t * dy[k])[(t > 0) & (t < 1) & (u > 0) & (u < 1)])
    return np.unique(np.concatenate(found))


def shared_area(a: np.ndarray, b: np.ndarray) -> float:
    """The area inside both of two polygons, each given by the edges (x1, y1, x2, y2) of all its rings.

    Inside means in an odd number of rings.  Between two neighbouring heights no
    edges cross, so what overlaps there is as wide on average as half way up.
    """
    if not len(a) or not len(b):
        return 0.0
    edges = np.concatenate([a, b])
    heights = _heights(edges)
    low, high = (pick(part[:, 1::2]) for pick, part in ((np.min, a), (np.max, a)))
    heights = heights[(heights >= max(low, b[:, 1::2].min())) & (heights <= min(high, b[:, 1::2].max()))]
    x1, y1, x2, y2 = edges.T
    total, step = 0.0, max(1, _BLOCK // len(edges))
    for i in range(0, len(heights) - 1, step):
        edge = heights[i : i + step + 1]
        middle = ((edge[1:] + edge[:-1]) / 2)[:, None]
        met = (np.minimum(y1, y2) < middle) & (np.maximum(y1, y2) > middle)
        x = np.where(met, x1 + (middle - y1) * ((x2 - x1) / np.where(y1 == y2, 1, y2 - y1)), np.inf)
        order = np.argsort(x, axis=1, kind="stable")
        x, met, own = np.take_along_axis(x, order, 1), np.take_along_axis(met, order, 1), order < len(a)
        both = (np.cumsum(met & own, 1) % 2 == 1) & (np.cumsum(met & ~own, 1) % 2 == 1)
        both = both[:, :-1] & met[:, 1:]
        width = np.where(both, x[:, 1:], 0) - np.where(both, x[:, :-1], 0)
        total += float(width.sum(1) @ np.diff(edge))
    return total


@F.pandas_udf(DoubleType())
def _shared(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([shared_area(np.reshape(p, (-1, 4)), np.reshape(q, (-1, 4))) for p, q in zip(a, b)], dtype="float64")


def overlap_area(a: Shape, b: Shape) -> Column:
    """The area inside both of two polygon shapes; an empty shape overlaps nothing."""
    flat = lambda s: F.flatten(F.transform(F.coalesce(s.edges, F.array()), lambda e: F.array(e["x1"], e["y1"], e["x2"], e["y2"])))
    return _shared(flat(a), flat(b))
