"""Spatial and text selections: one ``where`` each, no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.geometry import Box, Circle, in_box, in_circle, is_point, quadrant


def with_points(df: DataFrame, x="lon", y="lat") -> DataFrame:
    """Rows whose coordinates are present and finite."""
    return df.where(is_point(x, y))


def box_range(df: DataFrame, box: Box, x="lon", y="lat") -> DataFrame:
    """Rows whose point lies in ``box``, edges included."""
    return df.where(is_point(x, y) & in_box(box, x, y))


def circle_range(df: DataFrame, circle: Circle, x="lon", y="lat") -> DataFrame:
    """Rows whose point lies within ``circle.r`` of its centre, rim included."""
    return df.where(is_point(x, y) & in_circle(circle, x, y))


def label_quadrants(df: DataFrame, split: tuple[float, float], x="lon", y="lat", name="quadrant") -> DataFrame:
    """Append the quadrant (0 SW, 1 NW, 2 SE, 3 NE) of each point around ``split``."""
    return df.withColumn(name, quadrant(split[0], split[1], x, y))


def tags_contain(df: DataFrame, text: str, column="tags") -> DataFrame:
    """Case-sensitive literal substring match; null never matches."""
    return df.where(F.col(column).contains(text))
