"""Spatial and trajectory analytics on large tables of GPS fixes and points of interest.

Every operator is a plain ``DataFrame -> DataFrame`` transformation built from Spark SQL
expressions, so Catalyst can push filters to the Parquet scan, prune columns and plan
joins and aggregations itself. Coordinates are planar metres and distances Euclidean.

Layout:

- ``functions``: column expressions (points, boxes, circles, quadrants, grid cells,
  calendar labels, keyed random numbers).
- ``sources``: table readers, text-line parsers and CSV scans and sinks.
- ``operators``: spatial selection, distance joins and radius counts, sampling,
  tiling, deduplication and trajectory endpoints.
- ``plans``: the end-to-end analyses, each a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of the ingestion and report jobs.
"""

from wayfarer.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
