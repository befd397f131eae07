"""Default parameters of the analyses: the study area in planar metres.

They are only defaults; every analysis takes them as arguments.
"""

from __future__ import annotations

from wayfarer.functions.calendar import seasonal_ranges
from wayfarer.functions.geometry import Box, Circle

# The city rectangle: x from -339220 to -309375, y from 4444725 to 4478070, edges included.
CITY_BOX = Box(-339220.0, 4444725.0, -309375.0, 4478070.0)

# Quadrant split of the city rectangle. Its y is the integer-truncated midpoint 4461397,
# its x the exact midpoint -324297.5; reports computed with this split stay comparable.
CITY_SPLIT = (-324297.5, 4461397.0)

# The fixed place watched by the hourly presence reports, and its 2 km radius.
WATCH_POINT = Circle(-322357.0, 4463408.0, 2000.0)

# Minutes away from the place that end a visit to it.
VISIT_PAUSE = 30

# February to June of 2007 through 2011, whole days.
SEASON = seasonal_ranges(range(2007, 2012))

# Years of the monthly POI popularity reports.
POPULARITY_YEARS = (2008, 2009)

# Pairing radius of the hotspot and popularity analyses, and the radii of the sweeps.
PAIR_RADIUS = 100.0
SWEEP_RADII = (100, 200, 300, 400, 500)

# Text that marks a restaurant in POI tags (case-sensitive).
RESTAURANT = "restaurant"

# Square covering the city for quadtree tiling: x in [-345000, -305000), y in [4440000, 4480000).
QUADTREE_ROOT = Box(-345000.0, 4440000.0, -305000.0, 4480000.0)
QUADTREE_MAX_ROWS = 2000
QUADTREE_MAX_DEPTH = 12

# Side of the cells of the point density grids, in metres.
DENSITY_CELL = 1000.0

# Target tile count of the spatial partitioning.
TILES = 64
