"""Where to put signs or sensors: places chosen so that each reaches as many new trajectories as possible."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.geometry import is_point
from wayfarer.operators.visits import visits
from wayfarer.plans import city
from wayfarer.session import materialize
from wayfarer.sources.tables import read_fixes, read_pois

SITES = 20
CHOSEN = "rank int, id long, reached long, added long, total long"


def reached_trajectories(pois: DataFrame, fixes: DataFrame, r: float = city.PAIR_RADIUS) -> DataFrame:
    """Each place's lowest POI id with every trajectory that passes within ``r``, once."""
    places = pois.where(is_point("lon", "lat")).groupBy(F.col("lon").alias("x"), F.col("lat").alias("y")).agg(F.min("id").alias("poi"))
    passing = fixes.where(is_point("lon", "lat")).select(F.col("lon").alias("px"), F.col("lat").alias("py"), "id", "oid").distinct()
    return visits(places, materialize(passing), r, who=("id", "oid"), keys=("id", "oid")).select("poi", "id", "oid")


def poi_site_selection(pois: DataFrame, fixes: DataFrame, sites: int = SITES, r: float = city.PAIR_RADIUS) -> DataFrame:
    """Up to ``sites`` POIs, each the one that reaches the most trajectories not reached before.

    ``reached`` counts a POI's trajectories, ``added`` the new ones among them and ``total`` all so
    far. The lowest id wins ties. POIs at one place reach the same trajectories, so only its lowest
    id takes part. What a choice reaches is taken from the counts of all others, so each trajectory
    is counted once and taken away once, however many choices there are.
    """
    passed = materialize(reached_trajectories(pois, fixes, r).groupBy("id", "oid").agg(F.collect_list("poi").alias("pois")).select("pois"))
    count = F.count("*")
    counts = materialize(passed.select(F.explode("pois").alias("poi")).groupBy("poi").agg(count.alias("reached"), count.alias("added")))
    chosen, total = [], 0
    while len(chosen) < sites:
        best = counts.where("added > 0").orderBy(F.desc("added"), "poi").first()
        if best is None:
            break
        before = F.array(*(F.lit(row[1]) for row in chosen)).cast("array<long>")
        new = passed.where(F.array_contains("pois", best.poi) & ~F.arrays_overlap("pois", before))
        total += best.added
        chosen.append((len(chosen) + 1, best.poi, best.reached, best.added, total))
        taken = new.select(F.explode("pois").alias("poi")).groupBy("poi").agg(count.alias("taken"))
        counts = materialize(counts.join(taken, "poi", "left").select("poi", "reached", (F.col("added") - F.coalesce("taken", F.lit(0))).alias("added")))
    return fixes.sparkSession.createDataFrame(chosen, CHOSEN)


def poi_site_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 POIs that together reach the most trajectories, chosen one after another."""
    return poi_site_selection(read_pois(spark, data_dir), read_fixes(spark, data_dir))
