"""How far it is from each health facility to the nearest maternity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.plans.health import STATE_CODE, facility_last_known_location
from civitas.session import cut_lineage, read_table

EARTH_KM = 6371
OBSTETRIC = 4
#: Side of the first cells as a part of the earth's radius (about 6 km), and how much they grow each time.
CELL, GROWTH = 0.001, 5


def on_sphere() -> list[Column]:
    """A place as a point on a sphere of radius 1."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    return [F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude)]


def great_circle_km() -> Column:
    latitude, other = F.radians("latitude"), F.radians("other_latitude")
    half = F.pow(F.sin((latitude - other) / 2), 2) + F.cos(latitude) * F.cos(other) * F.pow(F.sin(F.radians(F.col("longitude") - F.col("other_longitude")) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def nearest_places(places: DataFrame, targets: DataFrame) -> DataFrame:
    """The nearest of ``targets`` for each of ``places`` of the same ``competencia``, as columns ``id`` and
    ``distancia_km``; of equally near ones the smallest id.

    Both are points in space, dealt into cells. What lies within one cell's side of a place is in its
    own or a neighbouring cell, so a target found that near is the nearest. Places without one look
    again with larger cells, until a cell holds the whole earth."""
    side, found = CELL, []
    targets = targets.select("competencia", "id", F.col("latitude").alias("other_latitude"), F.col("longitude").alias("other_longitude"),
                             *[c.alias(f"p{n}") for n, c in enumerate(on_sphere())])
    while True:
        last = side > 2
        cells = [F.floor(c / side) for c in on_sphere()]
        around = [F.explode(F.sequence(c - 1, c + 1)) for c in cells]
        near = places
        for n, cell in enumerate(around):
            near = near.withColumn(f"cell{n}", cell)
        dealt = targets.select("competencia", "id", "other_latitude", "other_longitude", *[F.floor(F.col(f"p{n}") / side).alias(f"cell{n}") for n in range(3)])
        best = (near.join(dealt, ["competencia", "cell0", "cell1", "cell2"]).groupBy("competencia", "latitude", "longitude")
                .agg(F.min(F.struct(great_circle_km().alias("distancia_km"), "id")).alias("best")).select("competencia", "latitude", "longitude", "best.*"))
        # a straight line of one side is never longer than the way over ground
        sure = cut_lineage(best if last else best.where(F.col("distancia_km") < side * EARTH_KM))
        found.append(sure)
        places = cut_lineage(places.join(sure, ["competencia", "latitude", "longitude"], "left_anti"))
        if last or places.isEmpty():
            return reduce(DataFrame.union, found)
        side *= GROWTH


def nearest_maternity(facilities: DataFrame, beds: DataFrame, domains: DataFrame) -> DataFrame:
    """The nearest facility of the month with public obstetric beds, and its distance, for each facility of
    the state. Facilities at one place are looked up once, and so are maternities."""
    state = facilities.where(F.col("co_estado_gestor") == STATE_CODE).select("co_unidade", "competencia")
    located = facility_last_known_location(facilities).where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180").drop("competencia")
    rows = state.join(located, "co_unidade", "left")
    obstetric = domains.where((F.col("tabela") == "tbLeito") & (F.col("codigo_tipo") == OBSTETRIC)).select(F.col("codigo").alias("co_leito"))
    public = beds.where("qt_sus > 0").join(obstetric, "co_leito", "left_semi").select("co_unidade", "competencia")
    spots = cut_lineage(rows.where("latitude IS NOT NULL"))
    place = ["competencia", "latitude", "longitude"]
    maternities = cut_lineage(spots.join(public, ["co_unidade", "competencia"], "left_semi").groupBy(*place).agg(F.min("co_unidade").alias("id")))
    # months without a maternity have no answer at any distance
    places = spots.select(*place).distinct().join(maternities.select("competencia").distinct(), "competencia", "left_semi")
    return rows.join(nearest_places(places, maternities), place, "left").select(
        "co_unidade", "competencia", F.col("id").alias("co_maternidade"), "distancia_km")


def nearest_maternity_job(spark: SparkSession, base: str) -> DataFrame:
    return nearest_maternity(*(read_table(spark, base, t) for t in ("estabelecimentos", "leitos_estab", "dominios_cnes")))
