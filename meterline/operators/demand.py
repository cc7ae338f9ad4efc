"""How many taxis trips need: trips under way, taxis standing, usual demand.

Trips become events at moments of whole seconds, and events of one moment are
added up before anything is ordered.  A day then has at most 86,400 rows for a
location, however many trips it has, so running totals are taken day by day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.operators.metrics import HOUR

#: Days before and after that an hour is compared with.
COMPARED_DAYS = (-28, -21, -14, -7, 7, 14, 21, 28)


def _events(names: list[str], rows: list[tuple[Column, ...]]) -> Column:
    """Several rows for each trip."""
    return F.inline(F.array(*[F.struct(*[value.alias(name) for name, value in zip(names, row)]) for row in rows]))


def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """The most trips under way at once in each hour in which one begins.

    A trip is under way from its pickup up to its dropoff; trips that do not
    end after they begin are left out.  What is under way at midnight is carried
    over from the sums of all days before, of which the calendar has few.
    """
    hour = F.date_trunc("hour", F.col("pickup_dt")).cast("timestamp_ntz")
    events = _events(["moment", "change", "started"], [
        (F.col("pickup_dt"), F.lit(1), F.lit(1)), (F.col("dropoff_dt"), F.lit(-1), F.lit(0)),
        (hour, F.lit(0), F.lit(0))])  # the full hour counts as a moment too
    moments = (trips.where(F.col("dropoff_dt") > F.col("pickup_dt")).select(events)
               .groupBy("moment").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
               .withColumn("day", F.to_date("moment")))
    before = Window.partitionBy(F.lit(0)).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (moments.groupBy("day").agg(F.sum("change").alias("change"))
            .select("day", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried")))
    so_far = F.sum("change").over(Window.partitionBy("day").orderBy("moment"))
    counted = moments.withColumn("so_far", so_far).join(days, "day").withColumn("under_way", F.col("so_far") + F.col("carried"))
    busiest = F.min(F.struct((-F.col("under_way")).alias("less"), "moment"))
    return (counted.groupBy(F.col("day").alias("pickup_date"), F.hour("moment").alias("pickup_hour"))
            .agg(F.sum("started").alias("trips_started"), busiest.alias("busiest")).where("trips_started > 0")
            .select(*HOUR, "trips_started", (-F.col("busiest.less")).alias("peak_trips"), F.col("busiest.moment").alias("peak_at")))


def taxis_needed(trips: DataFrame) -> DataFrame:
    """Taxis that must stand at a location at midnight to serve all pickups of the day.

    A pickup takes a taxi away; a dropoff leaves one for later moments.
    """
    events = _events(["moment", "location", "pickups", "dropoffs"], [
        (F.col("pickup_dt"), F.col("pickup_location"), F.lit(1), F.lit(0)),
        (F.col("dropoff_dt"), F.col("dropoff_location"), F.lit(0), F.lit(1))])
    moments = (trips.select(events).groupBy("location", "moment")
               .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
               .withColumn("trip_date", F.to_date("moment")))
    day = Window.partitionBy("trip_date", "location").orderBy("moment")
    missing = F.sum(F.col("pickups") - F.col("dropoffs")).over(day) + F.col("dropoffs")
    needed = F.greatest(F.max(F.when(F.col("pickups") > 0, F.col("missing"))), F.lit(0))
    return (moments.withColumn("missing", missing).groupBy("trip_date", "location")
            .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"), needed.alias("taxis_needed"))
            .withColumn("taxis_left", F.col("taxis_needed") - F.col("pickups") + F.col("dropoffs")))


def demand_vs_usual(trips: DataFrame) -> DataFrame:
    """Each hour's trips next to the median of that hour in the weeks around.

    Hours without trips count as zero on every date that has any trip at all.
    Each date sends its 24 numbers to the dates that are compared with it.
    """
    counted = trips.groupBy(*HOUR).agg(F.count(F.lit(1)).alias("trips"))
    dates = counted.select("pickup_date").distinct()
    hours = (dates.withColumn("pickup_hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
             .join(counted, HOUR, "left").fillna(0, "trips"))
    around = (hours.withColumn("offset", F.explode(F.array(*map(F.lit, COMPARED_DAYS))))
              .select(F.date_add("pickup_date", F.col("offset")).alias("pickup_date"), "pickup_hour", F.col("trips").alias("other"))
              .groupBy(*HOUR).agg(F.sort_array(F.collect_list("other")).alias("others")))
    n = F.size("others")
    # The middle value, or the two middle ones: their sum has one half as its last digit.
    middle = F.get("others", F.floor((n - 1) / 2).cast("int")) + F.get("others", F.floor(n / 2).cast("int"))
    usual = (middle.cast("decimal(12,0)") * F.lit("0.5").cast("decimal(2,1)")).cast("decimal(12,1)")
    return (hours.join(around, HOUR, "left")
            .select(*HOUR, "trips", F.coalesce(n, F.lit(0)).alias("compared_days"), usual.alias("usual_trips"))
            .withColumn("difference", (F.col("trips").cast("decimal(11,0)") - F.col("usual_trips")).cast("decimal(12,1)")))
