"""Overall equipment effectiveness (OEE): how much of the possible good output was made.

availability (running / recorded time) x performance (planned / running time) x quality (good /
all products), per workshop and UTC day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.timefmt import utc_date
from millwright.operators.asof import join_latest
from millwright.plans.intervals import INTERVALS_CTE, daily_state_seconds
from millwright.plans.production import PRODUCT_KEY, PRODUCTS_CTE, clean_products
from millwright.sources.tables import read_source
from millwright.vocabulary import RUNNING


def machine_days(changes: DataFrame, produce: DataFrame, scrap: DataFrame, running: str = RUNNING,
                 clean: bool = False) -> DataFrame:
    """State seconds and products per machine and day.

    Intervals are split at midnight and overlapping ones each count; a product belongs to the day
    of its end and is good when no scrap report names it.
    """
    secs = F.col("state_secs")
    states = daily_state_seconds(changes, clean=clean).select(
        "machine_id", "day", secs, F.when(F.col("change_record_state") == F.lit(running), secs).alias("running_secs"),
        F.lit(0).alias("products"), F.lit(0).alias("good_products"))
    reported = scrap.select(*PRODUCT_KEY).distinct().withColumn("scrapped", F.lit(True))
    products = clean_products(produce).join(reported, PRODUCT_KEY, "left").select(
        F.col("produce_machine_id").alias("machine_id"), utc_date("produce_code_end_time").alias("day"),
        F.lit(None).cast("bigint").alias("state_secs"), F.lit(None).cast("bigint").alias("running_secs"),
        F.lit(1).alias("products"), F.col("scrapped").isNull().cast("int").alias("good_products"))
    sums = ["state_secs", "running_secs", "products", "good_products"]
    return states.unionByName(products).groupBy("machine_id", "day").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums])


def _ratio(top: str, bottom: str) -> Column:
    return F.when(F.col(bottom) != 0, F.col(top) / F.col(bottom))


def workshop_effectiveness(changes: DataFrame, produce: DataFrame, plan: DataFrame, scrap: DataFrame,
                           running: str = RUNNING, clean: bool = False) -> DataFrame:
    """Effectiveness per workshop and day.

    A machine's workshop and planned time per product are those of its plan row valid on the day;
    without one the machine is left out that day.  A ratio is NULL when its divisor is 0.
    """
    days = machine_days(changes, produce, scrap, running, clean)
    planned = join_latest(days, plan, ["machine_id"], "day", "valid_from", ["machine_factory", "planned_cycle_secs"])
    per_shop = planned.where(F.col("machine_factory").isNotNull()).groupBy("machine_factory", "day").agg(
        F.sum("state_secs").alias("state_secs"), F.sum("running_secs").alias("running_secs"),
        F.coalesce(F.sum(F.col("products") * F.col("planned_cycle_secs")), F.lit(0)).alias("planned_secs"),
        F.sum("products").alias("products"), F.sum("good_products").alias("good_products"))
    return per_shop.withColumns({"availability": _ratio("running_secs", "state_secs"),
                                 "performance": _ratio("planned_secs", "running_secs"),
                                 "quality": _ratio("good_products", "products")}) \
        .withColumn("oee", F.col("availability") * F.col("performance") * F.col("quality"))


def workshop_oee_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return workshop_effectiveness(*[read_source(spark, source_dir, name)
                                    for name in ("change_record", "produce_record", "machine_plan", "scrap_record")])


WORKSHOP_OEE_SQL = f"""
WITH {INTERVALS_CTE}, {PRODUCTS_CTE},
split AS (SELECT change_machine_id AS machine_id, change_record_state AS state, epoch(change_start_time) AS s,
                 epoch(change_end_time) AS e,
                 unnest(generate_series(CAST(floor(epoch(change_start_time) / 86400) AS BIGINT),
                                        CAST(floor((epoch(change_end_time) - 1) / 86400) AS BIGINT))) AS day
          FROM iv WHERE secs > 0),
times AS (SELECT machine_id, day, state, least(e, (day + 1) * 86400) - greatest(s, day * 86400) AS secs FROM split),
made AS (SELECT produce_machine_id AS machine_id, CAST(floor(epoch(en) / 86400) AS BIGINT) AS day,
                CASE WHEN EXISTS (SELECT 1 FROM scrap_record r WHERE r.produce_record_id = p.produce_record_id
                                  AND r.produce_machine_id = p.produce_machine_id) THEN 0 ELSE 1 END AS good FROM p),
days AS (SELECT machine_id, day, sum(secs) AS state_secs, sum(secs) FILTER (WHERE state = '运行') AS running_secs,
                0 AS products, 0 AS good FROM times GROUP BY 1, 2
         UNION ALL SELECT machine_id, day, 0, 0, count(*), sum(good) FROM made GROUP BY 1, 2),
valid AS (SELECT *, (SELECT struct_pack(f := m.machine_factory, c := m.planned_cycle_secs) FROM machine_plan m
                     WHERE m.machine_id = days.machine_id AND m.valid_from <= DATE '1970-01-01' + CAST(day AS INTEGER)
                     ORDER BY m.valid_from DESC, m.machine_factory, m.planned_cycle_secs LIMIT 1) AS plan FROM days),
shops AS (SELECT plan.f AS machine_factory, DATE '1970-01-01' + CAST(day AS INTEGER) AS day,
                 CAST(coalesce(sum(state_secs), 0) AS BIGINT) AS state_secs,
                 CAST(coalesce(sum(running_secs), 0) AS BIGINT) AS running_secs,
                 CAST(coalesce(sum(products * plan.c), 0) AS BIGINT) AS planned_secs,
                 CAST(sum(products) AS BIGINT) AS products, CAST(sum(good) AS BIGINT) AS good_products
          FROM valid WHERE plan IS NOT NULL GROUP BY 1, 2)
SELECT *, running_secs / nullif(state_secs, 0) AS availability, planned_secs / nullif(running_secs, 0) AS performance,
       good_products / nullif(products, 0) AS quality, availability * performance * quality AS oee
FROM shops
"""
