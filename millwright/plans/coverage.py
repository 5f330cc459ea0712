"""Questions that need two tables at the same moments: what state was a machine in while it made a
product, do observed and recorded states agree, how many machines run at once.

All of them count open intervals along a timeline (``operators/timeline``), so no product or
observation is ever paired with every interval of its machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions.timefmt import SECONDS_PER_DAY, whole_seconds
from millwright.operators.timeline import AT, covered_seconds, open_close_events, opening, running_sums
from millwright.plans.common import clean_intervals, machine_workshops
from millwright.plans.intervals import INTERVALS_CTE, WORKSHOPS_CTE
from millwright.plans.production import PRODUCT_KEY, PRODUCTS_CTE, clean_products
from millwright.sources.tables import read_source
from millwright.vocabulary import ALARM, OFFLINE, RUNNING, STANDBY

STATE_COLUMNS = {"running_secs": RUNNING, "standby_secs": STANDBY, "alarm_secs": ALARM, "offline_secs": OFFLINE}


# ---------------------------------------------------------------- products and states

def time_by_state(produce: DataFrame, changes: DataFrame, clean: bool = False) -> DataFrame:
    """Each product's machining time split by the state its machine was in.

    One row per surviving product: the seconds between its start and end that lie in at least one
    closed interval of each state, and those that lie in none of the four (``unknown_secs``).
    A second in intervals of two states counts for both.  An end before the start gives zeros.
    """
    products = clean_products(produce).select(
        *PRODUCT_KEY, "producetime", F.unix_seconds("produce_code_start_time").alias("_from"),
        F.unix_seconds("produce_code_end_time").alias("_to"))
    # two questions per product: how much was covered before its start, and before its end
    spans = products.select(
        *PRODUCT_KEY, "producetime",
        F.inline(F.when(F.col("_to") > F.col("_from"), F.array(
            F.struct(F.col("_from").alias(AT), F.lit(-1).alias("sign")),
            F.struct(F.col("_to").alias(AT), F.lit(1).alias("sign")),
        )).otherwise(F.array(F.struct(F.coalesce("_from", F.lit(0)).alias(AT), F.lit(0).alias("sign"))))))
    closed = clean_intervals(changes, clean=clean).where(
        F.col("change_end_time").isNotNull() & F.col("change_record_state").isin(*STATE_COLUMNS.values()))
    events = open_close_events(closed.withColumnRenamed("change_machine_id", "produce_machine_id"),
                               ["produce_machine_id", "change_record_state"], "change_start_time", "change_end_time")
    asked = spans.select("produce_machine_id", F.lit(None).cast("string").alias("change_record_state"), AT,
                         F.lit(0).alias("delta"))
    deltas = {name: F.when(F.col("change_record_state") == state, F.col("delta")).otherwise(0)
              for name, state in STATE_COLUMNS.items()} | {"known_secs": F.col("delta")}
    moments = events.unionByName(asked).groupBy("produce_machine_id", AT).agg(
        *[F.sum(d).alias(f"delta_{n}") for n, d in deltas.items()])
    covered = covered_seconds(moments, ["produce_machine_id"], {n: f"delta_{n}" for n in deltas})
    found = spans.join(covered.select("produce_machine_id", AT, *deltas), ["produce_machine_id", AT])
    totals = found.groupBy(*PRODUCT_KEY, "producetime").agg(
        F.sum(F.col("sign") * F.col(AT)).alias("span"),
        *[F.sum(F.col("sign") * F.col(n)).alias(n) for n in deltas])
    return totals.select(*PRODUCT_KEY, "producetime", *STATE_COLUMNS, (F.col("span") - F.col("known_secs")).alias("unknown_secs"))


# ---------------------------------------------------------------- observed and recorded states

def source_agreement(md: DataFrame, changes: DataFrame, clean: bool = False) -> DataFrame:
    """Per machine, how many observations lie in a recorded interval of the same state (``agreeing``),
    only in intervals of other states (``differing``), or in none (``uncovered``).

    An interval covers its start but not its end; an open one has no end.  States are compared as
    stored, and two NULL states are equal.
    """
    state = F.coalesce(F.concat(F.lit("="), F.col("state")), F.lit("")).alias("state")
    seen = md.select("machine_record_id", "machine_id", F.col("machine_record_state").alias("state"),
                     F.unix_seconds("machine_record_date").alias(AT)).where(F.col(AT).isNotNull()).distinct()
    seen = seen.select("machine_id", state, AT, F.lit(0).alias("delta"), F.lit(1).alias("seen"))
    iv = clean_intervals(changes, clean=clean).select(
        F.col("change_machine_id").alias("machine_id"), F.col("change_record_state").alias("state"),
        "change_start_time", "change_end_time").withColumn("state", state)
    events = open_close_events(iv, ["machine_id", "state"], "change_start_time", "change_end_time")
    per_state = events.withColumn("seen", F.lit(0)).unionByName(seen).groupBy("machine_id", "state", AT).agg(
        F.sum("delta").alias("delta"), F.sum("seen").alias("seen"))
    per_state = running_sums(per_state, ["machine_id", "state"], {"open": F.col("delta")})
    per_machine = per_state.groupBy("machine_id", AT).agg(
        F.sum("delta").alias("delta"), F.sum("seen").alias("seen"),
        F.sum(F.when(F.col("open") > 0, F.col("seen")).otherwise(0)).alias("agreeing"))
    per_machine = running_sums(per_machine, ["machine_id"], {"open": F.col("delta")})
    counts = per_machine.groupBy("machine_id").agg(
        F.sum("seen").alias("observations"), F.sum("agreeing").alias("agreeing"),
        F.sum(F.when(F.col("open") > 0, F.col("seen")).otherwise(0)).alias("covered"))
    return counts.where("observations > 0").select(
        "machine_id", "observations", "agreeing", (F.col("covered") - F.col("agreeing")).alias("differing"),
        (F.col("observations") - F.col("covered")).alias("uncovered"))


# ---------------------------------------------------------------- machines running at once

def peak_running(changes: DataFrame, machines: DataFrame, running: str = RUNNING, clean: bool = False) -> DataFrame:
    """Per workshop and UTC day, the most machines running at once, the first moment with that many,
    for how long in all, and the running seconds of all machines together.

    A machine counts once however many of its intervals cover a moment.
    """
    iv = clean_intervals(changes, clean=clean).where(
        F.col("change_end_time").isNotNull() & (F.col("change_record_state") == F.lit(running)))
    events = open_close_events(iv.withColumnRenamed("change_machine_id", "machine_id"), ["machine_id"],
                               "change_start_time", "change_end_time")
    moments = running_sums(events.groupBy("machine_id", AT).agg(F.sum("delta").alias("delta")), ["machine_id"],
                           {"open": F.col("delta")})
    switches = moments.select("machine_id", AT, opening("open", "delta").alias("delta")).where("delta <> 0") \
        .join(machine_workshops(machines), "machine_id").groupBy("machine_factory", AT).agg(F.sum("delta").alias("delta"))
    # a row at every midnight, so that no stretch between two rows spans two days
    midnights = switches.groupBy("machine_factory").agg(F.min(AT).alias("first"), F.max(AT).alias("last")).select(
        "machine_factory", F.explode(F.sequence(F.col("first") - F.pmod("first", F.lit(SECONDS_PER_DAY)), F.col("last"),
                                                F.lit(SECONDS_PER_DAY).cast("bigint"))).alias(AT),
        F.lit(0).cast("bigint").alias("delta"))
    counts = running_sums(switches.unionByName(midnights).groupBy("machine_factory", AT).agg(F.sum("delta").alias("delta")),
                          ["machine_factory"], {"machines": F.col("delta")})
    day = F.floor(F.col(AT) / SECONDS_PER_DAY)
    following = F.lead(AT).over(Window.partitionBy("machine_factory", "day").orderBy(AT))
    stretches = counts.withColumn("day", day).withColumn(
        "secs", F.coalesce(following, (F.col("day") + 1) * SECONDS_PER_DAY) - F.col(AT)).where("machines > 0")
    levels = stretches.groupBy("machine_factory", "day", "machines").agg(
        F.min(AT).alias("first"), F.sum("secs").alias("secs"))
    return levels.groupBy("machine_factory", F.date_from_unix_date(F.col("day").cast("int")).alias("day")).agg(
        F.max("machines").alias("peak_machines"),
        F.timestamp_seconds(F.max_by("first", "machines")).alias("peak_start"),
        F.max_by("secs", "machines").alias("peak_secs"),
        F.sum(F.col("machines") * F.col("secs")).alias("running_secs"))


# ---------------------------------------------------------------- entry points

def product_time_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return time_by_state(read_source(spark, source_dir, "produce_record"), read_source(spark, source_dir, "change_record"))


def state_source_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_agreement(read_source(spark, source_dir, "machine_data"), read_source(spark, source_dir, "change_record"))


def workshop_peak_running_machines(spark: SparkSession, source_dir: str) -> DataFrame:
    return peak_running(read_source(spark, source_dir, "change_record"), read_source(spark, source_dir, "base_machine"))


# ---------------------------------------------------------------- expected-result SQL

# Intervals of a key that touch or overlap, merged into one.
_MERGE = """
SELECT {key}, min(s) AS s, max(e) AS e FROM (
  SELECT *, sum(CASE WHEN s <= reach THEN 0 ELSE 1 END) OVER (PARTITION BY {key} ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS part
  FROM (SELECT *, max(e) OVER (PARTITION BY {key} ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
        FROM {source} WHERE e > s))
GROUP BY {key}, part"""

TIME_BY_STATE_SQL = f"""
WITH {INTERVALS_CTE}, {PRODUCTS_CTE},
spans AS (SELECT change_machine_id AS machine, change_record_state AS state, epoch(change_start_time) AS s,
                 epoch(change_end_time) AS e
          FROM iv WHERE change_end_time IS NOT NULL AND change_record_state IN ('运行', '待机', '报警', '离线')),
by_state AS ({_MERGE.format(key="machine, state", source="spans")}),
known AS (SELECT machine, 'known' AS state, s, e FROM ({_MERGE.format(key="machine", source="spans")})),
parts AS (SELECT produce_record_id, produce_machine_id, state,
                 sum(greatest(0, least(epoch(en), e) - greatest(epoch(st), s))) AS secs
          FROM p JOIN (SELECT * FROM by_state UNION ALL SELECT * FROM known) k ON k.machine = p.produce_machine_id
          GROUP BY ALL)
SELECT p.produce_record_id, p.produce_machine_id, producetime,
       CAST(coalesce(sum(secs) FILTER (WHERE state = '运行'), 0) AS BIGINT) AS running_secs,
       CAST(coalesce(sum(secs) FILTER (WHERE state = '待机'), 0) AS BIGINT) AS standby_secs,
       CAST(coalesce(sum(secs) FILTER (WHERE state = '报警'), 0) AS BIGINT) AS alarm_secs,
       CAST(coalesce(sum(secs) FILTER (WHERE state = '离线'), 0) AS BIGINT) AS offline_secs,
       CAST(greatest(coalesce(max(producetime), 0), 0) - coalesce(sum(secs) FILTER (WHERE state = 'known'), 0) AS BIGINT)
           AS unknown_secs
FROM p LEFT JOIN parts USING (produce_record_id, produce_machine_id)
GROUP BY 1, 2, 3
"""

SOURCE_AGREEMENT_SQL = f"""
WITH {INTERVALS_CTE},
seen AS (SELECT DISTINCT machine_record_id, machine_id, machine_record_state AS state,
                floor(epoch(machine_record_date)) AS t
         FROM machine_data WHERE machine_record_date IS NOT NULL),
found AS (SELECT machine_record_id, any_value(machine_id) AS machine_id, count(change_machine_id) AS covering,
                 count(change_machine_id) FILTER (WHERE state IS NOT DISTINCT FROM change_record_state) AS same
          FROM seen LEFT JOIN iv ON change_machine_id = machine_id AND epoch(change_start_time) <= t
                                AND (change_end_time IS NULL OR t < epoch(change_end_time))
          GROUP BY machine_record_id)
SELECT machine_id, count(*) AS observations, count(*) FILTER (WHERE same > 0) AS agreeing,
       count(*) FILTER (WHERE covering > 0 AND same = 0) AS differing, count(*) FILTER (WHERE covering = 0) AS uncovered
FROM found GROUP BY machine_id
"""

PEAK_RUNNING_SQL = f"""
WITH {INTERVALS_CTE}, {WORKSHOPS_CTE},
spans AS (SELECT change_machine_id AS machine, epoch(change_start_time) AS s, epoch(change_end_time) AS e
          FROM iv WHERE change_end_time IS NOT NULL AND change_record_state = '运行'),
merged AS (SELECT machine_factory, machine, s, e
           FROM ({_MERGE.format(key="machine", source="spans")}) JOIN dim ON machine = machine_id),
edges AS (SELECT machine_factory, s AS t FROM merged UNION SELECT machine_factory, e FROM merged
          UNION SELECT machine_factory, unnest(generate_series(CAST(floor(min(s) / 86400) AS BIGINT),
                                                               CAST(floor(max(e) / 86400) AS BIGINT))) * 86400 FROM merged GROUP BY machine_factory),
stretches AS (SELECT machine_factory, t, lead(t) OVER (PARTITION BY machine_factory ORDER BY t) AS u FROM edges),
counts AS (SELECT machine_factory, CAST(floor(t / 86400) AS INTEGER) AS day, t, u - t AS secs, count(*) AS machines
           FROM stretches JOIN merged USING (machine_factory) WHERE s <= t AND u <= e GROUP BY ALL),
peaks AS (SELECT *, max(machines) OVER (PARTITION BY machine_factory, day) AS peak FROM counts)
SELECT machine_factory, DATE '1970-01-01' + day AS day, max(peak) AS peak_machines,
       to_timestamp(min(t) FILTER (WHERE machines = peak)) AS peak_start,
       CAST(sum(secs) FILTER (WHERE machines = peak) AS BIGINT) AS peak_secs,
       CAST(sum(secs * machines) AS BIGINT) AS running_secs
FROM peaks GROUP BY 1, 2
"""
