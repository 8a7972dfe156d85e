"""Punctuality marts over the movement fact.

Counts are of fact rows, so a code listed twice in the lookup counts twice,
and all unmatched codes form one NULL company that can win. Status matches
are exact. Ties are broken deterministically: the smallest key by code point
wins, NULL last, and within a day the earliest hour wins.

Every grouping here is a hash aggregate with a map-side partial step, so one
hot company or train collapses to a handful of partial rows before the
shuffle. Top-k reports use ``orderBy().limit()``, which Spark runs as a
per-partition top-k and a small merge, never a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.times import hour_label
from railpulse.operators.facts import recent

LATE = "LATE"
ON_TIME = "ON TIME"
EARLY = "EARLY"
OFF_ROUTE = "OFF ROUTE"


def _status() -> F.Column:
    return F.col("variation_status")


def _ts() -> F.Column:
    return F.col("actual_timestamp_utc")


def _top(df: DataFrame, count_col: str, key: str, k: int) -> DataFrame:
    return df.orderBy(F.desc(count_col), F.asc_nulls_last(key)).limit(k)


def _ranked(top: DataFrame, count_col: str, key: str) -> DataFrame:
    """Number the rows of an already limited top-k result 1..k."""
    order = Window.orderBy(F.desc(count_col), F.asc_nulls_last(key))
    return top.withColumn("rank", F.row_number().over(order))


def status_counts_by(fact: DataFrame, key: str, status: str, count_col: str) -> DataFrame:
    return fact.where(_status() == status).groupBy(key).agg(F.count(F.lit(1)).alias(count_col))


def top_late_company(fact: DataFrame, as_of=None, days: int = 3) -> DataFrame:
    """The company with the most LATE records on or after ``as_of - days`` (``as_of`` defaults to today)."""
    counts = status_counts_by(recent(fact, as_of, days), "company_name", LATE, "number_of_records")
    return _top(counts, "number_of_records", "company_name", 1).select(
        "company_name", F.lit(LATE).alias("variation_status"), "number_of_records"
    )


def top_on_time_company(fact: DataFrame, as_of=None, days: int = 3) -> DataFrame:
    """The company with the most ON TIME records on or after ``as_of - days``."""
    counts = status_counts_by(recent(fact, as_of, days), "company_name", ON_TIME, "record_count")
    return _top(counts, "record_count", "company_name", 1).select(
        "company_name", F.lit(ON_TIME).alias("variation_status"), "record_count"
    )


def top_off_route_train(fact: DataFrame) -> DataFrame:
    """The train with the most OFF ROUTE records over all time (the status, not the flag)."""
    counts = status_counts_by(fact, "train_id", OFF_ROUTE, "record_count")
    return _top(counts, "record_count", "train_id", 1).select("train_id", "record_count")


def top_k_late_companies(fact: DataFrame, as_of=None, days: int = 3, k: int = 5) -> DataFrame:
    """The ``k`` companies with the most LATE records in the recent window, ranked 1..k."""
    counts = status_counts_by(recent(fact, as_of, days), "company_name", LATE, "number_of_records")
    top = _top(counts, "number_of_records", "company_name", k)
    return _ranked(top, "number_of_records", "company_name").select(
        F.col("rank").cast("int"), "company_name", "number_of_records"
    )


def top_k_off_route_trains(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` trains with the most OFF ROUTE records over all time, ranked 1..k."""
    top = _top(status_counts_by(fact, "train_id", OFF_ROUTE, "record_count"), "record_count", "train_id", k)
    return _ranked(top, "record_count", "train_id").select(F.col("rank").cast("int"), "train_id", "record_count")


def late_by_hour(fact: DataFrame) -> DataFrame:
    """LATE records per UTC date and hour label 'HH:00:00'; NULL times form one NULL row."""
    return (
        fact.where(_status() == LATE)
        .groupBy(F.to_date(_ts()).alias("actual_date"), hour_label(_ts()).alias("actual_hour"))
        .agg(F.count(F.lit(1)).alias("record_count"))
    )


def _first_per(df: DataFrame, partition: list[str]) -> DataFrame:
    """Keep the busiest hour per partition, the earliest hour on ties.

    The input is already aggregated to at most 24 rows per partition key, and
    ``row_number() == 1`` lets Spark cut each partition before sorting it.
    """
    order = Window.partitionBy(*partition).orderBy(F.desc("record_count"), F.asc_nulls_last("actual_hour"))
    return df.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") == 1).drop("_rn")


def peak_late_hour(fact: DataFrame) -> DataFrame:
    """For each UTC date with LATE records, the hour with the most of them."""
    return _first_per(late_by_hour(fact), ["actual_date"]).select(
        "actual_date", "actual_hour", F.lit(LATE).alias("variation_status"), "record_count"
    )


def peak_late_hour_by_company(fact: DataFrame) -> DataFrame:
    """For each company and UTC date, the hour with the most LATE records."""
    counts = (
        fact.where((_status() == LATE) & _ts().isNotNull())
        .groupBy("company_name", F.to_date(_ts()).alias("actual_date"), hour_label(_ts()).alias("actual_hour"))
        .agg(F.count(F.lit(1)).alias("record_count"))
    )
    return _first_per(counts, ["company_name", "actual_date"]).select(
        "company_name", "actual_date", "actual_hour", "record_count"
    )


def never_late_trains(fact: DataFrame) -> DataFrame:
    """(train, company) pairs with no LATE, no OFF ROUTE and no NULL status record.

    A NULL status excludes the pair, as three-valued ``NOT IN`` would. The
    test is a fixed-size counter per group rather than a list of statuses.
    """
    bad = _status().isNull() | _status().isin(LATE, OFF_ROUTE)
    return (
        fact.groupBy("train_id", "company_name")
        .agg(F.count_if(bad).alias("_bad"))
        .where(F.col("_bad") == 0)
        .select("train_id", "company_name")
    )


def company_status_counts(fact: DataFrame) -> DataFrame:
    """Fact rows per (company, status) over all time; status texts as stored."""
    return fact.groupBy("company_name", "variation_status").agg(F.count(F.lit(1)).alias("record_count"))


def train_status_history(fact: DataFrame) -> DataFrame:
    """Per (train, company), its non-NULL statuses in code-point order with repeats kept.

    Rows are first counted per (train, company, status), so the aggregation
    state holds one entry per distinct status, however many movements a group
    has; the list is rebuilt from those counts at the end.
    """
    per_status = fact.groupBy("train_id", "company_name", "variation_status").agg(
        F.count(F.lit(1)).alias("n")
    )
    grouped = per_status.groupBy("train_id", "company_name").agg(
        F.sort_array(
            F.collect_list(F.when(_status().isNotNull(), F.struct(_status().alias("s"), F.col("n").alias("n"))))
        ).alias("_runs"),
        F.sum(F.when(_status().isNull(), F.col("n")).otherwise(F.lit(0))).alias("null_status_count"),
        F.sum("n").alias("record_count"),
    )
    statuses = F.flatten(F.transform("_runs", lambda r: F.array_repeat(r["s"], r["n"].cast("int"))))
    return grouped.select(
        "train_id",
        "company_name",
        statuses.alias("statuses"),
        F.col("null_status_count").cast("long"),
        F.col("record_count").cast("long"),
    )


def distinct_trains_by_company(fact: DataFrame) -> DataFrame:
    """Distinct non-NULL trains and fact rows per (company, status)."""
    return fact.groupBy("company_name", "variation_status").agg(
        F.count_distinct("train_id").alias("train_count"), F.count(F.lit(1)).alias("record_count")
    )


def approx_distinct_trains_by_company(fact: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct trains per company from a mergeable HyperLogLog sketch.

    Spark's DataSketches HLL keeps small groups as exact coupon lists and
    switches to registers only as they grow, so a company with ten trains is
    counted as ten, while a large one is estimated with a relative standard
    error of about 1.04 / sqrt(2^lg_config_k), 0.8% at the default. A sketch
    never exceeds a few kilobytes, so partial aggregates stay small however
    many trains a hot company has.
    """
    return fact.groupBy("company_name").agg(
        F.coalesce(
            F.hll_sketch_estimate(F.hll_sketch_agg("train_id", lg_config_k)).cast("double"), F.lit(0.0)
        ).alias("train_estimate")
    )


def company_late_share_rank(fact: DataFrame, top: int = 3) -> DataFrame:
    """Each UTC day, the ``top`` companies with the highest share of LATE records."""
    daily = (
        fact.where(_ts().isNotNull())
        .groupBy(F.to_date(_ts()).alias("actual_date"), "company_name")
        .agg(F.count(F.lit(1)).alias("record_count"), F.count_if(_status() == LATE).alias("_late"))
        .withColumn("late_share", F.col("_late") / F.col("record_count"))
    )
    order = Window.partitionBy("actual_date").orderBy(
        F.desc("late_share"), F.desc("record_count"), F.asc_nulls_last("company_name")
    )
    return (
        daily.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("actual_date", F.col("rank").cast("int"), "company_name", "late_share", "record_count")
    )


# Expected-result SQL (DuckDB dialect) for the marts, over the fact of
# ``facts.FACT_MOVEMENTS_SQL``; parameterised ones are functions.
def _with_fact(body: str) -> str:
    from railpulse.operators.facts import FACT_MOVEMENTS_SQL

    return f"WITH fact AS ({FACT_MOVEMENTS_SQL})\n{body}"


def _with_recent(body: str, as_of: str, days: int) -> str:
    from railpulse.operators.facts import recent_sql

    return f"WITH fact AS ({recent_sql(as_of, days)})\n{body}"


def top_late_company_sql(as_of: str, days: int) -> str:
    return _with_recent(
        """SELECT company_name, 'LATE' AS variation_status, count(*) AS number_of_records
FROM fact WHERE variation_status = 'LATE' GROUP BY company_name
ORDER BY number_of_records DESC, company_name ASC NULLS LAST LIMIT 1""",
        as_of,
        days,
    )


def top_on_time_company_sql(as_of: str, days: int) -> str:
    return _with_recent(
        """SELECT company_name, 'ON TIME' AS variation_status, count(*) AS record_count
FROM fact WHERE variation_status = 'ON TIME' GROUP BY company_name
ORDER BY record_count DESC, company_name ASC NULLS LAST LIMIT 1""",
        as_of,
        days,
    )


def top_k_late_companies_sql(as_of: str, days: int, k: int) -> str:
    return _with_recent(
        f"""SELECT CAST(row_number() OVER (ORDER BY number_of_records DESC, company_name ASC NULLS LAST) AS INTEGER)
       AS rank, company_name, number_of_records
FROM (SELECT company_name, count(*) AS number_of_records FROM fact WHERE variation_status = 'LATE'
      GROUP BY company_name)
QUALIFY rank <= {int(k)}""",
        as_of,
        days,
    )


TOP_OFF_ROUTE_TRAIN_SQL = _with_fact(
    """SELECT train_id, count(*) AS record_count FROM fact WHERE variation_status = 'OFF ROUTE'
GROUP BY train_id ORDER BY record_count DESC, train_id ASC NULLS LAST LIMIT 1"""
)


def top_k_off_route_trains_sql(k: int) -> str:
    return _with_fact(
        f"""SELECT CAST(row_number() OVER (ORDER BY record_count DESC, train_id ASC NULLS LAST) AS INTEGER) AS rank,
       train_id, record_count
FROM (SELECT train_id, count(*) AS record_count FROM fact WHERE variation_status = 'OFF ROUTE' GROUP BY train_id)
QUALIFY rank <= {int(k)}"""
    )


LATE_BY_HOUR_SQL = _with_fact(
    """SELECT CAST(actual_timestamp_utc AS DATE) AS actual_date,
       strftime(actual_timestamp_utc, '%H:00:00') AS actual_hour, count(*) AS record_count
FROM fact WHERE variation_status = 'LATE' GROUP BY 1, 2"""
)

PEAK_LATE_HOUR_SQL = _with_fact(
    """SELECT actual_date, actual_hour, 'LATE' AS variation_status, record_count FROM (
  SELECT CAST(actual_timestamp_utc AS DATE) AS actual_date, strftime(actual_timestamp_utc, '%H:00:00') AS actual_hour,
         count(*) AS record_count
  FROM fact WHERE variation_status = 'LATE' GROUP BY 1, 2)
QUALIFY row_number() OVER (PARTITION BY actual_date ORDER BY record_count DESC, actual_hour ASC NULLS LAST) = 1"""
)

PEAK_LATE_HOUR_BY_COMPANY_SQL = _with_fact(
    """SELECT company_name, actual_date, actual_hour, record_count FROM (
  SELECT company_name, CAST(actual_timestamp_utc AS DATE) AS actual_date,
         strftime(actual_timestamp_utc, '%H:00:00') AS actual_hour, count(*) AS record_count
  FROM fact WHERE variation_status = 'LATE' AND actual_timestamp_utc IS NOT NULL GROUP BY 1, 2, 3)
QUALIFY row_number() OVER (PARTITION BY company_name, actual_date ORDER BY record_count DESC, actual_hour ASC) = 1"""
)

NEVER_LATE_TRAINS_SQL = _with_fact(
    """SELECT train_id, company_name FROM fact GROUP BY train_id, company_name
HAVING count(*) FILTER (WHERE variation_status IS NULL OR variation_status IN ('LATE', 'OFF ROUTE')) = 0"""
)

COMPANY_STATUS_COUNTS_SQL = _with_fact(
    "SELECT company_name, variation_status, count(*) AS record_count FROM fact GROUP BY 1, 2"
)

TRAIN_STATUS_HISTORY_SQL = _with_fact(
    """SELECT train_id, company_name,
       coalesce(list_sort(list(variation_status) FILTER (WHERE variation_status IS NOT NULL)), []) AS statuses,
       count(*) FILTER (WHERE variation_status IS NULL) AS null_status_count, count(*) AS record_count
FROM fact GROUP BY 1, 2"""
)

DISTINCT_TRAINS_BY_COMPANY_SQL = _with_fact(
    """SELECT company_name, variation_status, count(DISTINCT train_id) AS train_count, count(*) AS record_count
FROM fact GROUP BY 1, 2"""
)

COMPANY_LATE_SHARE_RANK_SQL = _with_fact(
    """SELECT actual_date, CAST(rank AS INTEGER) AS rank, company_name, late_share, record_count FROM (
  SELECT actual_date, company_name, late_share, record_count,
         row_number() OVER (PARTITION BY actual_date
                            ORDER BY late_share DESC, record_count DESC, company_name ASC NULLS LAST) AS rank
  FROM (SELECT CAST(actual_timestamp_utc AS DATE) AS actual_date, company_name, count(*) AS record_count,
               count(*) FILTER (WHERE variation_status = 'LATE') / count(*) AS late_share
        FROM fact WHERE actual_timestamp_utc IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3"""
)


def late_minutes_by_company(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """How late LATE records are, per company: median, 90th percentile and worst minutes.

    ``timetable_variation`` is the feed's minutes off timetable, as text; rows
    whose text is not a whole number, or one beyond four bytes, are skipped. Percentiles use Spark's
    mergeable quantile summaries, so a company holding a large share of the
    records never gathers its values in one place; ``accuracy`` bounds the
    rank error at 1/accuracy of the group's rows.
    """
    minutes = F.when(F.col("timetable_variation").rlike(r"^-?[0-9]+\z"), F.col("timetable_variation").try_cast("int"))
    late = fact.where(_status() == LATE).withColumn("_minutes", minutes).where(F.col("_minutes").isNotNull())
    return late.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("late_count"),
        F.percentile_approx("_minutes", 0.5, accuracy).alias("median_minutes"),
        F.percentile_approx("_minutes", 0.9, accuracy).alias("p90_minutes"),
        F.max("_minutes").alias("max_minutes"),
    )


def company_on_time_trend(fact: DataFrame, days: int = 7) -> DataFrame:
    """Per company and UTC day, the percentage on time over that day and the ``days - 1`` before it.

    Records are counted per (company, day) first; the rolling sums then run
    over those daily rows, ordered by day number, so the window holds one
    row per day however many movements a company has.
    """
    daily = (
        fact.where(_ts().isNotNull())
        .groupBy("company_name", F.to_date(_ts()).alias("actual_date"))
        .agg(F.count(F.lit(1)).alias("record_count"), F.count_if(_status() == ON_TIME).alias("on_time_count"))
        .withColumn("_day", F.unix_date("actual_date"))
    )
    window = Window.partitionBy("company_name").orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "company_name",
        "actual_date",
        "record_count",
        "on_time_count",
        F.sum("record_count").over(window).alias("window_records"),
        (F.sum("on_time_count").over(window) * F.lit(100.0) / F.sum("record_count").over(window))
        .cast("double")
        .alias("rolling_pct_on_time"),
    )


COMPANY_ON_TIME_TREND_SQL = _with_fact(
    """SELECT company_name, actual_date, record_count, on_time_count,
       sum(record_count) OVER w AS window_records,
       100.0 * sum(on_time_count) OVER w / sum(record_count) OVER w AS rolling_pct_on_time
FROM (SELECT company_name, CAST(actual_timestamp_utc AS DATE) AS actual_date, count(*) AS record_count,
             count(*) FILTER (WHERE variation_status = 'ON TIME') AS on_time_count
      FROM fact WHERE actual_timestamp_utc IS NOT NULL GROUP BY 1, 2)
WINDOW w AS (PARTITION BY company_name ORDER BY actual_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)"""
)
