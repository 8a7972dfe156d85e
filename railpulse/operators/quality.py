"""Declared data checks on the staging models, run as Spark jobs.

The fourteen checks are: not-null on five staged movement columns and both
company columns, accepted values for event type and variation status,
uniqueness of company codes, and existence and type of ``event_type`` and
``actual_timestamp_utc``. Each table is scanned once for all of its checks;
the schema checks read no data at all. ``failures`` counts offending rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from railpulse.schemas import ACCEPTED_EVENT_TYPES, ACCEPTED_STATUSES

STG_MOVEMENTS = "stg_movements"
STG_COMPANIES = "stg_operating_companies"

NOT_NULL = [
    (STG_MOVEMENTS, "event_type"),
    (STG_MOVEMENTS, "actual_timestamp_utc"),
    (STG_MOVEMENTS, "variation_status"),
    (STG_MOVEMENTS, "train_id"),
    (STG_MOVEMENTS, "toc_id"),
    (STG_COMPANIES, "toc_id"),
    (STG_COMPANIES, "company_name"),
]

ACCEPTED = {"event_type": ACCEPTED_EVENT_TYPES, "variation_status": ACCEPTED_STATUSES}

SCHEMA_EXPECTATIONS = [("event_type", StringType()), ("actual_timestamp_utc", TimestampType())]


def _outside(column: str) -> F.Column:
    c = F.col(column)
    return c.isNotNull() & ~c.isin(*ACCEPTED[column])


def _rows(spark: SparkSession, data: list[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(data, ddl)


def _stack(one_row: DataFrame, entries: list[tuple[str, str, str, str]]) -> DataFrame:
    """Turn one wide row of counts into (table_name, column_name, check_name, failures) rows."""
    parts = ", ".join(f"'{t}', '{c}', '{k}', `{alias}`" for t, c, k, alias in entries)
    return one_row.selectExpr(
        f"stack({len(entries)}, {parts}) as (table_name, column_name, check_name, failures)"
    )


def dq_not_null(stg_movements: DataFrame, stg_companies: DataFrame) -> DataFrame:
    """NULL counts for the seven not-null columns; empty text is not NULL."""
    m = stg_movements.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for t, c in NOT_NULL if t == STG_MOVEMENTS]
    )
    c = stg_companies.agg(
        *[F.count_if(F.col(col).isNull()).alias(f"n_{col}") for t, col in NOT_NULL if t == STG_COMPANIES]
    )
    rows = _stack(m, [(t, col, "not_null", f"n_{col}") for t, col in NOT_NULL if t == STG_MOVEMENTS]).unionByName(
        _stack(c, [(t, col, "not_null", f"n_{col}") for t, col in NOT_NULL if t == STG_COMPANIES])
    )
    return rows.select(
        "table_name", "column_name", F.col("failures").cast("long"), (F.col("failures") == 0).alias("passed")
    )


def dq_accepted_values(movements: DataFrame) -> DataFrame:
    """Each non-NULL value outside its accepted list, with its row count."""
    pairs = movements.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(col).alias("column_name"), F.col(col).alias("value"))
                    for col in ACCEPTED
                ]
            )
        ).alias("p")
    ).select("p.column_name", "p.value")
    outside = F.col("value").isNotNull() & (
        ((F.col("column_name") == "event_type") & ~F.col("value").isin(*ACCEPTED_EVENT_TYPES))
        | ((F.col("column_name") == "variation_status") & ~F.col("value").isin(*ACCEPTED_STATUSES))
    )
    return pairs.where(outside).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("failures"))


def dq_unique(companies: DataFrame) -> DataFrame:
    """Company codes that occur on two or more rows; NULL codes are ignored."""
    return (
        companies.where(F.col("toc_id").isNotNull())
        .groupBy("toc_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def schema_checks(stg_movements: DataFrame) -> list[tuple[str, str, bool]]:
    """Existence and type of the declared columns, from the schema alone."""
    fields = {f.name: f.dataType for f in stg_movements.schema.fields}
    out = []
    for name, expected in SCHEMA_EXPECTATIONS:
        out.append((name, "expect_column_to_exist", name in fields))
        out.append((name, "expect_column_values_to_be_of_type", name in fields and fields[name] == expected))
    return out


def dq_schema(spark: SparkSession, stg_movements: DataFrame) -> DataFrame:
    """Four schema checks on the staged movements; no data is scanned."""
    return _rows(spark, schema_checks(stg_movements), "column_name string, check_name string, passed boolean")


def dq_report(spark: SparkSession, stg_movements: DataFrame, stg_companies: DataFrame) -> DataFrame:
    """All fourteen checks, one row each, with failures and pass flag.

    The movement checks share one aggregation over the staged table, the
    company checks one over the lookup. A missing column counts as NULL.
    """
    m_entries = [(STG_MOVEMENTS, c, "not_null", f"n_{c}") for t, c in NOT_NULL if t == STG_MOVEMENTS]
    m_aggs = [F.count_if(F.col(c).isNull()).alias(f"n_{c}") for t, c in NOT_NULL if t == STG_MOVEMENTS]
    for col in ACCEPTED:
        m_entries.append((STG_MOVEMENTS, col, "accepted_values", f"a_{col}"))
        m_aggs.append(F.count_if(_outside(col)).alias(f"a_{col}"))
    checked = dict.fromkeys([*(c for t, c in NOT_NULL if t == STG_MOVEMENTS), *ACCEPTED])
    absent = [F.lit(None).cast("string").alias(c) for c in checked if c not in stg_movements.columns]
    movement_rows = _stack(stg_movements.select("*", *absent).agg(*m_aggs), m_entries)

    counted = stg_companies.withColumn(
        "_copies", F.count(F.lit(1)).over(Window.partitionBy("toc_id"))
    )
    c_aggs = [
        F.count_if(F.col("toc_id").isNull()).alias("n_toc_id"),
        F.count_if(F.col("company_name").isNull()).alias("n_company_name"),
        F.count_if(F.col("toc_id").isNotNull() & (F.col("_copies") > 1)).alias("u_toc_id"),
    ]
    company_rows = _stack(
        counted.agg(*c_aggs),
        [
            (STG_COMPANIES, "toc_id", "not_null", "n_toc_id"),
            (STG_COMPANIES, "company_name", "not_null", "n_company_name"),
            (STG_COMPANIES, "toc_id", "unique", "u_toc_id"),
        ],
    )
    schema_rows = _rows(
        spark,
        [(STG_MOVEMENTS, c, k, 0 if ok else 1) for c, k, ok in schema_checks(stg_movements)],
        "table_name string, column_name string, check_name string, failures bigint",
    )
    return (
        movement_rows.unionByName(company_rows)
        .select("table_name", "column_name", "check_name", F.col("failures").cast("long"))
        .unionByName(schema_rows)
        .withColumn("passed", F.col("failures") == 0)
    )


def source_freshness(movements: DataFrame, as_of, warn_after_s: int = 3600, error_after_s: int = 7200) -> DataFrame:
    """Age of the newest ``actual_timestamp`` against ``as_of``: pass, warn or error.

    An empty table, or one with no actual times, is an error.
    """
    newest = movements.agg(F.max("actual_timestamp").alias("max_loaded_at"))
    age = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("max_loaded_at")) / F.lit(1_000_000.0)
    return newest.withColumn("age_seconds", age.cast("double")).withColumn(
        "status",
        F.when(F.col("age_seconds").isNull(), F.lit("error"))
        .when(F.col("age_seconds") <= warn_after_s, F.lit("pass"))
        .when(F.col("age_seconds") <= error_after_s, F.lit("warn"))
        .otherwise(F.lit("error")),
    )


# Expected-result SQL (DuckDB dialect) for the checks that scan data.
DQ_NOT_NULL_SQL = """
SELECT table_name, column_name, failures, failures = 0 AS passed FROM (
  SELECT 'stg_movements' AS table_name, 'event_type' AS column_name,
         count(*) FILTER (WHERE event_type IS NULL) AS failures FROM movements
  UNION ALL SELECT 'stg_movements', 'actual_timestamp_utc', count(*) FILTER (WHERE actual_timestamp IS NULL)
            FROM movements
  UNION ALL SELECT 'stg_movements', 'variation_status', count(*) FILTER (WHERE variation_status IS NULL) FROM movements
  UNION ALL SELECT 'stg_movements', 'train_id', count(*) FILTER (WHERE train_id IS NULL) FROM movements
  UNION ALL SELECT 'stg_movements', 'toc_id', count(*) FILTER (WHERE toc_id IS NULL) FROM movements
  UNION ALL SELECT 'stg_operating_companies', 'toc_id', count(*) FILTER (WHERE toc_id IS NULL) FROM operating_companies
  UNION ALL SELECT 'stg_operating_companies', 'company_name', count(*) FILTER (WHERE company_name IS NULL)
            FROM operating_companies)
"""

DQ_ACCEPTED_VALUES_SQL = """
SELECT 'event_type' AS column_name, event_type AS value, count(*) AS failures FROM movements
WHERE event_type IS NOT NULL AND event_type NOT IN ('ARRIVAL', 'DEPARTURE') GROUP BY 1, 2
UNION ALL
SELECT 'variation_status', variation_status, count(*) FROM movements
WHERE variation_status IS NOT NULL AND variation_status NOT IN ('ON TIME', 'LATE', 'EARLY', 'OFF ROUTE') GROUP BY 1, 2
"""

DQ_UNIQUE_SQL = """
SELECT toc_id, count(*) AS occurrences FROM operating_companies WHERE toc_id IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
"""

DQ_REPORT_SQL = f"""
SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (
  SELECT table_name, column_name, 'not_null' AS check_name, failures FROM ({DQ_NOT_NULL_SQL})
  UNION ALL
  SELECT 'stg_movements', 'event_type', 'accepted_values', count(*) FILTER (WHERE event_type IS NOT NULL
         AND event_type NOT IN ('ARRIVAL', 'DEPARTURE')) FROM movements
  UNION ALL
  SELECT 'stg_movements', 'variation_status', 'accepted_values', count(*) FILTER (WHERE variation_status IS NOT NULL
         AND variation_status NOT IN ('ON TIME', 'LATE', 'EARLY', 'OFF ROUTE')) FROM movements
  UNION ALL
  SELECT 'stg_operating_companies', 'toc_id', 'unique', coalesce(sum(occurrences), 0) FROM ({DQ_UNIQUE_SQL})
  UNION ALL SELECT 'stg_movements', 'event_type', 'expect_column_to_exist', 0
  UNION ALL SELECT 'stg_movements', 'event_type', 'expect_column_values_to_be_of_type', 0
  UNION ALL SELECT 'stg_movements', 'actual_timestamp_utc', 'expect_column_to_exist', 0
  UNION ALL SELECT 'stg_movements', 'actual_timestamp_utc', 'expect_column_values_to_be_of_type', 0)
"""


def source_freshness_sql(as_of: str) -> str:
    return f"""
SELECT timezone('UTC', max(actual_timestamp)) AS max_loaded_at,
       epoch(TIMESTAMP '{as_of}') - epoch(timezone('UTC', max(actual_timestamp))) AS age_seconds,
       CASE WHEN max(actual_timestamp) IS NULL THEN 'error'
            WHEN epoch(TIMESTAMP '{as_of}') - epoch(timezone('UTC', max(actual_timestamp))) <= 3600 THEN 'pass'
            WHEN epoch(TIMESTAMP '{as_of}') - epoch(timezone('UTC', max(actual_timestamp))) <= 7200 THEN 'warn'
            ELSE 'error' END AS status
FROM movements
"""
