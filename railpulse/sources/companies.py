"""The operating-company lookup file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railpulse.schemas import COMPANY


def read_companies_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load the company CSV: a header line, then ``toc_id,company_name`` rows.

    Both columns are declared text, so codes keep their leading zeros and
    nothing is inferred. Values may or may not be quoted; a quote inside a
    quoted value is doubled. Leading and trailing spaces are kept.
    """
    return spark.read.csv(
        path,
        schema=COMPANY,
        header=True,
        encoding="UTF-8",
        quote='"',
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        mode="PERMISSIVE",
    )
