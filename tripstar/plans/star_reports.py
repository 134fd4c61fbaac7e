"""What every run of the trip job reports, for both feed formats, in one stored table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.plans import cleaning, reports
from tripstar.plans import trips as tp
from tripstar.plans.star_build import STAR_COUNTS_SQL, PipelineConfig, build_from_landed, land_feeds
from tripstar.session import job_dir
from tripstar.sinks.tables import write_table
from tripstar.sources.tables import read_table

#: Reports with the column that names their rows and the columns that hold measures.
REPORTS = {
    "rule_funnel": ("rule", ("rows_in", "rows_removed", "rows_out")),
    "feature_summary": ("feature", ("mean", "min", "max")),
    "star_counts": ("table_name", ("row_count",)),
}


def _long_report(report: DataFrame, name: str, feed_format: str) -> DataFrame:
    """One row for each item and measure of a report."""
    item, measures = REPORTS[name]
    values = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]
    return report.select(F.lit(feed_format).alias("feed_format"), F.lit(name).alias("report"), F.col(item).alias("item"), F.inline(F.array(*values)))


def build_reports(spark: SparkSession, raws: dict[str, DataFrame], target: str) -> DataFrame:
    """Build a star for each feed format in ``raws`` and store all their reports in one table.

    Nothing is written when fewer than 1,000 lines land in all.  Every rule, feature and table has its rows, also when
    no trip is kept.
    """
    config, rows = PipelineConfig(), []
    landing = land_feeds(raws, target, config)
    for name, counts in landing.items():
        built = build_from_landed(spark, {name: counts}, target, config, f"{target}/{name}")
        found = {"rule_funnel": built.funnels[name], "feature_summary": built.feature_summary, "star_counts": built.star_counts}
        rows += [_long_report(report, kind, name) for kind, report in found.items()]
    write_table(reduce(DataFrame.union, rows).coalesce(1), f"{target}/reports")
    return spark.read.parquet(f"{target}/reports")


def star_build_reports(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Build the star of each feed format and report removals per rule, feature statistics and row counts."""
    raws = {"current": read_table(spark, data_dir, tp.CURRENT), "legacy": read_table(spark, data_dir, tp.LEGACY)}
    return build_reports(spark, raws, target or f"{job_dir(spark, 'star_build_reports', data_dir)}/stars")


def _long_sql(feed_format: str, name: str, sql: str) -> str:
    item, measures = REPORTS[name]
    return "\nUNION ALL ".join(
        f"SELECT '{feed_format}' AS feed_format, '{name}' AS report, {item} AS item, '{m}' AS measure, CAST({m} AS DOUBLE) AS value FROM ({sql})"
        for m in measures
    )


def _legacy(sql: str) -> str:
    return sql.replace(tp.CURRENT_TRIPS_CTE_SQL, tp.LEGACY_TRIPS_CTE_SQL)


STAR_BUILD_REPORTS_SQL = "\nUNION ALL ".join(
    _long_sql(feed_format, name, sql)
    for name, current, legacy in (
        ("rule_funnel", cleaning.RULE_FUNNEL_SQL, cleaning.LEGACY_RULE_FUNNEL_SQL),
        ("feature_summary", reports.FEATURE_SUMMARY_SQL, _legacy(reports.FEATURE_SUMMARY_SQL)),
        ("star_counts", STAR_COUNTS_SQL, _legacy(STAR_COUNTS_SQL)),
    )
    for feed_format, sql in (("current", current), ("legacy", legacy))
)
