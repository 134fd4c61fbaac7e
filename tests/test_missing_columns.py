"""Files that lack a declared column, and the reports that a star build leaves behind."""

import pytest

from tripstar.plans import cleaning, star_build


@pytest.fixture()
def without(spark, sf001, tmp_path):
    def write(table: str, *columns: str) -> str:
        spark.read.parquet(f"{sf001}/{table}.parquet").drop(*columns).write.parquet(f"{tmp_path}/{table}.parquet")
        return str(tmp_path)

    return write


def test_needed_columns_are_missed(spark, without):
    folder = without("legacy_trip_records", "pickup_latitude")
    with pytest.raises(Exception, match="pickup_latitude"):
        cleaning.csv_scan_columns(spark, folder).collect()
    with pytest.raises(ValueError, match="pickup_latitude"):
        cleaning.filter_pickup_bbox(spark, folder)


def test_trip_box_is_skipped_without_its_columns(spark, without):
    folder = without("legacy_trip_records", "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")
    assert star_build.legacy_trip_star_build(spark, folder).count() > 0


def test_missing_payment_type_gives_the_unknown_member(spark, without, tmp_path):
    folder = without("trip_records", "payment_type")
    target = str(tmp_path / "star")
    star_build.trip_star_build(spark, folder, target)
    assert [r.payment_type for r in spark.read.parquet(f"{target}/dim_payment").collect()] == ["unknown"]


def test_build_leaves_its_reports(spark, sf001, tmp_path):
    target = str(tmp_path / "star")
    star_build.trip_star_build(spark, sf001, target)
    funnel = spark.read.parquet(f"{target}/reports/rule_funnel_trip_records")
    assert sorted(map(tuple, funnel.collect())) == sorted(map(tuple, cleaning.rule_funnel(spark, sf001).collect()))
    counts = spark.read.parquet(f"{target}/reports/star_counts")
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, star_build.star_counts(spark, sf001).collect()))
    assert spark.read.parquet(f"{target}/reports/feature_summary").count() == 5
