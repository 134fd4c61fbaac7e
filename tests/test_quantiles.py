"""Exact quantiles on a few invented rows with results worked out by hand."""

from tripstar.operators.profile import exact_quantiles, feature_describe


def test_quartiles_of_counted_values(spark):
    rows = [("a", v) for v in (10.0, 1.0, 3.0, 2.0)] + [("b", 5.0)] * 3 + [("b", None), (None, 7.0), ("c", None)]
    found = exact_quantiles(spark.createDataFrame(rows, "g string, value double"), [0.25, 0.5, 0.75], ["g"])
    got = {r.g: (r.trips, r.n, r["mean"], r.min, r.max, r.q_0, r.q_1, r.q_2) for r in found.collect()}
    assert got == {
        "a": (4, 4, 4.0, 1.0, 10.0, 1.75, 2.5, 4.75),
        "b": (4, 3, 5.0, 5.0, 5.0, 5.0, 5.0, 5.0),
        None: (1, 1, 7.0, 7.0, 7.0, 7.0, 7.0, 7.0),
        "c": (1, 0, None, None, None, None, None, None),
    }


def test_features_without_values_are_listed(spark):
    trips = spark.createDataFrame([], "speed_mph double, pickup_hour int")
    found = feature_describe(trips, ["speed_mph", "pickup_hour"]).collect()
    assert sorted((r.feature, r["count"], r["mean"], r.p50) for r in found) == [("pickup_hour", 0, None, None), ("speed_mph", 0, None, None)]
