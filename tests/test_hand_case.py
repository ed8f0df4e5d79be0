"""A forecast small enough to check by hand: sharing, allocation, truncation, a weightless segment."""

import datetime as dt

import pytest

from builders import feed, renames, taxonomy
from demandcast.config import ForecastConfig
from demandcast.plans.forecast import ForecastStages

AS_OF = dt.date(2015, 12, 3)


@pytest.fixture(scope="module")
def stages(spark, scratch_dir):
    tree = taxonomy(
        spark,
        [
            (10, 47, "0", "Apparel", "10"),
            (20, 47, "0", "Sports", "20"),
            (30, 47, "0", "Toys", "30"),
            (40, 47, "0", "Empty", "40"),
            (1010, 48, "10", "Tops", "1010"),
            (1020, 48, "10", "Basics", "1020"),
            (2010, 48, "20", "Gear", "2010"),
            (3010, 48, "30", "Dolls", "3010"),
            (101, 49, "1010", "shirt", "k101"),
            (103, 49, "1010", "cap", "k103"),
            (102, 49, "1020", "shirt", "k102"),
            (201, 49, "2010", "tent", "k201"),
            (202, 49, "2010", "cap", "k202"),
            (301, 49, "3010", "cap", "k301"),
        ],
    )
    old = feed(
        spark,
        [
            (1, 101, "shirt", "2014-10-05", 100),
            (2, 101, "shirt", "2014-10-20", 50),
            (3, 102, "shirt", "2014-10-05", 120),
            (4, 101, "shirt", "2014-11-05", 300),
            (5, 201, "tent", "2014-10-05", 200),
            (6, 101, "shirt", "2010-10-31", 999),
        ],
    )
    new = feed(
        spark,
        [
            (4, 101, "shirt", "2014-11-05", 300),
            (7, 101, "shirt", "2015-10-05", 251),
            (8, 103, "cap", "2015-11-05", 100),
            (9, 202, "cap", "2015-11-05", 100),
            (10, 301, "cap", "2015-11-05", 100),
            (11, 999, "ghost", "2015-11-05", 7),
            (12, 101, "shirt", "2015-12-01", 999),
        ],
    )
    return ForecastStages(old, new, tree, renames(spark, []), ForecastConfig(as_of=AS_OF), work_dir=f"{scratch_dir}/hand")


def test_row_counts(stages):
    counts = {
        "merged": 12,
        "keyword_monthly": 9,
        "tagged": 8,
        "collapsed": 7,
        "exclusive": 4,
        "shared": 3,
        "weighted": 2,
        "series": 6,
        "index": 4,
        "forecasts": 12,
        "final": 18,
    }
    assert {name: getattr(stages, name).count() for name in counts} == counts


def test_weights_and_allocation(stages):
    assert {r.segment: r.weight for r in stages.weights.collect()} == {"Apparel": 701, "Sports": 200}
    assert {r.segment: r.allocated for r in stages.allocated.collect()} == {"Apparel": 77, "Sports": 22}


def test_seasonal_means(stages):
    rows = {(r.segment, r.month_of_year): (r.month_avg, r.segment_avg) for r in stages.index.collect()}
    assert rows == {
        ("Apparel", 10): (200, 194),
        ("Apparel", 11): (188, 194),
        ("Sports", 10): (200, 111),
        ("Sports", 11): (22, 111),
    }


def test_final_table(stages):
    final = {(r.segment, r.month.strftime("%Y-%m")): r for r in stages.final.collect()}
    expected_actual = {
        ("Apparel", "2014-10"): (145, 1.0309278350515463, 149),
        ("Apparel", "2014-11"): (309, 0.9690721649484536, 299),
        ("Apparel", "2015-10"): (243, 1.0309278350515463, 250),
        ("Apparel", "2015-11"): (79, 0.9690721649484536, 76),
        ("Sports", "2014-10"): (111, 1.8018018018018018, 200),
        ("Sports", "2015-11"): (111, 0.1981981981981982, 22),
    }
    for key, (trend, ratio, volume) in expected_actual.items():
        row = final[key]
        assert (row.trend, row.volume, row.flag) == (trend, volume, "actual")
        assert row.season_ratio == pytest.approx(ratio, rel=1e-15)
    months = ["2015-12", "2016-01", "2016-02", "2016-03", "2016-04", "2016-05"]
    for segment, value in (("Apparel", 194), ("Sports", 111)):
        for month in months:
            row = final[(segment, month)]
            assert (row.trend, row.season_ratio, row.volume, row.flag) == (value, 1.0, value, "forecast")
    assert "Toys" not in {segment for segment, _ in final}
