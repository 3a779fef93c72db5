import numpy as np
import pytest

from hearthline.operators.quantiles import exact_quantiles, compute_medians
from hearthline.sources.literals import create_literal_df
from tests.support import collect_sorted_rows

QUANTILES = {"least": 0.0, "p10": 0.1, "middle": 0.5, "p75": 0.75, "most": 1.0}
RNG = np.random.default_rng(1)
VALUES_BY_GROUP = {
    "prices": np.round(RNG.lognormal(13, 0.5, 3000), -3),
    "signed": RNG.normal(size=500),
    "nearly equal": 1 + RNG.random(2000) * 1e-11,
    "a spike and a stray": np.append(5 + RNG.random(500) * 1e-12, 5.001),
    "one value mostly": np.append(np.full(900, 7.0), RNG.normal(7, 1e-3, 99)),
    "extremes": np.array([-1e300, -0.0, 0.0, 1e-300, 2e-300, 1e300]),
    "single": np.array([3.0]),
}


@pytest.mark.parametrize(
    "options",
    [{"largest_group": 3000}, {}, {"max_values_per_task": 3}],
    ids=["small groups", "histogram", "histogram split repeatedly"],
)
def test_exact_quantiles_match_numpy(spark, options):
    rows = [
        (name, value)
        for name, values in VALUES_BY_GROUP.items()
        for value in values.tolist()
    ]
    ignored_rows = [
        ("prices", None),
        ("signed", float("nan")),
        ("no values", None),
        (None, 1.0),
    ]
    df = create_literal_df(
        spark, rows + ignored_rows, "name string, x double"
    ).repartition(3)

    actual = collect_sorted_rows(
        exact_quantiles(df, ["x"], QUANTILES, by=["name"], **options)
    )

    assert [row[:3] for row in actual] == [
        (name, "x", len(VALUES_BY_GROUP[name])) for name in sorted(VALUES_BY_GROUP)
    ]
    for name, _, _, *values in actual:
        expected = np.quantile(VALUES_BY_GROUP[name], list(QUANTILES.values()))
        assert values == pytest.approx(expected, rel=1e-15, abs=0), name


def test_computes_median_per_column(spark):
    df = spark.range(100_000).selectExpr("id", "id % 3 AS small", "int(NULL) AS empty")
    assert compute_medians(df) == {"id": 49_999.5, "small": 1, "empty": None}
    assert compute_medians(df.limit(0)) == {"id": None, "small": None, "empty": None}
