import numpy as np

from churnlens.functions import (
    
    round_even,
)


def test_round_even_matches_numpy(spark):
    rng = np.random.default_rng(7)
    arpu = rng.integers(50, 2500, 2000).astype(float)
    prob = np.round(rng.random(2000), 4)
    values = arpu * prob
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = [r[0] for r in df.select(round_even("x", 2)).collect()]
    assert got == [float(v) for v in np.round(values, 2)]


def test_round_even_ties_go_to_even(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (-0.5,)], "x double")
    assert [r[0] for r in df.select(round_even("x", 0)).collect()] == [0.0, 2.0, 2.0, -0.0]
