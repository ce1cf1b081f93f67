import numpy as np

from recurra.operators.bootstrap import bootstrap_intervals


def test_intervals_agree_with_plain_resampling(spark):
    rng = np.random.default_rng(5)
    rows = [(i, i % 2, float(rng.exponential(1 + i % 2)), 3.0, None if i % 3 else 1.0) for i in range(400)]
    schema = "id long, part int, skewed double, same double, sparse double"
    find = lambda r, n: {(x["part"], x["attribute"]): (x["mean"], x["low"], x["high"]) for x in bootstrap_intervals(
        spark.createDataFrame(r, schema).repartition(n), "part", "id", ("skewed", "same", "sparse"), seed=2).collect()}
    found, again = find(rows, 1), find(rows[::-1], 5)
    assert found.keys() == again.keys() and all(np.allclose(found[k], again[k], atol=1e-9) for k in found)
    for part in (0, 1):
        values = np.array([r[2] for r in rows if r[1] == part])
        plain = rng.choice(values, (20000, len(values))).mean(axis=1)
        mean, low, high = found[part, "skewed"]
        assert np.isclose(mean, values.mean())
        assert np.percentile(plain, 0.5) <= low <= np.percentile(plain, 5)
        assert np.percentile(plain, 95) <= high <= np.percentile(plain, 99.5)
        assert np.allclose(found[part, "same"], 3.0, atol=1e-9) and np.allclose(found[part, "sparse"], 1.0, atol=1e-9)
