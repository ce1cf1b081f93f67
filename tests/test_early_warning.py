"""Tree fits against plain computations, and the laws of the early-warning job."""

import numpy as np
import pytest

from recurra.operators import tree_growth, tree_models
from recurra.plans import early_warning as E


@pytest.fixture(autouse=True)
def small_ensembles(monkeypatch):
    """The same steps with fewer trees; the number of trees changes no rule tested here."""
    for name, trees in (("SELECTOR_TREES", 10), ("MEMBERS", 4), ("MEMBER_TREES", 5), ("BOOSTING_ROUNDS", 12), ("STUMPS", 12)):
        monkeypatch.setattr(tree_growth, name, trees)


def rows(n=400, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 30, (n, 3)).astype(float)
    x[::50, 1] = np.nan
    return x, (x[:, 0] + rng.normal(0, 4, n) > 15).astype(int)


def growing(spark, x, y, parts=3):
    """Binned rows and borders, as the growth of trees takes them."""
    frame = spark.createDataFrame([(i, int(y[i]), i % 4, [float(v) for v in x[i]]) for i in range(len(y))],
                                  "customer long, label int, fold int, x array<double>").repartition(parts)
    borders = tree_growth.bin_borders(frame, x.shape[1])
    return tree_growth.binned(frame, borders), borders


def test_first_split_is_the_best_of_all(spark):
    x, y = rows()
    x = x[:, [0, 2]]
    sample, borders = growing(spark, x, y)
    tree = tree_growth.fit_all(sample, borders, [tree_growth.Fit("decision_tree", {}, (0, 1))])[0]
    left = tree_models.to_bins(tree, x)[:, tree["feature"][0]] <= tree["cut"][0]

    def impurity(left):
        return sum(part.mean() * (1 - part.mean()) * len(part) for part in (y[left], y[~left]))

    every = [impurity(x[:, f] <= v) for f in (0, 1) for v in np.unique(x[:, f])[:-1]]
    assert impurity(left) == pytest.approx(min(every))
    assert tree["value"][tree["child"][0] + np.arange(2)] == pytest.approx([y[left].mean(), y[~left].mean()])
    distinct = {tuple(v): [] for v in x}
    for v, label in zip(x, y):
        distinct[tuple(v)].append(label)
    expected = [np.mean(distinct[tuple(v)]) for v in x]  # an unlimited tree tells all different rows apart
    assert tree_models.probabilities(tree, x) == pytest.approx(expected)


def test_boosting_follows_plain_rounds(spark, monkeypatch):
    """Stumps of two rounds, one fold held out, against the formulas on all rows at once."""
    monkeypatch.setattr(tree_growth, "BOOSTING_ROUNDS", 2)
    monkeypatch.setattr(tree_growth, "BOOSTING_DEPTH", 1)
    monkeypatch.setattr(tree_growth, "STORE_EVERY", 1)
    x, y = rows()
    x, inside = x[:, [0, 2]], np.arange(len(y)) % 4 != 1
    sample, borders = growing(spark, x, y)
    losses = ("exponential", "logistic")
    models = tree_growth.fit_all(sample, borders, [
        tree_growth.Fit("gradient_boosting", {"loss": loss, "rate": 0.5}, (0, 1), 1) for loss in losses])
    xs, sign = x[inside], 2.0 * y[inside] - 1
    for loss, model in zip(losses, models):
        score = np.full(len(xs), model["start"])
        for _ in range(2):
            if loss == "exponential":
                slope, curve = sign * np.exp(-sign * score), np.exp(-sign * score)
            else:
                p = 1 / (1 + np.exp(-score))
                slope, curve = y[inside] - p, p * (1 - p)
            cuts = [xs[:, f] <= v for f in (0, 1) for v in np.unique(xs[:, f])[:-1]]
            left = max(cuts, key=lambda c: slope[c].sum() ** 2 / c.sum() + slope[~c].sum() ** 2 / (~c).sum())
            for side in (left, ~left):
                score[side] += 0.5 * slope[side].sum() / curve[side].sum()
        steep = {"exponential": 2, "logistic": 1}[loss]
        assert tree_models.probabilities(model, xs) == pytest.approx(1 / (1 + np.exp(-steep * score)), abs=1e-6)


def test_boosting_counts_equal_rows_and_goes_on_with_one(spark):
    x, y = rows(120)
    x = x[:, [0, 2]]
    once, borders = growing(spark, x, y)
    many = once.unionByName(once).unionByName(once)
    blocks = tree_growth._blocks(many, [1], 2, np.zeros(1)).collect()
    bins = tree_models.to_bins(borders, x)
    alike = {(bins[i, 1], y[i], i % 4) for i in range(120)}
    assert sum(len(b[0]) for b in blocks) == len(alike) and sum(b[3].sum() for b in blocks) == 360
    fit = tree_growth.Fit("gradient_boosting", {"loss": "exponential", "rate": 0.5}, (0, 1), 1)
    one, three = (tree_growth.fit_all(sample, borders, [fit])[0] for sample in (once, many))
    assert tree_models.probabilities(three, x) == pytest.approx(tree_models.probabilities(one, x))


def test_models_depend_neither_on_partitions_nor_on_other_fits(spark, monkeypatch):
    monkeypatch.setattr(tree_growth, "BOOSTING_ROUNDS", 3)
    x, y = rows()
    fits = [tree_growth.Fit("random_forest", {"trees": 5}, (0, 1, 2), 0, 3), tree_growth.Fit("bagging", {"member": "tree"}, (0, 2), 1, 3),
            tree_growth.Fit("gradient_boosting", {"loss": "logistic", "rate": 1.0}, (0, 1, 2), 2, 3)]
    together = tree_growth.fit_all(*growing(spark, x, y, 1), fits)
    for fit, one in zip(fits, together):
        alone = tree_growth.fit_all(*growing(spark, x, y, 7), [fit])[0]
        assert tree_models.probabilities(alone, x).tolist() == tree_models.probabilities(one, x).tolist()


def test_branches_of_few_rows_grow_without_a_job_for_each_level(spark, monkeypatch):
    x, y = rows()
    sample, borders = growing(spark, x, y)
    fits = [tree_growth.Fit("random_forest", {"trees": 5}, (0, 1, 2), 1, 3), tree_growth.Fit("decision_tree", {"splitter": "random"}, (0, 2)),
            tree_growth.Fit("bagging", {"member": "forest"}, (0, 1), 2, 3)]
    levels, level = [], tree_growth._level
    monkeypatch.setattr(tree_growth, "_level", lambda *args: levels.append(1) or level(*args))
    results = {}
    for few in (0, 60, 50_000):
        levels.clear()
        monkeypatch.setattr(tree_growth, "FEW_ROWS", few)
        monkeypatch.setattr(tree_growth, "BRANCH_ROWS", 2 * few)
        models = tree_growth.fit_all(sample, borders, fits)
        found = [tree_models.probabilities(m, x).tolist() for m in models], [sorted(m["value"]) for m in models]
        results[few] = len(levels), found, tree_growth.importances(sample, borders, [1], 3)[0]
    assert results[50_000][0] == 1 < results[60][0] < results[0][0]
    for few in (60, 50_000):
        assert results[few][1] == results[0][1]
        assert results[few][2] == pytest.approx(results[0][2])


def test_one_class_and_constant_columns(spark):
    x = np.full((10, 2), np.nan)
    fits = [tree_growth.Fit(model, params, (0, 1), -1) for model, params in (
        ("adaboost", {"variant": "SAMME", "rate": 1.0}), ("decision_tree", {"splitter": "random"}),
        ("gradient_boosting", {"loss": "logistic", "rate": 1.0}))]
    for fitted in tree_growth.fit_all(*growing(spark, x, np.ones(10)), fits):
        assert (tree_models.probabilities(fitted, x) > 0.5).all()


FEW = [("decision_tree", {"impurity": "gini", "splitter": "best"}), ("random_forest", {"trees": 5, "impurity": "gini"}),
       ("random_forest", {"trees": 20, "impurity": "gini"})]


def test_job_with_own_candidates_and_changed_parameters(spark, sf001, tmp_path):
    out = str(tmp_path / "job")
    run = E.run_churn_warning(spark, sf001, out, candidates=FEW)
    assert [r["rank"] for r in run["leaderboard"]] == [1, 2]
    assert {r["model"] for r in run["leaderboard"]} == {"decision_tree", "random_forest"}
    scored = E.read_csv(spark, f"{out}/scored", E.SCORED_SCHEMA)
    assert scored.count() == spark.read.parquet(f"{sf001}/subscriptions.parquet").count()
    assert scored.where("(prediction = 1) <> (probability > 0.5)").count() == 0
    assert E.run_churn_warning(spark, sf001, out, candidates=FEW) == run
    other = E.run_churn_warning(spark, sf001, out, n=2, candidates=FEW)
    assert other["inputs"] != run["inputs"]
    assert all(name[-1] in "12" for r in other["leaderboard"] for name in r["selected_features"])


def test_metrics_cover_every_account_when_fits_are_sampled(spark, monkeypatch):
    x, y = rows(600)
    table = spark.createDataFrame([(i, int(y[i]), *map(float, x[i])) for i in range(600)],
                                  "customer long, label int, a double, b double, c double")
    monkeypatch.setattr(E, "FIT_ROWS", 200)
    labelled = E._labelled_rows(table, ["a", "b", "c"], 3, 5)
    fitted = labelled.where("fitted")
    assert 100 < fitted.count() < 300
    scored = E._fold_scores(labelled, ["a", "b", "c"], 3, 3, 5, FEW)
    counts = {(r["candidate"], r["fold"], r["side"]): r["count"] for r in scored.groupBy("candidate", "fold", "side").count().collect()}
    assert counts == {(c, f, side): n for c in range(3) for f in range(3)
                      for side, n in (("test", labelled.where(f"fold = {f}").count()), ("train", fitted.where(f"fold <> {f}").count()),
                                       (None, labelled.where(f"not fitted and fold <> {f}").count()))}
    assert labelled.count() == 600


def test_grid_has_one_first_rank_per_family(spark, sf001):
    grid = E.grid_search(spark, sf001).collect()
    assert len(grid) == 30 and all(0 <= r["mean_balanced_accuracy"] <= 1 for r in grid)
    assert sorted(r["model"] for r in grid if r["model_rank"] == 1) == sorted({r["model"] for r in grid})


def test_loaded_models_score_as_saved(spark, sf001):
    found = E.model_save_reload(spark, sf001)
    assert found.count() == 5 * spark.read.parquet(f"{sf001}/subscriptions.parquet").count()
    assert found.where("probability_saved <> probability_loaded or prediction_saved <> prediction_loaded").count() == 0


def test_scores_of_cells_are_those_of_the_fitted_models(spark, monkeypatch):
    monkeypatch.setattr(tree_growth, "SAMPLES_AT_ONCE", 3)
    x, y = rows()
    sample, borders = growing(spark, x, y)
    fits = [tree_growth.Fit("random_forest", {"trees": 7}, (0, 1), 1, 3), tree_growth.Fit("random_forest", {"trees": 7}, (0, 1), 2, 3),
            tree_growth.Fit("decision_tree", {}, (2,)), tree_growth.Fit("bagging", {"member": "forest"}, (0, 1), 2, 3),
            tree_growth.Fit("adaboost", {"variant": "SAMME", "rate": 0.5}, (0, 2), 0)]
    stops = [[7, 2], [7, 2], [None], [None], [None]]
    bins = tree_models.to_bins(borders, x).astype(np.uint8)
    cells = sample.select(tree_growth.cell_of(fits)[1].alias("cell")).distinct()
    found = {(r["fit"], r["stop"], bytes(r["cell"])): r["probability"] for r in tree_growth.cell_scores(sample, borders, fits, stops, cells).collect()}
    assert len(found) == cells.count() * 7
    for i, (fit, model) in enumerate(zip(fits, tree_growth.fit_all(sample, borders, fits))):
        for stop, trees in enumerate(stops[i]):
            expected = tree_models.probabilities({**model, "roots": model["roots"][:trees]}, x)
            assert [found[i, stop, b.tobytes()] for b in bins] == pytest.approx(expected), fit


def test_small_boosted_fits_need_no_job_for_each_level(spark, monkeypatch):
    x, y = rows()
    sample, borders = growing(spark, x, y)
    fits = [tree_growth.Fit("gradient_boosting", {"loss": loss, "rate": 0.5}, (0, 1), fold) for loss in ("logistic", "exponential") for fold in (0, 1)]
    levels, total = [], tree_growth._Spread.total
    monkeypatch.setattr(tree_growth._Spread, "total", lambda *args: levels.append(1) or total(*args))
    within = [tree_models.probabilities(m, x).tolist() for m in tree_growth.fit_all(sample, borders, fits)]
    assert not levels
    monkeypatch.setattr(tree_growth, "FEW_ALIKE", 0)
    assert [tree_models.probabilities(m, x).tolist() for m in tree_growth.fit_all(sample, borders, fits)] == within
    assert levels
