"""The early-warning job: tune, compare, save and apply churn classifiers.

``run_churn_warning`` builds the churn features, splits the labelled accounts
80/20 (stratified, seeded), grid-searches the candidates with five stratified
folds of the training rows, validates each family's best candidate with twenty
stratified folds of all labelled accounts, refits it on the training rows and
saves it under its family name.  The top-ranked model is read back from storage
and scores every account.

All candidates and folds grow their trees together, level by level, as Spark
aggregates over the accounts (``operators.tree_growth``).  A model is fitted on at
most ``FIT_ROWS`` labelled accounts, a seeded sample where there are more, which bounds
the size of its trees.  The metrics of a fold cover every labelled account.  While candidates
are compared, no forest is kept: an account's score depends only on its binned features, so
the tasks that grow the trees score every combination that occurs.  Features are selected anew
within each fold.

The results of a step are kept under the job's folder, by parameters and input
files, so a stopped run resumes and changed tables are never answered from old results.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recurra.functions.numeric import two_decimals
from recurra.operators import churn_models as CM
from recurra.operators import metrics as M
from recurra.operators import tree_growth, tree_models
from recurra.operators.churn import lag_columns
from recurra.operators.splits import stratified_folds, stratified_split
from recurra.session import application_dir, checkpoint_root, cut_lineage
from recurra.sources import results as R
from recurra.sources.csv_io import read_csv, write_csv
from recurra.plans.usage_jobs import churn_features

AS_OF = "2025-01-01"
VERSION = "4"
FIT_ROWS = 50_000
ALL_ROWS = -1  # in place of the fold held out: fit on every row

SCORED_SCHEMA = T.StructType([
    T.StructField("customer", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("label", T.IntegerType()), T.StructField("split", T.StringType()),
    T.StructField("prediction", T.IntegerType()), T.StructField("probability", T.DoubleType())])

LEADERBOARD_SCHEMA = T.StructType([
    T.StructField("rank", T.IntegerType()), T.StructField("model", T.StringType()),
    T.StructField("best_params", T.MapType(T.StringType(), T.StringType())),
    *[T.StructField(f"{s}_{m}", T.DoubleType())
      for m in ("balanced_accuracy", "average_precision", "roc_auc", "recall")
      for s in ("test", "train")],
    T.StructField("fold_scores", T.MapType(T.StringType(), T.ArrayType(T.DoubleType()))),
    T.StructField("holdout_accuracy", T.DoubleType()),
    *[T.StructField(f"{m}_{c}", T.DoubleType())
      for c in (0, 1) for m in ("precision", "recall", "f1")],
    T.StructField("selected_features", T.ArrayType(T.StringType())),
    T.StructField("model_path", T.StringType())])

GRID_SCHEMA = "model string, params string, mean_balanced_accuracy double, model_rank int"
CV_COLUMNS = ["model", "test_balanced_accuracy", "train_balanced_accuracy",
              "test_average_precision", "train_average_precision", "test_roc_auc",
              "train_roc_auc", "test_recall", "train_recall"]


METRICS = ("balanced_accuracy", "average_precision", "roc_auc", "recall")
_ONE_AT_A_TIME = threading.RLock()


# ------------------------------------------------------------------ fits

def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _labelled_rows(labelled: DataFrame, features: list[str], folds: int, seed: int) -> DataFrame:
    """Every labelled account with its fold and feature array, and whether it is ``fitted``:
    all are, or a seeded sample of about ``FIT_ROWS`` where there are more."""
    fitted = F.pmod(F.xxhash64(F.lit(seed + 1), "customer"), F.lit(max(labelled.count(), 1))) < FIT_ROWS
    x = F.array(*[F.col(c).cast("double") for c in features])
    rows = labelled.select("customer", F.col("label").cast("int").alias("label"), x.alias("x"), fitted.alias("fitted"))
    if folds == 1:
        return cut_lineage(rows.withColumn("fold", F.lit(0)))
    return cut_lineage(stratified_folds(rows, "customer", "label", folds, seed))


def _most_important(importance: np.ndarray, features: list[str], most: int) -> tuple[int, ...]:
    """Features with at least the mean importance, and among the ``most`` largest."""
    order = sorted(range(len(features)), key=lambda i: (-importance[i], features[i]))[:most]
    return tuple([i for i in order if importance[i] >= 1 / len(features)] or order[:1])


def _selected(sample: DataFrame, borders: dict, held_out: list[int], features: list[str], most: int, seed: int
              ) -> dict[int, tuple[int, ...]]:
    """The most important features for each fold held out."""
    found = tree_growth.importances(sample, borders, held_out, seed)
    return {fold: _most_important(importance, features, most) for fold, importance in zip(held_out, found)}


def _fold_scores(rows: DataFrame, features: list[str], most: int, folds: int, seed: int,
                 candidates: list[tuple[str, dict]]) -> DataFrame:
    """Every candidate's scores for each fold held out, fitted on the other folds.

    ``side`` is ``test`` for the fold held out, ``train`` for the rows fitted on, and null
    for other rows.  Forests that differ only in their number of trees are the first
    trees of one forest.
    """
    borders = tree_growth.bin_borders(rows.where("fitted"), len(features))
    every = tree_growth.binned(rows, borders)
    sample = every.where("fitted")
    kept = _selected(sample, borders, list(range(folds)), features, most, seed)
    together: dict[str, list[int]] = {}
    for number, (model, params) in enumerate(candidates):
        alike = CM.params_text({k: v for k, v in params.items() if k != "trees" or model != "random_forest"})
        together.setdefault(f"{model} {alike}", []).append(number)
    fits, stops, names = [], [], []
    for numbers in together.values():
        model, params = max((candidates[i] for i in numbers), key=lambda c: c[1].get("trees", 0))
        for fold in range(folds):
            names += [(len(fits), stop, i, fold) for stop, i in enumerate(numbers)]
            fits.append(tree_growth.Fit(model, params, kept[fold], fold, seed))
            stops.append([candidates[i][1].get("trees") for i in numbers])
    _, cell = tree_growth.cell_of(fits)
    rows = cut_lineage(every.select(cell.alias("cell"), "label", F.col("fold").alias("own"), "fitted"))
    scores = tree_growth.cell_scores(sample, borders, fits, stops, cut_lineage(rows.select("cell").distinct()))
    names = rows.sparkSession.createDataFrame(names, "fit int, stop int, candidate int, fold int")
    scores = cut_lineage(scores.join(F.broadcast(names), ["fit", "stop"]).groupBy("cell")
                         .agg(F.collect_list(F.struct("candidate", "fold", "probability")).alias("scores")))
    side = F.when(F.col("own") == F.col("fold"), "test").when(F.col("fitted"), "train")
    return (rows.join(scores, "cell").select("label", "own", "fitted", F.inline("scores"))
            .select("candidate", "fold", side.alias("side"), "label", (F.col("probability") > 0.5).cast("int").alias("prediction"),
                    "probability"))


def grid_search_rows(train: DataFrame, features: list[str], max_features: int, folds: int = 5, seed: int = 42,
                     candidates: list[tuple[str, dict]] | None = None) -> list[dict]:
    """Mean balanced accuracy over the folds of every candidate, ranked within its family."""
    candidates = candidates or CM.candidate_grid()
    scored = _fold_scores(_labelled_rows(train, features, folds, seed), features, max_features, folds, seed, candidates)
    means = dict(M.balanced_accuracy(scored.where("side = 'test'"), by=("candidate", "fold"))
                 .groupBy("candidate").agg(F.avg("balanced_accuracy")).collect())
    rows = [{"model": model, "params": CM.params_text(params), "param_map": params,
             "mean_balanced_accuracy": means.get(i)} for i, (model, params) in enumerate(candidates)]
    for model in {r["model"] for r in rows}:
        mine = sorted((r for r in rows if r["model"] == model),
                      key=lambda r: (-(r["mean_balanced_accuracy"] or -1.0), r["params"]))
        for i, r in enumerate(mine, start=1):
            r["model_rank"] = i
    return rows


def cross_validation_rows(labelled: DataFrame, features: list[str], max_features: int, best: dict[str, dict],
                          folds: int = 20, seed: int = 42) -> list[dict]:
    """Train and test means of four metrics over the folds, for each family's tuned candidate."""
    models, by = sorted(best), ("candidate", "fold", "side")
    scored = _fold_scores(_labelled_rows(labelled, features, folds, seed), features, max_features, folds, seed,
                          [(m, best[m]) for m in models]).where("side is not null")
    classes = M.balanced_accuracy(scored, by=by).withColumnRenamed("recall_1", "recall")
    ranks = M.ranking_metrics(scored.withColumnRenamed("probability", "score"), by=by)
    found = {(r["candidate"], r["side"], r["fold"]): r for r in classes.join(ranks, list(by), "left").collect()}
    rows = []
    for i, model in enumerate(models):
        row = {"model": model, "fold_scores": {}}
        for side in ("test", "train"):
            for metric in METRICS:
                values = [found[i, side, f][metric] if (i, side, f) in found else None for f in range(folds)]
                known = [v for v in values if v is not None]
                row[f"{side}_{metric}"] = sum(known) / len(known) if known else None
                row["fold_scores"][f"{side}_{metric}"] = values
        rows.append(row)
    return rows


def fit_models(train: DataFrame, features: list[str], max_features: int, best: dict[str, dict], seed: int = 42
               ) -> DataFrame:
    """One fitted model per family: ``model``, names of its ``selected`` features, and the model as ``fitted`` bytes."""
    rows = _labelled_rows(train, features, 1, seed).where("fitted")
    borders = tree_growth.bin_borders(rows, len(features))
    sample = tree_growth.binned(rows, borders)
    kept = _selected(sample, borders, [ALL_ROWS], features, max_features, seed)[ALL_ROWS]
    models = sorted(best)
    fitted = tree_growth.fit_all(sample, borders, [tree_growth.Fit(m, best[m], kept, ALL_ROWS, seed) for m in models])
    names = [features[i] for i in kept]
    return train.sparkSession.createDataFrame([(m, names, bytearray(tree_models.to_bytes(f))) for m, f in zip(models, fitted)],
                                              "model string, selected array<string>, fitted binary")


def score_accounts(table: DataFrame, fitted: bytes, features: list[str], keep: list[str]) -> DataFrame:
    """``prediction`` (1 when the probability exceeds 0.5) and ``probability`` of leaving for every row."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = tree_models.from_bytes(fitted)
        for batch in batches:
            if batch.num_rows:
                p = tree_models.probabilities(model, _matrix(batch.column(batch.num_columns - 1)))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array((p > 0.5).astype(np.int32)), pa.array(p)],
                                                 [*keep, "prediction", "probability"])

    rows = table.select(*keep, F.array(*[F.col(c).cast("double") for c in features]).alias("_x"))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("prediction", T.IntegerType()),
                           T.StructField("probability", T.DoubleType())])
    return rows.mapInArrow(score, schema)


def load_model(spark: SparkSession, path: str) -> bytes:
    """A saved model, as ``score_accounts`` takes it."""
    return bytes(spark.read.parquet(path).first()["fitted"])


# ------------------------------------------------------------------ the job

class _Job:
    """One set of parameters and input files, with the steps finished so far."""

    def __init__(self, spark: SparkSession, root: str, out_dir: str | None = None, as_of: str = AS_OF, n: int = 4,
                 a: int | None = None, seed: int = 42, candidates: list[tuple[str, dict]] | None = None) -> None:
        self.spark, self.n, self.a, self.seed = spark, n, n if a is None else a, seed
        self.candidates, self.features = candidates or CM.candidate_grid(), lag_columns(n)
        self.inputs = [as_of, n, self.a, seed, VERSION, [[m, CM.params_text(p)] for m, p in self.candidates],
                       R.fingerprint(spark, root, ("subscriptions", "usage_months"))]
        key = R.run_key(root, *self.inputs)
        self.base = (out_dir or f"{application_dir(spark)}/recurra-churn-{key}").rstrip("/")
        self.parts = f"{self.base}/parts/{key}"
        self.step("features", lambda: self._write_features(root, as_of))
        self.table = spark.read.parquet(f"{self.parts}/features")

    def step(self, name: str, compute: Callable):
        """The result of a step, from its file if the step is finished."""
        found = R.get_json(self.spark, f"{self.parts}/{name}.json")
        if found is None:
            found = compute()
            R.put_json(self.spark, f"{self.parts}/{name}.json", found)
        return found

    def _write_features(self, root: str, as_of: str) -> bool:
        table = cut_lineage(churn_features(self.spark, root, as_of, self.n))
        split = stratified_split(table.where("label is not null").select("customer", "label"), "customer", "label", self.seed)
        table.join(split.select("customer", "split"), "customer", "left").write.mode("overwrite").parquet(f"{self.parts}/features")
        return True

    def grid(self) -> list[dict]:
        return self.step("grid", lambda: grid_search_rows(
            self.table.where("split = 'train'"), self.features, self.a, 5, self.seed, self.candidates))

    def best(self) -> dict[str, dict]:
        return {r["model"]: r["param_map"] for r in self.grid() if r["model_rank"] == 1}

    def validation(self) -> list[dict]:
        return self.step("validation", lambda: cross_validation_rows(
            self.table.where("label is not null"), self.features, self.a, self.best(), 20, self.seed))

    def models(self) -> DataFrame:
        return fit_models(self.table.where("split = 'train'"), self.features, self.a, self.best(), self.seed)


def run_churn_warning(spark: SparkSession, root: str, out_dir: str | None = None, as_of: str = AS_OF, n: int = 4,
                      a: int | None = None, seed: int = 42, candidates: list[tuple[str, dict]] | None = None) -> dict:
    """Run the early-warning job, or read a finished run of the same inputs back.

    ``candidates`` are (family, parameters) pairs to tune instead of the built-in grid.
    Returns the folder, the name of the best model and the leaderboard rows.
    """
    with _ONE_AT_A_TIME:
        job = _Job(spark, root, out_dir, as_of, n, a, seed, candidates)
        finished = R.get_json(spark, f"{job.base}/_run.json")
        if finished is None or finished["inputs"] != job.inputs:
            finished = _finish(job)
            R.put_json(spark, f"{job.base}/_run.json", finished)
        return finished


def _rounded(value: float | None) -> float:
    return -1.0 if value is None else round(value, 2)


def _finish(job: _Job) -> dict:
    """Validate, save, rank and apply the tuned models, and write the job's tables."""
    spark, best, board = job.spark, job.best(), []
    validation = {r["model"]: r for r in job.validation()}
    models = job.models()
    for model, selected in models.select("model", "selected").collect():
        path = f"{job.base}/models/{model}"
        models.where(F.col("model") == model).coalesce(1).write.mode("overwrite").parquet(path)
        held_out = score_accounts(job.table.where("split = 'test'"), load_model(spark, path), job.features, ["label"])
        row = {**validation[model], "best_params": {k: str(v) for k, v in best[model].items()},
               "selected_features": selected, "model_path": path}
        for r in M.class_report(held_out).collect():
            row["holdout_accuracy"] = r["accuracy"]
            row |= {f"{name}_{r['label']}": r[f"{name}_score"] for name in ("precision", "recall", "f1")}
        board.append(row)
    board.sort(key=lambda r: (-_rounded(r["test_recall"]), -_rounded(r["test_roc_auc"]), r["model"]))
    board = [{**r, "rank": i} for i, r in enumerate(board, start=1)]
    scored = score_accounts(job.table, load_model(spark, board[0]["model_path"]), job.features,
                            ["customer", "status", "label", "split"])
    write_csv(scored.select(*[F.col(f.name).cast(f.dataType) for f in SCORED_SCHEMA.fields]), f"{job.base}/scored")
    frame = leaderboard_frame(spark, board)
    write_csv(frame, f"{job.base}/leaderboard")
    write_csv(display_leaderboard(frame), f"{job.base}/leaderboard_display")
    return {"base": job.base, "features": f"{job.parts}/features", "best_model": board[0]["model"],
            "leaderboard": board, "inputs": job.inputs}


def display_leaderboard(frame: DataFrame) -> DataFrame:
    """The leaderboard for people: every metric as text with two decimals."""
    return frame.select(*[two_decimals(f.name).alias(f.name)
                          if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
                          for f in frame.schema.fields])


def leaderboard_frame(spark: SparkSession, board: list[dict]) -> DataFrame:
    rows = [tuple(r.get(f.name) for f in LEADERBOARD_SCHEMA.fields) for r in board]
    return spark.createDataFrame(rows, LEADERBOARD_SCHEMA)


# ------------------------------------------------------------------ queries

def _train_test(spark: SparkSession, root: str, seed: int = 42):
    table = churn_features(spark, root).where(F.col("label").isNotNull())
    split = stratified_split(table.select("customer", "label"), "customer", "label", seed)
    data = cut_lineage(table.join(split.select("customer", "split"), "customer"))
    return data.where(F.col("split") == "train"), data.where(F.col("split") == "test")


def fit_on_all_rows(train: DataFrame, features: list[str], max_features: int, model: str, params: dict, seed: int = 42) -> bytes:
    """A classifier fitted on the selected features of every row, as ``score_accounts`` takes it."""
    rows = _labelled_rows(train, features, 1, seed)
    borders = tree_growth.bin_borders(rows, len(features))
    sample = tree_growth.binned(rows, borders)
    kept = _selected(sample, borders, [ALL_ROWS], features, max_features, seed)[ALL_ROWS]
    fitted, = tree_growth.fit_all(sample, borders, [tree_growth.Fit(model, params, kept, ALL_ROWS, seed)])
    return tree_models.to_bytes(fitted)


def _single_model(spark: SparkSession, root: str, model: str, params: dict) -> DataFrame:
    checkpoint_root(spark)
    train, test = _train_test(spark, root)
    features = lag_columns(4)
    return score_accounts(test, fit_on_all_rows(train, features, 4, model, params), features, ["customer", "label"])


def random_forest_churn(spark: SparkSession, root: str) -> DataFrame:
    """Random forest (100 trees, gini) scored on the test split."""
    return _single_model(spark, root, "random_forest", {"trees": 100, "impurity": "gini"})


def gradient_boosting_churn(spark: SparkSession, root: str) -> DataFrame:
    """Gradient-boosted trees with logistic loss scored on the test split."""
    return _single_model(spark, root, "gradient_boosting", {"loss": "logistic", "rate": 0.1})


def exponential_boosting_churn(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees with exponential loss scored on the test split."""
    return _single_model(spark, root, "gradient_boosting", {"loss": "exponential", "rate": 0.1})


def adaboost_churn(spark: SparkSession, root: str) -> DataFrame:
    """AdaBoost (SAMME, rate 1) of 50 stumps scored on the test split."""
    return _single_model(spark, root, "adaboost", {"rate": 1.0, "variant": "SAMME"})


def decision_tree_churn(spark: SparkSession, root: str) -> DataFrame:
    """One decision tree (gini, best splits) scored on the test split."""
    return _single_model(spark, root, "decision_tree", {"impurity": "gini", "splitter": "best"})


def bagging_churn(spark: SparkSession, root: str) -> DataFrame:
    """Ten bagged decision trees scored on the test split."""
    return _single_model(spark, root, "bagging", {"member": "tree"})


def feature_selection(spark: SparkSession, root: str, a: int = 4) -> DataFrame:
    """Importance of every lag feature and whether the selector keeps it."""
    checkpoint_root(spark)
    train, _ = _train_test(spark, root)
    features = lag_columns(4)
    rows = _labelled_rows(train, features, 1, 42)
    borders = tree_growth.bin_borders(rows, len(features))
    importance, = tree_growth.importances(tree_growth.binned(rows, borders), borders, [ALL_ROWS], 42)
    kept = _most_important(importance, features, a)
    return spark.createDataFrame([(name, float(importance[i]), i in kept) for i, name in enumerate(features)],
                                 "feature string, importance double, selected boolean")


def grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Mean five-fold balanced accuracy of the 30 candidates."""
    with _ONE_AT_A_TIME:
        grid = _Job(spark, root).grid()
    return spark.createDataFrame([(r["model"], r["params"], r["mean_balanced_accuracy"], r["model_rank"])
                                  for r in grid], GRID_SCHEMA)


def cross_validation(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-fold train and test means of four metrics per tuned family."""
    with _ONE_AT_A_TIME:
        rows = _Job(spark, root).validation()
    schema = "model string, " + ", ".join(f"{c} double" for c in CV_COLUMNS[1:])
    return spark.createDataFrame([tuple(r[c] for c in CV_COLUMNS) for r in rows], schema)


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """One ranked row per tuned family, as written by the job."""
    return read_csv(spark, f"{run_churn_warning(spark, root)['base']}/leaderboard", LEADERBOARD_SCHEMA)


def churn_warning_run(spark: SparkSession, root: str) -> DataFrame:
    """Every account scored by the best model, as written by the job."""
    return read_csv(spark, f"{run_churn_warning(spark, root)['base']}/scored", SCORED_SCHEMA)


def early_warning_scores(spark: SparkSession, root: str, model_name: str | None = None) -> DataFrame:
    """Score every account with a saved model: the top-ranked one, or the family named by ``model_name``."""
    run = run_churn_warning(spark, root)
    paths = {r["model"]: r["model_path"] for r in run["leaderboard"]}
    fitted = load_model(spark, paths[model_name or run["best_model"]])
    return score_accounts(churn_features(spark, root), fitted, lag_columns(4), ["customer"])


def churn_driver_values(spark: SparkSession, root: str) -> DataFrame:
    """Every scored account with its value of each feature that the best model uses."""
    run = run_churn_warning(spark, root)
    names = run["leaderboard"][0]["selected_features"]
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in names]))
    table = spark.read.parquet(run["features"]).select("customer", values.alias("v"))
    scored = read_csv(spark, f"{run['base']}/scored", SCORED_SCHEMA)
    return scored.join(table, "customer").select("customer", "status", "v.feature", "v.value", "prediction", "probability")


def at_risk_list(spark: SparkSession, root: str) -> DataFrame:
    """Accounts the best model predicts will leave, whatever their status, with the features it uses."""
    run = run_churn_warning(spark, root)
    table = spark.read.parquet(run["features"]).select("customer", *run["leaderboard"][0]["selected_features"])
    scored = read_csv(spark, f"{run['base']}/scored", SCORED_SCHEMA)
    return scored.where("prediction = 1").drop("prediction").join(table, "customer")


def churn_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Features used by the top-ranked model, one row per feature."""
    return (model_leaderboard(spark, root).where("rank = 1")
            .select("model", F.posexplode("selected_features").alias("position", "feature"))
            .withColumn("position", F.col("position") + 1))


def model_save_reload(spark: SparkSession, root: str) -> DataFrame:
    """Score every account with each tuned model before saving it and after loading it in a new session."""
    with _ONE_AT_A_TIME:
        job = _Job(spark, root)
        models, other, out = job.models(), spark.newSession(), None
        for model in sorted(job.best()):
            one, path = models.where(F.col("model") == model), f"{job.parts}/reload/{model}"
            one.write.mode("overwrite").parquet(path)
            saved = score_accounts(job.table, bytes(one.first()["fitted"]), job.features, ["customer"])
            loaded = score_accounts(job.table, load_model(other, path), job.features, ["customer"])
            both = saved.toDF("customer", "prediction_saved", "probability_saved").join(
                loaded.toDF("customer", "prediction_loaded", "probability_loaded"), "customer")
            both = both.select(F.lit(model).alias("model"), "customer", "prediction_saved", "prediction_loaded",
                               "probability_saved", "probability_loaded")
            out = both if out is None else out.unionByName(both)
    return out


def scored_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The scored accounts as read back from CSV, once the leaderboard has come back unchanged too."""
    run = run_churn_warning(spark, root)
    written = leaderboard_frame(spark, run["leaderboard"]).orderBy("rank").collect()
    if read_csv(spark, f"{run['base']}/leaderboard", LEADERBOARD_SCHEMA).orderBy("rank").collect() != written:
        raise ValueError("the leaderboard read back differs from the one written")
    return read_csv(spark, f"{run['base']}/scored", SCORED_SCHEMA)
