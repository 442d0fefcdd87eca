"""Feature, sampling and model queries over keyed gold, each a function of a data folder.

Training runs once per input snapshot: the tuned model, its grid scores and
its test predictions are published under the shared folder, keyed by a
fingerprint of the input files, and later queries on the same snapshot load
them instead of training again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.operators import boosting, classifier, features as fe, metrics, sampling
from lakeforge.operators.boosting import EVAL, BoostConfig
from lakeforge.plans import layers
from lakeforge.session import cut_lineage, work_path
from lakeforge.sources.tables import current_version, publish, read_published, snapshot_fingerprint
from lakeforge.spec import (FEATURES, GRID_LEARNING_RATES, GRID_MAX_LEAVES, GRID_ROUNDS, LABEL,
                            MIN_SAMPLES_LEAF, N_FOLDS)


def _gold_values(spark: SparkSession, root: str) -> DataFrame:
    gold = layers.gold(spark, root)
    return fe.long_values(gold, list(FEATURES), [F.col(f) for f in FEATURES])


def class_index(spark: SparkSession, root: str) -> DataFrame:
    """Gold labels numbered in ascending byte order, with row counts."""
    return fe.class_index(layers.gold(spark, root))


def balanced_class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Per-class weights n / (K n_c) over gold."""
    return fe.balanced_class_weights(layers.gold(spark, root))


def polynomial_features(spark: SparkSession, root: str) -> DataFrame:
    """The 44 degree-one and degree-two terms of every keyed gold row."""
    return fe.polynomial_features(layers.gold_keyed(spark, root))


def standard_scaler_fit(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population deviation of each expanded term over keyed gold."""
    terms = fe.polynomial_features(layers.gold_keyed(spark, root))
    return fe.scaler_fit(terms, classifier.N_TERMS)


def scaled_features(spark: SparkSession, root: str) -> DataFrame:
    """Every keyed gold row's expanded terms, standardised."""
    terms = cut_lineage(fe.polynomial_features(layers.gold_keyed(spark, root)))
    return fe.scale_terms(terms, fe.scaler_fit(terms, classifier.N_TERMS))


def quantile_bin_edges(spark: SparkSession, root: str) -> DataFrame:
    """Exact bin edges (up to 255 bins) of each gold feature."""
    return fe.quantile_edges(_gold_values(spark, root))


def approx_quantile_bin_edges(spark: SparkSession, root: str) -> DataFrame:
    """Bin edges of each gold feature from bounded-memory quantile sketches."""
    return fe.approx_quantile_edges(_gold_values(spark, root))


def _gold_once(spark: SparkSession, root: str) -> DataFrame:
    """Keyed gold built once and checkpointed, for queries that read it several times
    (gold is a small projection of the raw documents, which are parsed only here)."""
    return cut_lineage(layers.gold_keyed(spark, root))


def _feature_edges(keyed: DataFrame) -> dict[str, list[float]]:
    """Exact bin edges per gold feature: at most 254 per feature, collected once."""
    edges = fe.quantile_edges(fe.long_values(keyed, list(FEATURES),
                                             [F.col(f) for f in FEATURES]))
    return {r.feature: list(r.edges) for r in edges.collect()}


def _binned_gold(spark: SparkSession, root: str, keyed: DataFrame | None = None,
                 by_feature: dict[str, list[float]] | None = None) -> DataFrame:
    keyed = keyed if keyed is not None else _gold_once(spark, root)
    by_feature = by_feature if by_feature is not None else _feature_edges(keyed)
    binned = fe.bucketize(keyed.select("row_id", LABEL, *FEATURES), by_feature)
    return binned.select("row_id", LABEL, F.array(*[F.col(f"{f}_bin") for f in FEATURES])
                         .alias("bins"))


def bin_features(spark: SparkSession, root: str) -> DataFrame:
    """Each keyed gold row's bin numbers under the exact bin edges."""
    return _binned_gold(spark, root).select("row_id", "bins")


def _class_bin_histograms(spark: SparkSession, root: str, keyed: DataFrame | None = None,
                          by_feature: dict[str, list[float]] | None = None) -> DataFrame:
    keyed = keyed if keyed is not None else _gold_once(spark, root)
    binned = _binned_gold(spark, root, keyed, by_feature)
    weights = fe.balanced_class_weights(keyed).select(
        F.col("label").alias(LABEL), "weight")
    long = binned.join(F.broadcast(weights), LABEL).select(
        F.col(LABEL).alias("label"), "weight", F.posexplode("bins").alias("_i", "bin"))
    names = F.array(*[F.lit(f) for f in FEATURES])
    return (long.groupBy("label", "_i", "bin")
                .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("weight").alias("weight_sum"))
                .select("label", names[F.col("_i")].alias("feature"), "_i", "bin", "n_rows",
                        "weight_sum"))


def class_bin_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Rows and class-weight sums per label, feature and bin."""
    return _class_bin_histograms(spark, root).drop("_i")


def first_round_stumps(spark: SparkSession, root: str,
                       learning_rate: float = 0.1) -> DataFrame:
    """The first boosting round as one two-leaf tree per class, from the histograms.

    With every score at log(1/K), p = 1/K for all rows, so a class's gradient
    and hessian sums per (feature, bin) follow from the per-label weight sums:
    G_k = p W - W_k and H_k = p (1 - p) W.
    """
    keyed = _gold_once(spark, root)
    by_feature = _feature_edges(keyed)
    hist = cut_lineage(_class_bin_histograms(spark, root, keyed, by_feature))
    classes = hist.select("label").distinct().withColumnRenamed("label", "cls")
    K = F.count(F.lit(1)).over(Window.partitionBy())
    classes = classes.withColumn("p", 1.0 / K)
    per_bin = hist.groupBy("feature", "_i", "bin").agg(
        F.sum("weight_sum").alias("W"), F.sum("n_rows").alias("N"))
    own = hist.select(F.col("label").alias("cls"), "_i", "bin", F.col("weight_sum").alias("Wk"))
    grid = (per_bin.crossJoin(F.broadcast(classes))
                   .join(own, ["cls", "_i", "bin"], "left")
                   .withColumn("G", F.col("p") * F.col("W") - F.coalesce("Wk", F.lit(0.0)))
                   .withColumn("H", F.col("p") * (1 - F.col("p")) * F.col("W")))
    w = Window.partitionBy("cls", "_i").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    wt = Window.partitionBy("cls", "_i")
    cum = grid.select("cls", "feature", "_i", "bin",
                      F.sum("G").over(w).alias("GL"), F.sum("H").over(w).alias("HL"),
                      F.sum("N").over(w).alias("NL"), F.sum("G").over(wt).alias("GT"),
                      F.sum("H").over(wt).alias("HT"), F.sum("N").over(wt).alias("NT"))
    gr, hr, nr = F.col("GT") - F.col("GL"), F.col("HT") - F.col("HL"), F.col("NT") - F.col("NL")
    ok = (F.col("NL") >= MIN_SAMPLES_LEAF) & (nr >= MIN_SAMPLES_LEAF) & (F.col("HL") > 0) & (hr > 0)
    gain = F.col("GL") ** 2 / F.col("HL") + gr ** 2 / hr - F.col("GT") ** 2 / F.col("HT")
    cand = cum.where(ok).select("cls", "feature", "_i", "bin", gain.alias("gain"),
                                (-learning_rate * F.col("GL") / F.col("HL")).alias("lv"),
                                (-learning_rate * gr / hr).alias("rv"))
    best = cand.groupBy("cls").agg(F.max_by(
        F.struct("feature", "_i", "bin", "gain", "lv", "rv"),
        F.struct(F.round("gain", 9), -F.col("_i"), -F.col("bin"))).alias("s"))
    edges = spark.createDataFrame(list(by_feature.items()), "_f string, edges array<double>")
    out = (classes.select("cls").join(best, "cls", "left")
                  .join(F.broadcast(edges), F.col("s.feature") == F.col("_f"), "left"))
    return out.select(F.col("cls").alias("label"), F.col("s.feature").alias("feature"),
                      F.element_at("edges", F.col("s.bin") + 1).alias("threshold"),
                      F.col("s.gain").alias("gain"), F.col("s.lv").alias("left_value"),
                      F.col("s.rv").alias("right_value"))


def split_quotas(spark: SparkSession, root: str) -> DataFrame:
    """Test rows per class for the stratified 30% holdout."""
    quotas = sampling.split_quotas(layers.gold(spark, root), LABEL)
    return quotas.select(F.col(LABEL).alias("label"), "n_rows", "n_test", "n_train")


def _split(spark: SparkSession, root: str) -> DataFrame:
    keyed = _gold_once(spark, root).select("row_id", LABEL)
    return sampling.stratified_split(keyed, LABEL, "row_id")


def stratified_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Keyed gold rows marked test (30% per class, seed 42) or training."""
    return _split(spark, root).select("row_id", F.col(LABEL).alias("label"), "is_test")


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    """Keyed gold rows assigned to five stratified folds."""
    keyed = _gold_once(spark, root).select("row_id", LABEL)
    return sampling.stratified_folds(keyed, LABEL, "row_id").select(
        "row_id", F.col(LABEL).alias("label"), "fold")


def fold_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per class and fold under the five-fold assignment."""
    return sampling.fold_class_counts(layers.gold(spark, root), LABEL)


# --- training -----------------------------------------------------------------------------

@dataclass
class Training:
    """What a tuning run produces for one input snapshot."""

    model: classifier.TypeModel
    grid: DataFrame          # grid_search_scores rows
    test: DataFrame          # row_id, label, prediction of the tuned model on the test split
    model_path: str


GRID_SCHEMA = ("learning_rate double, max_leaves int, rounds int, fold_accuracy array<double>, "
               "mean_accuracy double, is_best boolean")
FINAL_FS = N_FOLDS


def _candidates() -> list[tuple[float, int, int]]:
    """Candidates enumerated by learning_rate, then rounds, then max_leaves."""
    return [(lr, leaves, rounds) for lr in GRID_LEARNING_RATES for rounds in GRID_ROUNDS
            for leaves in GRID_MAX_LEAVES]


def train_on(keyed: DataFrame, key: str = "row_id") -> dict[str, object]:
    """Tune and refit the classifier on keyed gold rows (``key`` plus gold columns).

    One multiplexed boosting run: 5 fold fits and the refit on all training
    rows, each with the four (learning rate, leaves) configs, scored at 100
    and 200 rounds.  Returns the model, grid scores and test predictions.
    """
    spark = keyed.sparkSession
    keyed = cut_lineage(keyed.withColumnRenamed(key, "row_id"))
    classes = classifier.class_list(keyed)
    split = cut_lineage(sampling.stratified_split(keyed.select("row_id", LABEL), LABEL, "row_id"))
    fitsets = classifier.fold_fitsets(keyed, split, k=N_FOLDS)
    rows, edges, early = classifier.prepare_fit_rows(keyed, fitsets, classes)
    configs = [BoostConfig(lr, leaves, max(GRID_ROUNDS)) for lr in GRID_LEARNING_RATES
               for leaves in GRID_MAX_LEAVES]
    cfg_index = {(c.learning_rate, c.max_leaves): i for i, c in enumerate(configs)}
    fit = boosting.fit_boosted_trees(rows, classes, edges, configs, classifier.N_TERMS,
                                     early_stopping=early, score_rounds=GRID_ROUNDS)
    state = fit.state
    # Fold accuracy of every candidate, at its round count, on its held-out fold.
    pred_cols = [F.avg((F.col(f"pred_r{r}_c{c}") == F.col("y")).cast("double")).alias(
        f"acc_r{r}_c{c}") for r in GRID_ROUNDS for c in range(len(configs))]
    acc = {row.fs: row for row in state.where((F.col("role") == EVAL) & (F.col("fs") < N_FOLDS))
           .groupBy("fs").agg(*pred_cols).collect()}
    grid_rows, best = [], None
    for lr, leaves, rounds in _candidates():
        c = cfg_index[(lr, leaves)]
        folds = [float(acc[f][f"acc_r{rounds}_c{c}"]) for f in range(N_FOLDS)]
        mean = sum(folds) / len(folds)
        grid_rows.append([lr, leaves, rounds, folds, mean, False])
        if best is None or mean > best[4] + 1e-12:
            best = grid_rows[-1]
    best[5] = True
    lr, leaves, rounds = best[0], best[1], best[2]
    c_best = cfg_index[(lr, leaves)]
    ens = fit.models[(FINAL_FS, c_best)]
    train_terms = fe.polynomial_features(
        keyed.join(split.where(~F.col("is_test")).select("row_id"), "row_id"))
    scaler = [(r["mean"], r["scale"]) for r in
              fe.scaler_fit(train_terms, classifier.N_TERMS).orderBy("position").collect()]
    names = F.array(*[F.lit(c) for c in classes])
    final_rows = state.where((F.col("fs") == FINAL_FS) & (F.col("role") == EVAL))

    def predictions(r: int, c: int) -> DataFrame:
        return final_rows.select(F.col("rid").alias("row_id"), names[F.col("y")].alias("label"),
                                 names[F.col(f"pred_r{r}_c{c}")].alias("prediction"))

    return {"model": classifier.model_from_fit(ens, min(rounds, len(ens.trees)), scaler),
            "grid": spark.createDataFrame(grid_rows, GRID_SCHEMA),
            "test": predictions(rounds, c_best)}


#: Models fitted in this process, by the path and version they were saved under.
_fitted: dict[tuple[str, str], classifier.TypeModel] = {}


def trained(spark: SparkSession, root: str, retrain: bool = False) -> Training:
    """The tuned classifier for this input snapshot, training it if needed."""
    fp = snapshot_fingerprint(spark, root, ("raw_lines",), "type-classifier-v4")
    base = work_path(spark, "models", fp)
    paths = {name: f"{base}/{name}" for name in ("model", "grid", "test")}
    if retrain or current_version(spark, paths["model"]) is None:
        run = train_on(layers.gold_keyed(spark, root))
        for name in ("grid", "test"):
            publish(run[name], paths[name])
        classifier.save_model(spark, run["model"], paths["model"])
        _fitted[paths["model"], current_version(spark, paths["model"])] = run["model"]
    return Training(model=classifier.load_model(spark, paths["model"]),
                    grid=read_published(spark, paths["grid"]),
                    test=read_published(spark, paths["test"]), model_path=paths["model"])


def train_type_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Tune, refit, save and evaluate the classifier; per-class report on the test split.

    The saved model lives under the shared folder; the report (with the
    tuning scores beside it) is published next to the model.
    """
    run = trained(spark, root)
    base = run.model_path.rsplit("/", 1)[0]
    report = metrics.classification_report(run.test)
    publish(report, base + "/report")
    best = run.grid.where(F.col("is_best")).select("learning_rate", "max_leaves", "rounds")
    publish(best.crossJoin(metrics.holdout_accuracy(run.test)), base + "/summary")
    return report


def grid_search_scores(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated accuracy of the eight tuning candidates, best one marked."""
    return trained(spark, root).grid


def holdout_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the tuned model on the test split, with the majority baseline."""
    return metrics.holdout_accuracy(trained(spark, root).test)


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """True versus predicted class on the test split."""
    return metrics.confusion(trained(spark, root).test)


def baseline_classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Report of predicting the class with the most training rows for every test row."""
    quotas = sampling.split_quotas(layers.gold(spark, root), LABEL)
    majority = quotas.orderBy(F.col("n_train").desc(), F.col(LABEL)).limit(1).select(
        F.col(LABEL).alias("prediction"))
    counts = quotas.where("n_test > 0").select(F.col(LABEL).alias("label"), F.col("n_test").cast("long").alias("n_rows"))
    return metrics.report_of_counts(counts.crossJoin(F.broadcast(majority)))


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of the fitted model in memory and of the one read back after saving it.

    Trains again if the saved model was not fitted in this process.
    """
    run = trained(spark, root)
    if (run.model_path, current_version(spark, run.model_path)) not in _fitted:
        run = trained(spark, root, retrain=True)
    fitted = _fitted[run.model_path, current_version(spark, run.model_path)]
    keyed = layers.gold_keyed(spark, root)
    cols = [F.col(f) for f in FEATURES]
    return keyed.select("row_id",
                        classifier.predict_column(spark, fitted, cols).alias("prediction_saved"),
                        classifier.predict_column(spark, run.model, cols).alias("prediction_loaded"))


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Test accuracy the tuned model loses when one feature's values are exchanged among the rows.

    Rows and values are each ranked in a seeded order of their keys, and the row of a rank
    gets the value of that rank.
    """
    run = trained(spark, root)
    rows = cut_lineage(layers.gold_keyed(spark, root).join(run.test.select("row_id", "label", "prediction"), "row_id"))
    parts = F.explode(F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).alias("donated")) for f in FEATURES)))
    long = rows.select("row_id", parts.alias("part")).select("row_id", "part.*")
    takers = sampling.ranked_within_class(long.select("row_id", "feature"), "feature", "row_id")
    donors = sampling.ranked_within_class(
        long.select("feature", "donated", F.concat_ws(":", "feature", "row_id").alias("donor")), "feature", "donor")
    changed = takers.join(donors.drop("donor"), ["feature", "rank"]).join(rows, "row_id")
    guess = classifier.predict_column(spark, run.model, [
        F.when(F.col("feature") == f, F.col("donated")).otherwise(F.col(f)) for f in FEATURES])

    def share(column: str) -> Column:
        return F.avg((F.col(column) == F.col("label")).cast("double"))

    return (changed.withColumn("guess", guess).groupBy("feature")
            .agg(share("prediction").alias("accuracy"), share("guess").alias("shuffled_accuracy"))
            .withColumn("importance", F.col("accuracy") - F.col("shuffled_accuracy")))


# DuckDB statements of what some feature and sampling queries return.
def _gold_sql() -> str:
    from lakeforge.plans.reports import GOLD_FROM_RAW_SQL
    return GOLD_FROM_RAW_SQL


CLASS_INDEX_SQL = f"""
SELECT primary_type AS label,
       CAST(row_number() OVER (ORDER BY CAST(primary_type AS BLOB)) - 1 AS INTEGER) AS position,
       count(*) AS n_rows
FROM ({_gold_sql()}) g GROUP BY primary_type
"""

BALANCED_CLASS_WEIGHTS_SQL = f"""
WITH c AS (SELECT primary_type AS label, count(*) AS n_rows FROM ({_gold_sql()}) g
           GROUP BY primary_type)
SELECT label, n_rows, (SELECT sum(n_rows) FROM c) / ((SELECT count(*) FROM c) * n_rows) AS weight
FROM c
"""

SPLIT_QUOTAS_SQL = f"""
WITH c AS (SELECT primary_type AS label, count(*) AS n_rows FROM ({_gold_sql()}) g
           GROUP BY primary_type),
t AS (SELECT sum(n_rows) AS n, (sum(n_rows) * 3 + 9) // 10 AS nt FROM c),
q AS (SELECT label, n_rows, (n_rows * nt) // n AS base, (n_rows * nt) % n AS rem, nt FROM c, t),
r AS (SELECT *, nt - sum(base) OVER () AS leftover,
             row_number() OVER (ORDER BY rem DESC, label) AS ord FROM q)
SELECT label, n_rows, CAST(base + CASE WHEN ord <= leftover THEN 1 ELSE 0 END AS BIGINT) AS n_test,
       CAST(n_rows - base - CASE WHEN ord <= leftover THEN 1 ELSE 0 END AS BIGINT) AS n_train
FROM r
"""

FOLD_CLASS_COUNTS_SQL = f"""
WITH c AS (SELECT primary_type AS label, count(*) AS n_rows FROM ({_gold_sql()}) g
           GROUP BY primary_type),
o AS (SELECT label, n_rows, coalesce(sum(n_rows) OVER (ORDER BY label
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off FROM c),
f AS (SELECT * FROM range(5) t(fold))
SELECT label, CAST(fold AS INTEGER) AS fold,
       CAST(floor((off + n_rows - 1 - fold) / 5) - floor((off - 1 - fold) / 5) AS BIGINT) AS n_rows
FROM o, f
"""

POLYNOMIAL_FEATURES_SQL = f"""
SELECT row_id, [hp, attack, defense, special_attack, special_defense, speed, height, weight,
  hp*hp, hp*attack, hp*defense, hp*special_attack, hp*special_defense, hp*speed, hp*height, hp*weight,
  attack*attack, attack*defense, attack*special_attack, attack*special_defense, attack*speed, attack*height, attack*weight,
  defense*defense, defense*special_attack, defense*special_defense, defense*speed, defense*height, defense*weight,
  special_attack*special_attack, special_attack*special_defense, special_attack*speed, special_attack*height, special_attack*weight,
  special_defense*special_defense, special_defense*speed, special_defense*height, special_defense*weight,
  speed*speed, speed*height, speed*weight, height*height, height*weight, weight*weight] AS terms
FROM ({_gold_sql()}) g
"""
