"""The type classifier: expansion, scaling and boosted trees as one model.

Training data are keyed gold rows.  A *fit set* is one set of training rows
(a cross-validation fold complement, or the whole training split) together
with the rows it is evaluated on.  Bin edges, class weights and scaling are
fitted per fit set on its training rows only, then all fit sets and all
parameter configs are boosted side by side in one distributed run
(:mod:`lakeforge.operators.boosting`).

Trees split on the raw expanded terms.  Standard scaling is affine with a
positive scale, so a threshold on a scaled term selects exactly the rows the
same threshold mapped back to the raw term selects; the saved model keeps the
scaler statistics with the trees, and scoring applies the raw thresholds.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.operators import features as fe
from lakeforge.operators import sampling
from lakeforge.operators.boosting import EVAL, TRAIN, VALID, BoostConfig, Ensemble, Tree
from lakeforge.session import cut_lineage
from lakeforge.sources.tables import current_version, publish, version_path
from lakeforge.spec import EARLY_STOP_MIN_ROWS, FEATURES, LABEL, MAX_BINS, SPLIT_SEED

N_TERMS = len(fe.term_names())


def class_list(gold: DataFrame, label: str = LABEL) -> list[str]:
    """Distinct labels in ascending byte order (the classifier's class order)."""
    return [r[0] for r in gold.select(label).distinct().orderBy(label).collect()]


def term_columns(features: tuple[str, ...] = FEATURES) -> list[Column]:
    return fe.polynomial_terms([F.col(f) for f in features])


FitRows = tuple[DataFrame, dict[int, list[list[float]]], dict[int, bool]]


def prepare_fit_rows(keyed: DataFrame, fitsets: DataFrame, classes: list[str],
                     key: str = "row_id", label: str = LABEL,
                     early_stopping_rows: int = EARLY_STOP_MIN_ROWS, seed: int = SPLIT_SEED,
                     force_valid: tuple[int, ...] = ()) -> FitRows:
    """Booster input rows for every fit set.

    ``fitsets``: (key, fs, role) with role TRAIN or EVAL.  Fit sets with more
    than ``early_stopping_rows`` training rows, and those in ``force_valid``,
    hold out a stratified 10% validation part.  Returns (rows, edges per fit
    set and term, early-stopping flag per fit set).
    """
    spark = keyed.sparkSession
    terms = keyed.select(key, label, F.array(*term_columns()).alias("terms"))
    joined = fitsets.join(terms, key)
    n_train = {r.fs: r.n for r in joined.where(F.col("role") == TRAIN)
               .groupBy("fs").agg(F.count(F.lit(1)).alias("n")).collect()}
    early = {fs: n > early_stopping_rows for fs, n in n_train.items()}
    big = [fs for fs, on in early.items() if on or fs in force_valid]
    for fs in force_valid:
        early[fs] = False
    if big:
        train = joined.where((F.col("role") == TRAIN) & F.col("fs").isin(big))
        held = sampling.stratified_split(train.select("fs", key, label), label, key, seed,
                                         num=1, den=10, group=("fs",))
        joined = (joined.join(held.select("fs", key, "is_test"), ["fs", key], "left")
                        .withColumn("role", F.when(F.col("is_test"), F.lit(VALID))
                                    .otherwise(F.col("role"))).drop("is_test"))
    joined = cut_lineage(joined)
    fit_rows = joined.where(F.col("role").isin(TRAIN, VALID))
    # Edges fitted on the booster's training rows (validation part excluded), from
    # bounded-memory quantile sketches; exact while a term has few distinct values.
    values = fe.long_values(joined.where(F.col("role") == TRAIN), [str(i) for i in range(N_TERMS)],
                            [F.col("terms")[i] for i in range(N_TERMS)], group=("fs",))
    edges_df = fe.approx_quantile_edges(values, group=("fs", "feature"), max_bins=MAX_BINS)
    edges: dict[int, list[list[float]]] = {}
    for r in edges_df.collect():
        edges.setdefault(r.fs, [[] for _ in range(N_TERMS)])[int(r.feature)] = list(r.edges)
    # Class weights n / (K n_c) from each fit set's training rows (validation included).
    weights = fe.balanced_class_weights(fit_rows, label, group=("fs",)).select(
        "fs", F.col("label").alias(label), F.col("weight").alias("w"))
    class_idx = spark.createDataFrame([(c, i) for i, c in enumerate(classes)],
                                      f"{label} string, y int")
    bounds = {fs: [np.asarray(own) for own in of_terms] for fs, of_terms in edges.items()}

    @F.pandas_udf("array<int>")
    def term_bins(fs: pd.Series, terms: pd.Series) -> pd.Series:
        """Per term the number of edges strictly below its value, as :func:`features.bin_index` counts them."""
        values, sets = np.array(terms.to_list(), dtype=np.float64).reshape(-1, N_TERMS), fs.to_numpy()
        bins = np.empty(values.shape, np.int32)
        for own in np.unique(sets):
            rows = np.flatnonzero(sets == own)
            for term, edge in enumerate(bounds[own]):
                bins[rows, term] = np.searchsorted(edge, values[rows, term])
        return pd.Series(list(bins))

    binned = (joined.join(F.broadcast(class_idx), label)
                    .join(F.broadcast(weights), ["fs", label], "left")
                    .where(F.col("fs").isin(list(edges)))
                    .select("fs", "role", F.col(key).alias("rid"), "y",
                            F.coalesce("w", F.lit(0.0)).alias("w"), term_bins("fs", "terms").alias("_bins"))
                    .select("fs", "role", "rid", "y", "w", *[F.col("_bins")[i].alias(f"b{i}") for i in range(N_TERMS)]))
    return cut_lineage(binned), edges, early


def fold_fitsets(keyed: DataFrame, classes_split: DataFrame, key: str = "row_id",
                 label: str = LABEL, k: int = 5) -> DataFrame:
    """Fit sets 0..k-1 (fold complements of the training rows) and k (all training
    rows, evaluated on the test rows).  ``classes_split``: key, label, is_test."""
    train = classes_split.where(~F.col("is_test"))
    folds = sampling.stratified_folds(train.select(key, label), label, key, k)
    per_fold = folds.select(key, F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fs"),
                            "fold").select(
        key, F.col("fs").cast("int").alias("fs"),
        F.when(F.col("fold") == F.col("fs"), F.lit(EVAL)).otherwise(F.lit(TRAIN)).alias("role"))
    final = classes_split.select(key, F.lit(k).alias("fs"),
                                 F.when(F.col("is_test"), F.lit(EVAL)).otherwise(F.lit(TRAIN))
                                 .alias("role"))
    return per_fold.unionByName(final)


@dataclass
class TypeModel:
    """A fitted classifier: class order, scaler statistics and tree ensemble."""

    classes: list[str]
    features: list[str]
    scaler: list[tuple[float, float]]
    ensemble: Ensemble
    rounds: int

    def predict_index(self, x: np.ndarray) -> np.ndarray:
        """Class index per row of raw features (ties go to the first class)."""
        packed = self.__dict__.get("_packed")
        if packed is None:
            packed = self.__dict__["_packed"] = self.ensemble.packed(self.rounds)
        return np.argmax(self.ensemble.scores(expand(x), packed=packed), axis=1)


def expand(x: np.ndarray) -> np.ndarray:
    """Degree-one and degree-two terms of rows of ``x``, in the fixed order."""
    cols = [x[:, i] for i in range(x.shape[1])]
    for i in range(x.shape[1]):
        for j in range(i, x.shape[1]):
            cols.append(x[:, i] * x[:, j])
    return np.column_stack(cols)


def model_from_fit(ensemble: Ensemble, rounds: int, scaler: list[tuple[float, float]],
                   features: tuple[str, ...] = FEATURES) -> TypeModel:
    return TypeModel(classes=list(ensemble.classes), features=list(features),
                     scaler=scaler, ensemble=ensemble, rounds=rounds)


def _tree_rows(model: TypeModel) -> list[tuple]:
    rows = []
    for r, round_trees in enumerate(model.ensemble.trees[:model.rounds]):
        for k, tree in enumerate(round_trees):
            for n, s in tree.split_no.items():
                rows.append((r, k, n, tree.n_rows.get(n), s, tree.feature[n], tree.threshold_bin[n],
                             tree.threshold[n], tree.gain.get(n), None))
            for n, v in tree.value.items():
                rows.append((r, k, n, tree.n_rows.get(n), None, None, None, None, None, v))
    return rows


TREE_SCHEMA = ("round int, class int, node int, n_rows long, split_no int, feature int, threshold_bin int, "
               "threshold double, gain double, value double")


def save_model(spark: SparkSession, model: TypeModel, path: str) -> str:
    """Write the model (tree nodes as Parquet plus metadata) as a new committed version.

    Readers of ``path`` see the previous model until the new one is complete.
    """
    meta = {"classes": model.classes, "features": model.features, "scaler": model.scaler,
            "base_scores": model.ensemble.base_scores, "rounds": model.rounds,
            "config": asdict(model.ensemble.config)}
    nodes = spark.createDataFrame(_tree_rows(model), TREE_SCHEMA).withColumn(
        "meta", F.lit(None).cast("string"))
    meta_row = spark.createDataFrame([(json.dumps(meta),)], "meta string")
    table = nodes.unionByName(meta_row, allowMissingColumns=True)
    return publish(table.coalesce(1), path)


def load_model(spark: SparkSession, path: str) -> TypeModel:
    """Read the current model at ``path``; fails if none was saved."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no saved model at {path}")
    rows = spark.read.parquet(version_path(path, version)).collect()
    meta = json.loads(next(r.meta for r in rows if r.meta is not None))
    n_rounds, K = meta["rounds"], len(meta["classes"])
    trees = [[Tree() for _ in range(K)] for _ in range(n_rounds)]
    for r in rows:
        if r.meta is not None:
            continue
        t = trees[r["round"]][r["class"]]
        t.n_rows[r.node] = r.n_rows
        if r.split_no is not None:
            t.split_no[r.node], t.feature[r.node], t.threshold_bin[r.node] = r.split_no, r.feature, r.threshold_bin
            t.threshold[r.node], t.gain[r.node] = r.threshold, r.gain
        else:
            t.value[r.node] = r.value
    ens = Ensemble(meta["classes"], meta["base_scores"], BoostConfig(**meta["config"]), trees)
    return TypeModel(meta["classes"], meta["features"], [tuple(s) for s in meta["scaler"]],
                     ens, n_rounds)


def predict_column(spark: SparkSession, model: TypeModel, cols: list[Column]) -> Column:
    """Predicted label per row from the eight feature columns (NULL if any is NULL).

    The model is broadcast once; an Arrow-batched pandas UDF expands the
    terms and walks the trees vectorised per batch.
    """
    if "_packed" not in model.__dict__:
        # Pack the trees into arrays once here instead of once per task.
        model.__dict__["_packed"] = model.ensemble.packed(model.rounds)
    bc = spark.sparkContext.broadcast(model)

    @F.pandas_udf(T.StringType())
    def _predict(*series: pd.Series) -> pd.Series:
        m = bc.value
        x = np.column_stack([s.to_numpy(dtype=np.float64, na_value=np.nan) for s in series])
        ok = ~np.isnan(x).any(axis=1)
        out = np.full(len(x), None, dtype=object)
        if ok.any():
            idx = m.predict_index(x[ok])
            out[ok] = np.asarray(m.classes, dtype=object)[idx]
        return pd.Series(out)

    return _predict(*cols)

