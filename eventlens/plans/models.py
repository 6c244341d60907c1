"""Jobs that fit, compare, save and apply the fatality classifiers and severity regressors.

All jobs start from the per-event modelling table. Classification uses the
attack-like events of 2026 (train before May, test from May); regression
uses every attack-like event (train before 2026). Preprocessing is always
fitted on the training rows only.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators import classify, evaluate, preprocess
from eventlens.plans import features as feature_jobs
from eventlens.session import cut_lineage, cut_lineage_packed, output_path, scope_of
from eventlens.sources.sinks import is_current, read_stored, remember_input, store_table

CORE_NUMERIC = preprocess.NUMERIC_FEATURES
CORE_CATEGORICAL = preprocess.CATEGORICAL_FEATURES
FULL_CATEGORICAL = CORE_CATEGORICAL + ["actor_pair"]
REGRESSION_CATEGORICAL = CORE_CATEGORICAL

MAIN_C, MAIN_L1 = 0.1, 1.0
KNN_K = 15
KNN_GRID = list(range(1, 32, 2))
FOLDS = 5
RIDGE_ALPHA = 3.0
FOREST_TREES = 300
BOOST_ROUNDS, BOOST_RATE = 300, 0.04
IMPORTANCE_TOP = 40
COEFFICIENT_TOP = 15
SELECTED_EPS = 1e-8
# Independent model fits submitted at the same time.
PARALLEL_FITS = 4

# Logistic variants: (name, profile, C, penalty); each is fitted with and without class weights.
LOGISTIC_VARIANTS = [
    ("full_l2_c1", "full", 1.0, "l2"),
    ("full_l1_c1", "full", 1.0, "l1"),
    ("full_l1_c0.3", "full", 0.3, "l1"),
    ("full_l1_c0.1", "full", 0.1, "l1"),
    ("core_l1_c0.1", "core_interpretable", 0.1, "l1"),
]
PROFILE_CATEGORICAL = {"full": FULL_CATEGORICAL, "core_interpretable": CORE_CATEGORICAL}

EVENT_COLUMNS = ["event_id", "event_date", "source", "country", "weapon_type", "target_type", "fatalities",
                 "target_msi"]
# Texts of the modelling table that are neither features nor part of a result.
UNFITTED_COLUMNS = ["text", "text_clean", "source_url", "location", "actor1", "actor2"]


# ---------------------------------------------------------------- inputs

def parallel_map(fn, items: list, workers: int = PARALLEL_FITS) -> list:
    """``fn`` over ``items`` from a pool of threads, results in input order.

    Each call submits its own Spark jobs; the session schedules jobs from
    several threads side by side, so many small fits share the cluster
    instead of running one after another.
    """
    if workers <= 1 or len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(fn, items))


def modelling_rows(spark: SparkSession, root: str) -> DataFrame:
    """Attack-like rows of the modelling table with the binary label, materialised once for fitting.

    They come without the columns that no fit reads. The history of a region
    needs all its events, so these are derived once for both.
    """
    events = feature_jobs.event_features(spark, root)
    wanted = [c for c in feature_jobs.MODEL_TABLE_COLUMNS if c not in UNFITTED_COLUMNS]
    events = cut_lineage(events.select(*[c for c in wanted if c in events.columns]), spark)
    table = feature_jobs.with_history(events).select(*wanted)
    rows = feature_jobs.attack_rows(table).withColumn("label", (F.col("fatalities") > 0).cast("int"))
    return cut_lineage(rows, spark)


def classification_rows(spark: SparkSession, root: str) -> DataFrame:
    return feature_jobs.classification_split(modelling_rows(spark, root))


def regression_rows(spark: SparkSession, root: str) -> DataFrame:
    return feature_jobs.regression_split(modelling_rows(spark, root))


def _train(df: DataFrame) -> DataFrame:
    return df.filter(F.col("split") == "train")


def _test(df: DataFrame) -> DataFrame:
    return df.filter(F.col("split") == "test")


def _predictions(pred: DataFrame, prob: str = "probability") -> DataFrame:
    return pred.withColumn("prediction_0_5", (F.col(prob) >= 0.5).cast("int"))


# ---------------------------------------------------------------- preprocessing and splits

def prepare_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Median, mean, deviation and scale of each numeric feature, fitted on training rows only."""
    train = _train(classification_rows(spark, root))
    return preprocess.numeric_stats(train, CORE_NUMERIC).select("feature", "median", "mean", "std", "scale")


def prepare_categorical(spark: SparkSession, root: str) -> DataFrame:
    """Level counts, kept flags, encoded column names and modes of categorical features on training rows."""
    train = _train(classification_rows(spark, root))
    return preprocess.level_table(train, CORE_CATEGORICAL)


def split_stratified(spark: SparkSession, root: str) -> DataFrame:
    """A seeded 80/20 split of attack-like 2026 events that keeps class shares exactly."""
    rows = feature_jobs.keyed_events(spark, root)
    rows = rows.filter((F.col("attack_like_event") == 1) & (F.col("event_date") >= F.lit("2026-01-01").cast("date"))
                       & (F.col("event_date") < F.lit("2027-01-01").cast("date")))
    rows = rows.select("row_key", (F.col("fatalities") > 0).cast("int").alias("label"))
    return classify.split_stratified(rows).select("row_key", "label", "split")


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    """Five seeded folds of the training rows with equal class shares."""
    train = _train(classification_rows(spark, root)).select("row_key", "label")
    return classify.stratified_folds(train, k=FOLDS).select("row_key", "label", "fold")


# ---------------------------------------------------------------- logistic regression

def _fit_main(train: DataFrame):
    enc = preprocess.fit_encoding(train, CORE_NUMERIC, CORE_CATEGORICAL, scale=True)
    return classify.fit_logistic(train, enc, MAIN_C, MAIN_L1, weighted=True), enc


def train_fatality_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Fit the main L1 model, save it with its preprocessing, and store predictions, coefficients and metrics."""
    rows = classification_rows(spark, root)
    model, enc = _fit_main(_train(rows))
    path = output_path(spark, "models", scope_of(root), "fatality_logistic")
    model.write().overwrite().save(f"{path}/model")
    enc.save(f"{path}/encoding")
    remember_input(spark, "fatality_logistic", root)
    pred = classify.positive_probability(model.transform(enc.transform(_test(rows))), "fatality_probability")
    pred = pred.select("row_key", "event_id", "event_date", "source", F.col("label").alias("fatality_positive"),
                       "fatality_probability")
    pred = _predictions(pred, "fatality_probability")
    store_table(pred, "fatality_predictions", scope=root)
    coefs = spark.createDataFrame(classify.coefficients(model, enc), "feature string, coefficient double")
    store_table(coefs, "fatality_coefficients", scope=root)
    stored = read_stored(spark, "fatality_predictions", scope=root)
    metrics = evaluate.classification_metrics(
        stored.withColumn("by", F.lit("logistic")), label="fatality_positive", score="fatality_probability")
    store_table(metrics, "fatality_metrics", scope=root)
    return stored


def score_events(spark: SparkSession, root: str) -> DataFrame:
    """Reload the saved classifier (fitting it first when absent or older than the feeds) and score every attack-like modelling row."""
    path = output_path(spark, "models", scope_of(root), "fatality_logistic")
    if not is_current(spark, "fatality_logistic", root):
        train_fatality_classifier(spark, root)
    enc = preprocess.Encoding.load(spark, f"{path}/encoding")
    model = LogisticRegressionModel.load(f"{path}/model")
    rows = modelling_rows(spark, root)
    pred = classify.positive_probability(model.transform(enc.transform(rows)), "fatality_probability")
    return _predictions(pred.select("row_key", *EVENT_COLUMNS, F.col("label").alias("fatality_positive"),
                                    "fatality_probability"), "fatality_probability")


def _splits(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    rows = modelling_rows(spark, root)
    temporal = feature_jobs.classification_split(rows)
    year = temporal.drop("split")
    random = classify.split_stratified(year.select(*year.columns))
    return {"temporal": temporal, "random": cut_lineage(random, spark)}


def logistic_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Ten logistic variants on the temporal and the stratified random split; stores predictions and coefficients.

    The twenty fits are independent, so they are submitted from a small
    thread pool and their Spark jobs overlap, as a parallel grid search does.
    """
    splits = _splits(spark, root)

    def prepare(key):
        split_kind, profile = key
        train, test = _train(splits[split_kind]), _test(splits[split_kind])
        enc = preprocess.fit_encoding(train, CORE_NUMERIC, PROFILE_CATEGORICAL[profile], scale=True)
        return (classify.rows_to_fit(train, enc, ["label"]),
                cut_lineage(enc.transform(test).select("row_key", "label", "features"), spark), enc)

    # All variants of one split and profile share its encoded rows.
    keys = [(split_kind, profile) for split_kind in splits for profile in PROFILE_CATEGORICAL]
    encoded = dict(zip(keys, parallel_map(prepare, keys)))
    configs = []
    for split_kind in splits:
        for name, profile, c_value, penalty in LOGISTIC_VARIANTS:
            for weighted in (True, False):
                variant = f"{name}_{'balanced' if weighted else 'unweighted'}"
                configs.append((split_kind, *encoded[split_kind, profile], variant, profile, c_value, penalty, weighted))

    def fit(config):
        _, rows, _, _, _, _, c_value, penalty, weighted = config
        return classify.fit_encoded_logistic(rows, c_value, 1.0 if penalty == "l1" else 0.0, weighted)

    models = parallel_map(fit, configs)
    metrics, preds, coefs = [], None, []
    for config, model in zip(configs, models):
        split_kind, _, scored, enc, variant, profile, c_value, penalty, weighted = config
        pred = classify.positive_probability(model.transform(scored), "probability_1").select(
            F.lit(variant).alias("variant"), F.lit(split_kind).alias("split_kind"), "row_key", "label",
            F.col("probability_1").alias("probability"))
        preds = pred if preds is None else preds.unionByName(pred)
        cs = classify.coefficients(model, enc)
        coefs += [(variant, split_kind, f, v) for f, v in cs]
        metrics.append((variant, split_kind, profile, c_value, penalty, weighted,
                        sum(1 for _, v in cs if abs(v) > SELECTED_EPS)))
    store_table(preds, "logistic_predictions", scope=root)
    stored = read_stored(spark, "logistic_predictions", scope=root).withColumn(
        "by", F.concat_ws("|", "variant", "split_kind"))
    coef_df = spark.createDataFrame(coefs, "variant string, split_kind string, feature string, coefficient double")
    store_table(coef_df, "logistic_coefficients", scope=root)
    remember_input(spark, "logistic_coefficients", root)
    ident = spark.createDataFrame(metrics, "variant string, split_kind string, feature_profile string, "
                                           "c_value double, penalty string, weighted boolean, selected_features int")
    counts = evaluate.classification_metrics(stored, score="probability").select("by", "tn", "fp", "fn", "tp")
    auc = evaluate.roc_curve(stored, score="probability").groupBy("by").agg(F.first("auc").alias("roc_auc"))
    out = ident.withColumn("by", F.concat_ws("|", "variant", "split_kind")).join(counts, "by").join(auc, "by", "left")
    return out.select("variant", "split_kind", "feature_profile", "c_value", "penalty", "weighted",
                      "tn", "fp", "fn", "tp", "roc_auc", "selected_features")


def _stored_coefficients(spark: SparkSession, root: str) -> DataFrame:
    if not is_current(spark, "logistic_coefficients", root):
        logistic_sweep(spark, root)
    return read_stored(spark, "logistic_coefficients", scope=root)


def coefficient_report_of(coefs: DataFrame) -> DataFrame:
    """Odds ratios and selection flags per coefficient, with per-variant sparsity repeated on each row."""
    a = F.abs(F.col("coefficient"))
    rows = coefs.withColumns({"odds_ratio": F.exp("coefficient"), "abs_coefficient": a,
                              "selected": a > SELECTED_EPS})
    per = rows.groupBy("variant").agg(
        F.count_if("selected").cast("int").alias("selected_count"),
        F.count_if(~F.col("selected")).cast("int").alias("zeroed_count"),
        F.count(F.lit(1)).alias("_features"), F.max("abs_coefficient").alias("max_abs"))
    out = rows.join(per, "variant").withColumn("selected_rate", F.col("selected_count") / F.col("_features"))
    return out.select("variant", "feature", "coefficient", "odds_ratio", "abs_coefficient", "selected",
                      "selected_count", "zeroed_count", "selected_rate", "max_abs")


def coefficient_report(spark: SparkSession, root: str) -> DataFrame:
    """Odds ratios, selection flags and per-variant sparsity of the sweep's logistic coefficients."""
    coefs = _stored_coefficients(spark, root).filter(F.col("split_kind") == "temporal")
    return coefficient_report_of(coefs.drop("split_kind"))


def top_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """The largest coefficients of the main logistic variant: overall, positive and negative."""
    report = coefficient_report(spark, root).filter(F.col("variant") == "core_l1_c0.1_balanced")
    # One variant has one row per encoded feature, so these rankings run over a small table.
    lists = [
        ("overall", report, [F.col("abs_coefficient").desc(), F.col("feature")]),
        ("positive", report.filter(F.col("coefficient") > 0), [F.col("coefficient").desc(), F.col("feature")]),
        ("negative", report.filter(F.col("coefficient") < 0), [F.col("coefficient").asc(), F.col("feature")]),
    ]
    out = None
    for name, df, order in lists:
        ranked = df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")) \
            .filter(F.col("rank") <= COEFFICIENT_TOP) \
            .select(F.lit(name).alias("list"), "rank", "feature", "coefficient")
        out = ranked if out is None else out.unionByName(ranked)
    return out


# ---------------------------------------------------------------- naive Bayes and neighbours

def gaussian_nb(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian naive Bayes fatality probabilities of test events."""
    rows = classification_rows(spark, root)
    train = _train(rows)
    enc = preprocess.fit_encoding(train, CORE_NUMERIC, CORE_CATEGORICAL, scale=True)
    model = classify.fit_gaussian_nb(train, enc)
    pred = classify.positive_probability(model.transform(enc.transform(_test(rows))), "probability_1")
    return _predictions(pred.select("row_key", F.col("label").alias("fatality_positive"),
                                    F.col("probability_1").alias("probability")))


def knn_classify(spark: SparkSession, root: str) -> DataFrame:
    """Test events scored by the distance-weighted vote of their 15 nearest training events."""
    rows = classification_rows(spark, root)
    train, test = _train(rows), _test(rows)
    enc = preprocess.fit_encoding(train, CORE_NUMERIC, CORE_CATEGORICAL, scale=True)
    scores = classify.knn_scores(train, test, enc, KNN_K)
    return _predictions(scores.select("row_key", F.col("label").alias("fatality_positive"), "probability"))


def tune_knn(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated AP, ROC-AUC, F1 and balanced accuracy for k = 1, 3, ..., 31, scaled or not.

    The 31 nearest neighbours are found once per fold and scaling; every
    smaller k reads a prefix of them.
    """
    train = _train(classification_rows(spark, root))
    folds = cut_lineage(classify.stratified_folds(train, k=FOLDS), spark)

    def score_fold(fold: int) -> DataFrame:
        preds, enc = None, None
        fit_rows, held = folds.filter(F.col("fold") != fold), folds.filter(F.col("fold") == fold)
        for scaled in (False, True):
            enc = preprocess.fit_encoding(fit_rows, CORE_NUMERIC, CORE_CATEGORICAL, scale=scaled, like=enc)
            encoded = preprocess.encoded_matrix(enc, folds, ["row_key", "label", "fold"])
            nb = classify.nearest(encoded.filter(F.col("fold") != fold), encoded.filter(F.col("fold") == fold),
                                  max(KNN_GRID))
            p = held.select("row_key", "label").join(nb, "row_key").select(
                "label", F.array(*[classify.vote(F.col("neighbours"), k) for k in KNN_GRID]).alias("scores"),
                F.lit(scaled).alias("scaled"), F.lit(fold).alias("fold"))
            preds = p if preds is None else preds.unionByName(p)
        return cut_lineage_packed(preds, spark)

    # A row keeps its scores for all k together; they are spread out only while they are read.
    preds = reduce(DataFrame.unionByName, parallel_map(score_fold, list(range(FOLDS)))).select(
        "label", "scaled", "fold", F.posexplode("scores").alias("at", "score"))
    k = F.array(*[F.lit(k) for k in KNN_GRID])[F.col("at")]
    preds = preds.select("label", "score", F.concat_ws("|", k, "scaled", "fold").alias("by"))
    counts = evaluate.score_counts(preds, "by", "label", "score")
    m = evaluate.classification_metrics(preds).select("by", "f1", "balanced_accuracy")
    auc = evaluate.roc_curve(preds, counts=counts).groupBy("by").agg(F.first("auc").alias("roc_auc"))
    ap = evaluate.pr_curve(preds, counts=counts).groupBy("by").agg(F.first("ap").alias("ap"))
    per_fold = m.join(auc, "by").join(ap, "by").withColumns({
        "k": F.split("by", r"\|")[0].cast("int"), "scaled": F.split("by", r"\|")[1] == "true"})
    agg = per_fold.groupBy("k", "scaled").agg(*[
        f(c).alias(f"{c}_{s}") for c in ["ap", "roc_auc", "f1", "balanced_accuracy"]
        for f, s in [(F.avg, "mean"), (F.stddev_pop, "std")]])
    # 32 settings: the best-of flags rank a small table.
    for metric, flag in [("ap_mean", "best_by_ap"), ("f1_mean", "best_by_f1"), ("roc_auc_mean", "best_by_auc")]:
        w = Window.orderBy(F.col(metric).desc(), F.col("k"), F.col("scaled"))
        agg = agg.withColumn(flag, F.row_number().over(w) == 1)
    return agg.select("k", "scaled", "ap_mean", "ap_std", "roc_auc_mean", "roc_auc_std", "f1_mean", "f1_std",
                      "balanced_accuracy_mean", "balanced_accuracy_std", "best_by_ap", "best_by_f1", "best_by_auc")


def compare_classifiers(spark: SparkSession, root: str) -> DataFrame:
    """Logistic, tuned nearest neighbours and naive Bayes on one temporal split; stores metrics per model."""
    rows = classification_rows(spark, root)
    train, test = _train(rows), _test(rows)
    best = tune_knn(spark, root).filter("best_by_ap").first()
    logit, logit_enc = _fit_main(train)
    lp = classify.positive_probability(logit.transform(logit_enc.transform(test)), "p1")
    scaled_enc = preprocess.fit_encoding(train, CORE_NUMERIC, CORE_CATEGORICAL, scale=True)
    knn_enc = scaled_enc if best.scaled else preprocess.fit_encoding(train, CORE_NUMERIC, CORE_CATEGORICAL,
                                                                     scale=False)
    kp = classify.knn_scores(train, test, knn_enc, int(best.k))
    nbm = classify.fit_gaussian_nb(train, scaled_enc)
    bp = classify.positive_probability(nbm.transform(scaled_enc.transform(test)), "p1")
    stacked = (lp.select(F.lit("logistic").alias("model"), "row_key", "label", F.col("p1").alias("probability"))
               .unionByName(kp.select(F.lit("knn").alias("model"), "row_key", "label", "probability"))
               .unionByName(bp.select(F.lit("gaussian_nb").alias("model"), "row_key", "label",
                                      F.col("p1").alias("probability"))))
    stacked = _predictions(stacked).withColumnRenamed("label", "fatality_positive")
    store_table(stacked, "classifier_predictions", scope=root)
    stored = read_stored(spark, "classifier_predictions", scope=root)
    metrics = evaluate.classification_metrics(stored.withColumnRenamed("model", "by"), label="fatality_positive",
                                              score="probability")
    store_table(metrics, "classifier_metrics", partition_by=["by"], scope=root)
    return stored.select("model", "row_key", "fatality_positive", "probability", "prediction_0_5")


# ---------------------------------------------------------------- regression

REGRESSION_SETS = {
    "structured": (CORE_NUMERIC, REGRESSION_CATEGORICAL),
    "scores": (CORE_NUMERIC + preprocess.SEVERITY_FEATURES, REGRESSION_CATEGORICAL),
}


def _regressor(algorithm: str, train: DataFrame):
    if algorithm == "ridge":
        n, sd = train.agg(F.count(F.lit(1)), F.stddev_pop("target_msi")).first()
        return LinearRegression(featuresCol="features", labelCol="target_msi", elasticNetParam=0.0,
                                regParam=RIDGE_ALPHA * (sd or 1.0) / n, standardization=False, solver="normal")
    if algorithm == "random_forest":
        return RandomForestRegressor(featuresCol="features", labelCol="target_msi", numTrees=FOREST_TREES,
                                     minInstancesPerNode=5, featureSubsetStrategy="all", maxDepth=30,
                                     bootstrap=True, seed=42,
                                     # Deep trees: rows remember their nodes and needn't descend from the root each time.
                                     cacheNodeIds=True)
    return GBTRegressor(featuresCol="features", labelCol="target_msi", maxIter=BOOST_ROUNDS, stepSize=BOOST_RATE,
                        maxDepth=5, seed=42)


def encode_regression(rows: DataFrame, numeric: list[str], categorical: list[str]):
    """The encoding fitted on the training rows, and the encoded training and test rows, for any number of fits."""
    train = _train(rows)
    enc = preprocess.fit_encoding(train, numeric, categorical, scale=True)
    return (enc, cut_lineage(enc.transform(train).select("features", "target_msi")),
            cut_lineage(enc.transform(_test(rows)).select("row_key", "target_msi", "source", "weapon_type", "target_type",
                                                          "features")))


def fit_encoded_regression(train: DataFrame, test: DataFrame, algorithm: str):
    model = _regressor(algorithm, train).fit(train)
    pred = model.transform(test).select(
        "row_key", "target_msi", F.greatest(F.col("prediction"), F.lit(0.0)).alias("prediction"), "source",
        "weapon_type", "target_type")
    return model, pred


def fit_regression(rows: DataFrame, algorithm: str, numeric: list[str], categorical: list[str]):
    enc, train, test = encode_regression(rows, numeric, categorical)
    model, pred = fit_encoded_regression(train, test, algorithm)
    return model, enc, pred


def ridge_regression(spark: SparkSession, root: str) -> DataFrame:
    """Log fatality severity of test events predicted by ridge regression (alpha 3)."""
    _, _, pred = fit_regression(regression_rows(spark, root), "ridge", *REGRESSION_SETS["structured"])
    return pred.select("row_key", "target_msi", "prediction")


def random_forest_regression(spark: SparkSession, root: str) -> DataFrame:
    """Log fatality severity of test events predicted by a 300-tree regression forest."""
    _, _, pred = fit_regression(regression_rows(spark, root), "random_forest", *REGRESSION_SETS["structured"])
    return pred.select("row_key", "target_msi", "prediction")


def boosted_trees_regression(spark: SparkSession, root: str) -> DataFrame:
    """Log fatality severity of test events predicted by gradient-boosted trees."""
    _, _, pred = fit_regression(regression_rows(spark, root), "boosted_trees", *REGRESSION_SETS["structured"])
    return pred.select("row_key", "target_msi", "prediction")


def _ablation(spark: SparkSession, root: str) -> tuple[DataFrame, dict]:
    rows = regression_rows(spark, root)
    sets = dict(REGRESSION_SETS)
    sets["text"] = _text_set(spark, root)
    rows = _with_text_features(spark, root, rows)
    features = {}
    for dataset, (numeric, categorical) in sets.items():
        features[dataset, "with_source"] = numeric, categorical
        features[dataset, "without_source"] = numeric, [c for c in categorical if c != "source"]
    # The three algorithms share the encoded rows of a feature set.
    encoded = dict(zip(features, parallel_map(lambda f: encode_regression(rows, *f), list(features.values()))))
    configs = [(*key, algorithm) for key in features for algorithm in ("ridge", "random_forest", "boosted_trees")]
    # The eighteen fits are independent: their Spark jobs overlap from a small thread pool.
    fitted = parallel_map(lambda c: fit_encoded_regression(*encoded[c[:2]][1:], c[2]), configs)
    preds, forests = None, {}
    for (dataset, variant, algorithm), (model, pred) in zip(configs, fitted):
        key = F.lit(f"{dataset}|{variant}|{algorithm}")
        pred = pred.select(key.alias("by"), "target_msi", "prediction")
        preds = pred if preds is None else preds.unionByName(pred)
        if algorithm == "random_forest":
            forests[dataset, variant] = model, encoded[dataset, variant][0]
    return preds, forests


def regression_ablation(spark: SparkSession, root: str) -> DataFrame:
    """Eighteen fits ranked by RMSE then MAE; stores the metrics and the forests' importances."""
    preds, forests = _ablation(spark, root)
    metrics = evaluate.regression_metrics(preds, truth="target_msi")
    parts = F.split("by", r"\|")
    out = metrics.select(parts[0].alias("dataset"), parts[1].alias("source_variant"), parts[2].alias("algorithm"),
                         "rmse", "mae", "r2", "mae_fatalities")
    # Eighteen rows: the ranking runs over a small table.
    out = out.withColumn("rank", F.row_number().over(Window.orderBy("rmse", "mae")).cast("int"))
    store_table(out, "regression_ablation", scope=root)
    best = read_stored(spark, "regression_ablation", scope=root).filter(F.col("algorithm") == "random_forest") \
        .orderBy("rmse", "mae").first()
    model, enc = forests[(best.dataset, best.source_variant)]
    imp = [(n, float(v)) for n, v in zip(enc.columns, model.featureImportances.toArray())]
    store_table(spark.createDataFrame(imp, "feature string, importance double"), "forest_importance", scope=root)
    remember_input(spark, "regression_ablation", root)
    return read_stored(spark, "regression_ablation", scope=root)


def _stored_ablation(spark: SparkSession, root: str) -> DataFrame:
    if not is_current(spark, "regression_ablation", root):
        regression_ablation(spark, root)
    return read_stored(spark, "regression_ablation", scope=root)


def metric_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Mean RMSE of the regression ablation by dataset and source variant, one column per algorithm."""
    rows = _stored_ablation(spark, root)
    return metric_pivot_of(rows)


def metric_pivot_of(rows: DataFrame) -> DataFrame:
    algorithms = ["ridge", "random_forest", "boosted_trees"]
    return rows.groupBy("dataset", "source_variant").pivot("algorithm", algorithms).agg(F.avg("rmse"))


def forest_importance(spark: SparkSession, root: str) -> DataFrame:
    """Named feature importances of the regression forest with the lowest RMSE, top 40."""
    _stored_ablation(spark, root)
    imp = read_stored(spark, "forest_importance", scope=root)
    # One row per encoded feature: the ranking runs over a small table.
    ranked = imp.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("importance").desc(), F.col("feature"))).cast("int"))
    return ranked.filter(F.col("rank") <= IMPORTANCE_TOP).select("rank", "feature", "importance")


def _text_set(spark: SparkSession, root: str) -> tuple[list[str], list[str]]:
    from eventlens.operators.embed import EMBEDDING_COLUMNS

    numeric, categorical = REGRESSION_SETS["scores"]
    return numeric + EMBEDDING_COLUMNS, categorical


def _with_text_features(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    from eventlens.plans.text import event_embeddings

    emb = event_embeddings(spark, root)
    return cut_lineage(rows.join(emb, "row_key", "left").na.fill(0.0, subset=[
        c for c in emb.columns if c != "row_key"]), spark)
