"""Evaluation jobs over scored events.

The evaluation operators take any predictions table. These jobs feed them
a transparent rule score — the lookup severity of an attack-like event's
weapon and target, scaled to [0, 1] — so every metric, curve and ranking
can be read against the event table directly; the model jobs feed the
same operators with learned probabilities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators import evaluate, features, history
from eventlens.operators.joins import join_bounded
from eventlens.plans.events import event_table, with_events
from eventlens.plans.features import attack_rows
from eventlens.session import cut_lineage

# Largest military severity score (chemical weapon on a civilian target).
MAX_SEVERITY = 12.0
SEPARATION_TOP = 18
CORRELATION_TOP = 8
ERROR_TOP = 10
CATEGORY_TOP = 5
HISTOGRAM_TOP = 4


def rule_scores(spark: SparkSession, root: str) -> DataFrame:
    """Attack-like events with label (fatalities > 0) and score = severity / 12, grouped by source."""
    ev = features.add_severity_scores(attack_rows(event_table(spark, root)))
    return ev.select(F.col("source").alias("by"), (F.col("fatalities") > 0).cast("int").alias("label"),
                     (F.col("military_severity_score") / MAX_SEVERITY).alias("score"),
                     "event_id", "source", "event_type", "event_date", "weapon_type", "target_type")


def rule_regression(spark: SparkSession, root: str) -> DataFrame:
    """Attack-like events with truth = log severity and prediction = weapon score / 2, grouped by source."""
    ev = features.add_severity_scores(attack_rows(event_table(spark, root)))
    return ev.select(F.col("source").alias("by"), F.col("target_msi").alias("truth"),
                     (F.col("weapon_lethality_score") / 2).alias("prediction"),
                     "source", "weapon_type", "target_type")


def separation_design(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """Attack-like rows with severity, actor-flag and trailing-history features, and the feature names."""
    ev = event_table(spark, root)
    hist = history.daily_history(ev)
    rows = features.add_actor_features(features.add_severity_scores(attack_rows(ev)))
    rows = join_bounded(rows, hist, ["region", "event_date"], "left")
    names = features.SEVERITY_COLUMNS + features.ACTOR_FLAG_COLUMNS + history.HISTORY_COLUMNS
    return rows.withColumn("label", (F.col("fatalities") > 0).cast("int")), names


# ---------------------------------------------------------------- queries

def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and summary metrics of thresholded scores, per group."""
    return evaluate.classification_metrics(rule_scores(spark, root))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC points per distinct score with the area under the curve, per group."""
    return evaluate.roc_curve(rule_scores(spark, root))


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    """Precision-recall points per distinct score with average precision, per group."""
    return evaluate.pr_curve(rule_scores(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The four confusion cells with their shares of the true class, per group."""
    return evaluate.confusion_matrix(rule_scores(spark, root))


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall and F1 at thresholds 0.05 to 0.95, per group."""
    return evaluate.threshold_sweep(rule_scores(spark, root))


def nearest_threshold(spark: SparkSession, root: str, chosen: float = 0.5) -> DataFrame:
    """What a ``chosen`` decision threshold gives: precision, recall and F1 at the nearest one of the sweep, per group."""
    return evaluate.nearest_threshold(threshold_sweep(spark, root), chosen)


def class_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Per-class density histograms of scores on fixed bins."""
    return evaluate.class_histograms(rule_scores(spark, root))


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """RMSE, MAE, R2 and MAE in fatalities of log-severity predictions, per group."""
    return evaluate.regression_metrics(rule_regression(spark, root))


def residual_profile(spark: SparkSession, root: str) -> DataFrame:
    """Residual histogram and distribution summaries of truth and prediction."""
    return evaluate.residual_profile(rule_regression(spark, root))


def error_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Regression errors by source, weapon type and target type."""
    return evaluate.error_by_segment(rule_regression(spark, root), ["source", "weapon_type", "target_type"])


def class_separation(spark: SparkSession, root: str) -> DataFrame:
    """Standardised mean difference between classes per encoded feature, the top ones kept."""
    design, names = separation_design(spark, root)
    return top_separated(design, names, SEPARATION_TOP)


def top_separated(design: DataFrame, names: list[str], k: int) -> DataFrame:
    # One row per feature: the ranking runs over a table of len(names) rows.
    moments = evaluate.class_moments(design, "label", names)
    ranked = moments.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("separation").desc(), F.col("feature"))).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("rank", "feature", "mean_0", "mean_1", "separation")


def class_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations among the best-separated features within each class."""
    design, names = separation_design(spark, root)
    top = top_separated(design, names, CORRELATION_TOP).orderBy("rank").select("feature").collect()
    return evaluate.class_correlations(design, "label", [r.feature for r in top])


def feature_histograms(spark: SparkSession, root: str) -> DataFrame:
    """How the features that best separate lethal from other events are distributed within each class."""
    design, names = separation_design(spark, root)
    top = top_separated(design, names, HISTOGRAM_TOP).orderBy("rank").select("feature").collect()
    return evaluate.feature_histograms(design, "label", [r.feature for r in top])


def best_models(spark: SparkSession, root: str) -> DataFrame:
    """Winning model per metric and a leaderboard, from a metrics table."""
    # Metrics and both curves read the scores, and every criterion reads the metrics.
    scores = cut_lineage(rule_scores(spark, root).select("by", "label", "score"))
    metrics = evaluate.classification_metrics(scores)
    auc = evaluate.roc_curve(scores).groupBy("by").agg(F.first("auc").alias("roc_auc"))
    ap = evaluate.pr_curve(scores).groupBy("by").agg(F.first("ap").alias("ap"))
    table = metrics.join(auc, "by", "left").join(ap, "by", "left").withColumnRenamed("by", "model")
    return evaluate_best(cut_lineage(table))


def evaluate_best(table: DataFrame) -> DataFrame:
    """Winners per criterion and an F1 leaderboard from one row of metrics per model.

    The input has one row per model, so its windows rank a small table.
    """
    rows = []
    for crit in ["roc_auc", "ap", "f1", "recall", "precision"]:
        rows.append(table.filter(F.col(crit).isNotNull()).select(
            F.lit(crit).alias("criterion"), F.lit(1).alias("rank"), "model",
            F.col(crit).cast("double").alias("value"),
            F.row_number().over(Window.orderBy(F.col(crit).desc(), F.col("model"))).alias("_r")))
    for crit, first, second in [("fewest_fn_then_fp", "fn", "fp"), ("fewest_fp_then_fn", "fp", "fn")]:
        rows.append(table.select(
            F.lit(crit).alias("criterion"), F.lit(1).alias("rank"), "model", F.col(first).cast("double").alias("value"),
            F.row_number().over(Window.orderBy(F.col(first), F.col(second), F.col("model"))).alias("_r")))
    winners = None
    for r in rows:
        r = r.filter(F.col("_r") == 1).drop("_r")
        winners = r if winners is None else winners.unionByName(r)
    board = table.select(F.lit("leaderboard").alias("criterion"),
                         F.row_number().over(Window.orderBy(F.col("f1").desc(), F.col("model"))).alias("rank"),
                         "model", F.col("f1").cast("double").alias("value"))
    return winners.unionByName(board).withColumn("rank", F.col("rank").cast("int"))


def _errors(scores: DataFrame) -> DataFrame:
    # The scores are materialised first: otherwise the error filter is pushed below the scoring
    # projection and repeats the keyword-rule expressions, which outgrows one generated method.
    scores = cut_lineage(scores)
    predicted = F.col("score") >= 0.5
    return scores.withColumn("kind", F.when((F.col("label") == 0) & predicted, F.lit("false_positive"))
                             .when((F.col("label") == 1) & ~predicted, F.lit("false_negative"))) \
        .filter(F.col("kind").isNotNull())


def worst_errors(spark: SparkSession, root: str) -> DataFrame:
    """The most confident false positives and false negatives."""
    errs = _errors(rule_scores(spark, root))
    out = None
    for kind, order in [("false_positive", F.col("score").desc()), ("false_negative", F.col("score").asc())]:
        keys = [order, F.col("source"), F.col("event_id"), F.col("event_date")]
        top = errs.filter(F.col("kind") == kind).orderBy(*keys).limit(ERROR_TOP)
        # At most ERROR_TOP rows are ranked here.
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*keys)).cast("int"))
        part = ranked.select("kind", "rank", "event_id", "source", "event_type", "score")
        out = part if out is None else out.unionByName(part)
    return out


def top_error_categories(spark: SparkSession, root: str) -> DataFrame:
    """The commonest event types among false positives and false negatives."""
    errs = _errors(rule_scores(spark, root)).withColumn(
        "event_type", F.coalesce(F.col("event_type"), F.lit("unknown")))
    counts = errs.groupBy("kind", "event_type").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("kind").orderBy(F.col("count").desc(), F.col("event_type"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= CATEGORY_TOP)
            .select("kind", "rank", "event_type", "count"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _case(col: str, table: dict[str, float]) -> str:
    arms = " ".join(f"WHEN '{k}' THEN {v}" for k, v in table.items())
    return f"CAST(CASE {col} {arms} ELSE 0.0 END AS DOUBLE)"


_SCORED = with_events(f"""
, scored AS (SELECT source AS "by", CAST(fatalities > 0 AS INTEGER) AS label,
    {_case('weapon_type', features.WEAPON_LETHALITY)} * {_case('target_type', features.TARGET_LETHALITY)} / 12.0 AS score,
    {_case('weapon_type', features.WEAPON_LETHALITY)} / 2 AS prediction, target_msi AS truth,
    event_id, source, event_type, event_date, weapon_type, target_type
  FROM event_table WHERE attack_like_event = 1)""")

CLASSIFICATION_METRICS_SQL = _SCORED + """
, c AS (SELECT "by", count(*) FILTER (WHERE label = 0 AND score < 0.5) AS tn,
          count(*) FILTER (WHERE label = 0 AND score >= 0.5) AS fp,
          count(*) FILTER (WHERE label = 1 AND score < 0.5) AS fn,
          count(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp,
          avg((score - label) * (score - label)) AS brier, avg(label) AS positive_rate FROM scored GROUP BY "by")
SELECT "by", tn, fp, fn, tp, (tp + tn) / (tn + fp + fn + tp) AS accuracy,
  ((CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END) + (CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END)) / 2
    AS balanced_accuracy,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1, brier, positive_rate
FROM c"""

# Brute force: for every distinct score, count the rows at or above it.
_POINTS = _SCORED + """
, thr AS (SELECT DISTINCT "by", score AS threshold FROM scored),
tot AS (SELECT "by", sum(label) AS P, count(*) - sum(label) AS N FROM scored GROUP BY "by"),
pts AS (SELECT t."by", t.threshold, sum(s.label) AS tp, count(*) - sum(s.label) AS fp
        FROM thr t JOIN scored s ON s."by" = t."by" AND s.score >= t.threshold GROUP BY t."by", t.threshold)"""

ROC_CURVE_SQL = _POINTS + """
, roc AS (SELECT p."by", p.threshold, CASE WHEN N > 0 THEN fp / N END AS fpr, CASE WHEN P > 0 THEN tp / P END AS tpr
          FROM pts p JOIN tot USING ("by")
          UNION ALL SELECT "by", NULL, CASE WHEN N > 0 THEN 0.0 END, CASE WHEN P > 0 THEN 0.0 END FROM tot),
area AS (SELECT "by", sum((fpr - prev_fpr) * (tpr + prev_tpr) / 2) AS auc FROM (
           SELECT *, lag(fpr) OVER w AS prev_fpr, lag(tpr) OVER w AS prev_tpr FROM roc
           WINDOW w AS (PARTITION BY "by" ORDER BY fpr, tpr)) GROUP BY "by")
SELECT "by", threshold, fpr, tpr, auc FROM roc JOIN area USING ("by")"""

PR_CURVE_SQL = _POINTS + """
, pr AS (SELECT p."by", p.threshold, tp / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp / P END AS recall,
           CASE WHEN P + N > 0 THEN P / (P + N) END AS base_rate FROM pts p JOIN tot USING ("by")),
ap AS (SELECT "by", sum((recall - coalesce(prev_recall, 0)) * precision) AS ap FROM (
         SELECT *, lag(recall) OVER (PARTITION BY "by" ORDER BY threshold DESC) AS prev_recall FROM pr) GROUP BY "by")
SELECT "by", threshold, precision, recall, base_rate, ap FROM pr JOIN ap USING ("by")"""

CONFUSION_MATRIX_SQL = _SCORED + """
, cells AS (SELECT "by", a.actual, p.predicted FROM (SELECT DISTINCT "by" FROM scored)
            CROSS JOIN (VALUES (0), (1)) a(actual) CROSS JOIN (VALUES (0), (1)) p(predicted))
SELECT c."by", c.actual, c.predicted,
  count(s.label) AS count,
  CASE WHEN max(n.rows) > 0 THEN count(s.label) / max(n.rows) END AS share
FROM cells c
LEFT JOIN scored s ON s."by" = c."by" AND s.label = c.actual AND CAST(s.score >= 0.5 AS INTEGER) = c.predicted
LEFT JOIN (SELECT "by", label, count(*) AS rows FROM scored GROUP BY "by", label) n ON n."by" = c."by" AND n.label = c.actual
GROUP BY c."by", c.actual, c.predicted"""

THRESHOLD_SWEEP_SQL = _SCORED + """
, t AS (SELECT DISTINCT "by", i / 100 AS threshold FROM scored CROSS JOIN range(5, 96) r(i)),
m AS (SELECT t."by", t.threshold, count(s.label) FILTER (WHERE s.score >= t.threshold) AS pp,
        coalesce(sum(s.label) FILTER (WHERE s.score >= t.threshold), 0) AS tp, sum(s.label) AS P
      FROM t JOIN scored s ON s."by" = t."by" GROUP BY t."by", t.threshold)
SELECT "by", threshold, CASE WHEN pp = 0 THEN 0.0 ELSE tp / pp END AS precision,
  CASE WHEN P = 0 THEN 0.0 ELSE tp / P END AS recall,
  CASE WHEN pp + P = 0 THEN 0.0 ELSE 2 * tp / (pp + P) END AS f1, pp AS predicted_positive FROM m"""

CLASS_HISTOGRAMS_SQL = _SCORED + """
, cls AS (SELECT "by", label, count(*) AS rows FROM scored GROUP BY "by", label),
bins AS (SELECT "by", label, rows, b AS bin FROM cls CROSS JOIN range(0, 20) r(b))
SELECT bins."by", bins.label, CAST(bins.bin AS INTEGER) AS bin, bins.bin / 20 AS bin_start,
  count(s.score) AS count, count(s.score) / (max(bins.rows) * 0.05) AS density
FROM bins LEFT JOIN scored s ON s."by" = bins."by" AND s.label = bins.label
  AND ((s.score >= bins.bin / 20 AND s.score < (bins.bin + 1) / 20) OR (bins.bin = 19 AND s.score >= 1))
GROUP BY bins."by", bins.label, bins.bin"""

REGRESSION_METRICS_SQL = _SCORED + """
SELECT "by", count(*) AS rows, sqrt(avg((prediction - truth) ^ 2)) AS rmse, avg(abs(prediction - truth)) AS mae,
  CASE WHEN var_pop(truth) > 0 THEN 1 - avg((prediction - truth) ^ 2) / var_pop(truth) END AS r2,
  avg(abs((exp(prediction) - 1) - (exp(truth) - 1))) AS mae_fatalities
FROM scored GROUP BY "by"
"""

RESIDUAL_PROFILE_SQL = _SCORED + """
, r AS (SELECT truth - prediction AS res FROM scored),
b AS (SELECT min(res) AS lo, max(res) AS hi FROM r),
h AS (SELECT CASE WHEN hi > lo THEN least(CAST(floor((res - lo) / (hi - lo) * 40) AS INTEGER), 39) ELSE 0 END AS bin,
             count(*) AS n FROM r, b GROUP BY 1)
SELECT 'bin' AS kind, CAST(g.i AS INTEGER) AS bin, NULL AS stat, CAST(coalesce(h.n, 0) AS DOUBLE) AS value
FROM range(0, 40) g(i) LEFT JOIN h ON h.bin = g.i
UNION ALL
SELECT kind, NULL, stat, value FROM (
  SELECT 'truth' AS kind, unnest(['count', 'mean', 'std', 'min', 'q25', 'q50', 'q75', 'max']) AS stat,
    unnest([count(truth), avg(truth), stddev_samp(truth), min(truth), quantile_cont(truth, 0.25),
            quantile_cont(truth, 0.5), quantile_cont(truth, 0.75), max(truth)]) AS value FROM scored
  UNION ALL
  SELECT 'prediction', unnest(['count', 'mean', 'std', 'min', 'q25', 'q50', 'q75', 'max']),
    unnest([count(prediction), avg(prediction), stddev_samp(prediction), min(prediction),
            quantile_cont(prediction, 0.25), quantile_cont(prediction, 0.5), quantile_cont(prediction, 0.75),
            max(prediction)]) FROM scored)"""

ERROR_BY_SEGMENT_SQL = _SCORED + """
SELECT segment, value, count(*) AS events, avg(abs(prediction - truth)) AS mae, avg(truth) AS mean_truth,
  avg(prediction) AS mean_prediction FROM (
  SELECT 'source' AS segment, coalesce(source, 'unknown') AS value, truth, prediction FROM scored
  UNION ALL SELECT 'weapon_type', coalesce(weapon_type, 'unknown'), truth, prediction FROM scored
  UNION ALL SELECT 'target_type', coalesce(target_type, 'unknown'), truth, prediction FROM scored)
GROUP BY segment, value"""

_ERRORS = _SCORED + """
, errs AS (SELECT *, CASE WHEN label = 0 AND score >= 0.5 THEN 'false_positive'
                         WHEN label = 1 AND score < 0.5 THEN 'false_negative' END AS kind FROM scored)"""

WORST_ERRORS_SQL = _ERRORS + """
SELECT kind, CAST(rank AS INTEGER) AS rank, event_id, source, event_type, score FROM (
  SELECT *, row_number() OVER (PARTITION BY kind ORDER BY CASE WHEN kind = 'false_positive' THEN -score ELSE score END,
                               source, event_id, event_date) AS rank
  FROM errs WHERE kind IS NOT NULL) WHERE rank <= 10"""

TOP_ERROR_CATEGORIES_SQL = _ERRORS + """
SELECT kind, CAST(rank AS INTEGER) AS rank, event_type, count FROM (
  SELECT kind, event_type, count, row_number() OVER (PARTITION BY kind ORDER BY count DESC, event_type) AS rank
  FROM (SELECT kind, coalesce(event_type, 'unknown') AS event_type, count(*) AS count FROM errs
        WHERE kind IS NOT NULL GROUP BY 1, 2)) WHERE rank <= 5"""

NEAREST_THRESHOLD_SQL = f"""
SELECT "by", CAST(0.5 AS DOUBLE) AS chosen, threshold, precision, recall, f1 FROM ({THRESHOLD_SWEEP_SQL})
QUALIFY row_number() OVER (PARTITION BY "by" ORDER BY round(abs(threshold - 0.5), 9), threshold) = 1"""
