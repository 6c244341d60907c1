"""Evaluation of binary scores and regression predictions, per group.

Every function takes a predictions frame and the names of its group,
label, score (or truth and prediction) columns, so one job evaluates any
model, fold or segment. Groups are reduced with grouped aggregations;
curves that need a global order use the running sums of ``scan``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators import scan
from eventlens.operators.joins import join_bounded

SWEEP_FIRST, SWEEP_LAST = 5, 95          # thresholds i/100 for i in 5..95
HISTOGRAM_BINS = 20
FEATURE_BINS = 25
RESIDUAL_BINS = 40
QUARTILES = [0.25, 0.5, 0.75]


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, or 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def grid_index(score: Column, denominator: int) -> Column:
    """Largest integer i with i / denominator <= score, exact at the grid points.

    ``floor(score * d)`` alone can land one below a grid point (0.29 * 100
    is 28.999...), so the candidate is checked against the same division
    that thresholds use.
    """
    d = float(denominator)
    c = F.floor(score * F.lit(d))
    return (F.when((c + 1) / F.lit(d) <= score, c + 1)
            .when(c / F.lit(d) <= score, c)
            .otherwise(c - 1)).cast("int")


def confusion_counts(preds: DataFrame, by: str, label: str, predicted: Column) -> DataFrame:
    lab = F.col(label)
    return preds.groupBy(by).agg(
        F.count_if((lab == 0) & ~predicted).alias("tn"), F.count_if((lab == 0) & predicted).alias("fp"),
        F.count_if((lab == 1) & ~predicted).alias("fn"), F.count_if((lab == 1) & predicted).alias("tp"))


def classification_metrics(preds: DataFrame, by: str = "by", label: str = "label", score: str = "score",
                           threshold: float = 0.5) -> DataFrame:
    """Confusion counts, accuracy, balanced accuracy, precision, recall, F1, Brier score and positive rate."""
    predicted = F.col(score) >= F.lit(threshold)
    lab, s = F.col(label), F.col(score)
    counts = preds.groupBy(by).agg(
        F.count_if((lab == 0) & ~predicted).alias("tn"), F.count_if((lab == 0) & predicted).alias("fp"),
        F.count_if((lab == 1) & ~predicted).alias("fn"), F.count_if((lab == 1) & predicted).alias("tp"),
        F.avg((s - lab) * (s - lab)).alias("brier"), F.avg(lab.cast("double")).alias("positive_rate"))
    tn, fp, fn, tp = (F.col(c) for c in ["tn", "fp", "fn", "tp"])
    precision, recall = safe_ratio(tp, tp + fp), safe_ratio(tp, tp + fn)
    specificity = safe_ratio(tn, tn + fp)
    return counts.select(
        by, "tn", "fp", "fn", "tp",
        safe_ratio(tp + tn, tn + fp + fn + tp).alias("accuracy"),
        ((recall + specificity) / 2).alias("balanced_accuracy"),
        precision.alias("precision"), recall.alias("recall"),
        safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        "brier", "positive_rate")


def score_counts(preds: DataFrame, by: str, label: str, score: str) -> DataFrame:
    """Positives and negatives per (group, distinct score), with running counts from the top score down."""
    lab = F.col(label)
    per_score = preds.groupBy(by, score).agg(
        F.count_if(lab == 1).cast("bigint").alias("pos"), F.count_if(lab != 1).cast("bigint").alias("neg"))
    cum = scan.running_sums(per_score, [by], [F.col(score).desc()], ["pos", "neg"])
    totals = preds.groupBy(by).agg(F.count_if(lab == 1).alias("P"), F.count_if(lab != 1).alias("N"))
    return join_bounded(cum, totals, [by], "inner")


def _rate(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den.cast("double"))


def roc_curve(preds: DataFrame, by: str = "by", label: str = "label", score: str = "score",
              counts: DataFrame | None = None) -> DataFrame:
    """One point per distinct score (threshold) plus a start point at +infinity (NULL), and the area.

    Several curves of the same rows can share their ``score_counts`` as ``counts``.
    """
    c = counts or score_counts(preds, by, label, score)
    pos, neg, cp, cn, P, N = (F.col(x) for x in ["pos", "neg", "cum_pos", "cum_neg", "P", "N"])
    # Trapezoid between this point and the previous one: width neg/N, mean height (2*cum_pos - pos)/(2P).
    c = c.withColumn("_area", _rate(neg, N) * _rate(2 * cp - pos, 2 * P))
    auc = c.groupBy(by).agg(F.sum("_area").alias("auc"),
                            F.first("P").alias("P"), F.first("N").alias("N"))
    points = c.select(by, F.col(score).cast("double").alias("threshold"),
                      _rate(cn, N).alias("fpr"), _rate(cp, P).alias("tpr"))
    start = auc.select(by, F.lit(None).cast("double").alias("threshold"),
                       _rate(F.lit(0), F.col("N")).alias("fpr"), _rate(F.lit(0), F.col("P")).alias("tpr"))
    return join_bounded(points.unionByName(start), auc.select(by, "auc"), [by], "inner")


def pr_curve(preds: DataFrame, by: str = "by", label: str = "label", score: str = "score",
             counts: DataFrame | None = None) -> DataFrame:
    """Precision and recall per distinct score, base rate, and average precision (step sum); ``counts`` as in ``roc_curve``."""
    c = counts or score_counts(preds, by, label, score)
    cp, cn, P, N = (F.col(x) for x in ["cum_pos", "cum_neg", "P", "N"])
    precision = cp / (cp + cn).cast("double")
    c = c.withColumns({"precision": precision, "recall": _rate(cp, P), "base_rate": _rate(P, P + N),
                       "_ap": _rate(F.col("pos"), P) * precision})
    ap = c.groupBy(by).agg(F.sum("_ap").alias("ap"))
    out = c.select(by, F.col(score).cast("double").alias("threshold"), "precision", "recall", "base_rate")
    return join_bounded(out, ap, [by], "inner")


def confusion_matrix(preds: DataFrame, by: str = "by", label: str = "label", score: str = "score",
                     threshold: float = 0.5) -> DataFrame:
    """Four cells per group, each with its share of the true class (NULL when that class is empty)."""
    counts = confusion_counts(preds, by, label, F.col(score) >= F.lit(threshold))
    cells = F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(name).alias("count"),
                 _rate(F.col(name), F.col(row_a) + F.col(row_b)).alias("share"))
        for a, p, name, row_a, row_b in [(0, 0, "tn", "tn", "fp"), (0, 1, "fp", "tn", "fp"),
                                         (1, 0, "fn", "fn", "tp"), (1, 1, "tp", "fn", "tp")]])
    return counts.select(by, F.inline(cells))


def threshold_sweep(preds: DataFrame, by: str = "by", label: str = "label", score: str = "score") -> DataFrame:
    """Precision, recall, F1 and predicted positives at thresholds i/100, i = 5..95.

    Each row is assigned the highest threshold it passes, so the rows are
    reduced to at most 92 buckets per group before any threshold is formed.
    """
    idx = F.greatest(F.least(grid_index(F.col(score), 100), F.lit(SWEEP_LAST)), F.lit(SWEEP_FIRST - 1))
    lab = F.col(label)
    buckets = (preds.groupBy(by, idx.alias("_b"))
               .agg(F.count(F.lit(1)).alias("_n"), F.count_if(lab == 1).alias("_pos")))
    per_group = buckets.groupBy(by).agg(
        F.collect_list(F.struct("_b", "_n", "_pos")).alias("_bs"), F.sum("_pos").alias("_P"))

    def passing(i, field):
        return F.aggregate(F.filter(F.col("_bs"), lambda b: b["_b"] >= i), F.lit(0).cast("bigint"),
                           lambda acc, b: acc + b[field])

    points = F.transform(F.sequence(F.lit(SWEEP_FIRST), F.lit(SWEEP_LAST)),
                         lambda i: F.struct((i / 100.0).alias("threshold"), passing(i, "_n").alias("pp"),
                                            passing(i, "_pos").alias("tp")))
    rows = per_group.select(by, "_P", F.inline(points))
    tp, pp, P = F.col("tp"), F.col("pp"), F.col("_P")
    return rows.select(by, "threshold", safe_ratio(tp, pp).alias("precision"), safe_ratio(tp, P).alias("recall"),
                       safe_ratio(2 * tp, pp + P).alias("f1"), pp.alias("predicted_positive"))


def class_histograms(preds: DataFrame, by: str = "by", label: str = "label", score: str = "score",
                     bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Density per class over equal bins on [0, 1]; score 1 falls in the last bin; all bins present."""
    b = F.greatest(F.least(grid_index(F.col(score), bins), F.lit(bins - 1)), F.lit(0))
    counts = preds.groupBy(by, label, b.alias("_bin")).agg(F.count(F.lit(1)).alias("_n"))
    classes = counts.groupBy(by, label).agg(F.map_from_entries(F.collect_list(F.struct("_bin", "_n"))).alias("_m"),
                                            F.sum("_n").alias("_rows"))
    width = 1.0 / bins
    cells = F.transform(F.sequence(F.lit(0), F.lit(bins - 1)), lambda i: F.struct(
        i.alias("bin"), (i / float(bins)).alias("bin_start"),
        F.coalesce(F.element_at(F.col("_m"), i), F.lit(0)).cast("bigint").alias("count")))
    out = classes.select(by, F.col(label).cast("int").alias("label"), "_rows", F.inline(cells))
    return out.select(by, "label", "bin", "bin_start", "count",
                      (F.col("count") / (F.col("_rows") * F.lit(width))).alias("density"))


def nearest_threshold(sweep: DataFrame, chosen: float, by: str = "by") -> DataFrame:
    """Per group, the sweep row whose threshold is nearest to ``chosen``; of two equally near, the lower."""
    gap = F.round(F.abs(F.col("threshold") - F.lit(chosen)), 9)
    row = F.struct("threshold", "precision", "recall", "f1")
    best = sweep.groupBy(by).agg(F.min_by(row, F.struct(gap, F.col("threshold"))).alias("_best"))
    return best.select(by, F.lit(float(chosen)).alias("chosen"), "_best.*")


def feature_histograms(df: DataFrame, label: str, features: list[str], bins: int = FEATURE_BINS) -> DataFrame:
    """Density of each feature within each class, over equal bins from the class's lowest to its highest value.

    NULLs are left out, and a class without values gives no rows. A constant
    feature gets a range of one unit around its value. Rows are counted per
    distinct value first, so the ranges meet counts, not rows.
    """
    values = df.select(F.col(label).cast("int").alias("label"), F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])))
    counts = (values.filter(F.col("value").isNotNull()).groupBy("feature", "label", "value")
              .agg(F.count(F.lit(1)).alias("_n")))
    flat = F.when(F.min("value") == F.max("value"), F.lit(0.5)).otherwise(F.lit(0.0))
    ranges = counts.groupBy("feature", "label").agg(
        (F.min("value") - flat).alias("low"), (F.max("value") + flat).alias("high"), F.sum("_n").alias("_rows"))
    span = F.col("high") - F.col("low")
    found = F.least(F.floor(bins * (F.col("value") - F.col("low")) / span), F.lit(bins - 1)).cast("int")
    binned = (counts.join(ranges, ["feature", "label"]).groupBy("feature", "label", found.alias("bin"))
              .agg(F.sum("_n").alias("count")))
    grid = ranges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    count = F.coalesce("count", F.lit(0)).cast("bigint")
    return grid.join(binned, ["feature", "label", "bin"], "left").select(
        "feature", "label", "bin", (F.col("low") + F.col("bin") * span / bins).alias("bin_start"),
        count.alias("count"), (count / (F.col("_rows") * span / bins)).alias("density"))


def regression_metrics(preds: DataFrame, by: str = "by", truth: str = "truth",
                       prediction: str = "prediction") -> DataFrame:
    """RMSE, MAE, R² (NULL when the truth is constant) and MAE in fatalities after expm1."""
    t, p = F.col(truth), F.col(prediction)
    agg = preds.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"), F.avg((p - t) * (p - t)).alias("_mse"), F.avg(F.abs(p - t)).alias("mae"),
        F.var_pop(t).alias("_var"), F.avg(F.abs(F.expm1(p) - F.expm1(t))).alias("mae_fatalities"))
    return agg.select(by, "rows", F.sqrt("_mse").alias("rmse"), "mae",
                      F.when(F.col("_var") > 0, 1 - F.col("_mse") / F.col("_var")).alias("r2"), "mae_fatalities")


def residual_profile(preds: DataFrame, truth: str = "truth", prediction: str = "prediction",
                     bins: int = RESIDUAL_BINS) -> DataFrame:
    """A residual histogram over [min, max] and count, mean, std, min, quartiles, max of truth and prediction."""
    r = preds.select((F.col(truth) - F.col(prediction)).alias("_r"))
    bounds = r.agg(F.min("_r").alias("_lo"), F.max("_r").alias("_hi"))
    span = F.col("_hi") - F.col("_lo")
    b = F.when(span > 0, F.least(F.floor((F.col("_r") - F.col("_lo")) / span * bins), F.lit(bins - 1))) \
        .otherwise(F.lit(0)).cast("int")
    one = F.lit(1)
    counts = (r.withColumn("_one", one).join(F.broadcast(bounds.withColumn("_one", one)), "_one")
              .groupBy(b.alias("_bin")).agg(F.count(F.lit(1)).alias("_n")))
    # At most ``bins`` rows: gathered into one map so that empty bins are listed too.
    hist = counts.agg(F.map_from_entries(F.collect_list(F.struct("_bin", "_n"))).alias("_m"))
    cells = F.transform(F.sequence(F.lit(0), F.lit(bins - 1)), lambda i: F.struct(
        i.alias("bin"), F.coalesce(F.element_at(F.col("_m"), i), F.lit(0)).cast("double").alias("value")))
    bin_rows = hist.select(F.inline(cells)).select(
        F.lit("bin").alias("kind"), "bin", F.lit(None).cast("string").alias("stat"), "value")
    stat_rows = []
    for kind, col in [("truth", truth), ("prediction", prediction)]:
        c = F.col(col)
        moments = preds.agg(F.count(c).cast("double").alias("count"), F.avg(c).alias("mean"),
                            F.stddev_samp(c).alias("std"), F.min(c).cast("double").alias("min"),
                            F.max(c).cast("double").alias("max"))
        stacked = moments.select(F.inline(F.array(*[
            F.struct(F.lit(n).alias("stat"), F.col(n).alias("value")) for n in ["count", "mean", "std", "min", "max"]])))
        quarts = scan.exact_quantiles(preds, col, QUARTILES).select(
            F.concat(F.lit("q"), (F.col("prob") * 100).cast("int").cast("string")).alias("stat"), "value")
        stat_rows.append(stacked.unionByName(quarts).select(
            F.lit(kind).alias("kind"), F.lit(None).cast("int").alias("bin"), "stat", "value"))
    out = bin_rows
    for s in stat_rows:
        out = out.unionByName(s)
    return out


def error_by_segment(preds: DataFrame, segments: list[str], truth: str = "truth",
                     prediction: str = "prediction") -> DataFrame:
    """Events, MAE, mean truth and mean prediction per value of each segment column (NULL as 'unknown')."""
    stacked = preds.select(truth, prediction, F.inline(F.array(*[
        F.struct(F.lit(s).alias("segment"), F.coalesce(F.col(s).cast("string"), F.lit("unknown")).alias("value"))
        for s in segments])))
    t, p = F.col(truth), F.col(prediction)
    return stacked.groupBy("segment", "value").agg(
        F.count(F.lit(1)).alias("events"), F.avg(F.abs(p - t)).alias("mae"),
        F.avg(t).alias("mean_truth"), F.avg(p).alias("mean_prediction"))


def class_moments(df: DataFrame, label: str, features: list[str]) -> DataFrame:
    """Per feature: mean and population variance within each class, and the standardized separation."""
    lab = F.col(label)
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        for k in (0, 1):
            aggs += [F.avg(F.when(lab == k, x)).alias(f"m{k}__{f}"), F.var_pop(F.when(lab == k, x)).alias(f"v{k}__{f}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"m0__{f}").alias("mean_0"),
                              F.col(f"m1__{f}").alias("mean_1"), F.col(f"v0__{f}").alias("var_0"),
                              F.col(f"v1__{f}").alias("var_1")) for f in features])
    long = wide.select(F.inline(rows))
    den = F.sqrt((F.col("var_0") + F.col("var_1")) / 2)
    return long.withColumn("separation", F.when(den > 0, F.abs(F.col("mean_1") - F.col("mean_0")) / den)
                           .otherwise(F.lit(0.0)))


def class_correlations(df: DataFrame, label: str, features: list[str]) -> DataFrame:
    """Pearson correlation of each ordered feature pair within each class; 0 when a column is constant."""
    aggs = [F.stddev_pop(F.col(f).cast("double")).alias(f"sd__{f}") for f in features]
    pairs = [(a, b) for i, a in enumerate(features) for b in features[i + 1:]]
    aggs += [F.covar_pop(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"cov__{a}__{b}") for a, b in pairs]
    wide = df.groupBy(F.col(label).cast("int").alias("label")).agg(*aggs)

    def corr(a: str, b: str) -> Column:
        if a == b:
            return F.when(F.col(f"sd__{a}") > 0, F.lit(1.0)).otherwise(F.lit(0.0))
        x, y = (a, b) if features.index(a) < features.index(b) else (b, a)
        den = F.col(f"sd__{a}") * F.col(f"sd__{b}")
        return F.when(den > 0, F.col(f"cov__{x}__{y}") / den).otherwise(F.lit(0.0))

    cells = F.array(*[F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), corr(a, b).alias("correlation"))
                      for a in features for b in features])
    return wide.select("label", F.inline(cells))
