"""Firm exit models and the evaluation of their predicted probabilities.

The exit panel (2012 firms alive that year) gets a seeded 20% holdout and five
folds on the rest. Out-of-fold logit probabilities of the training rows and
holdout probabilities from the full training fit form the scored table
``(model, comp_id, fold, y, prob)``; fold is NULL on holdout rows. Every score_*
job evaluates that table with the metrics of :mod:`tabsight.operators.metrics`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.operators import metrics as M
from tabsight.operators.classification import (
    average_marginal_effects,
    coefficient_rows,
    fit_logit,
    fit_logits_by_fold,
    logit_probability,
)
from tabsight.operators.ranking import materialize, null_safe_join
from tabsight.operators.relational import result_frame, with_scalars
from tabsight.operators.sampling import assign_folds, exact_split
from tabsight.plans.firms import exit_panel_rows

HOLDOUT_SEED = 20120101
FOLD_SEED = 20120102
FN_COST, FP_COST = 10.0, 1.0
NUMERIC_TERMS = ["ln_sales", "ln_sales_sq", "d1_ln_sales", "age", "flag_asset_problem", "share_eq_bs"]


def exit_design(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[str], dict[str, list[str]]]:
    """Exit panel with logit regressors; ind2 dummies use the smallest code as base."""
    rows = exit_panel_rows(spark, base_dir).withColumn("ln_sales_sq", F.col("ln_sales") * F.col("ln_sales"))
    rows = materialize(rows.withColumn("y", F.col("exit").cast("int")))
    codes = sorted(r[0] for r in rows.select("ind2").where(F.col("ind2").isNotNull()).distinct().collect())
    dummies = {f"ind2_{c}": F.when(F.col("ind2").isNull(), F.lit(None)).otherwise((F.col("ind2") == c).cast("double")) for c in codes[1:]}
    rows = rows.withColumns(dummies) if dummies else rows
    for t in NUMERIC_TERMS:
        rows = rows.withColumn(t, F.col(t).cast("double"))
    return rows, NUMERIC_TERMS + list(dummies), {"ind2": list(dummies)}


def exit_logit_margins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logit of exit: coefficients, inverse-information errors, z, p, deviance and average marginal effects."""
    rows, terms, groups = exit_design(spark, base_dir)
    fit = fit_logit(rows, "y", terms)
    ame = average_marginal_effects(rows, fit, NUMERIC_TERMS, groups)
    out = [(t, b, s, z, p, None if b is None else ame.get(t), fit.deviance) for t, b, s, z, p in coefficient_rows(fit)]
    return result_frame(
        spark, out, "term string, estimate double, std_error double, z double, p double, ame double, deviance double"
    )


def split_rows(rows: DataFrame) -> DataFrame:
    """Seeded exact 20% holdout, and folds 1-5 on the training part (fold NULL on the holdout)."""
    parts = exact_split(rows, "comp_id", 0.8, HOLDOUT_SEED)
    train = assign_folds(parts.where(F.col("part") == "train"), "comp_id", 5, FOLD_SEED)
    hold = parts.where(F.col("part") == "holdout").withColumn("fold", F.lit(None).cast("int"))
    return train.unionByName(hold)


def logit_scores(rows: DataFrame, terms: list[str], model: str = "logit") -> DataFrame:
    """Out-of-fold probabilities on training rows and full-fit probabilities on the holdout.

    The five leave-one-fold-out fits and the full training fit share their
    Newton passes (:func:`fit_logits_by_fold`).
    """
    rows = materialize(split_rows(rows).select("comp_id", "fold", "y", *terms))
    fits = fit_logits_by_fold(rows.where(F.col("fold").isNotNull()), "y", terms, [1, 2, 3, 4, 5])
    parts = []
    for k in range(1, 6):
        parts.append(rows.where(F.col("fold") == k).select("comp_id", "fold", "y", logit_probability(terms, fits[k]).alias("prob")))
    parts.append(rows.where(F.col("fold").isNull()).select("comp_id", "fold", "y", logit_probability(terms, fits[0]).alias("prob")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("model", F.lit(model))


def exit_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored table of the exit logit: (model, comp_id, fold, y, prob)."""
    rows, terms, _ = exit_design(spark, base_dir)
    return materialize(logit_scores(rows, terms))


def known_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """All firms with a known probability: out-of-fold for the training firms, from the full fit for the holdout."""
    return exit_scores(spark, base_dir).where(F.col("prob").isNotNull())


def score_probability_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Root Brier score, accuracy and Cohen's kappa of exit probabilities (class 1 when prob >= 0.5)."""
    s = known_scores(spark, base_dir)
    cls = (F.col("prob") >= 0.5).cast("double")
    agg = s.agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("prob") - F.col("y")) ** 2).alias("_mse"),
        F.avg((cls == F.col("y")).cast("double")).alias("accuracy"), F.avg(cls).alias("_pc"),
        F.avg(F.col("y").cast("double")).alias("event_rate"), F.avg("prob").alias("mean_prob"),
    )
    pe = F.col("_pc") * F.col("event_rate") + (1 - F.col("_pc")) * (1 - F.col("event_rate"))
    return agg.select(
        F.col("n").cast("long"), F.sqrt("_mse").alias("rmse"), "accuracy",
        F.when(pe != 1, (F.col("accuracy") - pe) / (1 - pe)).alias("kappa"), "mean_prob", "event_rate",
    )


def score_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts at threshold 0.5 and at the mean predicted probability."""
    s = known_scores(spark, base_dir)
    staged = with_scalars(s, _mean=F.avg("prob"))
    parts = []
    for kind, thr in (("half", F.lit(0.5)), ("mean", F.col("_mean"))):
        pos = F.col("prob") >= thr
        yy = F.col("y") == 1
        parts.append(staged.agg(
            F.lit(kind).alias("threshold_kind"), F.first(thr).alias("threshold"),
            F.count_if(pos & yy).alias("tp"), F.count_if(pos & ~yy).alias("fp"),
            F.count_if(~pos & ~yy).alias("tn"), F.count_if(~pos & yy).alias("fn"),
        ))
    out = parts[0].unionByName(parts[1])
    return out.select(
        "threshold_kind", F.col("threshold").cast("double"), "tp", "fp", "tn", "fn",
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).alias("sensitivity"),
        F.try_divide(F.col("tn"), F.col("tn") + F.col("fp")).alias("specificity"),
    )


# Thresholds of the sweep: 0.05 to 0.75 in steps of 0.05.
SWEEP = [round(0.05 * i, 2) for i in range(1, 16)]


def score_threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """True and false positive rates at thresholds 0.05 to 0.75 (positive when prob >= threshold)."""
    s = known_scores(spark, base_dir)
    rows = s.select("y", F.explode(F.array(*[F.lit(t) for t in SWEEP])).alias("threshold"), "prob")
    pos = F.col("prob") >= F.col("threshold")
    agg = rows.groupBy("threshold").agg(
        F.count_if(pos & (F.col("y") == 1)).alias("tp"), F.count_if(F.col("y") == 1).alias("P"),
        F.count_if(pos & (F.col("y") == 0)).alias("fp"), F.count_if(F.col("y") == 0).alias("N"),
    )
    return agg.select(
        "threshold", F.try_divide(F.col("tp"), F.col("P")).alias("tpr"), F.try_divide(F.col("fp"), F.col("N")).alias("fpr")
    )


def score_roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full ROC curve of exit probabilities."""
    return M.roc_curve(known_scores(spark, base_dir)).select("threshold", "tp", "fp", "tpr", "fpr")


def score_auc_by_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    """AUC per cross-validation fold (holdout firms are in none) and the unweighted mean over folds (fold NULL)."""
    per = M.auc(known_scores(spark, base_dir).where(F.col("fold").isNotNull()), ["fold"])
    mean = per.agg(F.lit(None).cast("int").alias("fold"), F.sum("n").alias("n"), F.avg("auc").alias("auc"))
    return per.select(F.col("fold").cast("int"), "n", "auc").unionByName(mean.select("fold", F.col("n").cast("long"), "auc"))


def score_expected_loss_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected loss per firm at every ROC threshold (FN 10, FP 1), flagging the lowest-threshold minimum."""
    roc = M.with_cost(M.roc_curve(known_scores(spark, base_dir)), FP_COST, FN_COST)
    best = roc.agg(F.min_by("threshold", F.struct("loss", "threshold")).alias("_best"))
    j = null_safe_join(roc, F.broadcast(best), [])
    return j.select("threshold", "loss", (F.col("threshold") == F.col("_best")).alias("best"))


def cost_optimum(roc: DataFrame, by: list[str], fp_cost: float = FP_COST, fn_cost: float = FN_COST) -> DataFrame:
    """The ROC point of each group that is best under the costs of both errors and the group's share of events."""
    prev = F.col("P") / (F.col("P") + F.col("N"))
    w = (1 - prev) / (F.lit(fn_cost / fp_cost) * prev)
    return M.best_threshold(roc, w, by)


def score_best_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Youden-optimal threshold, unweighted and weighted by cost (FN 10) and prevalence."""
    roc = M.with_cost(M.roc_curve(known_scores(spark, base_dir)), FP_COST, FN_COST)
    youden = M.best_threshold(roc, F.lit(1.0)).withColumn("kind", F.lit("youden"))
    cost = cost_optimum(roc, []).withColumn("kind", F.lit("cost"))
    both = youden.unionByName(cost)
    return both.select(
        "kind", "threshold", F.col("tpr").alias("sensitivity"), (1 - F.col("fpr")).alias("specificity"), "loss"
    )


def score_calibration(spark: SparkSession, base_dir: str, bins: int = 10) -> DataFrame:
    """Ten equal-width right-closed probability bins (the first includes 0), empty bins kept."""
    s = known_scores(spark, base_dir)
    b = F.greatest(F.ceil(F.col("prob") * bins).cast("int"), F.lit(1))
    agg = s.withColumn("bin", b).groupBy("bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("prob").alias("mean_prob"), F.avg(F.col("y").cast("double")).alias("event_rate")
    )
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(agg, "bin", "left").select(
        "bin", ((F.col("bin") - 1) / bins).alias("lower"), (F.col("bin") / bins).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean_prob", "event_rate",
    )


def cv_threshold(scored: DataFrame, fp_cost: float = FP_COST, fn_cost: float = FN_COST) -> DataFrame:
    """Per model: mean of fold cost-optimal thresholds and losses, and the holdout loss at the mean threshold."""
    train = scored.where(F.col("fold").isNotNull() & F.col("prob").isNotNull())
    roc = M.with_cost(M.roc_curve(train, ["model", "fold"]), fp_cost, fn_cost)
    best = cost_optimum(roc, ["model", "fold"], fp_cost, fn_cost)
    # The curve's end points (+-inf) mean "all negative" / "all positive"; on the probability scale those are 1 and 0.
    clamped = F.greatest(F.least(F.col("threshold"), F.lit(1.0)), F.lit(0.0))
    per_model = best.groupBy("model").agg(F.avg(clamped).alias("cv_threshold"), F.avg("loss").alias("cv_loss"))
    hold = scored.where(F.col("fold").isNull() & F.col("prob").isNotNull())
    j = hold.join(per_model, "model")
    pos = F.col("prob") > F.col("cv_threshold")
    hold_loss = j.groupBy("model").agg(
        F.count(F.lit(1)).alias("holdout_n"),
        ((F.lit(fp_cost) * F.count_if(pos & (F.col("y") == 0)) + F.lit(fn_cost) * F.count_if(~pos & (F.col("y") == 1)))
         / F.count(F.lit(1))).alias("holdout_loss"),
    )
    return per_model.join(hold_loss, "model", "left").select(
        "model", "cv_threshold", "cv_loss", "holdout_loss", F.coalesce("holdout_n", F.lit(0)).cast("long").alias("holdout_n")
    )


def score_cv_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost-optimal thresholds averaged over folds per model, applied to the holdout."""
    from tabsight.plans.exit_models import exit_model_scores

    return cv_threshold(exit_model_scores(spark, base_dir))
