"""Predict the remote status of undecided job-order lines without calling the service.

Undecided report rows whose package has a stored remote status without error
are the labelled examples.  The model is a back-off table of message
frequencies over feature combinations, from most to least specific: store,
item code and voucher state; item and voucher state; store and voucher state;
voucher state; everything.  A row takes the most frequent message of the most
specific combination seen at least ``min_support`` times.  Training is a few
partially aggregated group-bys and prediction a few equi-joins, so both scale
with the data and no group is gathered in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.status import WORK_ORDER_RAISED
from orderlens.plans.remote import answer_keys
from orderlens.plans.report import report_detail
from orderlens.session import ensure_checkpoint_dir
from orderlens.sources.tables import scan_tables

FEATURE_LEVELS = [
    ["store_no", "alu", "voucher_status", "voucher_type"],
    ["alu", "voucher_status", "voucher_type"],
    ["store_no", "voucher_status", "voucher_type"],
    ["voucher_status", "voucher_type"],
    [],
]
FEATURES = ["store_no", "alu", "voucher_status", "voucher_type"]


def undecided_rows(spark: SparkSession, location: str) -> DataFrame:
    """Undecided report rows with their features."""
    rows = report_detail(scan_tables(spark, location))
    return rows.where(F.col("order_status") == WORK_ORDER_RAISED).select(
        "order_line_sid", "invoice_line_sid", "package_no", *FEATURES)


def labelled(rows: DataFrame, statuses: DataFrame) -> DataFrame:
    """Rows whose package has a stored status without error, with that message as label."""
    known = statuses.where(F.col("error").isNull()).select(
        "package_no", F.col("message").alias("label"))
    return rows.join(known, "package_no", "inner")


def fit(examples: DataFrame, smoothing: float = 100.0) -> DataFrame:
    """The back-off table: level, feature values, predicted message, support, confidence.

    Scores are m-estimates: (n + m * p) / (N + m), where n counts a message in
    the combination, N the combination's examples, p the message's overall
    share and m = ``smoothing``.  A combination overrides the overall most
    frequent message only when its own evidence outweighs the prior.  The
    examples are checkpointed once and read by every level; the two overall
    facts (number of examples, most frequent message) are single values.
    """
    spark = examples.sparkSession
    ensure_checkpoint_dir(spark)
    examples = examples.checkpoint(eager=True)
    total = examples.count()
    overall = examples.groupBy("label").agg(F.count(F.lit(1)).alias("g"))
    top = overall.orderBy(F.desc("g"), F.asc_nulls_first("label")).first()
    fav_label, fav_p = (top["label"], top["g"] / total) if top is not None else (None, 0.0)
    prior = overall.select(F.col("label").alias("_pl"), (F.col("g") / F.lit(total)).alias("p"))
    tables = []
    for level, cols in enumerate(FEATURE_LEVELS):
        counts = examples.groupBy(*cols, "label").agg(F.count(F.lit(1)).alias("n"))
        if cols:
            totals = (counts.groupBy(*cols).agg(F.sum("n").alias("support"))
                      .select(*[F.col(c).alias(f"_t_{c}") for c in cols], "support"))
            keys = [F.col(c).eqNullSafe(F.col(f"_t_{c}")) for c in cols]
            joined = counts.join(totals, reduce(lambda a, b: a & b, keys), "inner")
        else:
            joined = counts.withColumn("support", F.lit(total).cast("long"))
        scored = (joined.join(prior, F.col("label").eqNullSafe(F.col("_pl")), "inner")
                  .withColumn("score", (F.col("n") + smoothing * F.col("p"))
                              / (F.col("support") + smoothing)))
        best = (scored.groupBy(*cols)
                .agg(F.max(F.struct("score", F.col("label").isNull().alias("_null"),
                                    F.col("label").alias("label"))).alias("top"),
                     F.first("support").alias("support")))
        prior_score = F.lit(fav_p * smoothing) / (F.col("support") + smoothing)
        use_top = F.col("top.score") >= prior_score
        filled = [F.col(c) if c in cols else F.lit(None).cast(examples.schema[c].dataType)
                  .alias(c) for c in FEATURES]
        tables.append(best.select(
            F.lit(level).alias("level"), *filled,
            F.when(use_top, F.col("top.label")).otherwise(F.lit(fav_label).cast("string"))
            .alias("predicted"),
            "support",
            F.when(use_top, F.col("top.score")).otherwise(prior_score).alias("confidence")))
    return reduce(DataFrame.unionByName, tables).checkpoint(eager=True)


def predict(rows: DataFrame, model: DataFrame, min_support: int = 30) -> DataFrame:
    """Each row's prediction from the most specific level with enough support."""
    out = rows
    usable = model.where(F.col("support") >= min_support)
    for level, cols in enumerate(FEATURE_LEVELS):
        if not cols:
            continue
        part = (usable.where(F.col("level") == level)
                .select(*[F.col(c).alias(f"_m{level}_{c}") for c in cols],
                        F.struct("predicted", "support", "confidence", "level")
                        .alias(f"_p{level}")))
        cond = reduce(lambda a, b: a & b,
                      [F.col(c).eqNullSafe(F.col(f"_m{level}_{c}")) for c in cols])
        out = out.join(part, cond, "left").drop(*[f"_m{level}_{c}" for c in cols])
    # The level without features is one row: carried as a literal.
    overall = usable.where(F.col("level") == len(FEATURE_LEVELS) - 1).first()
    fallback = (F.struct(F.lit(overall["predicted"]).cast("string").alias("predicted"),
                         F.lit(overall["support"]).cast("long").alias("support"),
                         F.lit(overall["confidence"]).cast("double").alias("confidence"),
                         F.lit(overall["level"]).alias("level"))
                if overall is not None else F.lit(None))
    best = F.coalesce(*[F.col(f"_p{level}") for level, cols in enumerate(FEATURE_LEVELS)
                        if cols], fallback)
    return (out.withColumn("_best", best)
            .select("order_line_sid", "invoice_line_sid", "package_no",
                    F.col("_best.predicted").alias("predicted_message"),
                    F.col("_best.level").alias("level"),
                    F.col("_best.support").alias("support"),
                    F.col("_best.confidence").alias("confidence")))


def remote_status_prediction(spark: SparkSession, location: str,
                             min_support: int = 30) -> DataFrame:
    """Predicted remote status for every undecided report row, with the evidence behind it.

    The undecided rows are computed once (checkpointed) and serve both as the
    source of labelled examples and as the rows to predict.
    """
    ensure_checkpoint_dir(spark)
    rows = undecided_rows(spark, location).checkpoint(eager=True)
    model = fit(labelled(rows, answer_keys(spark, location)))
    return predict(rows, model, min_support)
