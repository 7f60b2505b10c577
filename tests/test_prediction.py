"""Remote status prediction: held-out accuracy against always predicting the commonest message."""

from __future__ import annotations

import pyspark.sql.functions as F

from orderlens.plans import prediction as P
from orderlens.plans.remote import answer_keys


def test_backoff_model_beats_majority_on_held_out_packages(spark, sf001):
    rows = P.undecided_rows(spark, sf001)
    examples = P.labelled(rows, answer_keys(spark, sf001)).cache()
    held_out = F.abs(F.xxhash64("package_no")) % 4 == 0
    train, test = examples.where(~held_out), examples.where(held_out)
    model = P.fit(train)
    scored = P.predict(test.drop("label"), model).join(
        test.select("order_line_sid", "label"), "order_line_sid")
    hits = scored.where(F.col("predicted_message").eqNullSafe(F.col("label"))).count()
    total = scored.count()
    majority = (train.groupBy("label").count().orderBy(F.desc("count")).first()["label"])
    baseline = test.where(F.col("label").eqNullSafe(F.lit(majority))).count()
    assert total == test.count() > 0
    assert hits >= baseline


def test_every_undecided_row_gets_one_prediction(spark, sf001):
    out = P.remote_status_prediction(spark, sf001)
    rows = P.undecided_rows(spark, sf001)
    assert out.count() == rows.count()
    assert out.where(F.col("level").isNull()).count() == 0
