"""Joins and per-key reductions behind the job-order report.

All joins are equi-joins that Spark plans as shuffle (sort-merge) joins or,
when adaptive execution measures one side below the broadcast threshold at
run time, as broadcast joins.  No side is hinted for broadcast: every table
here grows with the business.  Per-key reductions (latest voucher line,
follow-up counts, gift cards) are aggregations with a map-side partial step,
so a key that holds a large share of the rows is combined before the shuffle
instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.sequences import latest_per_key

# Tender name of the central gift card; matched exactly (case and spaces matter).
GIFT_CARD_TENDER = "Central GiftCard"


def doc_sid_text(col: Column | str) -> Column:
    """Plain decimal text of an id, the form invoice lines use to point at orders."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def invoice_candidates(document_item: DataFrame) -> DataFrame:
    """Lines that can record a delivery: a reference text and a non-empty package.

    Any document type or status qualifies.  Columns are prefixed ``i_``.
    """
    return (document_item
            .where(F.col("udf5_string").isNotNull()
                   & F.col("package_no").isNotNull() & (F.col("package_no") != ""))
            .select(F.col("sid").alias("i_sid"), F.col("doc_sid").alias("i_doc_sid"),
                    F.col("udf5_string").alias("i_ref"),
                    F.col("invn_sbs_item_sid").alias("i_item"),
                    F.col("package_no").alias("i_package"),
                    F.col("qty").alias("i_qty"), F.col("price").alias("i_price"),
                    F.col("disc_amt").alias("i_disc_amt")))


def invoice_match_condition(lines: DataFrame, candidates: DataFrame) -> Column:
    """Order line ``o`` (columns doc_sid, invn_sbs_item_sid, package_no) meets invoice line ``i``.

    The reference text must equal the order's id text exactly (no trimming,
    so ' 123' or '0123' never match 123); item and package compare exactly.
    """
    return ((candidates["i_ref"] == doc_sid_text(lines["doc_sid"]))
            & (candidates["i_item"] == lines["invn_sbs_item_sid"])
            & (candidates["i_package"] == lines["package_no"]))


def latest_voucher_lines(vou_item: DataFrame) -> DataFrame:
    """Newest voucher line per (item_sid, item_note1).

    NULL or '' notes form no group.  The newest line has the latest time,
    a NULL time counting as later than every time; ties go to the highest
    ``vou_sid``, a NULL ``vou_sid`` ranking lowest.  ``lines`` counts the
    group's rows, repeats included.  One aggregation, partially combined on
    the map side, so a hot (item, note) pair never lands whole in one task.
    """
    notes = vou_item.where(F.col("item_note1").isNotNull() & (F.col("item_note1") != ""))
    order = [F.col("created_datetime").isNull(), F.col("created_datetime"), F.col("vou_sid")]
    return latest_per_key(notes, ["item_sid", "item_note1"], order,
                          ["vou_sid", "created_datetime"],
                          {"lines": F.count(F.lit(1))})


def latest_voucher_state(vou_item: DataFrame, voucher: DataFrame) -> DataFrame:
    """Latest voucher line per (item, package) with its voucher's status and type.

    Columns: ``v_item``, ``v_package``, ``v_sid``, ``v_status``, ``v_type``.
    A line whose voucher header is missing keeps NULL status and type.
    """
    latest = latest_voucher_lines(vou_item)
    headers = voucher.select(F.col("sid").alias("v_sid"), F.col("status").alias("v_status"),
                             F.col("vou_type").alias("v_type"))
    return (latest.join(headers, latest["vou_sid"] == headers["v_sid"], "left")
            .select(F.col("item_sid").alias("v_item"), F.col("item_note1").alias("v_package"),
                    F.col("vou_sid").alias("v_vou_sid"), "v_status", "v_type"))


def follow_up_counts(document: DataFrame) -> DataFrame:
    """Per referenced document id, how many documents follow it up directly."""
    return (document.where(F.col("ref_order_sid").isNotNull())
            .groupBy("ref_order_sid").agg(F.count(F.lit(1)).alias("follow_ups")))


def gift_card_tenders(tender: DataFrame) -> DataFrame:
    """Per document: number of central gift card tenders and their amount.

    ``amount`` is the largest non-NULL amount, which is the amount whenever
    there is exactly one card; documents with several cards are flagged by
    ``cards`` and handled by the caller.
    """
    return (tender.where(F.col("tender_name") == GIFT_CARD_TENDER)
            .groupBy("doc_sid")
            .agg(F.count(F.lit(1)).alias("cards"), F.max("amount").alias("card_amount")))


def gift_card_amount(cards: Column, amount: Column) -> Column:
    """The order's gift card amount: 0 with none, fail with two or more."""
    return (F.when(cards > 1, F.raise_error(F.concat(
                F.lit("more than one central gift card tender on order "),
                F.col("sid").cast("string"))))
            .otherwise(F.coalesce(amount, F.lit(0).cast("decimal(18,4)")))
            .cast("decimal(18,4)"))


def attach_order_facts(headers: DataFrame, document: DataFrame, tender: DataFrame) -> DataFrame:
    """Headers with ``follow_ups``, ``followed_up`` and ``gift_card`` attached.

    Both facts are keyed by header id, so both joins share one partitioning of
    the headers.  The gift card guard fails the job when an attached header
    has two or more gift card tenders; unattached documents are never checked.
    """
    follow = follow_up_counts(document)
    cards = gift_card_tenders(tender)
    joined = (headers
              .join(follow, headers["sid"] == follow["ref_order_sid"], "left")
              .join(cards, headers["sid"] == cards["doc_sid"], "left"))
    return (joined
            .withColumn("follow_ups", F.coalesce(F.col("follow_ups"), F.lit(0).cast("bigint")))
            .withColumn("followed_up", F.col("follow_ups") > 0)
            .withColumn("gift_card", gift_card_amount(F.col("cards"), F.col("card_amount")))
            .drop("ref_order_sid", "doc_sid", "cards", "card_amount"))


def match_invoice_lines(lines: DataFrame, document_item: DataFrame) -> DataFrame:
    """Left join order lines to every invoice line recording their delivery (``i_`` columns).

    A line may match several invoice lines (one row each) or none (one row
    with NULL ``i_`` columns).  Every document line is a candidate, of any
    document type or status.
    """
    candidates = invoice_candidates(document_item)
    return lines.join(candidates, invoice_match_condition(lines, candidates), "left")


def attach_latest_voucher(rows: DataFrame, vou_item: DataFrame, voucher: DataFrame) -> DataFrame:
    """Left join rows (``invn_sbs_item_sid``, ``package_no``) to their latest voucher state."""
    state = latest_voucher_state(vou_item, voucher)
    return rows.join(state, (rows["invn_sbs_item_sid"] == state["v_item"])
                     & (rows["package_no"] == state["v_package"]), "left")
