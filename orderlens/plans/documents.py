"""Follow-up chains between documents: invoices follow orders, returns follow invoices.

Chains are resolved by pointer doubling: every document keeps a pointer to
an ancestor and the number of moves to reach it, and each round replaces the
pointer by the pointer's own pointer.  A chain of depth d resolves in about
log2(d) rounds, each joining the documents still on their way to the pointer
table; no chain is walked in one task or on the driver.  Documents on or leading into a cycle never
reach a root, and the loop stops at the first round that resolves nothing
new.  Each round's state is checkpointed to the shared checkpoint folder to
cut lineage, so a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.filters import eligible_orders
from orderlens.operators.measures import AMOUNT
from orderlens.session import ensure_checkpoint_dir
from orderlens.sources.tables import read_table, scan_tables

RETURN_RECEIPT_TYPE = 1


def chain_roots(document: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Per document: ``root_sid`` and ``depth`` of its follow-up chain, NULL when cyclic."""
    spark = document.sparkSession
    ensure_checkpoint_dir(spark)
    docs = document.select("sid", "ref_order_sid")
    known = document.select(F.col("sid").alias("p_sid"))
    start = docs.join(known, docs["ref_order_sid"] == known["p_sid"], "left")
    has_parent = F.col("p_sid").isNotNull()
    state = start.select(
        F.col("sid").alias("node"),
        F.when(has_parent, F.col("p_sid")).otherwise(F.col("sid")).alias("ptr"),
        F.when(has_parent, 1).otherwise(0).cast("long").alias("hops"),
        (~has_parent).alias("done"))
    state = state.checkpoint(eager=True)
    resolved, walking = state.where("done"), state.where(~F.col("done"))
    for _ in range(max_rounds):
        ahead = resolved.unionByName(walking).select(
            F.col("node").alias("a_node"), F.col("ptr").alias("a_ptr"),
            F.col("hops").alias("a_hops"), F.col("done").alias("a_done"))
        stepped = (walking.join(ahead, walking["ptr"] == ahead["a_node"], "inner")
                   .select("node", F.col("a_ptr").alias("ptr"),
                           (F.col("hops") + F.col("a_hops")).alias("hops"),
                           F.col("a_done").alias("done")).checkpoint(eager=True))
        arrived, walking = stepped.where("done"), stepped.where(~F.col("done"))
        if arrived.isEmpty():
            break
        resolved = resolved.unionByName(arrived)
    return resolved.unionByName(walking).select(F.col("node").alias("sid"),
                        F.when(F.col("done"), F.col("ptr")).alias("root_sid"),
                        F.when(F.col("done"), F.col("hops")).cast("int").alias("depth"))


def follow_up_chain_root(spark: SparkSession, location: str) -> DataFrame:
    """Every document's chain of follow-up references resolved to the document that started it."""
    document = read_table(spark, location, "document")
    roots = chain_roots(document)
    types = document.select(F.col("sid").alias("r_sid"),
                            F.col("receipt_type").alias("root_receipt_type"))
    return (roots.join(types, roots["root_sid"] == types["r_sid"], "left")
            .select("sid", "root_sid", "depth", "root_receipt_type"))


def order_returns(spark: SparkSession, location: str) -> DataFrame:
    """Per reported order, the return documents tracing back to it, their lines and quantity."""
    tables = scan_tables(spark, location)
    roots = chain_roots(tables.document)
    returns = (tables.document.where(F.col("receipt_type") == RETURN_RECEIPT_TYPE)
               .select(F.col("sid").alias("ret_sid"))
               .join(roots, F.col("ret_sid") == roots["sid"], "inner")
               .select("ret_sid", "root_sid"))
    lines = (tables.document_item
             .join(returns, F.col("doc_sid") == returns["ret_sid"], "left_semi")
             .groupBy("doc_sid")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("qty").alias("q")))
    per_return = returns.join(lines, returns["ret_sid"] == lines["doc_sid"], "left")
    orders = eligible_orders(tables.document).select(F.col("sid").alias("sid"))
    return (per_return.join(orders, per_return["root_sid"] == orders["sid"], "inner")
            .groupBy("sid")
            .agg(F.count(F.lit(1)).alias("returns"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("returned_lines"),
                 F.coalesce(F.sum("q"), F.lit(0)).cast(AMOUNT).alias("returned_qty")))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB): walk each chain one step at a time.

FOLLOW_UP_CHAIN_ROOT_SQL = """
WITH RECURSIVE walk(start, cur, depth, seen, cyclic) AS (
  SELECT sid, sid, 0, [sid], false FROM document
  UNION ALL
  SELECT w.start, p.sid, w.depth + 1, list_append(w.seen, p.sid), list_contains(w.seen, p.sid)
  FROM walk w
  JOIN document c ON c.sid = w.cur
  JOIN document p ON p.sid = c.ref_order_sid
  WHERE NOT w.cyclic
),
ends AS (
  SELECT start, bool_or(cyclic) AS cyclic, arg_max(cur, depth) AS root, max(depth) AS depth
  FROM walk GROUP BY start
)
SELECT e.start AS sid,
       CASE WHEN NOT e.cyclic THEN e.root END AS root_sid,
       CAST(CASE WHEN NOT e.cyclic THEN e.depth END AS INTEGER) AS depth,
       CASE WHEN NOT e.cyclic THEN d.receipt_type END AS root_receipt_type
FROM ends e LEFT JOIN document d ON d.sid = e.root
"""

ORDER_RETURNS_SQL = f"""
WITH roots AS ({FOLLOW_UP_CHAIN_ROOT_SQL}),
rets AS (SELECT d.sid AS ret_sid, r.root_sid FROM document d JOIN roots r ON r.sid = d.sid
         WHERE d.receipt_type = 1 AND r.root_sid IS NOT NULL)
SELECT h.sid, count(DISTINCT rets.ret_sid) AS returns,
       CAST(count(i.sid) AS BIGINT) AS returned_lines,
       CAST(COALESCE(sum(i.qty), 0) AS DECIMAL(38,8)) AS returned_qty
FROM rets
JOIN document h ON h.sid = rets.root_sid
LEFT JOIN document_item i ON i.doc_sid = rets.ret_sid
WHERE (h.receipt_type = 2 OR h.receipt_type IS NULL) AND h.status = 4
  AND h.order_doc_no IS NOT NULL AND h.store_no IS NOT NULL AND h.store_no NOT IN (48, 65)
GROUP BY h.sid
"""
