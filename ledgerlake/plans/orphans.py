"""Why payments resolve to no customer, so that each cause can be mended where it arises.

The cause depends on the payment's loan id alone. It is found once per
different id and then joined to the payments, so a frequent unknown id costs no
more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import normalize_category, trim_ws
from ledgerlake.plans.staging import first_loans
from ledgerlake.plans.upsert import latest_change_picks


def orphan_payment_causes(fct: DataFrame, loan_records: DataFrame, dim_loans: DataFrame,
                          changes: DataFrame) -> DataFrame:
    """Each payment without a customer with the first cause that applies.

    missing_loan_id: NULL or blank. loan_without_customer: the loan is known.
    loan_rejected: its record could not be read; ``reject_reason`` says why.
    loan_arrived_later: only a later change brought the loan. malformed_loan_id:
    it differs from a known id by casing or white space around it only;
    ``matched_loan_id`` is that id, the smallest of several. Else unknown_loan.
    """
    orphans = fct.where(F.col("customer_id").isNull()).select("payment_id", "loan_id", "amount")
    ids = orphans.select("loan_id").where(trim_ws(F.col("loan_id")) != "").distinct()
    recorded = first_loans(loan_records).select("loan_id", F.lit(True).alias("recorded"), "reject_reason")
    changed = (latest_change_picks(changes).where(F.col("reject_reason").isNull())
               .select("loan_id", F.lit(True).alias("changed")))
    similar = (dim_loans.groupBy(normalize_category(F.col("loan_id")).alias("normal"))
               .agg(F.min("loan_id").alias("similar")))
    cause = (F.when(F.col("recorded") & F.col("reject_reason").isNull(), "loan_without_customer")
             .when(F.col("recorded"), "loan_rejected")
             .when(F.col("changed"), "loan_arrived_later")
             .when(F.col("similar").isNotNull(), "malformed_loan_id")
             .otherwise("unknown_loan"))
    causes = (ids.join(recorded, "loan_id", "left").join(changed, "loan_id", "left")
              .withColumn("normal", normalize_category(F.col("loan_id"))).join(similar, "normal", "left")
              .withColumn("cause", cause)
              .select("loan_id", "cause", "reject_reason",
                      F.when(F.col("cause") == "malformed_loan_id", F.col("similar")).alias("matched_loan_id")))
    return (orphans.join(causes, "loan_id", "left")
            .select("payment_id", "loan_id", "amount", F.coalesce("cause", F.lit("missing_loan_id")).alias("cause"),
                    "reject_reason", "matched_loan_id"))


def _orphan_payment_causes_sql() -> str:
    from ledgerlake.plans import sql_fragments as sqlf
    from ledgerlake.plans.reports import ORPHAN_PAYMENTS_SQL
    from ledgerlake.plans.staging import LOAN_REJECTS_SQL, STG_LOANS_SQL
    from ledgerlake.plans.upsert import LOAN_UPSERT_SQL
    return f"""
WITH orphans AS (SELECT payment_id, loan_id, amount FROM ({ORPHAN_PAYMENTS_SQL}) o),
loans AS (SELECT loan_id, lower({sqlf.trim('loan_id')}) AS normal FROM ({STG_LOANS_SQL}) s),
rejects AS (SELECT loan_id, reject_reason FROM ({LOAN_REJECTS_SQL}) r WHERE reject_reason NOT IN ('duplicate', 'missing_key')),
later AS (SELECT loan_id FROM ({LOAN_UPSERT_SQL}) u),
judged AS (
  SELECT o.*, CASE WHEN o.loan_id IS NULL OR {sqlf.trim('o.loan_id')} = '' THEN 'missing_loan_id'
    WHEN o.loan_id IN (SELECT loan_id FROM loans) THEN 'loan_without_customer'
    WHEN o.loan_id IN (SELECT loan_id FROM loan_records WHERE loan_id IS NOT NULL) THEN 'loan_rejected'
    WHEN o.loan_id IN (SELECT loan_id FROM later) THEN 'loan_arrived_later'
    WHEN lower({sqlf.trim('o.loan_id')}) IN (SELECT normal FROM loans) THEN 'malformed_loan_id'
    ELSE 'unknown_loan' END AS cause
  FROM orphans o)
SELECT payment_id, loan_id, amount, cause,
  CASE WHEN cause = 'loan_rejected' THEN (SELECT min(reject_reason) FROM rejects r WHERE r.loan_id = judged.loan_id) END AS reject_reason,
  CASE WHEN cause = 'malformed_loan_id' THEN
    (SELECT min(loan_id) FROM loans l WHERE l.normal = lower({sqlf.trim('judged.loan_id')})) END AS matched_loan_id
FROM judged"""


ORPHAN_PAYMENT_CAUSES_SQL = _orphan_payment_causes_sql()
