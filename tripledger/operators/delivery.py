"""Derive the delivery state of outbox emails from the mail service's attempt log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.operators.outbox import SEND
from tripledger.operators.routing import REPORT_KEY

PENDING, RETRY = "pending", "retry"


def compute_delivery_states(
    emails: DataFrame,
    attempts: DataFrame,
    max_attempts: int = 3,
    delay_seconds: int = 10,
) -> DataFrame:
    """Return the emails marked for sending, with their `state`, `attempts` and `next_attempt_at`.

    Any successful attempt marks an email as delivered. Authentication failures are not retried,
    since they would fail again. Log rows may be duplicated or missing, so the attempt count is
    the highest `attempt_no`.
    """
    attempt_summary = attempts.groupBy(*REPORT_KEY).agg(
        F.max("attempt_no").alias("attempts"),
        F.max("attempted_at").alias("last_attempt_at"),
        F.bool_or(F.col("result") == "sent").alias("was_sent"),
        F.bool_or(F.col("result") == "auth_failed").alias("was_refused"),
    )
    state = (
        F.when(F.isnull("attempts"), PENDING)
        .when(F.col("was_sent"), "delivered")
        .when(F.col("was_refused"), "auth_failed")
        .when(F.col("attempts") >= max_attempts, "exhausted")
        .otherwise(RETRY)
    )
    retry_at = F.col("last_attempt_at") + F.make_dt_interval(secs=F.lit(delay_seconds))
    return (
        emails.filter(F.col("decision") == SEND)
        .join(attempt_summary, REPORT_KEY, "left")
        .withColumns(
            {"state": state, "next_attempt_at": F.when(state == RETRY, retry_at)}
        )
        .fillna(0, ["attempts"])
        .drop("was_sent", "was_refused")
    )


def mail_queue(states: DataFrame) -> DataFrame:
    """Return the emails that are pending or awaiting retry, with the columns needed to send."""
    queue_cols = [
        *REPORT_KEY,
        "branch_id",
        "send_order",
        "state",
        "attempts",
        "next_attempt_at",
    ]
    header_cols = ["from_header", "to_header", "cc_header", "envelope", "subject"]
    queued = states.filter(F.col("state").isin(PENDING, RETRY))
    return queued.select(*queue_cols, *header_cols, "html_body", "attachment_name")


def stray_attempts(attempts: DataFrame, states: DataFrame) -> DataFrame:
    """Find attempts matching no email marked for sending, such as a manually sent empty report."""
    return attempts.join(states, REPORT_KEY, "left_anti").distinct()
