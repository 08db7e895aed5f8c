"""Extract company attributes and errors from a provider's recorded profile responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.companies import company_attributes, parse_profile
from closebell.settings import MAX_ATTEMPTS
from closebell.tables import COMPANY_ATTRIBUTES


def with_parsed_profile(fetches: DataFrame) -> DataFrame:
    """Replace `payload` with the parsed `profile` so that large payloads are never shuffled."""
    return fetches.withColumn("profile", parse_profile(F.col("payload"))).drop(
        "payload"
    )


def resolve_profile_requests(
    fetches: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return the request outcome for each ticker and `round_no`.

    Only the first `max_attempts` responses are considered. The request succeeds on the first one that
    is a JSON object, even an empty one. Otherwise the error comes from the last of those attempts.
    """
    attempt_expr = "row_number() OVER (PARTITION BY ticker, round_no ORDER BY fetch_id) AS attempts"
    return _summarize_attempts(
        with_parsed_profile(fetches)
        .selectExpr("*", attempt_expr)
        .filter(f"attempts <= {max_attempts}")
    )


def resolve_latest_profile_requests(
    fetches: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Like `resolve_profile_requests`, but only for each ticker's highest `round_no`."""
    window_clause = "OVER (PARTITION BY ticker ORDER BY round_no DESC, fetch_id)"
    ranked_df = with_parsed_profile(fetches).selectExpr(
        "*", f"row_number() {window_clause} AS attempts"
    )
    attempts_df = ranked_df.filter(f"attempts <= {max_attempts}").selectExpr(
        "*", f"first(round_no) {window_clause} AS latest"
    )
    return _summarize_attempts(attempts_df.filter("round_no = latest"))


def _summarize_attempts(attempts_df: DataFrame) -> DataFrame:
    # Successes sort before failures; the earliest success and the latest failure come first.
    sort_key = "struct(profile IS NULL, if(profile IS NULL, -attempts, attempts))"
    outcomes_df = attempts_df.groupBy("ticker", "round_no").agg(
        F.expr(
            f"min_by(struct(attempts, profile, error_type, error_msg), {sort_key}) AS answer"
        )
    )
    return (
        outcomes_df.select("ticker", "round_no", "answer.*")
        .withColumns(company_attributes())
        .selectExpr(
            "ticker",
            "round_no",
            "attempts",
            "profile IS NOT NULL AS succeeded",
            *COMPANY_ATTRIBUTES,
            "if(profile IS NULL, error_type, NULL) AS error_type",
            "if(profile IS NULL, error_msg, NULL) AS error_msg",
        )
    )
