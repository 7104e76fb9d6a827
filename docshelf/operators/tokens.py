"""Extract JSON Web Token (JWT) expiry times from a request log. Signatures are never verified."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshelf.functions import json_values as J
from docshelf.functions.scalars import epoch_seconds, quoted


def with_token_expiry(df: DataFrame, token_col: str = "bearer_token") -> DataFrame:
    """Add the token's ``status`` and, if its ``exp`` claim is an integer, ``expires_on``.

    The status is 'bad_format' if the payload segment is missing, 'bad_payload' if it isn't a
    base64url-encoded UTF-8 JSON object, 'missing_exp' if the claim is absent or null, else 'ok'.
    """
    standard_base64 = (
        "replace(replace(trim(TRAILING '=' FROM _piece), '-', '+'), '_', '/')"
    )
    decoded_payload = rf"""CASE WHEN _piece RLIKE r'^[\w-]*+=*+\z'
        THEN try_validate_utf8(CAST(try_to_binary({standard_base64}, 'base64') AS STRING)) END"""
    df = df.withColumn(
        "_piece", F.expr(f"get(split({quoted(token_col)}, '[.]', 3), 1)")
    )
    df = J.with_parsed_json(
        df.withColumn("_text", F.expr(decoded_payload)), "_text", "_claims"
    )
    status = f"""CASE
        WHEN _piece IS NULL THEN 'bad_format'
        WHEN NOT {J.is_object('_claims')} THEN 'bad_payload'
        WHEN {J.is_absent_or_null('_exp')} THEN 'missing_exp'
        ELSE 'ok' END"""
    return (
        df.withColumn("_exp", F.expr(J.member("_claims", "exp")))
        .withColumns(
            {"status": F.expr(status), "expires_on": F.expr(J.as_long("_exp"))}
        )
        .drop("_piece", "_text", "_claims", "_exp")
    )


def token_usage_by_caller(requests: DataFrame) -> DataFrame:
    """Count each caller's requests with an unreadable or expired token.

    Tokens are decoded during the scan, and only expired tokens are shuffled.
    """
    classified = (
        with_token_expiry(requests)
        .withColumn("sent_at", F.floor(epoch_seconds("requested_at")).cast("bigint"))
        .selectExpr(
            "request_id",
            "caller_id",
            "expires_on IS NULL AS unreadable",
            "CASE WHEN sent_at >= expires_on THEN sent_at END AS expired_at",
            "CASE WHEN sent_at >= expires_on THEN bearer_token END AS expired_token",
        )
        .distinct()
    )
    return classified.groupBy("caller_id").agg(
        F.count("*").alias("requests"),
        F.count_if("unreadable").alias("unreadable_requests"),
        F.count("expired_at").alias("expired_requests"),
        F.count_distinct("expired_token").alias("expired_tokens"),
        F.max("expired_at").alias("last_expired_at"),
    )
