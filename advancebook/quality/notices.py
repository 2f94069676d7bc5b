"""Diagnostics for write-off notices that do not match a stored disbursement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from advancebook.functions.credit import group_key
from advancebook.operators.grouping import union_all
from advancebook.operators.joins import find_hot_keys, spread_join
from advancebook.operators.sizing import materialize_if_large
from advancebook.schemas import ADVANCE_KEY

_ADVANCE_KEY_WITHOUT_AMOUNT = [column for column in ADVANCE_KEY if column != "amount"]


def unmatched_notices(
    notices: DataFrame, disbursements: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return each distinct notice that matches no stored disbursement, with a ``reason``.

    * ``in_feed``: the advance is in the feed but not stored yet; a later merge applies the notice.
    * ``other_amount``: company, person and opening date match an advance, but the amount differs.
    * ``no_such_advance``: no advance matches on company, person and opening date.
    """
    output_cols = [
        "notice_id",
        "group_code",
        "person_id",
        "opened_text",
        "amount",
        "writeoff_amount",
    ]
    keyed_notices = notices.select(*output_cols, group_key())
    all_advances = union_all(
        df.withColumn("group_key", group_key()).select(
            *ADVANCE_KEY, is_stored.alias("is_stored")
        )
        for df, is_stored in ((disbursements, lit(True)), (feed, lit(False)))
    )
    candidates = spread_join(
        all_advances,
        keyed_notices.select(_ADVANCE_KEY_WITHOUT_AMOUNT).distinct(),
        _ADVANCE_KEY_WITHOUT_AMOUNT,
    )
    advances = materialize_if_large(
        candidates.groupBy(*ADVANCE_KEY).agg(F.max("is_stored").alias("is_stored"))
    )
    amount_counts = advances.groupBy(_ADVANCE_KEY_WITHOUT_AMOUNT).agg(
        count("*").alias("amounts")
    )

    joined = keyed_notices.distinct()
    hot_keys = find_hot_keys(keyed_notices, ADVANCE_KEY, _ADVANCE_KEY_WITHOUT_AMOUNT)
    for lookup, join_keys in (
        (advances, ADVANCE_KEY),
        (amount_counts, _ADVANCE_KEY_WITHOUT_AMOUNT),
    ):
        joined = spread_join(joined, lookup, join_keys, "left", hot=hot_keys)
    reason = (
        when(col("is_stored").isNotNull(), "in_feed")
        .when(col("amounts").isNotNull(), "other_amount")
        .otherwise("no_such_advance")
    )
    unmatched = joined.filter(~col("is_stored").eqNullSafe(True))
    return unmatched.select(*output_cols, reason.alias("reason"))
