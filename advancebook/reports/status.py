"""Credit status reports: current summaries, client history and status transitions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    inline,
    least,
    lit,
    row_number,
    struct,
    transform,
    when,
)

from advancebook.functions.credit import (
    ACTIVE,
    BLOCKED,
    INACTIVE,
    client_status,
    group_key,
    has_writeoff,
    loss_date,
)
from advancebook.functions.dates import month_start
from advancebook.functions.money import coalesce_zero, total
from advancebook.functions.text import fold
from advancebook.operators.enrichment import (
    ensure_opened_date,
    filter_valid_opened_date,
)
from advancebook.operators.grouping import union_all
from advancebook.operators.joins import find_hot_keys, spread_join
from advancebook.operators.rollups import (
    count_rows_per_client,
    client_ids,
    aggregate_by_borrower,
    standing_totals,
)
from advancebook.operators.sizing import materialize_if_large


def person_credit_flags(disbursements: DataFrame) -> DataFrame:
    """Return a write-off flag and disbursement count per borrower, including unregistered ones."""
    return disbursements.groupBy("person_id").agg(
        (count_if(has_writeoff()) > 0).cast("int").alias("has_writeoff"),
        count("*").alias("disbursements"),
    )


def status_summary(clients: DataFrame, disbursements: DataFrame) -> DataFrame:
    """Aggregate clients, payouts and write-offs by status, sorted by descending client count.

    The ``disbursements`` column counts only positive amounts, while ``amount`` is net of reversals.
    If ``clients`` has precomputed totals, the disbursements input is not read.
    """
    if "lending" in clients.columns:
        client_totals = clients.groupBy("client_id", "lending").agg(
            count("*").alias("copies")
        )
        client_totals = client_totals.select("client_id", "copies", "lending.*")
    else:
        borrower_totals = aggregate_by_borrower(disbursements, *standing_totals())
        client_totals = count_rows_per_client(clients).join(
            borrower_totals, "client_id", "left"
        )
    row_count = col("copies")
    return (
        client_totals.groupBy(
            client_status("disbursements", "writeoffs").alias("status")
        )
        .agg(
            count("client_id").alias("clients"),
            coalesce_zero(F.sum(row_count * col("payouts"))).alias("disbursements"),
            total(row_count * col("amount")).alias("amount"),
            coalesce_zero(F.sum(row_count * col("writeoffs"))).alias("writeoffs"),
            total(row_count * col("writeoff_amount")).alias("writeoff_amount"),
        )
        .orderBy(desc("clients"), "status")
    )


def status_matrix(
    clients: DataFrame, disbursements: DataFrame, companies: DataFrame
) -> DataFrame:
    """Aggregate companies, clients, disbursements and amount by company status and client status.

    Disbursements without a matching client and company are excluded. ``rank`` is the row number
    within each client status, ordered by company status. Precomputed client statuses are reused.

    Company and client counts use separate hash aggregations, so only one row per company is
    sorted to select a representative spelling of the company status.
    """
    account_totals = materialize_if_large(
        disbursements.groupBy(col("person_id").alias("client_id"), group_key()).agg(
            *standing_totals()
        )
    )
    company_statuses = companies.groupBy(
        group_key(), fold("company_status").alias("status_key")
    ).agg(F.min("company_status").alias("company_status"), count("*").alias("entries"))
    hot_keys = find_hot_keys(account_totals, "client_id", "group_key")
    accounts_with_status = spread_join(
        account_totals,
        _get_borrower_statuses(clients, account_totals),
        "client_id",
        hot=hot_keys,
    )
    company_totals = accounts_with_status.groupBy("group_key", "status").agg(
        F.sum(col("copies") * col("disbursements")).alias("disbursements"),
        total(col("copies") * col("amount")).alias("amount"),
    )
    grouping_cols = ["status_key", "status"]
    client_counts = (
        spread_join(
            accounts_with_status,
            company_statuses.select("group_key", "status_key"),
            "group_key",
            hot=hot_keys,
        )
        .groupBy(grouping_cols)
        .agg(count_distinct("client_id").alias("clients"))
    )
    partial_totals = union_all(
        [company_totals.join(company_statuses, "group_key"), client_counts]
    )
    status_totals = partial_totals.groupBy(grouping_cols).agg(
        F.min("company_status").alias("company_status"),
        count("group_key").alias("companies"),
        F.sum("clients").alias("clients"),
        F.sum(col("entries") * col("disbursements")).alias("disbursements"),
        total(col("entries") * col("amount")).alias("amount"),
    )
    rank = row_number().over(Window.partitionBy("status").orderBy("status_key"))
    metric_cols = ["companies", "clients", "disbursements", "amount"]
    return (
        status_totals.withColumn("rank", rank)
        .orderBy("status_key", "status")
        .select("company_status", "rank", "status", *metric_cols)
    )


def _get_borrower_statuses(clients: DataFrame, account_totals: DataFrame) -> DataFrame:
    """Return each client ID's row count (``copies``) and ``status`` (valid only for borrowers)."""
    if "status" in clients.columns:
        return clients.groupBy("client_id", "status").agg(count("*").alias("copies"))
    loss_counts = (
        account_totals.filter(col("writeoffs") > 0).groupBy("client_id").count()
    )
    status = when(col("count") > 0, BLOCKED).otherwise(ACTIVE).alias("status")
    client_counts = count_rows_per_client(clients).join(
        loss_counts, "client_id", "left"
    )
    return client_counts.select("client_id", "copies", status)


def disbursements_after_block(disbursements: DataFrame) -> DataFrame:
    """Return advances opened after the first dated loss, which should have blocked the borrower."""
    blocked_dates = (
        disbursements.filter(has_writeoff())
        .groupBy("person_id")
        .agg(F.min(loss_date()).alias("blocked_date"))
    )
    dated_disbursements = filter_valid_opened_date(disbursements).select(
        "group_code", "person_id", "opened_date", "amount", "writeoff_amount"
    )
    days_since_block = datediff("opened_date", "blocked_date")
    return (
        spread_join(
            dated_disbursements, blocked_dates, "person_id", keys_like=disbursements
        )
        .filter(days_since_block > 0)
        .select(
            *dated_disbursements.columns,
            "blocked_date",
            days_since_block.alias("days_after")
        )
    )


def client_status_history(clients: DataFrame, disbursements: DataFrame) -> DataFrame:
    """Return client statuses as ``[valid_from, valid_to)`` intervals, where null means unbounded.

    Clients start inactive, become active on their first opening date and are blocked on their first
    loss date. A client blocked on or before their first opening date has no active interval.
    """
    activated_date = col("activated")
    blocked_date = col("blocked")
    null_date = lit(None).cast("date")

    def build_interval(status: str, start: Column, end: Column) -> Column:
        return struct(
            lit(status).alias("status"),
            start.alias("valid_from"),
            end.alias("valid_to"),
        )

    intervals = array(
        build_interval(INACTIVE, null_date, least(activated_date, blocked_date)),
        build_interval(ACTIVE, activated_date, blocked_date),
        build_interval(BLOCKED, blocked_date, null_date),
    )
    return (
        _get_status_change_dates(clients, disbursements)
        .select("client_id", inline(intervals))
        .filter((col("status") == INACTIVE) | col("valid_from").isNotNull())
    )


def monthly_status_transitions(
    clients: DataFrame, disbursements: DataFrame
) -> DataFrame:
    """Count clients by starting and ending status for each month with a disbursement or a block.

    Avoids a cross join of clients and months. Each client has at most two transitions, and
    unchanged counts are derived from their running totals, using a window over one row per month.
    """
    monthly_counts = (
        _get_monthly_transitions(clients, disbursements)
        .groupBy("month_start")
        .agg(
            *(
                count_if(col("move") == event_type).alias(event_type)
                for event_type in (
                    "registered",
                    "activated",
                    "blocked_active",
                    "blocked_inactive",
                )
            )
        )
    )

    def running_total(event_type: str) -> Column:
        return F.sum(event_type).over(Window.orderBy(asc_nulls_first("month_start")))

    activated, blocked_from_active, blocked_from_inactive = map(
        col, ("activated", "blocked_active", "blocked_inactive")
    )
    inactive_at_end = (
        running_total("registered")
        - running_total("activated")
        - running_total("blocked_inactive")
    )
    active_at_end = running_total("activated") - running_total("blocked_active")
    blocked_at_end = running_total("blocked_active") + running_total("blocked_inactive")
    transition_counts = {
        (INACTIVE, INACTIVE): inactive_at_end,
        (INACTIVE, ACTIVE): activated,
        (INACTIVE, BLOCKED): blocked_from_inactive,
        (ACTIVE, ACTIVE): active_at_end - activated,
        (ACTIVE, BLOCKED): blocked_from_active,
        (BLOCKED, BLOCKED): blocked_at_end
        - blocked_from_active
        - blocked_from_inactive,
    }
    transition_structs = [
        struct(
            lit(old).alias("from_status"),
            lit(new).alias("to_status"),
            n.alias("clients"),
        )
        for (old, new), n in transition_counts.items()
    ]
    return (
        monthly_counts.select("month_start", array(*transition_structs).alias("cells"))
        .select("month_start", inline("cells"))
        .filter(col("month_start").isNotNull() & (col("clients") > 0))
    )


def _get_status_change_dates(clients: DataFrame, disbursements: DataFrame) -> DataFrame:
    """Return the ``activated`` and ``blocked`` dates and opening ``months`` for each client ID."""
    borrower_dates = aggregate_by_borrower(
        ensure_opened_date(disbursements),
        F.min("opened_date").alias("opened"),
        F.min(loss_date()).alias("blocked"),
        collect_set(month_start("opened_date")).alias("months"),
    )
    first_opened_date = col("opened")
    blocked_date = col("blocked")
    activated_date = when(
        blocked_date.isNull() | (first_opened_date < blocked_date), first_opened_date
    )
    return (
        client_ids(clients)
        .join(borrower_dates, "client_id", "left")
        .select("client_id", activated_date.alias("activated"), "blocked", "months")
    )


def _get_monthly_transitions(clients: DataFrame, disbursements: DataFrame) -> DataFrame:
    """Return each client's net monthly transitions, plus a no-op event for each opening month.

    Every client gets a ``registered`` event with a null month, which sorts first.
    """
    activated_month = month_start("activated")
    blocked_month = month_start("blocked")
    was_active = activated_month.isNotNull() & ~activated_month.eqNullSafe(
        blocked_month
    )

    def build_event(event_type: str, month: Column) -> Column:
        return struct(month.alias("month_start"), lit(event_type).alias("move"))

    status_events = array(
        build_event("registered", lit(None).cast("date")),
        when(was_active, build_event("activated", activated_month)),
        when(
            blocked_month.isNotNull() & was_active,
            build_event("blocked_active", blocked_month),
        ),
        when(
            blocked_month.isNotNull() & ~was_active,
            build_event("blocked_inactive", blocked_month),
        ),
    )
    borrowing_events = transform(
        coalesce("months", array()), lambda month: build_event("borrowed", month)
    )
    return _get_status_change_dates(clients, disbursements).select(
        inline(concat(status_events, borrowing_events))
    )
