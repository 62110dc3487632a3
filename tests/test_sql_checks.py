"""Every query with a SQL statement of its result, against DuckDB."""

import pytest

from keyspan.plans import audit, balances, colours, enrichment, erasure, jobs, profiles, statements, words
from keyspan.streaming import jobs as streams
from keyspan.streaming import tables

from compare import diff, duck, spark_rows, sql_rows

CHECKS = [
    (words.word_count, words.WORD_COUNT_SQL),
    (words.word_count_changelog, words.WORD_COUNT_CHANGELOG_SQL),
    (words.line_tokens_query, words.LINE_TOKENS_SQL),
    (words.word_count_top_k, words.WORD_COUNT_TOP_K_SQL),
    (words.word_count_hourly, words.WORD_COUNT_HOURLY_SQL),
    (words.word_count_topic_export, words.WORD_COUNT_TOPIC_EXPORT_SQL),
    (words.word_count_topic_import, words.WORD_COUNT_SQL),
    (words.word_count_upsert_merge, words.WORD_COUNT_SQL),
    (colours.favourite_colour, colours.FAVOURITE_COLOUR_SQL),
    (colours.favourite_colour_all_aggregates, colours.FAVOURITE_COLOUR_ALL_AGGREGATES_SQL),
    (colours.colour_length_aggregate, colours.COLOUR_LENGTH_TOTAL_SQL),
    (colours.colour_length_reduce, colours.COLOUR_LENGTH_TOTAL_SQL),
    (colours.favourite_colour_changelog, colours.FAVOURITE_COLOUR_CHANGELOG_SQL),
    (colours.favourite_colour_changelog_unchanged, colours.FAVOURITE_COLOUR_CHANGELOG_UNCHANGED_SQL),
    (colours.valid_votes_query, colours.VALID_VOTES_SQL),
    (colours.user_current_colour, colours.USER_CURRENT_COLOUR_SQL),
    (colours.vote_quarantine_query, colours.VOTE_QUARANTINE_SQL),
    (colours.vote_audit_metrics, colours.VOTE_AUDIT_METRICS_SQL),
    (colours.colour_switches_query, colours.COLOUR_SWITCHES_SQL),
    (colours.valid_vote_audit_lines, colours.VALID_VOTE_AUDIT_LINES_SQL),
    (balances.bank_balance, balances.BANK_BALANCE_SQL),
    (balances.bank_balance_changelog, balances.BANK_BALANCE_CHANGELOG_SQL),
    (balances.transactions_parse, balances.TRANSACTIONS_PARSE_SQL),
    (balances.transaction_quarantine, balances.TRANSACTION_QUARANTINE_SQL),
    (balances.balance_json_export, balances.BALANCE_JSON_EXPORT_SQL),
    (balances.late_transactions_query, balances.LATE_TRANSACTIONS_SQL),
    (balances.overdrawn_accounts, balances.OVERDRAWN_ACCOUNTS_SQL),
    (balances.account_daily_totals, balances.ACCOUNT_DAILY_TOTALS_SQL),
    (balances.account_daily_closing_balance, balances.ACCOUNT_DAILY_CLOSING_BALANCE_SQL),
    (balances.top_accounts_by_turnover, balances.TOP_ACCOUNTS_BY_TURNOVER_SQL),
    (balances.duplicate_transaction_payloads, balances.DUPLICATE_TRANSACTION_PAYLOADS_SQL),
    (balances.account_name_conflicts, balances.ACCOUNT_NAME_CONFLICTS_SQL),
    (balances.account_activity_sessions, balances.ACCOUNT_ACTIVITY_SESSIONS_SQL),
    (balances.balance_as_of, balances.BALANCE_AS_OF_SQL),
    (balances.bank_balance_upsert_merge, balances.BANK_BALANCE_UPSERT_MERGE_SQL),
    (statements.balance_reconciliation, statements.BALANCE_RECONCILIATION_SQL),
    (statements.closing_balance_corrections, statements.CLOSING_BALANCE_CORRECTIONS_SQL),
    (words.trending_words_daily, words.TRENDING_WORDS_DAILY_SQL),
    (erasure.deleted_user_erasure, erasure.DELETED_USER_ERASURE_SQL),
    (enrichment.user_purchase_enrichment, enrichment.USER_PURCHASE_ENRICHMENT_SQL),
    (enrichment.enrich_purchases_inner, enrichment.ENRICH_PURCHASES_INNER_SQL),
    (enrichment.enrich_purchases_left, enrichment.ENRICH_PURCHASES_LEFT_SQL),
    (enrichment.enrich_purchases_latest, enrichment.ENRICH_PURCHASES_LATEST_SQL),
    (enrichment.purchase_match_rate_daily, enrichment.PURCHASE_MATCH_RATE_DAILY_SQL),
    (enrichment.unmatched_purchase_users, enrichment.UNMATCHED_PURCHASE_USERS_SQL),
    (enrichment.top_purchasers_query, enrichment.TOP_PURCHASERS_SQL),
    (enrichment.purchase_redelivery_dedupe, enrichment.PURCHASE_REDELIVERY_DEDUPE_SQL),
    (enrichment.purchase_enrichment_repair, enrichment.PURCHASE_ENRICHMENT_REPAIR_SQL),
    (jobs.tier_revenue_table, enrichment.TIER_REVENUE_DAILY_SQL),
    (profiles.user_profile_snapshot, profiles.USER_PROFILE_SNAPSHOT_SQL),
    (profiles.user_profile_changelog, profiles.USER_PROFILE_CHANGELOG_SQL),
    (profiles.user_profile_upsert_merge, profiles.USER_PROFILE_UPSERT_MERGE_SQL),
    (audit.log_audit_metrics, audit.LOG_AUDIT_METRICS_SQL),
    (audit.late_record_report, audit.LATE_RECORD_REPORT_SQL),
    (jobs.word_count_table, words.WORD_COUNT_SQL),
    (jobs.colour_count_table, colours.FAVOURITE_COLOUR_SQL),
    (jobs.colour_aggregate_tables, colours.FAVOURITE_COLOUR_ALL_AGGREGATES_SQL),
    (jobs.balance_table, balances.BANK_BALANCE_SQL),
    (jobs.enriched_purchases, enrichment.USER_PURCHASE_ENRICHMENT_SQL),
    (streams.bank_balance_snapshot_stream, balances.BANK_BALANCE_SQL),
    (streams.bank_balance_stream, balances.BALANCE_RECORD_CHANGELOG_SQL),
    (streams.favourite_colour_stream, colours.FAVOURITE_COLOUR_CHANGELOG_SQL),
    (streams.favourite_colour_quarantine_stream, colours.VOTE_QUARANTINE_SQL),
    (tables.user_profile_changelog_stream, profiles.USER_PROFILE_CHANGELOG_SQL),
    (tables.user_segment_counts_stream, tables.USER_SEGMENT_COUNTS_SQL),
    (tables.user_purchase_enrichment_stream, enrichment.USER_PURCHASE_ENRICHMENT_SQL),
    (tables.member_spend_stream, tables.MEMBER_SPEND_SQL),
    (tables.order_enrichment_stream, tables.ORDER_ENRICHMENT_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("query,sql", CHECKS, ids=[q.__name__ for q, _ in CHECKS])
def test_query_matches_sql(spark, data_dir, folder, query, sql):
    base = f"{data_dir}/{folder}"
    got = spark_rows(query(spark, base))
    want = sql_rows(duck(base), sql)
    assert got == want, diff(got, want)
