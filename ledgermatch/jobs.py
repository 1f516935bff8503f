"""Job catalogue: every end-to-end job by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.plans import closing, counterparts, graphs, incremental, landing, matching, open_lines, quality, reports, statements

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "reconcile_cascade": matching.reconcile_cascade,
    "reconcile_cascade_as_of": matching.reconcile_cascade_as_of,
    "reconcile_cascade_custom_rules": matching.reconcile_cascade_custom_rules,
    "reconcile_strict": matching.reconcile_strict,
    "cascade_rule_counts": matching.cascade_rule_counts,
    "cascade_rule_counts_by_account": matching.cascade_rule_counts_by_account,
    "cascade_open_items_by_account": matching.cascade_open_items_by_account,
    "daily_break_trend": matching.daily_break_trend,
    "unmatched_extracts": matching.unmatched_extracts,
    "strict_match_pairs": matching.strict_match_pairs,
    "strict_scope_losses": matching.strict_scope_losses,
    "matcher_disagreement": matching.matcher_disagreement,
    "enriched_feed_lines": matching.enriched_feed_lines,
    "suggest_counterparts_for_breaks": matching.suggest_counterparts_for_breaks,
    "reversal_detection": matching.reversal_detection,
    "explain_breaks": matching.explain_breaks,
    "pair_lines_one_to_one": counterparts.pair_lines_one_to_one,
    "propose_account_mappings": counterparts.propose_account_mappings,
    "prove_account_balances": open_lines.prove_account_balances,
    "roll_forward_breaks": open_lines.roll_forward_breaks,
    "clear_grouped_breaks": open_lines.clear_grouped_breaks,
    "match_groups": graphs.match_groups,
    "upsert_match_status": incremental.upsert_match_status,
    "close_statement_date": closing.close_statement_date,
    "account_summary": reports.account_summary,
    "account_currency_summary": reports.account_currency_summary,
    "ageing_report": reports.ageing_report,
    "ageing_by_currency": reports.ageing_by_currency,
    "open_item_totals_by_account": reports.open_item_totals_by_account,
    "oldest_open_items": reports.oldest_open_items,
    "sample_open_items_for_review": reports.sample_open_items_for_review,
    "approx_open_age_quantiles": reports.approx_open_age_quantiles,
    "ledger_vocabulary_audit": reports.ledger_vocabulary_audit,
    "ledger_status_from_cascade": reports.ledger_status_from_cascade,
    "carry_forward_from_cascade": reports.carry_forward_from_cascade,
    "cascade_account_summary": reports.cascade_account_summary,
    "cascade_ageing_report": reports.cascade_ageing_report,
    "currency_statement": statements.currency_statement,
    "unmatched_statement": statements.unmatched_statement,
    "feed_exact_duplicates": quality.feed_exact_duplicates,
    "feed_file_profile": quality.feed_file_profile,
    "manifest_reconciliation": quality.manifest_reconciliation,
    "unmapped_feed_keys": quality.unmapped_feed_keys,
    "repeated_references": quality.repeated_references,
    "late_arrivals": quality.late_arrivals,
    "heavy_accounts": quality.heavy_accounts,
    "validate_feed_rows": quality.validate_feed_rows,
    "daily_net_difference": quality.daily_net_difference,
    "approx_distinct_references_by_account": quality.approx_distinct_references_by_account,
    "approx_amount_quantiles_by_currency": quality.approx_amount_quantiles_by_currency,
    "statement_balance_check": quality.statement_balance_check,
    "ingest_gl_feed": landing.ingest_gl_feed,
    "ingest_swift_feed": landing.ingest_swift_feed,
    "stream_ingest_feeds": landing.stream_ingest_feeds,
    "stream_daily_value_totals": landing.stream_daily_value_totals,
    "stream_strict_match": landing.stream_strict_match,
    "load_account_map": landing.load_account_map,
}
