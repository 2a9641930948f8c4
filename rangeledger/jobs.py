"""Registry of jobs by name, used by the CLI."""

from rangeledger.plans import (
    activation_queue,
    activation_requests,
    card_stock,
    card_tables,
    card_versions,
    cards,
    conflicts,
    creation,
    credits,
    dimensions,
    eligibility,
    history,
    leases,
    ledger,
    people,
    refund_eligibility,
    refunds,
    register,
    reports,
    return_ranges,
    risk,
    sessions,
    summaries,
    warehouse,
    workflow,
    workflow_events,
    write_offs,
)
from rangeledger.plans.replay import call_log
from rangeledger.streaming import (
    activation_results,
    carts,
    intake,
    return_state,
    security_alerts,
    throttle,
    workers,
)

_ALL_JOBS = (
    reports.returns_report,
    reports.report_cards,
    reports.return_listing,
    reports.return_timeline,
    cards.load_card_master,
    cards.resolve_cards,
    cards.card_denominations,
    cards.card_pins,
    cards.sold_then_defective,
    cards.refresh_returnable_defective,
    card_tables.bucket_card_tables,
    register.maintain_serial_register,
    eligibility.check_ranges,
    eligibility.append_audit_log,
    eligibility.range_profiles,
    eligibility.range_status_labels,
    eligibility.legal_defective_ranges,
    eligibility.range_cards,
    eligibility.approx_fraud_screen,
    sessions.stage_ranges,
    sessions.update_carts,
    sessions.valid_sessions,
    sessions.purge_sessions,
    sessions.contained_ranges,
    creation.create_returns,
    creation.parse_range_lists,
    creation.reconcile_ranges,
    creation.admit_returns_in_order,
    workflow.change_returns,
    workflow.resolve_patches,
    workflow.next_statuses,
    workflow.workflow_audit,
    workflow.payment_edits,
    workflow.replay_status_changes,
    write_offs.write_off_cards,
    write_offs.restore_cards,
    write_offs.write_off_audit,
    ledger.upsert_card_ledger,
    activation_requests.prepare_activations,
    leases.lease_activation_batch,
    leases.lease_all_attempts,
    leases.oldest_pending_cards,
    activation_queue.apply_activation_results,
    activation_queue.complete_activations,
    activation_queue.activation_counts,
    activation_queue.activation_progress,
    activation_queue.activation_monitor,
    activation_queue.stuck_activations,
    activation_queue.double_activations,
    warehouse.warehouse_status_audit,
    warehouse.warehouse_mismatch_audit,
    warehouse.out_of_stock_ranges,
    warehouse.missing_stock,
    warehouse.warehouse_alerts,
    warehouse.stock_leakage,
    people.subscribers_as_of,
    people.find_visitors,
    people.customer_names,
    people.visitor_identities,
    people.top_fraud_visitors,
    dimensions.resolve_users,
    dimensions.role_flags,
    dimensions.classifier_listings,
    history.append_return_history,
    history.first_and_last_status,
    history.return_creation,
    history.status_dwell_times,
    summaries.read_range_summaries,
    summaries.export_range_summaries,
    return_ranges.load_return_ranges,
    return_ranges.active_ranges,
    return_ranges.expand_ranges,
    return_ranges.cards_in_ranges,
    return_ranges.return_denominations,
    return_ranges.return_totals,
    return_ranges.range_listing,
    conflicts.range_conflicts,
    conflicts.self_overlaps,
    conflicts.return_conflicts,
    conflicts.reopen_conflicts,
    conflicts.double_refunds,
    conflicts.overlap_clusters,
    refunds.refunds_by_region,
    refunds.bank_payouts,
    refunds.refund_price_audit,
    refunds.approx_refund_quantiles,
    refunds.refund_liability_by_month,
    card_stock.card_runs,
    card_stock.lot_reconciliation,
    card_versions.card_changes_by_user,
    card_versions.card_history_faults,
    card_versions.month_end_card_stock,
    card_versions.approx_cards_handled,
    intake.stream_call_intake,
    activation_results.stream_activation_results,
    throttle.stream_activation_throttle,
    carts.stream_carts,
    return_state.stream_return_state,
    security_alerts.stream_security_alerts,
    risk.cancellation_risk,
    risk.fraud_card_score,
    workers.serve_activation_workers,
    call_log.replay_desk_calls,
    call_log.replay_with_followups,
    workflow_events.append_workflow_events,
    credits.activation_credits,
    refund_eligibility.refund_eligibility_audit,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
