"""Named jobs, for the command line and for checks over all jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rcmspark.plans import cash, charges, clinical, denials, lookups, patients, quality, receivables, referrals, refresh
from rcmspark.plans import scoring, versions
from rcmspark.streaming import cash_stream, claims_stream, denials_stream

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "stage_claims": receivables.stage_claims,
    "stage_denials": receivables.stage_denials,
    "stage_patients": receivables.stage_patients,
    "stage_payments": cash.stage_payments,
    "stage_referrals": referrals.stage_referrals,
    "stage_therapies": clinical.stage_therapies,
    "quarantine_bad_claims": receivables.quarantine_bad_claims,
    "claim_version_history": versions.claim_version_history,
    "upsert_staged_claims": versions.upsert_staged_claims,
    "publish_staging": refresh.publish_staging,
    "refresh_revenue_cycle": refresh.refresh_revenue_cycle,
    "claims_with_aging": receivables.claims_with_aging,
    "ar_aging_mart": receivables.ar_aging_mart,
    "ar_aging_wide": receivables.ar_aging_wide,
    "ar_aging_custom_bounds": receivables.ar_aging_custom_bounds,
    "ar_aging_as_of_series": receivables.ar_aging_as_of_series,
    "bucket_by_age": receivables.bucket_by_age,
    "reconcile_ar_buckets": receivables.reconcile_ar_buckets,
    "reconcile_failing_payers": receivables.reconcile_failing_payers,
    "top_payers_open_ar": receivables.top_payers_open_ar,
    "ar_worklist": receivables.ar_worklist,
    "patient_open_balance": receivables.patient_open_balance,
    "claims_without_patient": receivables.claims_without_patient,
    "credit_balance_claims": receivables.credit_balance_claims,
    "days_in_ar_by_payer": receivables.days_in_ar_by_payer,
    "denial_summary_mart": denials.denial_summary_mart,
    "denial_summary_lookback_30": denials.denial_summary_lookback_30,
    "denial_history_per_claim": denials.denial_history_per_claim,
    "denial_rate_by_payer": denials.denial_rate_by_payer,
    "denial_rate_by_service_line": denials.denial_rate_by_service_line,
    "denial_rate_by_reason": denials.denial_rate_by_reason,
    "denial_rate_by_month": denials.denial_rate_by_month,
    "denial_weekly_trend": denials.denial_weekly_trend,
    "recovery_by_category": denials.recovery_by_category,
    "days_to_resolve_percentiles": denials.days_to_resolve_percentiles,
    "duplicate_denials": denials.duplicate_denials,
    "orphan_denials": denials.orphan_denials,
    "appeal_worklist": denials.appeal_worklist,
    "denial_appeal_turnaround": denials.denial_appeal_turnaround,
    "cash_collections_daily": cash.cash_collections_daily,
    "cash_collections_monthly": cash.cash_collections_monthly,
    "cash_collections_by_payer": cash.cash_collections_by_payer,
    "cash_postings_daily": cash.cash_postings_daily,
    "payment_claim_reconciliation": cash.payment_claim_reconciliation,
    "unapplied_cash": cash.unapplied_cash,
    "payer_mix_monthly": cash.payer_mix_monthly,
    "ar_rollforward_monthly": cash.ar_rollforward_monthly,
    "collection_lag_by_payer": cash.collection_lag_by_payer,
    "payer_underpayment": cash.payer_underpayment,
    "patient_census_daily": clinical.patient_census_daily,
    "census_by_therapy_type": clinical.census_by_therapy_type,
    "therapy_days": clinical.therapy_days,
    "merged_therapy_spells": clinical.merged_therapy_spells,
    "active_patients_month_end": clinical.active_patients_month_end,
    "overlapping_episodes": clinical.overlapping_episodes,
    "claims_per_therapy_day": clinical.claims_per_therapy_day,
    "therapy_episode_gaps": clinical.therapy_episode_gaps,
    "referral_to_start": referrals.referral_to_start,
    "referral_conversion_by_source": referrals.referral_conversion_by_source,
    "referral_backlog": referrals.referral_backlog,
    "attach_denial_reason_lookup": lookups.attach_denial_reason_lookup,
    "attach_diagnosis_lookup": lookups.attach_diagnosis_lookup,
    "clean_diagnosis_codes": lookups.clean_diagnosis_codes,
    "unknown_codes_report": lookups.unknown_codes_report,
    "check_not_null": quality.check_not_null,
    "check_unique": quality.check_unique,
    "check_accepted_values": quality.check_accepted_values,
    "mart_data_tests": quality.mart_data_tests,
    "payer_name_variants": quality.payer_name_variants,
    "surrogate_key_collisions": quality.surrogate_key_collisions,
    "approx_distinct_patients_by_payer": quality.approx_distinct_patients_by_payer,
    "approx_days_outstanding_quantiles": quality.approx_days_outstanding_quantiles,
    "approx_top_denial_reasons": quality.approx_top_denial_reasons,
    "denial_risk_score": scoring.denial_risk_score,
    "appeal_success_score": scoring.appeal_success_score,
    "snapshot_claims": versions.snapshot_claims,
    "stage_charges": charges.stage_charges,
    "stage_adjustments": charges.stage_adjustments,
    "reconcile_charge_lines": charges.reconcile_charge_lines,
    "claim_ledger": charges.claim_ledger,
    "services_billed_twice": charges.services_billed_twice,
    "collection_waterfall": cash.collection_waterfall,
    "cash_forecast": cash.cash_forecast,
    "match_unapplied_cash": cash.match_unapplied_cash,
    "referral_to_cash": referrals.referral_to_cash,
    "therapy_billing_gaps": clinical.therapy_billing_gaps,
    "therapy_persistence": clinical.therapy_persistence,
    "payer_dimension": receivables.payer_dimension,
    "publish_marts": refresh.publish_marts,
    "patient_master_index": patients.patient_master_index,
    "deidentify_billing": patients.deidentify_billing,
    "stream_stage_claims": claims_stream.stream_stage_claims,
    "stream_cash_postings": cash_stream.stream_cash_postings,
    "stream_denial_summary": denials_stream.stream_denial_summary,
}
