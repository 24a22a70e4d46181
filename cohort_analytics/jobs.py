"""Catalogue of the batch jobs by name, for the command line and schedulers."""

from __future__ import annotations

from cohort_analytics.plans import (
    addresses,
    attrition,
    benchmarks,
    clean_load,
    comparisons,
    history,
    identity,
    pipeline,
    programs,
    progression,
    publishing,
    records,
    redaction,
    risk,
    roster,
    surveys,
    survival,
)

JOBS = {
    # Loss profile
    "loss_roster_enriched": roster.loss_roster_enriched,
    "attrition_crosstab": roster.attrition_crosstab,
    "roster_missing_report": roster.roster_missing_report,
    "program_title_profile": roster.program_title_profile,
    "program_title_heavy_hitters": roster.program_title_heavy_hitters,
    "roster_loss_confirmed": roster.roster_loss_confirmed,
    "csv_export_round_trip": roster.csv_export_round_trip,
    # Survey integration
    "institution_directory": surveys.institution_directory,
    "outcome_measures": surveys.outcome_measures,
    "graduation_cohort": surveys.graduation_cohort,
    "extended_completion": surveys.extended_completion,
    "retention_rates": surveys.retention_rates,
    "institution_outcomes": surveys.institution_outcomes,
    "survey_manifest": surveys.survey_manifest,
    "retention_vs_completion": surveys.retention_vs_completion,
    "retention_completion_fit": surveys.retention_completion_fit,
    "nearest_peer_institutions": benchmarks.nearest_peer_institutions,
    "survey_redaction_bounds": redaction.survey_redaction_bounds,
    "survey_coverage": surveys.survey_coverage,
    "merge_fanout_check": surveys.merge_fanout_check,
    "survey_cell_quality": surveys.survey_cell_quality,
    "gr_cohort_consistency": surveys.gr_cohort_consistency,
    "state_sector_outcomes": surveys.state_sector_outcomes,
    "top_completion_by_state": surveys.top_completion_by_state,
    "retention_percentiles_by_sector": surveys.retention_percentiles_by_sector,
    "peer_benchmark": benchmarks.peer_benchmark,
    "survey_year_over_year": benchmarks.survey_year_over_year,
    # Address audit
    "address_state_audit": addresses.address_state_audit,
    "missing_token_normalize": addresses.missing_token_normalize,
    "extract_state_token": addresses.extract_state_token_job,
    "state_agreement": addresses.state_agreement,
    "majority_zip_lookup": addresses.majority_zip_lookup,
    "reconcile_state_totals": addresses.reconcile_state_totals,
    "zip_audit_summary": addresses.zip_audit_summary,
    "residency_mismatch": addresses.residency_mismatch,
    "address_audit_sample": addresses.address_audit_sample,
    "institution_zip_state_check": addresses.institution_zip_state_check,
    "zip_lookup_conflicts": addresses.zip_lookup_conflicts,
    # Records
    "validated_load": records.validated_load,
    "records_clean_load": clean_load.records_clean_load,
    "check_primary_key": records.check_primary_key,
    "check_not_null": records.check_not_null,
    "check_domain": records.check_domain,
    "check_foreign_key": records.check_foreign_key,
    "conform_credits": records.conform_credits,
    "enrollment_quarantine": records.enrollment_quarantine,
    "table_full_refresh": records.table_full_refresh,
    "enrollments_current": records.enrollments_current,
    "duplicate_enrollment_report": records.duplicate_enrollment_report,
    "graduates_without_enrollment": records.graduates_without_enrollment,
    # Attrition and progression
    "term_attrition": attrition.term_attrition,
    "term_attrition_sql": attrition.term_attrition_sql,
    "term_attrition_all_falls": attrition.term_attrition_all_falls,
    "attrition_excluding_graduates": attrition.attrition_excluding_graduates,
    "publishable_loss_table": publishing.publishable_loss_table,
    "attrition_by_report_date": history.attrition_by_report_date,
    "time_to_departure": survival.time_to_departure,
    "unusual_program_losses": comparisons.unusual_program_losses,
    "departure_note_terms": comparisons.departure_note_terms,
    "athlete_peer_comparison": comparisons.athlete_peer_comparison,
    "attrition_rate_by_group": progression.attrition_rate_by_group,
    "credit_load_persistence": progression.credit_load_persistence,
    "program_attrition_rates": programs.program_attrition_rates,
    "fall_retention_cube": programs.fall_retention_cube,
    "cohort_persistence": progression.cohort_persistence,
    "stop_out_spells": progression.stop_out_spells,
    "term_label_normalize": progression.term_label_normalize,
    "enrollment_status_transitions": progression.enrollment_status_transitions,
    "time_to_degree": progression.time_to_degree,
    "degree_outcomes_by_cohort": progression.degree_outcomes_by_cohort,
    "student_profile": progression.student_profile,
    "term_credit_totals": progression.term_credit_totals,
    "distinct_students_per_term_approx": progression.distinct_students_per_term_approx,
    "credits_quantiles_by_term": progression.credits_quantiles_by_term,
    "duplicate_student_clusters": identity.duplicate_student_clusters,
    "attrition_risk_model": risk.attrition_risk_model,
    # All four jobs in order
    "run_all_jobs": pipeline.run_all_jobs,
    "run_all_jobs_from_csv": pipeline.run_all_jobs_from_csv,
}
