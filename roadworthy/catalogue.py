"""Catalogue of all jobs, keyed by function name."""

from roadworthy.plans import (
    account_timeline,
    answers,
    archive,
    audits,
    changes,
    checks,
    encryption,
    expiries,
    identities,
    lapse_risk,
    licences,
    monitoring,
    months,
    passthrough,
    privacy,
    repair,
    response_log,
    roster,
    single_file,
    uploads,
    verdicts,
)
from roadworthy.streaming import (
    alerts,
    files,
    indexed_check,
    ingest,
    traffic,
    verification,
)

JOBS = {
    job.__name__: job
    for job in (
        roster.snapshot_roster,
        roster.parameterized_extract,
        roster.validate_roster,
        roster.flag_missing_fields,
        roster.lookup_requests,
        roster.assign_shards,
        roster.roster_field_profile,
        roster.extract_roster,
        checks.compliance_check,
        checks.compliance_check_html,
        checks.compliance_check_shard,
        checks.monthly_run,
        checks.compliance_check_sample,
        checks.compliance_check_sealed,
        checks.resumable_check,
        checks.run_error_counts,
        indexed_check.compliance_check_indexed,
        single_file.large_sealed_roster,
        single_file.check_roster_file,
        single_file.check_roster_file_shard,
        single_file.load_csv_file,
        passthrough.passthrough_run,
        answers.registry_lookup_join,
        answers.classify_response,
        answers.json_licence_extract,
        answers.classify_page,
        answers.html_licence_extract,
        answers.licence_source_diff,
        response_log.refetch_queue,
        response_log.compact_response_log,
        response_log.fetch_registry_responses,
        verdicts.eligible_licences,
        verdicts.drivers_with_valid_licence,
        verdicts.drivers_without_eligible_licence,
        verdicts.licence_verdict,
        verdicts.compliance_summary,
        verdicts.policy_check,
        verdicts.profile_disagreements,
        verdicts.compliance_check_fallback,
        verdicts.hidden_adverse_licences,
        expiries.compliance_check_calendar,
        expiries.expiry_mismatch_causes,
        expiries.renewal_watchlist,
        expiries.expiry_writeback,
        months.monthly_verdict_backfill,
        months.verdict_transitions,
        months.noncompliance_streaks,
        months.compliance_forecast,
        licences.licence_status_history,
        licences.licence_renewals,
        changes.roster_upsert,
        changes.roster_history,
        changes.incremental_recheck,
        account_timeline.account_verdict_timeline,
        identities.duplicate_identities,
        identities.identity_repairs,
        identities.near_identity_matches,
        identities.linked_accounts,
        identities.barred_link_distance,
        uploads.csv_scan_typed,
        uploads.csv_scan_inferred,
        uploads.csv_load_inferred,
        uploads.uploads_union_report,
        uploads.latest_snapshot_scan,
        uploads.depot_check,
        uploads.roster_snapshot_diff,
        encryption.encrypt_records,
        encryption.encrypt_files,
        encryption.decrypt_files,
        encryption.rotate_file_key,
        archive.collate_report,
        archive.collate_report_file,
        archive.archive_reconciliation,
        archive.archive_flag_history,
        archive.audit_stored_runs,
        archive.import_archive_folder,
        repair.repair_archived_runs,
        privacy.erase_closed_accounts,
        privacy.pseudonymised_report,
        monitoring.registry_outages,
        monitoring.payload_schema_drift,
        monitoring.unknown_registry_values,
        monitoring.approx_identities_checked,
        monitoring.approx_lookup_latency,
        monitoring.frequent_lookup_identities,
        audits.sampled_compliance_estimate,
        audits.audit_sample,
        lapse_risk.lapse_risk_model,
        ingest.stream_response_ingest,
        verification.stream_compliance_check,
        verification.stream_change_verification,
        alerts.stream_licence_alerts,
        traffic.stream_lookup_health,
        traffic.stream_retry_bursts,
        files.stream_shard_collation,
        files.stream_roster_uploads,
    )
}
