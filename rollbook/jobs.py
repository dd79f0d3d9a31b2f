"""Job registry used by the CLI to look up jobs by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from rollbook.plans.estimates import imputation, sketches, weights
from rollbook.plans.extract import (
    audit,
    field_history,
    incremental,
    merged,
    parts,
    record,
    submission,
)
from rollbook.plans.linkage import clusters, leads, names, scores
from rollbook.plans.quality import (
    conflicts,
    fields,
    impact,
    keys,
    loading,
    trace,
    values,
    worklists,
)
from rollbook.plans.reports import accounts, contacts, population, residency
from rollbook.plans.steps import filters, joins, layouts, recodes, reductions
from rollbook.streaming import persons, veterans

Job = Callable[..., DataFrame]

GROUPS: dict[str, list[Job]] = {
    "extract": [
        record.build_extract,
        record.student_extract,
        record.extract_as_of,
        submission.submission_csv_export,
        submission.validated_submission,
        submission.extract_resubmission_changes,
        incremental.extract_incremental_upsert,
        incremental.apply_delivery,
        merged.merged_student_submission,
        field_history.extract_field_history,
    ],
    "sections": [
        parts.study_id_crosswalk,
        parts.demographics,
        parts.citizenship_status,
        parts.veteran_status,
        parts.high_school_status,
        parts.race_ethnicity_flags,
        parts.state_residency,
        parts.permanent_address,
        parts.mailing_address,
        parts.local_phone,
        parts.permanent_phone,
        parts.campus_email,
        parts.preferred_email,
    ],
    "quality": [
        loading.source_load,
        audit.extract_audit,
        fields.extract_field_completeness,
        fields.extract_code_frequencies,
        keys.source_key_check,
        keys.cohort_reconciliation,
        keys.orphan_records,
        keys.latest_record_ambiguity,
        values.unmapped_code_report,
        values.identifier_format_check,
        conflicts.citizenship_conflicts,
        conflicts.veteran_reversed_exemptions,
        conflicts.unlisted_phone_exposure,
        worklists.missing_graduation_worklist,
        impact.miskeyed_code_impact,
        impact.null_order_impact,
        trace.student_source_trace,
    ],
    "reports": [
        population.distinct_person_codes,
        population.race_reporting_category,
        population.race_combination_counts,
        population.race_gender_headcount,
        population.cohort_representativeness,
        population.citizenship_by_cutoff,
        population.top_feeder_schools,
        contacts.address_history_ranked,
        contacts.addresses_side_by_side,
        contacts.permanent_address_moves,
        contacts.email_domain_profile,
        contacts.contact_coverage,
        contacts.contact_record_ages,
        contacts.former_names,
        residency.residency_spells,
        residency.residency_headcount_by_term,
        residency.postings_by_residency,
        accounts.latest_account_posting,
        accounts.veteran_evidence,
        accounts.veteran_exemptions_by_term,
    ],
    "linkage": [
        names.duplicate_person_pairs,
        clusters.duplicate_person_clusters,
        clusters.household_clusters,
        scores.person_match_scores,
        leads.doubly_sampled_students,
        leads.household_contact_leads,
    ],
    "estimates": [
        weights.cohort_raking_weights,
        sketches.approx_persons_by_detail_code,
        sketches.approx_amount_quantiles,
        sketches.approx_placeholder_values,
        sketches.approx_source_overlap,
        imputation.graduation_year_imputation,
        imputation.residency_imputation,
    ],
    "streams": [
        persons.stream_latest_addresses,
        persons.stream_student_emails,
        persons.stream_race_flags,
        veterans.stream_veteran_roster,
        veterans.stream_exemption_daily_totals,
        veterans.stream_certified_exemptions,
    ],
    "steps": [
        layouts.cleaned_addresses,
        layouts.address_file,
        layouts.record_names,
        layouts.record_constants,
        layouts.record_blanks,
        filters.active_preferred_emails,
        filters.granted_exemptions,
        filters.attended_schools,
        filters.veteran_certifications,
        filters.current_name_rows,
        filters.listed_phones,
        filters.campus_domain_emails,
        joins.names_with_biography,
        joins.picked_versions,
        joins.named_school_records,
        joins.veteran_ids,
        joins.cohort_veteran_flags,
        joins.sampled_ledger_rows,
        joins.names_with_study_ids,
        reductions.distinct_races,
        reductions.race_descriptions,
        reductions.race_counts,
        reductions.visa_history_ranked,
        reductions.latest_visas,
        reductions.latest_preferred_emails,
        reductions.phones_side_by_side,
        recodes.citizenship_recodes,
        recodes.sex_and_marital_recodes,
        recodes.ethnicity_recodes,
        recodes.residency_recodes,
        recodes.address_line_flags,
        recodes.birth_date_parts,
        recodes.visa_validity,
        recodes.joined_phone_numbers,
        recodes.lowercase_emails,
        recodes.surname_lengths,
    ],
}

JOBS: dict[str, Job] = {job.__name__: job for group in GROUPS.values() for job in group}
