"""The jobs and reports that the command line offers, by name."""

from collections.abc import Callable

from mergeproof.learning import linkage, rejects, root_causes
from mergeproof.plans import (
    extract,
    incremental,
    reconcile,
    regression,
    repair,
    transform,
    validate,
)
from mergeproof.reports import (
    estimates,
    findings,
    history,
    readiness,
    relations,
    rule_effects,
    totals,
    tracing,
)


def _index_by_name(*functions: Callable) -> dict[str, Callable]:
    return {function.__name__: function for function in functions}


# Functions of a session, the inputs and a run, to which they write their own outputs.
JOBS = _index_by_name(
    validate.validate_account_load,
    transform.transform_term_deposit,
    reconcile.completeness_counts,
    reconcile.keys_not_migrated,
    reconcile.keys_not_in_scope,
    reconcile.exception_sample,
    reconcile.exception_summary,
    reconcile.reconcile_mixed_types,
    regression.reconcile_common_columns,
    regression.reconcile_composite_key,
    incremental.reconcile_incremental,
    repair.repair_accounts,
)

# Functions of a session and the inputs, which only return their result.
REPORTS = _index_by_name(
    readiness.scope_waterfall,
    readiness.duplicate_keys,
    readiness.mapping_conflicts,
    readiness.unmapped_codes,
    readiness.account_lookup_gaps,
    readiness.customer_number_collisions,
    rule_effects.rule_impact,
    rule_effects.gl_movements,
    rule_effects.short_name_changes,
    rule_effects.duplicate_identifiers,
    rule_effects.address_losses,
    rule_effects.remap_customer_links,
    relations.resolve_mapping_chains,
    relations.liability_load_order,
    relations.identity_clusters,
    relations.similar_customers,
    estimates.approx_completeness,
    estimates.approx_column_cardinality,
    estimates.approx_balance_quantiles,
    estimates.approx_frequent_values,
    estimates.approx_mismatch_rates,
    totals.balance_control_totals,
    totals.customer_holdings_diff,
    totals.code_distribution_shift,
    totals.column_profile_compare,
    tracing.missing_key_causes,
    tracing.rehearsal_comparison,
    tracing.rekeyed_customers,
    tracing.orphan_accounts,
    tracing.split_method_agreement,
    findings.account_verdicts,
    findings.branch_scorecard,
    findings.exception_kinds,
    findings.exception_patterns,
    findings.audit_sample,
    findings.infer_code_mapping,
    history.exception_attribution,
    history.exception_trend,
    extract.split_by_mapping,
    regression.whole_row_diff,
    rejects.predict_upload_rejects,
    linkage.link_customers,
    root_causes.exception_root_causes,
)
