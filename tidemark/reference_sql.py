"""DuckDB statements that state what some queries return, used by the test suite.

Each statement lives beside its job as a module constant; this module only
names them by query. Only queries whose result plain SQL can state
independently of the Spark plan have an entry.
"""

from __future__ import annotations


def checked_jobs() -> dict:
    """Query name to (job of (spark, data_dir), SQL stating its result)."""
    from tidemark.plans import cdc_jobs, prep_jobs

    return {
        "check_exactly_once": (cdc_jobs.check_exactly_once, cdc_jobs.POSITION_CHECK_SQL),
        "offset_gaps": (cdc_jobs.offset_gaps, cdc_jobs.OFFSET_GAPS_SQL),
        "cdc_tail": (cdc_jobs.cdc_tail, cdc_jobs.NEWEST_EVENTS_SQL),
        "duplicate_record_ids": (prep_jobs.duplicate_record_ids, prep_jobs.REPEATED_RECORD_IDS_SQL),
        "value_frequency": (prep_jobs.value_frequency, prep_jobs.STATE_BY_ZONE_SQL),
        "flood_zone_agreement": (prep_jobs.flood_zone_agreement, prep_jobs.ZONE_AGREEMENT_SQL),
        "surname_thresholds": (prep_jobs.surname_thresholds, prep_jobs.SURNAME_THRESHOLDS_SQL),
        "address_pool": (prep_jobs.address_pool, prep_jobs.ADDRESS_POOL_SQL),
        "weighted_name_pool": (prep_jobs.weighted_name_pool, prep_jobs.NAME_POOL_SQL),
        "policy_signatures": (prep_jobs.policy_signatures, prep_jobs.POLICY_SIGNATURES_SQL),
        "series_stats": (prep_jobs.series_stats, prep_jobs.SERIES_SIZE_STATS_SQL),
        "check_series_dependency": (prep_jobs.check_series_dependency, prep_jobs.SERIES_IN_SEVERAL_GROUPS_SQL),
        "top_series": (prep_jobs.top_series, prep_jobs.TOP_SERIES_SQL),
        "rollover_codes": (prep_jobs.rollover_codes, prep_jobs.ROLLOVER_CODES_SQL),
        "rollover_shapes": (prep_jobs.rollover_shapes, prep_jobs.ROLLOVER_SHAPES_SQL),
        "holder_signals": (prep_jobs.holder_signals, prep_jobs.HOLDER_SIGNALS_SQL),
        "link_eligibility": (prep_jobs.link_eligibility, prep_jobs.LINKABLE_RECORDS_SQL),
        "code_categories": (prep_jobs.code_categories, prep_jobs.CODE_CATEGORIES_SQL),
        "normalize_claim_types": (prep_jobs.normalize_claim_types, prep_jobs.TYPED_CLAIMS_SQL),
        "group_preserving_split": (prep_jobs.group_preserving_split, prep_jobs.SPLIT_LABELS_SQL),
        "split_key_overlap": (prep_jobs.split_key_overlap, prep_jobs.SPLIT_OVERLAP_SQL),
    }


def all_queries() -> dict[str, str]:
    return {name: sql for name, (_, sql) in checked_jobs().items()}
