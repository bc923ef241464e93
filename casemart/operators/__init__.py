"""Generic DataFrame operators the warehouse is assembled from."""

from casemart.operators.checks import (
    check_accepted_values,
    check_not_null,
    check_report,
    check_unique,
    check_unique_combination,
)
from casemart.operators.dedup import rank_in_key, top_one_per_key
from casemart.operators.filters import all_of, exclude_values, first_failed_rule, keep_rows, require_not_null
from casemart.operators.lookup import (
    CategoryRules,
    bounded_broadcast,
    canonicalize_category,
    classify_category,
    prepare_rules,
)
from casemart.operators.merge import merge_upsert
from casemart.operators.numbering import dense_number
from casemart.operators.topk import top_k, top_k_per_group

__all__ = [
    "CategoryRules",
    "all_of",
    "bounded_broadcast",
    "canonicalize_category",
    "check_accepted_values",
    "check_not_null",
    "check_report",
    "check_unique",
    "check_unique_combination",
    "classify_category",
    "dense_number",
    "exclude_values",
    "first_failed_rule",
    "keep_rows",
    "merge_upsert",
    "prepare_rules",
    "rank_in_key",
    "require_not_null",
    "top_k",
    "top_k_per_group",
    "top_one_per_key",
]
