"""Reusable DataFrame operators."""

from dialbook.operators.joins import hot_keys, salted_join
from dialbook.operators.prefix import longest_prefix_match
from dialbook.operators.quality import check_foreign_key, check_primary_key, reconcile_counts
from dialbook.operators.ranking import rank_desc
from dialbook.operators.transforms import (
    delete_matching, delete_where, drop_columns, fill_default, flag_if_member,
    lookup_update, update_where,
)

__all__ = [
    "hot_keys", "salted_join",
    "longest_prefix_match", "check_foreign_key", "check_primary_key",
    "reconcile_counts", "rank_desc", "delete_matching", "delete_where",
    "drop_columns", "fill_default", "flag_if_member", "lookup_update",
    "update_where",
]
