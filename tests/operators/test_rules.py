"""Tests for declarative transformation rules."""

import json

import pytest

from mergeproof.errors import RuleError, SchemaError
from mergeproof.operators.rules import apply_rules, prune_rules
from mergeproof.plans.rulebook import ACCOUNT, CUSTOMER
from tests.support import to_multiset, table

RULES = [
    {"rule": "fill_nulls_with_column", "columns": "b", "source": "a"},
    {"rule": "map_values", "columns": ["b"], "table": "codes"},
    {"rule": "fill_with_column", "columns": "c", "source": "b"},
    {"rule": "fill_defaults", "defaults": {"c": "none"}},
    {"rule": "fill_with_value", "columns": "a", "value": "gone"},
]


@pytest.fixture
def tables():
    return {"codes": table("old string, new string", ("x", "y"))}


def test_rules_are_applied_sequentially(tables):
    df = table("a string, b string", ("x", None), (None, None))
    result_df = apply_rules(df, RULES, tables)
    assert to_multiset(result_df) == to_multiset(
        [("gone", "y", "y"), ("gone", None, "none")]
    )


@pytest.mark.parametrize(
    "rule, error, message",
    [
        ({"rule": "guess", "columns": "a"}, RuleError, "rule 6 .guess. is not one of"),
        ({"columns": "a"}, RuleError, "is not one of"),
        ({"rule": "fill_with_value", "columns": "a"}, RuleError, "value"),
        ({"rule": "fill_with_nulls", "columns": "a", "width": 3}, RuleError, "width"),
        (
            {"rule": "map_values", "columns": "a", "table": "other"},
            RuleError,
            "unknown table",
        ),
        (
            {"rule": "map_values", "columns": "z", "table": "codes"},
            SchemaError,
            "no column z",
        ),
        (
            {"rule": "fill_with_column", "columns": "a", "source": "z"},
            SchemaError,
            "no column z",
        ),
        (
            {"rule": "look_up", "columns": "new", "table": "codes", "by": "a"},
            SchemaError,
            "codes",
        ),
    ],
)
def test_invalid_rule_raises(tables, rule, error, message):
    with pytest.raises(error, match=message):
        apply_rules(table("a string, b string"), [*RULES, rule], tables)


@pytest.mark.parametrize(
    "column, needed", [("B", RULES[:2]), ("c", RULES[:4]), ("a", RULES[4:])]
)
def test_prune_rules_keeps_only_column_dependencies(column, needed):
    assert prune_rules(RULES, column) == needed


@pytest.mark.parametrize("entity", [CUSTOMER, ACCOUNT], ids=lambda entity: entity.name)
def test_rulebook_round_trips_through_json(entity):
    assert json.loads(json.dumps(entity.rules)) == entity.rules


def test_unknown_step_raises():
    with pytest.raises(RuleError, match="colours is not one of the steps"):
        CUSTOMER.rules_of("numbers", "colours")
