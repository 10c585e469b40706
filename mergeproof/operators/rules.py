"""Apply an ordered list of declarative transformation rules.

A rule is a dictionary, so a list of rules can be stored as JSON. ``rule`` names an operator
and the other entries are its arguments; ``table`` names one of the lookup tables::

    {"rule": "map_values", "columns": ["ccy", "limit_ccy"], "table": "CURRENCY"}
"""

import inspect
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeproof.errors import RuleError
from mergeproof.functions.names import (
    Names,
    quote_identifiers,
    as_list,
    as_name_mapping,
    require_columns,
)
from mergeproof.operators import cleanse, fill, mapping
from mergeproof.operators.joins import fits_broadcast_threshold, join_lookup
from mergeproof.sources.scratch import materialize

Rule = Mapping[str, Any]

# These operators never read their ``columns``, so they can also add new ones.
_OVERWRITE_OPERATORS = (
    fill.fill_with_column,
    fill.fill_with_value,
    fill.fill_with_nulls,
    cleanse.fill_with_suffixed,
    mapping.look_up,
)
_UPDATE_OPERATORS = (
    fill.fill_nulls_with_column,
    fill.fill_not_nulls_with_column,
    fill.fill_nulls_with_value,
    fill.fill_defaults,
    mapping.map_values,
    mapping.override_values,
    mapping.renumber,
    cleanse.strip_characters,
    cleanse.merge_lines,
    cleanse.disambiguate,
    cleanse.blank_repeated,
)
OPERATORS = {
    operator.__name__: operator
    for operator in (*_OVERWRITE_OPERATORS, *_UPDATE_OPERATORS)
}
# These operators join to a lookup table that grows with the data, so they shuffle large inputs.
_SHUFFLE_OPERATORS = (mapping.renumber, cleanse.disambiguate, cleanse.blank_repeated)


def _get_column_names(rule: Rule, *arg_names: str) -> list[str]:
    return [
        name for arg_name in arg_names for name in as_list(rule.get(arg_name) or ())
    ]


def _get_rule_kwargs(rule: Rule) -> dict[str, Any]:
    return {name: value for name, value in rule.items() if name != "rule"}


def get_input_columns(rule: Rule) -> list[str]:
    """Return the columns that a rule requires in its input."""
    updated_cols = (
        _get_column_names(rule, "columns")
        if OPERATORS[rule["rule"]] in _UPDATE_OPERATORS
        else []
    )
    return [*_get_column_names(rule, "source", "by", "defaults"), *updated_cols]


def get_output_columns(rule: Rule) -> list[str]:
    """Return the columns that a rule modifies or adds."""
    return _get_column_names(rule, "columns", "defaults")


def get_lookup_table_names(rules: Sequence[Rule]) -> list[str]:
    """Return the distinct names of the lookup tables that ``rules`` use."""
    return list(dict.fromkeys(rule["table"] for rule in rules if "table" in rule))


def prune_rules(rules: Sequence[Rule], columns: Names) -> list[Rule]:
    """Return only the rules that the final values of ``columns`` depend on."""
    required_cols = set(map(str.lower, as_list(columns)))
    required_rules = []
    for rule in reversed(rules):
        if required_cols.intersection(map(str.lower, get_output_columns(rule))):
            required_rules.insert(0, rule)
            required_cols.update(map(str.lower, get_input_columns(rule)))
    return required_rules


def validate_rules(
    columns: Iterable[str], rules: Sequence[Rule], tables: Mapping[str, DataFrame]
) -> None:
    """Raise if a rule is invalid or needs a table or column that is unavailable at its step."""
    available_cols = list(columns)
    for rule_number, rule in enumerate(rules, start=1):
        label = f"rule {rule_number} ({rule.get('rule')})"
        operator = OPERATORS.get(rule.get("rule"))
        if operator is None:
            raise RuleError(f"{label} is not one of {', '.join(sorted(OPERATORS))}")
        try:
            inspect.signature(operator).bind(None, **_get_rule_kwargs(rule))
        except TypeError as error:
            raise RuleError(f"{label}: {error}") from None
        if "table" in rule:
            if rule["table"] not in tables:
                raise RuleError(f"{label} uses the unknown table {rule['table']}")
            lookup_args = (
                ("by", "columns") if operator is mapping.look_up else ("old", "new")
            )
            for arg_name in lookup_args:
                required_cols = as_name_mapping(rule.get(arg_name) or ()).values()
                require_columns(
                    tables[rule["table"]].columns, required_cols, rule["table"]
                )
        require_columns(
            available_cols, get_input_columns(rule), f"the input of {label}"
        )
        available_cols += get_output_columns(rule)


def apply_rules(
    df: DataFrame, rules: Sequence[Rule], tables: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Validate all ``rules``, then apply them in order, each to the previous rule's output.

    If several rules would each shuffle a large table, they run on a projection of just the
    columns they need, and the full rows are shuffled only once to join the results back.
    """
    tables = tables or {}
    validate_rules(df.columns, rules, tables)
    shuffle_indices = [
        i
        for i, rule in enumerate(rules)
        if OPERATORS[rule["rule"]] in _SHUFFLE_OPERATORS
    ]
    if len(shuffle_indices) < 2 or fits_broadcast_threshold(df):
        return _apply_sequentially(df, rules, tables)
    start = shuffle_indices[0]
    end = shuffle_indices[-1] + 1
    df = _apply_and_join_back(
        _apply_sequentially(df, rules[:start], tables), rules[start:end], tables
    )
    return _apply_sequentially(df, rules[end:], tables)


def _apply_sequentially(
    df: DataFrame, rules: Sequence[Rule], tables: Mapping[str, DataFrame]
) -> DataFrame:
    for rule in rules:
        kwargs = _get_rule_kwargs(rule)
        if "table" in kwargs:
            kwargs["table"] = tables[kwargs["table"]]
        df = OPERATORS[rule["rule"]](df, **kwargs)
    return df


def _apply_and_join_back(
    df: DataFrame, rules: Sequence[Rule], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Apply ``rules`` to a projection of their input columns and join the results back.

    Rows with the same input values get the same results, so the inputs serve as the join key.
    """
    input_names = {name.lower() for rule in rules for name in get_input_columns(rule)}
    output_names = {
        name.lower(): name for rule in rules for name in get_output_columns(rule)
    }.values()
    input_cols = quote_identifiers(
        name for name in df.columns if name.lower() in input_names
    )
    keyed_df = df.withColumn("_given", F.struct(*input_cols))
    projected_df = keyed_df.select("_given", *input_cols)
    for rule in rules:
        if OPERATORS[rule["rule"]] in _SHUFFLE_OPERATORS:
            # Materialize first, because these operators read their input more than once.
            projected_df = materialize(projected_df)
        projected_df = _apply_sequentially(projected_df, [rule], tables)
    aliases = {name: f"_result{i}" for i, name in enumerate(output_names)}
    results_df = projected_df.select("_given", *quote_identifiers(aliases)).toDF(
        "_given", *aliases.values()
    )
    joined_df = join_lookup(
        keyed_df, materialize(results_df.distinct()), "_given", assign=aliases
    )
    return joined_df.drop("_given")
