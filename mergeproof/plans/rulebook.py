"""Agreed business rules for the migration: scope filters and value transformations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from mergeproof.errors import RuleError
from mergeproof.operators.rules import Rule
from mergeproof.sources.schemas import ACCOUNT_COLUMNS, CUSTOMER_COLUMNS, CUSTOMER_FLAGS

# The target (data1) and source (data2) systems, and the names of the rehearsal runs so far.
DATA1, DATA2 = "data1", "data2"
PILOT_RUN, CURRENT_RUN = "mock", "mock_3"

# Agreed codes and field limits of the two systems.
OPEN, CLOSED = "O", "C"
TERM_DEPOSIT = "Y"
EXCLUDED_BRANCHES = ("111", "222")
COUNTRY_OVERRIDES = {"NGA": "NG", "CHN": "CHS"}
EXT_REF_SUFFIX = "_data2"
SHORT_NAME_PREFIX_LENGTH = 10
ADDRESS_WIDTH = 105
ADDRESS_SEPARATOR = "-"
FORBIDDEN_CHARACTERS = "<>~;^"
CUSTOMER_DEFAULTS = {
    "country": "NG",
    "nationality": "NG",
    "exposure_country": "NG",
    "limit_ccy": "NGN",
    "language_code": "ENG",
    "cls_ccy_allowed": "D",
    **dict.fromkeys(CUSTOMER_FLAGS, "N"),
}

# Placeholders that clerks enter for an unknown phone number, document number or date of birth.
UNKNOWN_NUMBER = "0000000000"
UNKNOWN_DATE = "1900-01-01"

# The columns that each code mapping sheet applies to.
CUSTOMER_CODES = {
    "COUNTRY": ["country", "nationality", "exposure_country"],
    "BRANCH": ["local_branch", "liab_br"],
    "CATEGORY": ["customer_category"],
    "CURRENCY": ["limit_ccy"],
}
ACCOUNT_CODES = {
    "BRANCH": ["branch_code"],
    "COUNTRY": ["location_code", "country_code"],
    "CURRENCY": ["ccy", "limit_ccy"],
    "STATUS": ["acc_status"],
}

ID_DOCUMENT_COLUMNS = ["unique_id_name", "unique_id_value"]
ACCOUNT_ADDRESS_COLUMNS = ["address1", "address2", "address3", "address4"]
# Columns that, when not null, must hold the customer's own number in data1.
SELF_REFERENCE_COLUMNS = [
    "liability_no",
    "fx_netting_customer",
    "elcm_customer_no",
    "introducer",
]
# Columns whose values have no meaning in data1.
RETIRED_CUSTOMER_COLUMNS = [
    "auto_cust_ac_no",
    "rm_id",
    "group_code",
    "charge_group",
    "tax_group",
]
RETIRED_ACCOUNT_COLUMNS = ["atm", "atm_facility"]


def _build_mapping_rules(
    columns_by_sheet: Mapping[str, list[str]], sheet: str
) -> list[Rule]:
    """Build the code mapping rules for one sheet. Country overrides apply after the mapping."""
    rules = [dict(rule="map_values", columns=columns_by_sheet[sheet], table=sheet)]
    if sheet == "COUNTRY":
        rules.append(
            dict(
                rule="override_values",
                columns=columns_by_sheet[sheet],
                values=COUNTRY_OVERRIDES,
            )
        )
    return rules


# Rules in execution order, grouped into named steps that can be previewed individually.
CUSTOMER_STEPS = {
    # Preserves the legacy customer number, so it must run before renumbering.
    "external_reference": [
        dict(
            rule="fill_with_suffixed",
            columns="ext_ref_no",
            source="customer_no",
            suffix=EXT_REF_SUFFIX,
        )
    ],
    "documents": [dict(rule="blank_repeated", columns=ID_DOCUMENT_COLUMNS)],
    "numbers": [dict(rule="renumber", columns="customer_no", table="new_numbers")],
    # Short names must be unique in data1, so disambiguate them with the new customer number.
    "short_names": [
        dict(rule="fill_nulls_with_column", columns="short_name", source="customer_no"),
        dict(
            rule="disambiguate",
            columns="short_name",
            source="customer_no",
            separator="_",
            width=SHORT_NAME_PREFIX_LENGTH,
        ),
    ],
    "countries": _build_mapping_rules(CUSTOMER_CODES, "COUNTRY"),
    "branches": _build_mapping_rules(CUSTOMER_CODES, "BRANCH"),
    "categories": _build_mapping_rules(CUSTOMER_CODES, "CATEGORY"),
    "currencies": _build_mapping_rules(CUSTOMER_CODES, "CURRENCY"),
    "own_numbers": [
        dict(
            rule="fill_not_nulls_with_column",
            columns=SELF_REFERENCE_COLUMNS,
            source="customer_no",
        )
    ],
    "address": [
        dict(
            rule="merge_lines",
            columns="address_line2",
            source="address_line3",
            separator=ADDRESS_SEPARATOR,
            width=ADDRESS_WIDTH,
        ),
        dict(rule="fill_with_nulls", columns="address_line3"),
    ],
    "retired_fields": [dict(rule="fill_with_nulls", columns=RETIRED_CUSTOMER_COLUMNS)],
    "defaults": [dict(rule="fill_defaults", defaults=CUSTOMER_DEFAULTS)],
}

ACCOUNT_STEPS = {
    # Only this lookup grows with the data, so fetch both owner attributes in at most one shuffle.
    "owners": [
        dict(
            rule="look_up",
            columns=["customer_type", "dest_customer"],
            table="owners",
            by="cust_no",
        ),
        dict(rule="fill_nulls_with_column", columns="dest_customer", source="cust_no"),
        dict(rule="fill_with_column", columns="cust_no", source="dest_customer"),
    ],
    "products": [
        dict(
            rule="look_up",
            columns={"account_class": "dest_class"},
            table="class_mapping",
            by={"account_class": "source_class", "customer_type": "customer_type"},
        )
    ],
    "types": [
        dict(
            rule="look_up",
            columns={"account_type": "ac_class_type"},
            table="class_attributes",
            by="account_class",
        )
    ],
    "branches": _build_mapping_rules(ACCOUNT_CODES, "BRANCH"),
    "countries": _build_mapping_rules(ACCOUNT_CODES, "COUNTRY"),
    "currencies": _build_mapping_rules(ACCOUNT_CODES, "CURRENCY"),
    "statuses": _build_mapping_rules(ACCOUNT_CODES, "STATUS"),
    "ledger_lines": [
        dict(
            rule="look_up",
            columns=["dr_gl", "cr_gl"],
            table="status_gl",
            by=["account_class", "acc_status"],
        )
    ],
    "defaults": [dict(rule="fill_nulls_with_value", columns="frozen", value="N")],
    "retired_fields": [dict(rule="fill_with_nulls", columns=RETIRED_ACCOUNT_COLUMNS)],
    "address": [
        dict(
            rule="strip_characters",
            columns=ACCOUNT_ADDRESS_COLUMNS,
            characters=FORBIDDEN_CHARACTERS,
        )
    ],
    "clearing_numbers": [
        dict(
            rule="fill_nulls_with_column", columns="clearing_ac_no", source="cust_ac_no"
        )
    ],
    "sublimits": [dict(rule="fill_with_value", columns="sublimit", value="0")],
}

# Replaces the "owners" step when the owner's new customer number is not needed.
OWNER_TYPE_RULE = dict(
    rule="look_up", columns="customer_type", table="owner_types", by="cust_no"
)


def _inactive_conditions(branch_column: str) -> dict[str, str]:
    return {
        "not_open": f"record_stat IS DISTINCT FROM '{OPEN}'",
        "no_branch": f"{branch_column} IS NULL",
        "excluded_branch": f"{branch_column} IN {EXCLUDED_BRANCHES}",
    }


@dataclass(frozen=True, eq=False)
class Entity:
    """A record type that is migrated and reconciled as its own table.

    Conditions are SQL predicates keyed by exclusion reason. Rows matching any of ``other_kinds``
    are excluded from both sides of the reconciliation, and source rows matching any of
    ``inactive`` are not migrated. ``columns`` lists the columns of the migrated table.
    """

    name: str
    key: str
    columns: Sequence[str]
    steps: Mapping[str, Sequence[Rule]]
    codes: Mapping[str, list[str]]
    inactive: Mapping[str, str]
    other_kinds: Mapping[str, str]

    @property
    def rules(self) -> list[Rule]:
        """All rules, in execution order."""
        return self.rules_of(*self.steps)

    def rules_of(self, *steps: str) -> list[Rule]:
        """Return the rules of the given steps, in rulebook order."""
        if unknown := [step for step in steps if step not in self.steps]:
            raise RuleError(
                f"{', '.join(unknown)} is not one of the steps {', '.join(self.steps)}"
            )
        return [
            rule
            for step, rules in self.steps.items()
            if step in steps
            for rule in rules
        ]

    @property
    def exclusions(self) -> dict[str, str]:
        """All exclusion predicates for source rows, keyed by reason, in evaluation order."""
        return {**self.other_kinds, **self.inactive}

    @property
    def compared(self) -> list[str]:
        """The columns to compare: all but the key and ``modified_at``, which a migration resets."""
        return [name for name in self.columns if name not in (self.key, "modified_at")]


CUSTOMER = Entity(
    name="customer",
    key="customer_no",
    columns=CUSTOMER_COLUMNS,
    steps=CUSTOMER_STEPS,
    codes=CUSTOMER_CODES,
    inactive=_inactive_conditions("local_branch"),
    other_kinds={},
)
ACCOUNT = Entity(
    name="account",
    key="cust_ac_no",
    columns=ACCOUNT_COLUMNS,
    steps=ACCOUNT_STEPS,
    codes=ACCOUNT_CODES,
    inactive=_inactive_conditions("branch_code"),
    other_kinds={
        "no_type": "account_type IS NULL",
        "term_deposit": f"account_type = '{TERM_DEPOSIT}'",
    },
)
ENTITIES = {entity.name: entity for entity in (CUSTOMER, ACCOUNT)}

# Term deposits share the account exports and rules, but are reconciled separately.
IS_TERM_DEPOSIT = f"account_type <=> '{TERM_DEPOSIT}'"
TERM_DEPOSITS = replace(
    ACCOUNT, other_kinds={"other_account": f"NOT {IS_TERM_DEPOSIT}"}
)
