"""SQL helpers for literals, null handling, non-finite numbers and ordered first-value aggregates."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

# Escape dollar signs to prevent Spark's ``${...}`` variable substitution.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def literal(value: str | int) -> str:
    """Format a string or integer as a SQL literal."""
    return (
        f"'{value.translate(_ESCAPES)}'" if isinstance(value, str) else str(int(value))
    )


def comma_separated(expressions: Iterable[str]) -> str:
    return ", ".join(expressions)


def struct(**fields: str) -> str:
    return f"named_struct({comma_separated(f'{literal(name)}, {value}' for name, value in fields.items())})"


def is_in(value: str, constants: Iterable[str | int]) -> str:
    literals = comma_separated(map(literal, constants))
    return f"{value} in ({literals})" if literals else "false"


def explode_literals(constants: Iterable[str | int]) -> str:
    """Explode a small list of constants into one row per value."""
    return f"explode(array({comma_separated(map(literal, constants))}))"


def inline_structs(structs: Iterable[str]) -> str:
    """Generate one row per struct, with the struct's fields as columns."""
    return f"inline(array({comma_separated(structs)}))"


def case_when(
    selector: str, cases: Mapping[str, str | int], default: str | int = "null"
) -> str:
    """Build a CASE expression that looks up ``selector`` in ``cases``."""
    branches = " ".join(
        f"when {literal(key)} then {value}" for key, value in cases.items()
    )
    return f"case {selector} {branches} else {default} end" if cases else str(default)


def only_if(condition: str, value: str) -> str:
    """Return the value if the condition is true, otherwise null."""
    return f"if({condition}, {value}, null)"


def flag(condition: str) -> str:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


def all_of(conditions: Iterable[str]) -> str:
    return f"({' and '.join(conditions)})"


def all_not_null(values: Iterable[str]) -> str:
    """Check that no value is null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return all_of(f"{value} is not null" for value in values)


def is_finite(*values: str) -> str:
    """Check that no value is infinite or NaN (which Spark sorts above infinity); null for null."""
    return all_of(f"abs({value}) < double('inf')" for value in values)


def finite_or_null(value: str) -> str:
    """Return the value if it is finite, otherwise null."""
    return only_if(is_finite(value), value)


def nan_to_null(value: str) -> str:
    """Replace NaN with null, leaving infinities unchanged."""
    return f"nanvl({value}, null)"


def first_non_null(value: str, order_by: str) -> str:
    """Aggregate to the first non-null value by ``order_by``, ignoring rows with a null sort key."""
    return f"min_by({value}, {only_if(f'{value} is not null', order_by)})"


def last_items(items: str, count: int) -> str:
    """Return the last ``count`` elements of an array, or the whole array if it is shorter."""
    return f"slice({items}, greatest(size({items}) - {count - 1}, 1), {count})"
