"""Expressions that map conditions to labels."""

import re
from collections.abc import Mapping


def text_literal(text: str) -> str:
    """Return an escaped STRING literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def format_template(template: str, **values: str) -> str:
    """Replace each ``{name}`` with its expression, or else the column of that name. Return null if any is null."""
    tokens = re.split(r"\{(\w+)\}", template)
    parts = (
        values.get(token, token) if i % 2 else text_literal(token)
        for i, token in enumerate(tokens)
    )
    return f"concat({', '.join(parts)})"


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Return the first label whose condition is true. Null conditions are treated as false."""
    branches = " ".join(
        f"WHEN {condition} THEN {text_literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {'NULL' if otherwise is None else text_literal(otherwise)} END"


def all_matching_labels(conditions: Mapping[str, str]) -> str:
    """Return a sorted array of all labels whose condition is true."""
    label_exprs = ", ".join(
        f"if({conditions[label]}, {text_literal(label)}, NULL)"
        for label in sorted(conditions)
    )
    return f"array_compact(array({label_exprs}))"


def explode_rows(*rows: Mapping[str, str]) -> str:
    """Explode each input row into a fixed number of rows, each given as a column-to-expression mapping."""
    structs = (
        ", ".join(f"'{name}', {expr}" for name, expr in row.items()) for row in rows
    )
    return (
        f"inline(array({', '.join(f'named_struct({struct})' for struct in structs)}))"
    )
