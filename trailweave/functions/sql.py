"""Literals and other small helpers for writing Spark SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

LiteralValue = str | int | float | None

INFINITY = "double('infinity')"

# The dollar sign is escaped because Spark substitutes ${variables} even inside quotes.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def literal(value: LiteralValue) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, float):
        return f"({value!r}D)"
    return str(value)


def literals(values: Iterable[LiteralValue]) -> str:
    return ", ".join(map(literal, values))


def one_of(value: str, choices: Iterable[LiteralValue]) -> str:
    in_list = literals(choices)
    return f"({value} IN ({in_list}))" if in_list else "false"


def translate(value: str, mapping: Mapping[LiteralValue, LiteralValue]) -> str:
    """Look up ``value`` in ``mapping``, returning null if the key is missing."""
    return f"map({', '.join(map(literals, mapping.items()))})[{value}]"


def struct(*columns: str, **fields: str) -> str:
    """Build a struct of the given columns followed by the named expressions."""
    entries = [*columns, *(f"{value} AS {name}" for name, value in fields.items())]
    return f"struct({', '.join(entries)})"


def with_pushdown_barrier(**expressions: str) -> str:
    """Wrap ``selectExpr`` columns in a generator to block predicate pushdown.

    Spark pushes a filter through a plain projection by inlining the expressions into it, which for
    large ones doubles the work and bloats the generated code. It cannot do so through a generator.
    """
    return f"inline(array({struct(**expressions)}))"


def labels_where(**conditions: str) -> str:
    """Build an array holding each keyword's name if its condition is true, and null otherwise."""
    labels = (
        f"IF({condition}, '{label}', NULL)" for label, condition in conditions.items()
    )
    return f"array({', '.join(labels)})"


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for use in ``agg`` and ``observe``."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def hour_start(ts: str) -> str:
    """Truncate a ``TIMESTAMP_NTZ`` to the hour; ``date_trunc`` would use the session time zone."""
    return f"make_timestamp_ntz(year({ts}), month({ts}), day({ts}), hour({ts}), 0, 0)"
