"""Helpers for building Spark SQL expressions as strings.

The feature table has hundreds of columns. With ``Column`` objects, each operator costs several JVM
calls, which adds up to seconds per plan. SQL strings pass a whole projection at once, and Catalyst
gets the same expression tree either way.
"""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Columns = dict[str, str]
"""Ordered mapping of output column names to SQL expressions."""


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float) -> str:
    """Format a Python value as a SQL literal. Floats become doubles, not decimals."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{value!r}D" if isinstance(value, float) else str(value)


def array(exprs: Iterable[str]) -> str:
    """Build an array from expressions."""
    return f"array({', '.join(exprs)})"


def string_array(values: Iterable[str]) -> str:
    """Build an array of string literals."""
    return array(map(literal, values))


def struct(**fields: str) -> str:
    """Build a struct from named expressions."""
    return f"named_struct({', '.join(f'{literal(k)}, {v}' for k, v in fields.items())})"


def is_in(value: str, choices: Iterable[str | int]) -> str:
    """Check whether ``value`` equals one of the literals in ``choices``."""
    return f"{value} IN ({', '.join(map(literal, choices))})"


def lookup(
    key: str, mapping: Mapping[str | int, str | int], default: str = "NULL"
) -> str:
    """Look up ``key`` in a mapping of literals, falling back to the expression ``default``."""
    cases = " ".join(f"WHEN {literal(k)} THEN {literal(v)}" for k, v in mapping.items())
    return f"CASE {key} {cases} ELSE {default} END"


def let(body: str, **bindings: str) -> str:
    """Wrap ``body`` in named ``bindings``, each evaluated once and visible to later bindings.

    An expression written inside a lambda, or inlined there by the optimizer, is re-evaluated for
    every array element. Aggregating over an empty array is the cheapest way to bind it once.
    """
    for name, value in reversed(bindings.items()):
        body = (
            f"aggregate(array(), {value}, (bound, nothing) -> bound, {name} -> {body})"
        )
    return body


def unpack(array_expr: str, names: Iterable[str]) -> Columns:
    """Unpack array elements into named columns."""
    return {name: f"get({array_expr}, {idx})" for idx, name in enumerate(names)}


def to_select_exprs(columns: Columns) -> list[str]:
    """Convert ``columns`` to ``selectExpr`` arguments."""
    return [
        sql if sql == quote_identifier(n) else f"{sql} AS {quote_identifier(n)}"
        for n, sql in columns.items()
    ]


def append(df: DataFrame, columns: Columns) -> DataFrame:
    """Append ``columns`` after the existing columns of ``df``."""
    return df.selectExpr("*", *to_select_exprs(columns))


def append_with_barrier(df: DataFrame, columns: Columns) -> DataFrame:
    """Append ``columns`` and prevent the optimizer from inlining them downstream.

    Use this before a filter or join that would re-evaluate expensive expressions, and before a
    Python UDF, which Spark fails to plan when its argument contains deeply nested lambdas.
    """
    return df.selectExpr("*", f"inline(array({struct(**columns)}))")


def replace(df: DataFrame, columns: Columns, drop: Collection[str] = ()) -> DataFrame:
    """Add ``columns`` or overwrite them in place, and remove the existing columns in ``drop``."""
    passthrough = {
        name: quote_identifier(name) for name in df.columns if name not in drop
    }
    return df.selectExpr(*to_select_exprs(passthrough | columns))


def aggregate(df: DataFrame, keys: Iterable[str], columns: Columns) -> DataFrame:
    """Group ``df`` by ``keys`` and compute the aggregate expressions in ``columns``."""
    return df.groupBy(*keys).agg(*map(F.expr, to_select_exprs(columns)))
