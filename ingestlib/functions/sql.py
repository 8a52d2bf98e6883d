"""Helpers for quoting and building Spark SQL expression strings.

Expressions generated from a schema have thousands of nodes. A SQL string reaches the JVM in one
call, whereas the Column API would need several calls per node.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping

_variable_counter = itertools.count()


def identifier(name: str) -> str:
    """Quote ``name`` as a single identifier, even if it contains dots, dollar signs or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote ``text`` as a string literal, protected from Spark's escape processing and variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007b")
    return f"'{escaped}'"


def sql_lambda(body: Callable[..., str], num_args: int = 1) -> str:
    """Build a SQL lambda with unique variable names to avoid shadowing those of an enclosing lambda."""
    variables = [f"_v{next(_variable_counter)}" for _ in range(num_args)]
    params = variables[0] if num_args == 1 else f"({', '.join(variables)})"
    return f"{params} -> {body(*variables)}"


def let(value: str, body: Callable[[str], str]) -> str:
    """Bind ``value`` to a variable so it is evaluated once, no matter where or how often ``body`` references it."""
    return f"transform(array({value}), {sql_lambda(body)})[0]"


def named_struct(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to SQL expressions."""
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
        + ")"
    )
