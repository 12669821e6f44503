"""Column name quoting for SQL expression strings.

Expressions that repeat for dozens of columns are written as SQL strings, which PySpark turns into
a plan far faster than the equivalent tree of ``Column`` calls.
"""


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
