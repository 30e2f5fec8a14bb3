"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def boxed(docs: DataFrame, **columns: Column) -> DataFrame:
    """The whole input row as one struct column ``row`` beside the given columns.

    What an operator adds on the way can then never clash with a column of the input.
    """
    return docs.select(F.struct("*").alias("row"), *[c.alias(name) for name, c in columns.items()])


def unboxed(rows: DataFrame, **columns: Column) -> DataFrame:
    """The input's columns again, with ``columns`` appended in place of any of the same name."""
    names = [f.name for f in rows.schema["row"].dataType if f.name not in columns]
    return rows.select(*[F.col("row").getField(n).alias(n) for n in names],
                       *[c.alias(name) for name, c in columns.items()])


def unused(docs: DataFrame, *names: str) -> list[str]:
    """The names, each lengthened until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        found.append(name)
    return found


def broadcast_if_small(rows: DataFrame, most_rows: int) -> DataFrame:
    """Mark materialised ``rows`` for a broadcast join when at most ``most_rows`` were counted.

    Larger sides keep the join that Spark picks, which shuffles and splits hot keys.
    """
    return F.broadcast(rows) if rows.count() <= most_rows else rows


def bucket(column: str | Column, modulus: int) -> Column:
    """crc32 of the value's text modulo ``modulus``; null counts as empty text."""
    value = F.col(column) if isinstance(column, str) else column
    return F.crc32(F.coalesce(value.cast("string"), F.lit("")).cast("binary")) % modulus
