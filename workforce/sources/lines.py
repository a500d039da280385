"""Raw lines of delimited files, read one by one.

A file that holds an unreadable line can't be read with a declared schema
without failing or losing values. Here every line is judged on its own: good
ones become rows, others keep their text and the names of the fields at fault.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: How a field of each type must be written, apart from having a value.
FORMS = {
    "integer": r"-?[0-9]+",
    "long": r"-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp": r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z",
}


def parse_lines(lines: DataFrame, schema: StructType, required: tuple[str, ...] = (), sep: str = ";") -> DataFrame:
    """The columns of ``lines``, ``problems`` and the fields of ``schema``.

    Each text ``line`` is split at every separator; lines equal to the header
    are left out. An empty field is NULL, which those ``required`` can't be.
    ``problems`` names the unreadable fields in order, or is 'fields' alone if
    their number is wrong or the line is NULL. The fields of a line with
    problems are all NULL.
    """
    names = schema.fieldNames()
    texts = [F.get("__texts", F.lit(i)) for i in range(len(names))]
    values = [F.col(f"__{name}") for name in names]
    # One projection each: an expression over texts or values written out in
    # full would split and convert the line again wherever it uses one.
    split = lines.where(~F.col("line").eqNullSafe(sep.join(names))).withColumn("__texts", F.split("line", re.escape(sep), -1))
    read = split.select("*", *[_value(text, field).alias(f"__{field.name}") for text, field in zip(texts, schema.fields)])
    unreadable = [F.when(value.isNull() & ((text != "") | F.lit(name in required)), F.lit(name))
                  for name, text, value in zip(names, texts, values)]
    complete = F.coalesce(F.size("__texts") == len(names), F.lit(False)) & F.col("line").isNotNull()
    problems = F.when(complete, F.array_compact(F.array(*unreadable))).otherwise(F.array(F.lit("fields")))
    good = F.size("problems") == 0
    return (read.withColumn("problems", problems)
            .select("*", *[F.when(good, value).alias(name) for name, value in zip(names, values)])
            .drop("__texts", *[f"__{name}" for name in names]))


def _value(text: Column, field: StructField) -> Column:
    kind = field.dataType.typeName()
    value = F.when(F.regexp_like(text, F.lit(rf"\A(?:{FORMS[kind]})\z")), text).try_cast(field.dataType)
    return F.when(F.abs(value) < float("inf"), value) if kind == "double" else value
