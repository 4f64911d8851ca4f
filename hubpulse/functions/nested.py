"""Objects of landed records as typed structs, whatever form they arrived in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object(text: Column, fields: str) -> Column:
    """``fields`` of a text that is exactly one valid JSON object, else NULL.

    The parser stops after the first value of a text.  Read as the only
    element of an array, a text with anything after its object fails.
    """
    whole = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<struct<{fields}>>", STRICT_JSON)
    bare = F.btrim(text, F.lit(" \t\r\n"))
    one = bare.startswith("{") & bare.endswith("}") & (F.size(whole) == 1)
    return F.when(one, F.get(whole, F.lit(0)))


def typed_object(records: DataFrame, name: str, fields: dict[str, str]) -> Column:
    """Column ``name`` as a struct of ``fields`` (name to type).

    Text is parsed as JSON, once for all fields.  What a record lacks or has
    in an unusable form is NULL, as is all of an absent column.
    """
    arrived = records.schema[name].dataType if name in records.columns else None
    if isinstance(arrived, T.StringType):
        source, present = json_object(F.col(name), ", ".join(f"`{f}`: string" for f in fields)), set(fields)
    else:
        source, present = F.col(name), set(getattr(arrived, "names", ()))
    return F.struct(*(
        (source[f] if f in present else F.lit(None)).try_cast(kind).alias(f) for f, kind in fields.items()
    )).alias(name)
