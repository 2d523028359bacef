"""Strict JSON checks for texts that Spark's parser would accept too readily."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

#: Quotes and numbers as the JSON standard writes them.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(text: Column) -> Column:
    """Whether the whole text is one valid JSON value.

    Spark stops reading after the first value. Placed between other values,
    text that is cut short, goes on, or closes a bracket too many breaks them.
    """
    inside = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":1}')), "value string, end int", STRICT)
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT)
    return F.coalesce((inside["end"] == 1) & (F.size(alone) == 1), F.lit(False))


def is_json_object(text: Column) -> Column:
    """Whether the whole text is one valid JSON object."""
    return F.coalesce(F.rlike(text, F.lit(r"\A\s*\{")), F.lit(False)) & is_json(text)


#: What comes before a number, with whole strings passed over, and the number.
_NUMBER = r'(?s)\G((?:[^"0-9\-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+\-]*+)'
#: Stands around numbers that were made strings; Unicode reserves it for internal use, so texts don't hold it.
_MARK = "\ufdd0"


def fields_as_text(value: Column, schema: str | DataType) -> tuple[Column, Column]:
    """A JSON object parsed twice: as it is, and with its numbers as marked strings.

    Spark rewrites numbers when it turns them into text (1.50 becomes 1.5).
    :func:`exact_text` takes each field from the one that has its exact text.
    The second is null if no number may be found outside strings.
    """
    numbers = F.when(F.rlike(value, F.lit(r"[:\[,]\s*-?[0-9]")), F.regexp_replace(value, _NUMBER, f'$1"{_MARK}$2{_MARK}"'))
    return F.from_json(value, schema, STRICT), F.from_json(numbers, schema, STRICT)


def exact_text(plain: Column, marked: Column) -> Column:
    """A field's text with its numbers as they were written."""
    return F.when(F.contains(marked, F.lit(_MARK)), F.regexp_replace(marked, f'"?{_MARK}"?', "")).otherwise(plain)
