"""Text rules: normalised texts, canonical category names, scripts, lengths.

Unicode NFC has no built-in Spark function, so the normalisations run as
Arrow-batched pandas UDFs; everything else stays JVM-side. The UDFs are
marked non-deterministic so that Catalyst evaluates each exactly once
instead of copying it into a filter and a projection.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from vigil.session import ship_package

# Characters treated as white space: ASCII controls and the Unicode space
# separators, no-break space included.
WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Zero-width characters removed from message texts.
ZERO_WIDTH = "\u200b\u200c\u200d\ufeff"

_WS_RUN = re.compile(f"[{WHITESPACE}]+")
_ZERO_WIDTH = re.compile(f"[{ZERO_WIDTH}]")


def normalize_message(text: str | None) -> str | None:
    """NFC, Unicode lower case, zero-width removed, white space collapsed and trimmed."""
    if text is None:
        return None
    folded = unicodedata.normalize("NFC", text).lower()
    folded = _ZERO_WIDTH.sub("", folded)
    return _WS_RUN.sub(" ", folded).strip(" ")


def fold_case(text: str | None) -> str | None:
    """NFC and Unicode lower case, nothing else: the form scorers read."""
    if text is None:
        return None
    return unicodedata.normalize("NFC", text).lower()


def canonical_name(name: str | None) -> str | None:
    """NFC, outer white space removed, inner runs made one space, Unicode lower case."""
    if name is None:
        return None
    text = _WS_RUN.sub(" ", unicodedata.normalize("NFC", name)).strip(" ")
    return text.lower()


def _normalize_message_batch(texts: pd.Series) -> pd.Series:
    return texts.map(normalize_message, na_action="ignore")


_normalize_message_udf = pandas_udf(_normalize_message_batch, T.StringType()).asNondeterministic()


def _canonical_name_batch(names: pd.Series) -> pd.Series:
    return names.map(canonical_name, na_action="ignore")


_canonical_name_udf = pandas_udf(_canonical_name_batch, T.StringType()).asNondeterministic()


def _fold_case_batch(texts: pd.Series) -> pd.Series:
    return texts.map(fold_case, na_action="ignore")


_fold_case_udf = pandas_udf(_fold_case_batch, T.StringType()).asNondeterministic()


def folded(text: Column) -> Column:
    """Text in NFC and lower case, so decomposed letters and case variants match."""
    ship_package()
    return _fold_case_udf(text)


def norm_text(text: Column) -> Column:
    """Normalised message text used to find copies of one text."""
    ship_package()
    return _normalize_message_udf(text)


def canonical_category(name: Column) -> Column:
    """Category name folded so that case, spacing and Unicode form variants meet."""
    ship_package()
    return _canonical_name_udf(name)


def code_points(text: Column) -> Column:
    """Length in Unicode code points (Spark counts characters, not UTF-16 units)."""
    return F.length(text)


def length_bucket(text: Column) -> Column:
    """Length bucket of a text as stored: empty, 1_20, 21_100, 101_500, 501_2000, over_2000."""
    n = code_points(text)
    return (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(n == 0, "empty")
        .when(n <= 20, "1_20")
        .when(n <= 100, "21_100")
        .when(n <= 500, "101_500")
        .when(n <= 2000, "501_2000")
        .otherwise("over_2000")
    )


def script_of(text: Column) -> Column:
    """cyrillic, latin, mixed or none, from the letters of those two scripts."""
    cyrillic = text.rlike(r"[\p{IsCyrillic}&&\p{L}]")
    latin = text.rlike(r"[\p{IsLatin}&&\p{L}]")
    return (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(cyrillic & latin, "mixed")
        .when(cyrillic, "cyrillic")
        .when(latin, "latin")
        .otherwise("none")
    )


def words(text: Column) -> Column:
    """Letter runs of an already folded text; Spark's ``\\w`` matches no Cyrillic."""
    return F.regexp_extract_all(text, F.lit(r"(\p{L}+)"), 1)
