"""Headline text normalization.

Spark has no Unicode NFKC normalization, so a vectorized pandas UDF does
that one step per batch of rows; everything around it stays in JVM-side
expressions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _nfkc_words(s: str | None) -> list[str] | None:
    if s is None:
        return None
    return unicodedata.normalize("NFKC", s).lower().split()


@F.pandas_udf(T.ArrayType(T.StringType()))
def headline_words(texts: pd.Series) -> pd.Series:
    """NFKC-normalized, lower-cased words of each text, split on any white space."""
    return texts.map(_nfkc_words)


@F.pandas_udf(T.StringType())
def story_key(texts: pd.Series) -> pd.Series:
    """NFKC-normalized, lower-cased text with white space trimmed and collapsed to single spaces."""
    return texts.map(lambda s: None if s is None else " ".join(_nfkc_words(s)))


def word_set(text: Column) -> Column:
    """Distinct words of a headline, sorted, as an array (empty for blank text)."""
    return F.array_sort(F.array_distinct(headline_words(text)))


def collapse_spaces_lower(text: Column) -> Column:
    """Lower-cased text with Unicode white space trimmed and collapsed, NULL as ""."""
    collapsed = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"(?U)\s+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def parse_once(df: DataFrame, name: str, parsed: Column) -> DataFrame:
    """``df`` with a column ``name`` that is computed once a row, however many later expressions read it.

    As the element of a one-element list that is exploded, it can't be copied into them by the optimizer.
    """
    return df.select("*", F.explode(F.array(parsed)).alias(name))


def with_whole_json(df: DataFrame, payload: str, name: str) -> DataFrame:
    """``df`` with ``payload`` parsed as a variant ``name``; NULL unless it is one JSON value and nothing else.

    The parser stops after the first value, so the payload is put in a list before an end mark that must be read too.
    """
    end = "end of payload"
    parsed = parse_once(df, "_list", F.try_parse_json(F.concat(F.lit("["), payload, F.lit(f',"{end}"]'))))
    item = lambda i, kind: F.try_variant_get("_list", f"$[{i}]", kind)
    whole = (item(1, "string") == end) & item(2, "variant").isNull()
    return parse_once(parsed, name, F.when(whole, item(0, "variant"))).drop("_list")


def marked_numbers(payload: str) -> Column:
    """The JSON text with every number turned into a string: ``#`` and the number as written."""
    other = r'(?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+'
    return F.regexp_replace(payload, rf"\G({other})(-?[0-9][0-9.eE+-]*+)", '$1"#$2"')
