"""Small value parsers shared by the ratings and catalog jobs."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# The only texts that count as a star rating.
STAR_VALUES = ["1", "2", "3", "4", "5"]

# Four ASCII digits that are not part of a longer digit run.
YEAR_PATTERN = r"(?<![0-9])[0-9]{4}(?![0-9])"


def star_rating(rating: Column) -> Column:
    """The rating as an int when it is exactly one of '1'..'5', else null."""
    return F.when(rating.isin(*STAR_VALUES), rating.cast("int"))


def strict_date(text: Column) -> Column:
    """A yyyy-MM-dd text as a date; null when missing or not a real calendar date."""
    return F.try_to_date(text, "yyyy-MM-dd")


def date_prefix(text: Column) -> Column:
    """The date in the first ten characters of a datetime text, if they form a
    valid yyyy-MM-dd; else null."""
    head = F.substr(text, F.lit(1), F.lit(10))
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), strict_date(head))


def first_year(text: Column) -> Column:
    """First run of exactly four ASCII digits in a free-form date, as an int."""
    found = F.regexp_extract(text, YEAR_PATTERN, 0)
    return F.when(found != "", found.cast("int"))


def _normalizer():
    """An Arrow-batched UDF built in a closure, so executors receive it by value
    and need no copy of this package."""

    def normalize_all(texts: pd.Series) -> pd.Series:
        def one(s: str) -> str:
            return " ".join(unicodedata.normalize("NFC", s).lower().split())

        return texts.map(one, na_action="ignore")

    return pandas_udf(normalize_all, "string")


def normalized_text(text: Column) -> Column:
    """Unicode NFC, lower case, trimmed, white-space runs collapsed to one space.

    Spark has no built-in Unicode normalization, so this one step runs as an
    Arrow-batched pandas UDF.
    """
    return _normalizer()(text)
