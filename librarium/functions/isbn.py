"""ISBN cleaning and validation as Spark column expressions.

All checks run JVM-side on the digit codes of the text (``ascii(c) - 48``), so
they never throw on malformed input and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept when cleaning an ISBN: ASCII digits, upper-case X and '+'.
ISBN_KEEP_PATTERN = r"[^0-9X+]"

ISBN10_SHAPE = r"^[0-9]{9}[0-9X]$"
ISBN13_SHAPE = r"^[0-9]{13}$"


def clean_first_isbn(isbns: Column) -> Column:
    """First element of an ISBN array, keeping only digits, 'X' and '+'.

    Null when the array is null or empty or its first element is null.  Only
    the first element is used; a lower-case 'x' is dropped like any other
    character.
    """
    return F.regexp_replace(F.get(isbns, 0), F.lit(ISBN_KEEP_PATTERN), F.lit(""))


def has_isbn(isbn_10: Column, isbn_13: Column) -> Column:
    """True when either ISBN array is non-null and non-empty (null counts as false)."""
    return F.coalesce((F.size(isbn_10) > 0) | (F.size(isbn_13) > 0), F.lit(False))


def _digit(text: Column, pos: Column) -> Column:
    """Numeric value of the character at 1-based ``pos``; 'X' counts 10."""
    ch = F.substr(text, pos, F.lit(1))
    return F.when(ch == "X", F.lit(10)).otherwise(F.ascii(ch) - 48)


def weighted_sum_13(text: Column, length: int = 13) -> Column:
    """Sum of the first ``length`` digits with weights 1, 3, 1, 3, ..."""
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(length)),
        F.lit(0),
        lambda acc, i: acc + _digit(text, i) * F.when(i % 2 == 1, 1).otherwise(3),
    )


def weighted_sum_10(text: Column) -> Column:
    """Sum of the ten characters with weights 10, 9, ..., 1 ('X' worth 10)."""
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(10)),
        F.lit(0),
        lambda acc, i: acc + _digit(text, i) * (F.lit(11) - i),
    )


def isbn_status(isbn: Column) -> Column:
    """Classify an ISBN text; the first rule that applies wins.

    empty, bad_chars ('+' anywhere, or an 'X' other than the last of exactly ten
    characters), valid_13 / bad_check_13 (thirteen digits), valid_10 /
    bad_check_10 (nine digits then a digit or 'X'), bad_length otherwise.
    """
    x_misplaced = F.when(
        (F.length(isbn) == 10) & F.substr(isbn, F.lit(10), F.lit(1)).eqNullSafe("X"),
        F.instr(F.substr(isbn, F.lit(1), F.lit(9)), "X") > 0,
    ).otherwise(F.instr(isbn, "X") > 0)
    is13 = isbn.rlike(ISBN13_SHAPE)
    is10 = isbn.rlike(ISBN10_SHAPE)
    return (
        F.when(isbn.isNull(), F.lit(None).cast("string"))
        .when(isbn == "", "empty")
        .when((F.instr(isbn, "+") > 0) | x_misplaced, "bad_chars")
        .when(is13 & (weighted_sum_13(isbn) % 10 == 0), "valid_13")
        .when(is13, "bad_check_13")
        .when(is10 & (weighted_sum_10(isbn) % 11 == 0), "valid_10")
        .when(is10, "bad_check_10")
        .otherwise("bad_length")
    )


def isbn13_from_isbn10(isbn_10: Column) -> Column:
    """The ISBN-13 that denotes the same book as a well-shaped ISBN-10:
    '978' + its first nine characters + the EAN check digit."""
    stem = F.concat(F.lit("978"), F.substr(isbn_10, F.lit(1), F.lit(9)))
    check = (F.lit(10) - weighted_sum_13(stem, 12) % 10) % 10
    return F.concat(stem, check.cast("string"))


def pair_consistent(isbn_10: Column, isbn_13: Column) -> Column:
    """Whether an ISBN-13 equals the conversion of the ISBN-10 of the same edition."""
    return F.coalesce(isbn_13 == isbn13_from_isbn10(isbn_10), F.lit(False))
