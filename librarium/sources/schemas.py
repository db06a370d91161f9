"""Declared schemas of the catalog records and of the lookup service's answers.

Every field is nullable: the dumps do not enforce their own "required" flags, and a
record that breaks them must still parse (a mistyped field becomes null).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S = StringType()
L = LongType()
KEY_REF = _struct(("key", S))
DATE_VALUE = _struct(("value", DateType()))
TEXT_VALUE = _struct(("value", S))
LINK = _struct(("url", S), ("title", S), ("type", KEY_REF))

# The 43 top-level fields of an edition record.
EDITION_SCHEMA = _struct(
    ("key", S),
    ("title", S),
    ("subtitle", S),
    ("type", KEY_REF),
    ("authors", ArrayType(KEY_REF)),
    ("works", ArrayType(KEY_REF)),
    ("identifiers", MapType(S, S)),
    ("isbn_10", ArrayType(S)),
    ("isbn_13", ArrayType(S)),
    ("lccn", ArrayType(S)),
    ("ocaid", ArrayType(S)),
    ("oclc_numbers", ArrayType(S)),
    ("covers", ArrayType(L)),
    ("links", ArrayType(LINK)),
    ("languages", ArrayType(KEY_REF)),
    ("by_statement", S),
    ("weight", S),
    ("edition_name", S),
    ("number_of_pages", L),
    ("pagination", S),
    ("physical_dimensions", S),
    ("physical_format", S),
    ("publish_country", S),
    ("publish_date", S),
    ("publish_places", ArrayType(S)),
    ("publishers", ArrayType(S)),
    ("contributions", ArrayType(S)),
    ("dewey_decimal_class", ArrayType(S)),
    ("genres", ArrayType(S)),
    ("lc_classifications", ArrayType(S)),
    ("other_titles", ArrayType(S)),
    ("series", ArrayType(S)),
    ("source_records", ArrayType(S)),
    ("subjects", ArrayType(S)),
    ("work_titles", ArrayType(S)),
    ("table_of_contents", ArrayType(S)),
    ("description", TEXT_VALUE),
    ("first_sentence", TEXT_VALUE),
    ("notes", TEXT_VALUE),
    ("revision", L),
    ("latest_revision", L),
    ("created", DATE_VALUE),
    ("last_modified", DATE_VALUE),
)


def fields_of(schema: StructType, *names: str) -> StructType:
    """A narrowed schema: parsing only the fields a job reads keeps the JSON
    parser from materializing every other field of every line."""
    by_name = {f.name: f for f in schema.fields}
    return StructType([by_name[n] for n in names])


def edition_fields(*names: str) -> StructType:
    return fields_of(EDITION_SCHEMA, *names)


# The 20 top-level fields of an author record.  created / last_modified hold
# datetime text; they are parsed as text and the ingest keeps a valid date part.
AUTHOR_SCHEMA = _struct(
    ("key", S),
    ("name", S),
    ("type", KEY_REF),
    ("alternate_names", ArrayType(S)),
    ("bio", _struct(("key", S), ("value", S))),
    ("birth_date", S),
    ("death_date", S),
    ("location", S),
    ("date", S),
    ("entity_type", S),
    ("fuller_name", S),
    ("personal_name", S),
    ("title", S),
    ("photos", ArrayType(L)),
    ("links", ArrayType(LINK)),
    ("remote_ids", _struct(("wikidata", S), ("viaf", S))),
    ("revision", L),
    ("latest_revision", L),
    ("created", TEXT_VALUE),
    ("last_modified", TEXT_VALUE),
)



def author_fields(*names: str) -> StructType:
    return fields_of(AUTHOR_SCHEMA, *names)


PRICE = _struct(("amount", DoubleType()), ("currencyCode", S))
FORMAT_ACCESS = _struct(("isAvailable", BooleanType()), ("downloadLink", S), ("acsTokenLink", S))

# One volume of a lookup answer: 67 leaves.  averageRating is a double so that
# both 4 and 4.5 survive parsing.
VOLUME_SCHEMA = _struct(
    ("kind", S),
    ("id", S),
    ("etag", S),
    ("selfLink", S),
    (
        "volumeInfo",
        _struct(
            ("title", S),
            ("subtitle", S),
            ("authors", ArrayType(S)),
            ("publisher", S),
            ("publisherDate", S),
            ("description", S),
            ("industryIdentifiers", ArrayType(_struct(("type", S), ("identifier", S)))),
            ("pageCount", L),
            ("dimensions", _struct(("height", S), ("width", S), ("thickness", S))),
            ("printType", S),
            ("mainCategory", S),
            ("categories", ArrayType(S)),
            ("averageRating", DoubleType()),
            ("ratingsCount", L),
            ("contentVersion", S),
            (
                "imageLinks",
                _struct(
                    ("smallThumbnail", S),
                    ("thumbnail", S),
                    ("small", S),
                    ("medium", S),
                    ("large", S),
                    ("extraLarge", S),
                ),
            ),
            ("language", S),
            ("previewLink", S),
            ("infoLink", S),
            ("canonicalVolumeLink", S),
        ),
    ),
    (
        "saleInfo",
        _struct(
            ("country", S),
            ("saleability", S),
            ("onSaleDate", DateType()),
            ("isEbook", BooleanType()),
            ("listPrice", PRICE),
            ("retailPrice", PRICE),
            ("buyLink", S),
        ),
    ),
    (
        "accessInfo",
        _struct(
            ("country", S),
            ("viewability", S),
            ("embeddable", BooleanType()),
            ("publicDomain", BooleanType()),
            ("textToSpeechPermission", S),
            ("epub", FORMAT_ACCESS),
            ("pdf", FORMAT_ACCESS),
            ("webReaderLink", S),
            ("accessViewStatus", S),
            (
                "downloadAccess",
                _struct(
                    ("kind", S),
                    ("volumeId", S),
                    ("restricted", BooleanType()),
                    ("deviceAllowed", BooleanType()),
                    ("justAcquired", BooleanType()),
                    ("maxDownloadDevices", L),
                    ("downloadsAcquired", L),
                    ("nonce", S),
                    ("source", S),
                    ("reasonCode", S),
                    ("message", S),
                    ("signature", S),
                ),
            ),
        ),
    ),
    ("searchInfo", _struct(("textSnippet", S))),
)

# A stored answer of the lookup service.
RESPONSE_SCHEMA = _struct(
    ("isbn", S),
    ("kind", S),
    ("totalItems", L),
    ("items", ArrayType(VOLUME_SCHEMA)),
)

# The append-only lookup history, one row per stored lookup.
HISTORY_SCHEMA = StructType(
    [
        StructField("isbn", S, True),
        StructField("run_id", L, True),
        StructField("fetched_at", TimestampType(), True),
        StructField("result", S, True),
        StructField("error", S, True),
        StructField("body", S, True),
    ]
)
