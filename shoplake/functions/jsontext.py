"""Column expressions for JSON message text.

Spark's JSON reader is used for all structure.  Two gaps are closed here with
plain column expressions so the work stays in the JVM:

* the reader accepts text after a complete object (``{"a":1} x``), so the text
  must also be one element of an array;
* the reader re-renders unquoted decimals (``10.50`` becomes ``10.5``, large
  ones go to exponent form); :func:`quote_decimals` makes it keep the digits
  as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


def with_corrupt_field(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])


_STRICT = {"columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(value: Column, schema: T.StructType) -> Column:
    """``from_json`` that keeps the raw text of unreadable input in ``_corrupt_record``.

    Parts of another type than the schema's are null; their record counts as
    unreadable there, though :func:`is_json_object` accepts it.
    """
    return F.from_json(value, with_corrupt_field(schema), _STRICT)


def is_json_object(value: Column, parsed: Column) -> Column:
    """True when ``value`` is exactly one JSON object (white space aside).

    Arrays, scalars, ``null``, empty text, broken JSON, a leading byte-order
    mark and trailing text after the object are all rejected.
    """
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit(",0]"))) == 2
    readable = F.try_parse_json(value).isNotNull()  # asked only where a part has another type
    return F.coalesce(value.rlike(r"^\s*\{") & alone & (parsed[CORRUPT].isNull() | readable), F.lit(False))


# An unquoted JSON number with a fraction or an exponent, as the value of a
# key (not inside a string: the quote before the colon must not be escaped).
_DECIMAL_VALUE = r'(?<!\\)(":\s*)(-?[0-9]+(?:\.[0-9]+(?:[eE][-+]?[0-9]+)?|[eE][-+]?[0-9]+))(?=\s*[,}\]])'


def quote_decimals(value: Column) -> Column:
    """Message text with unquoted decimal values of keys turned into JSON strings.

    Spark's JSON reader re-renders decimals it reads into a string field
    (``10.50`` becomes ``10.5``, large ones go to exponent form).  Quoting
    them first, in one pass with a constant pattern, makes the reader keep
    the digits exactly as written; integers, strings and nulls are untouched.
    """
    maybe = value.rlike('":\\s*-?[0-9]+[.eE]')
    return F.when(maybe, F.regexp_replace(value, _DECIMAL_VALUE, '$1"$2"')).otherwise(value)


def integer_text(text: Column) -> Column:
    """BIGINT from text that is an integer as written, else null."""
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))
