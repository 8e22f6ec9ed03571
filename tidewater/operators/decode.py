"""Decoding topic messages: JSON against a declared schema, lenient or strict,
delimited text by position, and shape checks.

The lenient decoder follows Spark's JSON reader: single quotes are accepted, text
after the closing brace is ignored, a repeated key keeps its last value, unknown
keys are ignored and absent fields are null.  A message is *bad* when its value is
null or blank, is not a JSON object, or holds a value that does not fit its
declared type.  ``from_json`` alone would hide those failures (it returns a
partial struct), so the schema is extended with a corrupt-record column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.spec import LINEAGE, LISTING_FIELDS

CORRUPT_COLUMN = "_corrupt_record"
PARSED = "_msg"
BAD = "_bad"
INPUT_SCHEMA_MISMATCH = "INPUT_SCHEMA_MISMATCH"


# ``from_json`` rewrites numbers that it reads as text (1.50 as 1.5, 1e3 as 1000.0, -0 as 0).  They
# are therefore put in quotes between two marks before the parse, and both go away after it.  The
# mark is a code point that Unicode reserves for such internal use.
_MARK = "\ufdd0"
_MAY_REWRITE = r"[:,\[]\s*-?(0|[1-9][0-9]*+)([.eE]|(?<=-0)\s*[,}\]])"
_NUMBER_TO_KEEP = (
    r"""\G((?:[^"'0-9-]|"(?:[^"\\]|\\[\s\S])*+"|'(?:[^'\\]|\\[\s\S])*+'|-?(?:0|[1-9][0-9]*+)(?<!-0)(?![0-9.eE]))*+)"""
    r"""(-?(?:0|[1-9][0-9]*+)(?:(?:\.[0-9]++)?[eE][+-]?[0-9]++|\.[0-9]++|(?<=-0)))(?=\s*[,}\]])""")


def _quote_numbers(value: Column) -> Column:
    """The JSON text with every number that a parse to text would rewrite marked and in quotes."""
    return F.when(value.rlike(_MAY_REWRITE), F.regexp_replace(value, _NUMBER_TO_KEEP, f'$1"{_MARK}$2{_MARK}"')).otherwise(value)


def _unquote_numbers(text: Column) -> Column:
    return F.regexp_replace(text, f'"?{_MARK}([^"{_MARK}]*){_MARK}"?', "$1")


def _unquote_leaves(value: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.StringType):
        return _unquote_numbers(value)
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda v: _unquote_leaves(v, kind.elementType))
    if isinstance(kind, T.StructType):
        return F.when(value.isNotNull(), F.struct(*[_unquote_leaves(value[f.name], f.dataType).alias(f.name) for f in kind]))
    return value


def _reads_numbers_as_text_or_integers(kind: T.DataType) -> bool:
    if isinstance(kind, T.StructType):
        return all(_reads_numbers_as_text_or_integers(f.dataType) for f in kind)
    if isinstance(kind, T.ArrayType):
        return _reads_numbers_as_text_or_integers(kind.elementType)
    return isinstance(kind, (T.StringType, T.IntegralType, T.BooleanType))


def parse_json_column(value: Column, schema: T.StructType) -> Column:
    """``from_json`` in permissive mode with a corrupt-record field appended.

    Text fields keep numbers as the message writes them, unless the schema also declares
    fractional numbers, times or maps: then text fields show them as Spark does.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}
    if not _reads_numbers_as_text_or_integers(schema):
        return F.from_json(value, with_corrupt, options)
    parsed = F.array(F.from_json(_quote_numbers(value), with_corrupt, options))
    return F.get(F.transform(parsed, lambda m: F.when(value.rlike(_MAY_REWRITE), _unquote_leaves(m, with_corrupt)).otherwise(m)), 0)


def with_parsed(df: DataFrame, schema: T.StructType, value: str = "value") -> DataFrame:
    """Add the parsed struct ``_msg`` and the flag ``_bad`` (one parse per message)."""
    parsed = parse_json_column(F.col(value), schema)
    return (df.withColumn(PARSED, parsed)
              .withColumn(BAD, F.col(value).isNull() | F.col(PARSED).isNull()
                          | F.col(f"{PARSED}.{CORRUPT_COLUMN}").isNotNull()))


def bad_rows(parsed: DataFrame, keep: list[str] | tuple[str, ...] = ("topic", "partition", "offset", "value")) -> DataFrame:
    return parsed.where(F.col(BAD)).select(*keep)


def decode_json(df: DataFrame, schema: T.StructType, keep=(), value: str = "value") -> DataFrame:
    """Good messages decoded into one column per top-level schema field, after ``keep``.

    Bad messages leave inside the expression that parses.  As a filter, the test would be
    pushed below the projection and parse every message again.
    """
    good = F.filter(F.array(parse_json_column(F.col(value), schema)),
                    lambda m: m.isNotNull() & m[CORRUPT_COLUMN].isNull())
    return df.select(*keep, F.inline(good)).drop(CORRUPT_COLUMN)


def decode_with_lineage(df: DataFrame, schema: T.StructType, value: str = "value") -> DataFrame:
    """As ``decode_json``, keeping each message's topic, partition and offset."""
    return decode_json(df, schema, keep=LINEAGE, value=value)


def split_malformed(df: DataFrame, schema: T.StructType, value: str = "value") -> DataFrame:
    """Every message with ``bad``, the raw text of bad ones and their error type."""
    parsed = with_parsed(df, schema, value)
    return parsed.select(
        *LINEAGE,
        F.col(BAD).alias("bad"),
        F.when(F.col(BAD), F.col(value)).alias("value_bak"),
        F.when(F.col(BAD), F.lit(INPUT_SCHEMA_MISMATCH)).alias("error_type"))


def flag_all_null(fields: list[str]) -> Column:
    """True when every listed column is null (a sign of a wrongly declared schema)."""
    cond = None
    for f in fields:
        c = F.col(f).isNull()
        cond = c if cond is None else (cond & c)
    return cond


# ---------------------------------------------------------------- strict JSON

def _is_one_value(value: Column) -> Column:
    """True for text that is one JSON value: it fits alone in an array and as a member of an object.

    Trailing text can close one of the two early, but not both.
    """
    in_object = F.json_object_keys(F.concat(F.lit('{"v":'), value, F.lit("}"))).isNotNull()
    return (F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1) & in_object


def _strict_object(value: Column, text: Column) -> Column:
    """``text`` as a map if ``value``, which it was made from, is a strict JSON object; else null.

    The quadratic clean-up of repeated keys only runs for the rare objects that have them.
    """
    whole = _is_one_value(value)
    parsed = F.from_json(text, T.MapType(T.StringType(), T.StringType()),
                         {"allowSingleQuotes": "false"})
    keys = F.map_keys(parsed)
    entries = F.map_entries(parsed)
    last_wins = F.map_from_entries(F.filter(entries, lambda e, i: ~F.exists(
        F.slice(entries, i + 2, F.size(entries)), lambda x: x["key"] == e["key"])))
    deduped = F.when(F.size(F.array_distinct(keys)) == F.size(keys), parsed).otherwise(last_wins)
    return F.when(whole & parsed.isNotNull(), deduped)


def strict_object_map(value: Column) -> Column:
    """``map<string,string>`` of a strict JSON object, else null.

    Strict means double-quoted names and strings and nothing after the closing
    brace.  A repeated key keeps its last value.  Strings lose their quotes;
    numbers, booleans, objects and arrays keep their JSON text.  Only messages that
    hold a number which the parse would rewrite take the longer way.
    """
    exact = F.transform_values(_strict_object(value, _quote_numbers(value)), lambda _, v: _unquote_numbers(v))
    return F.when(value.rlike(_MAY_REWRITE), exact).otherwise(_strict_object(value, value))


def strict_object_keys(value: Column) -> Column:
    """Distinct top-level keys of a strict JSON object, else null."""
    return F.map_keys(_strict_object(value, value))


def strict_json_variant(value: Column) -> Column:
    """The message as a variant when it is a strict JSON object with no repeated
    key (double quotes, no trailing text); null otherwise.  Numbers with a fraction
    or exponent are marked texts, see ``_unquote_numbers``.

    The text is parsed inside brackets, so trailing text makes the parse fail,
    and the array must hold exactly one element that starts with '{'.
    """
    wrapped_text = F.concat(F.lit("["), _quote_numbers(value), F.lit("]"))
    wrapped = F.try_parse_json(wrapped_text)
    single = _is_one_value(value)
    is_object = value.rlike(r"^\s*\{")
    return F.when(is_object & single, F.try_variant_get(wrapped, "$[0]", "variant"))


def _leaf_parts(v: Column, i: int) -> list[Column]:
    """A leaf's JSON text and its value read as text, computed once per leaf."""
    return [F.to_json(v).alias(f"_t{i}"), F.try_variant_get(v, "$", "string").alias(f"_s{i}")]


def _coerce_leaf(text: Column, as_string: Column, field: T.StructField) -> Column:
    """One leaf converted to the field's type from its JSON text.

    The first character of the JSON text tells the kind, which is cheaper than
    asking for the variant's schema: '"' a string, '{' or '[' a container,
    ``null``, otherwise a number or boolean.
    """
    first = F.substring(text, 1, 1)
    if isinstance(field.dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        target = field.dataType.simpleString()
        return (F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast(target))
                 .when((first == '"') & as_string.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(as_string).try_cast(target)))
    as_string = F.when(F.contains(as_string, F.lit(_MARK)), _unquote_numbers(as_string)).otherwise(as_string)
    if isinstance(field.dataType, T.StringType):
        return (F.when(first == '"', as_string)
                 .when(first.isin("{", "[") | (text == "null"), F.lit(None).cast("string"))
                 .otherwise(text))
    return as_string.try_cast(field.dataType)


def decode_json_coerce(df: DataFrame, schema: T.StructType, value: str = "value") -> DataFrame:
    """Strict decode that converts leaves to their declared type.

    ``ok`` is true for a strict JSON object.  Fields are matched by name with case
    kept; integer fields accept integer text (``"1711"``); text fields keep
    strings, render numbers and booleans as JSON text and drop objects and arrays.
    The message is parsed once into a variant and cast to a struct of variant
    leaves by name; each leaf is rendered once.
    """
    as_struct = "struct<" + ", ".join(f"`{f.name}`: variant" for f in schema.fields) + ">"
    parsed = df.select(*LINEAGE, strict_json_variant(F.col(value)).alias("_v")).select(
        *LINEAGE, F.col("_v").isNotNull().alias("ok"), F.try_variant_get(F.col("_v"), "$", as_struct).alias("_s"))
    leaves = parsed.select(*LINEAGE, "ok", *[p for i, f in enumerate(schema.fields)
                                             for p in _leaf_parts(F.col("_s").getField(f.name), i)])
    return leaves.select(*LINEAGE, "ok", *[
        F.when(F.col("ok"), _coerce_leaf(F.col(f"_t{i}"), F.col(f"_s{i}"), f)).alias(f.name)
        for i, f in enumerate(schema.fields)])


# ------------------------------------------------------------------ shape check

NOT_JSON, SIZE_MISMATCH, FIELD_MISMATCH, SHAPE_OK = "NOT_JSON", "SIZE_MISMATCH", "FIELD_MISMATCH", "OK"
REPLAY_MARK = "consumer_mark"


def shape_keys(value: Column) -> Column:
    """Distinct top-level keys of a strict JSON object other than the replay mark; null if not an object."""
    return F.filter(strict_object_keys(value), lambda k: k != F.lit(REPLAY_MARK))


def shape_of_keys(keys: Column, expected: list[str] = LISTING_FIELDS) -> Column:
    """NOT_JSON, SIZE_MISMATCH, FIELD_MISMATCH or OK from the key set of ``shape_keys``.

    Value types are not checked; a repeated key counts once; names are case-sensitive.
    """
    want = F.array(*[F.lit(k) for k in sorted(expected)])
    return (F.when(keys.isNull(), F.lit(NOT_JSON))
             .when(F.size(keys) != len(expected), F.lit(SIZE_MISMATCH))
             .when(~F.array_sort(keys).eqNullSafe(want), F.lit(FIELD_MISMATCH))
             .otherwise(F.lit(SHAPE_OK)))


def classify_shapes(df: DataFrame, value: str = "value", expected: list[str] = LISTING_FIELDS,
                    keep=LINEAGE) -> DataFrame:
    """Each message with its shape label; the key set is computed once per message."""
    keyed = df.select(*keep, shape_keys(F.col(value)).alias("_keys"))
    return keyed.select(*keep, shape_of_keys(F.col("_keys"), expected).alias("shape"))


# ------------------------------------------------------------------ delimited

def decode_delimited(df: DataFrame, fields: list[str], separator: str = "&",
                     value: str = "value", keep=LINEAGE) -> DataFrame:
    """Split ``value`` on a regex and name the pieces by position.

    Missing pieces are null, extra ones are dropped, and nothing is trimmed or cast.
    A null value gives all nulls.
    """
    parts = F.split(F.col(value), separator)
    return df.select(*keep, *[F.get(parts, i).alias(name) for i, name in enumerate(fields)])
