"""Decoding JSON event text into typed columns, all with Spark built-ins.

``from_json`` in permissive mode already gives most of the wanted behaviour:
malformed text, arrays, ``null`` and empty input become a row of NULLs, a
member of the wrong JSON type becomes NULL while the others survive, unknown
members are ignored and the non-standard ``NaN``/``Infinity`` number tokens
are accepted.  Some of its conveniences are undone here, cheaply:

* a *quoted* ``"NaN"``/``"Infinity"`` in a number field is text, so NULL;
* an object or array in a text field is not text, so NULL (Spark would
  return its JSON source);
* a number in a text field keeps the digits it was written with.

These guards only look at the raw text on the rare rows where the typed value
is suspicious, so the common path stays one ``from_json`` call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.memo import per_context
from orderflow.schema import EVENT_FIELDS, EVENT_SCHEMA

_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
#: The number fields as text, to read those that were sent in the wrong type.
NUMBER_TEXTS = T.StructType([T.StructField(n, T.StringType()) for n in ("quantity", "unit_price", "order_amount")])
_NUMBER = r"-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"


def bytes_to_text(value: Column) -> Column:
    """UTF-8 bytes as text; invalid byte sequences become U+FFFD.

    Validating does not copy the bytes, so only invalid values pay for the
    repair.
    """
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(F.make_valid_utf8(text))


def _member_is_quoted(raw: Column, name: str) -> Column:
    return raw.rlike(r'"' + name + r'"\s*:\s*"')


def _member_is_container(raw: Column, name: str) -> Column:
    return raw.rlike(r'"' + name + r'"\s*:\s*[\[{]')


def _number_of(name: str) -> str:
    """Pattern of a member whose value is a number; its group is the number as written."""
    return rf'"{name}"\s*:\s*({_NUMBER})\s*[,}}]'


def event_struct(text: Column, schema: T.StructType = EVENT_SCHEMA) -> Column:
    """Parse JSON text into a struct, by default of the 17 event fields (see module doc).

    Spark's parser stops at the end of the first object and ignores what
    follows.  The text is therefore parsed as a member of a larger object:
    if more than one value is there, the parser fails or never reaches the
    member behind it.  Only further members could still follow the first
    object; where a text looks so, it must also be the one item of a list.
    """
    # The member after the text is read only if the text is one whole value.
    both = T.StructType([T.StructField("_text", schema), T.StructField("_after", T.IntegerType())])
    wrapped = F.from_json(F.concat(F.lit('{"_text":'), text, F.lit(',"_after":1}')), both, _JSON_OPTIONS)
    # The function that counts items knows no NaN or Infinity.
    items = F.json_array_length(F.concat(F.lit("["), F.regexp_replace(text, r"(?<=[:\s])[+-]?(?:NaN|INF|Infinity)(?=\s*[,}])", "0"), F.lit("]")))
    sound = ~text.rlike(r'\}\s*,\s*"') | (F.coalesce(items, F.lit(0)) == 1)
    return F.transform(F.array(wrapped), lambda w: F.when((w["_after"] == 1) & sound, w["_text"]))[0]


def named_event_columns() -> list[Column]:
    """The 17 event fields from the columns that :func:`with_parsed_event` adds, with the type guards applied."""
    return _named_event_columns()


@per_context
def _named_event_columns() -> list[Column]:
    return _guarded_fields(F.col("_event"), F.col("_raw"))


def _number_as_written(value: Column, raw: Column, name: str) -> Column:
    """The digits of a number in a text field; a text that only looks like a number stays as it is."""
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(raw), f"$.{name}", "variant"))
    # Nested members may have the same name, but hardly the same value.
    written = F.filter(F.regexp_extract_all(raw, F.lit(_number_of(name)), F.lit(1)), lambda digits: digits.try_cast("double") == value.try_cast("double"))
    return F.when(kind == "STRING", value).otherwise(F.coalesce(F.try_element_at(written, F.lit(-1)), value))


def _guarded_fields(parsed: Column, raw: Column) -> list[Column]:
    cols = []
    for f in EVENT_SCHEMA.fields:
        c = parsed.getField(f.name)
        if isinstance(f.dataType, T.DoubleType):
            c = F.when(
                (F.isnan(c) | (F.abs(c) == F.lit(float("inf")))) & _member_is_quoted(raw, f.name),
                F.lit(None).cast("double"),
            ).otherwise(c)
        elif isinstance(f.dataType, T.StringType):
            c = F.when(
                c.startswith("{") | c.startswith("["),
                F.when(_member_is_container(raw, f.name), F.lit(None).cast("string")).otherwise(c),
            ).when(c.rlike(rf"^{_NUMBER}\z") & raw.rlike(_number_of(f.name)), _number_as_written(c, raw, f.name)).otherwise(c)
        cols.append(c.alias(f.name))
    return cols


def mistyped_numbers(texts: str, raw: str) -> dict[str, Column]:
    """The number fields, read from text too, and the quantity from any whole number.

    ``texts`` names a struct of the fields parsed as text (:data:`NUMBER_TEXTS`).
    Text must be a plain decimal number: no spaces, exponent or grouping.
    """
    found = {}
    for field in NUMBER_TEXTS.fieldNames():
        text = F.col(f"{texts}.{field}")
        if field == "quantity":
            # A whole number with an exponent counts only if it was sent as a number.
            number = text.try_cast("double")
            whole = F.when(number == number.try_cast("int"), number.try_cast("int"))
            found[field] = (F.when(text.rlike(r"^-?\d+(\.0+)?\z"), F.regexp_extract(text, r"^-?\d+", 0).try_cast("int"))
                            .when(text.rlike(r"[eE]") & ~_member_is_quoted(F.col(raw), field), whole))
        else:
            found[field] = F.when(text.rlike(r"^-?\d+(\.\d+)?\z"), text.try_cast("double"))
    return found


def with_parsed_event(df, raw_col: str = "_raw", name: str = "_event", schema: T.StructType = EVENT_SCHEMA):
    """Add the parsed event struct as column ``name``, parsing each row once.

    The struct is produced by a one-element ``inline`` generator.  Catalyst
    never pushes a filter below a generator, so predicates on decoded fields
    (``quality_status = 'valid'``) read the already-parsed struct instead of
    inlining one ``from_json`` call per field reference into the filter.
    """
    parsed = F.struct(event_struct(F.col(raw_col), schema).alias(name))
    return df.select("*", F.inline(F.array(parsed)))


__all__ = ["EVENT_FIELDS", "NUMBER_TEXTS", "bytes_to_text", "event_struct", "mistyped_numbers", "named_event_columns", "with_parsed_event"]
