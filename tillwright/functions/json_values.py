"""Strict JSON parsing.

Spark coerces types implicitly: a variant cast turns ``"1"`` and ``1.5`` into the integer 1, ``from_json`` turns a
number into a string, and both ignore trailing content after the first value. These parsers require the input to be
exactly one JSON object, and accept a value only if its JSON type matches the schema.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.json as pj
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat,
    exists,
    from_json,
    get,
    is_variant_null,
    lit,
    regexp_extract,
    schema_of_variant,
    struct,
    transform,
    try_validate_utf8,
    try_variant_get,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    StructField,
    StructType,
    VariantType,
)

from tillwright.functions.columns import (
    ColumnOrName,
    any_of,
    as_column,
    null_as_false,
    bind_once,
)
from tillwright.functions.text import TIMESTAMP_PATTERN, cast_if_matches
from tillwright.schemas import BOOLEAN, DOUBLE, INT, STRING, TIMESTAMP, build_schema

ANY_VALUE = VariantType()

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# Randomly generated per process, so that a document cannot be crafted to contain it.
_SENTINEL = f"_{secrets.token_hex(12)}"
_NON_STRING_JSON_PATTERN = r"\A(?:[-\d\[{]|true\z|false\z)"
_EXTENDED_JSON_DATE_PATTERN = r'\A\{\s*"\$date"\s*:\s*"([^"]*)"\s*\}\z'

# Values that all JSON parsers interpret identically.
_SIMPLE_VALUE_PATTERNS = {
    STRING: r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt])*"',
    TIMESTAMP: f'"{TIMESTAMP_PATTERN}"',
    INT: r"0|-?[1-9]\d{0,8}",
    DOUBLE: r"-?(?:0|[1-9]\d{0,17})\.\d{1,20}(?:E-?\d\d?)?",
}


def parse_strict_json(text: ColumnOrName, schema: StructType) -> Column:
    """Parse ``text`` into a struct, or return null if it is not exactly one well-formed JSON object.

    A missing or mistyped field becomes null without affecting other fields. Integers must have no fraction or
    exponent, and a quoted number is a string. Timestamps must be top-level fields holding a valid ISO 8601 UTC
    value, either as a string or as ``{"$date": string}``.

    Most documents are parsed directly into the target types. If that fails or is ambiguous, the document is
    reparsed into variants, which preserve the JSON type but are several times slower to read.
    """
    timestamp_fields = [field.name for field in schema if field.dataType == TIMESTAMP]
    read_schema = StructType(
        [
            StructField(f.name, STRING) if f.name in timestamp_fields else f
            for f in schema
        ]
    )

    def cast_if_unambiguous(parsed: Column) -> Column:
        ambiguities = _type_ambiguity_conditions(parsed, schema)
        typed = parsed.dropFields("_end")
        for name in timestamp_fields:
            # A string can only be mistaken for a {"$date": ...} object if it contains escapes.
            is_wrapped = parsed[name].startswith("{")
            ambiguities.append(
                is_wrapped
                & (
                    as_column(text).contains("\\")
                    | ~parsed[name].rlike(_EXTENDED_JSON_DATE_PATTERN)
                )
            )
            iso_text = when(
                is_wrapped, regexp_extract(parsed[name], _EXTENDED_JSON_DATE_PATTERN, 1)
            ).otherwise(parsed[name])
            typed = typed.withField(
                f"`{name}`", cast_if_matches(iso_text, TIMESTAMP_PATTERN, TIMESTAMP)
            )
        return when(~null_as_false(any_of(ambiguities)), typed)

    variant_fallback = bind_once(
        parse_variant_fields(text, schema.names),
        lambda parsed: _cast_variant_fields(parsed, schema),
    )
    return coalesce(
        bind_once(_parse_single_object(text, read_schema), cast_if_unambiguous),
        variant_fallback,
    )


def parse_exported_json(
    text: ColumnOrName, schema: StructType, output_schema: StructType
) -> Column:
    """Parse the ``output_schema`` fields like :func:`parse_strict_json`, with a fast path for simple documents.

    A simple document is flat and compact, as in an export, and contains only fields of ``schema``, in schema order
    and with matching types. Such documents are unambiguous, so they are parsed in batches with Arrow.
    """
    if not all(
        field.dataType in _SIMPLE_VALUE_PATTERNS
        and re.fullmatch(r"\w+", field.name, re.ASCII)
        for field in schema
    ):
        return parse_strict_json(text, output_schema)
    fields_pattern = "".join(
        f'(?:,"{field.name}":(?:{_SIMPLE_VALUE_PATTERNS[field.dataType]}|null))?'
        for field in schema
    )
    read_schema = build_schema(
        **{
            field.name: STRING if field.dataType == TIMESTAMP else field.dataType
            for field in output_schema
        }
    )

    def parse_simple_documents(texts: pa.Array) -> pa.Array:
        matches_schema = pc.match_substring_regex(
            pc.utf8_replace_slice(texts, 0, 1, ","), rf"\A{fields_pattern}\}}\z"
        )
        is_simple = pc.and_(pc.starts_with(texts, "{"), matches_schema).fill_null(False)
        lines = pa.ListArray.from_arrays(
            [0, len(texts)], pc.if_else(is_simple, texts.cast(pa.string()), "{}")
        )
        block = pc.binary_join(lines, "\n")[0].as_buffer()
        parse_options = pj.ParseOptions(
            explicit_schema=to_arrow_schema(read_schema),
            unexpected_field_behavior="ignore",
        )
        table = pj.read_json(
            pa.BufferReader(block),
            pj.ReadOptions(use_threads=False, block_size=block.size),
            parse_options,
        )
        fields = [column.combine_chunks() for column in table.columns]
        return pa.StructArray.from_arrays(
            fields, read_schema.names, mask=pc.invert(is_simple)
        )

    parsed = typed = arrow_udf(parse_simple_documents, read_schema)(
        try_validate_utf8(text)
    )
    for name in (field.name for field in output_schema if field.dataType == TIMESTAMP):
        typed = typed.withField(f"`{name}`", parsed[name].try_cast(TIMESTAMP))
    return coalesce(typed, parse_strict_json(text, output_schema))


def parse_variant_fields(text: ColumnOrName, names: Iterable[str]) -> Column:
    """Return the named top-level fields as a struct of variants, or null if ``text`` is not exactly one JSON object."""
    return _parse_single_object(text, _variant_schema(names))


def is_missing_or_null(variant: Column) -> Column:
    """Return whether a field from :func:`parse_variant_fields` is missing or a JSON ``null``."""
    return variant.isNull() | is_variant_null(variant)


def _variant_schema(names: Iterable[str]) -> StructType:
    return build_schema(**dict.fromkeys(names, ANY_VALUE))


def _parse_single_object(text: ColumnOrName, schema: StructType) -> Column:
    """Parse exactly one JSON object by wrapping it in an array and checking that a sentinel is the second element.

    The sentinel is also the array's key, so the input can neither forge the terminator nor inject a duplicate key.
    """

    def unwrap_if_valid(parsed: Column) -> Column:
        items = parsed[_SENTINEL]
        return when(
            parsed["error"].isNull() & (get(items, 1)["_end"] == _SENTINEL),
            get(items, 0),
        )

    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"_end":"{_SENTINEL}"}}]}}')
    )
    envelope_schema = build_schema(
        **{_SENTINEL: ArrayType(build_schema(schema, _end=STRING))}, error=STRING
    )
    return bind_once(
        from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS), unwrap_if_valid
    )


def _type_ambiguity_conditions(value: Column, data_type: DataType) -> list[Column]:
    """Return conditions under which a string in ``value`` may have been coerced from another JSON type."""
    if isinstance(data_type, StructType):
        return [
            condition
            for field in data_type
            for condition in _type_ambiguity_conditions(
                value[field.name], field.dataType
            )
        ]
    if isinstance(data_type, ArrayType):
        return [
            exists(
                value,
                lambda element: any_of(
                    _type_ambiguity_conditions(element, data_type.elementType)
                ),
            )
        ]
    return [value.rlike(_NON_STRING_JSON_PATTERN)] if data_type == STRING else []


def _cast_variant_fields(variants: Column, schema: StructType) -> Column:
    return when(
        variants.isNotNull(),
        struct(
            *[_cast_variant(variants[f.name], f.dataType).alias(f.name) for f in schema]
        ),
    )


def _cast_variant(variant: Column, data_type: DataType) -> Column:
    if data_type == ANY_VALUE:
        return variant
    if isinstance(data_type, StructType):
        return bind_once(
            variant.try_cast(_variant_schema(data_type.names)),
            lambda fields: _cast_variant_fields(fields, data_type),
        )
    if isinstance(data_type, ArrayType):
        return transform(
            variant.try_cast("array<variant>"),
            lambda element: _cast_variant(element, data_type.elementType),
        )
    if data_type == TIMESTAMP:
        iso_text = coalesce(
            try_variant_get(variant, "$['$date']", "string"), variant.try_cast("string")
        )
        return cast_if_matches(iso_text, TIMESTAMP_PATTERN, data_type)
    if isinstance(data_type, IntegralType):
        json_types = "BIGINT"
    elif data_type in (STRING, BOOLEAN, DOUBLE):
        json_types = {
            STRING: "STRING",
            BOOLEAN: "BOOLEAN",
            DOUBLE: "BIGINT|DECIMAL|DOUBLE",
        }[data_type]
    else:
        raise TypeError(f"JSON cannot be read as {data_type.simpleString()}")
    return when(
        schema_of_variant(variant).rlike(f"^(?:{json_types})"),
        variant.try_cast(data_type.simpleString()),
    )
