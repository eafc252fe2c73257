"""Typed reads from JSON documents held as text.

Documents are parsed once into Spark's VARIANT type and fields are read by
path. Reads are case-sensitive and *type-exact*: a missing key, a JSON null or
a value of the wrong JSON type gives NULL instead of being coerced (the
string ``"12"`` is not the integer 12, and ``1.5`` is not an integer).
Everything here is a built-in expression, so it stays inside whole-stage
codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse(text: Column | str) -> Column:
    """Parse JSON text into a VARIANT; NULL when it is not valid JSON."""
    return F.try_parse_json(_col(text))


def at(doc: Column, path: str) -> Column:
    """The VARIANT at ``path`` (``$.key`` form), NULL when missing."""
    return F.variant_get(doc, path, "variant") if path != "$" else doc


def kind(value: Column) -> Column:
    """The JSON type of a VARIANT: object, array, string, number, boolean or null.

    A SQL NULL (missing value) gives NULL.
    """
    s = F.schema_of_variant(value)
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(s == "VOID", "null")
            .when(s.startswith("OBJECT"), "object")
            .when(s.startswith("ARRAY"), "array")
            .when(s == "STRING", "string")
            .when(s == "BOOLEAN", "boolean")
            .otherwise("number"))


def integral(value: Column) -> Column:
    """An integral JSON number (integer, or decimal/double with no fraction) as BIGINT, else NULL."""
    s = F.schema_of_variant(value)
    as_double = F.try_variant_get(value, "$", "double")
    return (F.when(s.isin(*_INTEGER_KINDS) | s.rlike(r"^DECIMAL\(\d+,0\)$"),
                   F.try_variant_get(value, "$", "bigint"))
            .when(s.isin("DOUBLE", "FLOAT") & (as_double == F.floor(as_double)),
                  F.try_variant_get(value, "$", "bigint")))


def get_long(doc: Column, path: str = "$") -> Column:
    """An integral JSON number as BIGINT, else NULL."""
    return integral(at(doc, path))


def get_double(doc: Column, path: str = "$") -> Column:
    """Any JSON number as DOUBLE, else NULL."""
    v = at(doc, path)
    return F.when(kind(v) == "number", F.try_variant_get(v, "$", "double"))


def get_string(doc: Column, path: str = "$") -> Column:
    """A JSON string's text unchanged, else NULL."""
    v = at(doc, path)
    return F.when(kind(v) == "string", F.variant_get(v, "$", "string"))


def is_iso_date(text: Column) -> Column:
    """True when text is ``yyyy-MM-dd`` naming a real calendar date."""
    return text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(text, "yyyy-MM-dd").isNotNull()


def get_date(doc: Column, path: str = "$") -> Column:
    """A ``yyyy-MM-dd`` JSON string naming a real date as DATE, else NULL."""
    s = get_string(doc, path)
    return F.when(is_iso_date(s), F.try_to_date(s, "yyyy-MM-dd"))


def get_array(doc: Column, path: str = "$") -> Column:
    """A JSON array as ARRAY<VARIANT>, else NULL (objects and scalars are not arrays).

    The cast itself rejects non-arrays, so large arrays are not walked twice.
    """
    return F.try_variant_get(doc, path, "array<variant>")


def is_object(value: Column) -> Column:
    """True when a VARIANT holds a JSON object.

    Casting to an empty struct succeeds exactly for objects and touches no
    member, so it is cheaper than deriving the value's schema.
    """
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def get_long_array(doc: Column, path: str = "$") -> Column:
    """A JSON array as ARRAY<BIGINT>, order and repeats kept.

    Elements that are JSON null or not integral numbers become NULL elements;
    a value that is not an array gives NULL.
    """
    return F.transform(get_array(doc, path), lambda e: integral(e))


def typed(value: Column, type_name: Column, kind_of: str) -> Column:
    """Read a VARIANT whose ``schema_of_variant`` is ``type_name`` as ``kind_of``.

    ``kind_of`` is 'long', 'double', 'string', 'date' or 'long_array'; values
    of another JSON type give NULL.
    """
    if kind_of == "long":
        as_double = F.try_variant_get(value, "$", "double")
        return (F.when(type_name.isin(*_INTEGER_KINDS) | type_name.rlike(r"^DECIMAL\(\d+,0\)$"),
                       F.try_variant_get(value, "$", "bigint"))
                .when(type_name.isin("DOUBLE", "FLOAT") & (as_double == F.floor(as_double)),
                      F.try_variant_get(value, "$", "bigint")))
    if kind_of == "double":
        numeric = type_name.isin(*_INTEGER_KINDS, "DOUBLE", "FLOAT") | type_name.startswith("DECIMAL")
        return F.when(numeric, F.try_variant_get(value, "$", "double"))
    if kind_of == "string":
        return F.when(type_name == "STRING", F.variant_get(value, "$", "string"))
    if kind_of == "date":
        text = F.when(type_name == "STRING", F.variant_get(value, "$", "string"))
        return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    if kind_of == "long_array":
        return F.when(type_name.startswith("ARRAY"),
                      F.transform(F.try_variant_get(value, "$", "array<variant>"), lambda e: integral(e)))
    raise ValueError(f"unknown kind {kind_of!r}")


def read_fields(df: DataFrame, source: str, fields: dict[str, tuple[str, str]],
                keep: list[str | Column]) -> DataFrame:
    """Typed fields of the VARIANT column ``source``, one projection per step.

    ``fields`` maps an output name to (path, kind) with kinds as in
    :func:`typed`. Each field's value is located once and its JSON type read
    once in separate projections, which the optimizer keeps apart because
    the expressions are not cheap; so the final casts reuse them instead of
    re-walking the document for every check.
    """
    keep_names = [c if isinstance(c, str) else c._jc.toString() for c in keep]
    step1 = df.select(*keep, *[F.variant_get(F.col(source), path, "variant").alias(f"_v_{name}")
                               for name, (path, _) in fields.items()])
    step2 = step1.select(*keep_names, *[F.col(f"_v_{n}") for n in fields],
                         *[F.schema_of_variant(F.col(f"_v_{n}")).alias(f"_t_{n}") for n in fields])
    return step2.select(*keep_names, *[typed(F.col(f"_v_{n}"), F.col(f"_t_{n}"), k).alias(n)
                                       for n, (_, k) in fields.items()])


def compact_text(value: Column) -> Column:
    """A JSON string's own text, or the compact JSON text of any other value."""
    return F.when(kind(value) == "string", F.variant_get(value, "$", "string")).otherwise(F.to_json(value))


def single_document(text: Column) -> Column:
    """True when ``text`` holds exactly one JSON value, white space aside.

    Jackson's array reader is run on ``[text]`` and its object reader on
    ``{"k": text}``; each rejects trailing or missing content that the other
    might let through, so both must see exactly one value. Both also accept
    single quotes and raw line breaks in strings, which the variant parser
    rejects, as it does bytes that are not UTF-8 text. Repeated object names are
    allowed, as in the JSON grammar, given ``spark.sql.variant.allowDuplicateKeys``.
    """
    t = _col(text)
    in_array = F.json_array_length(F.concat(F.lit("["), t, F.lit("]")))
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"k":'), t, F.lit("}"))))
    strict = F.is_valid_utf8(t) & F.try_parse_json(t).isNotNull()
    return F.coalesce((in_array == 1) & (in_object == 1) & strict, F.lit(False))


def blank(text: Column) -> Column:
    """True when text is empty or only JSON white space."""
    return F.regexp_replace(_col(text), r"[ \t\r\n]", "") == ""


def document_problem(text: Column) -> Column:
    """'empty', 'multiple' or 'invalid' for text that is not one JSON document, else NULL.

    'multiple' means a valid leading value followed by more non-blank text.
    """
    t = _col(text)
    # Jackson's path reader finds a leading value even with repeated names; the
    # variant parser also sees a leading JSON null, which the path reader returns as NULL.
    leading_value = F.get_json_object(t, "$").isNotNull() | F.try_parse_json(t).isNotNull()
    return (F.when(t.isNull() | blank(t), "empty")
            .when(single_document(t), F.lit(None).cast("string"))
            .when(leading_value, "multiple")
            .otherwise("invalid"))


def root_kind(text: Column) -> Column:
    """JSON type of the single top-level value in text, NULL unless it is one document."""
    first = F.substring(F.regexp_replace(_col(text), r"^[ \t\r\n]+", ""), 1, 1)
    k = (F.when(first == "{", "object").when(first == "[", "array").when(first == '"', "string")
         .when(first.isin("t", "f"), "boolean").when(first == "n", "null").otherwise("number"))
    return F.when(single_document(text), k)


def root_items(text: Column) -> Column:
    """Elements of a root array or members of a root object as written (repeats counted)."""
    t = _col(text)
    k = root_kind(t)
    return (F.when(k == "array", F.json_array_length(t).cast("bigint"))
            .when(k == "object", F.size(F.json_object_keys(t)).cast("bigint")))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
