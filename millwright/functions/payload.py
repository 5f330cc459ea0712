"""Telemetry payloads: XML lists of ``<col ColName="key">value</col>`` elements.

Payloads come under a ``<columns>`` or ``<div>`` root, or as a rootless
fragment.  They are read into two parallel arrays, element names and texts, in
payload order; a NULL or broken payload yields NULL instead of failing the row.

Two native paths give the same result:

* payloads made only of plain ``col`` elements (text without markup, entities
  only by name), the common case, are validated by one full-match pattern and
  split with ``regexp_extract_all``;
* everything else goes through Spark's XML parser (``from_xml``), which
  decodes all entities and rejects malformed documents.  It stops at the end of
  the root, so what follows there is checked by a pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millwright.functions.text import DECIMAL_NUMBER

ELEMENT_SCHEMA = "struct<col:array<struct<_ColName:string,_VALUE:string>>>"
# A fragment whose first element is a col element needs a root before parsing;
# a rooted payload (<columns>, <div>, ...) must be parsed as it is.
_ROOTLESS = r"^\s*<col[\s/>]"
_COMMENT = r"<!--[\s\S]*?-->"
_ROOT_NAME = r"^\s*(?:<\?[^>]*>\s*)?<([\w:.-]+)"
_EMPTY_ROOT = r"^\s*(?:<\?[^>]*>\s*)?<[^<>]*/>$"
# Plain elements: a name without quotes or markup, text without markup, tabs,
# line breaks or numbered entities.  Documents made only of them (under one root
# or none) take the pattern path.
_NAME = r'[^"&<>]*'
_TEXT = r"[^<&\t\n\r]*"
_PLAIN_ELEMENT = rf'<col ColName="({_NAME})">({_TEXT})</col>'
_PLAIN_ELEMENT_BARE = rf'\s*<col ColName="{_NAME}">{_TEXT}</col>'
# Named entities stand as single characters that XML never holds while a payload is split.
_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&amp;": "&"}
_MARKS = "\x01\x02\x03\x04\x05"
# Possessive repeats keep long payloads off the stack.
# Under a root any number of elements; without one at least one (empty text is not XML).
_PLAIN_DOCUMENT = rf"^\s*(?:<(\w+)>(?:{_PLAIN_ELEMENT_BARE})*+\s*</\1>|(?:{_PLAIN_ELEMENT_BARE})++\s*)\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _one_root(text: Column) -> Column:
    """True when the document ends where its root does."""
    name = F.regexp_extract(text, _ROOT_NAME, 1)
    again = F.concat(F.lit("</"), name, F.lit(r">\s*<"), name, F.lit(r"[\s/>]"))
    end = F.regexp_replace(text, r"\s+$", "")
    return end.rlike(_EMPTY_ROOT) | end.endswith(F.concat(F.lit("</"), name, F.lit(">"))) & ~F.rlike(text, again)


def _parsed(text: Column, keep_spaces: bool) -> Column:
    text = F.regexp_replace(text, _COMMENT, "")
    rooted = F.when(text.rlike(_ROOTLESS), F.concat(F.lit("<payload>"), text, F.lit("</payload>"))
                    ).when(_one_root(text), text)
    options = {"mode": "PERMISSIVE"}
    if keep_spaces:
        options["ignoreSurroundingSpaces"] = "false"
    elements = F.from_xml(rooted, ELEMENT_SCHEMA, options).getField("col")
    return F.when(elements.isNotNull(), F.struct(
        F.transform(elements, lambda e: e.getField("_ColName")).alias("names"),
        F.transform(elements, lambda e: F.coalesce(e.getField("_VALUE"), F.lit(""))).alias("values")))


def _marked(text: Column) -> Column:
    for entity, mark in zip(_ENTITIES, _MARKS):
        text = F.replace(text, F.lit(entity), F.lit(mark))
    return text


def payload_pairs(c, keep_spaces: bool = False) -> Column:
    """``struct<names: array<string>, values: array<string>>`` in payload order,
    NULL when the payload is NULL or not well-formed.  Entities are decoded; an
    empty element gives ``""``.  Without ``keep_spaces`` values may carry
    surrounding spaces on one path and not the other, so trim them."""
    text = _col(c)

    def split(document: Column, place: int) -> Column:
        return F.regexp_extract_all(document, F.lit(_PLAIN_ELEMENT), place)

    def decoded(value: Column) -> Column:
        return F.translate(value, _MARKS, "".join(_ENTITIES.values()))

    marked = _marked(text)
    return F.when(text.isNull(), F.lit(None)) \
        .when(text.rlike(_PLAIN_DOCUMENT), F.struct(split(text, 1).alias("names"), split(text, 2).alias("values"))) \
        .when(text.contains("&") & marked.rlike(_PLAIN_DOCUMENT), F.struct(
            F.transform(split(marked, 1), decoded).alias("names"), F.transform(split(marked, 2), decoded).alias("values"))) \
        .otherwise(_parsed(text, keep_spaces))


def first_value(pairs: Column, key: str) -> Column:
    """Text of the first element named ``key``, trimmed; NULL when absent or empty."""
    index = (F.array_position(pairs.getField("names"), F.lit(key)) - 1).cast("int")
    return F.nullif(F.trim(F.get(pairs.getField("values"), index)), F.lit(""))


def numeric_value(text: Column) -> Column:
    """Double of a decimal-number text; NULL for anything else."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
