"""Finding and reading the JSON object inside free-text replies.

A reply is ``parsed`` when its trimmed text is one JSON object, or else when
the span from its first ``{`` to its last ``}`` is one; ``unparseable`` when
such a span exists but is not one object; ``no_json`` otherwise (also for
NULL text).  Parsing follows RFC 8259 strictly: no trailing text, no NaN or
Infinity, no single quotes; a repeated member keeps its last value.

Python's ``json`` module gives these rules, so the decision runs in a small
Arrow-batched pandas UDF; only nesting beyond its depth limit is read token by
token.  The UDF also returns the object re-serialised for Spark, which reads it
as a VARIANT, so every member access afterwards is a JVM expression.  That copy
leaves out what a VARIANT cannot hold and no reader asks for: containers nested
deeper than ``READ_DEPTH`` and numbers out of range are null in it, and halves of
cut surrogate pairs become U+FFFD.
"""

from __future__ import annotations

import json
import math
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

EXTRACT_SCHEMA = StructType([StructField("status", StringType()),
                             StructField("json_text", StringType()),
                             StructField("canonical", StringType())])


def _reject_constant(name: str):
    raise ValueError(f"non-standard JSON constant {name}")


READ_DEPTH = 8

_TOKEN = re.compile(
    r'[ \t\n\r]*(?:([{}\[\],:])|("(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*")'
    r'|(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))')


def _integer(digits: str) -> int | None:
    return int(digits) if len(digits) <= 18 else None


def _fraction(digits: str) -> float | None:
    value = float(digits)
    return value if math.isfinite(value) else None


_LOADS = {"parse_constant": _reject_constant, "parse_int": _integer, "parse_float": _fraction}


def _deep_object(text: str) -> dict | None:
    """One JSON object of any nesting depth, without recursion."""
    root: list = []
    stack, key, want, at = [root], None, "value", 0  # want: value, key, colon or after
    text = text.rstrip(" \t\n\r")
    while at < len(text):
        token = _TOKEN.match(text, at)
        if not token:
            return None
        at, (mark, string, other) = token.end(), token.groups()
        top = stack[-1]
        fresh = top is not root and not top and want in ("value", "key") and key is None
        if mark in ("}", "]"):
            if type(top) is not (dict if mark == "}" else list) or top is root or not (want == "after" or fresh):
                return None
            stack.pop()
            key, want = None, "after"
        elif mark == ",":
            if want != "after" or top is root:
                return None
            want = "key" if isinstance(top, dict) else "value"
            key = None if isinstance(top, dict) else ","
        elif mark == ":":
            if want != "colon":
                return None
            want = "value"
        elif want == "key" and string:
            key, want = json.loads(string), "colon"
        elif want == "value":
            value = {"{": {}, "[": []}[mark] if mark else json.loads(string or other, **_LOADS)
            if isinstance(top, dict):
                top[key] = value
            else:
                top.append(value)
            key, want = None, "after"
            if mark:
                stack.append(value)
                want = "key" if mark == "{" else "value"
        else:
            return None
    return root[0] if len(stack) == 1 and root and isinstance(root[0], dict) and want == "after" else None


def _as_object(text: str):
    try:
        value = json.loads(text, **_LOADS)
    except RecursionError:
        return _deep_object(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _readable(value, depth: int = READ_DEPTH):
    if isinstance(value, (dict, list)) and not depth:
        return None
    if isinstance(value, dict):
        return {k: _readable(v, depth - 1) for k, v in value.items()}
    return [_readable(v, depth - 1) for v in value] if isinstance(value, list) else value


def _canonical(value: dict) -> str:
    text = json.dumps(_readable(value), ensure_ascii=False)
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def extract_one(text: str | None) -> tuple[str, str | None, str | None]:
    """(status, json_text, canonical JSON) of one reply."""
    if text is None:
        return "no_json", None, None
    trimmed = text.strip()
    obj = _as_object(trimmed)
    if obj is not None:
        return "parsed", trimmed, _canonical(obj)
    first, last = text.find("{"), text.rfind("}")
    if first < 0 or last < first:
        return "no_json", None, None
    span = text[first:last + 1]
    obj = _as_object(span)
    if obj is None:
        return "unparseable", None, None
    return "parsed", span, _canonical(obj)


@F.pandas_udf(EXTRACT_SCHEMA)
def _extract(texts: pd.Series) -> pd.DataFrame:
    rows = [extract_one(None if t is None or t is pd.NA else t) for t in texts]
    return pd.DataFrame(rows, columns=["status", "json_text", "canonical"])


# Filters on the status then read the extracted column instead of running it again.
_extract = _extract.asNondeterministic()


def extract_json(text: Column | str) -> Column:
    """Struct of status, json_text and canonical for a reply text column."""
    text = F.col(text) if isinstance(text, str) else text
    return _extract(text)


def as_variant(canonical: Column | str) -> Column:
    canonical = F.col(canonical) if isinstance(canonical, str) else canonical
    return F.try_parse_json(canonical)


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def member_string(v: Column, name: str) -> Column:
    """Top-level member ``name`` when it is a JSON string, else NULL."""
    m = F.try_variant_get(v, f"$['{name}']", "variant")
    return F.when(_kind(m) == "STRING", F.try_variant_get(m, "$", "string"))


def member_array(v: Column, name: str) -> Column:
    """Top-level member ``name`` as ``array<variant>`` when it is an array, else NULL."""
    m = F.try_variant_get(v, f"$['{name}']", "variant")
    return F.when(_kind(m).startswith("ARRAY"), F.try_variant_get(m, "$", "array<variant>"))


def member_string_array(v: Column, name: str) -> Column:
    """Top-level array of strings (every element a string), else NULL."""
    arr = member_array(v, name)
    all_strings = F.forall(arr, lambda e: F.coalesce(_kind(e) == "STRING", F.lit(False)))
    return F.when(arr.isNotNull() & all_strings,
                  F.transform(arr, lambda e: F.try_variant_get(e, "$", "string")))


def element_string(e: Column, name: str) -> Column:
    """Member ``name`` of an array element when the element is an object and the
    member a string."""
    m = F.when(_kind(e).startswith("OBJECT"), F.try_variant_get(e, f"$['{name}']", "variant"))
    return F.when(_kind(m) == "STRING", F.try_variant_get(m, "$", "string"))
