"""Typed access to members of free-form model replies.

A reply's JSON is its text from the first ``{`` to the last ``}``; code fences
and prose around it are ignored. When that span does not parse to a JSON
object the reply is unparseable. Members are read with their JSON type
checked, so ``"7"`` is a string and ``7`` a number, as a JavaScript reader
would see them.

Extraction is staged in three projections -- parse each reply once, fetch
each member once as a variant, then convert by type -- so the parse is never
repeated per member. Spark does not merge projections that would duplicate a
non-trivial expression, so the stages stay separate in the physical plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sifter.functions.text import trim_ws

_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
# A string that, once trimmed, reads wholly as a decimal number.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Member kinds understood by ``extract_members``.
STRING = "string"            # the member when it is a JSON string, else NULL
NUMBER = "number"            # the member as double when it is a JSON number, else NULL
LOOSE_NUMBER = "loose_number"  # a JSON number, or a string reading wholly as a decimal number
LOOSE_ONE = "loose_one"      # true for 1, true or "1"; false otherwise (never NULL)


def reply_json(reply: Column) -> Column:
    """Variant of the reply's ``{...}`` span when it is a JSON object, else NULL."""
    # What starts with a brace can only be an object; a reply without one gives '', which doesn't parse.
    return F.try_parse_json(F.regexp_extract(reply, r"(?s)\{.*\}", 0))


def parseable(reply: Column) -> Column:
    """True when the reply holds a JSON object under the span rule."""
    return reply_json(reply).isNotNull()


def _is_number(t: Column) -> Column:
    return t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL")


def _convert(m: Column, t: Column, kind: str) -> Column:
    if kind == STRING:
        return F.when(t == "STRING", m.cast("string"))
    if kind == NUMBER:
        return F.when(_is_number(t), m.cast("double"))
    if kind == LOOSE_NUMBER:
        text = trim_ws(F.when(t == "STRING", m.cast("string")))
        from_text = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
        return F.coalesce(F.when(_is_number(t), m.cast("double")), from_text)
    if kind == LOOSE_ONE:
        as_number = F.when(_is_number(t), m.cast("double") == 1.0)
        as_bool = F.when(t == "BOOLEAN", m.cast("boolean"))
        as_text = F.when(t == "STRING", m.cast("string") == "1")
        return F.coalesce(as_number, as_bool, as_text, F.lit(False))
    raise ValueError(kind)


def extract_members(df: DataFrame, replies: dict[str, dict[str, tuple[str, str]]]) -> DataFrame:
    """Add typed reply members as columns.

    ``replies`` maps a reply column name to ``{output column: (json path, kind)}``.
    The reply columns themselves are kept; callers drop them when done.
    """
    j = {rc: f"__j_{rc}" for rc in replies}
    df = df.withColumns({j[rc]: reply_json(F.col(rc)) for rc in replies})
    members = {}
    for rc, spec in replies.items():
        for out, (path, _) in spec.items():
            members[f"__m_{out}"] = F.variant_get(F.col(j[rc]), path, "variant")
    df = df.withColumns(members)
    df = df.withColumns({f"__t_{out}": F.schema_of_variant(F.col(f"__m_{out}"))
                         for spec in replies.values() for out in spec})
    typed = {
        out: _convert(F.col(f"__m_{out}"), F.col(f"__t_{out}"), kind)
        for spec in replies.values() for out, (_, kind) in spec.items()
    }
    df = df.withColumns(typed)
    temps = list(j.values()) + [f"__{p}_{out}" for spec in replies.values() for out in spec for p in ("m", "t")]
    return df.drop(*temps)
