"""Text helpers: JavaScript-style number printing, words and token sets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators of the first-words summary: space, tab, CR and LF only.
SUMMARY_WORD = r"[^ \t\r\n]+"
# Token separators of the similarity checks: white space of any script.
TOKEN = r"(?U)[^\s]+"


def js_number(x: Column) -> Column:
    """Print a double in plain decimals, with the fewest digits that read back as the same number.

    Integral values print without ``.0`` (``7``). The digits are those of the
    number's own shortest form; where that has an exponent, the decimal point
    moves instead. Only integral values from 1e21 on keep theirs.
    """
    d = x.cast("double")
    shortest = d.cast("string")
    sign = F.when(d < 0, F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.regexp_replace(F.regexp_replace(shortest, "E.*$", ""), "[-.]", ""), "(?<=.)0+$", "")
    exponent = F.regexp_extract(shortest, r"E(-?[0-9]+)$", 1).try_cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    large = F.concat(sign, F.substring(digits, F.lit(1), exponent + 1), F.lit("."), F.substring(digits, exponent + 2, F.length(digits)))
    integral = d % 1 == 0
    return (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(integral & (F.abs(d) < F.lit(1e21)), d.try_cast("decimal(38,0)").cast("string"))
        .when(exponent < 0, small)
        .when((exponent > 0) & ~integral, large)
        .otherwise(shortest)
    )


def first_words(text: Column, n: int = 20) -> Column:
    """Array of the first ``n`` words (runs of non space/tab/CR/LF characters)."""
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SUMMARY_WORD), 0)
    return F.slice(words, 1, n)


def token_set(text: Column) -> Column:
    """Distinct lower-cased white-space-separated tokens; empty for NULL text."""
    toks = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN), 0)
    return F.array_distinct(toks)


def trim_ws(s: Column) -> Column:
    """Strip leading and trailing white space of every kind."""
    return F.regexp_replace(s, r"(?U)^\s+|\s+$", "")
