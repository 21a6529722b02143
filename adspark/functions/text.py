"""Text cleaning of report strings.

API text arrives with decomposed accents, stray control characters and
padding made of any Unicode white space. ``clean_text`` applies, in order:

1. Unicode NFC normalization,
2. removal of code points below U+0020 other than tab, LF and CR,
3. optionally, each CR and each LF turned into one space,
4. trimming of Unicode white space at both ends,
5. optionally, truncation to the first ``max_length`` code points.

DEL, C1 controls inside the text and zero-width spaces are kept. Everything
runs inside the JVM: NFC goes through the ICU normalizer that ships with
Spark, so no row leaves for a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points removed by cleaning: C0 controls except tab (09), LF (0A), CR (0D).
CONTROL_CHARS = "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F]"
# Leading or trailing Unicode white space; \A and \z so a final newline is not special.
EDGE_SPACE = "(?U)\\A\\s+|\\s+\\z"


def nfc(col: Column) -> Column:
    """Unicode NFC composition of a string column; NULL stays NULL."""
    return F.when(
        col.isNotNull(),
        F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), col, F.lit(False)),
    )


def clean_text(col: Column | str, collapse: bool = False, max_length: int | None = None) -> Column:
    """Clean one string column as described in the module docstring."""
    c = F.col(col) if isinstance(col, str) else col
    out = F.regexp_replace(nfc(c), CONTROL_CHARS, "")
    if collapse:
        out = F.translate(out, "\r\n", "  ")
    out = F.regexp_replace(out, EDGE_SPACE, "")
    if max_length is not None:
        if max_length < 0:
            raise ValueError("max_length must be zero or positive")
        out = F.substring(out, 1, max_length)
    return out


def clean_text_sql(expr: str, collapse: bool = False, max_length: int | None = None) -> str:
    """``clean_text`` as a Spark SQL expression over the SQL expression ``expr``.

    Wide projections are built from SQL text so that a plan with a hundred
    cleaned columns is assembled in one call per column.
    """
    nfc_sql = f"CASE WHEN ({expr}) IS NOT NULL THEN reflect('com.ibm.icu.text.Normalizer', 'compose', {expr}, false) END"
    out = f"regexp_replace({nfc_sql}, r'{CONTROL_CHARS_RAW}', '')"
    if collapse:
        out = f"translate({out}, concat(char(13), char(10)), '  ')"
    out = f"regexp_replace({out}, r'{EDGE_SPACE_RAW}', '')"
    out = f"CASE WHEN ({expr}) RLIKE r'{CLEAN_ASCII_RAW}' THEN ({expr}) ELSE {out} END"
    if max_length is not None:
        out = f"substring({out}, 1, {int(max_length)})"
    return out


# The same patterns as raw text, for SQL raw string literals.
CONTROL_CHARS_RAW = r"[\x00-\x08\x0B\x0C\x0E-\x1F]"
EDGE_SPACE_RAW = r"(?U)\A\s+|\s+\z"
# Printable ASCII without spaces at its ends: most ids and names. Cleaning leaves it as it is, so it is skipped.
CLEAN_ASCII_RAW = r"\A[!-~](?:[ -~]*[!-~])?\z"
