"""Text expressions for exported pages and mail headers.

Structure is found with JVM regular expressions. Two decoders run in Python,
vectorised over Arrow batches, because Spark has no built-in for them: HTML
character references and RFC 2047 encoded words. Both receive only short
values (cell texts, titles and header values), never whole files.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def py_strip(text: Column) -> Column:
    """Remove leading and trailing white space, as Python's ``str.strip`` does."""
    return F.regexp_replace(text, r"^[\s\p{Z}\x1c-\x1f\x85]+|[\s\p{Z}\x1c-\x1f\x85]+$", "")


def strip_tags(html: Column) -> Column:
    """The text of an HTML fragment: every tag removed."""
    return F.regexp_replace(html, r"(?s)<[^>]*>", "")


def first_match(text: Column, pattern: str, group: int = 1) -> Column:
    """The first match of ``pattern`` (its ``group``), or NULL when nothing matches."""
    return F.try_element_at(F.regexp_extract_all(text, F.lit(pattern), group), F.lit(1))


@F.pandas_udf(StringType())
def _html_unescape(values: pd.Series) -> pd.Series:
    import html

    return values.map(lambda v: html.unescape(v) if isinstance(v, str) else v)


def html_unescape(text: Column) -> Column:
    """Decode HTML character references; text without ``&`` is passed through
    the JVM unchanged and only the rest is sent to Python."""
    needs = F.when(text.contains("&"), text)
    return F.coalesce(_html_unescape(needs), text)


def html_text(fragment: Column) -> Column:
    """Tag-free, unescaped text of an HTML fragment."""
    return html_unescape(strip_tags(fragment))


@F.pandas_udf(StringType())
def _first_encoded_chunk(values: pd.Series) -> pd.Series:
    from email.header import decode_header

    def decode(value):
        if not isinstance(value, str):
            return value
        try:
            raw, charset = decode_header(value)[0]
        except Exception:
            return value.encode("ascii", "ignore").decode("ascii")
        if isinstance(raw, str):
            text = raw
        else:
            try:
                text = raw.decode(charset or "ascii", errors="ignore")
            except LookupError:
                text = raw.decode("ascii", errors="ignore")
        return text.encode("ascii", "ignore").decode("ascii")

    return values.map(decode)


def decode_mail_header(value: Column) -> Column:
    """A header value that begins with an RFC 2047 encoded word becomes the
    decoded text of its first chunk, non-ASCII characters dropped; other values
    are kept as written."""
    encoded = F.when(value.startswith("=?"), value)
    return F.coalesce(_first_encoded_chunk(encoded), value)
