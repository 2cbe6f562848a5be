"""Reading reply mail.

Parsing RFC 822 / MIME needs Python's ``email`` package, so the two decoders
are Arrow-batched pandas UDFs: ``mail_from_header`` parses headers only and is
cheap, ``mail_body`` walks the MIME tree.  Jobs apply the body decoder after
the sender filter, so unauthorised mail is never decoded.  Everything that
follows (sender address, command) is a JVM-side expression.
"""

from __future__ import annotations

import email
import email.message
import re
import sys
from email.parser import BytesHeaderParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from briefkit.functions.columns import LINE_BREAKS, strip_ws

COMMANDS = ("daily", "weekly", "fortnightly")

_FOLD = re.compile(r"\r?\n(?=[ \t])")


def _valid(text: str) -> str:
    """``text`` without half character pairs, which no column can hold."""
    return text.encode("utf-8", errors="ignore").decode("utf-8")


def _header_text(raw: bytes | None) -> str | None:
    if raw is None:
        return None
    try:
        value = BytesHeaderParser().parsebytes(bytes(raw)).get("From")
        return None if value is None else _FOLD.sub("", _valid(str(value)))
    except Exception:  # mail comes from anyone: what the parser cannot read has no sender
        return None


def _decode(part: email.message.Message) -> str:
    payload = part.get_payload(decode=True)
    if payload is None:
        return ""
    try:
        return _valid(payload.decode(part.get_content_charset() or "utf-8", errors="ignore"))
    except Exception:  # an unknown charset, one that makes no text, or a codec that fails on these bytes
        return payload.decode("utf-8", errors="ignore")


def _body_text(raw: bytes | None) -> str | None:
    if raw is None:
        return None
    try:
        msg = email.message_from_bytes(bytes(raw))
        if msg.is_multipart():
            return "".join(_decode(part) for part in msg.walk() if part.get_content_type() == "text/plain")
        return _decode(msg)
    except Exception:  # nested too deeply, or broken in a way that the parser does not expect
        return ""


@F.pandas_udf(T.StringType())
def mail_from_header(raw: pd.Series) -> pd.Series:
    """The From header value, unfolded; NULL when absent."""
    return raw.map(_header_text)


@F.pandas_udf(T.StringType())
def mail_body(raw: pd.Series) -> pd.Series:
    """Plain-text body: every text/plain part of a multipart message joined
    with no separator, or the single payload whatever its type; declared
    charset, else UTF-8 (also for unknown charsets); bad bytes dropped.
    No mail can end a job: one that cannot be parsed has an empty body."""
    return raw.map(_body_text)


def sender_address(from_header: Column) -> Column:
    """Address inside the last <...> of a From header, else the whole header;
    trimmed and lower-cased.  A filter on a header, not proof of identity."""
    bracketed = F.regexp_extract(from_header, r"(?s).*<([^>]*)>", 1)
    address = F.when(from_header.rlike(r"(?s)<[^>]*>"), bracketed).otherwise(from_header)
    return F.lower(strip_ws(address))


def reply_command(body: Column) -> Column:
    """DAILY, WEEKLY or FORTNIGHTLY from the top of a reply body, else NULL.

    Blank lines and quoted lines ('>' after stripping) are skipped; the first
    other line, stripped and lower-cased, must be one of the commands.
    """
    lines = F.transform(F.split(body, LINE_BREAKS, -1), lambda s: F.lower(strip_ws(s)))
    first = F.get(F.filter(lines, lambda s: (s != F.lit("")) & ~s.startswith(">")), 0)
    return F.when(first.isin(*COMMANDS), F.upper(first))


# Python workers may not have this package installed; ship the decoders by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
