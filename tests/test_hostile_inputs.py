"""Mail and search responses made up to break their readers."""

import json
from encodings.aliases import aliases

from briefkit.functions.mail import mail_body, mail_from_header

ARTICLE = '{"title":"T","url":"u","source":{"id":null,"name":"N"}}'
GOOD = '{"status":"ok","articles":[%s]}' % ARTICLE


def test_no_charset_or_header_ends_a_job(spark):
    charsets = sorted({*aliases, *aliases.values(), "undefined", "unicode_escape", "raw_unicode_escape", "idna", "punycode", "utf-7", "a\0b", "", "%"})
    bodies = [b"plain weekly", b"+2AA- \\ud800 \\U00110000", bytes(range(256)), b"xn--\xff-99999999999", b""]
    raws = [b"From: a@example.org\r\nContent-Type: text/plain; charset=\"%s\"\r\n\r\n%s" % (name.encode(), body)
            for name in charsets for body in bodies]
    parts = b"Content-Type: multipart/mixed; boundary=b\r\n\r\n--b\r\n" * 3000 + b"deep"
    raws += [b"", b"\0", b"From: =?utf-7?q?+2AA-?= <a@example.org>\r\n\r\nx", b"From: \xed\xa0\x80 <a@example.org>\r\n\r\nx", parts,
             b"Content-Type: text/plain; charset*=a\0b''x\r\n\r\nx", b"Content-Transfer-Encoding: base64\r\n\r\n!!!=", b"From:\r\n\r\n"]
    rows = spark.createDataFrame(list(enumerate(map(bytearray, raws))), "message_id int, raw binary").select(
        "message_id", mail_from_header("raw").alias("sender"), mail_body("raw").alias("body")).collect()
    assert len(rows) == len(raws)
    assert all(row.body is not None for row in rows)
    assert all("weekly" in row.body for row in rows if charsets[min(row.message_id // 5, len(charsets) - 1)] in ("ascii", "latin_1", "utf_8", "")
               and row.message_id % 5 == 0 and row.message_id < 5 * len(charsets))


def _is_json(text):
    def refuse(name):
        raise ValueError(name)
    try:
        json.loads(text, parse_constant=refuse)
        return True
    except ValueError:
        return False
