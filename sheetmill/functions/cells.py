"""Cell formatters and parsers as native Spark column expressions.

Every function maps ``Column -> Column`` and stays inside the JVM, so the
cleansing of a 105-column sheet is one projection that whole-stage code
generation can compile.  Regular expressions are fixed literals and compile
once per task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..spec import MISSING_TOKENS

# A plain decimal number: optional padding, optional sign, digits with an
# optional point (or a point and digits) and an optional exponent.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
# A spreadsheet day serial: digits with at most one point, nothing else.
SERIAL = r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# Characters a Unicode-aware strip removes: every code point that is whitespace
# by Python's str.isspace (tabs, line breaks, no-break spaces, 0x1C-0x1F, ...).
WHITESPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
# Control characters removed from text: below 32, except tab, LF and CR.
CONTROL = "".join(chr(c) for c in range(32) if c not in (9, 10, 13))

# Largest magnitude a double holds exactly as an integer (2^53).
EXACT_LIMIT = 9007199254740992.0
# Serials at or above this overflow a day interval and pass through.
SERIAL_LIMIT = 106752

FLAG_YES = ("Y", "YES", "TRUE", "1")
FLAG_NO = ("N", "NO", "FALSE", "0")
STRICT_YES = ("Yes", "TRUE", "Y")
STRICT_NO = ("No", "FALSE", "N")


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c, tokens=MISSING_TOKENS) -> Column:
    """True for null and for the whole-cell missing tokens."""
    c = _c(c)
    return c.isNull() | c.isin(list(tokens))


def null_missing(c, tokens=MISSING_TOKENS, extra=("nan",)) -> Column:
    """The cell, or null when it is missing."""
    c = _c(c)
    return F.when(~is_missing(c, tuple(tokens) + tuple(extra)), c)


def blank_missing(c, tokens=MISSING_TOKENS) -> Column:
    """The cell, or '' when it is missing."""
    c = _c(c)
    return F.when(is_missing(c, tokens), F.lit("")).otherwise(c)


def coerce_number(c) -> Column:
    """Parse a plain decimal number to a double; anything else gives null."""
    c = _c(c)
    return F.when(c.rlike(NUMBER), F.trim(c).try_cast("double"))


def _is_whole(x: Column) -> Column:
    return (x % 1) == 0


def _shortest_decimal(x: Column) -> Column:
    # Double -> shortest round-trip text -> plain notation without exponent. A number below
    # 0.001 is written from its digits; above, a fraction never needs more than 15 places.
    text = x.cast("string")
    plain = F.when(text.contains("E"), text.try_cast("decimal(38,15)").cast("string")).otherwise(text)
    digits = F.regexp_replace(F.regexp_replace(F.substring_index(text, "E", 1), "[-.]", ""), "0+$", "")
    zeros = F.coalesce(-F.substring_index(text, "E-", -1).try_cast("int"), F.lit(0))
    small = F.concat(F.when(x < 0, F.lit("-")).otherwise(F.lit("")), F.lit("0."), F.repeat(F.lit("0"), -zeros - 1), digits)
    return F.when(text.contains("E-"), small).otherwise(F.coalesce(F.regexp_replace(plain, r"0+$", ""), text))


def integer_text(x: Column) -> Column:
    """A whole double printed as its exact integer value (no sign for zero).

    Beyond the long range the value is rebuilt exactly as mantissa times a
    power of two in decimal arithmetic (a plain cast to decimal would round
    through the shortest decimal text).
    """
    small = F.abs(x) < F.lit(9.2e18)
    k = F.greatest((F.floor(F.log2(F.abs(x))) - 54).cast("int"), F.lit(0))
    mantissa = (x / F.pow(F.lit(2.0), k)).cast("long").cast("decimal(38,0)")
    one = F.lit(1).cast("long")
    low = F.call_function("shiftleft", one, F.least(k, F.lit(62))).cast("decimal(38,0)")
    high = F.call_function("shiftleft", one, F.greatest(k - 62, F.lit(0))).cast("decimal(38,0)")
    exact = F.try_multiply(F.try_multiply(mantissa, low), high).cast("string")
    return (F.when(small, x.cast("long").cast("string"))
            .otherwise(F.coalesce(exact, x.cast("string"))))


def number_text(x: Column) -> Column:
    """A double as text: an integer when whole, else the shortest decimal."""
    return F.when(x.isNull(), F.lit(None)).when(_is_whole(x), integer_text(x)).otherwise(_shortest_decimal(x))


def _two_places(x: Column) -> Column:
    # Java DecimalFormat rounds the exact binary value half-even, as printf does.
    return F.call_function("format_number", x, F.lit("0.00"))


def _plain_number(c: Column) -> Column:
    x = coerce_number(c)
    return F.when(F.abs(x) < F.lit(EXACT_LIMIT), x)


def serial_value(c) -> Column:
    """The day serial of text made only of digits and one optional point, else null."""
    c = _c(c)
    return F.when(c.rlike(SERIAL), c.try_cast("double"))


def plain_number(c) -> Column:
    """The parsed value of text that is a plain number below 2^53, else null."""
    return _plain_number(_c(c))


def excel_serial_date(c, x=None) -> Column:
    """Day serial (from 1899-12-30, fraction dropped) to ``yyyy-MM-dd``; other text unchanged.

    ``x`` may carry the already parsed :func:`serial_value` of ``c``.
    """
    c = _c(c)
    x = serial_value(c) if x is None else x
    days = F.floor(x).cast("int")
    as_date = F.date_format(F.date_add(F.lit("1899-12-30").cast("date"), days), "yyyy-MM-dd")
    return (F.when(c.isNull() | (c == ""), F.lit(""))
            .when(x < F.lit(SERIAL_LIMIT), as_date)
            .otherwise(c))


def normalize_number(c, x=None) -> Column:
    """Whole numbers as integers, others with two decimals; non-numbers unchanged.

    ``x`` may carry the already parsed :func:`plain_number` of ``c``.
    """
    c = _c(c)
    x = _plain_number(c) if x is None else x
    return (F.when(c.isNull() | (c == ""), F.lit(""))
            .when(x.isNull(), c)
            .when(_is_whole(x), x.cast("long").cast("string"))
            .otherwise(_two_places(x)))


def normalize_currency(c, x=None) -> Column:
    """Two decimals, ties to even on the binary value; non-numbers unchanged."""
    c = _c(c)
    x = _plain_number(c) if x is None else x
    return (F.when(c.isNull() | (c == ""), F.lit(""))
            .when(x.isNull(), c)
            .otherwise(_two_places(x)))


def normalize_percent(c, x=None) -> Column:
    """Two decimals without scaling; ``25%`` and other text unchanged."""
    return normalize_currency(c, x)


def flag_lenient(c) -> Column:
    """Upper-case; yes/true/1 spellings give Y and no/false/0 give N."""
    c = _c(c)
    u = F.upper(c)
    return (F.when(c.isNull() | (c == ""), F.lit(""))
            .when(u.isin(*FLAG_YES), F.lit("Y"))
            .when(u.isin(*FLAG_NO), F.lit("N"))
            .otherwise(u))


def normalize_phone(c) -> Column:
    """``(ddd) ddd-dddd`` when exactly ten digits remain, else the original text."""
    c = _c(c)
    d = F.regexp_replace(c, r"(?U)\D", "")
    formatted = F.concat(F.lit("("), F.substring(d, 1, 3), F.lit(") "),
                         F.substring(d, 4, 3), F.lit("-"), F.substring(d, 7, 4))
    return (F.when(c.isNull() | (c == ""), F.lit(""))
            .when(F.char_length(d) == 10, formatted)
            .otherwise(c))


def strip(c) -> Column:
    """Remove leading and trailing Unicode whitespace (and 0x1C-0x1F)."""
    return F.btrim(_c(c), F.lit(WHITESPACE))


def normalize_email(c) -> Column:
    """Trimmed and lower-cased, not validated."""
    c = _c(c)
    return F.when(c.isNull(), F.lit("")).otherwise(F.lower(strip(c)))


def trim_email(c) -> Column:
    """Trimmed, case kept."""
    c = _c(c)
    return F.when(c.isNull(), F.lit("")).otherwise(strip(c))


def xml_escape(c) -> Column:
    """Escape ``& < > " '`` (ampersand first); text without them is returned as is."""
    c = _c(c)
    escaped = c
    for a, b in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;")):
        escaped = F.replace(escaped, F.lit(a), F.lit(b))
    plain = F.translate(c, "&<>\"'", "") == c
    return F.when(plain, c).otherwise(escaped)


def clean_text(c) -> Column:
    """XML-escape, drop control characters, then trim (not idempotent)."""
    c = _c(c)
    cleaned = strip(F.translate(xml_escape(c), CONTROL, ""))
    return F.when(c.isNull(), F.lit("")).otherwise(cleaned)


def sanitize_xml_value(c) -> Column:
    """Delete ``<`` and ``>``, then HTML-escape ``&``, ``"`` and ``'``; no trimming."""
    c = _c(c)
    v = F.translate(c, "<>", "")
    for a, b in (("&", "&amp;"), ('"', "&quot;"), ("'", "&#x27;")):
        v = F.replace(v, F.lit(a), F.lit(b))
    return F.when(c.isNull(), F.lit("")).otherwise(v)


def flag_strict(c, kind=None) -> Column:
    """Exact lookup to Y or N; boolean cells (kind ``b``) read True/False."""
    c = _c(c)
    k = F.lit(None).cast("string") if kind is None else _c(kind)
    is_bool = F.coalesce(k == "b", F.lit(False))
    return (F.when(c.isin(*STRICT_YES) | (is_bool & (c == "True")), F.lit("Y"))
            .when(c.isin(*STRICT_NO) | (is_bool & (c == "False")), F.lit("N")))


_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})( ([0-9]{2}):([0-9]{2}):([0-9]{2}))?\z"
_MDY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def coerce_timestamp(c) -> Column:
    """Parse to ``timestamp_ntz``: day serials, ``yyyy-MM-dd[ HH:mm:ss]`` or ``M/d/yyyy``."""
    c = _c(c)
    x = F.when(c.rlike(SERIAL), c.try_cast("double"))
    micros = F.round(x * F.lit(86400000000.0)).cast("long")
    seconds = F.floor(micros / F.lit(1000000)).cast("long")
    serial = F.timestamp_add("SECOND", seconds, F.expr("timestamp_ntz'1899-12-30 00:00:00'"))

    def part(pattern, i, default=None):
        v = F.nullif(F.regexp_extract(c, pattern, i), F.lit("")).cast("int")
        return v if default is None else F.coalesce(v, F.lit(default))

    iso = F.try_make_timestamp_ntz(part(_ISO, 1), part(_ISO, 2), part(_ISO, 3),
                                   part(_ISO, 5, 0), part(_ISO, 6, 0), part(_ISO, 7, 0))
    mdy = F.try_make_timestamp_ntz(part(_MDY, 3), part(_MDY, 1), part(_MDY, 2),
                                   F.lit(0), F.lit(0), F.lit(0))
    return (F.when(x < F.lit(SERIAL_LIMIT), serial)
            .when(x.isNull() & c.rlike(_ISO), iso)
            .when(x.isNull() & c.rlike(_MDY), mdy))


def timestamp_text(ts: Column) -> Column:
    """``yyyy-MM-dd`` at midnight, else ``yyyy-MM-dd HH:mm:ss``."""
    full = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    return F.when(full.endswith(" 00:00:00"), F.substring(full, 1, 10)).otherwise(full)


def digest(c) -> Column:
    """A short text that differs whenever the values of an array differ, for comparing wide rows."""
    return F.sha2(F.to_json(F.struct(_c(c).alias("v"))), 256)


def csv_field(c) -> Column:
    """One CSV field: backslashes doubled; quoted when it holds , " CR or LF."""
    v = F.replace(_c(c), F.lit("\\"), F.lit("\\\\"))
    quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(v.rlike('[,"\r\n]'), quoted).otherwise(v)


# Characters that no XML 1.0 document may hold.
_NOT_XML = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"


def xml_characters(c) -> Column:
    """Text without the characters that XML forbids."""
    return F.regexp_replace(_c(c), _NOT_XML, "")


def cdata_text(c) -> Column:
    """Text between the marks of a CDATA section; ``]]>`` is split, CR kept as a character reference, and what XML forbids left out."""
    v = F.replace(xml_characters(c), F.lit("]]>"), F.lit("]]]]><![CDATA[>"))
    return F.replace(v, F.lit("\r"), F.lit("]]>&#13;<![CDATA["))


def cdata(c) -> Column:
    """Text as CDATA sections."""
    return F.concat(F.lit("<![CDATA["), cdata_text(c), F.lit("]]>"))


FORMATTERS = {
    "date": excel_serial_date,
    "number": normalize_number,
    "currency": normalize_currency,
    "percent": normalize_percent,
    "flag": flag_lenient,
    "phone": normalize_phone,
    "text": clean_text,
}


def formatter(cls: str, email_rule: str = "lower"):
    """The cell formatter for a column class (text is the default)."""
    if cls == "email":
        return trim_email if email_rule == "trim" else normalize_email
    return FORMATTERS.get(cls, clean_text)


def format_by_class(cls: Column, v: Column, num: Column, serial: Column) -> Column:
    """The class formatter chosen per cell by a class column.

    ``num`` and ``serial`` carry the parsed :func:`plain_number` and
    :func:`serial_value` of ``v`` so neither regular expression runs twice.
    Class ``email_trim`` trims e-mails without lower-casing them.
    """
    return (F.when(cls == "text", clean_text(v))
            .when(cls == "date", excel_serial_date(v, serial))
            .when(cls == "number", normalize_number(v, num))
            .when(cls.isin("currency", "percent"), normalize_currency(v, num))
            .when(cls == "flag", flag_lenient(v))
            .when(cls == "phone", normalize_phone(v))
            .when(cls == "email", normalize_email(v))
            .when(cls == "email_trim", trim_email(v))
            .otherwise(clean_text(v)))


def passes_through(cls: str, c) -> Column:
    """True when the class formatter returns the non-missing text unparsed."""
    c = _c(c)
    if cls == "date":
        x = F.when(c.rlike(SERIAL), c.try_cast("double"))
        return ~F.coalesce(x < F.lit(SERIAL_LIMIT), F.lit(False))
    if cls in ("number", "currency", "percent"):
        return _plain_number(c).isNull()
    if cls == "phone":
        return F.char_length(F.regexp_replace(c, r"(?U)\D", "")) != 10
    return F.lit(False)
