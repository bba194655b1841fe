"""Parsing rules that turn hand-typed export text into typed values.

All rules are column expressions (regexps, casts, string functions) and never
call Python.  Each is one expression whose usual case is short; the rare case
binds its intermediate values, so that no text is computed twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for "no value" in the exports (compared after trimming).
NULL_TOKENS = ["N/A", "NA", "n/a", "NaN", "nan", "null", "NULL", "None", "#N/A", "<NA>"]

# Whole words for currencies that people type next to amounts.
CURRENCY_WORDS = ["bdt", "usd", "eur", "gbp", "inr", "tk"]

# Characters removed from amounts: dollar, comma, taka sign, percent.
AMOUNT_MARKS = "$,৳%"

# English month abbreviations, January first, for the d-MMM-yyyy layout.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# Flag spellings for the stockout column, compared lower-cased.
FLAG_TRUE = ["y", "yes", "1", "true"]
FLAG_FALSE = ["n", "no", "0", "false"]

# Characters trimmed from both ends of text: white space and the no-break space.
TRIM_CHARS = " \t\n\r\f\u000b\u00a0"
_DECIMAL = "^[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?$"
_MAX_DOUBLE = 1.7976931348623157e308


def trim_ws(c: Column) -> Column:
    """Trim white space, the no-break space included, from both ends."""
    return F.btrim(c, F.lit(TRIM_CHARS))


_NO_VALUE = f"^[{TRIM_CHARS}]*+(?:{'|'.join(NULL_TOKENS)})?[{TRIM_CHARS}]*+\\z"


# What a text without a value can begin with.
_NO_VALUE_STARTS = sorted({"", *TRIM_CHARS, *(token[0] for token in NULL_TOKENS)})


def null_text(c: Column) -> Column:
    """Text, or NULL when it is blank or a null token; kept untrimmed otherwise.

    The first character settles most texts without a regex.
    """
    return F.when(~F.substring(c, 1, 1).isin(_NO_VALUE_STARTS) | ~c.rlike(_NO_VALUE), c)


def _bound(value: Column, rule: Callable[[Column], Column]) -> Column:
    """rule(value), where value is computed once however often the rule refers to it."""
    return F.get(F.transform(F.array(value), rule), F.lit(0))


# Numbers written plainly; with so few digits before the point they are always finite.
_PLAIN_NUMBER = "^[+-]?[0-9]{1,200}(\\.[0-9]+)?\\z"
# A plain number with at most one mark or currency word on either side; white space sets words apart.
_MARKED_NUMBER = (f"(?i)^[{TRIM_CHARS}]*+(?:[{AMOUNT_MARKS}]|(?:{'|'.join(CURRENCY_WORDS)})[{TRIM_CHARS}])?[{TRIM_CHARS}]*+"
                  f"([+-]?[0-9]{{1,200}}(?:\\.[0-9]+)?)"
                  f"[{TRIM_CHARS}]*+(?:[{AMOUNT_MARKS}]|(?<=[{TRIM_CHARS}])(?:{'|'.join(CURRENCY_WORDS)}))?[{TRIM_CHARS}]*+\\z")
# The shape of every amount: a digit, no characters but those of numbers, marks and currency words, and after the first
# digit no minus other than an exponent's.
_BESIDE_DIGITS = "+.()" + AMOUNT_MARKS + TRIM_CHARS + "".join(x + x.upper() for x in sorted({"e", *"".join(CURRENCY_WORDS)}))
_AMOUNT = (f"^[{_BESIDE_DIGITS}-]*[0-9](?:[0-9{_BESIDE_DIGITS}]*[eE][{_BESIDE_DIGITS}]*-)?[0-9{_BESIDE_DIGITS}]*\\z")


def _unmarked(t: Column) -> Column:
    """Trimmed amount text with '(x)' as '-x' and without marks."""
    negative = t.startswith("(") & t.endswith(")") & (F.length(t) >= 2)
    return F.translate(F.when(negative, F.concat(F.lit("-"), t.substr(F.lit(2), F.length(t) - 2))).otherwise(t), AMOUNT_MARKS, "")


def _without_words(t: Column) -> Column:
    """Unmarked amount text without currency words, then without white space, so that words end where they did."""
    words = F.regexp_replace(t, "(?i)\\b(" + "|".join(CURRENCY_WORDS) + ")\\b", "")
    return F.translate(F.when(t.rlike("[A-Za-z]"), words).otherwise(t), TRIM_CHARS, "")


def _finite(t: Column) -> Column:
    """A finite double from cleaned numeric text, else NULL."""
    return _bound(F.when(t.rlike(_DECIMAL), t.try_cast("double")), lambda v: F.when(F.abs(v) <= F.lit(_MAX_DOUBLE), v))


def parse_number(c: Column) -> Column:
    """Parse hand-typed amount text to a finite double, NULL when it does not parse.

    '3,400' -> 3400, '(7.25)' -> -7.25, 'EUR 9' -> 9, '12.5%' -> 12.5, '4 500' -> 4500;
    '7x', 'inf', '1e400', 'NaN' -> NULL.  The regex guard keeps Spark's looser
    casts ('12d', hex floats, 'Infinity') out.

    Plain numbers are cast at once, and those with a single mark or word beside them once it is cut off; only other text
    that may be an amount is cleaned step by step.
    """
    cleaned = _bound(_bound(_bound(trim_ws(c), _unmarked), _without_words), _finite)
    marked = F.regexp_extract(c, _MARKED_NUMBER, 1).try_cast("double")
    return F.when(c.rlike(_PLAIN_NUMBER), c.try_cast("double")).when(
        c.rlike(_AMOUNT), F.when(c.rlike(_MARKED_NUMBER), marked).otherwise(cleaned))


def _layout_shapes() -> dict[str, int]:
    """Every text shape (digits as 9, letters as a) of each date layout, with its index."""
    one_or_two = ["9", "99"]
    shapes: dict[str, int] = {"9999-99-99": 1, "9999-99-99 99:99:99": 2}
    for m in one_or_two:
        for d in one_or_two:
            shapes[f"{m}/{d}/9999"] = 3
            for h in one_or_two:
                shapes[f"{m}/{d}/9999 {h}:99"] = 4
            shapes[f"9999/{m}/{d}"] = 6
            shapes[f"9999.{m}.{d}"] = 7
    for d in one_or_two:
        shapes[f"{d}-aaa-9999"] = 5
    return shapes


# Date layouts in the order they are tried, by index:
# 1 yyyy-MM-dd, 2 yyyy-MM-dd HH:mm:ss, 3 M/d/yyyy, 4 M/d/yyyy H:mm, 5 d-MMM-yyyy, 6 yyyy/M/d, 7 yyyy.M.d
DATE_LAYOUT_SHAPES = _layout_shapes()


# ISO dates, with or without a time of day, which a cast reads; and the start of every date text.
_ISO_DATE = "^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\\z"
_DATE_START = f"^[{TRIM_CHARS}]*[0-9]{{1,4}}[-/.][0-9A-Za-z]{{1,3}}[-/.][0-9]{{1,4}}"
# The other layouts without white space around them, which a cast reads once their parts are in ISO order.
_MONTH_FIRST = "^([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})( [0-9]{1,2}:[0-9]{2})?\\z"
_YEAR_FIRST = "^(?!0000)[0-9]{4}([/.])[0-9]{1,2}\\1[0-9]{1,2}\\z"
_MONTH_NAMED = f"(?i)^[0-9]{{1,2}}-(?:{'|'.join(MONTH_ABBREVIATIONS)})-(?!0000)[0-9]{{4}}\\z"


def _named_month_as_iso(c: Column) -> Column:
    """yyyy-M-d text from text like 5-Mar-2025."""
    name = F.lower(F.substring_index(F.substring_index(c, "-", 2), "-", -1))
    month = F.floor(F.instr(F.lit(" ".join(MONTH_ABBREVIATIONS)), name) / 4) + 1
    return F.concat(F.right(c, F.lit(4)), F.lit("-"), month.cast("string"), F.lit("-"), F.substring_index(c, "-", 1))


def date_shape(t: Column) -> Column:
    """The text with digits as 9 and ASCII letters as a."""
    return F.translate(t, "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", "9" * 10 + "a" * 52)


def date_tokens_layout(t: Column) -> Column:
    """Index (1-7) of the date layout whose shape the trimmed text has, else NULL."""
    lookup = F.create_map(*[x for k, v in DATE_LAYOUT_SHAPES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(lookup, date_shape(t))


def parse_date_parts(layout: Column, parts: Column) -> Column:
    """Build the timestamp from a layout index and the text's parts.

    The year, month and day parts are picked once and joined as yyyy-M-d text,
    which the cast checks against the calendar (a DATE, so no time zone is
    involved); the time of day is added as seconds when it is a valid time.
    """
    def p(i: Column | int) -> Column:
        return F.try_element_at(parts, i if isinstance(i, Column) else F.lit(i))

    ymd = layout.isin(1, 2, 6, 7)
    mdy = layout.isin(3, 4)
    year = p(F.when(ymd, 1).otherwise(3))
    month_token = p(F.when(mdy, 1).otherwise(2))
    day = p(F.when(ymd, 3).when(mdy, 2).otherwise(1))
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.lower(month_token))
    month = F.when(layout == 5, F.nullif(month_no, F.lit(0)).cast("string")).otherwise(month_token)
    date = F.concat(year, F.lit("-"), month, F.lit("-"), day).try_cast("date")
    hh = F.when(layout.isin(2, 4), p(4)).otherwise(F.lit("0")).cast("int")
    mi = F.when(layout.isin(2, 4), p(5)).otherwise(F.lit("0")).cast("int")
    ss = F.when(layout == 2, p(6)).otherwise(F.lit("0")).cast("int")
    time_ok = (hh <= 23) & (mi <= 59) & (ss <= 59) & (year.cast("int") >= 1)
    secs = hh * 3600 + mi * 60 + ss
    return F.when(layout.isNotNull() & time_ok, F.timestamp_add("SECOND", secs, date.cast("timestamp_ntz")))


def date_parts(t: Column) -> Column:
    """The parts of a date text between its separators (- / . space :), in order.

    Only used for texts whose shape matched a layout, where every separator is
    a single character, so a one-character split gives the digit and letter runs.
    """
    return F.split(F.translate(t, "-/.:", "    "), " ")


def parse_date(c: Column) -> Column:
    """Parse date text in the export layouts to TIMESTAMP_NTZ, NULL when it does not parse.

    Layouts, tried in order on the trimmed text, each matching the whole text:
    yyyy-MM-dd, yyyy-MM-dd HH:mm:ss, M/d/yyyy, M/d/yyyy H:mm, d-MMM-yyyy, yyyy/M/d,
    yyyy.M.d.  Month comes before day in slash layouts.  A layout that matches
    but names an impossible date (2025-02-30) gives NULL.  No step depends on the
    session time zone.

    ISO texts are cast at once, those in the other layouts once their parts are in ISO order; only other text that
    starts like a date is taken apart.
    """
    parsed = _bound(trim_ws(c), lambda t: _bound(date_tokens_layout(t), lambda layout: F.when(
        layout.isNotNull(), _bound(date_parts(t), lambda parts: parse_date_parts(layout, parts)))))
    reordered = F.when(c.rlike(_MONTH_FIRST), F.regexp_replace(c, _MONTH_FIRST, "$3-$1-$2$4")) \
        .when(c.rlike(_YEAR_FIRST), F.translate(c, "/.", "--")).when(c.rlike(_MONTH_NAMED), _named_month_as_iso(c))
    direct = c.rlike(f"{_MONTH_FIRST}|{_YEAR_FIRST}|{_MONTH_NAMED}")
    return F.when(c.rlike(_ISO_DATE), c.try_cast("timestamp_ntz")).when(
        c.rlike(_DATE_START), F.when(direct, reordered.try_cast("timestamp_ntz")).otherwise(parsed))


# ISO dates with a day that every month has and a valid time of day, which need no look at the calendar.
_SURE_DATE = ("^(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])"
              "(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\\z")


def value_kind(c: Column) -> Column:
    """'date' or 'number' for text that parse_date or parse_number reads, else NULL.

    No text is both, as a date has two separators between its parts.  The form alone settles plain numbers, most ISO
    dates and nearly all other text; only what is left is parsed.
    """
    settled = F.when(c.rlike(_PLAIN_NUMBER), "number").when(c.rlike(_SURE_DATE), "date")
    parsed = F.when(parse_date(c).isNotNull(), "date").when(parse_number(c).isNotNull(), "number")
    # Digits and signs sort before the colon, letters after it.
    return F.coalesce(F.when(c < ":", settled), F.when(c.rlike(f"^(?:{_DATE_START}|{_AMOUNT})"), parsed))


def parse_flag(c: Column) -> Column:
    """Yes/no text to 1.0 / 0.0 (y, yes, 1, true / n, no, 0, false in any case), else NULL."""
    t = F.lower(trim_ws(c))
    return F.when(t.isin(FLAG_TRUE), F.lit(1.0)).when(t.isin(FLAG_FALSE), F.lit(0.0)).otherwise(
        F.lit(None).cast("double")
    )
