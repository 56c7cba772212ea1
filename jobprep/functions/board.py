"""Column expressions for board posting text: price ranges, description sections, posting dates.

All are built-in regular-expression and array functions, evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Russian month names in the genitive case, January to December, as used in posting dates.
MONTHS_GENITIVE = [
    "января", "февраля", "марта", "апреля", "мая", "июня",
    "июля", "августа", "сентября", "октября", "ноября", "декабря",
]
# Keywords that mark a requirements paragraph and a responsibilities paragraph (matched in lower case).
REQUIREMENT_WORDS = ["требования", "ожидания"]
RESPONSIBILITY_WORDS = ["обязанности", "задачи"]

_SPACE = r"[\s\p{Z}]"
_BLANKS_IN_NUMBER = r"(?<=\d)" + _SPACE + r"+(?=\d)"
# The lower bound of a range may carry its own currency sign or code.
_RANGE = r"(\d+)" + _SPACE + r"*(?:(?:\p{Sc}|[A-Z]{3})" + _SPACE + r"*)?–" + _SPACE + r"*(\d+)"
_FROM = r"(?iu)(?<!\p{L})от(?!\p{L})" + _SPACE + r"*(\d+)"
_TO = r"(?iu)(?<!\p{L})до(?!\p{L})" + _SPACE + r"*(\d+)"
_CURRENCY_NEXT = r"\d" + _SPACE + r"*(\p{Sc}|[A-Z]{3}(?![A-Za-z]))"
_CURRENCY_ANY = r"(\p{Sc})"


def _opt(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def parse_price(text: Column) -> Column:
    """Board price text to ``struct<salary_from bigint, salary_to bigint, currency string>``.

    No digits (null, empty, negotiable, 'not stated') gives three nulls.  Blanks of
    any kind between digit groups join them.  ``A – B`` is a range; ``от A`` a lower
    and ``до B`` an upper bound (whole words, any case); a bare amount fills both
    bounds.  Trailing words are ignored.  The currency is the sign or code next to
    an amount, else any currency sign, else null.
    """
    t = F.regexp_replace(text, _BLANKS_IN_NUMBER, "")
    has_digit = t.rlike(r"\d")
    r1, r2 = _opt(F.regexp_extract(t, _RANGE, 1)), _opt(F.regexp_extract(t, _RANGE, 2))
    lo, hi = _opt(F.regexp_extract(t, _FROM, 1)), _opt(F.regexp_extract(t, _TO, 1))
    bare = _opt(F.regexp_extract(t, r"(\d+)", 1))
    bounded = lo.isNotNull() | hi.isNotNull()
    f = F.when(r1.isNotNull(), r1).when(bounded, lo).otherwise(bare)
    to = F.when(r2.isNotNull(), r2).when(bounded, hi).otherwise(bare)
    cur = F.coalesce(_opt(F.regexp_extract(t, _CURRENCY_NEXT, 1)), _opt(F.regexp_extract(t, _CURRENCY_ANY, 1)))
    return F.when(
        has_digit,
        F.struct(
            f.try_cast("bigint").alias("salary_from"),
            to.try_cast("bigint").alias("salary_to"),
            cur.alias("currency"),
        ),
    ).otherwise(
        F.struct(
            F.lit(None).cast("bigint").alias("salary_from"),
            F.lit(None).cast("bigint").alias("salary_to"),
            F.lit(None).cast("string").alias("currency"),
        )
    )


def _mentions(p: Column, words: list[str]) -> Column:
    low = F.lower(p)
    cond = F.lit(False)
    for w in words:
        cond = cond | low.contains(w)
    return cond


def description_sections(description: Column) -> tuple[Column, Column]:
    """The last requirements paragraph and the last responsibilities paragraph.

    Paragraphs are separated by a blank line.  A paragraph that names
    requirements is never a responsibilities paragraph.
    """
    paras = F.split(description, "\n\n")
    req = F.try_element_at(F.filter(paras, lambda p: _mentions(p, REQUIREMENT_WORDS)), F.lit(-1))
    resp = F.try_element_at(
        F.filter(paras, lambda p: ~_mentions(p, REQUIREMENT_WORDS) & _mentions(p, RESPONSIBILITY_WORDS)),
        F.lit(-1),
    )
    return req, resp


def russian_date(ts: Column) -> Column:
    """``'3 марта 2025'`` for a timestamp, taken in UTC whatever the session time zone."""
    d = F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
    month = F.element_at(F.array(*[F.lit(m) for m in MONTHS_GENITIVE]), F.month(d))
    return F.concat_ws(" ", F.dayofmonth(d).cast("string"), month, F.year(d).cast("string"))


def posted_date(text: Column, fetched_at: Column) -> Column:
    """The first ``day month year`` in the text; other non-empty text gives the fetch date."""
    found = _opt(F.regexp_extract(text, r"(\d{1,2} \p{L}+ \d{4})", 1))
    return F.when(text.isNull() | (text == ""), F.lit(None)).otherwise(F.coalesce(found, russian_date(fetched_at)))
