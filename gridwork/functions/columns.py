"""Column functions: every one is a built-in Spark expression, so it stays in generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_OF_DAY = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def full_name(name: Column | str) -> Column:
    """``forename surname``; NULL when either part is NULL (``concat``, not ``concat_ws``)."""
    name = F.col(name) if isinstance(name, str) else name
    return F.concat(name.getField("forename"), F.lit(" "), name.getField("surname"))


def combine_date_time(date: Column | str, time: Column | str) -> Column:
    """A race start: date and ``HH:mm:ss`` text read together as a timestamp.

    Anything that is not exactly a time of day (``\\N``, NULL, ``15:00``) gives NULL.
    """
    date = F.col(date) if isinstance(date, str) else date
    time = F.col(time) if isinstance(time, str) else time
    text = F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit(" "), time)
    return F.when(time.rlike(TIME_OF_DAY),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))


def position_points(position: Column | str) -> Column:
    """``11 - position``: a score comparable across points systems."""
    position = F.col(position) if isinstance(position, str) else position
    return (F.lit(11) - position).cast("int")


def report_name(path: Column | str) -> Column:
    """The bare file stem: the last path segment without its extension."""
    path = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(path, r"([^/]*?)(\.[^./]*)?$", 1)


def column_letters(col_no: Column | str) -> Column:
    """1-based column number to ``A`` ... ``Z``, ``AA`` ... ``ZZ``, ``AAA`` ... ``ZZZ``."""
    n = F.col(col_no) if isinstance(col_no, str) else col_no
    # Columns before the first with two, and with three letters.
    two, three = 26, 26 + 26 * 26
    return F.concat(F.when(n > three, F.char(F.floor((n - 1 - three) / 676) % 26 + 65)).otherwise(F.lit("")),
                    F.when(n > two, F.char(F.floor((n - 1 - two) / 26) % 26 + 65)).otherwise(F.lit("")),
                    F.char((n - 1) % 26 + 65))


def cell_address(row_no: Column | str, col_no: Column | str) -> Column:
    """A1-style address from 1-based row and column numbers."""
    row_no = F.col(row_no) if isinstance(row_no, str) else row_no
    return F.concat(column_letters(col_no), row_no.cast("string"))


def address_row(address: Column | str) -> Column:
    """The row number of an A1 address."""
    address = F.col(address) if isinstance(address, str) else address
    return F.regexp_extract(address, r"([0-9]+)$", 1).cast("int")


def address_col(address: Column | str) -> Column:
    """The column number of an A1 address, reading its letters in base 26 (A = 1)."""
    address = F.col(address) if isinstance(address, str) else address
    letters = F.upper(F.regexp_extract(address, r"^([A-Za-z]+)", 1))
    return F.aggregate(F.split(letters, ""), F.lit(0),
                       lambda acc, ch: acc * 26 + (F.ascii(ch) - 64)).cast("int")


def test_phase(token: Column | str) -> Column:
    """``as_found`` when the word holds an ``f``/``F`` and no ``l``/``L``; otherwise ``as_left``."""
    token = F.col(token) if isinstance(token, str) else token
    low = F.lower(token)
    return F.when(low.contains("f") & ~low.contains("l"), F.lit("as_found")).otherwise(F.lit("as_left"))


def max_failures(*counts: Column | str) -> Column:
    """The largest of several failure counts."""
    return F.greatest(*[F.col(c) if isinstance(c, str) else c for c in counts])


CLOCK = r"^([0-9]+:)?[0-9]+(\.[0-9]+)?$"


def clock_millis(text: Column | str) -> Column:
    """Milliseconds of a ``m:ss.mmm`` or ``s.mmm`` clock reading.

    An empty string, ``\\N``, NULL or any other text that is not a clock reading gives NULL,
    so the two spellings of a missing time read alike. Seconds are read as an exact
    decimal, so ``1:33.895`` is 93895 with no float rounding.
    """
    text = F.col(text) if isinstance(text, str) else text
    t = F.trim(text)
    parts = F.split(t, ":")
    minutes = F.when(F.size(parts) == 2, parts.getItem(0).try_cast("bigint")).otherwise(F.lit(0))
    seconds = F.element_at(parts, -1).try_cast("decimal(18,3)")
    return F.when(t.rlike(CLOCK), (minutes * 60000 + seconds * 1000).cast("bigint"))
