"""Column expressions for cleaning sheet exports.

Every function returns a native Spark ``Column``; none is a Python UDF, so
all of them stay inside whole-stage code generation.  Null handling follows
the study's rules, which differ from Spark's defaults in places:

* a comparison with a null operand gives null, never 'No' (``increase_flag``);
* a null part of a composite label prints as 'NA' (``composite_label``);
* text becomes a number only when it looks like one (``parse_number``),
  because ``try_cast`` would read codes such as "1d" or "10f" as numbers.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A number is an optional sign, digits and an optional decimal part with a point.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Accepted calendar date layouts of the coding and unit sheets, with the
# regular expression that a text must match before it is parsed.
DATE_LAYOUTS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
    (r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z", "yyyy/MM/dd"),
    (r"^[0-9]{8}\z", "yyyyMMdd"),
)

# Event codes that are excluded from the analyses; their cells become null.
EXCLUDED_EVENT_CODES = ("10", "10a", "10b", "10c", "10d", "10e", "10f", "10g", "11", "12")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: str | Column) -> Column:
    """Text to double: spaces trimmed; anything that is not a plain decimal is null."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def parse_ymd_date(c: str | Column) -> Column:
    """Text to date for YYYY-MM-DD, YYYY/MM/DD and YYYYMMDD; invalid dates are null."""
    text = _col(c)
    return F.coalesce(*[F.when(text.rlike(rx), F.try_to_date(text, fmt)) for rx, fmt in DATE_LAYOUTS])


def code_text(c: str | Column, dtype: T.DataType) -> Column:
    """Any cell as a text code: whole numbers without decimals, booleans as TRUE/FALSE."""
    col = _col(c)
    if isinstance(dtype, T.BooleanType):
        return F.when(col, F.lit("TRUE")).when(~col, F.lit("FALSE"))
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        whole = (col == F.floor(col)) & (F.abs(col) < F.lit(1e18))
        return F.when(whole, col.cast("long").cast("string")).otherwise(col.cast("string"))
    return col.cast("string")


def clean_event_code(c: str | Column, excluded: Iterable[str] = EXCLUDED_EVENT_CODES) -> Column:
    """'TRUE' becomes '1' and excluded codes become null; the row itself is kept."""
    col = _col(c)
    return F.when(col == "TRUE", F.lit("1")).when(col.isin(list(excluded)), F.lit(None)).otherwise(col)


def null_if_equal(c: str | Column, sentinel: str) -> Column:
    """Exact sentinel text (such as 'N/A') to null."""
    col = _col(c)
    return F.when(col == sentinel, F.lit(None).cast("string")).otherwise(col)


def any_of_flag(*conditions: Column, yes: str = "Yes", no: str = "No") -> Column:
    """'Yes' when any condition is true; unknown conditions count as not true."""
    hit = F.lit(False)
    for cond in conditions:
        hit = hit | F.coalesce(cond, F.lit(False))
    return F.when(hit, F.lit(yes)).otherwise(F.lit(no))


def increase_flag(before: str | Column, after: str | Column) -> Column:
    """'Yes' if before < after, 'No' if not, null when either side is null."""
    cond = _col(before) < _col(after)
    return F.when(cond, F.lit("Yes")).when(~cond, F.lit("No"))


def binarize(c: str | Column, level: str = "No", other: str = "Yes") -> Column:
    """One exact level against every other non-null text; null stays null."""
    col = _col(c)
    return F.when(col == level, F.lit(level)).when(col.isNotNull(), F.lit(other))


def threshold_bands(c: str | Column, low: float, high: float, labels: tuple[str, str, str]) -> Column:
    """Three bands: below `low`, from `low` to `high` inclusive, above `high`; null stays null."""
    col = _col(c)
    return (F.when(col < low, F.lit(labels[0]))
            .when((col >= low) & (col <= high), F.lit(labels[1]))
            .when(col > high, F.lit(labels[2])))


def composite_label(parts: Iterable[str | Column | str], sep: str = "") -> Column:
    """Concatenate columns and literal text; a null column prints as 'NA'."""
    pieces = []
    for part in parts:
        if isinstance(part, Column):
            pieces.append(F.coalesce(part.cast("string"), F.lit("NA")))
        else:
            pieces.append(F.lit(part))
    return F.concat_ws(sep, *pieces)


def recode(c: str | Column, mapping: Mapping[str, Iterable[str]], keep_unmapped: bool) -> Column:
    """Merge categories: each label takes its listed values; others kept or nulled."""
    col = _col(c)
    expr = None
    for label, values in mapping.items():
        cond = col.isin(list(values))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return col if keep_unmapped else F.lit(None).cast("string")
    return expr.otherwise(col) if keep_unmapped else expr


def component_amount(total: str | Column, shares: Iterable[str | Column]) -> Column:
    """Percent shares of a total as an absolute amount; null if any part is null."""
    acc = None
    for share in shares:
        term = _col(share) / F.lit(100.0)
        acc = term if acc is None else acc + term
    return _col(total) * acc


def per_28_days(change: Column, gap_days: Column, period: int = 28) -> Column:
    """A change per `period` days; null for a zero or missing gap."""
    return F.try_divide(change, gap_days.cast("double")) * F.lit(float(period))
