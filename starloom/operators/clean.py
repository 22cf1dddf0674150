"""Column cleaning, conforming and schema enforcement.

All operators are projections (or a union) and stay inside whole-stage
code generation; none of them shuffles.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.dates import parse_timestamp


class ColumnCollisionError(ValueError):
    """Two source columns map to the same cleaned name."""


class SchemaViolationError(ValueError):
    """A declared schema cannot be applied."""


def normalized_name(name: str) -> str:
    """Lower-case a name and turn each space into ``_`` (nothing else)."""
    return name.lower().replace(" ", "_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`normalized_name`.

    ``UnitPrice`` becomes ``unitprice`` and ``Ship Via`` becomes ``ship_via``.
    Raises :class:`ColumnCollisionError` when two names collide.
    """
    new = [normalized_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, n in zip(df.columns, new):
        if n in seen:
            raise ColumnCollisionError(
                f"columns {seen[n]!r} and {old!r} both normalise to {n!r}"
            )
        seen[n] = old
    return df.toDF(*new)


def temporal_columns(
    df: DataFrame, tokens: Sequence[str] = ("date", "time"), exclude: Iterable[str] = ()
) -> list[str]:
    """String columns whose name contains one of ``tokens`` (case-insensitive)."""
    skip = set(exclude)
    out = []
    for field in df.schema.fields:
        lowered = field.name.lower()
        if field.name in skip or not isinstance(field.dataType, T.StringType):
            continue
        if any(tok in lowered for tok in tokens):
            out.append(field.name)
    return out


def coerce_temporal(
    df: DataFrame,
    tokens: Sequence[str] = ("date", "time"),
    formats: Sequence[str] = (),
    exclude: Iterable[str] = (),
) -> DataFrame:
    """Parse text columns named like dates or times into ``timestamp_ntz``.

    Each row is parsed on its own (there is no format guessed from a first
    row): ISO text parses, then each pattern in ``formats``; everything else
    becomes NULL and the row is kept.  Non-string columns are untouched.
    """
    cols = temporal_columns(df, tokens, exclude)
    if not cols:
        return df
    return df.withColumns({c: parse_timestamp(F.col(c), formats) for c in cols})


def clean_raw_table(
    df: DataFrame,
    tokens: Sequence[str] = ("date", "time"),
    formats: Sequence[str] = (),
) -> DataFrame:
    """The raw-layer cleaning: normalise names, then parse temporal text."""
    return coerce_temporal(normalize_columns(df), tokens=tokens, formats=formats)


def conform(
    df: DataFrame,
    mapping: Sequence[tuple[str, Column | str | None, str]],
) -> DataFrame:
    """Project a source onto a shared column list.

    ``mapping`` holds ``(target name, source column or expression or None,
    Spark type)``.  ``None`` pads the column with a typed NULL; a plain string
    names a source column.  Constant tags are passed as ``F.lit(...)``.
    """
    cols = []
    for name, source, dtype in mapping:
        if source is None:
            expr = F.lit(None).cast(dtype)
        elif isinstance(source, str):
            expr = F.col(source).cast(dtype)
        else:
            expr = source.cast(dtype)
        cols.append(expr.alias(name))
    return df.select(*cols)


def union_sources(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack conformed sources by column name, keeping every duplicate."""
    if not frames:
        raise ValueError("union_sources needs at least one DataFrame")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of each distinct row (NULL equals NULL).

    Spark plans this as a hash aggregate on all columns with a map-side
    partial aggregate, so a heavily repeated row is collapsed before the
    shuffle.
    """
    return df.dropDuplicates()


_TYPE_RE = re.compile(
    r"^\s*(?P<base>[a-z_]+)\s*(\(\s*(?P<a>\d+)\s*(,\s*(?P<b>\d+)\s*)?\))?\s*$"
)


def parse_schema(spec: str | Sequence[tuple[str, str]]) -> list[tuple[str, str]]:
    """Accept ``"a bigint, b varchar(10), c decimal(18,4)"`` or a list of pairs."""
    if not isinstance(spec, str):
        return [(n, t.strip().lower()) for n, t in spec]
    out = []
    for m in re.finditer(r"(\w+)\s+([a-zA-Z_]+(?:\s*\(\s*\d+\s*(?:,\s*\d+\s*)?\))?)", spec):
        out.append((m.group(1), m.group(2).lower()))
    return out


def _varchar(value: Column, name: str, length: int) -> Column:
    """Apply ``varchar(length)``: trailing spaces beyond it are cut, other
    excess fails the job."""
    text = value.cast("string")
    fits_after_rtrim = F.length(F.rtrim(text)) <= F.lit(length)
    return (
        F.when(text.isNull() | (F.length(text) <= F.lit(length)), text)
        .when(fits_after_rtrim, F.substring(text, 1, length))
        .otherwise(
            F.raise_error(
                F.concat(
                    F.lit(f"value too long for {name} varchar({length}): "),
                    F.substring(text, 1, 40),
                )
            ).cast("string")
        )
    )


_INT_RANGES = {
    "tinyint": (-(2**7), 2**7 - 1), "byte": (-(2**7), 2**7 - 1),
    "smallint": (-(2**15), 2**15 - 1), "short": (-(2**15), 2**15 - 1),
    "int": (-(2**31), 2**31 - 1), "integer": (-(2**31), 2**31 - 1),
    "bigint": (-(2**63), 2**63 - 1), "long": (-(2**63), 2**63 - 1),
}


def _overflow(name: str, target: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"value out of range for {name} {target}: "), value.cast("string")))


def _integral(value: Column, dtype: T.DataType, target: str, name: str) -> Column:
    """Round fractions half to even, decimals exactly, then cast; a value outside
    the target's range fails the job whatever the session's ANSI setting."""
    if isinstance(dtype, T.DecimalType):
        value = F.bround(value, 0)
    elif isinstance(dtype, (T.FloatType, T.DoubleType)):
        value = F.rint(value.cast("double"))
    lo, hi = _INT_RANGES[target]
    wide = value.cast("decimal(38,0)") if isinstance(dtype, (T.FloatType, T.DoubleType)) else value
    out_of_range = (wide < F.lit(lo)) | (wide > F.lit(hi))
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        out_of_range = out_of_range | F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
    return F.when(value.isNotNull() & out_of_range, _overflow(name, target, value).cast(target)).otherwise(
        value.cast(target)
    )


def _decimal(value: Column, p: int, s: int, name: str) -> Column:
    """Cast to decimal(p,s); a value that does not fit fails the job."""
    cast = value.cast(f"decimal({p},{s})")
    return F.when(value.isNotNull() & cast.isNull(), _overflow(name, f"decimal({p},{s})", value).cast(
        f"decimal({p},{s})")).otherwise(cast)


def enforce_schema(
    df: DataFrame,
    schema: str | Sequence[tuple[str, str]],
    source_columns: Mapping[str, str] | None = None,
    check_lengths: bool = True,
) -> DataFrame:
    """Cast rows to a declared table schema, as an insert into it would.

    * ``varchar(n)``: longer text fails the job unless only trailing spaces
      exceed ``n``, which are cut.
    * ``int``/``bigint``/``smallint``: floating values are rounded half to
      even first; a value outside the type's range fails the job.
    * ``decimal(p,s)``: rounded to ``s`` places; overflow fails the job.

    The checks are explicit, so they hold whether or not the session runs
    with ANSI mode.
    * other types: a plain cast.

    ``source_columns`` maps a declared name to a differently named input
    column; by default the names match case-insensitively.
    ``check_lengths=False`` types ``varchar(n)`` as plain text, for work
    tables that are never published under the declared schema.
    """
    fields = parse_schema(schema)
    by_lower = {c.lower(): c for c in df.columns}
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name, dtype in fields:
        src = (source_columns or {}).get(name) or by_lower.get(name.lower())
        if src is None:
            raise SchemaViolationError(f"no input column for declared column {name!r}")
        m = _TYPE_RE.match(dtype)
        if not m:
            raise SchemaViolationError(f"unsupported type {dtype!r} for {name!r}")
        base = m.group("base")
        value = F.col(src)
        if base in ("varchar", "char") and m.group("a"):
            expr = _varchar(value, name, int(m.group("a"))) if check_lengths else value.cast("string")
        elif base in _INT_RANGES:
            expr = _integral(value, types[src], base, name)
        elif base in ("decimal", "numeric"):
            p = int(m.group("a") or 10)
            s = int(m.group("b") or 0)
            expr = _decimal(value, p, s, name)
        elif base in ("timestamp", "timestamp_ntz"):
            expr = value.cast("timestamp_ntz")
        else:
            expr = value.cast(dtype)
        out.append(expr.alias(name))
    return df.select(*out)
