"""Row-level operators: tokenizing, decoding and encoding messages, sampling.

All are narrow transformations (no shuffle) built from Spark expressions,
so they run the same on a batch table and on a stream.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType, TimestampType

from streamtables.functions.text import split_all, split_trimmed

INSTANT_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:?\d\d)\z"
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def tokenize(df: DataFrame, col: str = "value", sep: str = " ", *,
             keep_trailing_empty: bool = True, token: str = "token",
             pos: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """One row per token of ``col``.

    ``keep_trailing_empty=True`` splits like SQL ``split`` (every empty
    token kept); ``False`` drops the empty tokens at the end of the line.
    ``pos`` adds the 1-based position of the token; ``keep`` lists input
    columns to carry along.
    """
    tokens = split_all(col, sep) if keep_trailing_empty else split_trimmed(col, sep)
    carried = [F.col(c) for c in keep]
    if pos is None:
        return df.select(*carried, F.explode(tokens).alias(token))
    exploded = df.select(*carried, F.posexplode(tokens).alias("__pos", token))
    return exploded.select(*carried, (F.col("__pos") + 1).cast("int").alias(pos), F.col(token))


def split_fields(col: str | Column, sep: str, *, drop_trailing_empty: bool = True) -> Column:
    """A delimited line as an array of fields.

    With ``drop_trailing_empty`` (the default, as line parsers on the JVM
    split) empty fields at the end of the line do not count.
    """
    return split_trimmed(col, sep) if drop_trailing_empty else split_all(col, sep)


def field(fields: Column, index: int) -> Column:
    """The 0-based ``index``-th field, or null when the line is shorter."""
    return F.get(fields, index)


def decode_delimited(df: DataFrame, fields: Sequence[tuple[str, Callable[[Column], Column] | None]],
                     col: str = "value", sep: str = ",", *, on_error: str = "null",
                     keep: Sequence[str] = (), drop_trailing_empty: bool = True) -> DataFrame:
    """Decode a delimited text column into named, parsed fields.

    ``fields`` lists ``(name, parser)`` in line order; a parser maps the
    field's text to a typed column and returns null for unreadable text
    (``None`` keeps the text as it is). Fields after the last are ignored.
    ``on_error`` decides what happens to a line with a missing or unreadable
    field: ``null`` keeps it with nulls, ``drop`` leaves it out, ``fail``
    stops the job with an error naming the line.
    """
    parts = split_fields(col, sep, drop_trailing_empty=drop_trailing_empty)
    raw = df.select(*[F.col(c) for c in keep], F.col(col).alias("__line"), parts.alias("__f"))
    parsed = [(parser(field(F.col("__f"), i)) if parser else field(F.col("__f"), i)).alias(name)
              for i, (name, parser) in enumerate(fields)]
    out = raw.select(*keep, "__line", *parsed)
    names = [name for name, _ in fields]
    complete = F.lit(True)
    for name in names:
        complete = complete & F.col(name).isNotNull()
    if on_error == "drop":
        out = out.where(complete)
    elif on_error == "fail":
        guard = F.when(complete, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed line: "), F.coalesce(F.col("__line"), F.lit("null")))))
        out = out.where(guard)
    elif on_error != "null":
        raise ValueError(f"unknown on_error policy {on_error!r}")
    return out.select(*keep, *names)


def decode_json(df: DataFrame, schema: StructType, col: str = "value",
                keep: Sequence[str] = ()) -> DataFrame:
    """Decode a UTF-8 JSON message column into the schema's columns.

    A field that is missing, JSON null or not of its declared type becomes
    null: numbers are no text, quoted numbers no numbers, and an instant is
    text in ISO 8601 form with its offset. A message that is not exactly one
    complete object gives nulls in every field. Unknown fields are ignored
    and field order does not matter. ``keep`` carries envelope columns (such
    as the record time) beside the decoded ones.
    """
    # Inside brackets, whatever follows the object shows as a second element or breaks the message.
    text = df.select(*keep, F.col(col).cast("string").alias("__text"))
    parsed = text.select(*keep, F.when(F.col("__text").rlike(r"\A[ \t\r\n]*\{"), F.try_parse_json(
        F.concat(F.lit("["), "__text", F.lit("]")))).alias("__msg"))
    alone = F.try_variant_get("__msg", "$[1]", "variant").isNull()
    # Each field is fetched once and then judged by its type.
    found = parsed.select(*keep, *[F.when(alone, F.try_variant_get("__msg", f"$[0]['{f.name}']", "variant")).alias(f.name) for f in schema])
    return found.select(*keep, *[_json_value(f).alias(f.name) for f in schema])


def _json_value(declared: StructField) -> Column:
    """The fetched field if it has the declared type, else null."""
    value, kind = declared.name, declared.dataType
    found = F.schema_of_variant(value)
    if isinstance(kind, TimestampType):
        text = F.try_variant_get(value, "$", "string")
        return F.when((found == "STRING") & text.rlike(INSTANT_PATTERN), text.try_cast("timestamp"))
    if isinstance(kind, StringType):
        return F.when(found == "STRING", F.try_variant_get(value, "$", "string"))
    whole = isinstance(kind, IntegralType)
    right = found == "BIGINT" if whole else found != "STRING"
    return F.when(right, F.try_variant_get(value, "$", kind.simpleString()))


def encode_json(df: DataFrame, cols: Sequence[str] | None = None, out: str = "value") -> DataFrame:
    """Encode columns as one JSON object text per row.

    Null columns are left out; instants are written to the microsecond with
    their offset.
    """
    names = list(cols) if cols is not None else df.columns
    return df.select(
        F.to_json(F.struct(*[F.col(c) for c in names]),
                  {"timestampFormat": JSON_TIME_FORMAT}).alias(out))


def sample_rows(df: DataFrame, fraction: float, *, seed: int | None = None,
                key: str | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    Without ``key`` every row, repeated rows included, draws its own
    uniform number (repeatable for a fixed ``seed`` and input layout; a new
    sample each run without one). With
    ``key`` the decision is a hash of the key, so the same key is always
    kept or always dropped, whatever the partitioning.
    """
    if key is None:
        draw = F.rand(seed) if seed is not None else F.rand()
        return df.where(draw < F.lit(fraction))
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(seed or 0)), F.lit(1_000_000))
    return df.where(bucket < F.lit(int(round(fraction * 1_000_000))))
