"""Texts reordered for fill-in-the-middle training.

A text is cut at two random places into prefix, middle and suffix, and
written with markers so that the middle comes last. Places are counted in
units: a word with the white space before it, or white space at the end.
``regexp_count`` gives their number. A pattern made for each row then takes
the first a units, the next b - a units and the rest as its three groups, so
one match cuts and reorders the text. The counted groups are possessive:
Java walks those in a loop, without a stack that grows with the text.

What becomes of a text depends on its id and the seed alone, never on
partitions, so a repeated task writes the same text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKER = f"{PREFIX}|{SUFFIX}|{MIDDLE}"
SPACE = r"\x20\x09-\x0D"
UNIT = f"(?:[{SPACE}]*[^{SPACE}]+|[{SPACE}]+)"


def draws(doc_id: str, seed: int, n: int) -> list[Column]:
    """``n`` random 32-bit numbers (8 at most) that depend on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(n)]


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rate: int = 50, spm_rate: int = 80,
                   seed: int = 42) -> DataFrame:
    """One row per document: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    ``rate`` percent of the texts are reordered: ``spm_rate`` percent of
    those with the suffix first (form ``spm``), the others with the prefix
    first (``psm``). The rest keep their order (``plain``), as do empty texts
    and texts that hold a marker. ``n`` is the text's number of units. The two
    lengths count characters and are null for plain texts.

    A null text counts as empty, a null id as an empty one. Repeated rows give
    equal rows, an empty table gives none, and further columns are ignored.
    """
    h1, h2, h3, h4 = draws(doc_id, seed, 4)
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), whole.alias("text"), F.regexp_count(whole, F.lit(UNIT)).cast("long").alias("n"),
                       h1.alias("h1"), h2.alias("h2"), (h3 % 100 < rate).alias("moved"), (h4 % 100 < spm_rate).alias("spm"))
    moved = F.col("moved") & (F.col("text") != "") & ~F.col("text").rlike(MARKER)
    form = F.when(~moved, "plain").when(F.col("spm"), "spm").otherwise("psm")
    one, other = F.col("h1") % (F.col("n") + 1), F.col("h2") % (F.col("n") + 1)
    rows = rows.select("doc_id", "text", "n", form.alias("form"), F.least(one, other).alias("a"), F.greatest(one, other).alias("b"))
    pattern = F.concat(F.lit(rf"(?s)\A({UNIT}{{"), "a", F.lit(rf"}}+)({UNIT}{{"), F.col("b") - F.col("a"), F.lit(r"}+)(.*)\z"))
    order = F.when(F.col("form") == "spm", f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")
    rows = rows.select("doc_id", "n", "form", F.when(F.col("form") == "plain", F.col("text"))
                       .otherwise(F.regexp_replace("text", pattern, order)).alias("output"))
    # No marker can arise where a piece meets one, so the output splits into exactly the pieces it was made of.
    lengths = F.when(F.col("form") != "plain", F.transform(F.split("output", MARKER), F.length))
    rows = rows.select("doc_id", "n", "form", "output", lengths.alias("lengths"))
    return rows.select("doc_id", "n", "form", F.get("lengths", F.when(F.col("form") == "spm", 2).otherwise(1)).alias("prefix_chars"),
                       F.get("lengths", F.lit(3)).alias("middle_chars"), "output")


def original_text(output: Column, form: Column) -> Column:
    """The text before it was reordered."""
    spm = F.regexp_replace(output, rf"(?s)\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)\z", "$2$3$1")
    psm = F.regexp_replace(output, rf"(?s)\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)\z", "$1$3$2")
    return F.when(form == "spm", spm).when(form == "psm", psm).otherwise(output)
