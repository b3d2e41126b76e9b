"""Fill-in-the-middle examples: a text is cut in three, and the middle moves to the end.

A unit is a word with the white space before it, or white space at the end of the text. One pattern for each row takes
the first a units as prefix and the next b - a as middle, so a single match cuts the text. The counts are possessive
(`{a}+`): the matcher never goes back into a unit, and texts of any length need neither time nor stack for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT = r"(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def _draw(doc_id: Column, seed: int, number: int) -> Column:
    """The number-th group of eight hex digits (from 0) of a digest of the seed and the id, as an integer."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def restore(output: Column, form: Column) -> Column:
    """The text from which an example was made."""
    cuts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(cuts[1], cuts[3], cuts[2]))
            .when(form == "spm", F.concat(cuts[2], cuts[3], cuts[1])).otherwise(output))


def fill_in_middle(documents: DataFrame, percent: int = 50, suffix_first_percent: int = 80, seed: int = 42,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Turn about `percent` of the texts into prefix, suffix and middle, the rest stay plain.

    Returns doc_id, n (units of the text), form (plain, psm or spm), output (the example), prefix and middle (null if
    plain). Of the cut texts, about `suffix_first_percent` begin with the suffix. The draws come from the seed and the id
    alone, so reruns agree, and rows that repeat an id are treated alike; a missing id counts as empty.

    A null text counts as empty. Empty texts, and texts that hold one of the markers, stay plain, so that `restore`
    always gives back the text. Other columns are not read.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    draws = [_draw(F.col("doc_id"), seed, i) for i in range(4)]
    marked = F.col("text").rlike(f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    form = (F.when((F.col("text") == "") | marked | (draws[2] % 100 >= percent), "plain")
            .when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm"))
    rows = rows.select("doc_id", "text", F.regexp_count("text", F.lit(UNIT)).cast("long").alias("n"), form.alias("form"))
    first, second = draws[0] % (F.col("n") + 1), draws[1] % (F.col("n") + 1)
    low, high = F.least(first, second), F.greatest(first, second)
    pattern = F.concat(F.lit(rf"(?s)\A({UNIT}{{"), low, F.lit(rf"}}+)({UNIT}{{"), high - low, F.lit(r"}+)(.*)\z"))
    order = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order))
    cuts = F.split("output", f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return rows.select("doc_id", "n", "form", output.alias("output")).select(
        "*", F.when(F.col("form") == "psm", cuts[1]).when(F.col("form") == "spm", cuts[2]).alias("prefix"),
        F.when(F.col("form") != "plain", cuts[3]).alias("middle"))
