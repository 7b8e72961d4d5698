"""Find licences in texts by ordered signature rules.

Every text passes a keyword filter first. Only texts that hold a keyword are split
into words, and only rules whose keyword they hold are matched. A detection that lies
within a longer one, or covers the same words at a lower priority, is suppressed. All
of it happens inside the row with DataFrame functions, so nothing is shuffled.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripforge.llm.license_rules import PHRASES, Rule, signature_rules

#: Letters and digits of a word: ASCII ones and everything beyond ASCII.
WORD_CHARS = r"0-9A-Za-z\x{80}-\x{10FFFF}"
#: ASCII characters that end a word. Java matches such a small class far faster.
BREAK_CHARS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _word_count(text: Column) -> Column:
    """Words of a text, from the breaks between them."""
    is_break = lambda char: F.regexp_like(char, F.lit(f"[{BREAK_CHARS}]")).cast("long")
    breaks = F.regexp_count(text, F.lit(f"[{BREAK_CHARS}]+"))
    inner = breaks - is_break(F.left(text, F.lit(1))) - is_break(F.right(text, F.lit(1)))
    return F.when(text == "", F.lit(0)).otherwise(inner + 1).cast("long")


def _places(text: Column, pattern: Column) -> Column:
    """Word intervals ``[start, end)`` where a pattern matches whole words.

    ``text`` starts and ends with a space. The pieces between matches tell how many
    words stand before each match.
    """
    whole = F.concat(F.lit("(?<= )(?:"), pattern, F.lit(")(?= )"))
    found = F.regexp_extract_all(text, whole, F.lit(0))
    between = F.split(text, whole)
    spaces = lambda piece: F.length(piece) - F.length(F.replace(piece, F.lit(" "), F.lit("")))
    steps = F.transform(
        found, lambda match, i: F.struct(spaces(F.get(between, i)).alias("gap"), spaces(match).alias("inside"))
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("found"))
    return F.when(F.size(found) == 0, start["found"]).otherwise(F.aggregate(
        steps, start,
        lambda seen, step: F.struct(
            (seen["at"] + step["gap"] + step["inside"]).alias("at"),
            F.concat(seen["found"], F.array(F.struct(
                (seen["at"] + step["gap"] - 1).alias("start"),
                (seen["at"] + step["gap"] + step["inside"]).alias("end"),
            ))).alias("found"),
        ),
        lambda seen: seen["found"],
    ))


def _literal(rules: list[Rule]) -> Column:
    """The rules as one constant array."""
    kind = "array<struct<label:string,keyword:string,pattern:string,priority:int,confidence:double>>"
    return F.from_json(F.lit(json.dumps([rule._asdict() for rule in rules])), kind)


def scan_licenses(documents: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Add ``n_words``, ``phrases`` and ``detections`` to every row.

    Words are runs of digits, letters and characters beyond ASCII; A-Z count as a-z.
    ``phrases`` lists every place of a base phrase and ``detections`` what is left of
    the rules' findings after suppression, both as structs of label, start, end
    (words from 0, end exclusive), priority and confidence. NULL and empty texts have
    0 words and empty lists. Columns of these names are replaced, others are kept.
    """
    rules = signature_rules() if rules is None else rules
    base = [Rule(label, phrase.split()[0], phrase, -1, 1.0) for phrase, label in PHRASES.items()]
    keywords = sorted({rule.keyword for rule in [*rules, *base]})
    listed = "|".join(keywords)
    text = F.coalesce(F.col("text"), F.lit(""))
    holds = F.regexp_like(text, F.lit(rf"(?i)(?<![{WORD_CHARS}])(?:{listed})(?![{WORD_CHARS}])"))
    spaced = F.concat(
        F.lit(" "),
        F.trim(F.translate(F.regexp_replace(text, f"[{BREAK_CHARS}]+", " "), UPPER, LOWER)),
        F.lit(" "),
    )
    kind = "array<struct<label:string,start:int,end:int,priority:int,confidence:double>>"

    def found_by(known: list[Rule]) -> Column:
        ready = F.filter(_literal(known), lambda rule: F.array_contains(F.col("_held"), rule["keyword"]))
        return F.flatten(F.transform(ready, lambda rule: F.transform(
            _places(F.col("_spaced"), rule["pattern"]),
            lambda place: F.struct(
                rule["label"].alias("label"), place["start"].alias("start"), place["end"].alias("end"),
                rule["priority"].alias("priority"), rule["confidence"].alias("confidence")),
        )))

    def suppressed(one: Column) -> Column:
        length = lambda x: x["end"] - x["start"]
        return F.exists(F.col("_all"), lambda other: (
            (other["start"] <= one["start"]) & (other["end"] >= one["end"])
            & ((length(other) > length(one)) | (other["priority"] < one["priority"]))))

    nothing = F.array().cast(kind)
    return (
        documents.withColumn("n_words", _word_count(text))
        .withColumn("_spaced", F.when(holds, spaced))
        .withColumn("_held", F.when(F.col("_spaced").isNotNull(), F.array_distinct(
            F.regexp_extract_all("_spaced", F.lit(f"(?<= )(?:{listed})(?= )"), F.lit(0)))))
        .withColumn("phrases", F.coalesce(
            F.when(F.col("_held").isNotNull(), found_by(base).cast(kind)), nothing))
        .withColumn("_all", F.when(F.col("_held").isNotNull(), found_by(rules).cast(kind)))
        .withColumn("detections", F.coalesce(
            F.filter(F.col("_all"), lambda one: ~suppressed(one)), nothing))
        .drop("_spaced", "_held", "_all")
    )
