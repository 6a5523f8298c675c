"""Line-first quality cleaning with SQL functions alone.

Each line is judged on its own: lines that are symbol noise, menus, shouting or
boilerplate go, and so do short ones without an end of sentence.  A document that
loses too much of its text with them is rejected.  Documents under fifty words or
made mostly of repeated three-word runs are rejected before that.

Everything is computed inside the row, so the job needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
SYMBOL = r"[#*$%&|<>]"

LEAST_WORDS = 50
#: More than this percentage of words in repeated runs rejects a document.
MOST_REPEATED = 50
#: A document must keep this share of its words when failed lines are removed.
LEAST_KEPT = 0.5

#: A line of up to so many words needs the end of a sentence in it.
SHORT_LINE_WORDS = 6
SENTENCE_END = r"[.!?…。！？:;]"
#: Page furniture, in lower case, looked for in lines of up to BOILERPLATE_WORDS.  Words such as
#: cookie or copyright are topics too, so each form also has what tells a notice from a sentence
#: about it: its place in the line, the reader addressed, or a year.
BOILERPLATE = "|".join([
    r"^\W*all rights reserved\b|\ball rights reserved\W*$",
    r"\bcopyright\W+(c\W+)?(19|20)\d\d\b|©\s*(19|20)\d\d\b",
    r"^\W*licen[sc]ed under\b|\bthis \w+ is licen[sc]ed under\b",
    r"^\W*we use cookies\b|\b(this|our) (web)?(site|page) uses cookies\b|^\W*(accept|allow|manage|reject)( all)? cookies\b",
    r"\byou (accept|agree to|consent to)\b.*\b(cookies|privacy policy|terms of (use|service))\b",
    r"\b(see|read|view|review) our (privacy policy|cookie policy|terms of (use|service))\b",
    r"\b(privacy policy|terms of (use|service)) appl(y|ies)\b",
    r"\b(please|must|need to) (enable|activate|turn on) javascript\b|\bjavascript is disabled\b|\b(site|page|app) requires javascript\b",
    r"^\W*(please )?click here\b|\bclick here (to|for)\b",
    r"^\W*(please )?(sign|log) in\W*$|\b(sign|log|logged) in (to (comment|continue|post|reply|view)|or (register|sign up))\b",
    r"^\W*subscribe\W*$|\bsubscribe (now|today|to our)\b|\b(subscribe to|sign up for) (our|the|this) (\w+ )?newsletter\b",
    r"\blorem ipsum dolor\b",
])
#: Entries of a page's menu; two of them in a line without the end of a sentence make it one.
MENU_ENTRY = r"\b(sign in|log in|subscribe|newsletter|(privacy|cookie) policy|terms of (use|service)|(about|contact) us)\b"
BOILERPLATE_WORDS = 30

_RUN = 3


def words(text: Column) -> Column:
    """Words of a text in order; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACE}]+"), "")


def line_fails(line: Column, n_words: Column) -> Column:
    """Whether a line with words is noise, a menu, shouting, a fragment or boilerplate."""
    return (n_words > 0) & (
        (F.regexp_count(line, F.lit(SYMBOL)) > n_words / 2)
        | (F.regexp_count(line, F.lit(r"[|»·•]")) > n_words / 4)
        | (F.regexp_count(line, F.lit(r"[!?]{2,}")) > n_words / 4)
        | ((n_words <= SHORT_LINE_WORDS) & ~line.rlike(SENTENCE_END))
        | ((n_words <= BOILERPLATE_WORDS) & F.lower(line).rlike(BOILERPLATE))
        | ((n_words <= BOILERPLATE_WORDS) & ~line.rlike(SENTENCE_END) & F.lower(line).rlike(f"{MENU_ENTRY}.*{MENU_ENTRY}"))
    )


def _covered(total: Column, place: Column) -> Column:
    """Add the words that a run at ``place`` covers beyond those of the run before it."""
    return F.struct(
        (total["words"] + F.least(F.lit(_RUN), place - total["last"])).alias("words"), place.alias("last")
    )


def clean_lines(docs: DataFrame, text_col: str = "text", keep: "list[str | Column] | None" = None) -> DataFrame:
    """The ``keep`` columns (default: doc_id) of every row with its measures, verdict and cleaned text.

    Adds n_words, word_chars, n_symbols, n_dup_lines (lines with a word that equal
    an earlier one), n_repeat_words (words in three-word runs that occur twice or
    more), base_failed, kept and clean_text.  A null text counts as empty and is
    rejected for having too few words; lines without a word always stay.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct(*(keep or ["doc_id"])).alias("row"), text.alias("text"), words(text).alias("words"))

    runs = F.when(F.size("words") >= _RUN, F.sequence(F.lit(0), F.size("words") - _RUN)).otherwise(
        F.array().cast("array<int>")
    )
    hashed = F.transform(runs, lambda i: F.xxhash64(*[F.get("words", i + step) for step in range(_RUN)]))
    rows = rows.select(
        "row",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        hashed.alias("runs"),
        F.transform(F.split("text", "\n"), lambda line: F.struct(line.alias("line"), F.size(words(line)).alias("n"))).alias("lines"),
    )

    # Sorting by hash puts equal runs side by side; texts without any are spared the sort.
    places = F.sort_array(F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("place"))))
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    filled = F.transform(F.filter("lines", lambda line: line["n"] > 0), lambda line: line["line"])
    rows = rows.withColumns({
        "places": F.when(repeats, places),
        "filled": filled,
        "passed": F.filter("lines", lambda line: ~line_fails(line["line"], line["n"])),
    })
    repeated = F.filter(
        "places",
        lambda at, i: (at["run"] == F.get("places", i - 1)["run"]) | (at["run"] == F.get("places", i + 1)["run"]),
    )
    start = F.struct(F.lit(0).alias("words"), F.lit(-_RUN).alias("last"))
    covered = F.aggregate(F.sort_array(F.transform(repeated, lambda at: at["place"])), start, _covered)["words"]

    passed_words = F.aggregate("passed", F.lit(0), lambda total, line: total + line["n"])
    measures = F.struct(
        "n_words",
        "word_chars",
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("filled") - F.size(F.array_distinct("filled"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        passed_words.alias("passed_words"),
        F.array_join(F.transform("passed", lambda line: line["line"]), "\n").alias("clean_text"),
    )
    # A caller's filter on the verdict must not be pushed below this point: it
    # would carry copies of the arrays above into the functions that index them.
    rows = rows.select("row", F.inline(F.array(measures)))
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return rows.select(
        "row.*", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (F.col("passed_words") >= LEAST_KEPT * F.col("n_words"))).alias("kept"),
        "clean_text",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return clean_lines(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("clean_text")
