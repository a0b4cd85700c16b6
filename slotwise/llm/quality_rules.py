"""Quality rules: a table of thresholds compiled into one Spark projection over text statistics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Frequent function words of languages in Latin script.
STOP_WORDS = {
    "cs": "že na je se to jsou jako ale pro byl".split(),
    "da": "og det at er en til på som ikke med".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "en": "the be to of and that have with is was in for on are as by at from this it".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al".split(),
    "fi": "ja on ei se että oli hän mutta kun myös".split(),
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au".split(),
    "hu": "az és hogy nem egy is volt meg csak ez".split(),
    "id": "yang dan di dengan untuk dari ini itu tidak pada".split(),
    "it": "di che il non per un una sono con della".split(),
    "nl": "de het een van en is dat niet op te".split(),
    "pl": "nie się na jest to że do jak ale od".split(),
    "pt": "que não uma os com para do da em mais".split(),
    "ro": "și în nu este cu pe care din la mai".split(),
    "sv": "och att det som är på inte den med för".split(),
    "tr": "bir ve bu için ile çok olarak daha gibi ne".split(),
}


class Rule(NamedTuple):
    """Limits of ``measure / per``; a limit that is null does not apply, nor does the rule if ``per`` is 0."""

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


#: Texts that fail a base rule are too short or repeat themselves.
BASE_RULES = (
    Rule("length", "n_words", at_least=50),
    Rule("repeated_words", "n_repeat_words", "n_words", at_most=0.5),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", at_least=2, at_most=15),
    Rule("symbols", "n_symbols", "n_words", at_most=0.25),
    Rule("exclamations", "n_exclamations", "n_words", at_most=0.3),
    Rule("stop_words", "n_stop_words", "in_latin_script", at_least=2),
    Rule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.5),
)


def _removed(text: Column, characters: str) -> Column:
    """How many of ``characters`` are in ``text``."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def with_text_statistics(docs: DataFrame, text_col: str = "text", stop_words: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with the statistics that rules refer to, all of the whole text.

    ``n_words`` (runs without ASCII white space), ``word_chars`` (characters in them), ``n_symbols``,
    ``n_exclamations``, ``n_stop_words`` (different stop words used), ``n_lines`` (with a word), ``n_dup_lines`` (equal
    to an earlier line) and ``n_repeat_words`` (words inside a run of three that occurs again in the text).  All are 0
    for null, empty and blank texts.  ``in_latin_script`` is 1, or 0 for texts mostly in another script, which no list of
    stop words fits.  Input columns with these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    stops = F.array(*map(F.lit, sorted(stop_words or {w for words in STOP_WORDS.values() for w in words})))
    # Each step is a projection of its own, as what a lambda refers to must be a column that exists already.
    out = docs.withColumns({
        "_words": F.filter(F.split(text, BLANKS), lambda w: w != ""),
        "_lines": F.filter(F.split(text, "\n"), lambda line: F.translate(line, " \t\x0b\x0c\r", "") != ""),
        "n_symbols": _removed(text, SYMBOLS),
        "n_exclamations": _removed(text, "!"),
        "word_chars": F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long"),
    })
    # Letters of other scripts take two bytes or more, most Latin ones take one.
    out = out.withColumn("in_latin_script", (2 * (F.octet_length(text) - F.length(text)) <= F.col("word_chars")).cast("long"))
    out = out.withColumns({
        "_runs": F.transform(
            F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))),
            lambda w, n: F.concat_ws(" ", w, F.get("_words", n + 1), F.get("_words", n + 2)),
        ),
        "n_words": F.size("_words").cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_stop_words": F.size(F.array_intersect(F.transform("_words", F.lower), stops)).cast("long"),
    })
    # Only texts that repeat a run have theirs sorted, which puts equal ones side by side.
    out = out.withColumn(
        "_runs",
        F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), F.array_sort(F.transform("_runs", lambda r, n: F.struct(r.alias("run"), n.alias("at"))))),
    )

    def same(run: Column, n: Column) -> Column:
        return F.coalesce(F.get("_runs", n)["run"] == run["run"], F.lit(False))

    out = out.withColumn("_runs", F.array_sort(F.transform(F.filter("_runs", lambda r, n: same(r, n - 1) | same(r, n + 1)), lambda r: r["at"])))
    covered = F.transform("_runs", lambda at, n: F.least(F.lit(3), F.coalesce(F.get("_runs", n + 1) - at, F.lit(3))))
    out = out.withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0)).cast("long"))
    return out.drop("_words", "_lines", "_runs")


def fails(rules: Sequence[Rule]) -> Column:
    """One expression that is true where a row breaks any of ``rules``."""
    broken = []
    for rule in rules:
        value, per = F.col(rule.measure), F.col(rule.per) if rule.per else F.lit(1)
        # Products instead of quotients keep the comparison exact and a divisor of 0 harmless.
        broken += [value < per * F.lit(rule.at_least)] if rule.at_least is not None else []
        broken += [value > per * F.lit(rule.at_most)] if rule.at_most is not None else []
    return reduce(Column.__or__, broken, F.lit(False))


def with_quality_verdict(docs: DataFrame, rules: Sequence[Rule] = RULES, base: Sequence[Rule] = BASE_RULES, text_col: str = "text") -> DataFrame:
    """``docs`` with their text statistics, ``base_failed`` and ``kept``.

    A text is kept if it breaks neither a base rule nor another one.  Null and empty texts have no words and fail.
    Repeated rows are judged alike and an empty table stays empty.
    """
    out = with_text_statistics(docs, text_col)
    # Spark would move a filter on the verdict below the projections and work out every statistic again for each use.
    # It leaves the filter in place where a column has no fixed value, such as one that looks at the row's number.
    kept = ~fails([*base, *rules]) & (F.monotonically_increasing_id() >= 0)
    return out.withColumns({"base_failed": fails(base), "kept": kept})
