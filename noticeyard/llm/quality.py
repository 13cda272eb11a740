"""Quality rules: a table of thresholds compiled into one native projection.

Words are runs of characters other than blank, tab and line breaks.  A null
text has no words and is rejected, as is every text of fewer than 50 words.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLANK = " \t\n\u000b\u000c\r"
#: Frequent function words of English, French, German and Spanish, and the codes of these languages.
STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")
STOP_WORDS = (
    "the of and to in is that for it as was with be by on not or are this from at an have "
    "le la les de des du et un une que qui dans est pour pas sur en au ce il "
    "der die das und ist von zu den mit sich des auf für nicht ein eine dem im als auch "
    "el los las que y por con para una su del se no al lo como").split()


@dataclass(frozen=True)
class Rule:
    """Passes when ``measure`` (a SQL expression over the counts) lies within the bounds."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None

    def passes(self) -> Column:
        value = F.expr(self.measure)
        ok = F.lit(True)
        if self.least is not None:
            ok = ok & (value >= self.least)
        if self.most is not None:
            ok = ok & (value <= self.most)
        return F.coalesce(ok, F.lit(False))


BASE_RULES = (
    Rule("enough_words", "n_words", least=50),
    Rule("repeated_words", "100 * n_repeat_words - 50 * n_words", most=0),
)
RULES = BASE_RULES + (
    Rule("word_length", "try_divide(word_chars, n_words)", least=2, most=16),
    Rule("symbols", "try_divide(n_symbols, n_words)", most=0.25),
    Rule("stop_words", "if(knows_stop_words, try_divide(n_stop_words, n_words), 1)", least=0.02),
    Rule("repeated_lines", "try_divide(dup_line_chars, line_chars)", most=0.3),
)


def _covered(hashes: Column) -> Column:
    """How many words lie in a window whose hash occurs twice or more.

    Sorted by hash, repeated windows stand side by side; their positions,
    sorted again, each cover the words up to the next one, at most three.
    """
    def repeated(ordered: Column) -> Column:
        both = F.zip_with(
            ordered, F.slice(ordered, F.lit(2), F.size(ordered)),
            lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))
        return F.array_sort(F.array_distinct(F.flatten(both)))

    def width(at: Column) -> Column:
        return F.aggregate(F.zip_with(at, F.slice(at, F.lit(2), F.size(at)),
                                      lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3))),
                           F.lit(0), lambda s, x: s + x)

    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    positions = F.transform(F.array(placed), repeated)
    return F.element_at(F.transform(positions, width), 1)


def measure_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the counts that rules use: words, their characters, symbols, stop words, lines and repetitions.

    ``knows_stop_words`` is false where a column ``lang`` names a language without a list of them.
    """
    known = F.coalesce(F.col("lang").isin(*STOP_WORD_LANGUAGES), F.lit(True)) if "lang" in docs.columns else F.lit(True)
    whole = F.coalesce(F.col(text), F.lit(""))
    with_words = docs.withColumn(
        "__words", F.regexp_extract_all(whole, F.lit(r"[^ \t\n\x0B\f\r]++"), F.lit(0))).withColumn(
        "__lines", F.filter(F.split(whole, "\n", -1), lambda x: F.btrim(x, F.lit(_BLANK)) != ""))
    hashes = F.transform("__words", lambda w: F.xxhash64(w))
    windows = F.transform(F.array(hashes), lambda h: F.slice(
        F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2))), F.lit(1), F.size(h) - 2))
    counted = with_words.withColumn("n_words", F.size("__words").cast("long")).withColumn(
        "__windows", F.when(F.col("n_words") >= 3, F.element_at(windows, 1)).otherwise(
            F.array().cast("array<bigint>")))
    return counted.select(
        *docs.columns, "n_words",
        F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("__windows")) == F.size("__windows"), 0).otherwise(
            _covered(F.col("__windows"))).cast("long").alias("n_repeat_words"),
        F.size("__lines").cast("long").alias("n_lines"),
        F.length(F.array_join("__lines", "")).cast("long").alias("line_chars"),
        (F.length(F.array_join("__lines", "")) - F.length(F.array_join(F.array_distinct("__lines"), ""))).cast("long")
        .alias("dup_line_chars"),
        (F.col("n_words") - F.size(F.filter("__words", lambda w: ~w.isin(*sorted(set(STOP_WORDS)))))).cast("long")
        .alias("n_stop_words"), known.alias("knows_stop_words"))


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: its counts, whether a base rule failed, the failed rules' names, and the verdict."""
    counts = measure_text(docs.select("doc_id", "text", *({"lang"} & set(docs.columns))))
    failed = F.filter(F.array(*(F.when(~rule.passes(), F.lit(rule.name)) for rule in rules)), lambda x: x.isNotNull())
    base = [rule.name for rule in BASE_RULES]
    return counts.withColumn("failed_rules", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.arrays_overlap("failed_rules", F.array(*map(F.lit, base))).alias("base_failed"),
        (F.size("failed_rules") == 0).alias("kept"), "n_lines", "n_stop_words", "failed_rules")


def keep_good_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass every rule, with their own columns."""
    held = docs.select(F.struct("*").alias("__row"), "text", *({"lang"} & set(docs.columns)))
    passed = F.lit(True)
    for rule in rules:
        passed = passed & rule.passes()
    return measure_text(held).filter(passed).select("__row.*")
