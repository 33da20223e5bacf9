"""Document quality by a learned, ordered list of threshold rules.

Text statistics come from Spark functions alone.  Sequential covering learns
the rules from labelled statistics: a rule grows one threshold at a time while
it gets purer, is pruned on rows that it didn't grow on, and takes the rows it
covers out of the search for the next.  The list becomes one Spark conditional
expression.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 20_000        # labelled documents that the rules are learned from, at most
LEAST_WORDS = 50       # shorter documents fail the base rules
MOST_REPEATED = 50     # so do those with more than this percentage of repeated words
RULES = 12             # rules in a list, at most
CONDITIONS = 3         # thresholds in a rule, at most
PURITY = 0.9           # smoothed share of bad documents that a rule must reach

_BLANKS = " \t\n\x0b\f\r"
FEATURES = {
    "symbols_per_word": lambda: F.col("n_symbols") / F.col("n_words"),
    "marks_per_word": lambda: F.col("n_marks") / F.col("n_words"),
    "capitals_per_letter": lambda: F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
    "chars_per_word": lambda: F.col("word_chars") / F.col("n_words"),
    "repeated_word_share": lambda: F.col("n_repeat_words") / F.col("n_words"),
    "duplicate_lines_per_word": lambda: F.col("n_dup_lines") / F.col("n_words"),
}
Condition = tuple[str, str, float]  # feature, ">" or "<=", threshold


def _removed(text: Column, letters: str) -> Column:
    """How many characters of ``letters`` a text has."""
    return (F.length(text) - F.length(F.translate(text, letters, ""))).cast("long")


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value found once, however often and wherever it is used.

    The optimizer may copy a column's expression into lambdas, which would
    then find it anew for every element; a lambda variable can't be copied.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words that stand in some window of three words found twice or more."""
    windows = F.transform(F.slice(words, 3, F.greatest(F.size(words), F.lit(1))), lambda third, i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), third).alias("hash"), i.alias("at")))

    def starts(windows: Column) -> Column:  # sorted by hash, so repeated ones are neighbours
        repeated = F.filter(windows, lambda w, i: (w["hash"] == F.get(windows, i - 1)["hash"])
                            | (w["hash"] == F.get(windows, i + 1)["hash"]))
        return F.sort_array(F.transform(repeated, lambda w: w["at"]))

    return F.aggregate(
        _named(F.sort_array(windows), starts), F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda done, at: F.struct((done["words"] + at + 3 - F.greatest(done["end"], at)).alias("words"),
                                  (at + 3).alias("end")),
        lambda done: done["words"].cast("long"))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and two more counts.

    A null text counts as empty.  Existing columns of these names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    counts = _named(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), _repeated_words(w).alias("repeated")))
    return docs.withColumns({
        "counts_": counts,
        "word_chars": F.length(F.translate(text, _BLANKS, "")).cast("long"),
        "n_symbols": _removed(text, "#*$%&|<>"),
        "n_marks": _removed(text, "!?"),
        "n_capitals": _removed(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "n_dup_lines": _named(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")),
    }).withColumns({"n_words": F.col("counts_.n"), "n_repeat_words": F.col("counts_.repeated")}).drop("counts_")


def base_failed() -> Column:
    """Whether a document is too short or repeats itself too much."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def _holds(condition: Condition) -> Column:
    feature, side, threshold = condition
    value = FEATURES[feature]()
    return value > threshold if side == ">" else value <= threshold


def verdict(rules: list[list[Condition]]) -> Column:
    """False for the first rule that fits, true without one."""
    kept = F.lit(True)
    for rule in reversed(rules):
        kept = F.when(reduce(Column.__and__, map(_holds, rule)), False).otherwise(kept)
    return kept


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> list[list[Condition]]:
    """Rules that tell bad documents (quality 0) among those that pass the base rules.

    Uses at most ``sample`` labelled documents, chosen by a hash of their id.
    Without bad ones the list is empty.
    """
    known = (labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality_"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    counted = text_statistics(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"))
    rows = counted.drop("text").persist()
    features = rows.where(~base_failed()).select("quality_", (F.xxhash64("doc_id") % 3 == 0).alias("pruning"),
                                                 *(f().alias(name) for name, f in FEATURES.items()))
    # Thresholds: where good documents end, and the spread of the bad ones.
    shares = F.array(*map(F.lit, (0.002, 0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 0.98, 0.998)))
    spread = features.groupBy("quality_").agg(*(F.percentile_approx(n, shares, 1000).alias(n) for n in FEATURES)).collect()
    cuts = {}
    for name in FEATURES:
        ends = sorted({v for row in spread for v in row[name]})
        cuts[name] = sorted({*ends, *((a + b) / 2 for a, b in zip(ends, ends[1:]))})
    # Rows between the same thresholds are alike to every rule: count them together.
    places = [reduce(lambda a, b: a + b, [(F.col(n) > c).cast("int") for c in cuts[n]], F.lit(0)).alias(n)
              for n in FEATURES]
    cells = features.select("quality_", "pruning", *places).groupBy("quality_", "pruning", *FEATURES).count().collect()
    rows.unpersist()
    return _cover([r.asDict() for r in cells], cuts)


def _cover(cells: list[dict], cuts: dict[str, list[float]]) -> list[list[Condition]]:
    """Sequential covering over counted cells; a cell holds how many cuts each feature passes."""
    tests = [(n, side, k) for n in cuts for side in (">", "<=") for k in range(len(cuts[n]))]
    fits = lambda cell, test: (cell[test[0]] > test[2]) == (test[1] == ">")

    def purity(rows: list[dict]) -> tuple[float, int]:
        bad = sum(c["count"] for c in rows if not c["quality_"])
        return (bad + 0.1) / (sum(c["count"] for c in rows) + 1), bad

    rules = []
    while len(rules) < RULES:
        rule, grown = [], [c for c in cells if not c["pruning"]]
        while len(rule) < CONDITIONS:
            share, _ = purity(grown)
            gains = {}
            for test in tests:
                own_share, bad = purity([c for c in grown if fits(c, test)])
                gains[test] = round(bad * (own_share - share), 9)
            top = max(gains.values(), default=0)
            if top <= 0:
                break
            # Equally good thresholds lie between good and bad documents: take the middle one.
            tied = [t for t in tests if gains[t] == top]
            tied = [t for t in tied if t[:2] == tied[0][:2]]
            best = tied[len(tied) // 2]
            rule.append(best)
            grown = [c for c in grown if fits(c, best)]
        spare = [c for c in cells if c["pruning"]]
        covered = lambda tests, rows: [c for c in rows if all(fits(c, t) for t in tests)]
        for test in rule[::-1]:
            fewer = [t for t in rule if t != test]
            if fewer and purity(covered(fewer, spare))[0] >= purity(covered(rule, spare))[0]:
                rule = fewer
        share, bad = purity(covered(rule, cells)) if rule else (0, 0)
        if share < PURITY or bad < 5:
            break
        rules.append([(n, side, cuts[n][k]) for n, side, k in rule])
        cells = [c for c in cells if not all(fits(c, t) for t in rule)]
    return rules
