"""Quality rules combined by weak supervision.

Each rule looks at one property of a text and votes for "fit", against it, or
abstains. How far each rule can be trusted is estimated from the corpus alone:
expectation-maximisation over the counts of vote patterns gives, for fit and
unfit texts, how often each rule votes which way. The verdict on a document
is its posterior probability of being fit, not a vote of all rules.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkg.llm.text import WHITE_SPACE, computed_once, whole_text, words
from loomkg.session import cut_lineage

AGAINST, ABSTAIN, FOR = 0, 1, 2
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: The rules' bounds are set so that each is wrong about fewer fit texts than this.
FALSE_ALARMS = 0.005

#: Rule name -> (measure per text, bound up to which it votes for, bound above which it votes against).
RULES = {
    "symbols": ("n_symbols / n_words", 0.03, 0.10),
    "repeated_words": ("n_repeat_words / n_words", 0.20, 0.40),
    "repeated_lines": ("n_dup_lines / n_lines", 0.25, 0.50),
    "capitals": ("n_capitals / word_chars", 0.10, 0.30),
    "shouting": ("n_shouts / n_words", 0.05, 0.20),
    "word_length": ("abs(word_chars / n_words - 7)", 3.0, 6.0),
}


def _repeated_words(text_words: Column) -> Column:
    """Words that lie in a 3-word window found at least twice in the array.

    Windows are hashed, sorted together with their places, and those equal to
    a neighbour are repeated; each of them covers three words, fewer where the
    next one begins earlier. This takes n log n steps for n words.
    """
    windows = F.transform(
        F.slice(text_words, 1, F.greatest(F.size(text_words) - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get(text_words, i + 1), F.get(text_words, i + 2)).alias("h"), i.alias("i")),
    )

    def covered(ordered: Column) -> Column:
        again = F.filter(
            ordered, lambda x, i: (F.get(ordered, i + 1)["h"] == x["h"]) | ((i > 0) & (F.get(ordered, F.greatest(i - 1, F.lit(0)))["h"] == x["h"]))
        )
        places = F.array_sort(F.transform(again, lambda x: x["i"]))
        return F.aggregate(
            places,
            F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
            lambda acc, i: F.struct((acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"), i.alias("last")),
            lambda acc: acc["n"],
        )

    # The one-element array evaluates the sorted windows once for all lookups.
    return F.coalesce(F.get(F.transform(F.array(F.sort_array(windows)), covered), F.lit(0)), F.lit(0).cast("long"))


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts that the rules work on, one row per document.

    ``n_words``; ``word_chars``, the characters of all words; ``n_symbols``,
    characters of ``#*$%&|<>``; ``n_lines`` with a word and ``n_dup_lines``
    among them that equal an earlier one; ``n_repeat_words``, words in 3-word
    windows found twice or more; ``n_capitals`` and ``n_shouts`` (``!``).
    """
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))

    def left(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, "")).cast("long")

    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(F.col(text_col)).alias("text"))
    return computed_once(texts, words=words(text), lines=lines).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        left(WHITE_SPACE).alias("word_chars"),
        left(r"[^#*$%&|<>]+").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"),
        left(r"[^\p{Lu}]+").alias("n_capitals"),
        left(r"[^!]+").alias("n_shouts"),
    )


def votes(rules: dict[str, tuple[str, float, float]]) -> list[Column]:
    """One column per rule: for, against or abstaining. A text without words makes every rule abstain."""
    out = []
    for name, (measure, good, bad) in rules.items():
        value = F.when(F.col("n_words") > 0, F.expr(measure))
        vote = F.when(value > bad, AGAINST).when(value <= good, FOR).otherwise(ABSTAIN)
        out.append(vote.alias(name))
    return out


def posterior(model: dict, rules: list[str]) -> Column:
    """Probability that a text is fit, given its votes and the estimated rates."""
    log_odds = F.lit(math.log(model["fit"] / (1 - model["fit"])))
    for name in rules:
        ratio = [math.log(model["rates"][name][1][v] / model["rates"][name][0][v]) for v in (AGAINST, ABSTAIN, FOR)]
        log_odds = log_odds + F.get(F.array(*map(F.lit, ratio)), F.col(name))
    return 1 / (1 + F.exp(-log_odds))


def learn_rates(patterns: DataFrame, rules: list[str], tolerance: float = 1e-4) -> dict:
    """Estimate each rule's vote rates among fit and unfit texts.

    ``patterns`` holds the vote columns and ``n``, how many texts voted so; it
    has at most 3 to the number of rules rows, whatever the corpus. Every
    round is one aggregate over it, and rounds end when the share of fit
    texts settles. Texts are unfit in unlike ways that rarely meet in one text,
    so counts alone could take one of these ways for fit: the rate of votes
    against fit texts is therefore held at or below ``FALSE_ALARMS``.
    """
    model = {"fit": 0.8, "rates": {r: ([0.3, 0.1, 0.6], [FALSE_ALARMS, 0.1, 0.9 - FALSE_ALARMS]) for r in rules}}
    p = posterior
    while True:
        fit = F.col("n") * F.col("p")
        sums = patterns.withColumn("p", p(model, rules)).agg(
            F.sum("n").alias("n"),
            F.sum(fit).alias("fit"),
            *[F.sum(F.when(F.col(r) == v, F.col("n"))).alias(f"{r}_{v}") for r in rules for v in range(3)],
            *[F.sum(F.when(F.col(r) == v, fit)).alias(f"{r}_{v}_fit") for r in rules for v in range(3)],
        ).first()
        total, before = sums["n"] or 0, model["fit"]
        if not total:
            return model
        good = sums["fit"]
        rates = {}
        for r in rules:
            yes = [(sums[f"{r}_{v}_fit"] or 0) + 0.5 for v in range(3)]
            no = [max((sums[f"{r}_{v}"] or 0) - (sums[f"{r}_{v}_fit"] or 0), 0) + 0.5 for v in range(3)]
            yes[AGAINST] = min(yes[AGAINST], FALSE_ALARMS * sum(yes))
            rates[r] = ([x / sum(no) for x in no], [x / sum(yes) for x in yes])
        model = {"fit": (good + 1) / (total + 2), "rates": rates}
        if abs(model["fit"] - before) < tolerance:
            return model


def judge_quality(
    docs: DataFrame, rules: dict[str, tuple[str, float, float]] | None = None, threshold: float = 0.5,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Measures, votes, posterior ``fit`` and the verdict ``kept`` for every document.

    Texts of fewer than 50 words, or with more than half of their words in
    repeated 3-word windows, fail outright (``base_failed``); they take no
    part in the estimate. The rest is kept from ``threshold`` on.

    A null text counts as empty and fails. Equal rows get equal verdicts, each
    its own row; an empty table gives an empty result; other columns are ignored.
    """
    rules = RULES if rules is None else rules
    names = list(rules)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = cut_lineage(
        text_measures(docs, id_col, text_col).select("*", failed.alias("base_failed"), *votes(rules)), "measures"
    )
    patterns = judged.where(~F.col("base_failed")).groupBy(*names).agg(F.count(F.lit(1)).alias("n"))
    model = learn_rates(cut_lineage(patterns.coalesce(1), "vote-patterns"), names)
    return judged.withColumn("fit", posterior(model, names)).withColumn(
        "kept", ~F.col("base_failed") & (F.col("fit") >= threshold)
    )


def keep_fit_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns.

    Each document is written once beside its measures and filtered there, so no text is shuffled.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return judge_quality(rows, id_col="row", text_col="text", **options).where("kept").select("doc_id.*")
