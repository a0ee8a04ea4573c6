"""Periodic runs against a search that tries every period at every place."""

import random


from loomkg.llm.periodic_runs import periodic_runs, run_report


def runs_by_trial(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period):
                if not any(s <= start and start + length <= s + n and period % p == 0 for s, n, p in found):
                    found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed_by_trial(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts():
    draw = random.Random(3)
    texts = []
    for case in range(300):
        letters = "ab" if case % 3 else "abcdefgh"
        words = []
        while len(words) < draw.choice([0, 5, 30, 200]):
            phrase = [draw.choice(letters) for _ in range(draw.choice([1, 2, 3, 5, 8, 17, 40]))]
            words += phrase * draw.choice([1, 1, 3, 4, 5, 9])
            words = words[: len(words) - draw.choice([0, 0, 1, 2])]
        texts.append(words)
    nested = (["x"] * 9 + ["y"]) * 6
    return [*texts, nested, (nested + ["z"]) * 5, ["w"] * 3000]


def test_runs_equal_those_found_by_trial(spark):
    texts = made_up_texts()
    rows = spark.createDataFrame([(i, " \t".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    got = {r.doc_id: r for r in periodic_runs(rows).collect()}
    assert len(got) == len(texts)
    for i, words in enumerate(texts):
        want = runs_by_trial(words)
        assert [tuple(r) for r in got[i].runs] == want, words
        assert got[i].collapsed == collapsed_by_trial(words, want)


def test_odd_rows(spark):
    # A no-break space is part of a word, so the last texts have one word five times.
    rows = spark.createDataFrame(
        [(1, None, 0), (2, " \n", 0), (None, "a " * 6, 0), (3, "a\u00a0b " * 5, 0), (3, "a\u00a0b " * 5, 0)],
        "doc_id int, text string, runs int",
    )
    got = sorted(((r.doc_id or 0, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in run_report(rows).collect()), key=str)
    assert got == [(0, 1, 0, 6, 1, 6000), (1, 0, None, None, None, None), (2, 0, None, None, None, None), (3, 0, None, None, None, None), (3, 0, None, None, None, None)]
    assert run_report(rows.limit(0)).count() == 0


def test_run_with_most_periods_is_named(spark):
    text = "a b c " * 5 + "stop " + "d e " * 7 + "d stop " + "f g " * 7 + "f"
    row = run_report(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 16, 15, 2, 7500)
