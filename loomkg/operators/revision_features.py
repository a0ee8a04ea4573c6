"""Further features of revisions: scripts and symbols of the comment's tail, what
the comment says and links to, what the item's body holds and how that changed.

Bodies can be long, so each row is reduced to numbers before rows are compared,
joined or shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkg.functions import comments as CM

#: Character classes beside those of ``comments.CHAR_CLASSES`` (Java regular expressions).
MORE_CLASSES = {
    "alphanumeric": r"\p{Alnum}",
    "ascii": r"\p{ASCII}",
    "bracket": r"[(){}\[\]]",
    "bengali": r"\p{IsBengali}",
    "brahmi": r"\p{IsBrahmi}",
    "malayalam": r"\p{IsMalayalam}",
    "tamil": r"\p{IsTamil}",
    "telugu": r"\p{IsTelugu}",
    "symbol": r"[#$%&@+\-_*/]",
    "alphabetic": r"\p{Alpha}",
    "visible": r"\p{Graph}",
    "printable": r"\p{Print}",
    "blank": r"\p{Blank}",
    "control": r"\p{Cntrl}",
    "hex": r"\p{XDigit}",
}

#: Languages written in Latin letters, by code.
LATIN_LANGUAGES = "af ca cs cy da de en es et eu fi fr ga gl hr hu id is it la lb lt lv ms nl nn no pl pt ro sk sl sq sv sw tr vi".split()

#: What a body is searched for; each match counts.
BODY_PATTERNS = {
    "qualifiers": r'"qualifiers":',
    "qualifier_orders": r'"qualifiers-order":',
    "badges": r'"badges":\["',
    "statements": r'"type":"statement"',
    "item_links": r'"Q\d+"',
    "urls": r"https?://",
}

CHANGING = ["size", "labels", "descriptions", "aliases", "claims", "sitelinks", "references", *BODY_PATTERNS]


def tail_classes(revs: DataFrame) -> DataFrame:
    """``rev_id`` and the share of the tail's characters in each further class, 0 without a tail."""
    rows = revs.select("rev_id", CM.feature_tail("comment").alias("tail"))
    length = F.char_length("tail")
    shares = [F.when(length > 0, F.round(F.regexp_count("tail", F.lit(rx)) / length, 4)).otherwise(0.0).alias(name) for name, rx in MORE_CLASSES.items()]
    return rows.select("rev_id", *shares)


def comment_content(revs: DataFrame) -> DataFrame:
    """``rev_id`` and what its comment is about: kind of edit, links, values and language."""
    comment = F.coalesce("comment", F.lit(""))
    tail = F.coalesce(CM.tail("comment"), F.lit(""))
    said = F.lower(comment)
    kind = CM.action_class("comment")
    language = F.coalesce(CM.comment_lang("comment"), F.lit(""))
    literal = F.regexp_extract(tail, r"\]\]: (?!\[\[)(.*)$", 1)
    number = lambda text, pattern: F.coalesce(F.regexp_extract(text, pattern, 1).try_cast("bigint"), F.lit(0))
    flags: dict[str, Column] = {
        "is_rollback": kind == "rollback",
        "is_undo": kind == "undo",
        "is_restore": kind == "restore",
        "is_page_creation": kind == "page_creation",
        "sets_protection": said.startswith("protected"),
        "changes_protection": said.startswith("changed protection"),
        "removes_protection": said.startswith("removed protection"),
        "has_structured_part": comment.contains("/*"),
        "has_hash": comment.contains("#"),
        "links_contributions": comment.contains("[[Special:Contributions"),
        "mentions_sport": comment.contains("[[Property:P641]]"),
        "mentions_football": comment.contains("[[Q41466]]"),
        "latin_language": F.substring_index(language, "-", 1).isin(LATIN_LANGUAGES),
        "regional_language": language.contains("-"),
        "bot_name": F.coalesce(F.lower("contributor_name").rlike(r"bot\d*$"), F.lit(False)),
        "ipv6": F.coalesce(F.col("contributor_ip").contains(":"), F.lit(False)),
    }
    return revs.select(
        "rev_id",
        *(F.coalesce(flag, F.lit(False)).alias(name) for name, flag in flags.items()),
        F.char_length(comment).alias("comment_length"),
        number(comment, r"/\*[^:*]*:(\d+)").alias("parameter"),
        number(tail, r"\[\[Property:P(\d+)\]\]").alias("property_number"),
        number(tail, r"\]\]: \[\[Q(\d+)").alias("linked_item"),
        F.char_length(literal).alias("literal_length"),
        number(comment, r"(?i)restored revision (\d+)").alias("restored_revision"),
    )


def listed_words(revs: DataFrame, lists: DataFrame) -> DataFrame:
    """``rev_id, list, share, whole``: how many of the tail's words are on a list, and whether the tail is one entry.

    ``lists`` has ``list, word``: names of languages, bad words, first names and so
    on. Case doesn't matter. Revisions without such a word have no row.
    """
    entries = lists.select("list", F.lower("word").alias("word")).distinct()
    tails = revs.select("rev_id", F.lower(CM.feature_tail("comment")).alias("tail"))
    said = tails.select("rev_id", F.size(CM.words("tail")).alias("n"), F.explode(CM.words("tail")).alias("word"))
    shares = said.join(entries, "word").groupBy("rev_id", "list").agg((F.count(F.lit(1)) / F.first("n")).alias("share"))
    whole = tails.select("rev_id", F.col("tail").alias("word")).join(entries, "word").select("rev_id", "list", F.lit(True).alias("whole"))
    both = shares.join(whole, ["rev_id", "list"], "full")
    return both.select("rev_id", "list", F.coalesce("share", F.lit(0.0)).alias("share"), F.coalesce("whole", F.lit(False)).alias("whole"))


def body_measures(revs: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per revision: ``counts`` of its body, its size and how often it has each of ``BODY_PATTERNS``."""
    found = [F.regexp_count("body", F.lit(rx)).alias(name) for name, rx in BODY_PATTERNS.items()]
    sizes = revs.select("rev_id", F.char_length("body").alias("size"), *found).dropDuplicates(["rev_id"])
    return sizes.join(counts.dropDuplicates(["rev_id"]), "rev_id")


def body_changes(revs: DataFrame, measures: DataFrame) -> DataFrame:
    """``rev_id`` and for each measure the change since the parent as a share: (new - old) / (new + 1), 0 without a parent."""
    parents = measures.select(F.col("rev_id").alias("parent_id"), *(F.col(c).alias(f"old_{c}") for c in CHANGING))
    pairs = revs.select("rev_id", "parent_id").join(measures.select("rev_id", *CHANGING), "rev_id").join(parents, "parent_id", "left")
    change = lambda c: F.coalesce((F.col(c) - F.col(f"old_{c}")) / (F.col(c) + 1), F.lit(0.0)).alias(f"{c}_change")
    return pairs.select("rev_id", *map(change, CHANGING))


def without_gaps(features: DataFrame, text: list[str], key: str = "rev_id") -> DataFrame:
    """Fill missing numbers with the mean of their column (0 if it is empty) and missing texts with ``NA``."""
    numbers = [c for c in features.columns if c not in (key, *text)]
    means = features.agg(*(F.avg(c).alias(c) for c in numbers)).first()
    return features.fillna({c: means[c] or 0.0 for c in numbers} | dict.fromkeys(text, "NA"))
