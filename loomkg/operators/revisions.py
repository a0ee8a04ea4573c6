"""Revision-history operators: de-duplication, parent joins, activity and
text/JSON features of wiki item revisions.

Bodies (item JSON, growing along an item's history) are the widest column;
they are reduced to small feature columns *before* any join, so the
parent self-join and the lookups only shuffle narrow rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkg.functions import comments as CM


def distinct_revisions(revisions: DataFrame) -> DataFrame:
    """One row per rev_id; records sharing a rev_id are copies."""
    return revisions.dropDuplicates(["rev_id"])


def _keys(json_text) -> F.Column:
    """Number of keys of a JSON object; 0 for '[]' (an empty map) or absent."""
    return F.coalesce(F.size(F.json_object_keys(json_text)), F.lit(0))


_BODY_SCHEMA = (
    "labels STRING, descriptions STRING, aliases STRING, claims STRING, sitelinks STRING, redirect STRING"
)


def body_counts(revisions: DataFrame) -> DataFrame:
    """Counts drawn from each revision's item JSON (one parse of the body)."""
    body = F.col("body")
    parsed = F.from_json(body, _BODY_SCHEMA)
    is_obj = F.json_object_keys(body).isNotNull()
    aliases = F.from_json(F.col("_b.aliases"), "map<string, array<string>>")
    claims = F.from_json(F.col("_b.claims"), "map<string, array<struct<references: array<string>>>>")
    is_redirect = F.coalesce(is_obj & F.col("_b.redirect").isNotNull(), F.lit(False))
    ok = is_obj & ~is_redirect

    def cnt(expr):
        return F.when(ok, expr).cast("int")

    return revisions.withColumn("_b", parsed).select(
        "rev_id",
        cnt(_keys(F.col("_b.labels"))).alias("labels"),
        cnt(_keys(F.col("_b.descriptions"))).alias("descriptions"),
        cnt(F.coalesce(F.aggregate(F.map_values(aliases), F.lit(0), lambda a, x: a + F.size(x)), F.lit(0))).alias("aliases"),
        cnt(F.coalesce(F.aggregate(F.map_values(claims), F.lit(0), lambda a, x: a + F.size(x)), F.lit(0))).alias("claims"),
        cnt(_keys(F.col("_b.claims"))).alias("properties"),
        cnt(_keys(F.col("_b.sitelinks"))).alias("sitelinks"),
        cnt(
            F.coalesce(
                F.aggregate(
                    F.map_values(claims),
                    F.lit(0),
                    lambda a, stmts: a
                    + F.aggregate(stmts, F.lit(0), lambda b, st: b + F.coalesce(F.size(st["references"]), F.lit(0))),
                ),
                F.lit(0),
            )
        ).alias("references"),
        is_redirect.alias("is_redirect"),
        F.regexp_extract("item_id", r"(\d+)", 1).cast("bigint").alias("item_number"),
    )


def epoch_millis(col: str) -> F.Column:
    """Whole milliseconds since 1970 of a timestamp with or without time zone,
    read as UTC wall clock (no session time zone involved)."""
    micros = F.timestamp_diff("MICROSECOND", F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)), F.col(col))
    return F.floor(micros / 1000).cast("bigint")


def with_parent(revs: DataFrame, cols: list[str], prefix: str = "parent_") -> DataFrame:
    """Left self-join on parent_id = rev_id, bringing ``cols`` of the parent.

    rev_id is unique on the parent side, so the join has no hot keys.
    """
    parent = revs.select(F.col("rev_id").alias("_pid"), *[F.col(c).alias(prefix + c) for c in cols])
    return revs.join(parent, revs["parent_id"] == parent["_pid"], "left").withColumn(
        "_has_parent", F.col("_pid").isNotNull()
    ).drop("_pid")


def comment_fields(revs: DataFrame) -> DataFrame:
    c = F.col("comment")
    t = CM.tail(c)
    return revs.select(
        "rev_id",
        CM.action_class(c).alias("action_class"),
        CM.action(c).alias("action"),
        CM.subaction(c).alias("subaction"),
        CM.comment_lang(c).alias("lang"),
        t.alias("tail"),
        CM.property_ref(t).alias("property_id"),
        CM.item_ref(t).alias("item_ref"),
        F.when(CM.action_class(c).isin("rollback", "undo", "restore"), CM.reverted_user(c)).alias("reverted_user"),
        CM.undone_revision(c).alias("undone_rev"),
    )


def character_features(revs: DataFrame) -> DataFrame:
    t = CM.feature_tail("comment")
    return revs.select("rev_id", t.alias("_t")).select(
        "rev_id",
        F.coalesce(F.char_length("_t"), F.lit(0)).cast("int").alias("tail_length"),
        *CM.char_ratios("_t"),
        CM.longest_run("_t").alias("longest_run"),
    )


def word_features(revs: DataFrame) -> DataFrame:
    t = CM.feature_tail("comment")
    w = revs.select(
        "rev_id",
        "parent_id",
        CM.words(t).alias("_w"),
        F.coalesce(t.rlike(r"(?i)^https?://") & ~t.rlike(r"\p{IsWhite_Space}"), F.lit(False)).alias("_url"),
    )
    n = F.size("_w")
    has_letter = r"\p{L}"
    lower_w = F.size(F.filter("_w", lambda x: x.rlike(has_letter) & ~x.rlike(r"[\p{L}&&[^\p{Ll}]]")))
    upper_w = F.size(F.filter("_w", lambda x: x.rlike(has_letter) & ~x.rlike(r"[\p{L}&&[^\p{Lu}]]")))
    parent = w.select(F.col("rev_id").alias("_pid"), F.array_distinct(F.transform("_w", F.lower)).alias("_pw"))
    j = w.join(parent, w["parent_id"] == parent["_pid"], "left")
    return j.select(
        "rev_id",
        n.cast("int").alias("words"),
        F.when(n > 0, F.round(lower_w / n, 4)).alias("lower_words"),
        F.when(n > 0, F.round(upper_w / n, 4)).alias("upper_words"),
        F.coalesce(F.array_max(F.transform("_w", F.char_length)), F.lit(0)).cast("int").alias("longest_word"),
        F.col("_url").alias("is_url"),
        F.when(
            F.col("_pid").isNotNull(),
            F.size(F.filter("_w", lambda x: F.array_contains(F.col("_pw"), F.lower(x)))),
        ).cast("int").alias("shared_with_parent"),
    )


STATEMENT_ACTIONS = ["wbcreateclaim", "wbsetclaim", "wbremoveclaims", "wbsetreference"]
TEXT_ACTIONS = ["wbsetlabel", "wbsetdescription", "wbsetaliases"]


def change_features(revs: DataFrame, bodies: DataFrame | None = None) -> DataFrame:
    """How each revision changes its item. ``bodies`` may bring the size and the
    counts of each body; they are taken from ``revs`` otherwise."""
    if bodies is None:
        bodies = body_counts(revs).join(revs.select("rev_id", F.char_length("body").alias("size")), "rev_id")
    narrow = revs.select(
        "rev_id", "parent_id", "ts", "contributor_id", "contributor_ip", CM.action("comment").alias("action")
    ).join(bodies.select("rev_id", "size", "labels", "claims", "sitelinks"), "rev_id")
    j = with_parent(narrow, ["ts", "contributor_id", "contributor_ip", "size", "labels", "claims", "sitelinks"])
    hp = F.col("_has_parent")
    act = F.coalesce(F.col("action"), F.lit(""))
    ctype = F.lit("MISC")
    for a in reversed(TEXT_ACTIONS):
        ctype = F.when(act.startswith(a), "TEXT").otherwise(ctype)
    ctype = F.when(act.startswith("wbsetsitelink"), "SITELINK").otherwise(ctype)
    for a in reversed(STATEMENT_ACTIONS):
        ctype = F.when(act.startswith(a), "STATEMENT").otherwise(ctype)
    return j.select(
        "rev_id",
        F.when(hp, F.col("size") - F.col("parent_size")).cast("bigint").alias("size_delta"),
        F.when(hp, epoch_millis("ts") - epoch_millis("parent_ts")).alias("ms_since_parent"),
        F.when(
            hp,
            F.col("contributor_id").eqNullSafe(F.col("parent_contributor_id"))
            & F.col("contributor_ip").eqNullSafe(F.col("parent_contributor_ip")),
        ).alias("same_contributor"),
        F.when(hp, F.col("labels") - F.col("parent_labels")).cast("int").alias("label_delta"),
        F.when(hp, F.col("claims") - F.col("parent_claims")).cast("int").alias("claim_delta"),
        F.when(hp, F.col("sitelinks") - F.col("parent_sitelinks")).cast("int").alias("sitelink_delta"),
        ctype.alias("content_type"),
    )


def contributor_activity(revs: DataFrame) -> DataFrame:
    return (
        revs.filter(F.col("contributor_id").isNotNull())
        .groupBy("contributor_id")
        .agg(
            F.count(F.lit(1)).alias("revisions"),
            F.count_distinct("item_id").alias("items"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def item_activity(revs: DataFrame) -> DataFrame:
    return revs.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.count_distinct("contributor_id").alias("users"),
        F.count(F.when(F.col("contributor_id").isNull(), 1)).alias("anonymous"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def ipv4_number(col) -> F.Column:
    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(c, r"\.")
    valid = c.rlike(r"^\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}$")
    num = (
        parts[0].cast("bigint") * 16777216
        + parts[1].cast("bigint") * 65536
        + parts[2].cast("bigint") * 256
        + parts[3].cast("bigint")
    )
    return F.when(valid, num)


def contributor_features(revs: DataFrame, meta: DataFrame) -> DataFrame:
    per_user = revs.filter(F.col("contributor_id").isNotNull()).groupBy("contributor_id").agg(
        F.count(F.lit(1)).alias("user_revisions")
    )
    m = meta.select("rev_id", "user_country_code", "user_continent_code", "revision_tags")
    j = revs.join(m, "rev_id", "left").join(per_user, "contributor_id", "left")
    return j.select(
        "rev_id",
        F.col("contributor_id").isNotNull().alias("registered"),
        ipv4_number("contributor_ip").alias("ip_number"),
        F.col("user_country_code").alias("country_code"),
        F.col("user_continent_code").alias("continent_code"),
        F.coalesce(F.col("comment").contains("P569"), F.lit(False)).alias("mentions_birth"),
        F.coalesce(F.col("comment").contains("P570"), F.lit(False)).alias("mentions_death"),
        F.col("user_revisions").cast("bigint"),
        F.coalesce(F.col("revision_tags").contains("mobile edit"), F.lit(False)).alias("mobile"),
    )


def enrich(revs: DataFrame, meta: DataFrame, truth: DataFrame) -> DataFrame:
    """One enriched row per revision: parent time and editor change, user and
    item activity counts, geo meta and truth labels."""
    narrow = revs.select("rev_id", "item_id", "ts", "parent_id", "contributor_id", "contributor_ip")
    j = with_parent(narrow, ["ts", "contributor_id", "contributor_ip"])
    per_user = narrow.filter(F.col("contributor_id").isNotNull()).groupBy("contributor_id").agg(
        F.count(F.lit(1)).alias("user_revisions"), F.count_distinct("item_id").alias("user_items")
    )
    per_item = narrow.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("item_revisions"), F.count_distinct("contributor_id").alias("item_users")
    )
    hp = F.col("_has_parent")
    return (
        j.join(per_user, "contributor_id", "left")
        .join(per_item, "item_id", "left")
        .join(meta.select("rev_id", F.col("user_country_code").alias("country_code"), "session_id"), "rev_id", "left")
        .join(truth.select("rev_id", "rollback_reverted", "undo_restore_reverted"), "rev_id", "left")
        .select(
            "rev_id",
            "item_id",
            "ts",
            "parent_id",
            "parent_ts",
            F.when(
                hp,
                ~(
                    F.col("contributor_id").eqNullSafe(F.col("parent_contributor_id"))
                    & F.col("contributor_ip").eqNullSafe(F.col("parent_contributor_ip"))
                ),
            ).alias("contributor_changed"),
            F.abs(epoch_millis("ts") - epoch_millis("parent_ts")).alias("ms_since_parent"),
            F.col("user_revisions").cast("bigint"),
            F.col("user_items").cast("bigint"),
            F.col("item_revisions").cast("bigint"),
            F.col("item_users").cast("bigint"),
            "country_code",
            F.col("session_id").cast("bigint"),
            F.when(F.col("rollback_reverted") == "T", True).when(F.col("rollback_reverted") == "F", False).alias("rollback"),
            F.when(F.col("undo_restore_reverted") == "T", True)
            .when(F.col("undo_restore_reverted") == "F", False)
            .alias("undo_restore"),
        )
    )


def item_revert_rates(revs: DataFrame, truth: DataFrame) -> DataFrame:
    j = revs.select("rev_id", "item_id", "contributor_id").join(truth, "rev_id")
    rb = F.col("rollback_reverted") == "T"
    return j.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("labelled"),
        F.count(F.when(rb, 1)).alias("rolled_back"),
        F.count(F.when(F.col("undo_restore_reverted") == "T", 1)).alias("undone"),
        F.count(F.when(rb & F.col("contributor_id").isNull(), 1)).alias("anonymous_rolled_back"),
    ).select(
        "item_id", "labelled", "rolled_back", "undone",
        (F.col("rolled_back") / F.col("labelled")).alias("rollback_rate"), "anonymous_rolled_back",
    )


def session_activity(revs: DataFrame, meta: DataFrame) -> DataFrame:
    r = revs.select("rev_id", "item_id", "ts", "contributor_id", F.lit(True).alias("_rev"))
    j = meta.join(r, "rev_id", "left")
    has = F.col("_rev").isNotNull()
    return j.groupBy("session_id").agg(
        F.count(F.when(has, 1)).alias("revisions"),
        F.count(F.when(~has, 1)).alias("meta_only"),
        F.count_distinct("item_id").alias("items"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.when(has & F.col("contributor_id").isNull(), 1)).alias("anonymous"),
        F.array_sort(F.collect_set("user_country_code")).alias("countries"),
    ).select(
        F.col("session_id").cast("bigint"), "revisions", "meta_only", "items", "first_ts", "last_ts",
        "anonymous", "countries",
    )


def current_state(revs: DataFrame) -> DataFrame:
    """Latest revision per item (greatest ts, then rev_id) and its revision count.

    ``max_by`` is an aggregate with partial (map-side) evaluation, so a hot
    item is reduced per partition before the shuffle.
    """
    key = F.struct("ts", "rev_id")
    latest = revs.groupBy("item_id").agg(
        F.max_by(F.struct("rev_id", "ts", "contributor_id", "body"), key).alias("x"),
        F.count_distinct("rev_id").alias("revisions"),
    )
    return latest.select(
        "item_id",
        "x.rev_id",
        "x.ts",
        "x.contributor_id",
        "x.body",
        "revisions",
        F.coalesce(F.get_json_object("x.body", "$.redirect").isNotNull(), F.lit(False)).alias("is_redirect"),
    )


def merge_current_state(state: DataFrame, batch: DataFrame, seen: DataFrame) -> DataFrame:
    """Merge a batch of revisions into the item table.

    ``seen`` holds the rev_ids already counted; a batch revision only adds to
    ``revisions`` if it is new, and replaces the stored one only if it is
    newer by (ts, rev_id), so batches can arrive in any order.
    """
    new = distinct_revisions(batch).join(seen.select("rev_id"), "rev_id", "left_anti")
    fresh = current_state(new)
    both = state.unionByName(fresh)
    key = F.struct("ts", "rev_id")
    return both.groupBy("item_id").agg(
        F.max_by(F.struct("rev_id", "ts", "contributor_id", "body", "is_redirect"), key).alias("x"),
        F.sum("revisions").alias("revisions"),
    ).select("item_id", "x.rev_id", "x.ts", "x.contributor_id", "x.body", F.col("revisions").cast("bigint"), "x.is_redirect")


def tail_label_similarity(revs: DataFrame) -> DataFrame:
    """Jaro-Winkler similarity of each comment tail to the item label in the
    comment language, to that language's sitelink title, and to the parent
    revision's tail."""
    from loomkg.functions.similarity import jaro_winkler_col

    labels = F.from_json(F.get_json_object("body", "$.labels"), "map<string, struct<value: string>>")
    links = F.from_json(F.get_json_object("body", "$.sitelinks"), "map<string, struct<title: string>>")
    lang = CM.comment_lang("comment")
    base = revs.select(
        "rev_id",
        "parent_id",
        CM.feature_tail("comment").alias("tail"),
        F.element_at(labels, lang)["value"].alias("_label"),
        F.element_at(links, F.concat(lang, F.lit("wiki")))["title"].alias("_title"),
    ).dropDuplicates(["rev_id"])
    parent = base.select(F.col("rev_id").alias("_pid"), F.col("tail").alias("_ptail"))
    j = base.join(parent, base["parent_id"] == parent["_pid"], "left")
    return j.select(
        "rev_id",
        jaro_winkler_col(F.col("tail"), F.col("_label")).alias("label_sim"),
        jaro_winkler_col(F.col("tail"), F.col("_title")).alias("sitelink_sim"),
        jaro_winkler_col(F.col("tail"), F.col("_ptail")).alias("parent_sim"),
    )
