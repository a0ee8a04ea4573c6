"""Jobs over the wiki revision dump and its meta and truth files.

Each job takes ``(spark, base)`` with the tables stored as
``{base}/{name}.parquet``. Repeated revision records (same rev_id) are
collapsed first, since every result is defined over distinct revisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomkg.operators import revisions as RV
from loomkg.session import cut_lineage, read_table, work_path
from loomkg.sources.sinks import write_table


def _revs(spark: SparkSession, base: str) -> DataFrame:
    return RV.distinct_revisions(read_table(spark, base, "revisions"))


def comment_parse(spark: SparkSession, base: str) -> DataFrame:
    return RV.comment_fields(_revs(spark, base))


def comment_character_features(spark: SparkSession, base: str) -> DataFrame:
    return RV.character_features(_revs(spark, base))


def comment_word_features(spark: SparkSession, base: str) -> DataFrame:
    return RV.word_features(_revs(spark, base))


def item_body_features(spark: SparkSession, base: str) -> DataFrame:
    return RV.body_counts(_revs(spark, base))


def revision_change_features(spark: SparkSession, base: str) -> DataFrame:
    return RV.change_features(_revs(spark, base))


def tail_label_similarity(spark: SparkSession, base: str) -> DataFrame:
    return RV.tail_label_similarity(_revs(spark, base))


def contributor_activity(spark: SparkSession, base: str) -> DataFrame:
    return RV.contributor_activity(_revs(spark, base))


def item_activity(spark: SparkSession, base: str) -> DataFrame:
    return RV.item_activity(_revs(spark, base))


def contributor_features(spark: SparkSession, base: str) -> DataFrame:
    return RV.contributor_features(_revs(spark, base), read_table(spark, base, "revision_meta"))


def revision_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Enrich every distinct revision and write the enriched revision table."""
    enriched = RV.enrich(
        _revs(spark, base),
        read_table(spark, base, "revision_meta"),
        read_table(spark, base, "revision_truth"),
    )
    out = work_path(spark, "revision_ingest")
    write_table(enriched, out)
    return spark.read.parquet(out)


def item_revert_rates(spark: SparkSession, base: str) -> DataFrame:
    return RV.item_revert_rates(_revs(spark, base), read_table(spark, base, "revision_truth"))


def session_activity(spark: SparkSession, base: str) -> DataFrame:
    return RV.session_activity(_revs(spark, base), read_table(spark, base, "revision_meta"))


def item_current_state(spark: SparkSession, base: str, batches: int = 4) -> DataFrame:
    """Build the item table by merging the revision dump in batches.

    The dump is split into ``batches`` slices by a hash of rev_id (every
    revision lands in exactly one slice); each slice is merged into the
    table written by the previous merge, so the result is the one an
    ingest of the same revisions in arriving batches would keep.
    """
    from pyspark.sql import functions as F

    revs = read_table(spark, base, "revisions")
    slot = F.pmod(F.xxhash64("rev_id"), F.lit(batches))
    state = RV.current_state(revs.limit(0))
    seen = revs.select("rev_id").limit(0)
    for b in range(batches):
        batch = revs.filter(slot == b)
        state = RV.merge_current_state(state, batch, seen)
        out = work_path(spark, "item_state")
        write_table(state, f"{out}/items")
        write_table(seen.unionByName(batch.select("rev_id")).distinct(), f"{out}/seen")
        state = spark.read.parquet(f"{out}/items")
        seen = spark.read.parquet(f"{out}/seen")
    return state


# Reference SQL (DuckDB dialect) over the input tables.

_DISTINCT_REVS = "r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rev_id) AS k FROM revisions) WHERE k = 1)"

CONTRIBUTOR_ACTIVITY_SQL = f"""
WITH {_DISTINCT_REVS}
SELECT contributor_id, count(*) AS revisions, count(DISTINCT item_id) AS items,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM r WHERE contributor_id IS NOT NULL GROUP BY contributor_id
"""

ITEM_ACTIVITY_SQL = f"""
WITH {_DISTINCT_REVS}
SELECT item_id, count(*) AS revisions, count(DISTINCT contributor_id) AS users,
       count(*) FILTER (WHERE contributor_id IS NULL) AS anonymous,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM r GROUP BY item_id
"""

ITEM_REVERT_RATES_SQL = f"""
WITH {_DISTINCT_REVS},
j AS (SELECT r.item_id, r.contributor_id, t.rollback_reverted, t.undo_restore_reverted
      FROM r JOIN revision_truth t ON r.rev_id = t.rev_id)
SELECT item_id, count(*) AS labelled,
       count(*) FILTER (WHERE rollback_reverted = 'T') AS rolled_back,
       count(*) FILTER (WHERE undo_restore_reverted = 'T') AS undone,
       (count(*) FILTER (WHERE rollback_reverted = 'T'))::DOUBLE / count(*) AS rollback_rate,
       count(*) FILTER (WHERE rollback_reverted = 'T' AND contributor_id IS NULL) AS anonymous_rolled_back
FROM j GROUP BY item_id
"""

SESSION_ACTIVITY_SQL = f"""
WITH {_DISTINCT_REVS},
j AS (SELECT m.session_id, m.user_country_code, r.rev_id AS rr, r.item_id, r.ts, r.contributor_id
      FROM revision_meta m LEFT JOIN r ON m.rev_id = r.rev_id)
SELECT session_id::BIGINT AS session_id,
       count(rr) AS revisions,
       count(*) FILTER (WHERE rr IS NULL) AS meta_only,
       count(DISTINCT item_id) AS items,
       min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (WHERE rr IS NOT NULL AND contributor_id IS NULL) AS anonymous,
       coalesce(list_sort(list_distinct(list(user_country_code) FILTER (WHERE user_country_code IS NOT NULL))), []::VARCHAR[]) AS countries
FROM j GROUP BY session_id
"""

REVISION_INGEST_SQL = f"""
WITH {_DISTINCT_REVS},
u AS (SELECT contributor_id, count(*) AS user_revisions, count(DISTINCT item_id) AS user_items
      FROM r WHERE contributor_id IS NOT NULL GROUP BY contributor_id),
i AS (SELECT item_id, count(*) AS item_revisions, count(DISTINCT contributor_id) AS item_users
      FROM r GROUP BY item_id)
SELECT r.rev_id, r.item_id, r.ts, r.parent_id, p.ts AS parent_ts,
       CASE WHEN p.rev_id IS NULL THEN NULL
            ELSE NOT (r.contributor_id IS NOT DISTINCT FROM p.contributor_id
                      AND r.contributor_ip IS NOT DISTINCT FROM p.contributor_ip) END AS contributor_changed,
       abs((epoch_us(r.ts) // 1000) - (epoch_us(p.ts) // 1000)) AS ms_since_parent,
       u.user_revisions, u.user_items, i.item_revisions, i.item_users,
       m.user_country_code AS country_code, m.session_id::BIGINT AS session_id,
       CASE t.rollback_reverted WHEN 'T' THEN true WHEN 'F' THEN false END AS rollback,
       CASE t.undo_restore_reverted WHEN 'T' THEN true WHEN 'F' THEN false END AS undo_restore
FROM r
LEFT JOIN r p ON r.parent_id = p.rev_id
LEFT JOIN u ON r.contributor_id = u.contributor_id
LEFT JOIN i ON r.item_id = i.item_id
LEFT JOIN revision_meta m ON r.rev_id = m.rev_id
LEFT JOIN revision_truth t ON r.rev_id = t.rev_id
"""

ITEM_CURRENT_STATE_SQL = f"""
WITH {_DISTINCT_REVS},
ranked AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY ts DESC, rev_id DESC) AS rk,
                  count(*) OVER (PARTITION BY item_id) AS revisions
           FROM r)
SELECT item_id, rev_id, ts, contributor_id, body, revisions,
       coalesce(json_valid(body) AND json_type(body) = 'OBJECT' AND json_exists(body, '$.redirect'), false) AS is_redirect
FROM ranked WHERE rk = 1
"""

CONTRIBUTOR_FEATURES_SQL = f"""
WITH {_DISTINCT_REVS},
u AS (SELECT contributor_id, count(*) AS user_revisions FROM r WHERE contributor_id IS NOT NULL GROUP BY contributor_id)
SELECT r.rev_id, r.contributor_id IS NOT NULL AS registered,
       CASE WHEN regexp_full_match(r.contributor_ip, '\\d{{1,3}}\\.\\d{{1,3}}\\.\\d{{1,3}}\\.\\d{{1,3}}')
            THEN split_part(r.contributor_ip, '.', 1)::BIGINT * 16777216 + split_part(r.contributor_ip, '.', 2)::BIGINT * 65536
                 + split_part(r.contributor_ip, '.', 3)::BIGINT * 256 + split_part(r.contributor_ip, '.', 4)::BIGINT END AS ip_number,
       m.user_country_code AS country_code, m.user_continent_code AS continent_code,
       coalesce(contains(r.comment, 'P569'), false) AS mentions_birth,
       coalesce(contains(r.comment, 'P570'), false) AS mentions_death,
       u.user_revisions,
       coalesce(contains(m.revision_tags, 'mobile edit'), false) AS mobile
FROM r LEFT JOIN revision_meta m ON r.rev_id = m.rev_id LEFT JOIN u ON r.contributor_id = u.contributor_id
"""


def _vandalism_inputs(spark: SparkSession, base: str):
    from loomkg.operators import vandalism as VD

    meta = read_table(spark, base, "revision_meta")
    truth = read_table(spark, base, "revision_truth")
    return VD.feature_table(read_table(spark, base, "revisions"), meta, truth), truth


def vandalism_feature_table(spark: SparkSession, base: str) -> DataFrame:
    """The features of every distinct revision without gaps, written as a table."""
    from loomkg.operators import vandalism as VD
    from loomkg.operators.revision_features import without_gaps

    features, _ = _vandalism_inputs(spark, base)
    out = work_path(spark, "vandalism_features")
    write_table(without_gaps(cut_lineage(features, "features"), VD.CATEGORICAL), out)
    return spark.read.parquet(out)


def _split(spark: SparkSession, base: str):
    from pyspark.sql import functions as F

    from loomkg.operators import vandalism as VD

    features, truth = _vandalism_inputs(spark, base)
    out = work_path(spark, "vandalism_labelled")
    write_table(VD.labelled(features, truth), out)
    data = spark.read.parquet(out)
    test = F.pmod(F.col("rev_id"), F.lit(5)) == 0
    return data.filter(~test), data.filter(test)


def vandalism_classifier(spark: SparkSession, base: str, model: str = "forest") -> DataFrame:
    """Train on revisions whose rev_id is not a multiple of 5, score the
    others; the evaluation metrics are written next to the scores."""
    from loomkg.operators import vandalism as VD

    train, test = _split(spark, base)
    fitted = VD.fit(train, model)
    out = work_path(spark, "vandalism_scores")
    write_table(VD.scores(fitted, test), f"{out}/scores")
    scored = spark.read.parquet(f"{out}/scores")
    write_table(VD.metrics(scored), f"{out}/metrics")
    return scored.select("rev_id", "label", "score")


def vandalism_model_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Random forest, decision tree, logistic regression, boosted trees and a
    perceptron trained on one split; one row of test metrics per model."""
    from pyspark.sql import functions as F

    from loomkg.operators import vandalism as VD

    train, test = _split(spark, base)
    rows = None
    for name in ["forest", "tree", "logistic", "boosted", "perceptron"]:
        m = VD.metrics(VD.scores(VD.fit(train, name), test)).select(F.lit(name).alias("model"), "*")
        rows = m if rows is None else rows.unionByName(m)
    out = work_path(spark, "vandalism_models")
    write_table(rows, out)
    return spark.read.parquet(out)
