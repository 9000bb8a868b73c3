"""Reference SQL for the flow jobs, written for DuckDB over the same tables.

Each constant states, in plain SQL over the tables registered as views under
their own names, what one job returns. Tests run these next to the Spark jobs
and compare the results. They are specifications, not execution paths: the
library never runs them.
"""

from __future__ import annotations

from flowforest.schema import ATTEMPTED_CLASSES, ATTEMPTED_SUFFIX, FEATURES

# Double-typed features (the only columns that can hold NaN or infinity).
DOUBLE_FEATURES = [
    "total_length_fwd_packets", "total_length_bwd_packets", "fwd_packet_length_max", "bwd_packet_length_mean",
    "flow_bytes_per_s", "flow_packets_per_s", "flow_iat_mean", "active_mean", "idle_mean",
]

_F = ", ".join(FEATURES)
_ALL = ["record_id", "dataset"] + FEATURES + ["label"]
_FINITE = ", ".join(
    f"CASE WHEN isinf({f}) THEN NULL ELSE {f} END AS {f}" if f in DOUBLE_FEATURES else f for f in FEATURES
)
_COMPLETE = " AND ".join(
    [f"{n} IS NOT NULL" for n in _ALL] + [f"NOT isnan({f})" for f in DOUBLE_FEATURES]
)
_ATTEMPTED = " OR ".join(f"contains(label, '{c}{ATTEMPTED_SUFFIX}')" for c in ATTEMPTED_CLASSES)
_VALUES = ", ".join(n for n in _ALL if n != "record_id")

IDENTIFIER_FREE_FLOWS_SQL = f"SELECT record_id, dataset, {_F}, label FROM flow_records"

FINITE_FLOWS_SQL = f"SELECT record_id, dataset, {_FINITE}, label FROM ({IDENTIFIER_FREE_FLOWS_SQL})"

COMPLETE_FLOWS_SQL = f"SELECT * FROM ({FINITE_FLOWS_SQL}) WHERE {_COMPLETE}"

NON_ATTEMPTED_FLOWS_SQL = f"SELECT * FROM ({COMPLETE_FLOWS_SQL}) WHERE NOT ({_ATTEMPTED})"

CLEAN_FLOWS_SQL = (
    f"SELECT min(record_id) AS record_id, {_VALUES} FROM ({NON_ATTEMPTED_FLOWS_SQL}) GROUP BY {_VALUES}"
)

ENCODED_FLOWS_SQL = f"""
SELECT c.*, (d.rk - 1)::INTEGER AS GT FROM ({CLEAN_FLOWS_SQL}) c
JOIN (SELECT dataset, label, dense_rank() OVER (PARTITION BY dataset ORDER BY label) AS rk
      FROM (SELECT DISTINCT dataset, label FROM ({CLEAN_FLOWS_SQL}))) d
  USING (dataset, label)
"""

LABEL_DICTIONARY_SQL = f"SELECT DISTINCT dataset, label, GT FROM ({ENCODED_FLOWS_SQL})"

CLASS_DISTRIBUTION_SQL = (
    f"SELECT dataset, label, GT, count(*)::BIGINT AS flows FROM ({ENCODED_FLOWS_SQL}) GROUP BY dataset, label, GT"
)

FEATURE_TABLE_SQL = f"SELECT record_id, dataset, {_F}, GT FROM ({ENCODED_FLOWS_SQL})"

FEATURE_ARRAYS_SQL = (
    f"SELECT record_id, dataset, GT, [{', '.join(f + '::DOUBLE' for f in FEATURES)}] AS features "
    f"FROM ({ENCODED_FLOWS_SQL})"
)


def _side(seed: int = 2024, ratio: float = 0.75) -> str:
    bucket = f"('0x' || substr(md5('{seed}:' || record_id::VARCHAR), 1, 8))::BIGINT"
    return f"CASE WHEN {bucket} < {ratio} * 4294967296 THEN 'train' ELSE 'test' END"


RANDOM_SPLIT_SQL = f"SELECT record_id, dataset, GT, {_side()} AS side FROM ({ENCODED_FLOWS_SQL})"

HELD_OUT_FLOWS_SQL = f"SELECT * FROM ({ENCODED_FLOWS_SQL}) WHERE GT IN (10, 11, 7)"

HOLDOUT_TRAIN_FLOWS_SQL = f"SELECT * FROM ({ENCODED_FLOWS_SQL}) WHERE GT NOT IN (10, 11, 7)"

SPLIT_BY_KEYWORD_SQL = f"""
SELECT 'pbp' AS mode, record_id, dataset, GT,
       CASE WHEN GT IN (10, 11, 7) THEN 'test' ELSE 'train' END AS side FROM ({ENCODED_FLOWS_SQL})
UNION ALL
SELECT 'random' AS mode, record_id, dataset, GT, {_side()} AS side FROM ({ENCODED_FLOWS_SQL})
"""

HELD_OUT_COUNTS_SQL = f"""
SELECT e.dataset,
       count(*) FILTER (WHERE GT = 7)::BIGINT AS n_7,
       count(*) FILTER (WHERE GT = 10)::BIGINT AS n_10,
       count(*) FILTER (WHERE GT = 11)::BIGINT AS n_11,
       count(*) FILTER (WHERE GT IN (7, 10, 11))::BIGINT AS isolated_total
FROM ({ENCODED_FLOWS_SQL}) e GROUP BY e.dataset
"""

FIRST_ORIGINAL_FLOWS_SQL = (
    f"SELECT * FROM ({ENCODED_FLOWS_SQL}) WHERE dataset = 'original' ORDER BY record_id LIMIT 100000"
)

SPLIT_COVERAGE_SQL = f"""
SELECT dataset, GT, label,
       count(*) FILTER (WHERE side = 'train')::BIGINT AS train_rows,
       count(*) FILTER (WHERE side = 'test')::BIGINT AS test_rows
FROM (SELECT *, {_side()} AS side FROM ({ENCODED_FLOWS_SQL})) GROUP BY dataset, GT, label
"""

MAJORITY_CLASS_SQL = f"""
SELECT dataset, arg_max(GT, flows * 1000000 - GT) AS majority_gt, arg_max(label, flows * 1000000 - GT) AS majority_label,
       sum(flows)::BIGINT AS rows, max(flows) / sum(flows) AS share
FROM ({CLASS_DISTRIBUTION_SQL}) GROUP BY dataset
"""

EDITION_COMPARISON_SQL = f"""
SELECT label,
       count(*) FILTER (WHERE dataset = 'original')::BIGINT AS original_flows,
       count(*) FILTER (WHERE dataset = 'improved')::BIGINT AS improved_flows,
       (count(*) FILTER (WHERE dataset = 'improved') - count(*) FILTER (WHERE dataset = 'original'))::BIGINT
         AS difference
FROM ({CLEAN_FLOWS_SQL}) GROUP BY label
"""

UNIQUE_RECORDS_SQL = "SELECT DISTINCT * FROM flow_records"

LATE_FLOWS_SQL = f"""
SELECT dataset, ts::DATE AS day, count(*)::BIGINT AS flows,
       count(*) FILTER (WHERE date_diff('microsecond', ts, ingested_at) > 3600000000)::BIGINT AS late_flows,
       max(date_diff('microsecond', ts, ingested_at)) / 1e6 AS max_delay_seconds
FROM ({UNIQUE_RECORDS_SQL}) WHERE ts IS NOT NULL GROUP BY dataset, ts::DATE
"""

ATTEMPTED_SHARE_SQL = f"""
SELECT d.dataset, a.class_name,
       count(r.label) FILTER (WHERE r.label = a.class_name)::BIGINT AS plain,
       count(r.label) FILTER (WHERE r.label = a.class_name || '{ATTEMPTED_SUFFIX}')::BIGINT AS attempted,
       CASE WHEN count(r.label) FILTER (WHERE r.label IN (a.class_name, a.class_name || '{ATTEMPTED_SUFFIX}')) = 0
            THEN NULL
            ELSE count(r.label) FILTER (WHERE r.label = a.class_name || '{ATTEMPTED_SUFFIX}')
                 / count(r.label) FILTER (WHERE r.label IN (a.class_name, a.class_name || '{ATTEMPTED_SUFFIX}'))
       END AS attempted_share
FROM (SELECT DISTINCT dataset FROM flow_records) d
CROSS JOIN attack_classes a
LEFT JOIN ({UNIQUE_RECORDS_SQL}) r
  ON r.dataset = d.dataset AND r.label IN (a.class_name, a.class_name || '{ATTEMPTED_SUFFIX}')
GROUP BY d.dataset, a.class_name
"""

HOLDOUT_CODES_SQL = f"""
SELECT d.dataset, a.class_name, l.GT
FROM (SELECT DISTINCT dataset FROM ({LABEL_DICTIONARY_SQL})) d
CROSS JOIN (SELECT class_name FROM attack_classes WHERE holdout_group = 'pbp') a
LEFT JOIN ({LABEL_DICTIONARY_SQL}) l ON l.dataset = d.dataset AND l.label = a.class_name
"""

LATEST_SAVED_RUN_SQL = """
SELECT dataset, split_mode, run_name, created_at, tuned, num_trees, max_depth, split_seed, model_name
FROM model_runs WHERE status = 'saved'
QUALIFY row_number() OVER (PARTITION BY dataset, split_mode ORDER BY created_at DESC, run_name DESC) = 1
"""

RUN_KEYS_SQL = """
SELECT right(run_name, 15) AS run_key, count(*)::BIGINT AS runs,
       list(DISTINCT dataset ORDER BY dataset) AS datasets,
       count(*) FILTER (WHERE status = 'saved')::BIGINT AS saved_runs,
       count(*) > 1 AS ambiguous
FROM model_runs GROUP BY right(run_name, 15)
"""

FOREST_BASE_VALUES_SQL = """
SELECT model_name, (k - 1)::INTEGER AS class, avg(class_counts[k] / list_sum(class_counts)) AS base_value
FROM forest_nodes, range(1, 16) t(k)
WHERE node_id = 0 AND k <= len(class_counts)
GROUP BY model_name, k
"""

FOREST_SHAPE_SQL = """
WITH RECURSIVE walk(model_name, tree_id, node_id, level) AS (
  SELECT model_name, tree_id, node_id, 0 FROM forest_nodes WHERE node_id = 0
  UNION ALL
  SELECT n.model_name, n.tree_id, n.node_id, w.level + 1
  FROM walk w JOIN forest_nodes p
    ON p.model_name = w.model_name AND p.tree_id = w.tree_id AND p.node_id = w.node_id
  JOIN forest_nodes n
    ON n.model_name = p.model_name AND n.tree_id = p.tree_id AND n.node_id IN (p.left_child, p.right_child)
)
SELECT s.model_name, s.tree_id, s.nodes, s.leaves, d.depth::INTEGER AS depth, s.features_used, s.root_cover
FROM (SELECT model_name, tree_id, count(*)::BIGINT AS nodes,
             count(*) FILTER (WHERE left_child = -1)::BIGINT AS leaves,
             count(DISTINCT feature)::BIGINT AS features_used,
             max(CASE WHEN node_id = 0 THEN list_sum(class_counts) END) AS root_cover
      FROM forest_nodes GROUP BY model_name, tree_id) s
JOIN (SELECT model_name, tree_id, max(level) AS depth FROM walk GROUP BY model_name, tree_id) d
  USING (model_name, tree_id)
"""

HEADER_NAMES_SQL = r"""
SELECT file_name, (i)::INTEGER AS position, parts[i] AS raw_name,
       regexp_replace(parts[i], '^\s+|\s+$', '', 'g') AS name
FROM (SELECT file_name, string_split(line, ',') AS parts FROM flow_csv_lines WHERE line_no = 1),
     LATERAL (SELECT unnest(range(1, len(parts) + 1)) AS i)
"""



def _quarantine_sql() -> str:
    finite_checks = " AND ".join(f"NOT isinf({f})" for f in DOUBLE_FEATURES)
    return f"""
WITH base AS (
  SELECT row_number() OVER () AS pos, record_id, dataset, {_F}, label FROM flow_records
), tagged AS (
  SELECT *, CASE
      WHEN NOT ({_COMPLETE} AND {finite_checks}) THEN 'incomplete'
      WHEN {_ATTEMPTED} THEN 'attempted'
    END AS reason
  FROM base
), candidates AS (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY pos) AS copy FROM tagged WHERE reason IS NULL
), kept AS (
  SELECT {_VALUES}, min(record_id) AS kept_record_id FROM candidates GROUP BY {_VALUES}
)
SELECT record_id, dataset, reason, NULL::BIGINT AS kept_record_id FROM tagged WHERE reason IS NOT NULL
UNION ALL
SELECT c.record_id, c.dataset, 'duplicate' AS reason, k.kept_record_id
FROM candidates c JOIN kept k USING ({_VALUES})
WHERE NOT (c.record_id = k.kept_record_id AND c.copy = 1)
"""


REMOVED_ROWS_SQL = _quarantine_sql()


def _value_of_feature(row: str, node: str) -> str:
    cases = " ".join(f"WHEN '{f}' THEN {row}.{f}::DOUBLE" for f in FEATURES)
    return f"CASE {node}.feature {cases} END"


def forest_scores_sql(model_name: str, rows_sql: str, keep: str = "r.record_id, r.GT") -> str:
    """Rows of ``rows_sql`` walked through every tree of a stored forest: mean
    leaf distribution and its arg-max (ties within 1e-12 to the smallest code).
    A node whose split has no feature or threshold ends the walk with its own counts."""
    return f"""
WITH RECURSIVE rows AS ({rows_sql}),
nodes AS (SELECT * FROM forest_nodes WHERE model_name = '{model_name}'),
walk(record_id, tree_id, node_id) AS (
  SELECT r.record_id, t.tree_id, 0 FROM rows r CROSS JOIN (SELECT DISTINCT tree_id FROM nodes) t
  UNION ALL
  SELECT w.record_id, w.tree_id,
         CASE WHEN {_value_of_feature('r', 'n')} <= n.threshold THEN n.left_child ELSE n.right_child END
  FROM walk w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN rows r ON r.record_id = w.record_id
  WHERE n.left_child <> -1 AND n.right_child <> -1 AND n.feature IS NOT NULL AND n.threshold IS NOT NULL
),
leaves AS (
  SELECT w.record_id, w.tree_id, n.class_counts FROM walk w
  JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.left_child = -1 OR n.right_child = -1 OR n.feature IS NULL OR n.threshold IS NULL
),
per_class AS (
  SELECT record_id, k, avg(class_counts[k] / list_sum(class_counts)) AS p
  FROM leaves, range(1, 16) t(k) WHERE k <= len(class_counts) GROUP BY record_id, k
),
probs AS (
  SELECT record_id, list(p ORDER BY k) AS probability, max(p) AS top FROM per_class GROUP BY record_id
)
SELECT {keep}, (list_position(list_transform(probability, lambda x: x >= top - 1e-12), true) - 1)::DOUBLE AS prediction,
       probability
FROM rows r JOIN probs USING (record_id)
"""


ORIGINAL_FLOWS_SQL = f"SELECT * FROM ({ENCODED_FLOWS_SQL}) WHERE dataset = 'original'"
SCORED_FLOWS_SQL = forest_scores_sql("original-07-07-2026-1012", ORIGINAL_FLOWS_SQL)

PREVIEW_SQL = f"SELECT record_id, GT, prediction FROM ({SCORED_FLOWS_SQL}) ORDER BY record_id LIMIT 25"
HELD_OUT_SCORES_SQL = f"SELECT * FROM ({SCORED_FLOWS_SQL}) WHERE GT IN (7, 10, 11)"
ACCURACY_SQL = f"""
SELECT count(*)::BIGINT AS rows, CASE WHEN count(*) > 0 THEN avg(CASE WHEN GT = prediction THEN 1.0 ELSE 0.0 END)
END AS accuracy FROM ({SCORED_FLOWS_SQL})
"""
PRECISION_OF_BENIGN_SQL = f"""
SELECT 0 AS class, count(*) FILTER (WHERE GT = 0 AND prediction = 0)::BIGINT AS tp,
       count(*) FILTER (WHERE prediction = 0)::BIGINT AS predicted,
       CASE WHEN count(*) FILTER (WHERE GT = 0) = 0 THEN NULL
            WHEN count(*) FILTER (WHERE prediction = 0) = 0 THEN 0.0
            ELSE count(*) FILTER (WHERE GT = 0 AND prediction = 0) / count(*) FILTER (WHERE prediction = 0) END
         AS precision
FROM ({SCORED_FLOWS_SQL})
"""
RECALL_OF_BENIGN_SQL = f"""
SELECT 0 AS class, count(*) FILTER (WHERE GT = 0 AND prediction = 0)::BIGINT AS tp,
       count(*) FILTER (WHERE GT = 0)::BIGINT AS support,
       CASE WHEN count(*) FILTER (WHERE GT = 0) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE GT = 0 AND prediction = 0) / count(*) FILTER (WHERE GT = 0) END AS recall
FROM ({SCORED_FLOWS_SQL})
"""
_PER_CLASS = f"""
SELECT c AS class,
       count(*) FILTER (WHERE s.GT = c)::BIGINT AS support,
       count(*) FILTER (WHERE s.prediction = c)::BIGINT AS predicted,
       count(*) FILTER (WHERE s.GT = c AND s.prediction = c)::BIGINT AS tp
FROM ({SCORED_FLOWS_SQL}) s,
     (SELECT DISTINCT GT AS c FROM ({SCORED_FLOWS_SQL})
      UNION SELECT DISTINCT prediction::INTEGER FROM ({SCORED_FLOWS_SQL})) classes
GROUP BY c
"""
PER_CLASS_METRICS_SQL = f"""
SELECT class::INTEGER AS class, support, predicted, tp,
       CASE WHEN support = 0 THEN NULL WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
       CASE WHEN support = 0 THEN NULL ELSE tp / support END AS recall,
       CASE WHEN support = 0 THEN NULL ELSE 2.0 * tp / (support + predicted) END AS f1
FROM ({_PER_CLASS})
"""
WEIGHTED_F1_SQL = f"""
SELECT CASE WHEN sum(support) > 0 THEN
  sum(CASE WHEN support > 0 THEN support * 2.0 * tp / (support + predicted) ELSE 0 END) / sum(support) END
  AS weighted_f1
FROM ({_PER_CLASS})
"""
_PR_POINTS = f"""
WITH s AS (SELECT prediction AS score, (GT > 0.5)::INTEGER AS pos FROM ({SCORED_FLOWS_SQL})),
per AS (SELECT score, sum(pos) AS pos, count(*) AS cnt FROM s GROUP BY score),
pts AS (SELECT score,
          sum(pos) OVER (ORDER BY score DESC) AS tp, sum(cnt) OVER (ORDER BY score DESC) AS seen,
          sum(pos) OVER () AS n_pos, row_number() OVER (ORDER BY score DESC) AS k FROM per),
curve AS (SELECT k, n_pos, CASE WHEN n_pos > 0 THEN tp / n_pos END AS r, tp / seen AS p FROM pts)
SELECT k, n_pos, r, p, coalesce(lag(r) OVER (ORDER BY k), 0.0) AS r0, coalesce(lag(p) OVER (ORDER BY k), p) AS p0
FROM curve
"""
PR_AREA_SQL = f"""
SELECT CASE WHEN count(*) = 0 THEN NULL WHEN max(n_pos) = 0 THEN 0.0 ELSE sum((r - r0) * (p + p0) / 2) END
  AS area_under_pr FROM ({_PR_POINTS})
"""
METRICS_REPORT_SQL = f"""
SELECT a.accuracy, pr.precision AS precision_0, rc.recall AS recall_0, f.weighted_f1, pa.area_under_pr
FROM ({ACCURACY_SQL}) a, ({PRECISION_OF_BENIGN_SQL}) pr, ({RECALL_OF_BENIGN_SQL}) rc, ({WEIGHTED_F1_SQL}) f,
     ({PR_AREA_SQL}) pa
"""
CONFUSION_SQL = f"SELECT GT, prediction, count(*)::BIGINT AS rows FROM ({SCORED_FLOWS_SQL}) GROUP BY GT, prediction"
FIRST_PORT_SCAN_SQL = f"SELECT * FROM ({SCORED_FLOWS_SQL}) WHERE GT = 10 ORDER BY record_id LIMIT 1"
FIRST_CORRECT_PORT_SCAN_SQL = (
    f"SELECT * FROM ({SCORED_FLOWS_SQL}) WHERE GT = 10 AND prediction = 10 ORDER BY record_id LIMIT 1"
)
FIRST_CORRECT_POSITION_SQL = f"""
SELECT CASE WHEN m IS NULL THEN NULL ELSE (SELECT count(*) FROM ({SCORED_FLOWS_SQL}) WHERE record_id < m) END::BIGINT
  AS position
FROM (SELECT min(record_id) AS m FROM ({SCORED_FLOWS_SQL}) WHERE GT = 10 AND prediction = 10)
"""
EXEMPLARS_SQL = f"""
SELECT * FROM ({SCORED_FLOWS_SQL}) WHERE GT IN (10, 11, 7) AND prediction = GT
QUALIFY row_number() OVER (PARTITION BY GT ORDER BY record_id) = 1
"""
_ORIGINAL_LABELS = f"SELECT GT AS code, label AS name FROM ({LABEL_DICTIONARY_SQL}) WHERE dataset = 'original'"
MISCLASSIFIED_SQL = f"""
SELECT s.record_id, s.GT, t.name AS label, s.prediction, p.name AS predicted_label,
       list_max(s.probability) AS confidence
FROM ({SCORED_FLOWS_SQL}) s
LEFT JOIN ({_ORIGINAL_LABELS}) t ON t.code = s.GT
LEFT JOIN ({_ORIGINAL_LABELS}) p ON p.code = s.prediction
WHERE s.prediction <> s.GT
"""
_HOLDOUT_SCORES = forest_scores_sql("original-09-07-2026-0915", ORIGINAL_FLOWS_SQL, "r.record_id, r.GT, r.label")
UNSEEN_PREDICTIONS_SQL = f"""
SELECT s.GT, s.label, s.prediction, p.name AS predicted_label, count(*)::BIGINT AS rows,
       avg(list_max(s.probability)) AS mean_confidence
FROM ({_HOLDOUT_SCORES}) s LEFT JOIN ({_ORIGINAL_LABELS}) p ON p.code = s.prediction
WHERE s.GT IN (7, 10, 11)
GROUP BY s.GT, s.label, s.prediction, p.name
"""
NOVEL_CONFIDENCE_SQL = f"""
SELECT GT, label, GT NOT IN (7, 10, 11) AS seen, count(*)::BIGINT AS rows,
       avg(list_max(probability)) AS mean_confidence, min(list_max(probability)) AS min_confidence
FROM ({_HOLDOUT_SCORES}) GROUP BY GT, label
"""
