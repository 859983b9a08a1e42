-- Per model and feature: split nodes, trees using it and threshold range.
WITH listed AS (
    SELECT DISTINCT model_id, unnest(feature_names) AS feature FROM model_registry
), used AS (
    SELECT model_id, feature, count(*) AS splits, count(DISTINCT tree_id) AS trees_using,
           min(threshold) AS min_threshold, max(threshold) AS max_threshold
    FROM model_nodes WHERE feature IS NOT NULL GROUP BY model_id, feature
)
SELECT
    CAST(coalesce(l.model_id, u.model_id) AS BIGINT) AS model_id,
    coalesce(l.feature, u.feature) AS feature,
    CAST(coalesce(u.splits, 0) AS BIGINT) AS splits,
    CAST(coalesce(u.trees_using, 0) AS BIGINT) AS trees_using,
    u.min_threshold,
    u.max_threshold,
    l.feature IS NOT NULL AS in_feature_names
FROM listed l FULL OUTER JOIN used u ON l.model_id = u.model_id AND l.feature = u.feature
