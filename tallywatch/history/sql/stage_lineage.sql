WITH RECURSIVE edges AS (
    SELECT DISTINCT * FROM (SELECT app_id, stage_id, unnest(parent_ids) AS parent_id FROM log_job_stages)
    WHERE parent_id < stage_id
), paths (app_id, stage_id, ancestor_id, hops) AS (
    SELECT app_id, stage_id, parent_id, 1 FROM edges
    UNION
    SELECT p.app_id, p.stage_id, e.parent_id, hops + 1
    FROM paths p JOIN edges e ON e.app_id = p.app_id AND e.stage_id = p.ancestor_id
)
SELECT n.app_id, n.stage_id, coalesce(max(hops), 0) AS depth, count(DISTINCT ancestor_id) AS ancestors,
       count(DISTINCT ancestor_id) FILTER (e.parent_id IS NULL) AS source_stages
FROM (SELECT app_id, stage_id FROM log_job_stages UNION SELECT app_id, parent_id FROM edges) n
LEFT JOIN paths p ON p.app_id = n.app_id AND p.stage_id = n.stage_id
LEFT JOIN edges e ON e.app_id = p.app_id AND e.stage_id = p.ancestor_id
GROUP BY 1, 2
