SELECT cluster_id, poll_id, name, poll_ts, pos, status, created,
       coalesce(array_to_string([k || '=' || labels[k] FOR k IN list_sort(map_keys(labels))], ','), '') AS labels
FROM pod_sightings
