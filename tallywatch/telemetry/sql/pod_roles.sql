SELECT cluster_id, poll_id, name, role FROM pod_sightings
