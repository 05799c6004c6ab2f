SELECT cluster_id, poll_id, name, containers, ready_containers, ready FROM pod_sightings
