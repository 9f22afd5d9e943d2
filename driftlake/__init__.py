"""driftlake: drift-tolerant ingestion and analytics of JSON event feeds on Spark.

Landed JSON events are versioned by shape, conformed to entity contracts,
quarantined or deduplicated into bronze tables, repaired into a silver order
table and aggregated into gold metrics; view lineage shows which tables a
shape change reaches.
"""
