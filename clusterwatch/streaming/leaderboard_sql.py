"""DuckDB query for the top connections by distance over the full feed."""

from clusterwatch.plans.traffic_sql import SCORED_TRAFFIC_CTES

STREAM_TOP_DISTANCES = f"""{SCORED_TRAFFIC_CTES}
SELECT row_number() OVER (ORDER BY sq_dist DESC, conn_id)::INT AS position,
       conn_id, profile_id, sq_dist
FROM scored_live QUALIFY position <= 100
"""
