"""SQL subqueries shared by multiple jobs."""

LATEST_REVIEWS_SQL = """
    SELECT * FROM graph_edges WHERE label = 'reviewed'
    QUALIFY row_number() OVER (
        PARTITION BY src, dst ORDER BY reviewed_at DESC NULLS LAST, edge_id DESC) = 1
"""

MEMBERSHIPS_SQL = """
    SELECT DISTINCT src AS item_id, dst AS category_id
    FROM graph_edges WHERE label = 'belongs_in_category'
"""

RELATED_LABELS_SQL = (
    "['viewed_with', 'also_bought', 'purchased_with', 'bought_after_viewing']"
)

DELIVERIES_SQL = """
    SELECT 'metadata' AS topic, partition_id, record_offset, record_time, payload
    FROM metadata_topic
    UNION ALL
    SELECT 'reviews', partition_id, record_offset, record_time, payload FROM review_topic
"""
