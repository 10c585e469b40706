"""DuckDB reference queries for the reports in ``relations`` that can be expressed in SQL."""

# Traverse ``links`` recursively, one hop at a time, abandoning any path that revisits a node.
_PATH_ENDS = """
walk(start, node, visited) AS (
    SELECT node, node, [node] FROM links
    UNION ALL
    SELECT start, successor, list_append(visited, successor)
    FROM walk JOIN links USING (node) WHERE NOT list_contains(visited, successor)),
ends AS (
    SELECT start AS node, walk.node AS last_node, (len(visited) - 1)::INT AS hops
    FROM walk
    WHERE NOT EXISTS (FROM links WHERE links.node = walk.node AND successor <> links.node))
"""

RESOLVE_MAPPING_CHAINS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT source_customer AS node, min(dest_customer) AS successor
    FROM customer_mapping WHERE source_customer IS NOT NULL GROUP BY ALL),
{_PATH_ENDS}
SELECT node AS source_customer, last_node AS final_customer, hops, hops IS NULL AS circular
FROM links LEFT JOIN ends USING (node)
"""

LIABILITY_LOAD_ORDER_SQL = f"""
WITH RECURSIVE links AS (
    SELECT customer_no AS node, min(liability_no) FILTER (liability_no <> customer_no) AS successor
    FROM data2_customer WHERE customer_no IS NOT NULL GROUP BY ALL),
{_PATH_ENDS},
placed AS (
    SELECT *, count(*) OVER (PARTITION BY last_node) AS group_size
    FROM ends WHERE last_node IN (SELECT node FROM links))
SELECT node AS customer_no,
    CASE WHEN ends.hops IS NULL THEN 'circular' WHEN placed.hops IS NULL THEN 'dangling'
         ELSE 'ok' END AS outcome,
    placed.last_node AS head_customer_no, placed.hops AS load_wave, group_size
FROM links LEFT JOIN ends USING (node) LEFT JOIN placed USING (node)
"""
