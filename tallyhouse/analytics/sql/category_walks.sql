-- Every walk from a category up through its ancestors that visits none twice.
WITH RECURSIVE categories AS (FROM master_record WHERE entity = 'product_category'), walks AS (
    SELECT master_id AS start_id, master_id AS reached_id, parent_id, [master_id] AS visited, master_name AS path
    FROM categories
    UNION ALL
    SELECT start_id, master_id, up.parent_id, list_append(visited, master_id), master_name || ' > ' || path
    FROM walks JOIN categories up ON up.master_id = walks.parent_id AND NOT list_contains(visited, up.master_id)
)
SELECT *, (parent_id IN (SELECT master_id FROM categories)) IS NOT TRUE AS at_root FROM walks
