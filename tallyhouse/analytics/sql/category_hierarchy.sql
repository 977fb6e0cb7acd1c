-- uses: category_walks
SELECT own.master_id AS category_id, own.master_name AS category_name, parent.master_name AS parent_name,
       reached_id AS root_id, len(visited) - 1 AS depth, path
FROM master_record own
LEFT JOIN master_record parent ON parent.entity = own.entity AND parent.master_id = own.parent_id
LEFT JOIN category_walks ON at_root AND start_id = own.master_id
WHERE own.entity = 'product_category'
