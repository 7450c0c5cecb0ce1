SELECT *
FROM model_mapping
QUALIFY eid2 IS NULL OR 1 = row_number() OVER (PARTITION BY eid2 ORDER BY model, surface_group)
