SELECT *
FROM street_segments
QUALIFY row_number() OVER (PARTITION BY segment_id) = 1
