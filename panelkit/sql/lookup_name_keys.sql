WITH keyed AS (
  SELECT city_code, trim(cityname_caps, ' ' || chr(9) || chr(13) || chr(10)) AS name_key
  FROM city_names
), aliases AS (
  SELECT raw_name, min(clean_name) AS clean_name FROM name_aliases WHERE side = 'lookup' GROUP BY raw_name
)
SELECT k.city_code, coalesce(a.clean_name, k.name_key) AS name_key
FROM keyed k LEFT JOIN aliases a ON k.name_key = a.raw_name
