SELECT column_name, n_rows, n_present, n_present / n_rows AS share_present
FROM (
  UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM city_panel)
  ON COLUMNS(* EXCLUDE (n_rows))
  INTO NAME column_name VALUE n_present
)
