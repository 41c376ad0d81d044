SELECT id, upper(trim(COLUMNS(* EXCLUDE (id)), ' '))
FROM erp_px_cat_g1v2
