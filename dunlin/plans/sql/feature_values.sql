-- One row for each example and each of its numeric features and its target.
SELECT *
FROM (
    SELECT
        split, id, suggested_action, positive,
        COLUMNS(* EXCLUDE (split, id, suggested_action, dpd_bucket, state, positive))::DOUBLE
    FROM {{enriched_examples}}
)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (split, id, suggested_action, positive))))
