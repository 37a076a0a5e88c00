-- The active validators are counted afresh at every epoch at which one starts or ends.
WITH valid AS (
    SELECT dense_rank() OVER (ORDER BY entity_id) AS entity, entity_id IS NOT NULL AS is_owned,
        least(activation_epoch, 400000)::INT AS starts, least(exit_epoch, 400000)::INT AS ends
    FROM validators
    WHERE activation_epoch < exit_epoch
),
turning_points AS (
    SELECT DISTINCT greatest(bound, 306337) AS point
    FROM (SELECT unnest([starts, ends]) AS bound FROM valid)
    WHERE bound <= 347287
),
levels AS (
    SELECT point, count(entity) AS validators, count(DISTINCT if(is_owned, entity, NULL)) AS entities
    FROM turning_points LEFT JOIN valid ON starts <= point AND point < ends
    GROUP BY point
)
SELECT epoch, coalesce(validators, 0) AS active_validators, coalesce(entities, 0) AS active_entities,
    (SELECT count(*) FROM valid WHERE starts = epoch) AS activated,
    (SELECT count(*) FROM valid WHERE ends = epoch) AS exited
FROM range(306337, 347288) AS epochs(epoch)
ASOF LEFT JOIN levels ON epoch >= point
