WITH entries AS (
    SELECT model_id, package_name, unnest(classes) AS entry, generate_subscripts(classes, 1) AS place FROM metamodels
), defined AS (
    SELECT package_name || '.' || entry.name AS class_name, coalesce(entry.super_classes, []) AS supers
    FROM entries
    QUALIFY row_number() OVER (PARTITION BY class_name ORDER BY model_id DESC, place DESC) = 1
)
SELECT DISTINCT *
FROM (SELECT class_name, unnest(list_append(supers, class_name)) AS matches_as FROM defined)
WHERE class_name IS NOT NULL AND matches_as IS NOT NULL
