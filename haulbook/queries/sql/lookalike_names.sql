-- uses: courier_objects, restaurant_objects
WITH entries AS (
    SELECT 'couriers' AS feed, id, courier_id AS record_id, couriers_name AS record_name FROM courier_objects
    UNION ALL
    SELECT 'restaurants', id, restaurant_id, rest_name FROM restaurant_objects
), latest AS (
    SELECT *, lower(nfc_normalize(trim(regexp_replace(record_name, '[\s\p{Z}]+', ' ', 'g')))) AS loose_name
    FROM entries WHERE record_id IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY feed, record_id)
)
SELECT feed, record_id, record_name, min(record_id) OVER namesakes AS group_id, count(*) OVER namesakes AS id_count,
       count(DISTINCT record_name) OVER namesakes AS spelling_count
FROM latest WHERE loose_name <> ''
WINDOW namesakes AS (PARTITION BY feed, loose_name)
QUALIFY id_count > 1
