-- uses: restaurant_objects, unseen_payloads
SELECT load_no, rest_name FROM restaurant_objects, (VALUES (1), (2)) AS loads (load_no)
UNION
SELECT 2, workflow_value ->> 'name' FROM unseen_payloads
WHERE feed = 'restaurants' AND json_type(workflow_value) = 'OBJECT'
