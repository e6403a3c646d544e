-- uses: restaurant_objects
SELECT DISTINCT rest_name FROM restaurant_objects
