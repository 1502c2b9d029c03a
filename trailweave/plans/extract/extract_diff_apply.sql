SELECT * REPLACE (list_sort(map_entries(tags)) AS tags) FROM $edited_elements
