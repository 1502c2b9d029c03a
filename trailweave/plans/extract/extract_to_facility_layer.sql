WITH highways AS $highway_import
FROM $facilities_on_highways
