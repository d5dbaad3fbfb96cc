-- Shots whose trimmed product code equals 'HX3100 02051'.
SELECT * FROM shot_data
WHERE idx IS DISTINCT FROM 'idx' AND regexp_replace(Additional_Info_1, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') = 'HX3100 02051'
