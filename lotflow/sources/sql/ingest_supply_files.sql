-- uses: split_supply_lines, header_fields
WITH headers AS (
    SELECT file_id, width, list(column_name ORDER BY place) AS names, list(place ORDER BY place) AS places
    FROM header_fields WHERE is_required
    GROUP BY ALL HAVING count(*) = 11 AND count(DISTINCT column_name) = 11
), checked AS (
    SELECT file_id, line_no,
           CASE WHEN width IS NULL THEN 'bad_header' WHEN len(fields) = width THEN 'ok' ELSE 'bad_line' END AS status,
           if(status = 'ok', map(names, [nullif(fields[place], '') FOR place IN places]), NULL) AS cell
    FROM supply_file_lines LEFT JOIN split_supply_lines USING (file_id, line_no) LEFT JOIN headers USING (file_id)
    WHERE line_no > 1 AND line_text <> ''
), picked AS (
    SELECT file_id, line_no, status,
           try_cast(regexp_extract(cell['sku_number'], '^ *([+-]?\d+) *$', 1) AS BIGINT) AS sku_number,
           cell['sku_source'] AS sku_source, cell['branch_code'] AS branch_code, cell['lot_number'] AS lot_number,
           cell['inventory_location_code'] AS inventory_location_code,
           try_cast(regexp_extract(cell['dnsa_date'], '(?s)^ *(\d{4}-\d\d-\d\d)([ T].*)?$', 1) AS DATE) AS dnsa_date,
           cell['unit_cost_pmar_amount'] AS unit_cost_pmar_amount, cell['days_to_dnsa'] AS days_to_dnsa,
           cell['net_available_after_unallocated_so'] AS net_available_after_unallocated_so,
           cell['candidate_score'] AS candidate_score, cell['max_available_to_move'] AS max_available_to_move
    FROM checked
)
SELECT file_id, line_no, status, sku_number, sku_source, branch_code, lot_number, inventory_location_code, dnsa_date,
       try_cast(regexp_extract(
           COLUMNS('cost|days|available|score'),
           '(?i)^\s*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity))\s*$', 1) AS DOUBLE)
FROM picked
