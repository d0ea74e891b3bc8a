SELECT DISTINCT ON (line_id) line_id, trunc_num(partsproduced) AS parts_produced, trunc_num(opnumber) AS op_number
FROM joblog_export
