SELECT response_id, outcome,
       CASE outcome WHEN 'error' THEN 'Error' WHEN 'no_record' THEN 'No record found'
                    WHEN 'no_licences' THEN 'No VL record found' END AS remark
FROM response_outcomes
