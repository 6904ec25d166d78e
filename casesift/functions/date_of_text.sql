-- The date in the enclosing query's `date_text`, if it is a real yyyyMMdd.
CASE WHEN regexp_full_match(date_text, '[0-9]{8}') AND date_text >= '0001'
     THEN try_strptime(date_text, '%Y%m%d')::DATE END
